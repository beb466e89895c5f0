"""What became of every raw transaction row: counted by its feed, or not and why.

Each row meets its feed's tests in a fixed order, and the first one it fails is
its fate. The tests are the feeds' own, for any date instead of a range. Rows
are counted by day and fate in one pass over each table. Only card rows that
pass all tests but the last are also grouped by merchant, to be looked up in that
day's register.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfeed.config import CREDIT_NOT_PRESENT, DEBIT_NOT_PRESENT, PURCHASE_GROUP
from tallyfeed.functions.columns import date_from_int_key, date_from_parts, merchant_number
from tallyfeed.plans.feeds import snapshot_rows
from tallyfeed.sources.tables import Tables

COUNTED, NO_MERCHANT = "counted", "no_merchant"
#: The first day that a date key of eight digits can name.
FIRST_KEY_DAY = dt.date(1000, 1, 1)


def first_failed(tests: dict[str, Column], otherwise: str) -> Column:
    """The name of the first test a row doesn't pass (a null fails), or
    ``otherwise``."""
    fate = F.lit(otherwise)
    for name, passed in reversed(tests.items()):
        fate = F.when(F.coalesce(passed, F.lit(False)), fate).otherwise(name)
    return fate


def _fates(rows: DataFrame, txn_date: Column, eligible: Column, same_period: Column) -> DataFrame:
    dated = rows.withColumn("txn_date", txn_date)
    tests = {"bad_date": F.col("txn_date").isNotNull(), "not_eligible": eligible, "other_period": same_period}
    return dated.withColumn("fate", first_failed(tests, COUNTED))


def _same(parts: dict[str, str | Column]) -> Column:
    return reduce(Column.__and__, [F.col(column) == (F.col(x) if isinstance(x, str) else x) for column, x in parts.items()])


def movement_fates(rows: DataFrame, eligible: Column, same_period: dict[str, str]) -> DataFrame:
    """Rows per day and fate of a table without amounts."""
    fates = _fates(rows, date_from_parts("txn_year", "txn_month", "txn_day"), eligible, _same(same_period))
    return fates.groupBy("txn_date", "fate").agg(
        F.count(F.lit(1)).alias("row_count"), F.lit(None).cast("decimal(28,2)").alias("total_amount")
    )


def card_fates(rows: DataFrame, txn_date: Column, label: str, register: DataFrame) -> DataFrame:
    """Rows and amounts per day and fate of a card table. ``register`` holds
    each merchant once per snapshot day, so no purchase counts twice."""
    eligible = (F.col("txn_group") == PURCHASE_GROUP) & (F.col("environment") == label)
    fates = _fates(rows, txn_date, eligible, _same({"year": F.year("txn_date"), "month": F.month("txn_date")}))
    merchant = F.when(F.col("fate") == COUNTED, merchant_number("merchant_code"))
    totals = fates.groupBy("txn_date", "fate", merchant.alias("merchant_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")
    )
    looked_up = totals.join(register.withColumn("known", F.lit(True)), ["txn_date", "merchant_id"], "left")
    unknown = (F.col("fate") == COUNTED) & F.col("known").isNull()
    return looked_up.groupBy("txn_date", F.when(unknown, NO_MERCHANT).otherwise(F.col("fate")).alias("fate")).agg(
        F.sum("n").alias("row_count"), F.sum("amount").cast("decimal(28,2)").alias("total_amount")
    )


def feed_reconciliation(tables: Tables) -> DataFrame:
    """One row per transaction table, business day and fate that occurs:
    'bad_date' (then the day is null), 'not_eligible', 'other_period',
    'no_merchant' or 'counted', with the number of rows and their amounts. A
    table's row counts add up to its rows."""
    register = snapshot_rows(tables.merchant_snapshot, FIRST_KEY_DAY, None)
    register = register.select(F.col("snap_date").alias("txn_date"), "merchant_id").distinct()
    load_day = {f"txn_{part}": f"ingestion_{part}" for part in ("year", "month", "day")}
    load_year = {"ingestion_year": "txn_year", "year": "txn_year"}
    accepted = F.col("txn_type").isin(0, 1) & (F.col("accept_code") == 1)
    text_key = F.when(F.col("date_key").rlike(r"^[0-9]{8}\z"), F.col("date_key").try_cast("int"))
    found = {
        "digital_txn": movement_fates(tables.digital_txn, F.col("response_code") == 0, load_day),
        "branch_txn_a": movement_fates(tables.branch_txn_a, accepted, load_year),
        "branch_txn_b": movement_fates(tables.branch_txn_b, accepted, load_year),
        "agent_txn": movement_fates(tables.agent_txn, F.col("status") == 1, load_year),
        "debit_txn": card_fates(tables.debit_txn, date_from_int_key("date_key"), DEBIT_NOT_PRESENT, register),
        "credit_txn": card_fates(tables.credit_txn, date_from_int_key(text_key), CREDIT_NOT_PRESENT, register),
    }
    return reduce(DataFrame.unionByName, [fates.select(F.lit(name).alias("source_table"), "*") for name, fates in found.items()])


# ---------------------------------------------------------------- jobs on a folder


def run_feed_reconciliation(spark, tables_dir):
    return feed_reconciliation(Tables(spark, tables_dir))
