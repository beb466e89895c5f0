"""Stored results: day-file publishing, merging recomputed days into a
results table, the merchant history table and run-history appends.

The results table is a :class:`~tallyfeed.sources.versions.VersionedTable` with
one folder per day. Recomputed days take the place of the stored ones in one
step, those that now have no rows included, and every other day's files stay
untouched.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.config import DEFAULT_END, DEFAULT_RUN_DATE, DEFAULT_START, as_date
from tallyfeed.plans.catchup import dry_run_all
from tallyfeed.plans.feeds import digital_daily
from tallyfeed.plans.merchants import extend_merchant_history, merchant_history
from tallyfeed.plans.state import RunHistory
from tallyfeed.schemas import CHANNEL_FEED, RUN_HISTORY
from tallyfeed.sources.daily_csv import publish_daily_csv, read_daily_csv
from tallyfeed.sources.storage import cut_lineage, new_work_dir
from tallyfeed.sources.tables import Tables
from tallyfeed.sources.versions import VersionedTable


class ResultsTable:
    """A feed's results at ``path``, one folder per day of column ``by``."""

    def __init__(self, spark: SparkSession, path: str, schema=CHANNEL_FEED, by: str = "txn_date"):
        self.table = VersionedTable(spark, path, schema, by)

    def read(self) -> DataFrame:
        return self.table.read()

    def days(self) -> set[dt.date]:
        """The days that have rows."""
        return {dt.date.fromisoformat(self.table.value_of(part)) for part in self.table.parts()}

    def create(self, rows: DataFrame) -> None:
        if self.table.exists():
            raise FileExistsError(self.table.path)
        self.table.commit(self.table.write(rows))

    def replace(self, rows: DataFrame, days: Iterable[dt.date]) -> None:
        """Put ``rows``, all of these days, in the place of what is stored for
        them. Days without new rows are left without any."""
        gone = {day.isoformat() for day in days}
        kept = [part for part in self.table.parts() if self.table.value_of(part) not in gone]
        self.table.commit(kept + self.table.write(rows))

    def replace_days(self, recomputed: DataFrame, first, last) -> None:
        """Replace every stored day from ``first`` to ``last`` by the rows of
        ``recomputed`` for those days (rows outside the span are ignored)."""
        first, last = as_date(first), as_date(last)
        rows = recomputed.where(F.col(self.table.by).between(F.lit(first), F.lit(last)))
        self.replace(rows, [day for day in self.days() if first <= day <= last])


def upsert_feed_results(
    spark: SparkSession, tables: Tables, table: ResultsTable, redo_start, redo_end
) -> DataFrame:
    """Recompute the digital feed for the redo span and merge it into the
    stored table by day; returns the whole table afterwards."""
    table.replace_days(digital_daily(tables.digital_txn, redo_start, redo_end), redo_start, redo_end)
    return table.read()


REPLACED_DAYS = "txn_date date, old_rows long, new_rows long, old_count long, new_count long"


def changed_days(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """The days on which two feed results differ as multisets of rows: rows and
    transactions of each. Equal rows are counted against each other over all
    columns (nulls are equal), in one shuffle of the result rows."""
    columns = fresh.columns
    sided = stored.select(*columns, F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        fresh.select(*columns, F.lit(0).alias("old"), F.lit(1).alias("new"))
    )
    rows = sided.groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    days = rows.groupBy("txn_date").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.coalesce(F.sum(F.col("old") * F.col("txn_count")), F.lit(0)).cast("long").alias("old_count"),
        F.coalesce(F.sum(F.col("new") * F.col("txn_count")), F.lit(0)).cast("long").alias("new_count"),
        F.bool_or(F.col("old") != F.col("new")).alias("differs"),
    )
    return days.where("differs").drop("differs")


def republish_changed_days(spark: SparkSession, table: ResultsTable, fresh: DataFrame, start, end) -> DataFrame:
    """Compare the stored results from ``start`` to ``end`` with freshly
    computed ones and replace the days that differ, in one step. Returns one
    row per replaced day; where nothing differs, nothing is written."""
    in_span = F.col("txn_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    fresh = cut_lineage(fresh.where(in_span))
    found = changed_days(table.read().where(in_span), fresh).collect()
    if found:
        days = [r.txn_date for r in found]
        table.replace(fresh.where(F.col("txn_date").isin(days)), days)
    return spark.createDataFrame(found, REPLACED_DAYS)


def publish_digital_csv(spark: SparkSession, tables: Tables, root: str, start=DEFAULT_START, end=DEFAULT_END):
    """Publish the digital feed as one CSV per day under ``root`` and read all
    the files back."""
    publish_daily_csv(digital_daily(tables.digital_txn, start, end), root, "digital")
    return read_daily_csv(spark, root, "digital", CHANNEL_FEED)


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("merchant_number", T.LongType(), True),
        T.StructField("merchant_name", T.StringType(), True),
        T.StructField("valid_from", T.DateType(), True),
        T.StructField("valid_to", T.DateType(), True),
        T.StructField("is_current", T.BooleanType(), True),
    ]
)


class MerchantHistoryTable:
    """The merchant name history stored at ``path``, split by ``is_current``.

    Closed intervals never change, so later snapshots add a version with the
    newly closed intervals and all open ones, which takes the place of the open
    ones before in one step. Closed intervals are neither read nor written
    again."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, HISTORY_SCHEMA, "is_current")

    def create(self, merchant_snapshot: DataFrame) -> None:
        if self.table.exists():
            raise FileExistsError(self.table.path)
        self.table.commit(self.table.write(merchant_history(merchant_snapshot)))

    def read(self) -> DataFrame:
        return self.table.read()

    def extend(self, new_snapshot: DataFrame) -> None:
        """Merge snapshots taken after the last stored day into the table; a
        snapshot merged before changes nothing."""
        closed = [part for part in self.table.parts() if self.table.value_of(part) == "false"]
        open_ = [part for part in self.table.parts() if part not in closed]
        last_day = self.read().agg(F.max("valid_to")).first()[0]
        if last_day is None:
            self.table.commit(self.table.write(merchant_history(new_snapshot)))
            return
        extended = extend_merchant_history(self.table.read(open_), new_snapshot, last_day)
        self.table.commit(closed + self.table.write(extended))


def store_merchant_history(spark: SparkSession, tables: Tables, path: str) -> DataFrame:
    """Build the merchant name history and store it as a table at ``path``."""
    table = MerchantHistoryTable(spark, path)
    table.create(tables.merchant_snapshot)
    return table.read()


def append_dry_run_records(
    spark: SparkSession, tables: Tables, history: RunHistory, run_date=DEFAULT_RUN_DATE, run_time: str = "10:00:00"
) -> DataFrame:
    """Append one record per feed of a planned run (outcome from a dry run)
    to the stored run history, by column name; returns the history."""
    run_date = as_date(run_date)
    runs = dry_run_all(spark, tables, run_date)
    records = spark.createDataFrame(
        [(r.feed, run_date, run_time, r.outcome) for r in runs], RUN_HISTORY
    ).select("outcome", "run_time", "feed", "run_date")
    history.append(records)
    return history.read()


# ---------------------------------------------------------------- jobs on a folder


def run_publish_daily_csv(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    root = new_work_dir(spark, "publish") + "/output"
    return publish_digital_csv(spark, Tables(spark, tables_dir), root, start, end)


def run_merchant_history_scd(spark, tables_dir):
    path = new_work_dir(spark, "merchant-history") + "/merchant_history"
    return store_merchant_history(spark, Tables(spark, tables_dir), path)


def run_run_history_append(spark, tables_dir, run_date=DEFAULT_RUN_DATE, run_time: str = "10:00:00"):
    tables = Tables(spark, tables_dir)
    history = RunHistory(spark, new_work_dir(spark, "run-history"))
    history.seed(tables.feed_run_history)
    return append_dry_run_records(spark, tables, history, run_date, run_time)
