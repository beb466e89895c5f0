"""Reports on the card-not-present feeds, their candidates and the register.

A single merchant can carry a large share of all purchases. Purchases are
therefore aggregated per (day, merchant) before any join, so a join key has
one row per side; where rows must stay apart (quantiles) the join is salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfeed.config import DEBIT_NOT_PRESENT, DEFAULT_END, DEFAULT_START, PURCHASE_GROUP, as_date
from tallyfeed.functions.columns import date_from_int_key, date_from_parts, day_calendar, merchant_number, month_label
from tallyfeed.operators.calendar import calendar
from tallyfeed.operators.filters import in_range, int_key_bounds, period_bounds
from tallyfeed.operators.quality import day_verdicts, publishable
from tallyfeed.operators.skew import hot_key_salted_join
from tallyfeed.plans.merchants import merchant_history
from tallyfeed.plans.feeds import (
    card_candidates,
    credit_cnp_daily,
    debit_cnp_daily,
    snapshot_rows,
)
from tallyfeed.sources.tables import Tables, conform


def _register_keys(merchant_snapshot: DataFrame, start, end) -> DataFrame:
    """Distinct (day, merchant number) pairs of the register snapshots."""
    return (
        snapshot_rows(merchant_snapshot, start, end)
        .select(F.col("snap_date").alias("txn_date"), "merchant_id")
        .distinct()
    )


def _purchases_by_merchant(debit_txn: DataFrame, start, end) -> DataFrame:
    """Debit candidates aggregated per day and merchant number (NULL numbers
    kept as their own group): count and amount sum."""
    return (
        card_candidates(debit_txn, "debit_cnp", start, end)
        .groupBy("txn_date", "merchant_id")
        .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").alias("total_amount"))
    )


def cnp_merchant_code_daily(debit_txn, merchant_snapshot, start=DEFAULT_START, end=DEFAULT_END):
    """Debit card-not-present purchases per day and merchant number, kept when
    the day's register lists the merchant at least once and counted once
    however many times it is listed."""
    purchases = _purchases_by_merchant(debit_txn, start, end).where(F.col("merchant_id").isNotNull())
    kept = purchases.join(_register_keys(merchant_snapshot, start, end), ["txn_date", "merchant_id"], "left_semi")
    return kept.select(
        "txn_date",
        F.col("merchant_id").alias("merchant_number"),
        "txn_count",
        F.col("total_amount").cast("decimal(28,2)").alias("total_amount"),
    )


def debit_cnp_unmatched(debit_txn, merchant_snapshot, start=DEFAULT_START, end=DEFAULT_END):
    """Debit card-not-present purchases that match no merchant of the day's
    register (including unusable codes and days without snapshot), per day."""
    purchases = _purchases_by_merchant(debit_txn, start, end)
    lost = purchases.join(_register_keys(merchant_snapshot, start, end), ["txn_date", "merchant_id"], "left_anti")
    return lost.groupBy("txn_date").agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").cast("decimal(28,2)").alias("total_amount"),
    )


def _both_cards(debit_txn, credit_txn, merchant_snapshot, start, end) -> DataFrame:
    return (
        debit_cnp_daily(debit_txn, merchant_snapshot, start, end)
        .withColumn("card", F.lit("debit"))
        .unionByName(credit_cnp_daily(credit_txn, merchant_snapshot, start, end).withColumn("card", F.lit("credit")))
    )


def cnp_monthly_merchant_totals(debit_txn, credit_txn, merchant_snapshot, start=DEFAULT_START, end=DEFAULT_END):
    """Monthly count and value per merchant name, debit and credit apart."""
    return (
        _both_cards(debit_txn, credit_txn, merchant_snapshot, start, end)
        .groupBy(month_label("txn_date").alias("month"), "card", "merchant_name")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"),
        )
    )


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under a total order, with ``rank``.

    Ranking runs in two steps so that no task sorts a whole large group: each
    group is first cut to its top ``k`` within ``buckets`` hash slices of the
    rows, and only those candidates (at most ``k * buckets`` per group) are
    ranked again. The result is exact because the global top ``k`` lies in
    the union of the slices' top ``k``."""
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(buckets)))
    first = sliced.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k).drop("_slice", "_r")


def top_merchants_cnp(debit_txn, credit_txn, merchant_snapshot, start=DEFAULT_START, end=DEFAULT_END, k: int = 10):
    """Top ``k`` merchant names per month by card-not-present value, debit and
    credit together; ties by name in code-point order."""
    totals = (
        _both_cards(debit_txn, credit_txn, merchant_snapshot, start, end)
        .where(F.col("merchant_name").isNotNull())
        .groupBy(month_label("txn_date").alias("month"), "merchant_name")
        .agg(F.sum("total_amount").cast("decimal(38,2)").alias("total_amount"))
        .where(F.col("total_amount").isNotNull())
    )
    order = [F.col("total_amount").desc(), F.col("merchant_name").asc()]
    return top_per_group(totals, ["month"], order, k).select(
        "month", F.col("rank").cast("int").alias("rank"), "merchant_name", "total_amount"
    )


def card_cnp_combined_daily(debit_txn, credit_txn, merchant_snapshot, start=DEFAULT_START, end=DEFAULT_END):
    """Debit and credit counts and values side by side per day and merchant
    name; a side without a row for the day and name is NULL."""
    d = debit_cnp_daily(debit_txn, merchant_snapshot, start, end).select(
        "txn_date",
        F.col("merchant_name").alias("d_name"),
        F.col("txn_count").alias("debit_count"),
        F.col("total_amount").alias("debit_amount"),
    )
    c = credit_cnp_daily(credit_txn, merchant_snapshot, start, end).select(
        F.col("txn_date").alias("c_date"),
        F.col("merchant_name").alias("c_name"),
        F.col("txn_count").alias("credit_count"),
        F.col("total_amount").alias("credit_amount"),
    )
    joined = d.join(
        c, (F.col("txn_date") == F.col("c_date")) & F.col("d_name").eqNullSafe(F.col("c_name")), "full_outer"
    )
    return joined.select(
        F.coalesce("txn_date", "c_date").alias("txn_date"),
        F.when(F.col("txn_date").isNotNull(), F.col("d_name")).otherwise(F.col("c_name")).alias("merchant_name"),
        "debit_count",
        "debit_amount",
        "credit_count",
        "credit_amount",
    )


def cnp_share_of_purchases(debit_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily share of debit purchases made with the card not present, before
    any merchant matching."""
    start, end = as_date(start), as_date(end)
    t = conform(debit_txn, "debit_txn").where(
        (F.col("txn_group") == PURCHASE_GROUP)
        & int_key_bounds("date_key", start, end)
        & period_bounds(start, end, "year", "month")
    )
    dated = t.withColumn("txn_date", date_from_int_key("date_key")).where(
        in_range("txn_date", start, end)
        & (F.col("year") == F.year("txn_date"))
        & (F.col("month") == F.month("txn_date"))
    )
    return (
        dated.groupBy("txn_date")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count_if(F.col("environment") == DEBIT_NOT_PRESENT).cast("long").alias("cnp_purchases"),
        )
        .withColumn("cnp_share", F.col("cnp_purchases") / F.col("purchases"))
    )


def approx_amount_quantiles(
    debit_txn, merchant_snapshot, start=DEFAULT_START, end=DEFAULT_END, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 95th percentile of debit card-not-present amounts
    per merchant name, each (purchase, register row) match contributing once.

    Purchases stay row by row (each amount counts), so the join to the
    register spreads hot (day, merchant) keys over salt values by the
    transaction's own columns; the register side is one row per (day,
    merchant, name) with its number of copies, and each purchase is repeated
    only that many times. ``percentile_approx`` then
    aggregates partially on the map side, so a hot merchant name is merged
    from per-task sketches."""
    purchases = (
        card_candidates(debit_txn, "debit_cnp", start, end)
        .where(F.col("merchant_id").isNotNull())
        .select("txn_date", "merchant_id", "txn_id", "amount")
    )
    register = (
        snapshot_rows(merchant_snapshot, start, end)
        .groupBy(F.col("snap_date").alias("txn_date"), "merchant_id", "merchant_name")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    matched = hot_key_salted_join(purchases, register, ["txn_date", "merchant_id"], salt_of=["txn_id", "amount"])
    each_match = matched.select(
        "merchant_name",
        F.explode(F.array_repeat(F.col("amount").cast("double"), F.col("copies").cast("int"))).alias("amount"),
    )
    return each_match.groupBy("merchant_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.percentile_approx("amount", F.lit(0.5), accuracy).alias("p50"),
        F.percentile_approx("amount", F.lit(0.95), accuracy).alias("p95"),
    )


def approx_distinct_cnp_merchants(debit_txn, credit_txn, start=DEFAULT_START, end=DEFAULT_END, rsd: float = 0.01):
    """Per month and card type: the exact number of card-not-present
    candidates and a HyperLogLog++ estimate of distinct merchant numbers."""
    parts = []
    for card, feed, t in (("debit", "debit_cnp", debit_txn), ("credit", "credit_cnp", credit_txn)):
        parts.append(
            card_candidates(t, feed, start, end).select(
                month_label("txn_date").alias("month"), F.lit(card).alias("card"), "merchant_id"
            )
        )
    return (
        parts[0]
        .unionByName(parts[1])
        .groupBy("month", "card")
        .agg(
            F.count(F.lit(1)).alias("candidates"),
            F.approx_count_distinct("merchant_id", rsd).alias("approx_merchants"),
        )
    )


def merchant_code_quality(debit_txn, credit_txn, merchant_snapshot) -> DataFrame:
    """Card rows by the state of their merchant code: 'null', 'not_integer',
    'unknown' to every register snapshot, or 'known'. Rows are first counted
    per (table, merchant number, class) so a hot merchant is one row before
    the lookup against the register's distinct numbers."""
    parts = []
    for name, t in (("debit_txn", debit_txn), ("credit_txn", credit_txn)):
        code = conform(t, name)["merchant_code"]
        parts.append(
            conform(t, name).select(
                F.lit(name).alias("table_name"),
                merchant_number(code).alias("merchant_id"),
                F.when(code.isNull(), "null").when(merchant_number(code).isNull(), "not_integer").alias("pre"),
            )
        )
    counted = parts[0].unionByName(parts[1]).groupBy("table_name", "merchant_id", "pre").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    register = (
        conform(merchant_snapshot, "merchant_snapshot")
        .select(merchant_number("merchant_code").alias("merchant_id"))
        .where(F.col("merchant_id").isNotNull())
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    classed = counted.join(register, "merchant_id", "left").select(
        "table_name",
        F.coalesce("pre", F.when(F.col("listed"), "known").otherwise("unknown")).alias("code_class"),
        "row_count",
    )
    return classed.groupBy("table_name", "code_class").agg(F.sum("row_count").alias("row_count"))


def latest_snapshot_days(merchant_snapshot: DataFrame, end) -> DataFrame:
    """For each day up to ``end``, the latest day on or before it that has a
    register snapshot: one row per day (txn_date, snapshot_day)."""
    days = (
        conform(merchant_snapshot, "merchant_snapshot")
        .select(date_from_parts("ingestion_year", "ingestion_month", "ingestion_day").alias("snapshot_day"))
        .where(F.col("snapshot_day") <= F.lit(as_date(end)))
        .distinct()
    )
    following = F.lead("snapshot_day").over(Window.partitionBy(F.lit(1)).orderBy("snapshot_day"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(as_date(end)))
    return days.withColumn("until", until).select("snapshot_day", F.explode(day_calendar("snapshot_day", "until")).alias("txn_date"))


def named_by_history(purchases: DataFrame, history: DataFrame, snapshot_days: DataFrame) -> DataFrame:
    """Give each (day, merchant) purchase row the name that the latest snapshot
    on or before its day has. The join is on the merchant number, then that
    snapshot's day must lie within [valid_from, valid_to]; a merchant has one
    row per name change, so the join stays small per key. So days without a
    snapshot, in a gap or after the last one, keep their names."""
    intervals = history.select(
        F.col("merchant_number").alias("merchant_id"), "merchant_name", "valid_from", "valid_to"
    )
    joined = purchases.join(snapshot_days, "txn_date").join(intervals, "merchant_id")
    return joined.where(F.col("snapshot_day").between(F.col("valid_from"), F.col("valid_to")))


def debit_cnp_named_by_history(debit_txn, merchant_snapshot, start=DEFAULT_START, end=DEFAULT_END):
    """Debit card-not-present purchases per day and merchant name, naming each
    merchant by its register name history rather than by that day's snapshot,
    so days without a snapshot keep their purchases. Merchants outside every
    interval (unknown, or not yet or no longer listed) are dropped."""
    purchases = (
        card_candidates(debit_txn, "debit_cnp", start, end)
        .where(F.col("merchant_id").isNotNull())
        .groupBy("txn_date", "merchant_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount_sum"))
    )
    named = named_by_history(
        purchases, merchant_history(merchant_snapshot), latest_snapshot_days(merchant_snapshot, end)
    )
    return named.groupBy("txn_date", "merchant_name").agg(
        F.sum("n").alias("txn_count"),
        F.sum("amount_sum").cast("decimal(28,2)").alias("total_amount"),
    )


def publishable_prefix(spark: SparkSession, debit_txn, merchant_snapshot, start=DEFAULT_START, end=DEFAULT_END):
    """Days of the debit feed before the first day without rows."""
    verdicts = day_verdicts(
        calendar(spark, start, end), debit_cnp_daily(debit_txn, merchant_snapshot, start, end), check_channels=False
    )
    return publishable(verdicts).select("txn_date")


# ---------------------------------------------------------------- jobs on a folder


def run_cnp_merchant_code_daily(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    t = Tables(spark, tables_dir)
    return cnp_merchant_code_daily(t.debit_txn, t.merchant_snapshot, start, end)


def run_debit_cnp_unmatched(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    t = Tables(spark, tables_dir)
    return debit_cnp_unmatched(t.debit_txn, t.merchant_snapshot, start, end)


def run_cnp_monthly_merchant_totals(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    t = Tables(spark, tables_dir)
    return cnp_monthly_merchant_totals(t.debit_txn, t.credit_txn, t.merchant_snapshot, start, end)


def run_top_merchants_cnp(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    t = Tables(spark, tables_dir)
    return top_merchants_cnp(t.debit_txn, t.credit_txn, t.merchant_snapshot, start, end)


def run_card_cnp_combined_daily(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    t = Tables(spark, tables_dir)
    return card_cnp_combined_daily(t.debit_txn, t.credit_txn, t.merchant_snapshot, start, end)


def run_cnp_share_of_purchases(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return cnp_share_of_purchases(Tables(spark, tables_dir).debit_txn, start, end)


def run_approx_amount_quantiles(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    t = Tables(spark, tables_dir)
    return approx_amount_quantiles(t.debit_txn, t.merchant_snapshot, start, end)


def run_approx_distinct_cnp_merchants(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    t = Tables(spark, tables_dir)
    return approx_distinct_cnp_merchants(t.debit_txn, t.credit_txn, start, end)


def run_merchant_code_quality(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return merchant_code_quality(t.debit_txn, t.credit_txn, t.merchant_snapshot)


def run_publishable_prefix(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    t = Tables(spark, tables_dir)
    return publishable_prefix(spark, t.debit_txn, t.merchant_snapshot, start, end)


def run_debit_cnp_named_by_history(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    t = Tables(spark, tables_dir)
    return debit_cnp_named_by_history(t.debit_txn, t.merchant_snapshot, start, end)
