"""Monitoring the feeds beyond the publish check: volume changes, a learned
volume gate, late-arrival forecasts, duplicate ids and bad dates.

Per-feed, per-day series are one row per day, so the windows over them are
bounded by the calendar. Everything that touches raw rows is an aggregate.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfeed.config import DEFAULT_END, DEFAULT_START, FEEDS, as_date
from tallyfeed.functions.columns import date_from_parts
from tallyfeed.operators.calendar import calendar
from tallyfeed.operators.filters import day_in_range
from tallyfeed.plans.channel_reports import invalid_dates
from tallyfeed.plans.feeds import agent_rows, branch_rows, card_candidates, digital_rows, snapshot_rows
from tallyfeed.sources.storage import new_work_dir
from tallyfeed.sources.tables import Tables, conform


def daily_totals(tables: Tables, feed: str, start, end) -> DataFrame:
    """A feed's transactions per day, counted without its keys and names: only
    one row per day and task is shuffled, for card feeds one per merchant."""
    counted = F.count(F.lit(1)).alias("total")
    if feed == "digital":
        return digital_rows(tables.digital_txn, start, end).where(F.col("response_code") == 0).groupBy("txn_date").agg(counted)
    if feed == "physical":
        rows = [branch_rows(t, start, end).select("txn_date") for t in (tables.branch_txn_a, tables.branch_txn_b)]
        return rows[0].unionAll(rows[1]).unionAll(agent_rows(tables.agent_txn, start, end).select("txn_date")).groupBy("txn_date").agg(counted)
    purchases = card_candidates(tables.debit_txn if feed == "debit_cnp" else tables.credit_txn, feed, start, end)
    register = snapshot_rows(tables.merchant_snapshot, start, end).withColumnRenamed("snap_date", "txn_date")
    key = ["txn_date", "merchant_id"]
    matched = purchases.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).join(register.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")), key)
    return matched.groupBy("txn_date").agg(F.sum(F.col("n") * F.col("copies")).alias("total"))


def daily_volumes(spark: SparkSession, tables: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Sum of txn_count per feed and calendar day of the range (0 without rows)."""
    totals = None
    for feed in FEEDS:
        t = daily_totals(tables, feed, start, end).withColumn("feed", F.lit(feed))
        totals = t if totals is None else totals.unionByName(t)
    grid = calendar(spark, start, end).select("txn_date", F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed"))
    return grid.join(totals, ["feed", "txn_date"], "left").select(
        "feed", "txn_date", F.coalesce("total", F.lit(0)).cast("long").alias("total")
    )


def volume_change_check(spark: SparkSession, tables: Tables, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Each feed's daily total next to the previous day's, flagging drops to
    below half (which the non-empty check lets through)."""
    volumes = daily_volumes(spark, tables, start, end)
    prev = F.lag("total").over(Window.partitionBy("feed").orderBy("txn_date"))
    return volumes.withColumn("previous_total", prev).select(
        "feed",
        "txn_date",
        "total",
        "previous_total",
        F.when(F.col("previous_total") != 0, F.col("total") / F.col("previous_total")).alias("change_ratio"),
        F.coalesce((F.col("previous_total") > 0) & (F.col("total") * 2 < F.col("previous_total")), F.lit(False)).alias(
            "flagged"
        ),
    )


def volume_forecast_gate(
    spark: SparkSession,
    tables: Tables,
    start=DEFAULT_START,
    end=DEFAULT_END,
    weeks: int = 4,
    min_history: int = 2,
    floor_ratio: float = 0.5,
) -> DataFrame:
    """Each feed's daily volume checked against what its past days predict
    (see :func:`forecast_gate`)."""
    return forecast_gate(daily_volumes(spark, tables, start, end), weeks, min_history, floor_ratio)


def forecast_gate(volumes: DataFrame, weeks: int = 4, min_history: int = 2, floor_ratio: float = 0.5) -> DataFrame:
    """Expected daily volume per feed learned from the same weekday of the
    previous ``weeks`` weeks (median, needing ``min_history`` past days), and
    a verdict: a day passes unless its total is below ``floor_ratio`` of the
    expectation. Without enough history any volume passes. A day without
    rows never passes and is not learned from. Input:
    one row per feed and calendar day (feed, txn_date, total)."""
    same_weekday = (
        Window.partitionBy("feed", F.dayofweek("txn_date")).orderBy("txn_date").rowsBetween(-weeks, -1)
    )
    # At most ``weeks`` past totals per day, so the list stays small.
    learned = volumes.select("*", F.array_sort(F.collect_list(F.when(F.col("total") > 0, F.col("total"))).over(same_weekday)).alias("_past"))
    n = F.size("_past")
    middle = (F.element_at("_past", ((n + 1) / 2).cast("int")) + F.element_at("_past", (n / 2 + 1).cast("int"))) / 2
    learned = learned.withColumn("history_days", n.cast("long")).withColumn(
        "_median", F.when(n > 0, middle.cast("double"))
    )
    expected = F.when(F.col("history_days") >= min_history, F.col("_median"))
    return learned.select(
        "feed",
        "txn_date",
        "total",
        expected.alias("expected"),
        (expected * floor_ratio).alias("lower_bound"),
        "history_days",
        ((F.col("total") > 0) & F.coalesce(F.col("total") >= expected * floor_ratio, F.lit(True))).alias("passed"),
    )


def late_share_forecast(
    digital_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END, lookback_days: int = 14, target: float = 0.99,
    max_lag: int = 7,
) -> DataFrame:
    """Per business day of successful digital rows: what share of them is
    loaded after the day, and after how many days ``target`` of them are there;
    both as observed in the end and as forecast when the day is over.

    A forecast for day d uses what was loaded by d alone. For each lag up to
    ``max_lag`` days, the last ``lookback_days`` days old enough to have
    reached it tell by how much a day grows at that age; the growth of all ages
    together gives the share still to come. Forecasts begin once there are days
    of every age."""
    start, end = as_date(start), as_date(end)
    d = conform(digital_txn, "digital_txn").where(
        (F.col("response_code") == 0) & day_in_range("txn_year", "txn_month", "txn_day", start, end)
    )
    d = d.withColumn("txn_date", date_from_parts("txn_year", "txn_month", "txn_day"))
    lag = F.datediff(date_from_parts("ingestion_year", "ingestion_month", "ingestion_day"), F.col("txn_date"))
    by_lag = d.groupBy("txn_date", F.greatest(lag, F.lit(0)).alias("lag")).agg(F.count(F.lit(1)).alias("n"))

    grown = Window.partitionBy("txn_date").orderBy("lag")
    observed = by_lag.withColumn("total", F.sum("n").over(Window.partitionBy("txn_date"))).withColumn("loaded", F.sum("n").over(grown))
    per_day = observed.groupBy("txn_date").agg(
        F.first("total").alias("rows_loaded"),
        F.sum(F.when(F.col("lag") > 0, F.col("n")).otherwise(0)).alias("late_rows"),
        F.min(F.when(F.col("loaded") >= F.col("total") * target, F.col("lag"))).alias("days_to_target"),
    )

    ages = calendar(digital_txn.sparkSession, start, end).select("txn_date", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    aged = ages.join(by_lag, ["txn_date", "lag"], "left").withColumn("loaded", F.coalesce(F.sum("n").over(grown), F.lit(0)))
    aged = aged.withColumn("before", F.lag("loaded").over(grown)).where("lag > 0")
    recent = Window.partitionBy("lag").orderBy(F.unix_date("txn_date")).rangeBetween(1 - lookback_days, 0)
    growth = F.ln(F.try_divide(F.sum("loaded").over(recent), F.sum("before").over(recent)))
    # A day's rows of some lag are known that many days later.
    known = aged.select(F.date_add("txn_date", F.col("lag")).alias("txn_date"), "lag", growth.alias("growth"))
    onwards = Window.partitionBy("txn_date").orderBy("lag").rowsBetween(0, Window.unboundedFollowing)
    waiting = F.when(F.sum("growth").over(onwards) > -math.log(target), F.col("lag")).otherwise(0)
    all_ages = F.count("growth") == max_lag
    forecasts = known.withColumn("waiting", waiting).groupBy("txn_date").agg(
        F.when(all_ages, 1 - F.exp(-F.sum("growth"))).alias("forecast_late_share"),
        F.when(all_ages, F.max("waiting")).alias("forecast_days_to_target"),
    )
    return per_day.join(forecasts, "txn_date", "left").select(
        "txn_date",
        "rows_loaded",
        "late_rows",
        (F.col("late_rows") / F.col("rows_loaded")).alias("late_share"),
        "days_to_target",
        "forecast_late_share",
        "forecast_days_to_target",
    )


def duplicate_txn_report(tables: Tables) -> DataFrame:
    """Per raw transaction table: rows, distinct non-null ids, ids seen more
    than once, and extra rows beyond one per id. Nothing is removed."""
    parts = []
    for name, id_col in (
        ("digital_txn", "txn_id"),
        ("branch_txn_a", "movement_id"),
        ("branch_txn_b", "movement_id"),
        ("agent_txn", "movement_id"),
        ("debit_txn", "txn_id"),
        ("credit_txn", "txn_id"),
    ):
        per_id = tables.read(name).groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_id.agg(
                F.sum("n").alias("row_count"),
                F.count("id").alias("distinct_ids"),
                F.count_if(F.col("id").isNotNull() & (F.col("n") > 1)).cast("long").alias("repeated_ids"),
                F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_rows"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        "distinct_ids",
        F.coalesce("repeated_ids", F.lit(0)).cast("long").alias("repeated_ids"),
        (
            F.coalesce("row_count", F.lit(0)) - F.col("distinct_ids") - F.coalesce("null_rows", F.lit(0))
        ).cast("long").alias("extra_rows"),
    )


def quarantine_invalid_dates(digital_txn: DataFrame, path: str) -> DataFrame:
    """Write digital rows with a missing or impossible business date, with
    the reason, to their own table at ``path`` and return what was written."""
    invalid_dates(digital_txn).write.mode("errorifexists").parquet(path)
    return digital_txn.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- jobs on a folder


def run_volume_change_check(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return volume_change_check(spark, Tables(spark, tables_dir), start, end)


def run_volume_forecast_gate(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return volume_forecast_gate(spark, Tables(spark, tables_dir), start, end)


def run_late_share_forecast(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return late_share_forecast(Tables(spark, tables_dir).digital_txn, start, end)


def run_duplicate_txn_report(spark, tables_dir):
    return duplicate_txn_report(Tables(spark, tables_dir))


def run_invalid_date_quarantine(spark, tables_dir):
    path = new_work_dir(spark, "quarantine") + "/digital_txn_invalid_dates"
    return quarantine_invalid_dates(Tables(spark, tables_dir).digital_txn, path)
