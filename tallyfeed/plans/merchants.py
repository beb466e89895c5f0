"""The merchant register: snapshot coverage, duplicates and name history.

The register arrives as a full copy per day. A merchant is identified by its
code read as a 64-bit integer (so '0012' and '12' are one merchant), and its
name on a day is the least non-NULL name among its rows that day.

Windows here are partitioned by merchant (at most one row per snapshot day
each) or run over the list of snapshot days, whose size is bounded by the
calendar, not by the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfeed.config import DEFAULT_END, DEFAULT_START, as_date
from tallyfeed.functions.columns import date_from_parts, merchant_number
from tallyfeed.operators.calendar import calendar
from tallyfeed.operators.filters import day_in_range, period_after
from tallyfeed.sources.tables import Tables, conform


def register_rows(merchant_snapshot: DataFrame) -> DataFrame:
    """Register rows with ``snap_date`` (from the three ingestion parts) and
    ``merchant_id``; rows without a real snapshot date are dropped."""
    s = conform(merchant_snapshot, "merchant_snapshot")
    return s.withColumn(
        "snap_date", date_from_parts("ingestion_year", "ingestion_month", "ingestion_day")
    ).where(F.col("snap_date").isNotNull()).withColumn("merchant_id", merchant_number("merchant_code"))


def daily_names(merchant_snapshot: DataFrame) -> DataFrame:
    """One row per snapshot day and merchant: its name that day and the number
    of distinct code spellings it is listed under."""
    return (
        register_rows(merchant_snapshot)
        .where(F.col("merchant_id").isNotNull())
        .groupBy("snap_date", "merchant_id")
        .agg(
            F.min("merchant_name").alias("merchant_name"),
            F.count_distinct("merchant_code").alias("code_spellings"),
        )
    )


def snapshot_days(merchant_snapshot: DataFrame) -> DataFrame:
    """Every day with at least one register row, numbered 1, 2, 3 in order,
    with ``is_last`` on the latest one."""
    days = register_rows(merchant_snapshot).select("snap_date").distinct()
    order = Window.orderBy("snap_date")
    return days.select(
        "snap_date",
        F.row_number().over(order).alias("day_idx"),
        F.lead("snap_date").over(order).isNull().alias("is_last"),
    )


def snapshot_coverage(spark: SparkSession, merchant_snapshot: DataFrame, start=DEFAULT_START, end=DEFAULT_END):
    """For every calendar day of the range: how many register rows its
    snapshot holds and how many distinct merchant numbers (0 if none)."""
    s = conform(merchant_snapshot, "merchant_snapshot").where(
        day_in_range("ingestion_year", "ingestion_month", "ingestion_day", as_date(start), as_date(end))
    )
    rows = (
        s.withColumn("snap_date", date_from_parts("ingestion_year", "ingestion_month", "ingestion_day"))
        .where(F.col("year") == F.col("ingestion_year"))
        .groupBy("snap_date")
        .agg(
            F.count(F.lit(1)).alias("snapshot_rows"),
            F.count_distinct(merchant_number("merchant_code")).alias("distinct_merchants"),
        )
    )
    days = calendar(spark, start, end, "snap_date")
    return days.join(rows, "snap_date", "left").select(
        F.col("snap_date").alias("snapshot_date"),
        F.coalesce("snapshot_rows", F.lit(0)).cast("long").alias("snapshot_rows"),
        F.coalesce("distinct_merchants", F.lit(0)).cast("long").alias("distinct_merchants"),
    )


def snapshot_duplicate_codes(merchant_snapshot: DataFrame) -> DataFrame:
    """Merchants listed more than once in a day's snapshot (exact copies or
    different spellings of the number), with the distinct names among them."""
    return (
        register_rows(merchant_snapshot)
        .where(F.col("merchant_id").isNotNull())
        .groupBy("snap_date", "merchant_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("merchant_name").alias("distinct_names"))
        .where(F.col("copies") > 1)
        .select(
            F.col("snap_date").alias("snapshot_date"),
            F.col("merchant_id").alias("merchant_number"),
            "copies",
            "distinct_names",
        )
    )


def current_merchants(merchant_snapshot: DataFrame) -> DataFrame:
    """Every merchant of the latest snapshot with its name that day and the
    number of code spellings it has that day."""
    # One value, so that the scan below reads the latest snapshot alone.
    latest = register_rows(merchant_snapshot).agg(F.max("snap_date")).first()[0]
    parts = (latest.year, latest.month, latest.day) if latest else (None, None, None)
    year, month, day = (F.col(f"ingestion_{part}") == value for part, value in zip(("year", "month", "day"), parts))
    return daily_names(merchant_snapshot.where(year & month & day)).select(
        F.col("merchant_id").alias("merchant_number"), "merchant_name", "code_spellings"
    )


def merchant_name_changes(merchant_snapshot: DataFrame) -> DataFrame:
    """Days on which a merchant's name differs from its name on the latest
    earlier snapshot where it appeared (NULL equals NULL, differs from text)."""
    names = daily_names(merchant_snapshot)
    w = Window.partitionBy("merchant_id").orderBy("snap_date")
    with_prev = names.select(
        "merchant_id",
        "snap_date",
        "merchant_name",
        F.lag("snap_date").over(w).alias("prev_date"),
        F.lag("merchant_name").over(w).alias("old_name"),
    )
    return with_prev.where(
        F.col("prev_date").isNotNull() & ~F.col("old_name").eqNullSafe(F.col("merchant_name"))
    ).select(
        F.col("merchant_id").alias("merchant_number"),
        F.col("snap_date").alias("change_date"),
        "old_name",
        F.col("merchant_name").alias("new_name"),
    )


def _islands(rows: DataFrame) -> DataFrame:
    """Group per-merchant daily rows (merchant_id, day_idx, snap_date,
    merchant_name, is_last, valid_from) into runs of consecutive snapshot
    days with one name; ``valid_from`` of a run's first row, when set, is
    inherited (an interval carried over from an earlier build)."""
    w = Window.partitionBy("merchant_id").orderBy("day_idx")
    starts = (
        F.lag("day_idx").over(w).isNull()
        | (F.lag("day_idx").over(w) != F.col("day_idx") - 1)
        | ~F.lag("merchant_name").over(w).eqNullSafe(F.col("merchant_name"))
    )
    numbered = rows.withColumn("_start", starts.cast("int")).withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("merchant_id", "_run").agg(
        F.first("merchant_name", ignorenulls=False).alias("merchant_name"),
        F.coalesce(F.min("valid_from"), F.min("snap_date")).alias("valid_from"),
        F.max("snap_date").alias("valid_to"),
        F.max("is_last").alias("is_current"),
    ).select(
        F.col("merchant_id").alias("merchant_number"), "merchant_name", "valid_from", "valid_to", "is_current"
    )


def merchant_history(merchant_snapshot: DataFrame) -> DataFrame:
    """Name history as validity intervals: one row per merchant and longest
    run of consecutive snapshot days with the same name. Days without any
    snapshot are skipped; absence from an existing snapshot ends a run.
    ``is_current`` marks runs that reach the latest snapshot day."""
    days = snapshot_days(merchant_snapshot)
    names = daily_names(merchant_snapshot).join(days, "snap_date")
    return _islands(names.withColumn("valid_from", F.lit(None).cast("date")))


def extend_merchant_history(history: DataFrame, new_snapshot: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """Extend a stored history with snapshots taken after its last day, which
    has to be given if ``history`` holds the open intervals alone.

    Closed intervals are kept as they are. Each open interval re-enters as
    one row on the old last day, keeping its ``valid_from``; together with
    the new days' names it is regrouped, so it is extended when the merchant
    keeps its name on the next snapshot day, and closed otherwise, while new
    names and new merchants open intervals. The result equals a build over
    all snapshots."""
    spark = history.sparkSession
    last_old = last_day or history.agg(F.max("valid_to")).first()[0]
    new_rows = register_rows(
        conform(new_snapshot, "merchant_snapshot").where(
            period_after(last_old, "ingestion_year", "ingestion_month", "ingestion_day")
        )
    ).where(F.col("snap_date") > F.lit(last_old))
    new_days = new_rows.select("snap_date").distinct()
    order = Window.orderBy("snap_date")
    days = (
        new_days.unionByName(spark.createDataFrame([(last_old,)], "snap_date date"))
        .select(
            "snap_date",
            F.row_number().over(order).alias("day_idx"),
            F.lead("snap_date").over(order).isNull().alias("is_last"),
        )
    )
    new_names = (
        new_rows.where(F.col("merchant_id").isNotNull())
        .groupBy("snap_date", "merchant_id")
        .agg(F.min("merchant_name").alias("merchant_name"))
        .withColumn("valid_from", F.lit(None).cast("date"))
    )
    carried = history.where("is_current").select(
        F.col("merchant_number").alias("merchant_id"),
        F.col("valid_to").alias("snap_date"),
        "merchant_name",
        "valid_from",
    )
    regrouped = _islands(carried.unionByName(new_names).join(days, "snap_date"))
    return history.where(~F.col("is_current")).unionByName(regrouped)


# ---------------------------------------------------------------- jobs on a folder


def run_snapshot_coverage(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return snapshot_coverage(spark, Tables(spark, tables_dir).merchant_snapshot, start, end)


def run_snapshot_duplicate_codes(spark, tables_dir):
    return snapshot_duplicate_codes(Tables(spark, tables_dir).merchant_snapshot)


def run_current_merchants(spark, tables_dir):
    return current_merchants(Tables(spark, tables_dir).merchant_snapshot)


def run_merchant_name_changes(spark, tables_dir):
    return merchant_name_changes(Tables(spark, tables_dir).merchant_snapshot)
