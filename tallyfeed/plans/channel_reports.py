"""Reports on the digital and physical feeds and on their raw rows.

All of them are aggregates over whole tables; per-day shares and totals are
computed by joining per-day aggregates (one row per day) back to the rows,
so no single task ever holds all of a day's rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfeed.config import AGENT_TAG, BRANCH_TAG, DEFAULT_END, DEFAULT_START, KNOWN_CHANNELS, as_date
from tallyfeed.functions.columns import (
    daily_output_path,
    date_from_parts,
    trim_spaces,
)
from tallyfeed.operators.calendar import calendar
from tallyfeed.operators.dated_sql import dated_sql
from tallyfeed.operators.filters import in_range, period_bounds
from tallyfeed.operators.quality import day_verdicts
from tallyfeed.plans.feeds import agent_rows, branch_rows, digital_daily, digital_rows, physical_daily
from tallyfeed.sources.tables import Tables, conform


def digital_response_rate(digital_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Success rate per day and trimmed channel over the rows the digital feed
    considers (same-day ingestion), before the response test."""
    rows = digital_rows(digital_txn, start, end)
    return (
        rows.groupBy("txn_date", trim_spaces("channel").alias("channel"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("response_code") == 0).cast("long").alias("succeeded"),
        )
        .withColumn("success_rate", F.col("succeeded") / F.col("attempts"))
    )


def _day_totals(result: DataFrame, name: str = "day_total") -> DataFrame:
    return result.groupBy("txn_date").agg(F.sum("txn_count").alias(name))


def _channel_counts(rows: DataFrame, channel: Column) -> DataFrame:
    """Rows per day and channel, without their keys."""
    return rows.groupBy("txn_date", channel.alias("channel")).agg(F.count(F.lit(1)).alias("txn_count"))


def channel_monthly_report(
    digital_txn: DataFrame, branch_a: DataFrame, branch_b: DataFrame, agent: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Monthly transactions of the digital and the physical channels side by
    side: each channel's share of its month, and its growth since the month
    before (null where it has no row then)."""
    daily = [
        ("digital", _channel_counts(digital_rows(digital_txn, start, end).where(F.col("response_code") == 0), trim_spaces("channel"))),
        ("physical", _channel_counts(branch_rows(branch_a, start, end), F.lit(BRANCH_TAG))),
        ("physical", _channel_counts(branch_rows(branch_b, start, end), F.lit(BRANCH_TAG))),
        ("physical", _channel_counts(agent_rows(agent, start, end), F.lit(AGENT_TAG))),
    ]
    stacked = reduce(DataFrame.unionByName, [counts.withColumn("channel_group", F.lit(group)) for group, counts in daily])
    monthly = stacked.groupBy(F.trunc("txn_date", "month").alias("month"), "channel_group", "channel").agg(
        F.sum("txn_count").alias("txn_count")
    )
    # One row per month and channel, so the windows stay small.
    earlier = Window.partitionBy("channel_group", "channel").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    reported = monthly.withColumn("previous_count", F.when(follows, F.lag("txn_count").over(earlier)))
    return reported.select(
        "month",
        "channel_group",
        "channel",
        "txn_count",
        (F.col("txn_count") / F.sum("txn_count").over(Window.partitionBy("month"))).alias("share"),
        "previous_count",
        (F.col("txn_count") / F.col("previous_count") - 1).alias("growth"),
    )


def digital_channel_mix(digital_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Each channel's daily count of successful transactions and its share of
    the day's total."""
    by_channel = _channel_counts(digital_rows(digital_txn, start, end).where(F.col("response_code") == 0), trim_spaces("channel"))
    return by_channel.join(_day_totals(by_channel), "txn_date").select(
        "txn_date", "channel", "txn_count", (F.col("txn_count") / F.col("day_total")).alias("share")
    )


def physical_channel_totals(branch_a, branch_b, agent, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Daily totals for branches (both systems added) and banking agents, with
    the number of distinct keys."""
    return (
        physical_daily(branch_a, branch_b, agent, start, end)
        .groupBy("txn_date", "channel")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.count_distinct("txn_key").alias("keys"),
        )
    )


def txn_key_moving_average(digital_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Seven-day moving average (days d-6..d, missing days as 0) of each
    channel and key's daily count. The window partitions by channel and key,
    so each task sees at most one row per day of the range per key."""
    daily = digital_daily(digital_txn, start, end)
    w = (
        Window.partitionBy("channel", "txn_key")
        .orderBy(F.unix_date("txn_date"))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("avg_7d", F.sum("txn_count").over(w) / F.lit(7.0))


def hot_txn_keys(digital_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Keys that carry at least one percent of their day's counted
    transactions, with the day total and their share."""
    daily = digital_daily(digital_txn, start, end)
    return (
        daily.join(_day_totals(daily), "txn_date")
        .where(F.col("txn_count") * 100 >= F.col("day_total"))
        .select(
            "txn_date",
            "channel",
            "txn_key",
            "txn_count",
            F.col("day_total").cast("long").alias("day_total"),
            (F.col("txn_count") / F.col("day_total")).alias("share"),
        )
    )


def approx_distinct_digital_keys(
    digital_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END, rsd: float = 0.01
) -> DataFrame:
    """Per day: exact number of digital result rows and a HyperLogLog++
    estimate of distinct non-null keys (relative standard deviation ``rsd``)."""
    return (
        digital_daily(digital_txn, start, end)
        .groupBy("txn_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.approx_count_distinct("txn_key", rsd).alias("approx_keys"),
        )
    )


def quality_gate(spark: SparkSession, digital_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END):
    """Verdict for every calendar day of the digital feed: pass, empty or no
    known channel, with the day's row count."""
    days = calendar(spark, start, end)
    return day_verdicts(days, digital_daily(digital_txn, start, end), check_channels=True)


def daily_output_manifest(digital_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """The file each day of the digital feed is published to, with its row count."""
    return (
        digital_daily(digital_txn, start, end)
        .groupBy("txn_date")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            F.lit("digital").alias("feed"),
            "txn_date",
            daily_output_path("digital", "txn_date").alias("path"),
            "row_count",
        )
    )


def null_profile(digital_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Per day, the number of digital result rows with a NULL in each output
    column, one row per day and column. A report only; it never rejects."""
    daily = digital_daily(digital_txn, start, end)
    cols = daily.columns
    counts = daily.groupBy(F.col("txn_date").alias("day")).agg(
        *[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in cols]
    )
    return counts.unpivot("day", cols, "column_name", "null_count").select(
        F.col("day").alias("txn_date"), "column_name", "null_count"
    )


def channel_values(digital_txn: DataFrame) -> DataFrame:
    """Inventory of raw channel values (exact, NULL as its own value): trimmed
    form, whether it is a known channel, and how many rows carry it."""
    d = conform(digital_txn, "digital_txn")
    return (
        d.groupBy(F.col("channel").alias("channel_raw"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(
            "channel_raw",
            trim_spaces("channel_raw").alias("trimmed"),
            F.coalesce(trim_spaces("channel_raw").isin(*KNOWN_CHANNELS), F.lit(False)).alias("known"),
            "row_count",
        )
    )


def _valid_business_date(df: DataFrame) -> DataFrame:
    return df.withColumn("txn_date", date_from_parts("txn_year", "txn_month", "txn_day")).where(
        F.col("txn_date").isNotNull()
    )


def late_ingestion_report(digital_txn: DataFrame) -> DataFrame:
    """Rows per business date and load lag in days (0 = loaded on the day)."""
    d = _valid_business_date(conform(digital_txn, "digital_txn"))
    ingested = date_from_parts("ingestion_year", "ingestion_month", "ingestion_day")
    return d.groupBy(
        "txn_date", F.datediff(ingested, F.col("txn_date")).alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("row_count"))


def restatement_check(spark, digital_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END):
    """Per day of the range: successful rows loaded on the day (what the feed
    counts), successful rows loaded at any time, and the difference."""
    start, end = as_date(start), as_date(end)
    d = conform(digital_txn, "digital_txn").where(
        period_bounds(start, end, "txn_year", "txn_month", "txn_day") & (F.col("response_code") == 0)
    )
    d = _valid_business_date(d).where(in_range("txn_date", start, end))
    ingested = date_from_parts("ingestion_year", "ingestion_month", "ingestion_day")
    per_day = d.groupBy("txn_date").agg(
        F.count_if(ingested == F.col("txn_date")).cast("long").alias("same_day"),
        F.count(F.lit(1)).alias("all_loaded"),
    )
    out = calendar(spark, start, end).join(per_day, "txn_date", "left")
    same = F.coalesce("same_day", F.lit(0)).cast("long")
    every = F.coalesce("all_loaded", F.lit(0)).cast("long")
    return out.select("txn_date", same.alias("same_day"), every.alias("all_loaded"), (every - same).alias("late"))


def invalid_dates(digital_txn: DataFrame) -> DataFrame:
    """Digital rows whose business date is missing or impossible, unchanged,
    with the reason ('missing' or 'impossible')."""
    d = conform(digital_txn, "digital_txn")
    missing = F.col("txn_year").isNull() | F.col("txn_month").isNull() | F.col("txn_day").isNull()
    impossible = date_from_parts("txn_year", "txn_month", "txn_day").isNull()
    return d.where(missing | impossible).withColumn(
        "reason", F.when(missing, "missing").otherwise("impossible")
    )


def physical_late_rows(branch_a: DataFrame, branch_b: DataFrame, agent: DataFrame) -> DataFrame:
    """Movements with a real business date loaded in another year than that
    date's year, which the physical feed drops; per table and date."""
    parts = []
    for name, df in (("branch_txn_a", branch_a), ("branch_txn_b", branch_b), ("agent_txn", agent)):
        t = _valid_business_date(conform(df, name)).where(F.col("ingestion_year") != F.col("txn_year"))
        parts.append(t.select(F.lit(name).alias("table_name"), "txn_date"))
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.groupBy("table_name", "txn_date").agg(F.count(F.lit(1)).alias("row_count"))


def digital_one_day(spark: SparkSession, digital_txn: DataFrame, year: str, month: str, day: str):
    """The digital feed's dated query for one day given as zero-padded text.

    The statement is parameterised SQL; the parts are bound as named
    parameters, never pasted into the text. A month written '1' rather than
    '01' names no day and gives no rows."""
    return dated_sql(spark, DIGITAL_ONE_DAY_STATEMENT, year, month, day, digital_txn=conform(digital_txn, "digital_txn"))


# The digital feed for one day given as 'yyyy', 'MM' and 'dd' text. The day is
# valid only when all three are zero-padded digits naming a real date. Braces
# are doubled because the table is substituted into the text by name.
DIGITAL_ONE_DAY_STATEMENT = """
SELECT try_to_date(concat(:year, '-', :month, '-', :day), 'yyyy-MM-dd') AS txn_date,
       trim(t.channel) AS channel,
       trim(concat(trim(t.channel), CAST(t.txn_code AS STRING), t.device)) AS txn_key,
       count(1) AS txn_count
FROM {digital_txn} t
WHERE :year RLIKE '^[0-9]{{4}}$' AND :month RLIKE '^[0-9]{{2}}$' AND :day RLIKE '^[0-9]{{2}}$'
  AND try_to_date(concat(:year, '-', :month, '-', :day), 'yyyy-MM-dd') IS NOT NULL
  AND t.txn_year = TRY_CAST(:year AS INT)
  AND t.txn_month = TRY_CAST(:month AS INT)
  AND t.txn_day = TRY_CAST(:day AS INT)
  AND t.ingestion_year = TRY_CAST(:year AS INT)
  AND t.ingestion_month = TRY_CAST(:month AS INT)
  AND t.ingestion_day = TRY_CAST(:day AS INT)
  AND t.response_code = 0
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------- jobs on a folder


def run_digital_response_rate(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return digital_response_rate(Tables(spark, tables_dir).digital_txn, start, end)


def run_channel_monthly_report(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    t = Tables(spark, tables_dir)
    return channel_monthly_report(t.digital_txn, t.branch_txn_a, t.branch_txn_b, t.agent_txn, start, end)


def run_digital_channel_mix(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return digital_channel_mix(Tables(spark, tables_dir).digital_txn, start, end)


def run_physical_channel_totals(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    t = Tables(spark, tables_dir)
    return physical_channel_totals(t.branch_txn_a, t.branch_txn_b, t.agent_txn, start, end)


def run_txn_key_moving_average(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return txn_key_moving_average(Tables(spark, tables_dir).digital_txn, start, end)


def run_hot_txn_keys(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return hot_txn_keys(Tables(spark, tables_dir).digital_txn, start, end)


def run_approx_distinct_digital_keys(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return approx_distinct_digital_keys(Tables(spark, tables_dir).digital_txn, start, end)


def run_quality_gate(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return quality_gate(spark, Tables(spark, tables_dir).digital_txn, start, end)


def run_daily_output_manifest(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return daily_output_manifest(Tables(spark, tables_dir).digital_txn, start, end)


def run_null_profile(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return null_profile(Tables(spark, tables_dir).digital_txn, start, end)


def run_channel_values(spark, tables_dir):
    return channel_values(Tables(spark, tables_dir).digital_txn)


def run_late_ingestion_report(spark, tables_dir):
    return late_ingestion_report(Tables(spark, tables_dir).digital_txn)


def run_restatement_check(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return restatement_check(spark, Tables(spark, tables_dir).digital_txn, start, end)


def run_physical_late_rows(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return physical_late_rows(t.branch_txn_a, t.branch_txn_b, t.agent_txn)


def run_digital_one_day(spark, tables_dir, year: str = "2024", month: str = "01", day: str = "15"):
    return digital_one_day(spark, Tables(spark, tables_dir).digital_txn, year, month, day)
