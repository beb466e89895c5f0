"""The four feed queries, each over a whole range of business days.

Each query answers every day of ``[start, end]`` in one plan: one scan with
literal bounds pushed into the reader, row-wise equality tests that keep the
per-day meaning (a row counts only for the day its columns agree on), and
one aggregation. Running it for a range gives exactly the union of running
it for each day alone.

digital      rows with response 0, ingested on their own business day,
             counted by day, trimmed channel and channel/code/device key
physical     accepted customer operations of two branch systems plus
             completed banking-agent operations, counted by day and
             tagged code; the three aggregates are stacked, never merged
debit_cnp /  card-not-present purchases joined to the same day's merchant
credit_cnp   register snapshot, counted and summed by merchant name
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.config import (
    AGENT_TAG,
    BRANCH_TAG,
    CREDIT_NOT_PRESENT,
    DEBIT_NOT_PRESENT,
    DEFAULT_END,
    DEFAULT_START,
    PURCHASE_GROUP,
    as_date,
)
from tallyfeed.functions.columns import (
    date_from_parts,
    digital_txn_key,
    merchant_number,
    trim_spaces,
    wrapped_txn_key,
)
from tallyfeed.operators.filters import (
    day_in_range,
    int_key_bounds,
    period_bounds,
    text_key_bounds,
)
from tallyfeed.schemas import CARD_FEED, CHANNEL_FEED
from tallyfeed.sources.tables import Tables, conform

CARD_LABELS = {"debit_cnp": DEBIT_NOT_PRESENT, "credit_cnp": CREDIT_NOT_PRESENT}


# ---------------------------------------------------------------- digital


def digital_rows(digital_txn: DataFrame, start, end) -> DataFrame:
    """Digital rows that belong to a day of the range: business date parts and
    ingestion partition agree and form a real date in the range. No response
    test. Adds ``txn_date``."""
    start, end = as_date(start), as_date(end)
    d = conform(digital_txn, "digital_txn")
    same_day = (
        (F.col("txn_year") == F.col("ingestion_year"))
        & (F.col("txn_month") == F.col("ingestion_month"))
        & (F.col("txn_day") == F.col("ingestion_day"))
    )
    kept = d.where(day_in_range("ingestion_year", "ingestion_month", "ingestion_day", start, end) & same_day)
    return kept.withColumn("txn_date", date_from_parts("txn_year", "txn_month", "txn_day"))


def digital_daily(digital_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Successful digital transactions per day, trimmed channel and key.

    The key is trimmed channel + code + device with no separator; a NULL part
    makes the key NULL and such rows form one group per day and channel."""
    rows = digital_rows(digital_txn, start, end).where(F.col("response_code") == 0)
    return rows.groupBy(
        "txn_date",
        trim_spaces("channel").alias("channel"),
        digital_txn_key("channel", "txn_code", "device").alias("txn_key"),
    ).agg(F.count(F.lit(1)).alias("txn_count"))


# ---------------------------------------------------------------- physical


def _movement_rows(df: DataFrame, start: dt.date, end: dt.date, accepted) -> DataFrame:
    """Movements whose business date is a real day of the range and whose
    load year and partition year both equal the business year."""
    kept = df.where(
        day_in_range("txn_year", "txn_month", "txn_day", start, end)
        & period_bounds(start, end, "year")
        & period_bounds(start, end, "ingestion_year")
        & accepted
        & (F.col("ingestion_year") == F.col("txn_year"))
        & (F.col("year") == F.col("txn_year"))
    )
    return kept.withColumn("txn_date", date_from_parts("txn_year", "txn_month", "txn_day"))


def _tagged_counts(rows: DataFrame, tag: str) -> DataFrame:
    return rows.groupBy("txn_date", wrapped_txn_key(tag, "txn_code").alias("txn_key")).agg(
        F.count(F.lit(1)).alias("txn_count")
    ).select("txn_date", F.lit(tag).alias("channel"), "txn_key", "txn_count")


def branch_rows(branch_txn: DataFrame, start, end) -> DataFrame:
    """Accepted customer operations (type 0 or 1) of one branch system, with
    ``txn_date``."""
    b = conform(branch_txn, "branch_txn_a")
    accepted = F.col("txn_type").isin(0, 1) & (F.col("accept_code") == 1)
    return _movement_rows(b, as_date(start), as_date(end), accepted)


def agent_rows(agent_txn: DataFrame, start, end) -> DataFrame:
    """Completed banking-agent operations (status 1), with ``txn_date``."""
    a = conform(agent_txn, "agent_txn")
    return _movement_rows(a, as_date(start), as_date(end), F.col("status") == 1)


def branch_daily(branch_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One branch system's counted operations per day and code, tagged ``SUC``."""
    return _tagged_counts(branch_rows(branch_txn, start, end), BRANCH_TAG)


def agent_daily(agent_txn: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Completed banking-agent operations per day and code, tagged ``CB``."""
    return _tagged_counts(agent_rows(agent_txn, start, end), AGENT_TAG)


def physical_daily(
    branch_a: DataFrame, branch_b: DataFrame, agent: DataFrame, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Both branch systems and the agent network, aggregated separately and
    stacked: a day and key present in both branch tables gives two rows."""
    return (
        branch_daily(branch_a, start, end)
        .unionByName(branch_daily(branch_b, start, end))
        .unionByName(agent_daily(agent, start, end))
    )


# ---------------------------------------------------------------- cards


def card_candidates(card_txn: DataFrame, feed: str, start, end) -> DataFrame:
    """Card-not-present purchases of a day of the range.

    Group and environment are compared exactly (each card system spells
    'not present' its own way); the date key must name a real day of the
    range and the processing period (year, month) must be that day's month.
    Adds ``txn_date`` and ``merchant_id`` (the code as a 64-bit integer)."""
    start, end = as_date(start), as_date(end)
    table = "debit_txn" if feed == "debit_cnp" else "credit_txn"
    t = conform(card_txn, table)
    if feed == "debit_cnp":
        bounds, key = int_key_bounds("date_key", start, end), F.col("date_key").cast("long")
    else:
        bounds = text_key_bounds("date_key", start, end)
        key = F.when(F.col("date_key").rlike(r"^[0-9]{8}\z"), F.col("date_key").try_cast("long"))
    y, m, dd = (key / 10000).cast("int"), ((key / 100).cast("long") % 100).cast("int"), (key % 100).cast("int")
    kept = t.where(
        (F.col("txn_group") == PURCHASE_GROUP)
        & (F.col("environment") == CARD_LABELS[feed])
        & bounds
        & period_bounds(start, end, "year", "month")
        & day_in_range(y, m, dd, start, end)
        & (F.col("year") == y)
        & (F.col("month") == m)
    )
    return kept.withColumn("txn_date", date_from_parts(y, m, dd)).withColumn(
        "merchant_id", merchant_number("merchant_code")
    )


def snapshot_rows(merchant_snapshot: DataFrame, start, end) -> DataFrame:
    """Merchant register rows of the snapshots taken on days of the range (all
    four partition parts equal the day), with ``snap_date`` and
    ``merchant_id``; rows whose code is not a whole number are dropped."""
    start, end = as_date(start), as_date(end)
    s = conform(merchant_snapshot, "merchant_snapshot")
    kept = s.where(
        day_in_range("ingestion_year", "ingestion_month", "ingestion_day", start, end)
        & period_bounds(start, end, "year")
        & (F.col("year") == F.col("ingestion_year"))
    )
    dated = kept.withColumn("snap_date", date_from_parts("ingestion_year", "ingestion_month", "ingestion_day"))
    return dated.withColumn("merchant_id", merchant_number("merchant_code")).where(F.col("merchant_id").isNotNull())


def card_cnp_daily(
    card_txn: DataFrame, merchant_snapshot: DataFrame, feed: str, start=DEFAULT_START, end=DEFAULT_END
) -> DataFrame:
    """Count and value of one card system's not-present purchases per day and
    merchant name, joined to that day's register snapshot.

    The join is an inner equi-join on (day, merchant number), so unknown
    merchants and days without snapshot drop out, and a merchant listed twice
    counts each purchase twice. Either side may hold many copies of one key
    (a hot merchant's purchases, or a register row repeated many times), so
    both are aggregated before the join, map-side first: purchases to one row
    per day and merchant (count, sum), the register to one row per day,
    merchant and name (copies). The join then multiplies, which is exact."""
    purchases = (
        card_candidates(card_txn, feed, start, end)
        .where(F.col("merchant_id").isNotNull())
        .groupBy("txn_date", "merchant_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount_sum"))
    )
    return name_purchases(purchases, register_copies(merchant_snapshot, start, end))


def register_copies(merchant_snapshot: DataFrame, start, end) -> DataFrame:
    """How often each day's register lists a merchant under a name."""
    return (
        snapshot_rows(merchant_snapshot, start, end)
        .groupBy(F.col("snap_date").alias("txn_date"), "merchant_id", "merchant_name")
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def name_purchases(purchases: DataFrame, register: DataFrame) -> DataFrame:
    """Purchases summed up per day and merchant (n, amount_sum), joined to that
    day's register and summed up per merchant name."""
    matched = purchases.join(register, ["txn_date", "merchant_id"], "inner")
    return matched.groupBy("txn_date", "merchant_name").agg(
        F.sum(F.col("n") * F.col("copies")).alias("txn_count"),
        F.sum(F.col("amount_sum") * F.col("copies").cast("decimal(18,0)"))
        .cast("decimal(28,2)")
        .alias("total_amount"),
    )


def debit_cnp_daily(debit_txn, merchant_snapshot, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Debit card-not-present purchases ('No Presente') per day and merchant name."""
    return card_cnp_daily(debit_txn, merchant_snapshot, "debit_cnp", start, end)


def credit_cnp_daily(credit_txn, merchant_snapshot, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Credit card-not-present purchases ('No presente', text date key) per day
    and merchant name."""
    return card_cnp_daily(credit_txn, merchant_snapshot, "credit_cnp", start, end)


# ---------------------------------------------------------------- by name


@dataclass(frozen=True)
class FeedSpec:
    """What the publishing jobs need to know about a feed: how to compute it
    over a date range, the schema of its published files, whether a day must
    carry a known channel code to pass (otherwise: any row passes), and the
    fewest result rows a day needs (1: any non-empty day)."""

    name: str
    query: Callable[[Tables, dt.date, dt.date], DataFrame]
    schema: T.StructType
    check_channels: bool = True
    min_rows: int = 1


FEED_SPECS: dict[str, FeedSpec] = {
    "digital": FeedSpec("digital", lambda t, s, e: digital_daily(t.digital_txn, s, e), CHANNEL_FEED),
    "physical": FeedSpec(
        "physical", lambda t, s, e: physical_daily(t.branch_txn_a, t.branch_txn_b, t.agent_txn, s, e), CHANNEL_FEED
    ),
    "debit_cnp": FeedSpec(
        "debit_cnp", lambda t, s, e: debit_cnp_daily(t.debit_txn, t.merchant_snapshot, s, e), CARD_FEED, False
    ),
    "credit_cnp": FeedSpec(
        "credit_cnp", lambda t, s, e: credit_cnp_daily(t.credit_txn, t.merchant_snapshot, s, e), CARD_FEED, False
    ),
}


def register_feed(spec: FeedSpec) -> FeedSpec:
    """Make a feed known to the publishing jobs under ``spec.name``."""
    FEED_SPECS[spec.name] = spec
    return spec


def sql_feed(
    name: str, statement: str, tables: list[str], schema: T.StructType, check_channels: bool = True, min_rows: int = 1
) -> FeedSpec:
    """A feed defined by a SQL statement over a date range.

    The statement refers to its input tables as ``{table}`` and to the range
    as the named parameters ``:start`` and ``:end`` (dates); it must return a
    ``txn_date`` column and the columns of ``schema``. Spark binds the
    parameters and plans the statement like any DataFrame query."""

    def query(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
        frames = {table: t.read(table) for table in tables}
        return t.spark.sql(statement, args={"start": start, "end": end}, **frames)

    return FeedSpec(name, query, schema, check_channels, min_rows)


def feed_spec(feed: str) -> FeedSpec:
    if feed not in FEED_SPECS:
        raise ValueError(f"unknown feed {feed!r}")
    return FEED_SPECS[feed]


def feed_query(tables: Tables, feed: str, start, end) -> DataFrame:
    """A feed's result over a range, reading the tables it needs."""
    return feed_spec(feed).query(tables, as_date(start), as_date(end))


# ---------------------------------------------------------------- jobs on a folder


def run_digital_daily(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END):
    return digital_daily(Tables(spark, tables_dir).digital_txn, start, end)


def run_branch_daily(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END):
    return branch_daily(Tables(spark, tables_dir).branch_txn_a, start, end)


def run_agent_daily(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END):
    return agent_daily(Tables(spark, tables_dir).agent_txn, start, end)


def run_physical_daily(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END):
    return feed_query(Tables(spark, tables_dir), "physical", start, end)


def run_debit_cnp_daily(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END):
    return feed_query(Tables(spark, tables_dir), "debit_cnp", start, end)


def run_credit_cnp_daily(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END):
    return feed_query(Tables(spark, tables_dir), "credit_cnp", start, end)
