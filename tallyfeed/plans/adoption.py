"""Taking over the result files of an earlier installation.

The earlier files hold one feed and day each, as CSV with other column names, all
in one year folder: ``<feed>/<folder>/<yyyy-MM-dd>.csv``. They are read, never
changed. Each day is stored under its own year, and the feed's bookmark moves to
the last day taken over, from where the catch-up jobs carry on.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.config import FEEDS
from tallyfeed.plans.catchup import FeedState
from tallyfeed.plans.feeds import feed_spec
from tallyfeed.sources.daily_csv import CSV_READ_OPTIONS, publish_daily_csv, published_days, read_daily_csv
from tallyfeed.sources.storage import HadoopFiles

#: The headers of the earlier files, in the order of each feed's columns.
EARLIER_HEADERS = {
    "digital": ("f_trx", "canal", "trx_1", "cantidad_trx"),
    "physical": ("f_trx", "canal", "llave_trx", "cantidad_trx"),
    "debit_cnp": ("fecha", "ecoraz", "cantidad_trx", "valor_total"),
    "credit_cnp": ("fecha", "ecoraz", "cantidad_trx", "valor_total"),
}


def read_earlier_results(spark: SparkSession, earlier: str, feed: str) -> DataFrame:
    """A feed's earlier results under its present column names. Empty fields are
    NULL; files whose header is another one are an error."""
    files = HadoopFiles(spark)
    paths = [p for folder in files.list_dirs(f"{earlier.rstrip('/')}/{feed}") for p in files.list_files(folder, ".csv")]
    declared = feed_spec(feed).schema
    if not paths:
        return spark.createDataFrame([], declared)
    named = T.StructType([T.StructField(h, f.dataType) for h, f in zip(EARLIER_HEADERS[feed], declared.fields)])
    options = CSV_READ_OPTIONS | {"emptyValue": "", "enforceSchema": "false"}
    rows = spark.read.schema(named).options(**options).csv(paths).toDF(*declared.fieldNames())
    texts = {f.name for f in declared.fields if isinstance(f.dataType, T.StringType)}
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in texts else F.col(c) for c in rows.columns])


def adopt_feed(spark: SparkSession, earlier: str, feed: str, state: FeedState) -> list[dt.date]:
    """Take over the days of a feed that have no file here yet; returns them.

    Days published here are newer than the earlier files and stay. The bookmark
    moves last, and only forwards, so that a takeover can be repeated."""
    rows = read_earlier_results(spark, earlier, feed)
    last = rows.agg(F.max("txn_date")).first()[0]
    if last is None:
        return []
    known = published_days(spark, state.output_dir, feed)
    new = rows.where(~F.col("txn_date").isin(known)) if known else rows
    taken = publish_daily_csv(new, state.output_dir, feed)
    bookmark = state.bookmarks.latest(feed)
    if bookmark is None or bookmark < last:
        state.bookmarks.set(feed, last)
    return taken


def stored_results(spark: SparkSession, state: FeedState) -> DataFrame:
    """The published results of all feeds in one table: ``item`` is the
    transaction key or merchant name."""
    parts = None
    for feed in FEEDS:
        rows = read_daily_csv(spark, state.output_dir, feed, feed_spec(feed).schema)
        cards = "merchant_name" in rows.columns
        part = rows.select(
            F.lit(feed).alias("feed"),
            "txn_date",
            (F.lit(None).cast("string") if cards else F.col("channel")).alias("channel"),
            F.col("merchant_name" if cards else "txn_key").alias("item"),
            "txn_count",
            (F.col("total_amount") if cards else F.lit(None).cast("decimal(28,2)")).alias("total_amount"),
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts


def adopt_earlier_results(spark: SparkSession, earlier: str, state: FeedState) -> DataFrame:
    """Take over all feeds, side by side; returns everything that is stored
    afterwards."""
    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        list(pool.map(lambda feed: adopt_feed(spark, earlier, feed, state), FEEDS))
    return stored_results(spark, state)
