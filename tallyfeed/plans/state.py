"""Feed state: bookmarks, run history, and reports on them.

Bookmarks are header CSV files under ``<state>/bookmarks``, one folder per
feed (named by the hex of the feed name, so any feed text round-trips
exactly); moving a feed's bookmark rewrites that feed's folder only. The run
history and the record of each run's days are append-only Parquet tables under
``<state>/run_history`` and ``<state>/run_days``, also one folder per feed.
Feeds therefore never share a writer path and can run side by side.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.config import DEFAULT_RUN_DATE, FAILED, SUCCEEDED, UP_TO_DATE, as_date
from tallyfeed.functions.columns import day_calendar
from tallyfeed.schemas import BOOKMARKS, RUN_DAYS, RUN_HISTORY
from tallyfeed.sources.daily_csv import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS, restore_empty_strings
from tallyfeed.sources.storage import HadoopFiles, new_work_dir
from tallyfeed.sources.tables import Tables, conform


def latest_bookmark(bookmarks: DataFrame) -> DataFrame:
    """The greatest non-NULL last_date per feed (NULL when all are NULL)."""
    b = conform(bookmarks, "feed_bookmarks")
    return b.groupBy("feed").agg(F.max("last_date").alias("last_date"))


def pending_days(bookmarks: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per feed, the days after its latest bookmark up to the day before
    ``run_date``; none when the bookmark is on or after that day."""
    yesterday = F.date_sub(F.lit(as_date(run_date)), 1)
    latest = latest_bookmark(bookmarks).where(F.col("last_date").isNotNull())
    return latest.select(
        "feed", F.explode(day_calendar(F.date_add("last_date", 1), yesterday)).alias("txn_date")
    )


def feed_freshness(bookmarks: DataFrame, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """How far each feed's bookmark lies behind yesterday: 'up_to_date' (0 or
    less, a future bookmark included), 'one_day' or 'behind'."""
    yesterday = F.date_sub(F.lit(as_date(run_date)), 1)
    behind = F.datediff(yesterday, F.col("last_date"))
    return (
        latest_bookmark(bookmarks)
        .where(F.col("last_date").isNotNull())
        .select(
            "feed",
            "last_date",
            behind.alias("days_behind"),
            F.when(behind <= 0, UP_TO_DATE).when(behind == 1, "one_day").otherwise("behind").alias("status"),
        )
    )


def summarize_run_history(history: DataFrame) -> DataFrame:
    """Per feed: number of runs, of each outcome and of unrecorded outcomes,
    the last run date and the last successful run date."""
    h = conform(history, "feed_run_history")
    outcome = F.col("outcome")
    return h.groupBy("feed").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(outcome == SUCCEEDED).cast("long").alias("succeeded"),
        F.count_if(outcome == FAILED).cast("long").alias("failed"),
        F.count_if(outcome == UP_TO_DATE).cast("long").alias("up_to_date"),
        F.count_if(outcome.isNull()).cast("long").alias("unrecorded"),
        F.max("run_date").alias("last_run_date"),
        F.max(F.when(outcome == SUCCEEDED, F.col("run_date"))).alias("last_success_date"),
    )


def _feed_name(feed: str) -> str:
    """The hex of a feed's UTF-8 text, so that any feed name (spaces, case,
    symbols) gives a safe, distinct file name and reads back exactly."""
    return feed.encode("utf-8").hex().upper()


def _feed_folder(root: str, feed: str) -> str:
    """A feed's own folder under ``root``."""
    return f"{root}/feed_hex={_feed_name(feed)}"


def _read_by_feed(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """All rows of a table with one folder per feed; none if nothing is stored."""
    if not HadoopFiles(spark).exists(path):
        return spark.createDataFrame([], declared)
    schema = T.StructType([*declared.fields, T.StructField("feed_hex", T.StringType(), True)])
    return spark.read.schema(schema).parquet(path).select(*declared.fieldNames())


class BookmarkStore:
    """Per-feed bookmark files under ``<state_dir>/bookmarks``, one folder per
    feed, so feeds running side by side never write to the same place."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = f"{state_dir.rstrip('/')}/bookmarks"
        self.current_path = f"{self.path}_current"

    def seed(self, bookmarks: DataFrame) -> None:
        """Store existing bookmark rows as they are (all rows of each feed)."""
        (
            conform(bookmarks, "feed_bookmarks")
            .withColumn("feed_hex", F.hex(F.encode("feed", "UTF-8")))
            .repartition("feed_hex")
            .write.options(**CSV_WRITE_OPTIONS)
            .partitionBy("feed_hex")
            .mode("errorifexists")
            .csv(self.path)
        )

    def _stored(self, path: str) -> DataFrame:
        if not HadoopFiles(self.spark).exists(path):
            return self.spark.createDataFrame([], BOOKMARKS)
        stored = self.spark.read.schema("feed string, last_date date").options(**CSV_READ_OPTIONS).csv(path)
        return restore_empty_strings(stored.select("feed", "last_date"))

    def read(self) -> DataFrame:
        """The bookmarks that were set, and the seeded rows of other feeds;
        no rows where nothing is stored yet."""
        current = self._stored(self.current_path)
        return current.unionByName(self._stored(self.path).join(current.select("feed"), "feed", "left_anti"))

    def latest(self, feed: str) -> dt.date | None:
        """The feed's bookmark, from its own files alone."""
        own = f"{self.current_path}/{_feed_name(feed)}.csv"
        stored = own if HadoopFiles(self.spark).exists(own) else _feed_folder(self.path, feed)
        return self._stored(stored).agg(F.max("last_date")).first()[0]

    def set(self, feed: str, day: dt.date | None) -> None:
        """Replace a feed's bookmark with one date. The new file is written
        aside and then takes the old one's place in one step, so a stop at any
        time leaves one of the two."""
        files, aside = HadoopFiles(self.spark), f"{self.path}_staging/{uuid.uuid4().hex}"
        row = self.spark.createDataFrame([(feed, day)], BOOKMARKS).coalesce(1)
        row.write.options(**CSV_WRITE_OPTIONS).csv(aside)
        files.replace(files.list_files(aside, ".csv")[0], f"{self.current_path}/{_feed_name(feed)}.csv")
        files.remove_own(aside)


class RunHistory:
    """Append-only run history under ``<state_dir>/run_history``, one folder
    per feed so that feeds append side by side without sharing a writer."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = f"{state_dir.rstrip('/')}/run_history"

    def seed(self, history: DataFrame) -> None:
        (
            conform(history, "feed_run_history")
            .withColumn("feed_hex", F.hex(F.encode("feed", "UTF-8")))
            .write.partitionBy("feed_hex")
            .mode("errorifexists")
            .parquet(self.path)
        )

    def append(self, records: DataFrame) -> None:
        """Add records matched by column name; columns they lack are NULL and
        columns the history lacks are not added. Each feed's records go to
        its own folder."""
        aligned = records.select(
            *[
                (F.col(f.name) if f.name in records.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in RUN_HISTORY.fields
            ]
        )
        (
            aligned.withColumn("feed_hex", F.hex(F.encode("feed", "UTF-8")))
            .write.partitionBy("feed_hex")
            .mode("append")
            .parquet(self.path)
        )

    def record(self, feed: str, run_date: dt.date, run_time: str, outcome: str) -> None:
        """Append one run record to the feed's own folder."""
        (
            self.spark.createDataFrame([(feed, run_date, run_time, outcome)], RUN_HISTORY)
            .coalesce(1)
            .write.mode("append")
            .parquet(_feed_folder(self.path, feed))
        )

    def read(self) -> DataFrame:
        return _read_by_feed(self.spark, self.path, RUN_HISTORY)


class RunDays:
    """Append-only record of what each run found, under ``<state_dir>/run_days``:
    one row per run, feed and pending day, and one without a day where a feed
    broke off before its pending days were known."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.path = f"{state_dir.rstrip('/')}/run_days"

    def append(self, feed: str, rows: list[tuple]) -> None:
        """Add a feed's rows (see :data:`~tallyfeed.schemas.RUN_DAYS`) in one file."""
        if rows:
            records = self.spark.createDataFrame(rows, RUN_DAYS).coalesce(1)
            records.write.mode("append").parquet(_feed_folder(self.path, feed))

    def read(self) -> DataFrame:
        return _read_by_feed(self.spark, self.path, RUN_DAYS)


def csv_state_roundtrip(spark: SparkSession, bookmarks: DataFrame, state_dir: str) -> DataFrame:
    """Keep bookmarks as header CSV files, one per feed, and read them back."""
    store = BookmarkStore(spark, state_dir)
    store.seed(bookmarks)
    return store.read()


# ---------------------------------------------------------------- jobs on a folder


def run_latest_bookmark(spark, tables_dir):
    return latest_bookmark(Tables(spark, tables_dir).feed_bookmarks)


def run_pending_days(spark, tables_dir, run_date=DEFAULT_RUN_DATE):
    return pending_days(Tables(spark, tables_dir).feed_bookmarks, run_date)


def run_feed_freshness(spark, tables_dir, run_date=DEFAULT_RUN_DATE):
    return feed_freshness(Tables(spark, tables_dir).feed_bookmarks, run_date)


def run_run_history_summary(spark, tables_dir):
    return summarize_run_history(Tables(spark, tables_dir).feed_run_history)


def run_csv_state_roundtrip(spark, tables_dir):
    return csv_state_roundtrip(spark, Tables(spark, tables_dir).feed_bookmarks, new_work_dir(spark, "state"))
