"""Run logs as data: parse log files into events, report on runs, archive.

A run log is text with lines ``[yyyy-MM-dd HH-mm-ss] [LEVEL] message`` (LEVEL
INFO, WARNING, ERROR or DEBUG; the space after the level is optional). A
message can go on over following lines without a time stamp. Each file is
one row of ``run_logs``; it is split into events inside that row with one
regular expression (a line feed followed by an event header starts a new
event), so parsing needs no shuffle and no file lands in a shared group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyfeed.functions.columns import elapsed_seconds
from tallyfeed.schemas import RUN_EVENTS
from tallyfeed.sources.storage import HadoopFiles, new_work_dir
from tallyfeed.sources.tables import Tables, conform

# An event header: bracketed time with dashes, then the bracketed level.
EVENT_HEADER = r"\[(\d{4})-(\d{2})-(\d{2}) (\d{2})-(\d{2})-(\d{2})\] \[(INFO|WARNING|ERROR|DEBUG)\]"
_HEADER_NO_GROUPS = r"\[\d{4}-\d{2}-\d{2} \d{2}-\d{2}-\d{2}\] \[(?:INFO|WARNING|ERROR|DEBUG)\]"


def parse_run_logs(run_logs: DataFrame) -> DataFrame:
    """One row per log event: log_path, feed (the folder after ``logs/``),
    seq (1, 2, 3 in file order), ts, level and message (continuation lines
    joined with line feeds). CR before LF is dropped, a final LF ends the
    last line, and lines before the first event are ignored."""
    logs = conform(run_logs, "run_logs")
    text = F.regexp_replace(F.regexp_replace("content", "\r\n", "\n"), r"\n\z", "")
    pieces = F.split(text, r"\n(?=" + _HEADER_NO_GROUPS + ")")
    leading_event = F.element_at(pieces, 1).rlike("^" + _HEADER_NO_GROUPS)
    exploded = logs.select(
        "log_path",
        F.regexp_extract("log_path", r"logs/([^/]+)", 1).alias("feed"),
        leading_event.alias("_leading"),
        F.posexplode(pieces).alias("_pos", "_piece"),
    )
    events = exploded.where(F.col("_piece").rlike("^" + _HEADER_NO_GROUPS))

    def part(i: int):
        return F.regexp_extract("_piece", "^" + EVENT_HEADER, i).cast("int")

    ts = F.try_make_timestamp_ntz(
        years=part(1), months=part(2), days=part(3), hours=part(4), mins=part(5), secs=part(6)
    )
    return events.select(
        "log_path",
        "feed",
        (F.col("_pos") + F.when(F.col("_leading"), 1).otherwise(0)).cast("int").alias("seq"),
        ts.alias("ts"),
        F.regexp_extract("_piece", "^" + EVENT_HEADER, 7).alias("level"),
        F.regexp_replace("_piece", "^" + _HEADER_NO_GROUPS + " *", "").alias("message"),
    )


def summarize_runs(events: DataFrame) -> DataFrame:
    """Per log file with events: feed, first and last event time, whole
    seconds between them, and counts of events, errors and warnings. Times
    come from the lines; an ERROR event alone does not mean the run failed."""
    return events.groupBy("log_path", "feed").agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("level") == "ERROR").cast("long").alias("errors"),
        F.count_if(F.col("level") == "WARNING").cast("long").alias("warnings"),
    ).select(
        "log_path",
        "feed",
        "started_at",
        "ended_at",
        elapsed_seconds("started_at", "ended_at").alias("duration_seconds"),
        "events",
        "errors",
        "warnings",
    )


DAY_WRITTEN = r"^writing (\d{4}-\d{2}-\d{2}) to (\S+)"
DAY_REJECTED = r"^run stopped, error on day: (\d{4}-\d{2}-\d{2})"


def run_log_outcomes(events: DataFrame) -> DataFrame:
    """What each logged run did, read from its events: outcome
    ('connection_error', 'up_to_date', 'failed', 'succeeded' or 'incomplete'
    when the log stops before its closing line), the days it wrote, the day
    that stopped it, and the seconds spent waiting for queries (from each
    'running query' event to the next event)."""
    by_file = Window.partitionBy("log_path").orderBy("seq")
    timed = events.withColumn("_next_ts", F.lead("ts").over(by_file))
    message = F.col("message")
    written = F.try_to_date(F.regexp_extract(message, DAY_WRITTEN, 1))
    rejected = F.try_to_date(F.regexp_extract(message, DAY_REJECTED, 1))
    per_run = timed.groupBy("log_path", "feed").agg(
        F.min("ts").alias("started_at"),
        F.sort_array(F.collect_set(F.when(message.rlike(DAY_WRITTEN), written))).alias("published_days"),
        F.max(F.when(message.rlike(DAY_REJECTED), rejected)).alias("rejected_day"),
        F.sum(
            F.when(message.startswith("running query for"), F.timestamp_diff("SECOND", F.col("ts"), F.col("_next_ts")))
        ).alias("query_seconds"),
        F.bool_or(message.startswith("error in database connection")).alias("_connection_error"),
        F.bool_or(message.contains("already up to date")).alias("_up_to_date"),
        F.bool_or((F.col("level") == "ERROR") & ~message.contains("already up to date")).alias("_error"),
        F.bool_or(message.startswith("=== end")).alias("_ended"),
    )
    outcome = (
        F.when(F.col("_connection_error"), "connection_error")
        .when(F.col("_up_to_date"), "up_to_date")
        .when(F.col("_error") | F.col("rejected_day").isNotNull(), "failed")
        .when(F.col("_ended"), "succeeded")
        .otherwise("incomplete")
    )
    return per_run.select(
        "log_path",
        "feed",
        "started_at",
        outcome.alias("outcome"),
        "published_days",
        "rejected_day",
        F.coalesce("query_seconds", F.lit(0)).cast("long").alias("query_seconds"),
    )


def publication_lag(events: DataFrame) -> DataFrame:
    """Per feed and business day found in the logs: when the day was first
    written, how many times it was written, and how many days after the
    business day the first write happened."""
    written = events.where(F.col("message").rlike(DAY_WRITTEN)).select(
        F.regexp_extract("message", DAY_WRITTEN, 2).alias("feed"),
        F.try_to_date(F.regexp_extract("message", DAY_WRITTEN, 1)).alias("txn_date"),
        "ts",
    )
    return (
        written.groupBy("feed", "txn_date")
        .agg(F.min("ts").alias("first_written_at"), F.count(F.lit(1)).alias("writes"))
        .withColumn("lag_days", F.datediff(F.to_date("first_written_at"), F.col("txn_date")))
    )


class EventArchive:
    """Long-lived table of parsed run events, split by feed. Each log file is
    added once: events of files already in the archive are skipped."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        if not HadoopFiles(self.spark).exists(self.path):
            return self.spark.createDataFrame([], RUN_EVENTS)
        return self.spark.read.schema(RUN_EVENTS).parquet(self.path).select(*RUN_EVENTS.fieldNames())

    def _archived_paths(self) -> DataFrame:
        return self.read().select("log_path").distinct()

    def add(self, events: DataFrame) -> None:
        """Append parsed events of log files not archived yet."""
        new = events.join(self._archived_paths(), "log_path", "left_anti")
        new.select(*RUN_EVENTS.fieldNames()).write.mode("append").partitionBy("feed").parquet(self.path)

    def add_logs(self, run_logs: DataFrame) -> None:
        """Parse and append the log files not archived yet. Files are matched
        against the archive before parsing, one row per file, so no single
        large file concentrates a join in one task, and old files are not
        parsed again."""
        new_files = conform(run_logs, "run_logs").join(self._archived_paths(), "log_path", "left_anti")
        parse_run_logs(new_files).select(*RUN_EVENTS.fieldNames()).write.mode("append").partitionBy("feed").parquet(
            self.path
        )


# ---------------------------------------------------------------- jobs on a folder


def run_ingest_run_logs(spark, tables_dir):
    return parse_run_logs(Tables(spark, tables_dir).run_logs)


def run_run_metrics(spark, tables_dir):
    return summarize_runs(parse_run_logs(Tables(spark, tables_dir).run_logs))


def run_archive_run_events(spark, tables_dir):
    """Archive every log file's events into a new archive and return it."""
    archive = EventArchive(spark, new_work_dir(spark, "run-events") + "/run_events")
    archive.add_logs(Tables(spark, tables_dir).run_logs)
    return archive.read()


def run_run_log_outcomes(spark, tables_dir):
    return run_log_outcomes(parse_run_logs(Tables(spark, tables_dir).run_logs))


def run_publication_lag(spark, tables_dir):
    return publication_lag(parse_run_logs(Tables(spark, tables_dir).run_logs))
