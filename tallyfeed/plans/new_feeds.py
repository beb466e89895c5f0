"""Feeds given as the SQL text of one day.

The statement names its tables as ``{table}`` and the day as ``:year``, ``:month``
and ``:day`` (text of four, two and two digits), and may return any columns that
a CSV file can hold. The job brings such a feed from its bookmark up to yesterday
and checks, publishes and records it like the other feeds.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.config import DEFAULT_FIRST_DATE, DEFAULT_RUN_DATE, FAILED, SUCCEEDED, UP_TO_DATE, as_date
from tallyfeed.operators.calendar import calendar
from tallyfeed.operators.dated_sql import dated_sql, day_parts
from tallyfeed.operators.quality import day_verdicts
from tallyfeed.plans.catchup import ONE_DAY, Attempt, DayCheck, FeedRun, FeedState, new_run_id, new_state
from tallyfeed.sources.daily_csv import publish_daily_csv, read_daily_csv
from tallyfeed.sources.storage import cut_lineage
from tallyfeed.sources.tables import Tables

#: The days that are computed in one plan.
ROUND = 31
DAY = "_business_day"

DECLINED_STATEMENT = """
SELECT make_date(int(:year), int(:month), int(:day)) AS txn_date, trim(channel) AS channel, response_code, count(1) AS txn_count
FROM {digital_txn}
WHERE txn_year = int(:year) AND txn_month = int(:month) AND txn_day = int(:day)
  AND ingestion_year = int(:year) AND ingestion_month = int(:month) AND ingestion_day = int(:day)
  AND response_code <> 0
GROUP BY trim(channel), response_code
"""


def rows_by_day(tables: Tables, statement: str, days: list[dt.date]) -> list[DataFrame]:
    """What the statement returns for each day."""
    frames = {name: tables.read(name) for name in {name for _, name, _, _ in Formatter().parse(statement) if name}}
    return [dated_sql(tables.spark, statement, *day_parts(day), **frames) for day in days]


def _checked(rows: DataFrame, days: list[dt.date], check_channels: bool) -> list[DayCheck]:
    """The verdict on each day, in order. One row for each reaches the driver."""
    columns = [c for c in rows.columns if c != DAY]
    # Numbered names, as a column of the feed may be called txn_date too.
    cells = rows.select(F.col(DAY).alias("txn_date"), *[F.col(f"`{c}`").alias(f"_{i}") for i, c in enumerate(columns)])
    verdicts = day_verdicts(calendar(rows.sparkSession, days[0], days[-1]), cells, check_channels, count_nulls=True)
    found = []
    for r in sorted(verdicts.collect(), key=lambda r: r.txn_date):
        nulls = {c: (r.null_counts or {}).get(f"_{i}", 0) for i, c in enumerate(columns)}
        found.append(DayCheck(r.txn_date, r.passed, r.reason, r.row_count, nulls))
    return found


def _publish(
    tables: Tables, feed: str, statement: str, state: FeedState, days: list[dt.date], check_channels: bool, attempt: Attempt
) -> bool:
    """Publish these days up to the first that fails its check; true if none does."""
    parts = [rows.withColumn(DAY, F.lit(day)) for day, rows in zip(days, rows_by_day(tables, statement, days))]
    rows = cut_lineage(reduce(DataFrame.union, parts))
    checks = _checked(rows, days, check_channels)
    rejected = next((check.txn_date for check in checks if not check.passed), None)
    good = [day for day in days if rejected is None or day < rejected]
    if good:
        publish_daily_csv(rows.where(F.col(DAY).isin(good)), state.output_dir, feed, DAY, keep_date=False)
        state.bookmarks.set(feed, good[-1])
    attempt.checks.update({check.txn_date: check for check in checks})
    attempt.published.update(good)
    return rejected is None


def catch_up_statement(
    spark: SparkSession, tables: Tables, feed: str, statement: str, state: FeedState,
    run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE, check_channels: bool = True, run_time: str | None = None,
) -> FeedRun:
    """Bring a feed given as SQL from its bookmark up to the day before ``run_date``.

    A day passes if it has rows and, with ``check_channels``, some text in any
    column is a known channel code. Days are published in rounds. If one breaks
    off, its halves are tried, so an error costs only the days from the first
    one whose SQL fails."""
    run_date, run_time = as_date(run_date), run_time or dt.datetime.now().strftime("%H:%M:%S")
    bookmark = state.bookmarks.latest(feed)
    first = as_date(first_date) if bookmark is None else bookmark + ONE_DAY
    pending = [first + i * ONE_DAY for i in range((run_date - first).days)]
    attempt = Attempt(pending)
    rounds = [pending[i : i + ROUND] for i in range(0, len(pending), ROUND)]
    passed = True
    while rounds and passed:
        days = rounds.pop(0)
        try:
            passed = _publish(tables, feed, statement, state, days, check_channels, attempt)
        except Exception as exc:  # whatever the statement or its data raise
            half = len(days) // 2
            if half:
                rounds[:0] = [days[:half], days[half:]]
            else:
                attempt.error, passed = f"{type(exc).__name__}: {exc}", False
    outcome = FAILED if not passed else SUCCEEDED if pending else UP_TO_DATE
    state.history.record(feed, run_date, run_time, outcome)
    run = (new_run_id(), run_date, run_time, feed)
    state.run_days.append(feed, [(*run, *row) for row in attempt.day_rows()])
    published = sorted(attempt.published)
    rejected = None if passed else next(day for day in pending if day not in attempt.published)
    return FeedRun(feed, outcome, published, rejected, published[-1] if published else bookmark, attempt.error)


def published_rows(tables: Tables, feed: str, statement: str, state: FeedState, days: list[dt.date]) -> DataFrame:
    """A feed's published days, read back with the column types of its statement."""
    rows = rows_by_day(tables, statement, [days[0] if days else DEFAULT_FIRST_DATE])[0]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema.fields])
    return read_daily_csv(tables.spark, state.output_dir, feed, schema, days)


# ---------------------------------------------------------------- jobs on a folder


def run_catch_up_new_feed(
    spark, tables_dir, feed: str = "digital_declined", sql: str = DECLINED_STATEMENT, channel_check: bool = True,
    run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE,
):
    """Catch up a feed given as SQL, by default the declined digital
    transactions; returns the rows it published."""
    tables = Tables(spark, tables_dir)
    state = new_state(spark, tables, "new-feed")
    run = catch_up_statement(spark, tables, feed, sql, state, run_date, first_date, channel_check)
    return published_rows(tables, feed, sql, state, run.published_days)
