"""Incremental publishing: bring each feed from its bookmark up to yesterday.

One catch-up run of a feed:

1. read the feed's bookmark (the greatest recorded day; without one, the day
   before ``first_date``) and list the pending days up to ``run_date - 1``;
2. compute the feed for all pending days in **one** plan and materialise the
   (small) result in the checkpoint folder, so the rows checked are the rows
   written, and a lost executor does not recompute the scan;
3. give every pending day a verdict from a calendar (empty days included) and
   keep the days before the first failing one;
4. write those days (one CSV per day, replacing earlier versions), then move
   the bookmark to the last written day, then append a run-history record;
5. keep a record of every pending day: what was found in it, whether it was
   published, and why the feed stopped, be it a failed check or an error.

The bookmark moves only after the data is written, so a stop in between
makes the next run write the same days again, which replaces them.

Each feed runs with its own state and error handling, so a failing feed
leaves the others untouched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.config import (
    DEFAULT_END,
    DEFAULT_FIRST_DATE,
    DEFAULT_RUN_DATE,
    DEFAULT_START,
    FAILED,
    FEEDS,
    SUCCEEDED,
    UP_TO_DATE,
    as_date,
)
from tallyfeed.operators.calendar import calendar
from tallyfeed.operators.quality import day_verdicts
from tallyfeed.plans.feeds import feed_query, feed_spec
from tallyfeed.plans.state import BookmarkStore, RunDays, RunHistory
from tallyfeed.schemas import RUN_SERIES, RUN_SUMMARY
from tallyfeed.sources.daily_csv import publish_daily_csv, read_daily_csv
from tallyfeed.sources.storage import cut_lineage, new_work_dir
from tallyfeed.sources.tables import Tables

ONE_DAY = dt.timedelta(days=1)


@dataclass
class FeedRun:
    """What one catch-up run of a feed did (or, in a dry run, would do)."""

    feed: str
    outcome: str
    published_days: list[dt.date] = field(default_factory=list)
    rejected_day: dt.date | None = None
    last_date: dt.date | None = None
    error: str | None = None

    def as_row(self) -> tuple:
        return (self.feed, self.outcome, list(self.published_days), self.rejected_day, self.last_date)


@dataclass
class FeedState:
    """Where a feed run keeps its output and state."""

    spark: SparkSession
    root: str

    @property
    def output_dir(self) -> str:
        return f"{self.root.rstrip('/')}/output"

    @property
    def bookmarks(self) -> BookmarkStore:
        return BookmarkStore(self.spark, f"{self.root.rstrip('/')}/state")

    @property
    def history(self) -> RunHistory:
        return RunHistory(self.spark, f"{self.root.rstrip('/')}/state")

    @property
    def run_days(self) -> RunDays:
        return RunDays(self.spark, f"{self.root.rstrip('/')}/state")


@dataclass(frozen=True)
class DayCheck:
    """The verdict on one pending day and what its rows hold."""

    txn_date: dt.date
    passed: bool
    reason: str | None
    row_count: int
    null_counts: dict[str, int]


@dataclass
class Attempt:
    """How far a feed run has come, for its record."""

    pending: list[dt.date] = field(default_factory=list)
    checks: dict[dt.date, DayCheck] = field(default_factory=dict)
    published: set[dt.date] = field(default_factory=set)
    error: str | None = None

    def day_rows(self) -> list[tuple]:
        """For each pending day: day, status, rows, nulls, reason, nulls by
        column and the error. The first day not published is the rejected one,
        by the error if there is one; later days were not reached."""
        rows, stopped = [], False
        for day in self.pending:
            check = self.checks.get(day)
            if day in self.published or (not stopped and not self.error):
                status = "published" if day in self.published else "rejected"
                found = (check.row_count, sum(check.null_counts.values()), check.reason, check.null_counts)
            else:
                status, found = "not_reached" if stopped else "rejected", (None, None, None if stopped else "error", None)
            stopped = stopped or status == "rejected"
            rows.append((day, status, *found, self.error))
        return rows or [(None, "rejected", None, None, "error", None, self.error)] * bool(self.error)


def new_run_id() -> str:
    return uuid.uuid4().hex


def check_days(result: DataFrame, spark: SparkSession, feed: str, first: dt.date, last: dt.date) -> list[DayCheck]:
    """The verdict on every day of the calendar ``first..last``, in order. Only
    these rows, one for each day, reach the driver."""
    spec = feed_spec(feed)
    verdicts = day_verdicts(calendar(spark, first, last), result, spec.check_channels, spec.min_rows, count_nulls=True)
    nothing = dict.fromkeys(result.columns, 0)
    return sorted(
        (DayCheck(r.txn_date, r.passed, r.reason, r.row_count, r.null_counts or nothing) for r in verdicts.collect()),
        key=lambda check: check.txn_date,
    )


def catch_up_feed(
    spark: SparkSession,
    tables: Tables,
    feed: str,
    state: FeedState | None,
    run_date=DEFAULT_RUN_DATE,
    first_date=DEFAULT_FIRST_DATE,
    max_days: int | None = None,
    bookmark: dt.date | None = None,
    run_time: str | None = None,
    run_id: str | None = None,
) -> tuple[FeedRun, DataFrame | None]:
    """Run one feed from its bookmark. With ``state`` None nothing is written
    (a dry run) and ``bookmark`` must be given. Returns the run summary and
    the published rows (read back from the written files when writing).

    What was found in each pending day is recorded under ``run_id``, also when
    an error, which is raised again, breaks the run off."""
    run_date = as_date(run_date)
    run_time = run_time or dt.datetime.now().strftime("%H:%M:%S")
    attempt = Attempt()
    try:
        return _catch_up(spark, tables, feed, state, run_date, as_date(first_date), max_days, bookmark, run_time, attempt)
    except Exception as exc:
        attempt.error = f"{type(exc).__name__}: {exc}"
        raise
    finally:
        if state is not None:
            run = (run_id or new_run_id(), run_date, run_time, feed)
            state.run_days.append(feed, [(*run, *row) for row in attempt.day_rows()])


def _catch_up(
    spark: SparkSession, tables: Tables, feed: str, state: FeedState | None, run_date: dt.date, first_date: dt.date,
    max_days: int | None, bookmark: dt.date | None, run_time: str, attempt: Attempt,
) -> tuple[FeedRun, DataFrame | None]:
    yesterday = run_date - ONE_DAY
    if state is not None:
        bookmark = state.bookmarks.latest(feed)
    start_from = bookmark if bookmark is not None else first_date - ONE_DAY
    first = start_from + ONE_DAY
    last = yesterday if max_days is None else min(yesterday, start_from + dt.timedelta(days=max_days))

    if first > last:
        run = FeedRun(feed, UP_TO_DATE, [], None, bookmark)
        if state is not None:
            state.history.record(feed, run_date, run_time, UP_TO_DATE)
        return run, None

    attempt.pending = [first + i * ONE_DAY for i in range((last - first).days + 1)]
    result = cut_lineage(feed_query(tables, feed, first, last))
    checks = check_days(result, spark, feed, first, last)
    attempt.checks = {check.txn_date: check for check in checks}
    rejected = next((check.txn_date for check in checks if not check.passed), None)
    published = [check.txn_date for check in checks if rejected is None or check.txn_date < rejected]
    outcome = FAILED if rejected is not None else SUCCEEDED
    new_bookmark = published[-1] if published else bookmark
    run = FeedRun(feed, outcome, published, rejected, new_bookmark)

    rows = result.where(F.col("txn_date").isin(published)) if published else None
    if state is not None:
        if published:
            written = publish_daily_csv(rows, state.output_dir, feed)
            if written != published:
                raise RuntimeError(f"{feed}: wrote {written}, expected {published}")
            state.bookmarks.set(feed, new_bookmark)
            attempt.published.update(published)
            rows = read_daily_csv(spark, state.output_dir, feed, feed_spec(feed).schema, published)
        state.history.record(feed, run_date, run_time, outcome)
    return run, rows


def safe_catch_up(spark, tables, feed, state, run_date, first_date, **kw) -> tuple[FeedRun, DataFrame | None]:
    """A feed run whose errors (a missing table or column, a failed write)
    fail that feed only: the bookmark stays and a 'failed' record is kept."""
    try:
        return catch_up_feed(spark, tables, feed, state, run_date, first_date, **kw)
    except Exception as exc:  # any failure of one feed must not stop the others
        bookmark = kw.get("bookmark")
        if state is not None:
            try:
                bookmark = state.bookmarks.latest(feed)
                state.history.record(feed, as_date(run_date), dt.datetime.now().strftime("%H:%M:%S"), FAILED)
            except Exception:
                pass
        return FeedRun(feed, FAILED, [], None, bookmark, error=f"{type(exc).__name__}: {exc}"), None


def summary_frame(spark: SparkSession, runs: list[FeedRun]) -> DataFrame:
    return spark.createDataFrame([r.as_row() for r in runs], RUN_SUMMARY)


def catch_up_all(
    spark: SparkSession, tables: Tables, state: FeedState, run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE,
    feeds: tuple[str, ...] = FEEDS, run_id: str | None = None,
) -> list[FeedRun]:
    """Run the feeds side by side (one thread each submitting its own Spark
    jobs), each with its own bookmark, files and history folder. Their days
    are recorded under one ``run_id``."""
    run_id = run_id or new_run_id()
    with ThreadPoolExecutor(max_workers=max(1, len(feeds))) as pool:
        futures = [
            pool.submit(safe_catch_up, spark, tables, feed, state, run_date, first_date, run_id=run_id) for feed in feeds
        ]
        return [f.result()[0] for f in futures]


def dry_run_all(
    spark: SparkSession, tables: Tables, run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE
) -> list[FeedRun]:
    """What a full run would do with the stored bookmarks, writing nothing."""
    latest = {
        r["feed"]: r["last_date"]
        for r in tables.feed_bookmarks.where(F.col("feed").isin(*FEEDS))
        .groupBy("feed")
        .agg(F.max("last_date").alias("last_date"))
        .collect()
    }
    with ThreadPoolExecutor(max_workers=len(FEEDS)) as pool:
        futures = [
            pool.submit(safe_catch_up, spark, tables, feed, None, run_date, first_date, bookmark=latest.get(feed))
            for feed in FEEDS
        ]
        return [f.result()[0] for f in futures]


def feed_day_verdicts(
    spark: SparkSession, tables: Tables, start, end, feeds: tuple[str, ...] = FEEDS
) -> DataFrame:
    """The day check of each feed for every calendar day of the range, as a
    catch-up run applies it: row count, known channel, passed and reason."""
    parts = None
    for feed in feeds:
        spec = feed_spec(feed)
        verdicts = day_verdicts(
            calendar(spark, start, end), feed_query(tables, feed, start, end), spec.check_channels, spec.min_rows
        ).select(F.lit(feed).alias("feed"), "*")
        parts = verdicts if parts is None else parts.unionByName(verdicts)
    return parts


def run_series(
    spark: SparkSession, tables: Tables, state: FeedState, run_dates: Iterable, first_date=DEFAULT_FIRST_DATE
) -> DataFrame:
    """Run all feeds once per run date, in order, each run from the bookmarks
    that the earlier ones stored; one row per run and feed. ``state`` may be a
    place where nothing exists yet: its parts are made on first use."""
    rows = []
    for number, run_date in enumerate(map(as_date, run_dates), 1):
        for run in catch_up_all(spark, tables, state, run_date, first_date):
            rows.append((number, run_date, run.feed, run.outcome, len(run.published_days), run.last_date))
    return spark.createDataFrame(rows, RUN_SERIES)


def new_state(spark: SparkSession, tables: Tables, label: str) -> FeedState:
    """A fresh state folder seeded with the stored bookmarks and run history."""
    state = FeedState(spark, new_work_dir(spark, label))
    state.bookmarks.seed(tables.feed_bookmarks)
    state.history.seed(tables.feed_run_history)
    return state


def rewind_and_backfill(
    spark: SparkSession, tables: Tables, state: FeedState, feed: str, rewind_to, run_date=DEFAULT_RUN_DATE
) -> tuple[FeedRun, DataFrame | None]:
    """Set a feed's bookmark to ``rewind_to`` (replacing all its bookmark
    rows) and catch up from there, replacing any earlier output of the
    republished days."""
    state.bookmarks.set(feed, as_date(rewind_to))
    return catch_up_feed(spark, tables, feed, state, run_date)


def backfill_in_batches(
    spark: SparkSession, tables: Tables, state: FeedState, feed: str, run_date=DEFAULT_RUN_DATE,
    max_days: int = 7, first_date=DEFAULT_FIRST_DATE,
) -> list[FeedRun]:
    """Catch up in rounds of at most ``max_days`` days, each round committing
    its files and bookmark before the next starts. Stops after a round that
    rejects a day or when nothing is pending; a restart resumes from the
    stored bookmark."""
    if max_days < 1:
        raise ValueError("max_days must be at least 1")
    rounds = []
    while True:
        run, _ = catch_up_feed(spark, tables, feed, state, run_date, first_date, max_days=max_days)
        rounds.append(run)
        if run.outcome != SUCCEEDED:
            return rounds


# ---------------------------------------------------------------- jobs on a folder


def _published_rows(spark, state: FeedState, feed: str, days: list[dt.date]) -> DataFrame:
    return read_daily_csv(spark, state.output_dir, feed, feed_spec(feed).schema, days)


def run_catch_up(spark, tables_dir, feed: str, run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE):
    """Catch up one feed in a new state folder seeded from the stored
    bookmarks; returns the rows it published."""
    tables = Tables(spark, tables_dir)
    state = new_state(spark, tables, f"catch-up-{feed}")
    run, _ = safe_catch_up(spark, tables, feed, state, run_date, first_date)
    if run.error:
        raise RuntimeError(run.error)
    return _published_rows(spark, state, feed, run.published_days)


def run_catch_up_digital(spark, tables_dir, run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE):
    return run_catch_up(spark, tables_dir, "digital", run_date, first_date)


def run_catch_up_physical(spark, tables_dir, run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE):
    return run_catch_up(spark, tables_dir, "physical", run_date, first_date)


def run_catch_up_debit_cnp(spark, tables_dir, run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE):
    return run_catch_up(spark, tables_dir, "debit_cnp", run_date, first_date)


def run_catch_up_credit_cnp(spark, tables_dir, run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE):
    return run_catch_up(spark, tables_dir, "credit_cnp", run_date, first_date)


def run_catch_up_all_feeds(spark, tables_dir, run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE):
    tables = Tables(spark, tables_dir)
    state = new_state(spark, tables, "catch-up-all")
    return summary_frame(spark, catch_up_all(spark, tables, state, run_date, first_date))


def run_catch_up_run_record(spark, tables_dir, run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE):
    """Run the four feeds; returns what that run recorded for each pending day."""
    tables, run_id = Tables(spark, tables_dir), new_run_id()
    state = new_state(spark, tables, "run-record")
    catch_up_all(spark, tables, state, run_date, first_date, run_id=run_id)
    days = state.run_days.read().where((F.col("run_id") == run_id) & F.col("txn_date").isNotNull())
    return days.select("feed", "txn_date", "status", "row_count", "null_cells", "reason")


def run_first_run_all_feeds(
    spark, tables_dir, first_date=DEFAULT_FIRST_DATE,
    run_dates=(dt.date(2024, 1, 8), dt.date(2024, 1, 8), DEFAULT_RUN_DATE),
):
    """The first runs of a new installation, in a folder that doesn't exist yet."""
    state = FeedState(spark, new_work_dir(spark, "first-run"))
    return run_series(spark, Tables(spark, tables_dir), state, run_dates, first_date)


def run_catch_up_dry_run(spark, tables_dir, run_date=DEFAULT_RUN_DATE, first_date=DEFAULT_FIRST_DATE):
    tables = Tables(spark, tables_dir)
    return summary_frame(spark, dry_run_all(spark, tables, run_date, first_date))


def run_rewind_and_backfill(
    spark, tables_dir, feed: str = "debit_cnp", rewind_to=dt.date(2024, 1, 1), run_date=DEFAULT_RUN_DATE
):
    """Publish the feed from its stored bookmark, then rewind it and publish
    again; returns what the second run published, read back from files."""
    tables = Tables(spark, tables_dir)
    state = new_state(spark, tables, f"rewind-{feed}")
    catch_up_feed(spark, tables, feed, state, run_date)
    run, _ = rewind_and_backfill(spark, tables, state, feed, rewind_to, run_date)
    return _published_rows(spark, state, feed, run.published_days)


def run_backfill_in_batches(spark, tables_dir, feed: str = "digital", run_date=DEFAULT_RUN_DATE, max_days: int = 7):
    tables = Tables(spark, tables_dir)
    state = new_state(spark, tables, f"backfill-{feed}")
    rounds = backfill_in_batches(spark, tables, state, feed, run_date, max_days)
    days = [d for r in rounds for d in r.published_days]
    return _published_rows(spark, state, feed, days)


def run_feed_day_verdicts(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return feed_day_verdicts(spark, Tables(spark, tables_dir), start, end)
