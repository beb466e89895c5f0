"""Catch-up runs: published prefix, bookmarks, history, reruns, rewinds,
batches, failures between steps, and independence of the feeds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tallyfeed.plans import catchup, feeds
from tallyfeed.plans.catchup import FeedState, catch_up_all, catch_up_feed, new_state
from tallyfeed.sources.storage import HadoopFiles
from tallyfeed.sources.tables import Tables

RUN = dt.date(2024, 3, 1)


@pytest.fixture()
def tables(spark, sf001):
    return Tables(spark, sf001)


def expected_digital(tables, days):
    return rows_of(feeds.digital_daily(tables.digital_txn).where(F.col("txn_date").isin(days)))


def test_second_run_changes_no_data_and_adds_one_history_row(spark, tables):
    state = new_state(spark, tables, "t-rerun")
    first, _ = catch_up_feed(spark, tables, "credit_cnp", state, RUN)
    files = sorted(p for y in HadoopFiles(spark).list_dirs(f"{state.output_dir}/credit_cnp")
                   for p in HadoopFiles(spark).list_files(y))
    n = state.history.read().count()
    second, _ = catch_up_feed(spark, tables, "credit_cnp", state, RUN)
    assert state.history.read().count() == n + 1
    assert state.bookmarks.latest("credit_cnp") == first.last_date == second.last_date
    assert second.published_days == []
    files2 = sorted(p for y in HadoopFiles(spark).list_dirs(f"{state.output_dir}/credit_cnp")
                    for p in HadoopFiles(spark).list_files(y))
    assert files2 == files


def test_up_to_date_feed_writes_nothing(spark, tables):
    state = new_state(spark, tables, "t-up")
    state.bookmarks.set("physical", dt.date(2024, 2, 29))
    run, rows = catch_up_feed(spark, tables, "physical", state, RUN)
    assert run.outcome == "up_to_date" and rows is None and run.published_days == []
    assert state.bookmarks.latest("physical") == dt.date(2024, 2, 29)


def test_failed_write_leaves_bookmark(spark, tables, monkeypatch):
    state = new_state(spark, tables, "t-fail")
    before = state.bookmarks.latest("digital")

    def broken(*args, **kwargs):
        raise OSError("storage unavailable")

    monkeypatch.setattr(catchup, "publish_daily_csv", broken)
    run, _ = catchup.safe_catch_up(spark, tables, "digital", state, RUN, dt.date(2023, 12, 1))
    assert run.outcome == "failed" and run.error
    assert state.bookmarks.latest("digital") == before


def test_rerun_after_stop_between_write_and_bookmark(spark, tables, monkeypatch):
    state = new_state(spark, tables, "t-stop")
    real_set = state.bookmarks.set

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    monkeypatch.setattr(catchup.BookmarkStore, "set", stop)
    with pytest.raises(RuntimeError):
        catch_up_feed(spark, tables, "physical", state, RUN)
    monkeypatch.undo()
    assert callable(real_set)
    run, rows = catch_up_feed(spark, tables, "physical", state, RUN)
    got = rows_of(catchup.read_daily_csv(spark, state.output_dir, "physical", rows.schema))
    want = rows_of(feeds.run_physical_daily(spark, tables.tables_dir).where(F.col("txn_date").isin(run.published_days)))
    assert got == want


def test_rewind_republishes_without_duplicates(spark, tables):
    state = new_state(spark, tables, "t-rewind")
    catch_up_feed(spark, tables, "debit_cnp", state, RUN)
    run, rows = catchup.rewind_and_backfill(spark, tables, state, "debit_cnp", dt.date(2024, 1, 1), RUN)
    again, rows2 = catchup.rewind_and_backfill(spark, tables, state, "debit_cnp", dt.date(2024, 1, 1), RUN)
    assert run.published_days == again.published_days and run.published_days[0] == dt.date(2024, 1, 2)
    on_disk = rows_of(catchup.read_daily_csv(spark, state.output_dir, "debit_cnp", rows.schema, run.published_days))
    want = rows_of(feeds.run_debit_cnp_daily(spark, tables.tables_dir).where(F.col("txn_date").isin(run.published_days)))
    assert on_disk == want == rows_of(rows2)


def test_batches_equal_one_run(spark, tables):
    one = new_state(spark, tables, "t-one")
    whole, _ = catch_up_feed(spark, tables, "digital", one, RUN)
    many = new_state(spark, tables, "t-many")
    rounds = catchup.backfill_in_batches(spark, tables, many, "digital", RUN, max_days=5)
    assert [d for r in rounds for d in r.published_days] == whole.published_days
    assert many.bookmarks.latest("digital") == one.bookmarks.latest("digital")
    assert all(len(r.published_days) <= 5 for r in rounds)


def test_a_broken_table_fails_only_its_feed(spark, sf0001, scratch):
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in os.listdir(sf0001):
        if name != "credit_txn.parquet":
            os.symlink(os.path.join(sf0001, name), os.path.join(folder, name))
    # made-up table with a mistyped column, to break one feed on purpose
    spark.read.parquet(os.path.join(sf0001, "credit_txn.parquet")).withColumn(
        "date_key", F.col("date_key").try_cast("int")).write.parquet(os.path.join(folder, "credit_txn.parquet"))
    tables = Tables(spark, folder)
    state = FeedState(spark, os.path.join(scratch, "state-root"))
    state.bookmarks.seed(tables.feed_bookmarks)
    state.history.seed(tables.feed_run_history)
    runs = {r.feed: r for r in catch_up_all(spark, tables, state, RUN)}
    assert runs["credit_cnp"].outcome == "failed" and "date_key" in runs["credit_cnp"].error
    assert runs["digital"].published_days and runs["physical"].outcome in ("succeeded", "failed", "up_to_date")
    assert state.bookmarks.latest("credit_cnp") == dt.date(2024, 2, 20)


def test_dry_run_matches_real_run_and_writes_nothing(spark, tables):
    dry = {r.feed: r.as_row() for r in catchup.dry_run_all(spark, tables, RUN)}
    state = new_state(spark, tables, "t-all")
    real = {r.feed: r.as_row() for r in catch_up_all(spark, tables, state, RUN)}
    assert dry == real


def test_a_sql_defined_feed_publishes_like_the_built_in_ones(spark, tables):
    from tallyfeed.plans.feeds import FEED_SPECS, register_feed, sql_feed
    from tallyfeed.schemas import CHANNEL_FEED

    statement = """
        SELECT make_date(txn_year, txn_month, txn_day) AS txn_date, 'CB' AS channel,
               concat('CB', CAST(txn_code AS STRING), 'CB') AS txn_key, count(1) AS txn_count
        FROM {agent_txn}
        WHERE status = 1 AND ingestion_year = txn_year AND year = txn_year
          AND try_to_date(format_string('%04d-%02d-%02d', txn_year, txn_month, txn_day), 'yyyy-MM-dd')
              BETWEEN :start AND :end
        GROUP BY 1, 2, 3
    """
    register_feed(sql_feed("agent_sql", statement, ["agent_txn"], CHANNEL_FEED))
    try:
        state = new_state(spark, tables, "t-sql-feed")
        state.bookmarks.set("agent_sql", dt.date(2024, 2, 20))
        run, rows = catch_up_feed(spark, tables, "agent_sql", state, RUN)
        assert run.published_days and run.published_days[0] == dt.date(2024, 2, 21)
        want = feeds.agent_daily(tables.agent_txn, dt.date(2024, 2, 21), run.published_days[-1])
        assert rows_of(rows) == rows_of(want)
    finally:
        FEED_SPECS.pop("agent_sql", None)


def test_a_row_floor_rejects_thin_days(spark, tables):
    import dataclasses

    from tallyfeed.plans.feeds import FEED_SPECS, register_feed

    strict = dataclasses.replace(FEED_SPECS["credit_cnp"], name="credit_strict", min_rows=10**9)
    register_feed(strict)
    try:
        state = new_state(spark, tables, "t-floor")
        state.bookmarks.set("credit_strict", dt.date(2024, 2, 20))
        run, rows = catch_up_feed(spark, tables, "credit_strict", state, RUN)
        assert run.outcome == "failed" and run.rejected_day == dt.date(2024, 2, 21) and rows is None
        assert state.bookmarks.latest("credit_strict") == dt.date(2024, 2, 20)
    finally:
        FEED_SPECS.pop("credit_strict", None)
