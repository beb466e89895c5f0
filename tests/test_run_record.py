"""The record of each run's days, and the first runs of a new installation."""

import datetime as dt

import pytest

from tallyfeed.plans import catchup
from tallyfeed.plans.catchup import Attempt, DayCheck, FeedState, catch_up_all, run_series
from tallyfeed.sources.storage import HadoopFiles
from tallyfeed.sources.tables import Tables

D = dt.date
RUN, FIRST = D(2024, 1, 5), D(2023, 12, 28)


@pytest.fixture()
def tables(spark, sf0001):
    return Tables(spark, sf0001)


def days_of(state, run_id, feed):
    rows = state.run_days.read().where(f"run_id = '{run_id}' and feed = '{feed}'").orderBy("txn_date").collect()
    return [(r.txn_date, r.status, r.reason) for r in rows], rows


def test_days_before_at_and_after_the_stop():
    days = [D(2024, 1, d) for d in range(1, 5)]
    checks = {d: DayCheck(d, d.day != 3, "empty" if d.day == 3 else None, 5 * (d.day != 3), {"a": d.day, "b": 1}) for d in days}
    failed = Attempt(days, checks, set(days[:2])).day_rows()
    assert [r[1:5] for r in failed] == [("published", 5, 2, None), ("published", 5, 3, None), ("rejected", 0, 4, "empty"), ("not_reached", None, None, None)]
    broken = Attempt(days, checks, set(days[:1]), "OSError: full").day_rows()
    assert [r[1:5] for r in broken] == [("published", 5, 2, None), ("rejected", None, None, "error")] + [("not_reached", None, None, None)] * 2
    assert {r[-1] for r in broken} == {"OSError: full"}
    assert Attempt().day_rows() == [] and Attempt(error="x").day_rows() == [(None, "rejected", None, None, "error", None, "x")]


def test_a_feed_that_breaks_off_is_recorded_and_the_others_go_on(spark, tables, scratch, monkeypatch):
    state = FeedState(spark, scratch + "/new")
    write = catchup.publish_daily_csv

    def full_for_digital(rows, root, feed):
        if feed == "digital":
            raise OSError("no space left")
        return write(rows, root, feed)

    with monkeypatch.context() as patch:
        patch.setattr(catchup, "publish_daily_csv", full_for_digital)
        runs = {r.feed: r for r in catch_up_all(spark, tables, state, RUN, FIRST, run_id="one")}
    assert runs["digital"].outcome == "failed" and "no space" in runs["digital"].error
    days, rows = days_of(state, "one", "digital")
    assert days[0] == (FIRST, "rejected", "error") and {d[1] for d in days[1:]} == {"not_reached"} and len(days) == 8
    assert all("no space" in r.error and r.row_count is None for r in rows)
    published = [d for d, status, _ in days_of(state, "one", "physical")[0] if status == "published"]
    assert published == runs["physical"].published_days != []

    again = {r.feed: r for r in catch_up_all(spark, tables, state, RUN, FIRST, run_id="two")}
    days, rows = days_of(state, "two", "digital")
    assert [d for d, status, _ in days if status == "published"] == again["digital"].published_days
    assert rows[0].null_counts.keys() == {"txn_date", "channel", "txn_key", "txn_count"}
    assert len(days_of(state, "one", "digital")[0]) == 8


def test_a_feed_without_its_table_is_recorded_too(spark, scratch):
    state = FeedState(spark, scratch + "/new")
    catch_up_all(spark, Tables(spark, scratch + "/nothing"), state, RUN, FIRST, ("digital",), run_id="one")
    days, _ = days_of(state, "one", "digital")
    assert days[0] == (FIRST, "rejected", "error") and len(days) == 8


def test_first_runs_publish_each_day_once(spark, tables, scratch):
    state = FeedState(spark, scratch + "/not/there/yet")
    assert state.history.read().count() == state.run_days.read().count() == 0
    rows = run_series(spark, tables, state, (RUN, RUN, D(2024, 1, 7)), FIRST).collect()
    assert len(rows) == 12 and state.history.read().count() == 12
    files = HadoopFiles(spark)
    for feed in ("digital", "physical", "debit_cnp", "credit_cnp"):
        stored = [p for year in files.list_dirs(f"{state.output_dir}/{feed}") for p in files.list_files(year, ".csv")]
        assert len(stored) == sum(r.days_published for r in rows if r.feed == feed)
        days = state.run_days.read().where(f"feed = '{feed}' and status = 'published'")
        assert days.count() == days.select("txn_date").distinct().count() == len(stored)
        assert [r.last_date for r in rows if r.feed == feed][-1] == state.bookmarks.latest(feed)
