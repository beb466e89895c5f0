"""Tables replaced in one step, changed days, and days filled later."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyfeed.plans import gaps, merchants
from tallyfeed.plans.gaps import GapStore, OpenDays, publish_with_gaps, spans
from tallyfeed.plans.publishing import MerchantHistoryTable, ResultsTable, republish_changed_days
from tallyfeed.schemas import CARD_FEED, CHANNEL_FEED, INPUTS
from tallyfeed.sources.storage import HadoopFiles
from tallyfeed.sources.versions import VersionedTable
from tests.helpers import rows_of

D = dt.date


def results(spark, *rows):
    return spark.createDataFrame([(D(2024, 1, d), c, k, n) for d, c, k, n in rows], CHANNEL_FEED)


def stop(*_):
    raise RuntimeError("stopped")


def test_a_stop_inside_any_write_leaves_the_old_results(spark, scratch, monkeypatch):
    table = ResultsTable(spark, scratch + "/t")
    assert table.read().count() == 0 and table.days() == set()
    table.create(results(spark, (1, "a", "k", 1), (2, "a", "k", 2), (3, None, None, 3)))
    with pytest.raises(FileExistsError):
        table.create(results(spark))
    before, parts = rows_of(table.read()), table.table.parts()
    redone = results(spark, (2, "b", "k", 5), (4, "b", "k", 6), (9, "b", "k", 7))
    for place, name in ((VersionedTable, "write"), (VersionedTable, "commit"), (HadoopFiles, "write_text"), (HadoopFiles, "replace")):
        with monkeypatch.context() as patch:
            patch.setattr(place, name, stop)
            with pytest.raises(RuntimeError):
                table.replace_days(redone, D(2024, 1, 1), D(2024, 1, 4))
        assert rows_of(table.read()) == before
    for _ in range(2):
        table.replace_days(redone, D(2024, 1, 2), D(2024, 1, 4))
        assert [r[0].day for r in rows_of(table.read())] == [1, 2, 4]
    assert parts[0] in table.table.parts()


def test_a_stop_inside_any_write_leaves_the_old_history(spark, scratch, monkeypatch):
    def snapshot(*rows):
        return spark.createDataFrame([(str(m), n, 2024, 1, d, 2024) for d, m, n in rows], INPUTS["merchant_snapshot"])

    first, later = [(1, 7, "A"), (1, 8, "B"), (2, 7, "A")], [(3, 7, "C"), (3, 9, "D"), (4, 7, "C")]
    table = MerchantHistoryTable(spark, scratch + "/h")
    table.create(snapshot(*first))
    before, whole = rows_of(table.read()), rows_of(merchants.merchant_history(snapshot(*first, *later)))
    for place, name in ((VersionedTable, "write"), (HadoopFiles, "replace")):
        with monkeypatch.context() as patch:
            patch.setattr(place, name, stop)
            with pytest.raises(RuntimeError):
                table.extend(snapshot(*later))
        assert rows_of(table.read()) == before
    for _ in range(2):
        table.extend(snapshot(*later))
        assert rows_of(table.read()) == whole


def test_only_differing_days_are_replaced(spark, scratch):
    table = ResultsTable(spark, scratch + "/t")
    table.create(results(spark, (1, "a", "k", 1), (1, "a", "k", 1), (2, "a", "k", 2), (2, "a", None, 3), (3, "a", "k", 4), (6, "a", "k", 4)))
    parts = table.table.parts()
    fresh = results(spark, (1, "a", "k", 1), (1, "a", "k", 1), (2, "a", "k", 3), (2, "a", None, 2), (4, None, None, 5), (7, "a", "k", 1))
    replaced = rows_of(republish_changed_days(spark, table, fresh, D(2024, 1, 1), D(2024, 1, 5)))
    assert replaced == [(D(2024, 1, 2), 2, 2, 5, 5), (D(2024, 1, 3), 1, 0, 4, 0), (D(2024, 1, 4), 0, 1, 0, 5)]
    assert {parts[0], parts[3]} < set(table.table.parts()) and table.days() == {D(2024, 1, d) for d in (1, 2, 4, 6)}
    now = table.table.parts()
    assert republish_changed_days(spark, table, fresh, D(2024, 1, 1), D(2024, 1, 5)).count() == 0
    assert table.table.parts() == now


def test_days_to_try():
    assert spans([D(2024, 1, 1), D(2024, 1, 9), D(2024, 3, 1)]) == [(D(2024, 1, 1), D(2024, 1, 9)), (D(2024, 3, 1), D(2024, 3, 1))]
    assert OpenDays([D(2024, 1, 2)], D(2024, 1, 4)).to_try(D(2024, 1, 1), D(2024, 1, 5)) == [D(2024, 1, 2), D(2024, 1, 5)]
    assert OpenDays([D(2024, 1, 2)], D(2024, 1, 9)).to_try(D(2024, 1, 3), D(2024, 1, 5)) == []


def test_gaps_are_filled_once_and_hold_nothing_up(spark, scratch, monkeypatch):
    store, have, computed = GapStore(spark, scratch + "/g"), {1, 3, 5}, []

    def query(_, feed, first, last):
        computed.append((first.day, last.day))
        rows = [(D(2024, 1, d), "M", 1, None) for d in sorted(have) if first.day <= d <= last.day]
        return spark.createDataFrame(rows, CARD_FEED)

    def run(last):
        return [d.day for d in publish_with_gaps(spark, None, store, "debit_cnp", D(2024, 1, 1), D(2024, 1, last))]

    monkeypatch.setattr(gaps, "feed_query", query)
    assert run(5) == [1, 3, 5] and [d.day for d in store.open_days("debit_cnp").days] == [2, 4]
    files = store.results("debit_cnp").table.parts()
    have |= {2, 6}
    with monkeypatch.context() as patch:  # the rows are written, the list is not
        patch.setattr(GapStore, "set_open_days", stop)
        with pytest.raises(RuntimeError):
            run(6)
    assert run(6) == [] and run(6) == []
    assert computed == [(1, 5), (2, 6), (4, 4), (4, 4)]
    assert store.open_days("debit_cnp") == OpenDays([D(2024, 1, 4)], D(2024, 1, 6))
    rows = store.results("debit_cnp").read().orderBy("txn_date").collect()
    assert [(r.txn_date.day, r.filled_later) for r in rows] == [(1, False), (2, True), (3, False), (5, False), (6, False)]
    assert set(files) < set(store.results("debit_cnp").table.parts())
