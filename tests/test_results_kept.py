"""Stored results that are taken over, packed, corrected or copied, and feeds
given as SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyfeed.plans import masking
from tallyfeed.plans.adoption import adopt_earlier_results
from tallyfeed.plans.businesses import merchant_businesses
from tallyfeed.plans.catchup import FeedState
from tallyfeed.plans.corrections import corrections_table, late_corrections, store_corrections
from tallyfeed.plans.new_feeds import catch_up_statement, published_rows
from tallyfeed.plans.packing import PackedResults, pack_finished_months
from tallyfeed.schemas import CHANNEL_FEED, INPUTS
from tallyfeed.sources.tables import Tables
from tallyfeed.sources.versions import VersionedTable
from tests.helpers import rows_of

D = dt.date


def test_earlier_files_are_taken_over_once(spark, tmp_path):
    texts = {  # made-up results in the form of an earlier installation
        "digital/2020/2023-12-31.csv": 'f_trx,canal,trx_1,cantidad_trx\n2023-12-31,APP,"a ""b"", c",3\n2023-12-31,APP,"a ""b"", c",3\n',
        "digital/2020/2024-01-02.csv": "f_trx,canal,trx_1,cantidad_trx\n2024-01-02,,NA,4\n2024-01-02,null,\"\",5\n",
        "debit_cnp/2020/2024-01-01.csv": 'fecha,ecoraz,cantidad_trx,valor_total\n2024-01-01," Sol\r\nLuna ",2,-1.50\n',
    }
    for name, text in texts.items():
        path = tmp_path / "earlier" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    state = FeedState(spark, f"{tmp_path}/state")
    want = [
        ("debit_cnp", D(2024, 1, 1), None, " Sol\r\nLuna ", 2, -1.5),
        ("digital", D(2023, 12, 31), "APP", 'a "b", c', 3, None),
        ("digital", D(2023, 12, 31), "APP", 'a "b", c', 3, None),
        ("digital", D(2024, 1, 2), "null", None, 5, None),
        ("digital", D(2024, 1, 2), None, "NA", 4, None),
    ]
    for _ in range(2):
        assert rows_of(adopt_earlier_results(spark, f"{tmp_path}/earlier", state)) == want
        assert state.bookmarks.latest("digital") == D(2024, 1, 2) and state.bookmarks.latest("physical") is None
    assert (tmp_path / "state/output/digital/2023/2023-12-31.csv").exists()
    assert all((tmp_path / "earlier" / name).read_bytes() == text.encode() for name, text in texts.items())


def test_packed_months_read_like_daily_files(spark, scratch, monkeypatch):
    def rows(*found):
        return spark.createDataFrame([(D(2024, m, d), c, "k", n) for m, d, c, n in found], CHANNEL_FEED)

    table = PackedResults(spark, scratch + "/t", CHANNEL_FEED)
    table.publish(rows((1, 31, "a", 1), (1, 2, None, 2), (1, 2, None, 2), (2, 1, "", 3)), [])
    before = rows_of(table.read())
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTable, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.pack(D(2024, 2, 29))
    assert rows_of(table.read()) == before and len(table.files()) == 3
    assert rows_of(pack_finished_months(spark, {"f": table}, "2024-02-29")) == [("f", D(2024, 1, 1), 2, 3, 5)]
    assert rows_of(pack_finished_months(spark, {"f": table}, "2024-02-29")) == []
    assert rows_of(table.read()) == before and set(table.files()) == {"2024-01", "2024-02-01"}
    assert [r.txn_date.day for r in table.table.read([table.files()["2024-01"]]).collect()] == [2, 2, 31]
    table.publish(rows((1, 2, "new", 7), (2, 1, "new", 8)), [D(2024, 1, 2), D(2024, 2, 1)])
    assert rows_of(table.read()) == rows_of(rows((1, 2, "new", 7), (1, 31, "a", 1), (2, 1, "new", 8)))
    table.publish(rows(), [D(2024, 1, 31), D(2024, 1, 2)])
    assert set(table.files()) == {"2024-02-01"}


def test_each_loading_day_adds_its_own_corrections(spark, scratch, sf0001):
    txns = Tables(spark, sf0001).digital_txn
    whole = late_corrections(txns)
    table = corrections_table(spark, scratch + "/c")
    loads = [(D(2023, 12, 1), D(2024, 1, 20)), (D(2024, 1, 21), D(2024, 1, 21)), (D(2024, 1, 15), D(2024, 2, 5)), (D(2024, 2, 6), D(2024, 3, 20))]
    for first, last in loads:
        loaded_by = F.make_date("ingestion_year", "ingestion_month", "ingestion_day") <= F.lit(last)
        store_corrections(table, txns.where(loaded_by), first, last)
        assert rows_of(table.read()) == rows_of(whole.where(F.col("load_date") <= last))
    store_corrections(table, txns, D(2030, 1, 1), D(2030, 1, 2))
    assert rows_of(table.read()) == rows_of(whole) != []


def test_businesses_by_shared_names(spark):
    rows = [("001", "Sol"), ("2", " sol "), ("2", "Luna"), ("30", "LUNA"), ("4", " "), ("5", ""), ("6", None), ("7", None), ("x", "Sol"), (None, "Sol"), ("8", "Sól")]
    found = merchant_businesses(spark.createDataFrame([(*r, 2024, 1, 1, 2024) for r in rows * 2], INPUTS["merchant_snapshot"]))
    assert rows_of(found) == [(1, 1, 3), (2, 1, 3), *[(n, n, 1) for n in (4, 5, 6, 7, 8)], (30, 1, 3)]
    assert merchant_businesses(spark.createDataFrame([], INPUTS["merchant_snapshot"])).count() == 0


def test_masked_numbers_are_one_to_one(spark):
    edges = [0, 1, -1, 2**63 - 1, -(2**63), 2**32 - 1, 2**32, -(2**32), *range(100, 2000)]
    numbers = spark.createDataFrame([(str(n),) for n in edges], "merchant_code string")
    pairs = masking.masked(numbers.withColumn("old", F.col("merchant_code")), "one").collect()
    new = [int(r.merchant_code) for r in pairs]
    assert len(set(new)) == len(edges) and all(-(2**63) <= n < 2**63 for n in new)
    assert all(r.merchant_code != r.old for r in pairs)
    odd = spark.createDataFrame([("0012", "A"), ("12", "A "), ("x1", None), ("", ""), (None, "A")], "merchant_code string, merchant_name string")
    one, other = (masking.masked(odd, secret).collect() for secret in ("one", "other"))
    assert one[0][0] == one[1][0] != other[0][0] and one[4][0] is None and one[2][1] is None
    assert one[2][0] != one[3][0] and not any(r[0].lstrip("-").isdigit() for r in one[2:4])
    assert one[0][1] == one[4][1] != other[0][1] and len({r[1] for r in one}) == 4
    with pytest.raises(ValueError):
        masking.masked(odd, "")


def test_card_feeds_keep_their_figures_on_a_masked_copy(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    copy = masking.write_masked_copy(tables, scratch + "/copy", "made-up secret")
    for name in masking.MASKED_TABLES:
        assert copy.read(name).schema == tables.read(name).schema and copy.read(name).count() == tables.read(name).count()
    renamed = masking.card_feeds(tables).withColumn("merchant_name", masking.masked_name("merchant_name", "made-up secret"))
    assert rows_of(renamed) == rows_of(masking.card_feeds(copy)) != []


def test_a_feed_given_as_sql_keeps_the_days_before_an_error(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    # The eighth day divides by zero; the column called txn_date is text.
    statement = "SELECT 'day ' || :day AS txn_date, 'SUC' AS tag, 7 / (int(:day) - 8) AS x, CAST(NULL AS STRING) AS y FROM range(2)"
    state = FeedState(spark, scratch + "/s")
    run = catch_up_statement(spark, tables, "new feed", statement, state, "2024-01-20", "2024-01-01")
    assert run.outcome == "failed" and run.rejected_day == D(2024, 1, 8) and "ZERO" in run.error
    assert run.published_days == [D(2024, 1, d) for d in range(1, 8)] and state.bookmarks.latest("new feed") == D(2024, 1, 7)
    got = rows_of(published_rows(tables, "new feed", statement, state, run.published_days))
    assert len(got) == 14 and got[0] == ("day 01", "SUC", -1.0, None)
    again = catch_up_statement(spark, tables, "new feed", statement.replace("- 8", "- 80"), state, "2024-01-10")
    assert again.outcome == "succeeded" and again.published_days == [D(2024, 1, 8), D(2024, 1, 9)]
    assert catch_up_statement(spark, tables, "new feed", statement, state, "2024-01-10").outcome == "up_to_date"
    unknown = statement.replace("SUC", "suc")
    assert catch_up_statement(spark, tables, "new feed", unknown, state, "2024-02-01").rejected_day == D(2024, 1, 10)
    assert catch_up_statement(spark, tables, "new feed", unknown, state, "2024-01-12", check_channels=False).outcome == "succeeded"
    assert [r.outcome for r in state.history.read().collect()].count("succeeded") == 2
