"""State after a stop inside a write, first runs, exact text keys, and names on
days without a register snapshot."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyfeed.functions.columns import merchant_number
from tallyfeed.plans import card_reports, monitoring
from tallyfeed.plans.state import BookmarkStore
from tallyfeed.sources.storage import HadoopFiles

D = dt.date


def test_bookmarks_on_first_use_and_after_a_stopped_write(spark, scratch, monkeypatch):
    store = BookmarkStore(spark, scratch + "/state")
    assert store.latest("digital") is None and store.read().count() == 0
    store.set("digital", D(2024, 1, 5))
    store.set("digital", D(2024, 1, 3))
    assert store.latest("digital") == D(2024, 1, 3)

    def stopped(*_):
        raise RuntimeError("stopped inside the write")

    with monkeypatch.context() as patch:
        patch.setattr(HadoopFiles, "replace", stopped)
        with pytest.raises(RuntimeError):
            store.set("digital", D(2024, 1, 9))
    assert store.latest("digital") == D(2024, 1, 3)
    store.set("digital", D(2024, 1, 9))
    assert store.latest("digital") == D(2024, 1, 9)


def test_a_set_bookmark_replaces_the_seeded_rows_of_its_feed(spark, scratch):
    store = BookmarkStore(spark, scratch + "/state")
    rows = [("digital", D(2024, 1, 9)), ("digital", D(2024, 1, 2)), ("physical", D(2024, 1, 4)), ("odd name", None)]
    store.seed(spark.createDataFrame(rows, "feed string, last_date date"))
    store.set("digital", D(2023, 12, 31))
    assert sorted(store.read().collect(), key=str) == sorted([("digital", D(2023, 12, 31)), *rows[2:]], key=str)


def test_codes_with_a_line_feed_at_the_end_match_nothing(spark):
    rows = spark.createDataFrame([("12",), ("0012",), ("12\n",), ("-3",), ("1 2",)], "code string")
    assert [r[0] for r in rows.select(merchant_number("code")).collect()] == [12, 12, None, -3, None]


def test_a_dead_feed_fails_the_gate(spark):
    days = spark.range(30).select(F.lit("digital").alias("feed"), F.date_add(F.lit(D(2024, 1, 1)), F.col("id").cast("int")).alias("txn_date"), F.lit(0).cast("long").alias("total"))
    assert monitoring.forecast_gate(days).where("passed").count() == 0


def test_purchases_keep_names_in_gaps_and_after_the_last_snapshot(spark):
    # Snapshots on the 1st, 2nd and 5th; merchant 7 is renamed across the gap.
    parts = [(2024, 1, d, 2024, "7", n) for d, n in ((1, "Old"), (2, "Old"), (5, "New"))]
    schema = "ingestion_year int, ingestion_month int, ingestion_day int, year int, merchant_code string, merchant_name string"
    register = spark.createDataFrame(parts, schema)
    history = spark.createDataFrame(
        [(7, "Old", D(2024, 1, 1), D(2024, 1, 2)), (7, "New", D(2024, 1, 5), D(2024, 1, 5))],
        "merchant_number long, merchant_name string, valid_from date, valid_to date",
    )
    bought = spark.createDataFrame([(D(2024, 1, d), 7) for d in (1, 3, 4, 5, 8)], "txn_date date, merchant_id long")
    days = card_reports.latest_snapshot_days(register, D(2024, 1, 31))
    named = card_reports.named_by_history(bought, history, days)
    assert {r.txn_date.day: r.merchant_name for r in named.collect()} == {1: "Old", 3: "Old", 4: "Old", 5: "New", 8: "New"}
