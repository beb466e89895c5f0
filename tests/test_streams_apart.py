"""The physical streams: each table at its own pace, stops and restarts, an open
end, and tables from the catalog."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyfeed.plans import feeds
from tallyfeed.schemas import CARD_FEED, CHANNEL_FEED
from tallyfeed.sources.tables import Tables
from tallyfeed.streaming.daily import MarkedStream
from tallyfeed.streaming.feeds import card_stream, digital_stream, movement_stream, physical_stream
from tests.helpers import rows_of

NAMES = ("branch_txn_a", "branch_txn_b", "agent_txn")


def test_a_table_ahead_drops_no_row_of_the_others(spark, sf0001, scratch, monkeypatch):
    tables = Tables(spark, sf0001)
    parts = {n: [tables.read(n).where(F.col("ingestion_year") == y) for y in (2023, 2024)] for n in NAMES}
    folder = {n: f"{scratch}/in/{n}" for n in NAMES}

    def deliver(name, part):
        parts[name][part].coalesce(1).write.mode("append").parquet(folder[name])

    def stream():  # a new object each time, as after a restart
        return physical_stream(spark, *folder.values(), f"{scratch}/stream", max_files=1)

    deliver("branch_txn_a", 0)
    deliver("branch_txn_a", 1)  # a year ahead of the others
    for name in ("branch_txn_b", "agent_txn"):
        parts[name][0].limit(0).write.parquet(folder[name])
    stream().run()
    early = stream().result(CHANNEL_FEED)
    assert early.count() > 0 and early.where("txn_date >= '2024-01-01'").count() == 0
    for part in (0, 1):
        deliver("branch_txn_b", part)
        deliver("agent_txn", part)
        stream().run()

    # A stop after the end is declared and before it is read.
    with monkeypatch.context() as patch:
        patch.setattr(MarkedStream, "run", lambda self: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            stream().finish()
    stream().finish()
    stream().finish()
    got = rows_of(stream().result(CHANNEL_FEED))
    assert got == rows_of(feeds.physical_daily(*[tables.read(n) for n in NAMES], end=dt.date(2024, 12, 31)))


def test_days_after_the_usual_span_are_counted(spark, scratch):
    schema = "movement_id long, txn_year int, txn_month int, txn_day int, txn_code int, status int, ingestion_year int, year int"
    rows = [(1, 2031, 2, 28, 5, 1, 2031, 2031), (2, 2031, 2, 30, 5, 1, 2031, 2031), (3, 2022, 1, 1, 5, 1, 2022, 2022)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/agent")
    stream = movement_stream(spark, "agent_txn", f"{scratch}/agent", f"{scratch}/stream")
    stream.run()
    stream.finish()
    assert rows_of(stream.result(CHANNEL_FEED)) == [(dt.date(2031, 2, 28), "CB", "CB5CB", 1)]


def test_movements_are_counted_without_sorting_them(spark, scratch, capsys):
    schema = "movement_id long, txn_year int, txn_month int, txn_day int, txn_code int, status int, ingestion_year int, year int"
    day = (2024, 1, 5)
    rows = [
        (1, *day, 7, 1, 2024, 2024), (1, *day, 7, 1, 2024, 2024), (2, *day, None, 1, 2024, 2024),
        (3, *day, None, 1, 2024, 2024), (4, *day, 8, None, 2024, 2024), (5, 2024, None, 5, 7, 1, 2024, 2024),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/agent")
    stream = movement_stream(spark, "agent_txn", f"{scratch}/agent", f"{scratch}/stream")
    query = stream.start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    stream.finish()
    counted = [(dt.date(2024, 1, 5), "CB", "CB7CB", 2), (dt.date(2024, 1, 5), "CB", None, 2)]
    assert rows_of(stream.result(CHANNEL_FEED)) == counted


def test_a_table_of_the_catalog_as_a_stream(spark, sf0001, scratch):
    digital = Tables(spark, sf0001).digital_txn
    digital.write.parquet(f"{scratch}/digital")
    spark.sql(f"CREATE TABLE streamed_digital USING parquet LOCATION '{scratch}/digital'")
    stream = digital_stream(spark, "catalog:streamed_digital", f"{scratch}/stream")
    stream.run()
    stream.finish()
    assert rows_of(stream.result(CHANNEL_FEED)) == rows_of(feeds.digital_daily(digital, end=dt.date(2024, 12, 31)))
    spark.sql("DROP TABLE streamed_digital")


def test_card_days_are_named_by_snapshots_that_arrive_late(spark, sf0001, scratch):
    tables = Tables(spark, sf0001)
    months = [tables.debit_txn.where(F.col("month") == m) for m in (12, 1, 2)]
    register = {"rows": tables.merchant_snapshot.limit(0)}

    def stream():
        return card_stream(spark, "debit_cnp", f"{scratch}/debit", lambda: register["rows"], f"{scratch}/stream", max_files=1)

    months[0].coalesce(1).write.parquet(f"{scratch}/debit")
    stream().run()
    assert stream().result(CARD_FEED).count() == 0
    register["rows"] = tables.merchant_snapshot
    for month in months[1:]:
        month.coalesce(1).write.mode("append").parquet(f"{scratch}/debit")
        stream().run()
    assert {r[0] for r in stream().result(CARD_FEED).select(F.month("txn_date")).distinct().collect()} == {12, 1}
    stream().finish()
    stream().finish()
    want = feeds.debit_cnp_daily(tables.debit_txn, tables.merchant_snapshot, end=dt.date(2024, 12, 31))
    assert rows_of(stream().result(CARD_FEED)) == rows_of(want)
