"""Round trips through storage, merges, history extension, log archives,
stream restarts and the accuracy of the approximate queries."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import rows_of
from tallyfeed.plans import card_reports, channel_reports, feeds, merchants, runlogs
from tallyfeed.plans.publishing import ResultsTable
from tallyfeed.schemas import CHANNEL_FEED, INPUTS
from tallyfeed.sources.tables import Tables
from tallyfeed.streaming.feeds import digital_stream

D1, D2 = dt.date(2023, 12, 31), dt.date(2024, 1, 1)


def test_replace_days_merges_by_day_and_is_repeatable(spark, scratch, sf001):
    t = Tables(spark, sf001)
    table = ResultsTable(spark, os.path.join(scratch, "results"))
    table.create(feeds.digital_daily(t.digital_txn).withColumn("txn_count", F.lit(0).cast("long")))
    redo = (dt.date(2024, 1, 8), dt.date(2024, 1, 10))
    fresh = feeds.digital_daily(t.digital_txn, *redo)
    for _ in range(2):
        table.replace_days(fresh, *redo)
        after = table.read()
        inside = after.where(F.col("txn_date").between(*redo))
        assert rows_of(inside) == rows_of(fresh)
        assert after.where(~F.col("txn_date").between(*redo)).where("txn_count <> 0").count() == 0
    table.replace_days(fresh.limit(0), dt.date(2024, 1, 8), dt.date(2024, 1, 8))
    assert table.read().where(F.col("txn_date") == dt.date(2024, 1, 8)).count() == 0


def test_history_extension_equals_full_build(spark, sf001):
    snap = Tables(spark, sf001).merchant_snapshot
    cut = (F.col("ingestion_year") * 10000 + F.col("ingestion_month") * 100 + F.col("ingestion_day")) <= 20240120
    early = merchants.merchant_history(snap.where(cut))
    extended = merchants.extend_merchant_history(early, snap.where(~cut))
    assert rows_of(extended) == rows_of(merchants.merchant_history(snap))


def test_history_intervals_on_made_up_register(spark):
    rows = [
        ("1", "A", 2024, 1, 1, 2024), ("1", "A", 2024, 1, 2, 2024), ("1", "B", 2024, 1, 4, 2024),
        ("2", "X", 2024, 1, 1, 2024), ("0002", "W", 2024, 1, 2, 2024), ("3", "Z", 2024, 1, 4, 2024),
    ]
    snap = spark.createDataFrame(rows, INPUTS["merchant_snapshot"])
    got = sorted(tuple(r) for r in merchants.merchant_history(snap).collect())
    assert got == [
        (1, "A", dt.date(2024, 1, 1), dt.date(2024, 1, 2), False),
        (1, "B", dt.date(2024, 1, 4), dt.date(2024, 1, 4), True),
        (2, "W", dt.date(2024, 1, 2), dt.date(2024, 1, 2), False),
        (2, "X", dt.date(2024, 1, 1), dt.date(2024, 1, 1), False),
        (3, "Z", dt.date(2024, 1, 4), dt.date(2024, 1, 4), True),
    ]


def test_archive_adds_each_file_once(spark, scratch, sf001):
    logs = Tables(spark, sf001).run_logs
    archive = runlogs.EventArchive(spark, os.path.join(scratch, "archive"))
    first_half = logs.where(F.col("log_path") < "logs/m")
    archive.add(runlogs.parse_run_logs(first_half))
    archive.add_logs(logs)
    archive.add_logs(logs)
    archive.add(runlogs.parse_run_logs(logs))
    assert rows_of(archive.read()) == rows_of(runlogs.parse_run_logs(logs))


def test_stream_restart_gives_the_batch_result(spark, scratch, sf001):
    source = os.path.join(scratch, "digital_in")
    digital = spark.read.parquet(os.path.join(sf001, "digital_txn.parquet"))
    ingestion = F.make_date("ingestion_year", "ingestion_month", "ingestion_day")
    chunks = [
        digital.where(ingestion < F.lit(dt.date(2024, 1, 1))),
        digital.where((ingestion >= F.lit(dt.date(2024, 1, 1))) & (ingestion < F.lit(dt.date(2024, 2, 1)))),
        digital.where(ingestion >= F.lit(dt.date(2024, 2, 1))),
    ]
    root = os.path.join(scratch, "stream")
    chunks[0].coalesce(1).write.mode("append").parquet(source)
    digital_stream(spark, source, root, max_files=1).run()
    for chunk in chunks[1:]:
        chunk.coalesce(1).write.mode("append").parquet(source)
    stream = digital_stream(spark, source, root, max_files=1)
    stream.run()
    stream.run()
    emitted = stream.result(CHANNEL_FEED)
    assert emitted.groupBy("txn_date", "channel", "txn_key").count().where("count > 1").count() == 0
    stream.finish()
    assert rows_of(stream.result(CHANNEL_FEED)) == rows_of(feeds.digital_daily(digital))


def test_approx_distinct_keys_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    exact = feeds.digital_daily(t.digital_txn).groupBy("txn_date").agg(F.count_distinct("txn_key").alias("n"))
    got = channel_reports.approx_distinct_digital_keys(t.digital_txn).join(exact, "txn_date")
    assert got.where(F.abs(F.col("approx_keys") - F.col("n")) > F.col("n") * 0.05).count() == 0


def test_approx_distinct_merchants_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    got = card_reports.approx_distinct_cnp_merchants(t.debit_txn, t.credit_txn).collect()
    for card, feed, table in (("debit", "debit_cnp", t.debit_txn), ("credit", "credit_cnp", t.credit_txn)):
        c = feeds.card_candidates(table, feed, dt.date(2023, 12, 1), dt.date(2024, 2, 29))
        exact = {r[0]: (r[1], r[2]) for r in c.groupBy(F.date_format("txn_date", "yyyy-MM")).agg(
            F.count(F.lit(1)), F.count_distinct("merchant_id")).collect()}
        for r in got:
            if r.card == card:
                n_rows, n_distinct = exact[r.month]
                assert r.candidates == n_rows
                assert abs(r.approx_merchants - n_distinct) <= 0.05 * n_distinct


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    t = Tables(spark, sf001)
    got = card_reports.approx_amount_quantiles(t.debit_txn, t.merchant_snapshot)
    register = feeds.snapshot_rows(t.merchant_snapshot, dt.date(2023, 12, 1), dt.date(2024, 2, 29))
    cand = feeds.card_candidates(t.debit_txn, "debit_cnp", dt.date(2023, 12, 1), dt.date(2024, 2, 29))
    matches = cand.join(register.withColumnRenamed("snap_date", "txn_date"), ["txn_date", "merchant_id"])
    counts = {r[0]: r[1] for r in matches.groupBy("merchant_name").count().collect()}
    values = matches.where(F.col("amount").isNotNull()).select("merchant_name", F.col("amount").cast("double").alias("v"))
    ranked = values.withColumn("rank", F.row_number().over(Window.partitionBy("merchant_name").orderBy("v")))
    by_name = {}
    for r in ranked.collect():
        by_name.setdefault(r.merchant_name, []).append(r.v)
    for r in got.collect():
        assert r.matches == counts[r.merchant_name]
        vals = sorted(by_name.get(r.merchant_name, []))
        if not vals:
            assert r.p50 is None and r.p95 is None
            continue
        n = len(vals)
        for q, est in ((0.5, r.p50), (0.95, r.p95)):
            target = q * n
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            assert est in vals
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_merchants_two_step_ranking_is_exact(spark):
    rows = [("2024-01", f"m{i:03d}", Decimal(i % 37)) for i in range(300)]
    df = spark.createDataFrame(rows, "month string, merchant_name string, total_amount decimal(38,2)")
    order = [F.col("total_amount").desc(), F.col("merchant_name").asc()]
    got = [(r.rank, r.merchant_name) for r in card_reports.top_per_group(df, ["month"], order, 10, buckets=7)
           .orderBy("rank").collect()]
    want = sorted(rows, key=lambda r: (-r[2], r[1]))[:10]
    assert got == [(i + 1, r[1]) for i, r in enumerate(want)]


def test_stored_history_extends_by_merge_and_survives_a_stop(spark, scratch, sf001, monkeypatch):
    from tallyfeed.plans.publishing import MerchantHistoryTable

    snap = Tables(spark, sf001).merchant_snapshot
    day = F.col("ingestion_year") * 10000 + F.col("ingestion_month") * 100 + F.col("ingestion_day")
    table = MerchantHistoryTable(spark, os.path.join(scratch, "history"))
    table.create(snap.where(day <= 20240110))
    table.extend(snap.where((day > 20240110) & (day <= 20240201)))
    table.extend(snap.where(day > 20240201))
    full = rows_of(merchants.merchant_history(snap))
    assert rows_of(table.read()) == full

    stopped = MerchantHistoryTable(spark, os.path.join(scratch, "history-stopped"))
    stopped.create(snap.where(day <= 20240201))
    real_write = type(spark.range(1).write).parquet
    calls = {"n": 0}

    def stop_after_first(self, path, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("stopped between the two writes")
        return real_write(self, path, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1).write), "parquet", stop_after_first)
    try:
        stopped.extend(snap.where(day > 20240201))
    except RuntimeError:
        pass
    monkeypatch.undo()
    stopped.extend(snap.where(day > 20240201))
    assert rows_of(stopped.read()) == full


def test_verdict_stream_judges_each_closed_day_once(spark, scratch, sf001):
    from tallyfeed.plans import channel_reports
    from tallyfeed.streaming.verdicts import DayVerdictStream

    source = os.path.join(scratch, "digital_in")
    digital = spark.read.parquet(os.path.join(sf001, "digital_txn.parquet"))
    ingestion = F.make_date("ingestion_year", "ingestion_month", "ingestion_day")
    bounds = [dt.date(2023, 11, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 4, 1)]
    root = os.path.join(scratch, "stream")
    for lo, hi in zip(bounds, bounds[1:]):
        digital.where((ingestion >= F.lit(lo)) & (ingestion < F.lit(hi))).coalesce(1).write.mode("append").parquet(source)
        stream = digital_stream(spark, source, os.path.join(root, "feed"), max_files=1)
        judge = DayVerdictStream(spark, stream, os.path.join(root, "verdicts"))
        stream.run()
        judge.run()
    stream.finish()
    judge.finish()
    got = judge.result()
    assert got.groupBy("txn_date").count().where("count > 1").count() == 0
    want = channel_reports.quality_gate(spark, digital).where("row_count > 0")
    assert rows_of(got) == rows_of(want)
