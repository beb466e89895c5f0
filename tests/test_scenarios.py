"""Catch-up scenarios on altered copies of the tables: a day whose channels
are all unknown, and a day without register snapshot. The alterations are
made up for the test."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tallyfeed.plans.catchup import FeedState, catch_up_all
from tallyfeed.sources.tables import Tables

RUN = dt.date(2024, 1, 31)


def altered_tables(spark, source, folder):
    os.makedirs(folder)
    for name in os.listdir(source):
        if name not in ("digital_txn.parquet", "merchant_snapshot.parquet"):
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    digital = spark.read.parquet(os.path.join(source, "digital_txn.parquet"))
    on_25th = (F.col("txn_year") == 2024) & (F.col("txn_month") == 1) & (F.col("txn_day") == 25)
    digital.withColumn("channel", F.when(on_25th, F.lit("ZZZ")).otherwise(F.col("channel"))).write.parquet(
        os.path.join(folder, "digital_txn.parquet"))
    snapshot = spark.read.parquet(os.path.join(source, "merchant_snapshot.parquet"))
    on_20th = (F.col("ingestion_year") == 2024) & (F.col("ingestion_month") == 1) & (F.col("ingestion_day") == 20)
    snapshot.where(~on_20th).write.parquet(os.path.join(folder, "merchant_snapshot.parquet"))
    return Tables(spark, folder)


def days(a, b):
    return [dt.date(2024, 1, d) for d in range(a, b + 1)]


def test_rejected_days_stop_each_feed_and_a_rerun_after_repair_catches_up(spark, sf001, scratch):
    tables = altered_tables(spark, sf001, os.path.join(scratch, "tables"))
    state = FeedState(spark, os.path.join(scratch, "feeds"))
    state.bookmarks.seed(spark.createDataFrame(
        [("digital", dt.date(2024, 1, 20)), ("physical", dt.date(2024, 1, 30)),
         ("debit_cnp", dt.date(2024, 1, 15)), ("credit_cnp", dt.date(2024, 1, 29))],
        "feed string, last_date date"))
    state.history.seed(tables.feed_run_history)
    before = state.history.read().count()
    runs = {r.feed: r for r in catch_up_all(spark, tables, state, RUN)}
    assert (runs["digital"].outcome, runs["digital"].published_days, runs["digital"].rejected_day) == (
        "failed", days(21, 24), dt.date(2024, 1, 25))
    assert (runs["physical"].outcome, runs["physical"].published_days) == ("up_to_date", [])
    assert (runs["debit_cnp"].outcome, runs["debit_cnp"].published_days, runs["debit_cnp"].rejected_day) == (
        "failed", days(16, 19), dt.date(2024, 1, 20))
    assert (runs["credit_cnp"].outcome, runs["credit_cnp"].published_days) == ("succeeded", [dt.date(2024, 1, 30)])
    assert state.bookmarks.latest("digital") == dt.date(2024, 1, 24)
    assert state.bookmarks.latest("debit_cnp") == dt.date(2024, 1, 19)

    repaired = Tables(spark, sf001)
    again = {r.feed: r for r in catch_up_all(spark, repaired, state, RUN)}
    assert again["digital"].published_days == days(25, 30) and again["digital"].outcome == "succeeded"
    assert again["debit_cnp"].published_days == days(20, 30) and again["debit_cnp"].outcome == "succeeded"
    assert again["credit_cnp"].outcome == "up_to_date" and again["physical"].outcome == "up_to_date"
    assert state.history.read().count() == before + 8
