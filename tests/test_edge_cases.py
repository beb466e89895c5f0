"""Hand-written rows for the rules that are easy to get wrong.

All rows are made up for these tests; they follow the input schemas."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyfeed.plans import feeds
from tallyfeed.schemas import INPUTS

D = dt.date(2024, 1, 15)


def digital(spark, rows):
    full = [(i, 2024, 1, 15, c, code, dev, rc, iy, im, idd) for i, (c, code, dev, rc, iy, im, idd) in enumerate(rows)]
    return spark.createDataFrame(full, INPUTS["digital_txn"])


def test_digital_keys_nulls_and_same_day(spark):
    ok = (2024, 1, 15)
    df = digital(
        spark,
        [
            ("APP ", 7, "M ", 0, *ok),
            ("APP", 7, "M", 0, *ok),
            ("APP", 7, " M", 0, *ok),
            ("APP", 1, "2X", 0, *ok),
            ("APP", 12, "X", 0, *ok),
            ("APP", 7, None, 0, *ok),
            ("ZZZ", 7, "M", 0, *ok),
            ("APP", 7, "M", 1, *ok),
            ("APP", 7, "M", 0, 2024, 1, 16),
        ],
    )
    got = {(r.channel, r.txn_key): r.txn_count for r in feeds.digital_daily(df, D, dt.date(2024, 1, 16)).collect()}
    assert got == {
        ("APP", "APP7M"): 2,
        ("APP", "APP7 M"): 1,
        ("APP", "APP12X"): 2,
        ("APP", None): 1,
        ("ZZZ", "ZZZ7M"): 1,
    }


def test_digital_impossible_dates_match_no_day(spark):
    rows = [(1, 2024, 2, 30, "APP", 1, "M", 0, 2024, 2, 30), (2, 2024, 13, 1, "APP", 1, "M", 0, 2024, 13, 1),
            (3, 2024, 2, 29, "APP", 1, "M", 0, 2024, 2, 29), (4, None, 1, 1, "APP", 1, "M", 0, 2024, 1, 1)]
    df = spark.createDataFrame(rows, INPUTS["digital_txn"])
    got = feeds.digital_daily(df, dt.date(2023, 12, 1), dt.date(2024, 3, 31)).collect()
    assert [(r.txn_date, r.txn_count) for r in got] == [(dt.date(2024, 2, 29), 1)]


def test_physical_stacks_branch_tables_and_drops_late_years(spark):
    b = INPUTS["branch_txn_a"]
    a_rows = [(1, 2024, 1, 15, 7, 0, 1, 2024, 2024), (2, 2023, 12, 31, 7, 1, 1, 2024, 2024),
              (3, 2024, 1, 15, 7, 2, 1, 2024, 2024), (4, 2024, 2, 31, 7, 0, 1, 2024, 2024)]
    b_rows = [(1, 2024, 1, 15, 7, 1, 1, 2024, 2024), (2, 2024, 1, 15, 8, 1, 0, 2024, 2024)]
    agent = [(1, 2024, 1, 15, 7, 1, 2024, 2024), (2, 2024, 1, 15, 9, 0, 2024, 2024)]
    out = feeds.physical_daily(
        spark.createDataFrame(a_rows, b), spark.createDataFrame(b_rows, b),
        spark.createDataFrame(agent, INPUTS["agent_txn"]), dt.date(2023, 12, 1), dt.date(2024, 2, 29),
    ).collect()
    assert sorted((r.txn_date, r.channel, r.txn_key, r.txn_count) for r in out) == [
        (D, "CB", "CB7CB", 1),
        (D, "SUC", "SUC7SUC", 1),
        (D, "SUC", "SUC7SUC", 1),
    ]


def test_card_join_casts_codes_and_multiplies_register_copies(spark):
    snap = [(c, n, 2024, 1, 15, 2024) for c, n in
            [("12", "Shop A"), ("13", "Shop A"), ("20", "Shop B"), ("020", "Shop B"), ("30", "Shop C")]]
    register = spark.createDataFrame(snap, INPUTS["merchant_snapshot"])
    purchases = [("0012", "10.00", "No Presente"), ("13", "5.50", "No Presente"), ("20", "4.00", "No Presente"),
                 ("30", None, "No Presente"), ("99", "1.00", "No Presente"), ("x1", "1.00", "No Presente"),
                 (None, "1.00", "No Presente"), ("12", "7.00", "No presente")]
    rows = [(i, 20240115, code, Decimal(a) if a else None, "COMPRA", env, 2024, 1)
            for i, (code, a, env) in enumerate(purchases)]
    debit = spark.createDataFrame(rows, INPUTS["debit_txn"])
    got = {r.merchant_name: (r.txn_count, r.total_amount)
           for r in feeds.debit_cnp_daily(debit, register, D, D).collect()}
    assert got == {
        "Shop A": (2, Decimal("15.50")),
        "Shop B": (2, Decimal("8.00")),
        "Shop C": (1, None),
    }


def test_card_day_without_register_snapshot_is_empty(spark):
    register = spark.createDataFrame([("12", "Shop A", 2024, 1, 14, 2024)], INPUTS["merchant_snapshot"])
    debit = spark.createDataFrame([(1, 20240115, "12", Decimal("1.00"), "COMPRA", "No Presente", 2024, 1)],
                                  INPUTS["debit_txn"])
    assert feeds.debit_cnp_daily(debit, register, D, D).count() == 0


def test_credit_text_keys_must_be_exact(spark):
    register = spark.createDataFrame([("12", "Shop A", 2024, 1, 15, 2024)], INPUTS["merchant_snapshot"])
    keys = ["20240115", "2024-01-15", "20240115 ", "20240230"]
    rows = [(i, k, "12", Decimal("1.00"), "COMPRA", "No presente", 2024, 1) for i, k in enumerate(keys)]
    credit = spark.createDataFrame(rows, INPUTS["credit_txn"])
    out = feeds.credit_cnp_daily(credit, register, dt.date(2024, 1, 1), dt.date(2024, 2, 29)).collect()
    assert [(r.txn_date, r.txn_count) for r in out] == [(D, 1)]


def test_range_equals_union_of_single_days(spark, sf001):
    from tallyfeed.sources.tables import Tables

    t = Tables(spark, sf001)
    days = [dt.date(2024, 1, 8), dt.date(2024, 1, 9), dt.date(2024, 1, 10)]
    whole = feeds.debit_cnp_daily(t.debit_txn, t.merchant_snapshot, days[0], days[-1])
    parts = None
    for d in days:
        one = feeds.debit_cnp_daily(t.debit_txn, t.merchant_snapshot, d, d)
        parts = one if parts is None else parts.unionByName(one)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


def test_feed_plan_pushes_bounds_into_the_scan_and_uses_no_python(spark, sf001):
    plan = feeds.run_digital_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in plan and "ingestion_year" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "txn_id" not in scan.split("ReadSchema")[1]


def test_missing_column_is_reported(spark):
    import pytest

    from tallyfeed.sources.tables import SchemaMismatch

    bad = spark.createDataFrame([(1, "x")], "txn_id long, channel string")
    with pytest.raises(SchemaMismatch):
        feeds.digital_daily(bad)
    wrong_type = spark.createDataFrame([(1, "20240115")], "txn_id long, date_key string").withColumn(
        "merchant_code", F.lit("1"))
    with pytest.raises(SchemaMismatch):
        feeds.debit_cnp_daily(wrong_type, wrong_type)


def test_tables_from_the_catalog(spark, sf001):
    from tallyfeed.sources.tables import Tables

    spark.read.parquet(f"{sf001}/digital_txn.parquet").createOrReplaceTempView("digital_txn")
    from_catalog = feeds.digital_daily(Tables(spark, "catalog:").digital_txn)
    from_files = feeds.run_digital_daily(spark, sf001)
    assert from_catalog.exceptAll(from_files).count() == 0 and from_files.exceptAll(from_catalog).count() == 0
    spark.catalog.dropTempView("digital_txn")


def test_partitioned_table_is_pruned_to_the_range(spark, sf0001, scratch):
    import os

    from tallyfeed.sources.tables import Tables

    folder = os.path.join(scratch, "tables")
    spark.read.parquet(f"{sf0001}/digital_txn.parquet").write.partitionBy(
        "ingestion_year", "ingestion_month", "ingestion_day").parquet(os.path.join(folder, "digital_txn.parquet"))
    first, last = dt.date(2024, 1, 8), dt.date(2024, 1, 10)
    df = feeds.digital_daily(Tables(spark, folder).digital_txn, first, last)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and "ingestion_day" in scan.split("PartitionFilters: [")[1]
    flat = feeds.digital_daily(Tables(spark, sf0001).digital_txn, first, last)
    assert df.exceptAll(flat).count() == 0 and flat.exceptAll(df).count() == 0


def test_one_day_query_needs_zero_padded_real_days(spark, sf001):
    from tallyfeed.plans import channel_reports

    assert channel_reports.run_digital_one_day(spark, sf001, "2024", "1", "15").count() == 0
    assert channel_reports.run_digital_one_day(spark, sf001, "2024", "02", "30").count() == 0
    one = channel_reports.run_digital_one_day(spark, sf001, "2024", "01", "15")
    ranged = feeds.run_digital_daily(spark, sf001, D, D)
    assert one.count() > 0 and one.exceptAll(ranged).count() == 0 and ranged.exceptAll(one).count() == 0


def test_hot_key_salted_join_is_exact_with_one_dominant_key(spark):
    from tallyfeed.operators.skew import hot_key_salted_join, salted_inner_join

    # made-up rows: key 777 holds most of the many side, the rest are spread out
    many = spark.range(20000).select(
        F.when(F.col("id") % 3 != 0, F.lit(777)).otherwise(F.col("id") % 50).alias("k"), F.col("id").alias("v")
    )
    few = spark.createDataFrame([(777, "hot"), (777, "hot-copy"), (1, "a"), (2, "b"), (999, "none")], "k long, name string")
    plain = many.join(few, "k")
    for joined in (hot_key_salted_join(many, few, ["k"], ["v"], buckets=4), salted_inner_join(many, few, ["k"], ["v"], 4)):
        assert joined.count() == plain.count()
        assert joined.exceptAll(plain).count() == 0 and plain.exceptAll(joined).count() == 0


def test_merchant_numbers_follow_one_rule(spark):
    from tallyfeed.functions.columns import merchant_number

    # made-up codes covering signs, spaces, padding and 64-bit limits
    codes = ["12", "0012", "-5", "-0", "+12", " 12", "12 ", "", "x1", "12A45", "0000-77", "N/A",
             "9223372036854775807", "9223372036854775808", "-9223372036854775808", "00000000000000000012",
             "99999999999999999999", None]

    def expected(code):
        if code is None:
            return None
        body = code[1:] if code.startswith("-") else code
        if not body.isdigit():
            return None
        value = int(code)
        return value if -(2**63) <= value < 2**63 else None

    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = {r.code: r.n for r in df.select("code", merchant_number("code").alias("n")).collect()}
    assert got == {c: expected(c) for c in codes}


def test_merchant_code_classes(spark):
    from tallyfeed.plans import card_reports

    register = spark.createDataFrame([("0012", "Shop", 2024, 1, 15, 2024)], INPUTS["merchant_snapshot"])
    rows = [(i, 20240115, code, Decimal("1.00"), "PAGO", "Presente", 2024, 1)
            for i, code in enumerate(["12", "000000000012", "13", "x1", "", None, "99999999999999999999"])]
    debit = spark.createDataFrame(rows, INPUTS["debit_txn"])
    credit = spark.createDataFrame([], INPUTS["credit_txn"])
    got = {(r.table_name, r.code_class): r.row_count
           for r in card_reports.merchant_code_quality(debit, credit, register).collect()}
    assert got == {("debit_txn", "known"): 2, ("debit_txn", "unknown"): 1,
                   ("debit_txn", "not_integer"): 3, ("debit_txn", "null"): 1}
