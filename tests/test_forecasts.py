"""The learned volume gate and the late-arrival forecast against brute-force
computations on small made-up series."""

import datetime as dt
import math
import statistics

from tallyfeed.plans import monitoring
from tallyfeed.schemas import INPUTS


def test_forecast_gate_matches_brute_force(spark):
    start = dt.date(2024, 1, 1)
    # made-up daily totals: a weekly pattern, one collapse and one empty day
    totals = []
    for i in range(50):
        d = start + dt.timedelta(days=i)
        base = 100 if d.weekday() < 5 else 30
        totals.append(("digital", d, {20: 10, 33: 0}.get(i, base + i % 3)))
    df = spark.createDataFrame(totals, "feed string, txn_date date, total long")
    got = {r.txn_date: r for r in monitoring.forecast_gate(df).collect()}
    for feed, d, total in totals:
        past = [t for f, x, t in totals if x < d and (d - x).days % 7 == 0 and (d - x).days <= 28 and t > 0]
        expected = statistics.median(past) if len(past) >= 2 else None
        r = got[d]
        assert r.history_days == len(past)
        assert r.expected == expected
        assert r.passed == (total > 0 and (expected is None or total >= 0.5 * expected))
    assert not got[start + dt.timedelta(days=20)].passed
    assert not got[start + dt.timedelta(days=33)].passed


def made_up_loads():
    """Business days with 10 rows on the day and some 1 or 3 days later."""
    for day in range(1, 21):
        for lag, n in ((0, 10), (1, day % 4), (3, 1 if day % 5 == 0 else 0)):
            yield from [(dt.date(2024, 1, day), lag)] * n


def late_shares(spark, loads):
    rows = []
    for i, (day, lag) in enumerate(loads):
        load = day + dt.timedelta(days=lag)
        rows.append((i, day.year, day.month, day.day, "APP", 1, "M", 0, load.year, load.month, load.day))
    df = spark.createDataFrame(rows, INPUTS["digital_txn"])
    found = monitoring.late_share_forecast(df, dt.date(2024, 1, 1), dt.date(2024, 1, 31), max_lag=4)
    return {r.txn_date: r for r in found.collect()}


def test_late_share_forecast_matches_brute_force(spark):
    loads = list(made_up_loads())
    got = late_shares(spark, loads)
    for d, r in got.items():
        own = [lag for day, lag in loads if day == d]
        assert r.rows_loaded == len(own) and r.late_rows == sum(lag > 0 for lag in own)
        assert abs(r.late_share - r.late_rows / r.rows_loaded) < 1e-12
        growths = []
        for age in range(1, 5):
            old_enough = [x for x in got if age <= (d - x).days < age + 14]
            upto = [sum(day in old_enough and lag <= a for day, lag in loads) for a in (age - 1, age)]
            growths.append(upto[1] / upto[0] if upto[0] else None)
        if None in growths:
            assert r.forecast_late_share is None and r.forecast_days_to_target is None
            continue
        assert abs(r.forecast_late_share - (1 - 1 / math.prod(growths))) < 1e-9
        assert r.forecast_days_to_target == min(k for k in range(5) if 1 / math.prod(growths[k:]) >= 0.99)
    assert sum(r.forecast_late_share is not None for r in got.values()) == 16


def test_rows_loaded_later_change_no_forecast(spark):
    loads = list(made_up_loads())
    whole = late_shares(spark, loads)
    day = dt.date(2024, 1, 14)
    then = late_shares(spark, [(d, lag) for d, lag in loads if d + dt.timedelta(days=lag) <= day])
    assert then[day].forecast_late_share == whole[day].forecast_late_share is not None
    assert then[day].forecast_days_to_target == whole[day].forecast_days_to_target
