"""Property checks of the digital feed against a brute-force count, on
random rows that include NULLs, impossible dates, padded text and late loads.
The rows are made up by the test."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyfeed.plans import feeds
from tallyfeed.schemas import INPUTS

START, END = dt.date(2024, 2, 26), dt.date(2024, 3, 2)

parts = st.tuples(st.sampled_from([2024, None]), st.sampled_from([2, 3, 13, None]), st.sampled_from([0, 1, 2, 28, 29, 30, None]))
rows = st.lists(
    st.tuples(
        parts,
        st.sampled_from(["APP", " APP", "APP ", "app", "SVP", None]),
        st.sampled_from([1, 12, 7, None]),
        st.sampled_from(["2X", "X", " M", "M ", "", None]),
        st.sampled_from([0, 1, None]),
        st.sampled_from([0, 0, 0, 1]),
    ),
    max_size=40,
)


def real_date(y, m, d):
    try:
        return dt.date(y, m, d)
    except (TypeError, ValueError):
        return None


def brute_force(raw):
    out = Counter()
    for (y, m, d), channel, code, device, response, lag in raw:
        day = real_date(y, m, d)
        if day is None or response != 0 or lag != 0 or not (START <= day <= END):
            continue
        trimmed = channel.strip(" ") if channel is not None else None
        key = None
        if None not in (trimmed, code, device):
            key = (trimmed + str(code) + device).strip(" ")
        out[(day, trimmed, key)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=rows)
def test_digital_daily_equals_brute_force(spark, raw):
    table = []
    for i, ((y, m, d), channel, code, device, response, lag) in enumerate(raw):
        day = real_date(y, m, d)
        load = (day + dt.timedelta(days=lag)) if day else dt.date(2024, 2, 27)
        table.append((i, y, m, d, channel, code, device, response, load.year, load.month, load.day))
    df = spark.createDataFrame(table, INPUTS["digital_txn"])
    got = Counter({(r.txn_date, r.channel, r.txn_key): r.txn_count for r in feeds.digital_daily(df, START, END).collect()})
    assert got == brute_force(raw)


codes = st.sampled_from(["12", "0012", "13", "x1", "", "-5", "99999999999999999999", None])
purchases = st.lists(
    st.tuples(
        st.sampled_from([20240115, 20240116, 20240230, 2024011, None]),
        codes,
        st.sampled_from(["1.00", "2.50", None]),
        st.sampled_from(["COMPRA", "compra", "RETIRO"]),
        st.sampled_from(["No Presente", "No presente", "Presente"]),
        st.sampled_from([(2024, 1), (2024, 2)]),
    ),
    max_size=30,
)
register = st.lists(
    st.tuples(codes, st.sampled_from(["Shop A", "Shop B", "shop a", None]), st.sampled_from([15, 16])),
    max_size=8,
)


def number(code):
    if code is None:
        return None
    body = code[1:] if code.startswith("-") else code
    if not body.isdigit():
        return None
    value = int(code)
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(buys=purchases, snap=register)
def test_debit_feed_equals_brute_force(spark, buys, snap):
    from decimal import Decimal

    debit = spark.createDataFrame(
        [(i, k, c, Decimal(a) if a else None, g, e, y, m) for i, (k, c, a, g, e, (y, m)) in enumerate(buys)],
        INPUTS["debit_txn"],
    )
    reg = spark.createDataFrame([(c or "", n, 2024, 1, d, 2024) for c, n, d in snap], INPUTS["merchant_snapshot"])
    got = {(r.txn_date, r.merchant_name): (r.txn_count, r.total_amount)
           for r in feeds.debit_cnp_daily(debit, reg, dt.date(2024, 1, 1), dt.date(2024, 2, 29)).collect()}
    want = {}
    for key, code, amount, group, env, (y, m) in buys:
        day = real_date(key // 10000, key // 100 % 100, key % 100) if key else None
        if group != "COMPRA" or env != "No Presente" or day is None or (y, m) != (day.year, day.month):
            continue
        for reg_code, name, reg_day in snap:
            if dt.date(2024, 1, reg_day) == day and number(code) is not None and number(code) == number(reg_code or ""):
                n, total = want.get((day, name), (0, None))
                if amount is not None:
                    total = (total or Decimal("0")) + Decimal(amount)
                want[(day, name)] = (n + 1, total)
    assert got == want
