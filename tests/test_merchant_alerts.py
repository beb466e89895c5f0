"""Merchant alerts on made-up purchases with planted outliers."""

import datetime as dt
import random
from decimal import Decimal

from tallyfeed.plans.merchant_alerts import merchant_days, run_cnp_merchant_alerts, unusual_days

FIRST = dt.date(2024, 1, 1)


def purchases():
    """Three merchants over 60 days: a large one with a burst on day 40, a dear
    purchase on day 50 and hardly any sales on day 55; a small steady one; and
    one without amounts."""
    rng = random.Random(6)
    for i in range(60):
        day = FIRST + dt.timedelta(days=i)
        for _ in range({40: 900, 55: 1}.get(i, rng.randint(35, 60))):
            yield day, 1, Decimal(rng.randint(500, 9000)) / 100
        if i == 50:
            yield day, 1, Decimal(250_000)
        for _ in range(rng.randint(0, 3)):
            yield day, 2, Decimal(rng.randint(500, 2000)) / 100
        yield day, 3, None


def test_planted_outliers_are_found_from_earlier_days_alone(spark):
    rows = list(purchases())

    def found(rows):
        table = spark.createDataFrame(rows, "txn_date date, merchant_id long, amount decimal(18,2)")
        alerts = unusual_days(merchant_days(table)).collect()
        return {((r.txn_date - FIRST).days, r.merchant_id, r.measure, r.score > 0): r.score for r in alerts}

    whole = found(rows)
    assert {(40, 1, "purchases", True), (40, 1, "value", True), (50, 1, "value", True), (50, 1, "dearest", True),
            (55, 1, "purchases", False), (55, 1, "value", False)} == set(whole)
    until = found([r for r in rows if (r[0] - FIRST).days <= 40])
    assert until == {k: v for k, v in whole.items() if k[0] <= 40}


def test_alerts_are_rare_on_the_tables(spark, sf001):
    alerts = run_cnp_merchant_alerts(spark, sf001)
    assert alerts.columns == ["txn_date", "merchant_number", "merchant_name", "measure", "observed", "usual", "score"]
    assert alerts.count() < 200
