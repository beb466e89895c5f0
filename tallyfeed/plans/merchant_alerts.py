"""Days on which a merchant's card-not-present purchases are far from usual.

Each merchant is compared with itself: the number of purchases and their value
with those of its own earlier days, and its dearest purchase with the earlier
purchases. A day is summed up in one row with a quantile sketch of its amounts;
sketches of many days merge into one, so raw purchases are read once, and what a
merchant's history takes doesn't grow with its purchases.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfeed.config import DEFAULT_END, DEFAULT_START
from tallyfeed.plans.feeds import card_candidates, snapshot_rows
from tallyfeed.sources.tables import Tables

#: How many earlier calendar days are learned from, and how many of them must
#: have purchases before a merchant is judged.
HISTORY_DAYS, LEAST_DAYS = 28, 7
#: Measures are compared by their logarithms. A merchant whose days hardly differ
#: is taken to vary by this much, so that small numbers raise no alarm.
LEAST_SPREAD = math.log(1.5)
#: Spreads from the usual value at which a day is reported.
LIMIT = 5.0
#: Half the distance between a normal distribution's quartiles, in spreads.
_QUARTILE = 0.6745


def merchant_days(purchases: DataFrame) -> DataFrame:
    """One row per merchant and day of ``purchases`` (txn_date, merchant_id,
    amount): count, value, dearest purchase and a sketch of the amounts."""
    amount = F.col("amount").cast("double")
    return purchases.groupBy("merchant_id", "txn_date").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.greatest(F.coalesce(F.sum("amount"), F.lit(0)).cast("double"), F.lit(0.0)).alias("value"),
        F.max(amount).alias("dearest"),
        F.kll_sketch_agg_double(amount).alias("amounts"),
    )


def unusual_days(days: DataFrame, limit: float = LIMIT) -> DataFrame:
    """The rows of :func:`merchant_days` that are far from the merchant's last
    ``HISTORY_DAYS`` days, by ``measure``: 'purchases', 'value' or 'dearest'.
    ``score`` says by how many spreads, below nought if there was less than
    usual. A day is judged by earlier days alone."""
    before = Window.partitionBy("merchant_id").orderBy(F.unix_date("txn_date")).rangeBetween(-HISTORY_DAYS, -1)

    def size(measure: str | Column) -> Column:
        return F.log1p(F.greatest(F.col(measure) if isinstance(measure, str) else measure, F.lit(0.0)))

    known = days.withColumn("known_days", F.count(F.lit(1)).over(before))
    for measure in ("purchases", "value"):
        known = known.withColumn(f"{measure}_usual", F.percentile(size(measure), [0.25, 0.5, 0.75]).over(before))
    known = known.withColumn("earlier", F.kll_merge_agg_double("amounts").over(before)).where(F.col("known_days") >= LEAST_DAYS)

    def judged(measure: str, usual: Column, spread: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.col(measure).cast("double").alias("observed"),
            F.expm1(usual).alias("usual"),
            ((size(measure) - usual) / F.greatest(spread, F.lit(LEAST_SPREAD))).alias("score"),
        )

    def daily(measure: str) -> Column:
        quartiles = F.col(f"{measure}_usual")
        return judged(measure, quartiles[1], (quartiles[2] - quartiles[0]) / (2 * _QUARTILE))

    # The dearest purchase is measured from the top of the earlier ones. A
    # sketch of null amounts alone has no quantiles.
    amounts = F.when(F.kll_sketch_get_n_double("earlier") > 0, F.col("earlier"))
    top, middle = (size(F.kll_sketch_get_quantile_double(amounts, F.lit(q))) for q in (0.99, 0.5))
    measures = F.array(daily("purchases"), daily("value"), judged("dearest", top, (top - middle) / 2))
    found = known.select("merchant_id", "txn_date", F.inline(measures))
    # A cheap day is nothing unusual in itself.
    return found.where((F.col("score") > limit) | ((F.col("score") < -limit) & (F.col("measure") != "dearest")))


def cnp_merchant_alerts(tables: Tables, start=DEFAULT_START, end=DEFAULT_END, limit: float = LIMIT) -> DataFrame:
    """One row per merchant, day and measure far from usual, debit and credit
    cards together, with the merchant's name of that day, if it is registered."""
    cards = (("debit_cnp", tables.debit_txn), ("credit_cnp", tables.credit_txn))
    purchases = [card_candidates(t, feed, start, end).select("txn_date", "merchant_id", "amount") for feed, t in cards]
    days = merchant_days(reduce(DataFrame.unionByName, purchases).where(F.col("merchant_id").isNotNull()))
    names = snapshot_rows(tables.merchant_snapshot, start, end).groupBy(F.col("snap_date").alias("txn_date"), "merchant_id").agg(
        F.min("merchant_name").alias("merchant_name")
    )
    return unusual_days(days, limit).join(names, ["txn_date", "merchant_id"], "left").select(
        "txn_date", F.col("merchant_id").alias("merchant_number"), "merchant_name", "measure", "observed", "usual", "score"
    )


# ---------------------------------------------------------------- jobs on a folder


def run_cnp_merchant_alerts(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END):
    return cnp_merchant_alerts(Tables(spark, tables_dir), start, end)
