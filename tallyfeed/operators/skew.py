"""Joins that stay balanced when one key holds a large share of the rows.

Where the rows of a hot key cannot be aggregated away before a join (each
row must stay apart), the many-rows side is spread over ``buckets`` salt
values by a hash of its own columns, and the other side (one row per key
after aggregation) is copied once per salt value. Each (key, salt) pair then
lands in its own task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def salted_inner_join(
    many: DataFrame, few: DataFrame, keys: list[str], salt_of: list[str], buckets: int = 8
) -> DataFrame:
    """Inner equi-join of ``many`` and ``few`` on ``keys``, with ``many``
    salted by a hash of its ``salt_of`` columns. Exact: every pair that
    matches on ``keys`` is produced once."""
    salted = many.withColumn("_salt", F.pmod(F.xxhash64(*salt_of), F.lit(buckets)))
    copied = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(copied, [*keys, "_salt"], "inner").drop("_salt")


def hot_key_salted_join(
    many: DataFrame,
    few: DataFrame,
    keys: list[str],
    salt_of: list[str],
    buckets: int = 8,
    hot_fraction: float = 1e-4,
) -> DataFrame:
    """Inner equi-join that spreads only the hot keys of ``many``.

    A key is hot when it holds more than ``hot_fraction`` of ``many``'s rows,
    so there are at most ``1 / hot_fraction`` hot keys: that list has a
    proven size bound and is broadcast. Rows of hot keys are spread over
    ``buckets`` salt values and the matching rows of ``few`` are copied once
    per salt value; every other key joins as usual (salt 0, one copy).
    Exact: every matching pair is produced once."""
    counts = many.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    hot = (
        counts.where(F.col("_n") > F.lit(total * hot_fraction))
        .select(*keys, F.lit(True).alias("_hot"))
    )
    bounded_hot = F.broadcast(hot)
    spread = many.join(bounded_hot, keys, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*salt_of), F.lit(buckets))).otherwise(F.lit(0)),
    )
    copies = few.join(bounded_hot, keys, "left").withColumn(
        "_salt",
        F.explode(
            F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        ),
    )
    return spread.drop("_hot").join(copies.drop("_hot"), [*keys, "_salt"], "inner").drop("_salt")
