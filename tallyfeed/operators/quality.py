"""Per-day checks of a feed result and the publishable prefix.

A digital or physical day passes when it has rows and some text in any column
is a known channel code; a card day passes when it has rows. A run publishes only the days before the first failing day.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.functions.columns import is_known_channel


def day_stats(result: DataFrame, check_channels: bool, count_nulls: bool = False) -> DataFrame:
    """Per day: ``row_count`` and ``has_known_channel`` of a feed result, and
    with ``count_nulls`` also ``null_counts``, the nulls by column name."""
    if check_channels:
        texts = [f.name for f in result.schema.fields if isinstance(f.dataType, T.StringType)]
        known = reduce(or_, [is_known_channel(c) for c in texts], F.lit(False))
        known_agg = F.coalesce(F.bool_or(known), F.lit(False))
    else:
        known_agg = F.lit(True)
    measures = [F.count(F.lit(1)).alias("row_count"), known_agg.alias("has_known_channel")]
    if count_nulls:
        nulls = [x for c in result.columns for x in (F.lit(c), F.count_if(F.col(c).isNull()))]
        measures.append(F.create_map(*nulls).alias("null_counts"))
    return result.groupBy("txn_date").agg(*measures)


def day_verdicts(
    days: DataFrame, result: DataFrame, check_channels: bool, min_rows: int = 1, count_nulls: bool = False
) -> DataFrame:
    """A verdict for every calendar day in ``days`` (column ``txn_date``):
    row_count, has_known_channel, passed and reason ('empty',
    'no_known_channel', 'too_few_rows' or NULL when passed). With the default
    ``min_rows`` of 1, result size alone never fails a day. Feeds without
    channels (``check_channels`` false) have a NULL has_known_channel. With
    ``count_nulls`` the last column is ``null_counts``, NULL for empty days."""
    stats = day_stats(result, check_channels, count_nulls)
    joined = days.join(stats, "txn_date", "left")
    rows = F.coalesce(F.col("row_count"), F.lit(0)).cast("long")
    known = F.coalesce(F.col("has_known_channel"), F.lit(False))
    if not check_channels:
        known = rows > 0
    passed = (rows > 0) & known & (rows >= min_rows)
    return joined.select(
        *[c for c in days.columns],
        rows.alias("row_count"),
        (known if check_channels else F.lit(None).cast("boolean")).alias("has_known_channel"),
        passed.alias("passed"),
        F.when(rows == 0, "empty")
        .when(~known, "no_known_channel")
        .when(rows < min_rows, "too_few_rows")
        .alias("reason"),
        *(["null_counts"] if count_nulls else []),
    )


def publishable(verdicts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Keep the days before the first failing day (per ``by`` group), even if
    later days pass. The window runs over a calendar, one row per day."""
    by = by or []
    first_fail = F.min(F.when(~F.col("passed"), F.col("txn_date"))).over(
        Window.partitionBy(*by) if by else Window.partitionBy(F.lit(1))
    )
    return (
        verdicts.withColumn("_first_fail", first_fail)
        .where(F.col("_first_fail").isNull() | (F.col("txn_date") < F.col("_first_fail")))
        .drop("_first_fail")
    )
