"""Calendars of business days.

Empty days have no group in an aggregate, so every per-day verdict starts
from a calendar and left-joins the results onto it. A calendar holds one row
per day of a date span, so its size is bounded by the span, never by data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyfeed.config import as_date


def calendar(spark: SparkSession, start, end, name: str = "txn_date") -> DataFrame:
    """One row per day from start to end inclusive; none when start > end."""
    start, end = as_date(start), as_date(end)
    n = (end - start).days + 1
    if n <= 0:
        return spark.createDataFrame([], T.StructType([T.StructField(name, T.DateType(), True)]))
    return spark.range(n, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name)
    )
