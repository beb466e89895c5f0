"""Reading raw rows from a relational database over JDBC, in parallel ranges.

The read is split into ``partitions`` ranges of a numeric id column. Spark
turns the bounds into one WHERE clause per range; the first range also takes
ids below the lower bound and NULL ids, and the last range takes ids above
the upper bound, so every row is read exactly once, and rows sharing an id
always fall in the same range. The bounds come from one small MIN/MAX query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfeed.sources.tables import conform


def id_bounds(spark: SparkSession, url: str, table: str, id_column: str, properties: dict) -> tuple[int, int]:
    """Least and greatest id of the table (0, 0 when it is empty)."""
    query = f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    lo, hi = (row[0], row[1]) if row is not None else (None, None)
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_jdbc_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    id_column: str,
    partitions: int,
    properties: dict | None = None,
    declared_as: str | None = None,
) -> DataFrame:
    """All rows of ``table`` read in ``partitions`` parallel id ranges, checked
    against the declared schema of input ``declared_as`` when given."""
    props = dict(properties or {})
    lo, hi = id_bounds(spark, url, table, id_column, props)
    df = spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=lo,
        upperBound=hi + 1,
        numPartitions=max(1, partitions),
        properties=props,
    )
    return conform(df, declared_as) if declared_as else df
