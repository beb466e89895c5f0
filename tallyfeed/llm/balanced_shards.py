"""Contiguous shards of near-equal size in bytes.

Rows are put in order of their id and spread over ranges. The total of each
range and the running sum inside it give the offset of every row in the whole
table, and equal cuts of that line give the shards. Only one total per range
is brought together in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyfeed.llm.storage import saved
from tallyfeed.sources.tables import read_table

SHARDS = 16


def balanced_shards(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id (as ``id_col``), ``size``,
    ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place in
    the shard, from 0).

    ``size`` is the text's length in UTF-8 bytes plus one, so that empty and
    null texts also count. Shards follow the order of ids (nulls first), and
    each ends within half a row of its equal share of the bytes. Rows of the
    same id, even many, may fall on both sides of a cut. A row larger than a
    share leaves shards beside it empty. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.monotonically_increasing_id().alias("tie"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    ranges = saved(rows.repartitionByRange("id", "tie").withColumn("range", F.spark_partition_id()), "ranges")

    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ranges.groupBy("range")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
        .select(
            "range",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
        )
    )
    inside = Window.partitionBy("range").orderBy("id", "tie")
    end = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))
    middle_twice = 2 * F.col("end") - F.col("size")
    placed = saved(
        ranges.join(totals, "range")
        .withColumn("end", end)
        .withColumn("place", F.col("rows_before") + F.row_number().over(inside))
        .withColumn("shard", F.floor(middle_twice * shards / (2 * F.col("all_bytes"))).cast("int"))
        .select("id", "size", "text_crc32", "shard", "place"),
        "placed",
    )
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(first, "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write ``docs`` (ids without repeats) under ``path``, one folder
    ``shard_no=<n>`` per shard, with rows in order inside each file."""
    of = balanced_shards(docs, shards, id_col, text_col).select(F.col(id_col).alias("_id"), F.col("shard").alias("shard_no"))
    joined = docs.join(of, docs[id_col].eqNullSafe(of["_id"])).drop(of["_id"])
    ordered = joined.repartitionByRange("shard_no", id_col).sortWithinPartitions("shard_no", id_col)
    ordered.write.partitionBy("shard_no").parquet(path)


def run_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document among 16 shards of near-equal
    size in bytes. Other shard counts cut anew, so no grown shard is known."""
    placed = balanced_shards(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
