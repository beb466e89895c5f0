"""Choosing documents that read like a target collection.

Words and word pairs are hashed to a fixed number of features. Two generative
models over these features, one of good documents and one of all documents,
give each text a likelihood ratio, its importance. Adding Gumbel noise to the
logarithm and taking the largest values draws a sample without replacement in
which each document's chance follows its importance (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyfeed.llm.labels import in_sample
from tallyfeed.llm.storage import saved
from tallyfeed.sources.tables import read_table

FEATURES = 10_000
#: The target model is fitted on at most about so many labelled documents.
MOST_TARGETS = 20_000
#: Share of the documents that is drawn.
SHARE = 0.5


def features(text: str | None) -> np.ndarray:
    """The features of a text's words and word pairs, in lower case."""
    words = (text or "").lower().split()
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    pairs = (each[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ each[1:]
    return (np.concatenate([each, pairs ^ (pairs >> np.uint64(31))]) % np.uint64(FEATURES)).astype(np.int64)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        for text, target in zip(batch["text"].to_pylist(), batch["target"].to_pylist()):
            found = np.bincount(features(text), minlength=FEATURES)
            counts[0] += found
            if target:
                counts[1] += found
    yield pa.record_batch([pa.array(np.arange(FEATURES)), pa.array(counts[0]), pa.array(counts[1])], ["feature", "raw", "target"])


def fit_importance(docs: DataFrame, targets: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> np.ndarray:
    """The log-likelihood ratio of each feature, target against all of ``docs``.

    ``targets`` holds the ids of good documents. The model of all documents
    counts every text. Without any target text, every ratio is zero.
    """
    good = targets.select(F.col(id_col).alias("id"), F.lit(True).alias("target")).distinct()
    taken, _ = in_sample(good, "id", "target", MOST_TARGETS)
    marked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(good.where(taken)), "id", "left"
    )
    counted = marked.select("text", "target").mapInArrow(_count_features, "feature long, raw long, target long")
    counts = counted.groupBy("feature").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    if not counts["target"].sum():
        return np.zeros(FEATURES)
    table = np.ones((2, FEATURES))
    table[:, counts["feature"]] += counts[["target", "raw"]].to_numpy().T
    target, raw = np.log(table / table.sum(axis=1, keepdims=True))
    return target - raw


def resample(
    docs: DataFrame, ratios: np.ndarray, share: float = SHARE, id_col: str = "doc_id", text_col: str = "text", seed: int = 1
) -> DataFrame:
    """One row per row of ``docs``: its id (as ``id_col``), ``log_weight``,
    ``place`` (1 is drawn first) and ``drawn``.

    The first ``share`` of the places are drawn, rounded up. The noise depends
    on the id and ``seed`` alone, so a repeated run draws the same documents.
    Null and empty texts have weight one (log 0). Rows that share an id and
    text are drawn one after the other.
    """

    @F.pandas_udf("double")
    def log_weight(texts: pd.Series) -> pd.Series:
        return pd.Series([float(ratios[features(t)].sum()) for t in texts], dtype="float64")

    uniform = (F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(F.col(id_col).alias("id"), log_weight(F.col(text_col)).alias("log_weight"), uniform.alias("u"))
    keyed = rows.select("id", "log_weight", (F.log(-F.log("u")) - F.col("log_weight")).alias("key"))
    ranges = saved(keyed.repartitionByRange("key", "id").withColumn("range", F.spark_partition_id()), "ranges")
    before = F.sum("rows").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    totals = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("rows")).select(
        "range", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(Window.partitionBy()).alias("total")
    )
    place = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy("key", "id"))
    return (
        ranges.join(totals, "range")
        .withColumn("place", place)
        .select(F.col("id").alias(id_col), "log_weight", "place", (F.col("place") <= F.ceil(F.col("total") * share)).alias("drawn"))
    )


def run_importance_sampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's importance and whether it is among the half drawn to
    read like the documents labelled as good."""
    docs = read_table(spark, tables_dir, "documents")
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return resample(docs, fit_importance(docs, good))
