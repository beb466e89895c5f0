"""Preparing a text corpus for training, stage by stage.

Each stage takes the documents that the one before kept. All but the last
return the columns of ``documents``; the last returns the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyfeed.llm.benchmark_leaks import drop_leaked
from tallyfeed.llm.exact_copies import drop_exact_copies
from tallyfeed.llm.piece_lattice import encode_and_restore, load_vocabulary
from tallyfeed.llm.simhash_groups import keep_one_per_group
from tallyfeed.llm.storage import saved
from tallyfeed.llm.toxic_passages import drop_toxic, learned_from_documents
from tallyfeed.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model of toxic passages doesn't reject."""
    return drop_toxic(docs, learned_from_documents(docs, read_table(spark, tables_dir, "labels")))


def without_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document per text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document per group of near-duplicates."""
    return keep_one_per_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of an evaluation benchmark."""
    return drop_leaked(docs, read_table(spark, tables_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The texts as SentencePiece ids."""
    return encode_and_restore(docs, load_vocabulary())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_copies", without_exact_copies),
    ("near_copies", without_near_copies),
    ("benchmark_passages", without_benchmark_passages),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace("_", "-"))
    return docs
