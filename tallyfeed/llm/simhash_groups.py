"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint sums up the word shingles of a text in 64 bits; texts that
differ in a few words differ in a few bits. Documents whose fingerprints
differ in at most ``MAX_BITS`` bits are linked, and linked documents form a
group.

Links are found by multi-index hashing. The fingerprint is cut into two
halves. Two fingerprints that differ in at most three bits differ in at most
one bit in one of the halves, so it is enough to look up, for each half, the
Hamming ball of radius one around it, and to compare whole fingerprints with
what the table holds there. Of two halves that differ in a bit, only the one
that has it set looks up the other, so a half looks up itself and as many
values as it has bits set. Copies share a fingerprint and are looked up once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.llm.components import connected_components
from tallyfeed.llm.storage import saved
from tallyfeed.sources.tables import read_table

#: Words in a shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Distinct fingerprints that share a half before they are linked by way of
#: their surroundings instead of pair by pair.
CROWD = 2000

_HASH = partial(xxhash.xxh64_intdigest, seed=42)
#: Shingles hashed at once: bounds the memory a very long text takes.
_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text, as an unsigned number.

    ASCII letters are lower-cased, words are runs of anything but ASCII white
    space, and a shingle is ``words`` successive words joined by spaces, or
    all words where there are fewer. A bit is set when it is set in more than
    half of the shingles' hashes, repeats included. A text without words
    (null, empty, blank) has the fingerprint zero.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    n = max(1, len(found) - words + 1)
    joined = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else iter([b" ".join(found)])
    hashes = map(_HASH, joined)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, _BLOCK):
        block = np.fromiter(hashes, ">u8", min(_BLOCK, n - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """:func:`fingerprint` of a column, as a signed long of the same bits."""

    @F.pandas_udf("long")
    def of_batch(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return of_batch(text)


def _as_long(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _masks(radius: int, width: int) -> list[int]:
    """All patterns of up to ``radius`` (0 to 2) set bits out of ``width``."""
    single = [1 << i for i in range(width)]
    double = [a | b for i, a in enumerate(single) for b in single[:i]]
    return [_as_long(m) for m in [0, *single[: width * (radius > 0)], *double[: len(double) * (radius > 1)]]]


def _ball(df: DataFrame, value: str, radius: int, width: int) -> DataFrame:
    """One row per value that differs from column ``value`` in up to
    ``radius`` bits; the column holds that value."""
    masks = F.explode(F.lit(_masks(radius, width)).cast("array<bigint>"))
    return df.withColumn("mask", masks).withColumn(value, F.col(value).bitwiseXOR(F.col("mask"))).drop("mask")


def _links_by_way_of_balls(prints: DataFrame) -> DataFrame:
    """Links among crowded fingerprints, without comparing all pairs.

    Two fingerprints differ in at most three bits exactly when some value lies
    within one bit of the first and two bits of the second. So at each value,
    everything within two bits is linked to the smallest fingerprint within one
    bit: a number of rows in proportion to the fingerprints.
    """
    centred = prints.select("fp", F.col("fp").alias("at"))
    near = _ball(centred, "at", 1, 64).groupBy("at").agg(F.min("fp").alias("near"))
    # Both sides hold many times the rows that Spark expects: shuffle, not broadcast.
    return (
        _ball(centred, "at", 2, 64)
        .hint("merge")
        .join(near, "at")
        .where(F.col("fp") != F.col("near"))
        .select(F.col("near").alias("a"), F.col("fp").alias("b"))
        .distinct()
    )


def _lookups(rows: DataFrame) -> DataFrame:
    """The values of the Hamming ball of radius one at which each row (half,
    value, fp, crowded) looks for others, with its fingerprint as ``a``.

    A bit that differs is set on one side, so a row looks up lower values only
    and is found from higher ones. Rows beside a crowd look up all values, since
    no one looks for them.
    """
    ball = _ball(rows.withColumn("own", F.col("value")), "value", 1, 32)
    looked_up = F.col("crowded").isNotNull() | (F.col("value") <= F.col("own"))
    return ball.where(looked_up).select("half", "value", F.col("fp").alias("a"))


def linked_fingerprints(prints: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Pairs (a, b) of fingerprints whose links connect every two fingerprints
    at ``MAX_BITS`` or fewer differing bits.

    ``prints`` has one row per distinct long ``fp``. Where a half, or one that
    differs from it in one bit, is shared by more than ``crowd`` fingerprints,
    links among all of these are found by :func:`_links_by_way_of_balls`, and
    they are never compared with each other. Every other pair is returned itself,
    the smaller one as ``a``; pairs may come twice.
    """
    halves = F.array(
        F.struct(F.lit(0).alias("half"), F.shiftrightunsigned("fp", 32).alias("value")),
        F.struct(F.lit(1).alias("half"), F.col("fp").bitwiseAND(0xFFFFFFFF).alias("value")),
    )
    table = prints.select("fp", F.explode(halves).alias("key")).select("key.*", "fp")
    crowds = table.groupBy("half", "value").count().where(F.col("count") > crowd).select("half", F.col("value").alias("centre"))
    around = _ball(crowds.withColumn("value", F.col("centre")), "value", 1, 32)
    # True for a crowd's own half, false for the halves beside it.
    crowded = F.max(F.col("value") == F.col("centre")).alias("crowded")
    near_crowds = saved(around.groupBy("half", "value").agg(crowded), "crowded-halves")
    table = table.join(near_crowds, ["half", "value"], "left")
    # All halves around a crowd's own are crowded, so it has no one to look for.
    probes = _lookups(table.where("crowded is null or not crowded"))
    # Spark estimates the looked-up values at the size of the fingerprints they
    # come from and might broadcast them all, so the join is told to shuffle.
    pairs = (
        probes.hint("merge").join(table.where("crowded is null").drop("crowded"), ["half", "value"])
        .where(F.col("a") != F.col("fp"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("fp"))) <= MAX_BITS)
        .select(F.least("a", "fp").alias("a"), F.greatest("a", "fp").alias("b"))
    )
    if near_crowds.isEmpty():
        return pairs
    return pairs.unionByName(_links_by_way_of_balls(table.where("crowded is not null").select("fp").distinct()))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", crowd: int = CROWD
) -> DataFrame:
    """One row per row of ``docs``: the id (as ``id_col``), ``fp`` (the
    fingerprint as a long) and ``component_id``, the smallest id among the
    documents that can be reached over links, itself included.

    Texts without words share the fingerprint zero and are linked like any
    others. Repeated rows stay. A null id is kept and never names a group
    unless the whole group has none. An empty table gives an empty result.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"), fingerprint_column(F.col(text_col)).alias("fp")), "fingerprints")
    prints = rows.groupBy("fp").agg(F.min("id").alias("first_id"))
    roots = connected_components(linked_fingerprints(prints.select("fp"), crowd), "a", "b")
    rooted = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("component", "fp")
    )
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return rows.join(named.select("fp", "component_id"), "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate
    group, with the columns of ``docs``."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    first = F.col(id_col).eqNullSafe(F.col("component_id"))
    kept = groups.where(first).select(F.col(id_col).alias("_kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")


def run_near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in
    hexadecimal."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
