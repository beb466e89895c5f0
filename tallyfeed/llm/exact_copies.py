"""Exact copies of texts, found with a Bloom filter in two passes.

The first pass hashes each text to a few positions of a filter and keeps the
positions that were hit more than once. In the second pass a text that misses
one of these positions occurs once for certain, so its row passes straight
through. Only the other rows are shuffled, by the SHA-256 of their text, which
settles which of them are copies. The filter decides how much is shuffled,
never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.llm.storage import saved
from tallyfeed.sources.tables import read_table

#: Positions per text, and filter bits per text. With these, about one in a
#: hundred texts that occur once is shuffled needlessly.
HASHES = 2
BITS_PER_TEXT = 16
#: The filter is broadcast, so its size is bounded: 2**30 bits are 128 MB.
#: With more texts than that holds, more rows are shuffled.
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 30


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _position(key: Column, hash_no: int, bits: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(hash_no)), F.lit(bits)) + 1


def _filter_bits(texts: int) -> int:
    return min(MOST_BITS, max(LEAST_BITS, 1 << (texts * BITS_PER_TEXT - 1).bit_length()))


def repeated_positions(keys: DataFrame, key: str, bits: int) -> DataFrame:
    """The filter: bitmaps of the positions that more than one row hit, in
    rows (bucket, bitmap) of 32,768 positions. At most ``bits`` / 8 bytes."""
    hits = keys.select(F.explode(F.array(*[_position(F.col(key), i, bits) for i in range(HASHES)])).alias("at"))
    return (
        hits.groupBy("at")
        .count()
        .where("count > 1")
        .groupBy(F.bitmap_bucket_number("at").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bitmap"))
    )


def _is_set(bitmap: Column, bit: Column) -> Column:
    """Whether a bit is set; false where the bitmap is null."""
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def with_possible_copies(rows: DataFrame, key: str, positions: DataFrame, bits: int, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``: false where the key occurs once for
    certain. No row is shuffled; the filter has a bounded size."""
    for i in range(HASHES):
        at = _position(F.col(key), i, bits)
        looked_up = F.broadcast(positions.select(F.col("bucket").alias(f"_bucket{i}"), F.col("bitmap").alias(f"_bitmap{i}")))
        rows = rows.join(looked_up, F.bitmap_bucket_number(at) == F.col(f"_bucket{i}"), "left")
    hit = [_is_set(F.col(f"_bitmap{i}"), F.bitmap_bit_position(_position(F.col(key), i, bits))) for i in range(HASHES)]
    every = hit[0]
    for one in hit[1:]:
        every = every & one
    return rows.withColumn(flag, every).drop(*[f"_{c}{i}" for c in ("bucket", "bitmap") for i in range(HASHES)])


def exact_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id (as ``id_col``), ``keep_id`` (the
    largest id among rows of the same text), ``group_size``, ``kept`` and
    ``text_sha256``.

    Texts are compared as they are; a null text equals an empty one. Exactly
    one row per text is kept: of rows that also share the id, any one. A null
    id is smaller than any other. An empty table gives an empty result.
    """
    rows = saved(
        docs.select(
            F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"), digest(F.col(text_col)).alias("sha")
        ),
        "digests",
    )
    bits = _filter_bits(rows.count())
    flagged = with_possible_copies(rows, "sha", repeated_positions(rows, "sha", bits), bits, "possible")
    once = flagged.where("not possible").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "sha"
    )
    possible = flagged.where("possible").select("id", "row", "sha")
    groups = possible.groupBy("sha").agg(F.max(F.struct("id", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size"))
    several = possible.join(groups, "sha").select(
        "id", F.col("stays.id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"), "sha"
    )
    return once.unionByName(several).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256")
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one whole row per text, that with the largest id."""
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"), digest(docs[text_col]).alias("sha")
    )
    digests = saved(rows.select("sha"), "digests")
    bits = _filter_bits(digests.count())
    flagged = with_possible_copies(rows, "sha", repeated_positions(digests, "sha", bits), bits, "possible")
    several = flagged.where("possible").groupBy("sha").agg(F.max_by("row", F.struct("id")).alias("row"))
    return flagged.where("not possible").select("row.*").unionByName(several.select("row.*"))


def run_exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of another, and which one stays."""
    return exact_copy_groups(read_table(spark, tables_dir, "documents"))


#: DuckDB statement of what :func:`run_exact_copy_groups` returns.
EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
