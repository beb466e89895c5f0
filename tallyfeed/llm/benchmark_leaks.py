"""Documents that hold passages of an evaluation benchmark.

Every item is compared with the stretches of a document that have the item's
own length, or with the whole document if that is shorter. Both are summed up in SimHash fingerprints of their five-word
shingles, and an index over the fingerprints' eight bytes finds the items that
can lie within ``RADIUS`` bits: of so few differing bits, some byte must hold
two or fewer. These candidates are then compared exactly, by the weighted
Jaccard similarity of their shingles.

A stretch of an item's length of which fewer than eight ninths of the shingles
occur in items of that length can't reach the similarity, whatever its
fingerprint, so only the surroundings of such runs of known shingles are
fingerprinted. For shorter documents the share follows from both lengths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Fingerprints of texts with a similarity of 0.8 differ in 10 of 64 bits on
#: average, with a standard deviation of 3. Eight bytes that each differ in three
#: or more bits differ in 24 or more, so the index finds all within 23.
RADIUS = 23
_BYTE_RADIUS = 2
#: Items are sent to the tasks in blocks of at most so many characters; each
#: block is one pass over the documents.
BLOCK_CHARS = 20_000_000

_BETWEEN = re.compile(r"[^\w\s]+")
_BITS = np.array([i.bit_count() for i in range(256)], np.uint8)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the five-word shingles of a text, in order. Words are runs of
    letters and digits, in lower case; fewer than five have no shingle."""
    words = _BETWEEN.sub(" ", (text or "").lower()).split()
    n = len(words) - SHINGLE_WORDS + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    mixed = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        mixed = (mixed ^ each[i:i + n]) * _MIX[0]
        mixed ^= mixed >> np.uint64(32)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * _MIX[1]
    return (mixed ^ (mixed >> np.uint64(27))) * _MIX[2]


def _window_fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash, as eight bytes, of every run of ``size`` shingles."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.vstack([np.zeros((1, 64), np.int64), np.cumsum(bits, axis=0, dtype=np.int64)])
    return np.packbits(2 * (sums[size:] - sums[:-size]) > size, axis=1)


def weighted_similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of two bags of shingles."""
    return (a & b).total() / max(1, (a | b).total())


def _within(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are among ``known`` (sorted, not empty)."""
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def _least_shared(size: int, length: int) -> int:
    """Shingles that texts of ``size`` and ``length`` shingles share at least
    where they are similar enough."""
    return math.ceil((size + length) * SIMILARITY / (1 + SIMILARITY) - 1e-9)


class ItemIndex:
    """Benchmark items by length, with a fingerprint index for each length."""

    def __init__(self, items: list[tuple[int, str]]):
        hashed = [(item_id, h) for item_id, text in items if len(h := shingles(text))]
        self.known = np.unique(np.concatenate([h for _, h in hashed])) if hashed else np.zeros(0, np.uint64)
        self.marks = np.zeros(1 << 22, bool)
        self.marks[self.known >> np.uint64(42)] = True
        self.by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item_id, h in hashed:
            self.by_size.setdefault(len(h), []).append((item_id, h))
        self.known_of = {size: np.unique(np.concatenate([h for _, h in same])) for size, same in self.by_size.items()}
        self.tables = {size: self._table(size, same) for size, same in self.by_size.items()}

    @staticmethod
    def _table(size: int, same: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The items' fingerprints and, for each byte place and value, which
        items hold a value within the byte's Hamming ball there."""
        prints = np.vstack([_window_fingerprints(h, size) for _, h in same])
        balls = _BITS[np.arange(256)[:, None, None] ^ prints[None]] <= _BYTE_RADIUS
        return prints, balls.transpose(2, 0, 1)

    def leaks(self, text: str | None) -> list[tuple[int, float, int]]:
        """For each item found in the text: its id, the best similarity and
        the number of the first word there."""
        hashes = shingles(text)
        near = np.flatnonzero(self.marks[hashes >> np.uint64(42)])
        known = near[_within(hashes[near], self.known)] if len(near) else near
        best: dict[int, tuple[float, int]] = {}
        for size, same in self.by_size.items():
            length = min(size, len(hashes))
            least = _least_shared(size, length)
            if len(known) < least:
                continue
            near = known[_within(hashes[known], self.known_of[size])]
            if len(near) < least:
                continue
            begins = np.flatnonzero(near[least - 1:] - near[:len(near) - least + 1] < length)
            if not len(begins):
                continue
            dense = np.unique((begins[:, None] + np.arange(least)).ravel())
            for run in np.split(near[dense], np.flatnonzero(np.diff(near[dense]) > 2 * length) + 1):
                first, last = max(0, run[0] - length + 1), min(len(hashes), run[-1] + length)
                self._compare(hashes[first:last], int(first), size, length, same, best)
        return [(item_id, *found) for item_id, found in sorted(best.items())]

    def _compare(self, hashes, first, size, length, same, best) -> None:
        prints, balls = self.tables[size]
        windows = _window_fingerprints(hashes, length)
        candidates = np.zeros((len(windows), len(same)), bool)
        for place in range(8):
            candidates |= balls[place][windows[:, place]]
        for k in np.flatnonzero(candidates.any(axis=0)):
            at = np.flatnonzero(candidates[:, k])
            at = at[_BITS[windows[at] ^ prints[k]].sum(axis=1) <= RADIUS]
            item_id, own = same[k]
            shared = np.concatenate([[0], np.cumsum(_within(hashes, np.sort(own)))])
            shared = shared[at + length] - shared[at]
            bag = Counter(own.tolist())
            for i in at[shared >= _least_shared(size, length)]:
                similarity = weighted_similarity(bag, Counter(hashes[i:i + length].tolist()))
                if similarity >= SIMILARITY and similarity > best.get(item_id, (0.0, 0))[0]:
                    best[item_id] = (similarity, first + int(i))


def item_blocks(items: DataFrame, id_col: str, text_col: str, most_chars: int = BLOCK_CHARS) -> Iterator[list[tuple[int, str]]]:
    """The items in lists of at most ``most_chars`` characters (or one item)."""
    block, size = [], 0
    for item_id, text in items.select(id_col, text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if block and size + len(text) > most_chars:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text)
    if block:
        yield block


def _leaks_column(text: Column, items: list[tuple[int, str]]) -> Column:
    """The leaks of ``items`` in a text, as a list."""

    @F.pandas_udf("array<struct<item_id:long,similarity:double,first_word:int>>")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = ItemIndex(items)
        names = ("item_id", "similarity", "first_word")
        for texts in batches:
            yield pd.Series([[dict(zip(names, x)) for x in index.leaks(t)] for t in texts], dtype="object")

    return of_batches(text)


def benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    most_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row for each document and item of which it holds a passage of at
    least ``SIMILARITY``: id (as ``id_col``), ``item_id``, ``similarity`` and
    ``first_word``, the best passage's place.

    Null and empty texts hold none. Items of fewer than five words are too
    short to tell from ordinary text and are never found. Repeated items are
    found once each; repeated documents each have their rows.
    """
    id_type = docs.schema[id_col].dataType
    spark = docs.sparkSession
    result = spark.createDataFrame([], f"{id_col} {id_type.simpleString()}, item_id long, similarity double, first_word int")
    for block in item_blocks(items, item_id_col, item_text_col, most_chars):
        result = result.unionByName(docs.select(id_col, F.inline(_leaks_column(F.col(text_col), block))))
    return result


def drop_leaked(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage of any item."""
    for block in item_blocks(items, item_id_col, item_text_col):
        docs = docs.where(F.size(_leaks_column(docs[text_col], block)) == 0)
    return docs


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold a passage of which benchmark item."""
    return benchmark_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
