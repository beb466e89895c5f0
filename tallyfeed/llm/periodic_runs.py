"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with a period: words that far apart are equal. The
words of a text are compressed into a grammar by turns. One turn replaces each
block of equal neighbours by one symbol, the next replaces pairs of neighbours,
until one symbol is left. Equal stretches are compressed alike but for their
ends, so how far two places agree can be read from the grammar with a bounded
number of comparisons on each of its levels, by way of which the text is never
scanned.

A run of period q that goes round four times holds four of the places 0, q, 2q,
..., all with the same word. Such places give the candidates, and the grammar
says how far each of them extends to both sides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and goes round at least so many times.
LEAST_WORDS, LEAST_ROUNDS = 6, 4
#: Short texts are searched together, up to about so many words.
WORDS_TOGETHER = 200_000
_PIECE_BYTES = 1 << 20
_QUERIES_AT_ONCE = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0d]")
RUN_TYPE = "array<struct<start:long,length:long,period:long>>"
_ARROW_RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


@dataclass(frozen=True)
class Level:
    """Symbols in order, and how they are joined to those of the next level:
    the parent of each, and the first child of each parent (with an end)."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


def _joined(symbols: np.ndarray, begins: np.ndarray, names: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    parent = np.cumsum(begins, dtype=np.int32) - 1
    first = np.append(np.flatnonzero(begins), len(symbols)).astype(np.int32)
    return Level(symbols, parent, first, blocks), pd.factorize(names)[0].astype(np.int32)


def _pair_begins(symbols: np.ndarray) -> np.ndarray:
    """Where pairs begin, of which at least one for five symbols. Each symbol
    stands left or right in all its pairs, so that pairs never overlap."""
    mixed = (np.arange(symbols.max() + 1, dtype=np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for turn in count(1):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(turn)
        right = (mixed >> np.uint64(63)).astype(bool)[symbols]
        for first, second in ((~right[:-1], right[1:]), (right[:-1], ~right[1:])):
            pairs = first & second
            if 5 * np.count_nonzero(pairs) >= len(symbols) - 1:
                return pairs


def grammar(words: np.ndarray) -> list[Level]:
    """The levels of the grammar of a sequence, from the words upwards."""
    levels, symbols = [], pd.factorize(words)[0].astype(np.int32)
    while len(symbols) > 1:
        begins = np.append(True, symbols[1:] != symbols[:-1])
        if not begins.all():
            at = np.flatnonzero(begins)
            sizes = np.diff(np.append(at, len(symbols)))
            level, symbols = _joined(symbols, begins, symbols[at] * (np.int64(sizes.max()) + 1) + sizes, True)
            levels.append(level)
            continue
        pairs = np.append(_pair_begins(symbols), False)
        second = np.append(np.int64(-1), symbols[1:])
        names = symbols * (np.int64(symbols.max()) + 2)
        names[pairs] += second[1:][pairs[:-1]] + 1
        begins = np.append(True, ~pairs[:-1])
        level, symbols = _joined(symbols, begins, names[begins], False)
        levels.append(level)
    return levels


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words are equal from the places ``a`` and ``b`` on (which
    differ), to the right (``step`` 1) or to the left (-1), places included.
    A word found once must lie on the way."""

    def edge(level: Level, of: np.ndarray) -> np.ndarray:
        return level.first[of] if step > 0 else level.first[of + 1] - 1

    def left_over(level: Level, at: np.ndarray) -> np.ndarray:
        """Symbols of the block from here to its far end."""
        of = level.parent[at]
        return level.first[of + 1] - at if step > 0 else at - level.first[of] + 1

    begin, which = a, np.arange(len(a))
    parted = []
    # Upwards while the symbols agree, past those that end inside a parent.
    for level in levels:
        ahead = np.zeros(len(a), np.int64)
        agree = level.symbols[a] == level.symbols[b]
        inside = agree & ((edge(level, level.parent[a]) != a) | (edge(level, level.parent[b]) != b))
        if level.blocks:
            rest_a, rest_b = left_over(level, a), left_over(level, b)
            ahead[inside] = np.minimum(rest_a, rest_b)[inside]
            agree &= ~inside | (rest_a == rest_b)
        else:
            ahead[inside] = 1
        a, b = a + step * ahead, b + step * ahead
        parted.append((a[~agree], b[~agree], which[~agree]))
        a, b, which = level.parent[a[agree]], level.parent[b[agree]], which[agree]
    # Downwards to the first words that differ.
    for level, (stop_a, stop_b, stopped) in zip(reversed(levels), reversed(parted)):
        a, b = edge(level, a), edge(level, b)
        agree = level.symbols[a] == level.symbols[b]
        ahead = np.minimum(left_over(level, a), left_over(level, b)) if level.blocks else 1
        ahead = np.where(agree, ahead, 0)
        a = np.concatenate([a + step * ahead, stop_a])
        b = np.concatenate([b + step * ahead, stop_b])
        which = np.concatenate([which, stopped])
    found = np.empty(len(begin), np.int64)
    found[which] = np.abs(a - begin[which])
    return found


def _chains(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each period, the chains of grid places with one word: rows of
    period, number of the first place and of the last. ``sizes`` are those of
    the texts in ``words``, the longest first, so that only texts long enough
    for a period are looked at."""
    ends = np.cumsum(sizes + 1)
    found = []
    for period in range(1, int(sizes[0]) // LEAST_ROUNDS + 1):
        fitting = np.searchsorted(-sizes, -LEAST_ROUNDS * period, side="right")
        grid = words[:ends[fitting - 1] + 1:period]
        same = grid[1:] == grid[:-1]
        long_enough = same[:-2] & same[1:-1] & same[2:]
        if not long_enough.any():
            continue
        turns = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
        chains = turns.reshape(-1, 2)
        chains = chains[chains[:, 1] - chains[:, 0] >= LEAST_ROUNDS - 1]
        found.append(np.column_stack([np.full(len(chains), period), chains]))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def _stretches(levels: list[Level], at: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """The longest stretches with these periods around places whose word comes
    again a period later: rows of start, end and period."""
    right = agreement(levels, at, at + periods, 1)
    left = agreement(levels, at, at + periods, -1)
    return np.column_stack([at - left + 1, at + periods + right, periods])


def runs_of(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in texts put together, by start and period: rows of start,
    length and period. ``words`` holds a word found once before each text and
    after the last; ``sizes`` are the texts' word counts, the longest first."""
    chains = _chains(words, sizes)
    if not len(chains):
        return np.zeros((0, 3), np.int64)
    levels = grammar(words)
    period, first, last = chains.T
    found = [_stretches(levels, first * period, period)]
    # A chain can hold several runs. Each has three places in a row that come
    # again, so every third place behind the first stretch finds them all.
    behind = np.maximum(first + 1, -(-found[0][:, 1] // period) - 1)
    left = np.maximum(0, last - behind) // (LEAST_ROUNDS - 1)
    for chain in np.split(np.arange(len(chains)), np.flatnonzero(np.diff(np.cumsum(left) // _QUERIES_AT_ONCE)) + 1):
        each = np.repeat(chain, left[chain])
        number = np.arange(len(each)) - np.repeat(np.cumsum(left[chain]) - left[chain], left[chain])
        at = (behind[each] + (LEAST_ROUNDS - 1) * number + LEAST_ROUNDS - 2) * period[each]
        comes_again = words[at] == words[at + period[each]]
        found.append(_stretches(levels, at[comes_again], period[each][comes_again]))
    start, end, period = np.unique(np.concatenate(found), axis=0).T
    length = end - start
    # Of the periods of one stretch, sorted in order, the smallest counts.
    fits = (length >= LEAST_WORDS) & (length >= LEAST_ROUNDS * period)
    runs = np.column_stack([start, length, period])[fits]
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def words_of(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, in lists of bounded size."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + _PIECE_BYTES)
        end = space.start() if space else len(text)
        yield text[at:end].split()
        at = end


def without_rounds(text: bytes, size: int, runs: np.ndarray) -> bytes:
    """The words joined by one space, less all that a run repeats."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    keep, at, parts = np.cumsum(change) == 0, 0, []
    for words in words_of(text):
        kept = words if not len(runs) else list(compress(words, keep[at:at + len(words)]))
        at += len(words)
        if kept:
            parts.append(b" ".join(kept))
    return b" ".join(parts)


def _search_together(texts: list[bytes], numbered: list[np.ndarray], unused: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, and the text without them. ``numbered`` are the
    texts' words as numbers below ``unused``."""
    order = sorted(range(len(texts)), key=lambda i: -len(numbered[i]))
    sizes = np.array([len(numbered[i]) for i in order])
    parts = [np.array([unused])]
    for k, i in enumerate(order):
        parts += [numbered[i], np.array([unused + k + 1])]
    runs = runs_of(np.concatenate(parts), sizes)
    begins = np.cumsum(sizes + 1) - sizes
    at = np.searchsorted(runs[:, 0], np.append(begins, begins[-1] + sizes[-1] + 1))
    own = {}
    for k, i in enumerate(order):
        own[i] = runs[at[k]:at[k + 1]] - [begins[k], 0, 0]
    for i, text in enumerate(texts):
        yield own[i], without_rounds(text, len(numbered[i]), own[i])


def search(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text, its runs (rows of start, length and period) and the text
    without what they repeat."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    held, numbered, size = [], [], 0
    for text in texts:
        parts = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in words_of(text)]
        held.append(text)
        numbered.append(np.concatenate(parts) if parts else np.zeros(0, np.int64))
        size += len(numbered[-1])
        if size >= WORDS_TOGETHER:
            yield from _search_together(held, numbered, len(numbers))
            numbers.clear()
            numbers.default_factory = count().__next__
            held, numbered, size = [], [], 0
    if held:
        yield from _search_together(held, numbered, len(numbers))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id (as ``id_col``), ``runs`` and
    ``collapsed``.

    Words are what stands between white space (the ASCII blank and control
    characters 9 to 13), numbered from 0. ``runs`` lists start, length and
    period of each run by start, then period: of all stretches of at least six
    words that go round at least four times and that no neighbouring word
    continues. The period is the smallest one. ``collapsed`` joins by one space
    the words that no run repeats, so that each run goes round once.

    Null and empty texts have no words. Repeated rows each have their row. An
    empty table gives an empty result. A text is searched as a whole, with
    some 100 bytes of memory for each of its words.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column(1).to_pylist()]
            runs, collapsed, counts = [], [], []
            for found, text in search(texts):
                runs.append(found)
                counts.append(len(found))
                collapsed.append(text)
            columns = np.concatenate(runs).T if runs else np.zeros((3, 0), np.int64)
            rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_ARROW_RUNS.value_type))
            offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            yield pa.record_batch(
                [batch.column(0), pa.ListArray.from_arrays(offsets, rows), pa.array(collapsed, pa.binary()).cast(pa.string())],
                [id_col, "runs", "collapsed"],
            )

    source = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return source.mapInArrow(of_batches, f"`{id_col}` {id_type}, runs {RUN_TYPE}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """The runs of each document in short: how many there are, the one that
    goes round most often (of equal ones the first, then that of the smallest
    period), and SHA-256 digests of the list of runs and of the text without
    their repetitions."""
    # A double tells apart all fractions of word counts below 2**26.
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("rounds"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r["length"].alias("length"))
    )
    listed = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    found = periodic_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_max(ranked).alias("best"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    length, period = F.col("best.length"), -F.col("best.p")
    return found.select(
        "doc_id",
        "n_runs",
        (-F.col("best.s")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("(1000 * best.length) div (-best.p)").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
