"""Encoding texts with a SentencePiece vocabulary, with the n best readings.

A text can be cut into the vocabulary's pieces in many ways, which form a
lattice. The forward Viterbi pass finds the best score up to each place. These
scores are exact estimates of what is left when the lattice is searched
backwards from its end, so A* search yields the readings in order of their
score without looking at others.

No piece reaches over the start of a word, so each word has a lattice of its
own, and the best readings of a text are put together from those of its words.
The Viterbi passes run over many words at once. They also tell by how much each
word's second reading falls short, so that only the few words whose other
readings matter are searched. Decoding gives back the very same text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush, nsmallest
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.sources.tables import read_table

N_BEST = 3
MODEL_FILE = "piece_bpe_32k.model"

_WORD = re.compile(r" *[^ ]+| +$")
#: Words whose best readings a worker remembers, and their characters.
_REMEMBERED, _CHARACTERS_REMEMBERED = 500_000, 10_000_000
#: Bytes of the texts that are encoded together (or one longer text).
_TOGETHER = 3_000_000
#: Words read at once, and the longest that are read with others.
_AT_ONCE, _LONGEST_AT_ONCE = 8192, 40
#: Characters of longer words that are looked up together (or one longer word).
_CHARACTERS_AT_ONCE = 200_000

_FACTOR = 0x9E3779B97F4A7C15

#: A reading: the loss against the best one, and the ids of its pieces.
Reading = tuple[float, tuple[int, ...]]


@dataclass(frozen=True)
class Vocabulary:
    """``pieces``: id and log-probability by text (with plain spaces);
    ``byte_ids``: the pieces for single bytes; ``texts``: bytes by id."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    byte_score: float
    longest: int
    texts: list[bytes]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a SentencePiece model file (default: ``MODEL_FILE`` in the folder
    that TOKENIZER_DIR names) with byte pieces.

    Unigram models store log-probabilities. BPE models store only the order in
    which pieces were merged, which follows their frequency; by Zipf's law the
    probability is then taken as inverse to the rank.
    """
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    with open(path, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    unigram = proto.trainer_spec.model_type == proto.trainer_spec.UNIGRAM
    pieces, byte_ids, texts, rank = {}, [0] * 256, [b""] * len(model), 0
    for i in range(len(model)):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:-1], 16)] = i
            texts[i] = bytes([int(piece[3:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            rank += 1
            text = piece.replace("▁", " ")
            if " " in text.lstrip(" "):
                raise ValueError(f"piece {i} holds a space inside: words can't be encoded one by one")
            pieces[text] = (i, model.get_score(i) if unigram else -math.log(rank))
            texts[i] = text.encode()
    if not any(byte_ids):
        raise ValueError("the model has no byte pieces, so it can't encode every text")
    if not unigram:
        total = math.log(sum(math.exp(s) for _, s in pieces.values()))
        pieces = {t: (i, s - total) for t, (i, s) in pieces.items()}
    return Vocabulary(pieces, byte_ids, min(s for _, s in pieces.values()) - 1, max(map(len, pieces)), texts)


class PieceTable:
    """Looks up many texts at once, by a hash: whether a piece starts with a
    text, and the id and score of the piece that equals it."""

    _SIZE = 1 << 18

    def __init__(self, vocabulary: Vocabulary):
        starts: dict[int, tuple[int, float]] = {}
        texts: dict[int, str] = {}
        for text, (piece_id, score) in vocabulary.pieces.items():
            key = 0
            for end, c in enumerate(text, 1):
                key = (key + ord(c) + 1) * _FACTOR % (1 << 64)
                key ^= key >> 31
                if texts.setdefault(key, text[:end]) != text[:end]:
                    raise ValueError("two pieces have the same hash")
                starts.setdefault(key, (-1, -np.inf))
            starts[key] = (piece_id, score)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        while starts:  # texts that share a slot move on to the next level
            level = (np.zeros(self._SIZE, np.uint64), np.full(self._SIZE, -1, np.int64), np.full(self._SIZE, -np.inf))
            later = {}
            for key, (piece_id, score) in starts.items():
                slot = (key >> (len(self.levels) * 7)) % self._SIZE
                if level[0][slot]:
                    later[key] = (piece_id, score)
                else:
                    level[0][slot], level[1][slot], level[2][slot] = key, piece_id, score
            self.levels.append(level)
            starts = later

    @staticmethod
    def grown(hashed: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The hashes of texts that are longer by one character."""
        mixed = (hashed + code + np.uint64(1)) * np.uint64(_FACTOR)
        return mixed ^ (mixed >> np.uint64(31))

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which texts start a piece, and these pieces' ids and scores (-1 and
        minus infinity where the text is only the start of one)."""
        rows, found = np.arange(len(hashed)), []
        for number, (keys, ids, scores) in enumerate(self.levels):
            slot = ((hashed >> np.uint64(number * 7)) & np.uint64(self._SIZE - 1)).view(np.int64)
            hit = keys[slot] == hashed
            found.append((rows[hit], ids[slot[hit]], scores[slot[hit]]))
            rows, hashed = rows[~hit], hashed[~hit]
        return tuple(map(np.concatenate, zip(*found)))

    def edges(self, words: list[str], byte_score: float, longest: int) -> tuple[np.ndarray, ...]:
        """Every piece in words that stand one after another, by its end: start,
        end, id and score. A character without a piece has its negative code
        for an id."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        stop = np.repeat(np.cumsum(lengths), lengths)
        at, hashed = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        found = []
        for size in range(1, longest + 1):
            inside = at + size <= stop[at]
            at = at[inside]
            hashed = self.grown(hashed[inside], codes[at + size - 1].astype(np.uint64))
            alive, ids, scores = self.find(hashed)
            at, hashed, whole = at[alive], hashed[alive], ids >= 0
            found.append((at[whole], at[whole] + size, ids[whole], scores[whole]))
            if size == 1:
                bare = np.setdiff1d(np.arange(len(codes)), at[whole])
                code = codes[bare].astype(np.int64)
                found.append((bare, bare + 1, -1 - code, byte_score * _utf8_size(code)))
        starts, ends, ids, scores = map(np.concatenate, zip(*found))
        order = np.lexsort((starts, ends))
        return starts[order], ends[order], ids[order], scores[order]


def _utf8_size(code: np.ndarray) -> np.ndarray:
    return 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)


def _with_bytes(ids: np.ndarray, sizes: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of words of these sizes, with the bytes of each character that
    has no piece, and the words' sizes then."""
    bare = ids < 0
    if not bare.any():
        return ids, sizes
    codes, which = np.unique(-1 - ids[bare], return_inverse=True)
    raw = [chr(c).encode("utf-8", "replace") for c in codes.tolist()]
    room = np.ones(len(ids), np.int64)
    room[bare] = np.array(list(map(len, raw)))[which]
    spread = np.repeat(ids, room)
    spread[np.repeat(bare, room)] = np.array(vocabulary.byte_ids)[np.frombuffer(b"".join([raw[i] for i in which.tolist()]), np.uint8)]
    return spread, np.add.reduceat(room, np.cumsum(sizes) - sizes)


def best_readings(words: list[str], vocabulary: Vocabulary, table: PieceTable, n: int) -> Iterator[tuple[float, tuple[Reading, ...]]]:
    """For each word the score of the best reading, and the ``n`` best."""
    begin = 0
    together = table.edges(words, vocabulary.byte_score, vocabulary.longest)
    bounds = np.searchsorted(together[1], np.cumsum([0, *map(len, words)]), side="right")
    for i, word in enumerate(words):
        starts, ends, ids, scores = (column[bounds[i]:bounds[i + 1]] for column in together)
        yield _search(len(word), starts - begin, ends - begin, ids, scores, vocabulary, n)
        begin += len(word)


def _search(length: int, starts, ends, ids, scores, vocabulary: Vocabulary, n: int) -> tuple[float, tuple[Reading, ...]]:
    best = [0.0] + [-math.inf] * length
    for at in range(0, len(ends), _AT_ONCE):
        part = slice(at, at + _AT_ONCE)
        for start, end, score in zip(starts[part].tolist(), ends[part].tolist(), scores[part].tolist()):
            if best[start] + score > best[end]:
                best[end] = best[start] + score
    arriving = np.searchsorted(ends, np.arange(length + 2))
    # What an edge loses against the best way to its end is nought, without any
    # rounding, on the best reading. Of readings that lose the same, the one
    # nearest to the start goes first; else a long run of one character would
    # open countless equal ones.
    order, readings = count(), []
    queue = [(0.0, length, 0, 0.0, None)]
    while queue and len(readings) < n:
        _, at, _, lost, rest = heappop(queue)
        if not at:
            found = []
            while rest:
                found.append(rest[0])
                rest = rest[1]
            if min(found) < 0:
                found = _with_bytes(np.array(found), np.array([len(found)]), vocabulary)[0].tolist()
            readings.append((lost, tuple(found)))
            continue
        part = slice(arriving[at], arriving[at + 1])
        for start, piece, score in zip(starts[part].tolist(), ids[part].tolist(), scores[part].tolist()):
            loss = lost + (best[at] - (best[start] + score))
            heappush(queue, (round(loss, 7), start, next(order), loss, (piece, rest)))
    return best[-1], tuple(readings)


@dataclass(frozen=True)
class Words:
    """The best readings of many words: ``scores``, ``second`` (the loss of the
    second best, infinite where there is none), and the pieces, of which word i
    has ``sizes[i]`` in ``ids`` from ``firsts[i]`` on."""

    scores: np.ndarray
    second: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, scores, second, sizes, ids) -> Words:
        sizes = np.asarray(sizes, np.int64)
        return cls(np.asarray(scores, float), np.asarray(second, float), sizes, np.asarray(ids, np.int32), np.cumsum(sizes) - sizes)

    @classmethod
    def joined(cls, parts: list[Words]) -> Words:
        return cls.of(*(np.concatenate([getattr(p, name) for p in parts]) for name in ("scores", "second", "sizes", "ids")))


def _places(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places first, first + 1, ... of each stretch, one after another."""
    return np.arange(sizes.sum()) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)


def viterbi(words: list[str], vocabulary: Vocabulary, table: PieceTable) -> Words:
    """The best readings of words of one length."""
    n, length = len(words), len(words[0])
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(n, length)
    codes = np.ascontiguousarray(codes.T).astype(np.uint64)
    row = np.arange(n)
    edges: list[tuple[int, int, np.ndarray, np.ndarray]] = []
    reach = np.full((length + 1, n), -np.inf)
    reach[0] = 0
    came, piece = np.zeros((length + 1, n), np.int64), np.zeros((length + 1, n), np.int64)
    for start in range(length):
        rows, hashed = row, np.zeros(n, np.uint64)
        for end in range(start + 1, min(length, start + vocabulary.longest) + 1):
            hashed = table.grown(hashed, codes[end - 1][rows])
            alive, ids, scores = table.find(hashed)
            rows, hashed = rows[alive], hashed[alive]
            at, whole = rows, ids >= 0
            if end == start + 1:  # characters without a piece: bytes, marked by their negative code
                code = codes[start].astype(np.int64)
                all_ids, all_scores = -1 - code, vocabulary.byte_score * _utf8_size(code)
                all_ids[rows[whole]], all_scores[rows[whole]] = ids[whole], scores[whole]
                at, ids, scores = row, all_ids, all_scores
            else:
                at, ids, scores = rows[whole], ids[whole], scores[whole]
            edges.append((start, end, at, scores))
            total = reach[start][at] + scores
            better = total > reach[end][at]
            at = at[better]
            reach[end][at], came[end][at], piece[end][at] = total[better], start, ids[better]
            if not len(rows):
                break
    ahead = np.full((length + 1, n), -np.inf)
    ahead[length] = 0
    on_best = np.zeros((length + 1, length + 1, n), bool)
    at, steps = np.full(n, length), []
    while at.any():
        before = np.where(at > 0, came[at, row], 0)
        steps.append(np.where(at > 0, piece[at, row], np.iinfo(np.int64).max))
        on_best[before, at, row] = True
        at = before
    second = np.full(n, -np.inf)
    for start, end, at, scores in reversed(edges):
        through = scores + ahead[end][at]
        ahead[start][at] = np.maximum(ahead[start][at], through)
        second[at] = np.maximum(second[at], np.where(on_best[start, end][at], -np.inf, reach[start][at] + through))
    path = np.array(steps[::-1]).T
    used = path != np.iinfo(np.int64).max
    ids, sizes = _with_bytes(path[used], used.sum(axis=1), vocabulary)
    best = reach[length]
    return Words.of(best, np.maximum(best - second, 0), sizes, ids)


def _split(text: str) -> list[str]:
    """The words of a text, without the space in front of each (the first has
    one, too, while encoded); further spaces stay with the word after them."""
    if "  " in text or text.endswith(" "):
        return [w[1:] for w in _WORD.findall(" " + text)]
    return text.split(" ")


@dataclass(frozen=True)
class Encoded:
    """Texts as pieces: those of text i are ``ids`` from ``offsets[i]`` to
    ``offsets[i + 1]``. ``others`` holds each text's next best readings: a score
    and the changes (first piece, pieces replaced, new ids)."""

    offsets: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    others: list[list]


class Encoder:
    """Encodes texts and remembers the best readings of recent words."""

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n, self.table = vocabulary, n, PieceTable(vocabulary)
        self.piece_bytes = np.frombuffer(b"".join(vocabulary.texts), np.uint8)
        self.piece_sizes = np.array(list(map(len, vocabulary.texts)), np.int64)
        self.piece_firsts = np.cumsum(self.piece_sizes) - self.piece_sizes
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.words = Words.of([], [], [], [])
        self.searched: dict[str, tuple[Reading, ...]] = {}
        self.characters = 0

    def _learn(self, texts: list[list[str]]) -> None:
        """Read the words that are not known yet."""
        if len(self.known) > _REMEMBERED or self.characters > _CHARACTERS_REMEMBERED:
            self._forget()
        by_length: dict[int, list[str]] = {}
        for word in set(chain.from_iterable(texts)).difference(self.known):
            by_length.setdefault(min(len(word), _LONGEST_AT_ONCE), []).append(word)
        parts = [self.words]
        for length, words in by_length.items():
            self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
            self.characters += sum(map(len, words))
            if length < _LONGEST_AT_ONCE:
                for i in range(0, len(words), _AT_ONCE):
                    parts.append(viterbi([" " + w for w in words[i:i + _AT_ONCE]], self.vocabulary, self.table))
            else:
                for score, readings in self._search(words, max(2, self.n)):
                    second = readings[1][0] if len(readings) > 1 else math.inf
                    parts.append(Words.of([score], [second], [len(readings[0][1])], readings[0][1]))
        self.words = Words.joined(parts)

    def encode(self, texts: list[str | None]) -> Iterator[tuple[list[int], float, list]]:
        """For each text the ids of the best reading, its score, and the next
        best readings."""
        found = self.encode_together(texts)
        for i, others in enumerate(found.others):
            yield found.ids[found.offsets[i]:found.offsets[i + 1]].tolist(), float(found.scores[i]), others

    def encode_together(self, texts: list[str | None]) -> Encoded:
        split = [_split(t) if t else [] for t in texts]
        self._learn(split)
        counts = np.array(list(map(len, split)), np.int64)
        ends = np.cumsum(counts)
        rows = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        sizes, second = self.words.sizes[rows], self.words.second[rows]
        ids = self.words.ids[_places(self.words.firsts[rows], sizes)]
        scores = np.bincount(np.repeat(np.arange(len(texts)), counts), self.words.scores[rows], len(texts)).astype(float)
        places = np.append(0, np.cumsum(sizes))
        others: list[list] = [[] for _ in texts]
        if self.n > 1:
            # One change alone beats every reading that needs a costlier change,
            # so the n best readings use only the n - 1 cheapest changes.
            near = [
                range(end - size, end) if size < self.n
                else (end - size + np.argpartition(second[end - size:end], self.n - 2)[:self.n - 1]).tolist()
                for size, end in zip(counts.tolist(), ends.tolist())
            ]
            word_at = list(chain.from_iterable(split))
            new = {word_at[i] for i in chain.from_iterable(near)}.difference(self.searched)
            for _ in self._search(list(new), self.n):
                pass
            for i, (at, begin) in enumerate(zip(near, places[ends - counts].tolist())):
                others[i] = self._others({k: self.searched[word_at[k]] for k in at}, float(scores[i]), places, begin)
        return Encoded(places[np.append(0, ends)], ids, scores, others)

    def _search(self, words: list[str], n: int) -> Iterator[tuple[float, tuple[Reading, ...]]]:
        """Search the lattices of words and remember their readings."""
        ends = np.cumsum([len(word) + 1 for word in words])
        for part in np.split(np.arange(len(words)), np.flatnonzero(np.diff(ends // _CHARACTERS_AT_ONCE)) + 1):
            together = [" " + words[i] for i in part]
            for i, found in zip(part, best_readings(together, self.vocabulary, self.table, n)):
                self.searched[words[i]] = found[1][:self.n]
                yield found

    def _others(self, readings: dict[int, tuple[Reading, ...]], score: float, places: np.ndarray, begin: int) -> list:
        """The next best readings of a text with this best score, by changes to
        some of its words. Word i has the pieces from ``places[i]`` on, the text
        those from ``begin`` on."""
        losses = [(r[0], i, k) for i, of in readings.items() for k, r in enumerate(of) if k]
        combined: list[tuple[float, tuple[tuple[int, int], ...]]] = [(0.0, ())]
        for loss, i, k in nsmallest(self.n - 1, losses):
            more = [(so_far + loss, (*changes, (i, k))) for so_far, changes in combined if i not in dict(changes)]
            combined = nsmallest(self.n, combined + more)

        def change(i: int, k: int) -> tuple[int, int, tuple[int, ...]]:
            return int(places[i] - begin), int(places[i + 1] - places[i]), readings[i][k][1]

        return [(score - loss, [change(i, k) for i, k in sorted(changes)]) for loss, changes in combined[1:]]

    def decode_together(self, found: Encoded) -> pa.Array:
        """The texts that the best readings stand for."""
        firsts, sizes = self.piece_firsts[found.ids], self.piece_sizes[found.ids]
        # The space in front of each text is no part of it.
        begins = found.offsets[:-1][np.diff(found.offsets) > 0]
        firsts[begins] += 1
        sizes[begins] -= 1
        ends = np.append(0, np.cumsum(sizes))[found.offsets].astype(np.int32)
        data = self.piece_bytes[_places(firsts, sizes)]
        text = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
        return text.cast(pa.string())


_CHANGE = pa.struct([("first", pa.int32()), ("replaced", pa.int32()), ("ids", pa.list_(pa.int32()))])
_OTHERS = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))]))


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of which the texts (column 1) fill about ``_TOGETHER`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch[1]), 0).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _TOGETHER, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_best: int = N_BEST,
    restore: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: its id (as ``id_col``), ``piece_ids`` (the
    best reading), ``score`` (its log-probability) and ``others``, the next
    ``n_best`` - 1 readings, each with its score and where it differs.

    A null text has nulls; an empty text has no pieces. Characters without a
    piece are encoded as bytes. A text with fewer readings has fewer. With
    ``restore`` there is also ``text_back``, the text decoded from the best
    reading.
    """
    # A worker keeps what it is sent, so words learned in one task are known in
    # the next.
    shared = docs.sparkSession.sparkContext.broadcast(Encoder(vocabulary, n_best))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        for batch in chain.from_iterable(map(_parts, batches)):
            found = encoder.encode_together(batch[1].to_pylist())
            missing = batch[1].is_null()
            others = [
                [{"score": s, "changes": [dict(zip(("first", "replaced", "ids"), c)) for c in cs]} for s, cs in of]
                for of in found.others
            ]
            columns = [
                pa.ListArray.from_arrays(pa.array(found.offsets, pa.int32()), pa.array(found.ids)),
                pa.array(found.scores),
                pa.array(others, _OTHERS),
            ]
            if restore:
                columns.append(encoder.decode_together(found))
            columns = [pc.if_else(missing, pa.scalar(None, c.type), c) for c in columns]
            yield pa.record_batch([batch[0], *columns], names)

    names = ["id", "piece_ids", "score", "others", *["text_back"] * restore]
    id_type = docs.schema[id_col].dataType.simpleString()
    others_type = "array<struct<score:double,changes:array<struct<first:int,replaced:int,ids:array<int>>>>>"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, piece_ids array<int>, score double, others {others_type}" + ", text_back string" * restore
    return rows.mapInArrow(of_batches, schema).withColumnRenamed("id", id_col)


def decode_ids(ids, texts: list[bytes]) -> str:
    return b"".join([texts[i] for i in ids]).decode("utf-8", "replace")[1:]


def decoded(piece_ids: Column, vocabulary: Vocabulary) -> Column:
    """The text that a list of piece ids stands for; null for null."""
    texts = vocabulary.texts

    @F.pandas_udf("string")
    def of_batch(lists: pd.Series) -> pd.Series:
        return pd.Series([None if ids is None else decode_ids(ids.tolist(), texts) for ids in lists], dtype="object")

    return of_batch(piece_ids)


def other_reading(piece_ids: Column, changes: Column) -> Column:
    """All ids of one of the other readings, from the best one and its changes."""
    start = F.struct(F.lit(0).alias("upto"), F.array().cast("array<int>").alias("ids"))
    merged = F.aggregate(
        changes,
        start,
        lambda a, c: F.struct(
            (c["first"] + c["replaced"]).alias("upto"),
            F.concat(a["ids"], F.slice(piece_ids, a["upto"] + 1, c["first"] - a["upto"]), c["ids"]).alias("ids"),
        ),
        lambda a: F.concat(a["ids"], F.slice(piece_ids, a["upto"] + 1, F.size(piece_ids))),
    )
    return merged


def encode_and_restore(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`encode` with the number of pieces and ``text_back``, the text
    decoded from the best reading."""
    return encode(docs, vocabulary, id_col, text_col, restore=True).withColumn("n_pieces", F.size("piece_ids"))


def run_piece_encoding(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document as piece ids with its three best readings, and the text
    decoded from the best."""
    return encode_and_restore(read_table(spark, tables_dir, "documents"), load_vocabulary(model_path))
