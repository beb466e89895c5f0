"""Secrets left in texts: by their form, and by how new they are.

Three patterns find assignments to names such as ``password``, access key ids
and long hexadecimal numbers. Other secrets have no form of their own, but no
compressor can shorten them. So each long string of letters and digits that
stands near a word such as ``token`` is compressed with a dictionary of the
words used most in all texts and of what surrounds the string. If it still
costs about one byte for each character, it is reported.

The string is compressed behind a stretch of its surroundings, which the
dictionary holds as well. So the stretch costs next to nothing, and what the
string adds to it is the string's own cost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.sources.tables import read_table

#: Kinds of spans, in the order in which those of one start are listed.
ASSIGN, ACCESS, HEX, NOVEL = KINDS = ("assign", "access", "hex", "novel")

_NAMED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_VALUE = r"[A-Za-z0-9+/_.=-]"
_ASSIGN = re.compile(f"{_NAMED}({_VALUE}+)", re.ASCII | re.IGNORECASE)
_LEAST_VALUE = 12
# Matches start at the first place that they can, so a least length within the
# pattern finds the same ones as a later test.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX_NUMBER = r"[0-9a-f]{16,}"
_HEX = re.compile(rf"(?<![0-9a-f]){_HEX_NUMBER}")

#: Strings that may be new: not too short to tell, with letters and digits.
_LONG = r"[A-Za-z0-9+/_.-]{16,}"
_STRING = re.compile(rf"(?<![A-Za-z0-9+/_.-]){_LONG}={{0,2}}")
_LETTER, _DIGIT = re.compile(r"[A-Za-z]"), re.compile(r"[0-9]")
_SENSITIVE = re.compile(
    r"pass(?:word|wd|phrase|code)|pwd|secret|token|credential|bearer|authoriz|(?:api|access|private|account|encryption)[\x20_-]?key",
    re.ASCII | re.IGNORECASE,
)
#: How far from a string a sensitive word may stand, in characters.
CONTEXT_BEFORE, CONTEXT_AFTER = 64, 32
#: Least share of a string's characters that must be left after compression.
LEAST_NOVELTY = 0.9

#: Words in the dictionary, and the shortest ones that are of use there.
DICTIONARY_WORDS = 6000
_WORD = re.compile(rb"\b[A-Za-z_]{4,}\b")
_WORDS_HELD = 1_000_000
#: Strings in one block of a text share their surroundings: the block and the
#: margins beside it, without the strings.
_BLOCK, _MARGIN = 4096, 1024
_LEAD = 200
# Longer pieces would be shortened for their letters' frequencies alone.
_PIECE = 48


def common_words(docs: DataFrame, text_col: str = "text", most: int = DICTIONARY_WORDS) -> list[str]:
    """The ``most`` words of ASCII letters and underscores that all texts use
    most, the most frequent first (equally frequent ones in order)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def held() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())]
            return pa.record_batch(columns, ["word", "uses"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(_WORD.findall(text.as_py() or b""))
                if len(counts) > _WORDS_HELD:
                    yield held()
                    counts.clear()
        yield held()

    words = docs.select(F.col(text_col).cast("binary")).mapInArrow(counted, "word string, uses long")
    totals = words.groupBy("word").agg(F.sum("uses").alias("uses"))
    return [r.word for r in totals.orderBy(F.desc("uses"), "word").limit(most).collect()]


class Novelty:
    """Measures how much of a string is left when its surroundings and the
    words of a dictionary are known."""

    def __init__(self, words: list[str], surroundings: str):
        # Matches further back cost more, so frequent words come last.
        near = surroundings.encode()
        known = " ".join(reversed(words)).encode() + b" " + near
        primed = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        primed.precompute_compress(level=3)
        self._compressor = zstandard.ZstdCompressor(
            level=3, dict_data=primed, write_checksum=False, write_content_size=False, write_dict_id=False
        )
        self._lead = known[-_LEAD:]
        self._lead_cost = len(self._compressor.compress(self._lead))

    def share_left(self, string: str) -> float:
        """Bytes that the string adds, for each of its characters."""
        pieces = [string[at:at + _PIECE] for at in range(0, len(string), _PIECE)]
        cost = sum(len(self._compressor.compress(self._lead + p.encode())) - self._lead_cost for p in pieces)
        return cost / len(string)


@dataclass(frozen=True)
class Scanner:
    """Finds secrets in texts, given the words of the dictionary."""

    words: list[str]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Kind, start and end (exclusive) of each secret, in characters."""
        found = [(ASSIGN, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= _LEAST_VALUE]
        found += [(ACCESS, *m.span()) for m in _ACCESS.finditer(text)]
        found += [(HEX, *m.span()) for m in _HEX.finditer(text)]
        found += [(NOVEL, *span) for span in self._novel(text)]
        return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))

    def _novel(self, text: str) -> Iterator[tuple[int, int]]:
        strings = [m.span() for m in _STRING.finditer(text) if _LETTER.search(m[0]) and _DIGIT.search(m[0])]
        blocks: dict[int, list[tuple[int, int]]] = {}
        for start, end in strings:
            if _SENSITIVE.search(text, max(0, start - CONTEXT_BEFORE), start) or _SENSITIVE.search(text, end, end + CONTEXT_AFTER):
                blocks.setdefault(start // _BLOCK, []).append((start, end))
        for block, near in blocks.items():
            novelty = Novelty(self.words, _surroundings(text, block))
            yield from (s for s in near if novelty.share_left(text[slice(*s)]) >= LEAST_NOVELTY)


def _surroundings(text: str, block: int) -> str:
    around = text[max(0, block * _BLOCK - _MARGIN):(block + 1) * _BLOCK + _MARGIN]
    return _STRING.sub(lambda m: "" if _DIGIT.search(m[0]) else m[0], around)


def may_hold_secrets(texts: pa.Array) -> pa.BooleanArray:
    """False for texts in which :meth:`Scanner.spans` can't find anything.

    Most texts hold no secret. Arrow tells so for a whole column in a small part
    of the time that ``re`` takes, but doesn't say where a match is.
    """
    formed = f"(?i:{_NAMED}){_VALUE}{{{_LEAST_VALUE}}}|{_ACCESS.pattern}|{_HEX_NUMBER}"
    long = pc.match_substring_regex(texts, _LONG)
    sensitive = pc.match_substring_regex(texts, f"(?i:{_SENSITIVE.pattern})")
    return pc.or_(pc.match_substring_regex(texts, formed), pc.and_(long, sensitive)).fill_null(False)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs``: its id (as ``id_col``) and ``spans``, a list
    of kind, start and end (exclusive, in code points) by start.

    Kind ``assign`` is an assignment of 12 characters or more, ``access`` an
    access key id, ``hex`` a hexadecimal number of 16 digits or more; these
    come from fixed patterns. ``novel`` is a string near a sensitive word that
    can't be compressed; it may cover the same place as one of the others.
    ``words`` make up the dictionary; by default they are counted in ``docs``.

    Null and empty texts have no spans. Repeated rows each have their row. An
    empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    scanner = Scanner(common_words(docs, text_col) if words is None else words)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            spans = [scanner.spans(text.as_py()) if hold.as_py() else [] for text, hold in zip(texts, may_hold_secrets(texts))]
            found = [[dict(zip(("kind", "start", "end"), s)) for s in of_text] for of_text in spans]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(span))], [id_col, "spans"])

    source = docs.select(F.col(id_col), F.col(text_col))
    return source.mapInArrow(scanned, f"`{id_col}` {id_type}, spans array<struct<kind:string,start:long,end:long>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document: how many each pattern finds, a digest of
    those, and all spans as ``kind:start:end``."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        number(ASSIGN).alias("n_assign"),
        number(ACCESS).alias("n_access"),
        number(HEX).alias("n_hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != NOVEL)), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )
