"""The languages of every document, and their shares.

Each language is a model of character trigrams, learned from documents of that
language. A document is taken as a mixture: every word comes from one of its
languages, and expectation-maximisation finds the shares that explain the
words best. A language costs a fixed number of words to keep in the mixture
(the penalised likelihood of Figueiredo and Jain, "Unsupervised Learning of
Finite Mixture Models", 2002), so a few stray words add no language.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfeed.llm.labels import in_sample
from tallyfeed.sources.tables import read_table

#: Each language is learned from at most about so many documents.
MOST_PER_LANGUAGE = 20_000
#: Trigrams are hashed to so many counters, which bounds the model's size.
BUCKETS = 1 << 16
#: Words a language must explain beyond its share to stay in a mixture.
PENALTY_WORDS = 2.0
ROUNDS = 25
UNDETERMINED = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")
_BLOCK_CHARS = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """``log_likelihood[bucket, language]`` of a trigram."""

    languages: list[str]
    log_likelihood: np.ndarray


def _letters(text: str | None) -> str:
    """Lower-cased words between single spaces; empty without any letter."""
    words = _NO_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} " if any(map(str.isalpha, words)) else ""


def trigrams(letters: str) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram around each letter, and where words start
    among these."""
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed += codes[2:] * np.uint64(0x165667B19E3779F9)
    space = codes == 32
    inside = ~space[1:-1]
    buckets = ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64)
    return buckets[inside] % BUCKETS, np.flatnonzero(space[:-2][inside])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            if letters := _letters(text):
                for start in range(0, len(letters), _BLOCK_CHARS):
                    found = trigrams(letters[start:start + _BLOCK_CHARS + 2])[0]
                    counts[lang] = counts.get(lang, 0) + np.bincount(found, minlength=BUCKETS)
    for lang, of in counts.items():
        used = np.flatnonzero(of)
        yield pa.record_batch([pa.array([lang] * len(used), pa.string()), used, of[used]], ["lang", "bucket", "n"])


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    most_per_language: int = MOST_PER_LANGUAGE,
) -> LanguageModel:
    """Learn every language named in ``lang_col``; rows without one are left
    out. What reaches the driver is at most ``BUCKETS`` counts a language."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    taken, _ = in_sample(rows, "id", "lang", most_per_language)
    counted = rows.where(taken).select("text", "lang").mapInArrow(_count_trigrams, "lang string, bucket long, n long")
    counts = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((BUCKETS, len(languages)), 0.1)
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] += counts["n"]
    return LanguageModel([str(x) for x in languages], np.log(table / table.sum(axis=0)).astype(np.float32))


def mixtures(texts: list[str | None], model: LanguageModel) -> np.ndarray:
    """Shares of the model's languages in each text, a row of zeros where
    there is no letter."""
    shares = np.zeros((len(texts), len(model.languages)))
    pending: list[tuple[int, np.ndarray]] = []
    size = 0
    for i, text in enumerate(texts):
        letters = _letters(text) if model.languages else ""
        if letters:
            buckets, words = trigrams(letters)
            pending.append((i, np.add.reduceat(model.log_likelihood[buckets], words, axis=0)))
            size += len(letters)
        if pending and (size > _BLOCK_CHARS or i == len(texts) - 1):
            _solve(pending, shares)
            pending, size = [], 0
    if pending:
        _solve(pending, shares)
    return shares


def _solve(texts: list[tuple[int, np.ndarray]], shares: np.ndarray) -> None:
    """Expectation-maximisation for several texts (row, word likelihoods) at once."""
    sizes = np.array([len(w) for _, w in texts])
    words = np.concatenate([w for _, w in texts]).astype(np.float64)
    likelihood = np.exp(words - words.max(axis=1, keepdims=True))
    starts, of = np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.repeat(np.arange(len(texts)), sizes)
    now = np.full((len(texts), words.shape[1]), 1 / words.shape[1])
    penalty = np.minimum(PENALTY_WORDS, sizes / (2 * words.shape[1]))[:, None]
    for _ in range(ROUNDS):
        part = likelihood * now[of]
        part /= part.sum(axis=1, keepdims=True) + 1e-300
        support = np.add.reduceat(part, starts, axis=0)
        kept = np.maximum(support - penalty, 0)
        kept = np.where(kept.sum(axis=1, keepdims=True) > 0, kept, support)
        before, now = now, kept / kept.sum(axis=1, keepdims=True)
        if np.abs(now - before).max() < 1e-3:
            break
    shares[[i for i, _ in texts]] = now


def languages_column(text: Column, model: LanguageModel) -> Column:
    """The languages of a text with their shares, the largest first; an empty
    list where there is no letter."""

    @F.pandas_udf("array<struct<lang:string,share:double>>")
    def of_batch(texts: pd.Series) -> pd.Series:
        found = []
        for row in mixtures(list(texts.where(texts.notna(), None)), model):
            order = [k for k in np.argsort(-row, kind="stable") if row[k] > 0]
            found.append([{"lang": model.languages[k], "share": float(row[k])} for k in order])
        return pd.Series(found, dtype="object")

    return of_batch(text)


def held_out(id_col: str) -> Column:
    """The fifth of the documents that is kept for measuring the model."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def run_language_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document (``und`` where it has no letter),
    its share, and all languages found."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_language_model(docs.where(~held_out("doc_id")))
    found = docs.select(
        "doc_id", held_out("doc_id").alias("held_out"), languages_column(F.col("text"), model).alias("languages")
    )
    first = F.try_element_at("languages", F.lit(1))
    return found.select(
        "doc_id",
        "held_out",
        F.coalesce(first["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(first["share"], F.lit(0.0)).alias("score"),
        "languages",
    )
