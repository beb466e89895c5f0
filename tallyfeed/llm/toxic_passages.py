"""Toxic passages and a toxicity score for every document.

Each word gets the log-odds of being written in a toxic rather than a clean
document, smoothed by a Dirichlet prior that follows the word's overall
frequency. Words without clear evidence of their own are joined by their first
letters, which finds the inflected forms of a toxic stem; all that is left
shares one slightly negative score. A
toxic passage is then a stretch of text with a high total score, and one scan
in linear time finds all of them (Ruzzo and Tompa, "A Linear Time Algorithm
for Finding All Maximal Scoring Subsequences", 1999).

Long texts hold high-scoring passages by chance. Extreme-value theory (Karlin
and Altschul, 1990 and 1993) says how many to expect in a clean text of some
length, and so says how surprising a document's passages are. A logistic curve
fitted to the labelled documents turns this surprise into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyfeed.llm.labels import in_sample
from tallyfeed.llm.storage import saved
from tallyfeed.sources.tables import read_table

#: The model is fitted on at most about so many documents for each label.
MOST_LABELLED = 20_000
#: Words of prior evidence, spread over all words by their frequency: a share
#: of the words counted, and so many at most.
PRIOR_SHARE = 0.05
MOST_PRIOR_WORDS = 10_000
#: A word has a score of its own where its log-odds are at least ``LEAST_SCORE``
#: and lie so many standard deviations above zero, and at most so many words do.
LEAST_SCORE = 2.0
CLEAR = 3.0
MOST_WORDS = 20_000
#: Documents with at least this score count as toxic.
THRESHOLD = 0.3

#: Letters of a word that make its stem.
STEM = 4

_WORD = re.compile(r"\w+")
#: Distinct words a task counts before it hands them on.
_COUNTED_AT_ONCE = 200_000
_COUNTS = ["word", "clean", "toxic", "clean_after", "toxic_after"]
_SLOTS = 62


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


@dataclass(frozen=True)
class PassageModel:
    """``scores`` by word, ``stems`` by the first letters of words without a
    score, ``other`` for all other words; ``chance``: the
    expected number of passages of score 0 or more per word of clean text;
    ``base`` and ``slope``: the curve from surprise to the log-odds that a
    document is toxic."""

    scores: dict[str, float] = field(default_factory=dict)
    stems: dict[str, float] = field(default_factory=dict)
    other: float = 0.0
    chance: float = 1.0
    base: float = -math.inf
    slope: float = 0.0


def maximal_passages(scored: Iterable[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring stretches (first word, last word, total), in order.

    ``scored`` has the positions and scores of words above zero; every word
    between them scores ``other`` (0 or less).
    """
    # First, last, total before it, total with it, and the nearest earlier
    # passage with a lower total before it. All between these two have a total
    # at least as high as this one's, so later searches pass them over at once.
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for place, score in scored:
        left = total + other * (place - at)
        first, total, at = place, left + score, place + 1
        k = len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= left:
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            first, left = found[k][0], found[k][2]
            del found[k:]
            k -= 1
        found.append((first, place, left, total, k))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def passages(words: list[str], model: PassageModel) -> list[tuple[int, int, float]]:
    by_word, by_stem = model.scores.get, model.stems.get
    scored = [(i, s) for i, w in enumerate(words) if (s := by_word(w) or by_stem(w[:STEM]))]
    return maximal_passages(scored, model.other)


def surprise(text: str | None, model: PassageModel) -> float:
    """How strongly a text's passages speak for toxicity, on a scale that
    grows more slowly than their log-odds.

    The best passages are judged together by the chance that a clean text of
    this length has as many of their total score. Without any passage, the
    absence of scored words speaks for a clean text, the more the longer it is;
    an empty text has surprise 0.
    """
    words = _words(text)
    found = passages(words, model)
    if not found:
        evidence = len(words) * model.other
    else:
        by_chance = math.log(model.chance * len(words))
        evidence, total = -math.inf, 0.0
        for r, score in enumerate(sorted((p[2] for p in found), reverse=True), 1):
            total += score - by_chance
            if total <= 0:
                break
            chance = (r - 1) * math.log(total) - total - math.lgamma(r + 1) - math.lgamma(r) + (r - 1) * math.log(2)
            evidence = max(evidence, -chance)
        evidence = max(evidence, len(words) * model.other)
    return math.asinh(evidence)


def toxicity(text: str | None, model: PassageModel) -> float:
    """The probability that a document is toxic, 0 to 1."""
    odds = model.base + model.slope * surprise(text, model)
    return 1 / (1 + math.exp(-odds)) if odds > -700 else 0.0


def logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Base and slope of a weighted logistic regression of ``y`` (0 or 1) on
    ``x``, by Newton's method; a small penalty keeps separable data finite."""
    at = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ w, -30, 30)))
        gradient = at.T @ (weight * (y - p)) - 0.1 * w
        w = w + np.linalg.solve((at * (weight * p * (1 - p))[:, None]).T @ at + 0.1 * np.eye(2), gradient)
    return float(w[0]), float(w[1])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word: the documents of each label that hold it, and which of
    ``_SLOTS`` slots the words after it fall into, as bits."""
    docs: tuple[Counter, Counter] = (Counter(), Counter())
    after: tuple[Counter, Counter] = (Counter(), Counter())

    def counted() -> pa.RecordBatch:
        words = list(docs[0].keys() | docs[1].keys())
        columns = [pa.array(words, pa.string()), *(pa.array([of[w] for w in words], pa.int64()) for of in (*docs, *after))]
        for of in (*docs, *after):
            of.clear()
        return pa.record_batch(columns, _COUNTS)

    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            words = _words(text)
            count, slots = docs[label], after[label]
            for word, follower in dict(zip(words, [*words[1:], ""])).items():
                count[word] += 1
                slots[word] |= 1 << crc32(follower.encode()) % _SLOTS
            if len(docs[0]) + len(docs[1]) > _COUNTED_AT_ONCE:
                yield counted()
    yield counted()


def _distinct_uses(docs: str, after: str) -> Column:
    """Documents with a word, less those that only copy others: a copied text
    repeats a word together with the word after it, so these fall into fewer
    slots than chance would have them."""
    expected = _SLOTS * (1 - F.pow(F.lit(1 - 1 / _SLOTS), F.col(docs)))
    return F.col(docs) * F.least(F.lit(1.0), F.coalesce(F.try_divide(F.bit_count(after), expected), F.lit(0.0)))


def _summed(counts: DataFrame, key: Column) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in _COUNTS[1:3]] + [F.bit_or(c).alias(c) for c in _COUNTS[3:]]
    return counts.groupBy(key.alias("word")).agg(*sums)


def _prior_words(clean: float, toxic: float) -> float:
    return min(MOST_PRIOR_WORDS, PRIOR_SHARE * (clean + toxic))


def _clearly_toxic(counts: DataFrame, clean: float, toxic: float) -> list[Row]:
    """The words with clear evidence, the clearest first, with their counts
    (``in_clean`` and ``in_toxic`` include the prior) and log-odds."""
    uses = counts.select(
        "word", _distinct_uses("clean", "clean_after").alias("clean"), _distinct_uses("toxic", "toxic_after").alias("toxic")
    )
    pseudo = _prior_words(clean, toxic)
    prior = pseudo * (F.col("clean") + F.col("toxic")) / (clean + toxic)
    in_clean, in_toxic = F.col("clean") + prior, F.col("toxic") + prior
    log_odds = F.log(in_toxic / (toxic + pseudo)) - F.log(in_clean / (clean + pseudo))
    clear = F.col("score") / F.sqrt(1 / F.col("in_clean") + 1 / F.col("in_toxic"))
    return (
        uses.where("clean + toxic > 0")
        .select("word", "clean", in_clean.alias("in_clean"), in_toxic.alias("in_toxic"), log_odds.alias("score"))
        .withColumn("clear", clear)
        .where((F.col("clear") >= CLEAR) & (F.col("score") >= LEAST_SCORE))
        .orderBy(F.desc("clear"), "word")
        .limit(MOST_WORDS)
        .collect()
    )


def fit_passage_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxic_col: str = "toxic",
    most_labelled: int = MOST_LABELLED,
) -> PassageModel:
    """Learn word scores from labelled documents (``toxic_col`` 1 or 0).

    At most about ``most_labelled`` documents of each label are read. What
    reaches the driver is bounded too: at most ``MOST_WORDS`` words and as many
    stems, and one number for each of these documents. Without toxic or without clean
    documents, no word is scored.
    """
    marked = labels.select(F.col(id_col).alias("id"), (F.col(toxic_col) == 1).cast("int").alias("label"))
    marked = marked.where("id is not null and label is not null").groupBy("id").agg(F.max("label").alias("label"))
    taken, sizes = in_sample(marked, "id", "label", most_labelled)
    if len(sizes) < 2:
        return PassageModel(base=math.inf if sizes.get(1) else -math.inf)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(marked.where(taken)), "id")
    unread = PassageModel(base=math.log(sizes[1] / sizes[0]))
    counted = texts.select("text", "label").mapInArrow(
        _count_words, "word string, clean long, toxic long, clean_after long, toxic_after long"
    )
    counts = saved(_summed(counted, F.col("word")), "word-counts")
    clean, toxic = counts.agg(
        F.sum(_distinct_uses("clean", "clean_after")), F.sum(_distinct_uses("toxic", "toxic_after"))
    ).first()
    if not clean or not toxic:
        return unread
    words = _clearly_toxic(counts, clean, toxic)
    known = F.broadcast(counts.sparkSession.createDataFrame([(r.word,) for r in words], "word string"))
    rest = counts.join(known, "word", "left_anti").where(F.length("word") >= STEM)
    stems = _clearly_toxic(_summed(rest, F.substring("word", 1, STEM)), clean, toxic)
    if not words and not stems:
        return unread
    hits, chance = 1.0, 0.0
    for r in sorted(words + stems, key=lambda r: -r.score):
        hits += r.clean
        chance = max(chance, hits * math.exp(r.score) / clean)
    pseudo = _prior_words(clean, toxic)
    rest_toxic = 1 - sum(r.in_toxic for r in words + stems) / (toxic + pseudo)
    rest_clean = 1 - sum(r.in_clean for r in words + stems) / (clean + pseudo)
    found = PassageModel(
        scores={r.word: r.score for r in words},
        stems={r.word: r.score for r in stems},
        other=min(0.0, math.log(max(rest_toxic, 1e-9) / max(rest_clean, 1e-9))),
        chance=min(1.0, chance),
    )
    seen = texts.select("label", _column_of(surprise, F.col("text"), found).alias("surprise")).toPandas()
    label = seen["label"].to_numpy()
    share = len(label) / (sizes[0] + sizes[1])
    weight = np.where(label == 1, sizes[1] / max(1, label.sum()), sizes[0] / max(1, (1 - label).sum())) * share
    base, slope = logistic_curve(seen["surprise"].to_numpy(), label, weight)
    return replace(found, base=base, slope=slope)


def _column_of(measure: Callable[[str | None, PassageModel], float], text: Column, model: PassageModel) -> Column:
    @F.pandas_udf("double")
    def of_batch(texts: pd.Series) -> pd.Series:
        return pd.Series([measure(t, model) for t in texts], dtype="float64")

    return of_batch(text)


def toxicity_column(text: Column, model: PassageModel) -> Column:
    """:func:`toxicity` of a column of texts."""
    return _column_of(toxicity, text, model)


def toxic_passages(docs: DataFrame, model: PassageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per passage that a clean text of the same length is expected to
    hold less than once in twenty: id (as ``id_col``), ``begin`` and ``end``
    (characters), ``passage``, ``passage_score`` and ``expected``. Null and
    empty texts have none."""

    @F.pandas_udf("array<struct<begin:int,end:int,passage:string,passage_score:double,expected:double>>")
    def of_batch(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            text = text or ""
            spans = [m.span() for m in _WORD.finditer(text)]
            found = []
            for first, last, score in passages([text[a:b].lower() for a, b in spans], model):
                expected = model.chance * len(spans) * math.exp(-score)
                if expected < 0.05:
                    a, b = spans[first][0], spans[last][1]
                    found.append((a, b, text[a:b], score, expected))
            out.append(found)
        return pd.Series(out, dtype="object")

    return docs.select(F.col(id_col), F.inline(of_batch(F.col(text_col))))


def learned_from_documents(docs: DataFrame, labels: DataFrame) -> PassageModel:
    """The model of the labelled documents outside the held-out quarter."""
    return fit_passage_model(docs, labels.where(~held_out("doc_id")))


def held_out(id_col: str) -> Column:
    """The quarter of the documents that is kept for measuring the model."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def drop_toxic(docs: DataFrame, model: PassageModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return docs.where(toxicity_column(docs[text_col], model) < threshold)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, and whether it was held out from
    learning."""
    docs = read_table(spark, tables_dir, "documents")
    model = learned_from_documents(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), toxicity_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
