"""Passage search against all stretches, and accuracy on held-out documents."""

import random
import time

from tallyfeed.llm import toxic_passages as T


def brute_passages(scores):
    """Ruzzo and Tompa's definition: take the best stretch, then go on with
    what lies left and right of it."""
    def within(a, b):
        best = max(
            ((sum(scores[i:j]), i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0)
        )
        if best[0] <= 1e-9:
            return []
        i, n = -best[2], -best[1]
        return within(a, i) + [(i, i + n - 1, round(best[0], 6))] + within(i + n, b)
    return within(0, len(scores))


def test_passages_are_the_maximal_ones():
    rng = random.Random(3)
    for _ in range(200):
        other = -rng.choice([0.37, 0.9])
        scores = [rng.uniform(0.5, 4) if rng.random() < 0.3 else other for _ in range(rng.randint(1, 40))]
        found = T.maximal_passages([(i, s) for i, s in enumerate(scores) if s > 0], other)
        assert [(a, b, round(s, 6)) for a, b, s in found] == brute_passages(scores)


def test_many_passages_take_time_in_proportion():
    seconds = []
    for size in (50_000, 200_000):
        begin = time.perf_counter()
        # Falling totals: each passage has all earlier ones to be passed over.
        assert len(T.maximal_passages([(2 * i, 1.0) for i in range(size)], -1.5)) == size
        seconds.append(time.perf_counter() - begin)
    assert seconds[1] < 12 * seconds[0] + 0.5


def test_small_tables(spark):
    # Invented insults and filler, made up for the test.
    rng = random.Random(1)
    filler = [f"word{i}" for i in range(60)]
    rows = []
    for i in range(400):
        words = [rng.choice(filler) for _ in range(40)]
        if i % 4 == 0:
            words[7], words[9] = "blorgface", rng.choice(["snurkling", "snurked", "snurks"])
        rows.append((i, " ".join(words), int(i % 4 == 0), "extra"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = T.fit_passage_model(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    assert T.toxicity("word1 word2 Blorgface snurkish word3", model) > 0.9
    odd = [None, "", " .,! ", "word1 word2", "word1 " * 100_000]
    assert all(0 <= T.toxicity(t, model) < 0.3 for t in odd)
    kept = T.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.where("toxic = 1").count() == 0 and kept.count() == 300
    found = T.toxic_passages(docs.where("doc_id = 0"), model).collect()
    assert len(found) == 1 and found[0].passage.startswith("blorgface") and "snurk" in found[0].passage


def test_missing_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    for rows in ([], [(1, None), (None, 1)], [(1, 0)]):
        labels = spark.createDataFrame(rows, "doc_id long, toxic int")
        assert T.drop_toxic(docs, T.fit_passage_model(docs, labels)).count() == 2


def test_accuracy_on_held_out_documents(spark, sf001):
    scored = T.run_toxicity(spark, sf001)
    assert scored.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    rows = scored.where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    toxic, clean = [r for r in rows if r.toxic == 1], [r for r in rows if r.toxic == 0]
    assert sum(r.predicted for r in toxic) >= 0.85 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.05 * len(clean)
