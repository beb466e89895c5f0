"""Benchmark leaks against a comparison of every stretch with every item."""

import random
from collections import Counter

from tallyfeed.llm import benchmark_leaks as B


def brute(text, items):
    found, hashes = {}, B.shingles(text).tolist()
    for item_id, item in items:
        own = B.shingles(item).tolist()
        scores = [B.weighted_similarity(Counter(own), Counter(hashes[i:i + len(own)])) for i in range(max(1, len(hashes) - len(own) + 1))]
        if own and scores and max(scores) >= B.SIMILARITY:
            found[item_id] = round(max(scores), 9)
    return found


def test_planted_passages(spark):
    rng = random.Random(2)
    say = lambda n: [f"w{rng.randrange(500)}" for _ in range(n)]
    items = [(i, " ".join(say(rng.choice([5, 12, 30, 60])))) for i in range(25)] + [(30, "too short"), (31, None), (32, "la " * 20)]
    docs = [(100, None), (101, ""), (102, "la " * 300), (103, " ".join(say(2_000)))]
    for i, (_, item) in enumerate(items[:25]):
        words = item.split()
        for k in range(i % 4):
            words[rng.randrange(len(words))] = "changed"
        docs.append((i, " ".join(say(50)) + ". " + ",  ".join(words).upper() + "! " + " ".join(say(50))))
    # Documents that are shorter than the item they hold.
    cut = [(200 + i, " ".join(item.split()[i % 3:-1 - i % 5])) for i, (_, item) in enumerate(items[:25])]
    docs += cut
    frame = spark.createDataFrame([(*d, 1.0) for d in docs], "doc_id long, text string, similarity double")
    suite = spark.createDataFrame(items, "item_id long, text string")
    want = {(d, i): s for d, text in docs for i, s in brute(text, items).items()}
    assert len(want) >= 8 and sum(d >= 200 for d, _ in want) >= 8
    for most_chars in (B.BLOCK_CHARS, 500):
        rows = B.benchmark_leaks(frame, suite, most_chars=most_chars).collect()
        assert {(r.doc_id, r.item_id): round(r.similarity, 9) for r in rows} == want
    kept = B.drop_leaked(frame, suite)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - {d for d, _ in want}
    assert B.benchmark_leaks(frame, suite.limit(0)).count() == 0 and B.drop_leaked(frame, suite.limit(0)).count() == len(docs)


def test_whole_table_holds_every_verbatim_passage(spark, sf001):
    rows = {(r.doc_id, r.item_id) for r in B.run_benchmark_leaks(spark, sf001).collect()}
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf001}/benchmark.parquet").collect()
    assert {(d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text} <= rows
