"""Each stage's decisions take effect on what the stage before kept."""

import corpus_pipeline as C
from tallyfeed.llm.benchmark_leaks import benchmark_leaks


def test_stages_keep_what_they_should(spark, sf001):
    first = spark.read.parquet(f"{sf001}/documents.parquet")
    docs = first
    counts = [docs.count()]
    for name, stage in C.STAGES[:-1]:
        docs = C.saved(stage(spark, docs, sf001), name.replace("_", "-"))
        assert docs.columns == first.columns
        assert docs.exceptAll(first).count() == 0
        counts.append(docs.count())
    assert all(a >= b for a, b in zip(counts, counts[1:])) and counts[2] < counts[1] < counts[0] and counts[-1] > 0.6 * counts[0]
    assert docs.select("text").distinct().count() == docs.count()
    assert benchmark_leaks(docs, spark.read.parquet(f"{sf001}/benchmark.parquet")).count() == 0
    encoded = C.STAGES[-1][1](spark, docs, sf001)
    assert encoded.select("doc_id", "text_back").exceptAll(docs.select("doc_id", "text")).count() == 0
