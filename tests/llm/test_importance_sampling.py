"""Importance weights against a plain recount, and the draw against a sort."""

import numpy as np
from pyspark.sql import functions as F

from tallyfeed.llm import importance_sampling as I


def test_draw_prefers_texts_like_the_target(spark):
    rows = [(i, ("good prose " if i % 2 else "spam links ") * (3 + i % 5), i % 3) for i in range(600)] + [(601, None, 0), (602, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place int")
    ratios = I.fit_importance(docs, docs.where("doc_id % 2 = 1 and doc_id < 200"))
    found = I.resample(docs, ratios, 0.5).collect()
    assert sorted(r.place for r in found) == list(range(1, 603)) and sum(r.drawn for r in found) == 301
    assert sum(r.drawn for r in found if r.doc_id % 2 and r.doc_id < 600) > 280
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        assert np.isclose(r.log_weight, sum(ratios[f] for f in I.features(texts[r.doc_id])))
    assert {r.log_weight for r in found if r.doc_id > 600} == {0.0}


def test_without_targets_or_documents(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "doc_id long, text string")
    ratios = I.fit_importance(docs, docs.limit(0))
    assert not ratios.any() and I.resample(docs, ratios, 0.4).where("drawn").count() == 2
    assert I.resample(docs.limit(0), ratios).count() == 0


def test_whole_table_draws_more_good_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = I.run_importance_sampling(spark, sf001)
    assert found.count() == 1000 and found.where("drawn").count() == 500
    drawn = found.join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("drawn").cast("int")).alias("share")).collect()
    share = {r.quality: r.share for r in drawn}
    assert share[1] > share[0]
