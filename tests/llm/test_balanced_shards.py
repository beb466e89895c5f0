"""Balanced shards against running sums over a plain list."""

import zlib

import pytest

from tallyfeed.llm import balanced_shards as B


def expected(rows, shards):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    total, before, slots, out = sum(len((t or "").encode()) + 1 for _, t in rows), 0, {}, []
    for i, t in rows:
        data = (t or "").encode()
        shard = (2 * before + len(data) + 1) * shards // (2 * total)
        out.append((i, len(data) + 1, zlib.crc32(data), shard, slots.get(shard, 0)))
        slots[shard] = slots.get(shard, 0) + 1
        before += len(data) + 1
    return out


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_offsets_of_small_rows(spark, shards):
    rows = [(i * 7 % 401, "é" * (i % 13) if i % 5 else None) for i in range(401)] + [(1000, "w " * 5000), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = sorted((tuple(r) for r in B.balanced_shards(docs, shards).collect()), key=lambda r: (r[0] is not None, r[0]))
    assert found == expected(rows, shards)


def test_rows_of_one_id_are_split(spark):
    docs = spark.createDataFrame([(1, "same", 0)] * 900 + [(2, "b", 0)] * 4, "doc_id long, text string, shard int")
    rows = B.balanced_shards(docs, 4).collect()
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 10
    assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows))) for s in range(4))
    assert B.balanced_shards(docs.limit(0)).count() == 0


def test_written_shards_hold_all_rows(spark, sf0001, scratch):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    B.write_shards(docs, scratch + "/shards", 4)
    back = spark.read.parquet(scratch + "/shards")
    assert back.drop("shard_no").exceptAll(docs).count() == 0 and back.count() == docs.count()
    sizes = [r[0] for r in back.groupBy("shard_no").agg({"n_chars": "sum"}).select("sum(n_chars)").collect()]
    assert len(sizes) == 4 and max(sizes) < 1.4 * min(sizes)


def test_whole_table_is_balanced(spark, sf001):
    rows = B.run_balanced_shards(spark, sf001).collect()
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    assert sorted((r.doc_id, r["size"], r.text_crc32, r.shard, r.slot) for r in rows) == expected([tuple(t) for t in texts], 16)
