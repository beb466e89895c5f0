"""Whitened components against plain sums of Python integers."""

import math
from fractions import Fraction

import numpy as np
import pytest

from tallyfeed.llm import embedding_whitening as W

SCHEMA = "vec_id long, embedding array<float>, component string"


def grid(vector):
    return tuple(math.floor(256 * float(np.float32(c))) for c in vector)


@pytest.mark.parametrize("top", [1, 200, 2**31, 2**62])
def test_cross_products_equal_plain_sums(top):
    rng = np.random.default_rng(top % 97)
    rows = rng.integers(-top, top, (131, 5))
    rows[:, 3] = 7
    plain = [[sum(int(r[i]) * int(r[j]) for r in rows) for j in range(5)] for i in range(5)]
    assert W.cross_products(rows).tolist() == plain
    assert sorted(map(tuple, W.unpack(W.pack(rows), 5).tolist())) == sorted(map(tuple, rows.tolist()))


def test_components_of_small_rows(spark):
    rng = np.random.default_rng(3)
    plain = rng.normal(size=(60, 6)) * [3, 2, 1.5, 1, 0.1, 0.1] + 40
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(plain)]
    rows += [(100 + i, rows[0][1], "copy") for i in range(50)] + [(5, rows[7][1], None), (None, rows[8][1], None)]
    # Made-up vectors that have no place in the result.
    odd = [(900, None, ""), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, ""), (904, [], ""), (905, [1.0], "")]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(4)
    found = W.whitened_embeddings(table).collect()
    assert len(found) == 4 * len(rows)

    fitted = sorted({grid(v) for _, v, _ in rows})
    n, sums = len(fitted), [sum(c) for c in zip(*fitted)]
    covariance = np.array([[float(Fraction(sum((n * v[i] - sums[i]) * (n * v[j] - sums[j]) for v in fitted), n**3)) for j in range(6)] for i in range(6)])
    variances, directions = np.linalg.eigh(covariance)
    vector_of = {i: grid(v) for i, v, _ in rows if i != 5}
    for r in found:
        assert r.n == n and r.identity_error < 1e-9
        assert r.explained == pytest.approx(variances[-r.component] / covariance.trace(), rel=1e-9)
        if r.vec_id in vector_of:
            x = vector_of[r.vec_id]
            assert int(r.deviation) == sum((n * c - s) ** 2 for c, s in zip(x, sums))
            expected = (np.array(x) - np.array(sums) / n) @ directions[:, -r.component] / math.sqrt(variances[-r.component])
            assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-8)


def test_vectors_without_spread_and_empty_tables(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "a"), (1, [1.0, 2.0], "a")], SCHEMA)
    found = W.whitened_embeddings(same).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in found] == [(1, 0, None, None)] * 4
    flat = spark.createDataFrame([(i, [float(i), 5.0, 5.0], "a") for i in range(3)], SCHEMA)
    found = W.whitened_embeddings(flat).collect()
    assert {(r.component, r.whitened is None) for r in found} == {(1, False), (2, True), (3, True)}
    assert W.whitened_embeddings(same.limit(0)).count() == 0
    assert W.whitened_embeddings(same.selectExpr("vec_id", "cast(null as array<float>) embedding")).count() == 0


def test_sums_beyond_a_long(spark):
    huge = spark.createDataFrame([(1, [3e38, 1.0], ""), (2, [-3e38, 1.0], ""), (3, [1e15, 0.0], "")], SCHEMA)
    found = W.whitened_embeddings(huge).collect()
    assert len(found) == 6 and all(r.identity_error < 1e-6 for r in found)


def test_whole_table(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        found = W.run_whitened_embeddings(spark, folder)
        assert found.groupBy("vec_id").count().where("count % 4 <> 0").count() == 0
        assert found.where("identity_error > 1e-9 or deviation <> deviation_exact").count() == 0
