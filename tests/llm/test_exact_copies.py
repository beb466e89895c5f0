"""Exact copies against a dictionary of texts, with filters of any size."""

import hashlib
from collections import defaultdict

from tallyfeed.llm import exact_copies as X
from tests.helpers import assert_same_rows, duck_rows, rows_of


def expected(rows):
    groups = defaultdict(list)
    for i, t in rows:
        groups[t or ""].append(i)
    return sorted(
        (i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g
    )


ROWS = [(1, "a"), (2, "a "), (3, "A"), (4, None), (5, ""), (6, "a"), (7, "é"), (8, "é"), (9, "long " * 50_000), (10, "long " * 50_000)]
ROWS += [(100 + i, "copied everywhere") for i in range(300)] + [(1000 + i, f"text {i}") for i in range(500)]


def test_groups_of_small_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(5)
    assert sorted(tuple(r) for r in X.exact_copy_groups(docs).collect()) == expected(ROWS)


def test_a_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(X, "LEAST_BITS", 64)
    monkeypatch.setattr(X, "MOST_BITS", 64)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert sorted(tuple(r) for r in X.exact_copy_groups(docs).collect()) == expected(ROWS)


def test_filter_lets_most_single_texts_pass(spark):
    keys = spark.range(20_000).selectExpr("cast(id % 19000 as string) as sha")
    bits = X._filter_bits(20_000)
    flagged = X.with_possible_copies(keys, "sha", X.repeated_positions(keys, "sha", bits), bits, "possible")
    assert flagged.where("int(sha) < 1000 and not possible").count() == 0
    assert flagged.where("int(sha) >= 1000 and possible").count() < 18_000 * 0.03


def test_whole_rows_are_kept_once(spark):
    rows = [(1, "x", "p", 0), (3, "x", "q", 0), (3, "x", "q", 0), (2, None, "r", 1), (None, "", "s", 1), (None, "y", None, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sha string, possible int")
    kept = X.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text, r.sha) for r in kept.collect()) == [(0, "y", None), (2, None, "r"), (3, "x", "q")]
    assert sum(r.kept for r in X.exact_copy_groups(docs).collect()) == 3
    assert X.drop_exact_copies(docs.limit(0)).count() == X.exact_copy_groups(docs.limit(0)).count() == 0


def test_whole_table_against_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(rows_of(X.run_exact_copy_groups(spark, folder)), duck_rows(X.EXACT_COPY_GROUPS_SQL, folder))
