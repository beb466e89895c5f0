"""Near-duplicate groups against all pairs of fingerprints compared directly."""

import random

import pytest
import xxhash

from tallyfeed.llm import simhash_groups as S
from tallyfeed.llm.components import connected_components


def brute_fingerprint(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\x0c\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """Smallest reachable key per key of ``prints`` {key: fingerprint}."""
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprints_follow_the_definition():
    texts = [None, "", " \t\n", "One", "one TWO", "Ä É one two\x0bthree", "a b c a b c a b c", "x y z w v", "w " * 70_000]
    assert [S.fingerprint(t) for t in texts] == [brute_fingerprint(t) for t in texts]


@pytest.mark.parametrize("crowd", [2000, 3, 1])
def test_links_connect_what_all_pairs_connect(spark, crowd):
    rng = random.Random(5)
    prints = set()
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(8):
            prints.add(at)
            for _ in range(rng.randint(1, 4)):
                at ^= 1 << rng.randrange(64)
    prints = {S._as_long(p): p for p in prints}
    edges = S.linked_fingerprints(spark.createDataFrame([(k,) for k in prints], "fp long"), crowd)
    rows = edges.collect()
    assert all((prints[r.a] ^ prints[r.b]).bit_count() <= 3 for r in rows)
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert {k: found.get(k, k) for k in prints} == brute_groups(prints)


def test_halves_that_differ_in_a_bit_are_looked_up_from_one_side(spark):
    rows = [(0, 0b1011, 1, None), (1, 0, 2, None), (1, 0b1, 3, False)]
    found = S._lookups(spark.createDataFrame(rows, "half int, value long, fp long, crowded boolean")).collect()
    values = {a: sorted(r.value for r in found if r.a == a) for a in (1, 2, 3)}
    assert values[1] == [0b0011, 0b1001, 0b1010, 0b1011] and values[2] == [0]
    assert len(values[3]) == 33  # beside a crowd


def test_halves_beside_a_crowd_are_linked_to_those_further_off(spark):
    crowd = [0b111 << 32 | 0b1111 << 3 * i for i in range(9)]
    # One and two bits from the crowd's half, with bits added and taken away;
    # each pair differs in one bit there and in two bits of the other half.
    pairs = [(0b1111 << 32 | 0xF0F00000, 0b11111 << 32 | 0xF0F00003), (0b011 << 32 | 0x0FF00000, 0b001 << 32 | 0x0FF00003)]
    prints = {p: p for p in [*crowd, *pairs[0], *pairs[1]]}
    edges = S.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fp long"), crowd=8)
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    groups = {p: found.get(p, p) for p in prints}
    assert groups == brute_groups(prints)
    assert all(groups[x] == groups[y] for x, y in pairs)


def test_looked_up_values_are_never_broadcast(spark, capsys):
    edges = S.linked_fingerprints(spark.createDataFrame([(1,), (3,), (1 << 40,)], "fp long").distinct())
    assert {tuple(r) for r in edges.collect()} == {(1, 3), (1, 1 << 40), (3, 1 << 40)}
    edges.explain()
    compared = [line for line in capsys.readouterr().out.splitlines() if "Join" in line and "bit_count" in line]
    assert compared and all("SortMergeJoin" in line for line in compared)


def test_surroundings_of_crowds_are_never_broadcast(spark, capsys):
    links = S._links_by_way_of_balls(spark.createDataFrame([(1,), (3,), (1 << 40,)], "fp long").distinct())
    assert {fp for r in links.collect() for fp in r} == {1, 3, 1 << 40}
    links.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_components_of_a_long_path_and_a_large_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(400, 499)]
    odd = [(7, 7), (None, 3), (100, 101)]
    edges = spark.createDataFrame(path + star + odd, "a long, b long")
    found = {r.node: r.component for r in connected_components(edges, "a", "b").collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 400 for i in range(401, 501) if i != 499}


def test_odd_rows_and_clashing_columns(spark):
    base = "the quick brown fox jumps over the lazy dog and runs far away from all of them today "
    rows = [(5, base, 1), (3, base.upper(), 1), (9, None, 1), (8, "", 1), (8, "", 1), (4, "something else entirely here", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int").withColumnRenamed("component_id", "fp")
    found = sorted((r.doc_id, r.component_id) for r in S.near_duplicate_groups(docs).collect())
    assert found == [(3, 3), (4, 4), (5, 3), (8, 8), (8, 8), (9, 8)]
    kept = S.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 8, 8]
    assert S.near_duplicate_groups(docs.limit(0)).count() == 0


def test_whole_table_against_all_pairs(spark, sf0001):
    rows = S.run_near_duplicate_groups(spark, sf0001).collect()
    texts = dict(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect())
    prints = {k: brute_fingerprint(t) for k, t in texts.items()}
    assert {r.doc_id: r.fingerprint for r in rows} == {k: f"{p:016x}" for k, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == brute_groups(prints)
