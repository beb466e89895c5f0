"""Readings against all ways to cut a word, and exact round trips."""

import math

from tallyfeed.llm import piece_lattice as P

VOCABULARY = P.load_vocabulary()


def all_readings(word):
    """Every way to cut ``word`` into pieces, as (score, ids), the best first."""
    if not word:
        return [(0.0, ())]
    out = []
    for end in range(1, min(len(word), VOCABULARY.longest) + 1):
        found = VOCABULARY.pieces.get(word[:end])
        if found is None and end == 1:
            found = (None, VOCABULARY.byte_score * len(word[0].encode()))
        if found:
            ids = tuple(VOCABULARY.byte_ids[b] for b in word[0].encode()) if found[0] is None else (found[0],)
            out += [(found[1] + s, ids + rest) for s, rest in all_readings(word[end:])]
    return sorted(out, reverse=True)


def full(ids, changes):
    out, upto = [], 0
    for first, replaced, new in changes:
        out += [*ids[upto:first], *new]
        upto = first + replaced
    return tuple(out + ids[upto:])


def test_best_readings_of_whole_texts():
    texts = ["banana", "it is a", "  of  it ", "漢ab", "▁ \t", "aaaa aaaa", "x"]
    for text, (ids, score, others) in zip(texts, P.Encoder(VOCABULARY, 5).encode(texts)):
        want = all_readings(" " + text)
        got = [(score, tuple(ids)), *((s, full(ids, c)) for s, c in others)]
        assert all(math.isclose(a[0], b[0], abs_tol=1e-6) for a, b in zip(got, want)), text
        assert len(got) == min(5, len(want)) == len({g[1] for g in got})
        assert {g[1] for g in got} <= {w[1] for w in want}


def test_round_trip_of_odd_rows(spark):
    texts = [None, "", " ", "a", "  a  b  ", "Ünïcödé 漢字 😀 ▁", "tab\tand\r\nlines\n", "word " * 30_000, "x" * 5_000, "<s> </s> <0x41>"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    rows = sorted(P.encode_and_restore(docs, VOCABULARY).collect())
    assert [r.text_back for r in rows] == texts
    assert rows[0].piece_ids is None and rows[1].piece_ids == []
    encoded = P.encode(docs.where("doc_id = 5"), VOCABULARY)
    other = encoded.select(
        P.decoded(P.other_reading(encoded.piece_ids, encoded.others[0]["changes"]), VOCABULARY).alias("t"), "piece_ids"
    ).first()
    assert other.t == texts[5]
    assert P.encode(docs.limit(0), VOCABULARY).count() == 0


def test_whole_table_round_trip(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    back = P.run_piece_encoding(spark, odd_dir).select("doc_id", "text_back")
    assert back.exceptAll(docs.select("doc_id", "text")).count() == 0 and back.count() == docs.count()


def test_a_long_text_without_spaces():
    text = "漢字かなthequickfox" * 25_000
    encoder = P.Encoder(VOCABULARY, 3)
    found = encoder.encode_together([text, None, text[-15:]])
    assert encoder.decode_together(found).to_pylist() == [text, "", text[-15:]]
    assert [len(o) for o in found.others] == [2, 0, 2]
