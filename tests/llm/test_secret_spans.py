"""Secret spans: the fixed patterns against their plain reading, and new
strings against made-up secrets and made-up identifiers. No credential in this
file is real."""

import hashlib
import random
import re
import string

import pyarrow as pa

from tallyfeed.llm import secret_spans as S

WORDS = "documentation example config version release getUser library request handler table index filter window merchant".split()
PLAIN = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def plain_spans(text):
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PLAIN.items()):
        found += [(m.start(), order, kind, m.end()) for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_fixed_patterns_equal_their_plain_reading():
    rng = random.Random(4)
    pieces = ["token", "PassWord", "api_key", "apikey", "secret", "AKIA", "a1b2c3d4", "0f", "DEADBEEF00", "x.y-z/", " ", "  ", "=", ":", '"', "'", "é", "\n", "ſecret", "toKen"]
    scanner = S.Scanner(WORDS)
    hits = 0
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 30)))
        expected = plain_spans(text)
        hits += len(expected)
        assert [s for s in scanner.spans(text) if s[0] != "novel"] == expected
    assert hits > 500


def test_only_texts_without_secrets_are_passed_over():
    rng = random.Random(6)
    pieces = ["token", "PassWord", "api_KEY", "Bearer", "AKIA", "a1b2c3d4", "0f", "Q7XQ7XQ7", "x.y-z/", " ", ": ", "=", '"', "\n", "\0", "é", "ſecret"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(6000)]
    scanner = S.Scanner(WORDS)
    found = [bool(scanner.spans(t)) for t in texts]
    hold = S.may_hold_secrets(pa.array(texts)).to_pylist()
    assert sum(found) > 500 and all(h for f, h in zip(found, hold) if f)
    plain = [None, "", "The secret is out: no token of thanks.", "a_long_name_without_any_secret" * 3, "ABCDEF0123456789ABCDEF", "token=short"]
    assert S.may_hold_secrets(pa.array(plain, pa.string())).to_pylist() == [False, False, False, True, False, False]


def test_new_strings_are_told_from_known_ones():
    """Made-up secrets of no fixed form are found; names put together from
    common words, and strings far from any sensitive word, are not."""
    rng = random.Random(8)
    scanner, prose = S.Scanner(WORDS), "the handler reads a table and writes the index. " * 30
    secrets = ["".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 90))) for _ in range(200)]
    names = ["_".join(rng.sample([w for w in WORDS if len(w) > 6], 3)) + str(rng.randint(1, 9)) for _ in range(200)]

    def novel(text):
        return [text[s:e] for kind, s, e in scanner.spans(text) if kind == "novel"]

    found = sum(novel(f"{prose} the bearer sends {s} first. {prose}") == [s] for s in secrets)
    wrong = sum(bool(novel(f"{prose} the bearer sends {s} first. {prose}")) for s in names)
    assert found >= 190 and wrong <= 10
    assert not any(novel(f"{prose} the machine sends {s} first. {prose}") for s in secrets)
    assert novel(f"{prose} credential {secrets[0]}\n" * 3) == secrets[:1] * 3


def test_rows_and_digests(spark, monkeypatch):
    monkeypatch.setattr(S, "_WORDS_HELD", 3)
    key = "AKIA" + "Q7X" * 6  # made up
    rows = [(1, None, "s"), (2, "", "s"), (3, f"é {key} token='abcdefgh1234'", "s"), (3, f"é {key} token='abcdefgh1234'", "s"), (None, "plain words", None), (5, "word " * 200_000 + "0123456789abcdef", "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    assert S.common_words(table, most=2) == ["word", "token"]
    found = {r.doc_id: r.spans for r in S.secret_spans(table.repartition(3)).collect()}
    assert len(found) == 5 and S.secret_spans(table).count() == 6 and S.secret_spans(table.limit(0)).count() == 0
    assert found[1] == found[2] == found[None] == []
    assert [tuple(s) for s in found[3] if s.kind != "novel"] == [("access", 2, 24), ("assign", 25, 44)]
    assert [tuple(s) for s in found[5]] == [("hex", 1_000_000, 1_000_016)]


def test_whole_table(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        found = S.run_secret_spans(spark, folder).collect()
        assert len(found) >= len(texts) and sum("novel" in r.spans for r in found) > 0
        for r in found:
            expected = plain_spans(texts[r.doc_id])
            listed = ",".join(f"{k}:{s}:{e}" for k, s, e in expected)
            assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
            assert [r.n_assign, r.n_access, r.n_hex] == [sum(k == kind for k, _, _ in expected) for kind in PLAIN]
            assert ",".join(s for s in r.spans.split(",") if not s.startswith("novel")) == listed
