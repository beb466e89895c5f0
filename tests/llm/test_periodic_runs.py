"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random
import time

import numpy as np
import pytest

from tallyfeed.llm import periodic_runs as P


def plain_runs(words):
    """Every period in turn; a stretch keeps the smallest of its periods."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def plain_text(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    """Texts over few words, with repetitions planted in most."""
    rng = random.Random(11)
    for _ in range(400):
        words = [rng.choice("abcdefgh"[:rng.randint(1, 8)]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            part = words[:rng.randint(1, 6)] if words else ["x"]
            at = rng.randint(0, len(words))
            words[at:at] = part * rng.randint(2, 9) + part[:rng.randint(0, len(part))]
        yield words


@pytest.mark.parametrize("together", [1, 50, 10**6])
def test_runs_equal_the_plain_search(monkeypatch, together):
    monkeypatch.setattr(P, "WORDS_TOGETHER", together)
    monkeypatch.setattr(P, "_PIECE_BYTES", 16)
    texts = list(made_up_texts())
    found = list(P.search([" \n".join(words).encode() for words in texts]))
    assert len(found) == len(texts)
    for words, (runs, collapsed) in zip(texts, found):
        expected = plain_runs(words)
        assert [tuple(r) for r in runs.tolist()] == expected
        assert collapsed.decode() == plain_text(words, expected)


def test_agreement_equals_plain_comparison():
    rng = np.random.default_rng(5)
    for size in (3, 40, 700):
        words = np.concatenate([[90], rng.integers(0, 2, size), np.zeros(size, int), rng.integers(0, 2, size), [91]])
        levels = P.grammar(words)
        a, b = (np.sort(rng.integers(1, len(words) - 1, (2, 500)), axis=0))
        a, b = a[a < b], b[a < b]
        for step in (1, -1):
            expected = []
            for i, j in zip(a, b):
                k = 0
                while words[i + k * step] == words[j + k * step]:
                    k += 1
                expected.append(k)
            assert P.agreement(levels, a, b, step).tolist() == expected


def test_work_grows_with_the_text():
    """One word over and over, and one word before many others."""
    for make in (lambda n: b"la " * n, lambda n: b" ".join(b"the %d" % i for i in range(n // 2))):
        seconds = []
        for size in (100_000, 400_000):
            begin = time.perf_counter()
            [(runs, _)] = P.search([make(size)])
            seconds.append(time.perf_counter() - begin)
            assert runs.tolist() in ([], [[0, size, 1]])
        assert seconds[1] < 10 * seconds[0] + 1


def test_odd_rows_and_digests(spark):
    again = "x y z " * 4
    rows = [(1, None, 0), (2, "", 0), (3, " \n\t", 0), (4, again, 1), (4, again, 1), (None, "a a a a a a b b b b b b b", 2), (6, "é\u00a0é " * 6, 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {(r.doc_id, r.n_runs): r for r in P.run_digests(table.repartition(3)).collect()}
    assert P.run_digests(table).count() == len(rows) and P.run_digests(table.limit(0)).count() == 0

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for i in (1, 2, 3):
        assert tuple(found[i, 0])[2:] == (None, None, None, None, sha(""), sha(""))
    assert tuple(found[4, 1])[2:] == (0, 12, 3, 4000, sha("0,12,3\n"), sha("x y z"))
    assert tuple(found[None, 2])[2:] == (6, 7, 1, 7000, sha("0,6,1\n6,7,1\n"), sha("a b"))
    assert tuple(found[6, 1])[2:] == (0, 6, 1, 6000, sha("0,6,1\n"), sha("é\u00a0é"))
