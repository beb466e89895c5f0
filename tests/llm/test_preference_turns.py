"""Preference formatting against a plain comparison of lists.

All conversations here are made up for the test.
"""

from collections import defaultdict

from tallyfeed.llm.preference_turns import preference_turns

U, A = "user", "assistant"
PAIRS = {
    1: ([(U, "hi"), (A, "hello"), (U, "why?"), (A, "because")], [(U, "hi"), (A, "hello"), (U, "why?"), (A, "no idea")]),
    2: ([(U, "x"), (A, "y")], [(U, "x"), (A, "y")]),
    3: ([(U, "x"), (A, "y"), (U, "more"), (A, "z")], [(U, "x"), (A, "y")]),
    4: ([(A, "a")], [(U, "a")]),
    5: ([(U, None), (A, "é" * 50_000)], [(U, None), (A, None)]),
    6: ([(U, "only chosen"), (A, "b")], []),
}


def expected(pairs):
    out = []
    for pair, sides in pairs.items():
        same = 0
        while same < min(map(len, sides)) and sides[0][same] == sides[1][same]:
            same += 1
        for part, turns in (("prompt", sides[0][:same]), ("chosen", sides[0][same:]), ("rejected", sides[1][same:])):
            first = 0 if part == "prompt" else same
            out += [
                (pair, part, i, f"<|{r}|>\n{t or ''}\n", part != "prompt" and r == A) for i, (r, t) in enumerate(turns, first)
            ]
    return sorted(out)


def test_prompts_and_completions(spark):
    rows = [
        (p, side, i, r, t, "x")
        for p, sides in PAIRS.items()
        for side, turns in zip(("chosen", "rejected"), sides)
        for i, (r, t) in enumerate(turns)
    ]
    odd = [(None, "chosen", 0, U, "t", "x"), (9, "other", 0, U, "t", "x"), rows[0]]
    turns = spark.createDataFrame(rows + odd, "pair_id long, side string, turn int, role string, text string, part string")
    assert sorted(tuple(r) for r in preference_turns(turns).collect()) == expected(PAIRS)
    assert preference_turns(turns.limit(0)).count() == 0


def test_turns_with_one_number_are_compared_together(spark):
    rows = [(1, s, 0, r, t) for s in ("chosen", "rejected") for r, t in ((U, "a"), (U, "b"))]
    rows += [(1, "chosen", None, "system", "s"), (1, "rejected", None, "system", "s"), (1, "chosen", 1, A, "c")]
    found = defaultdict(list)
    for r in preference_turns(spark.createDataFrame(rows, "pair_id int, side string, turn int, role string, text string")).collect():
        found[r.part].append(r.turn)
    assert {part: sorted(at) for part, at in found.items()} == {"prompt": [-1, 0, 0], "chosen": [1]}
