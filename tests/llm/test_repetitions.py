"""Repetitions against a comparison of every word with every later one."""

import hashlib
import random

import pytest

from stillwater.llm import repetitions


def plain_runs(words, least, times):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, times * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def plain_collapse(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up(rng):
    words, wanted = [], rng.randrange(300)
    while len(words) < wanted:
        unit = rng.choices("abc"[: rng.choice((1, 2, 3))], k=rng.choice((1, 2, 3, 5, 11, 30)))
        words += unit * rng.choice((1, 1, 2, 3, 4, 9, 20, 30))
    return words


@pytest.mark.parametrize("least, times", [(24, 3), (6, 3), (3, 3), (10, 4)])
def test_equals_brute_force(least, times):
    rng = random.Random(least)
    for _ in range(40):  # made-up texts, alone and with others whose words they share
        sequences = [made_up(rng) for _ in range(rng.choice((1, 2, 12)))]
        got = list(repetitions.collapse([" ".join(s) for s in sequences], least, times))
        for words, (runs, collapsed) in zip(sequences, got):
            assert runs == plain_runs(words, least, times)
            assert collapsed == plain_collapse(words, runs)


def test_every_place_of_a_rule_spells_the_same_words():
    import numpy as np

    rng = random.Random(3)
    words = np.array([rng.randrange(4) for _ in range(2000)] * 2)
    g = repetitions.compress(words, np.repeat([0, 1, 2], [1500, 1500, 1000]), least=2)
    assert ((g.start < g.seam) & (g.seam < g.end)).all()
    for rule, at in zip(g.used, g.at):
        size = g.end[rule] - g.start[rule]
        assert (words[at : at + size] == words[g.start[rule] : g.end[rule]]).all()


def test_long_texts_are_whole_and_linear():
    [(runs, collapsed)] = repetitions.collapse(["x " * 300_000 + "y"])
    assert runs == [(0, 300_000, 1)] and collapsed == "x y"


def test_digests_and_odd_rows(spark):
    line = " ".join(f"w{i}" for i in range(10))
    rows = [
        (1, f"start {line} {line}\n{line} w0 end", "a"),
        (1, f"start {line} {line}\n{line} w0 end", "a"),
        (2, None, "a"),
        (3, "", None),
        (4, "one word\x1cstill one", "b"),
        (None, "z " * 24, "b"),
        (5, "p q " * 12 + "| " + "r s " * 12, "b"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = repetitions.repetition_digests(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert by_id[1][1:] == (1, 1, 31, 10, 3100, sha("1,31,10\n"), sha(f"start {line} end"))
    assert by_id[2][1:] == by_id[3][1:] == (0, None, None, None, None, sha(""), sha(""))
    assert by_id[4].collapsed_sha256 == sha("one word\x1cstill one")
    assert by_id[None][1:6] == (1, 0, 24, 1, 24000)
    assert by_id[5][1:6] == (2, 0, 24, 2, 12000)  # the first of equal ones
    assert repetitions.repetition_digests(docs.limit(0)).collect() == []
