"""Piece counts against greedy cutting."""

import os
import random

import pytest

from stillwater.llm import token_counts as t


def greedy(word, pieces):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if tuple(word[:n]) in pieces), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


@pytest.mark.parametrize("seed", range(30))
def test_equals_greedy_cutting(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abc", k=rng.randrange(1, 6))) for _ in range(rng.randrange(1, 14))]
    vocabulary = [w + rng.choice(["", t.END]) for w in words] + ["a", t.END][: rng.randrange(3)]
    pieces, automaton = {tuple(t.Counter.symbols(p)) for p in vocabulary}, t.Counter(vocabulary)
    for _ in range(200):
        word = [*rng.choices("abcd" if rng.random() < 0.1 else "abc", k=rng.randrange(1, 12)), t.END]
        assert automaton.count(word) == greedy(word, pieces), (word, vocabulary)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")
def test_whole_texts(spark):
    rows = [(1, "The quick brown fox's jumps, 42 É!"), (2, None), (2, ""), (3, "thequick " * 40000), (None, "x" * 50000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n_words")
    found = {(r.doc_id, r.n_words): r.n_tokens for r in t.token_counts(docs).collect()}
    vocabulary = t.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, letters = {tuple(t.Counter.symbols(p)) for p in vocabulary}, t.byte_letters()
    one = lambda w: greedy([*(letters[b] for b in w.encode()), t.END], pieces)
    first = ["the", "quick", "brown", "fox", "'s", "jumps", ",", "4", "2", "é", "!"]
    assert found[1, len(first)] == sum(map(one, first))
    assert found[2, 0] == 0 and found[3, 40000] == 40000 * one("thequick") and found[None, 1] > 1000
