"""Benchmark search against a full comparison. All texts are made up."""

import random

import pytest

from stillwater.llm import decontamination as d


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, f"{say(rng.randrange(8, 40))}. {say(rng.randrange(1, 12)).title()}.") for i in range(150)]
    docs = []
    for i in range(400):
        text = say(rng.randrange(0, 400))
        if i % 4 == 0:
            text = f"{text} {items[i % 150][1].upper()} {say(90)}"
        elif i % 4 == 1:  # the question alone
            text = f"{text} {items[i % 150][1].split('.')[0]} {say(40)}"
        docs.append((i, text))
    return items, docs


def test_search_equals_full_scores(corpus):
    items, docs = corpus
    index = d.Index(items)
    for _, text in docs[:150]:
        terms = {index.terms[w] for w in d.words_of(text) if w in index.terms}
        for least in (0.2, 0.6):
            scores = {}
            for t in terms:
                for n, s in zip(*index.postings[t][:2]):
                    scores[n] = scores.get(n, 0) + s
            want = {n: pytest.approx(s) for n, s in scores.items() if s >= least}
            found = [hit for block in range(index.tops.shape[1]) for hit in index.search(terms, block, least)]
            assert dict(found) == want


def test_finds_whole_items_only(spark, corpus, monkeypatch):
    items, docs = corpus
    rows = [*docs, (900, None), (901, ""), (902, "long " * 90000 + items[3][1]), (None, items[3][1])]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 as item_id", "1 as score")
    bench = spark.createDataFrame([*items, (900, None), (901, " ")], "item_id long, text string")
    plain = lambda text: " ".join(d.words_of(text or ""))
    want = {(i, item) for i, text in rows for item, full in items if f" {plain(full)} " in f" {plain(text)} "}
    for chars in (d.INDEX_CHARS, 4000):
        monkeypatch.setattr(d, "INDEX_CHARS", chars)
        found = {(r.doc_id, r.item_id) for r in d.contaminated(frame, bench).collect()}
        assert want <= found and len(want) > 90
        for i, item in found - want:  # only copies with a changed word or two
            there = d.shingles(plain(dict(rows)[i]).split())
            whole = d.shingles(plain(dict(items)[item]).split())
            assert len(whole & there) >= 0.7 * len(whole)
        kept = d.drop_contaminated(frame, bench)
        assert kept.columns == frame.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted({i for i, _ in rows if i is not None} - {i for i, _ in found})
    assert d.contaminated(frame, bench.limit(0)).count() == 0


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(8, 30))) + ". " + " ".join(rng.choices(words, k=6))) for i in range(40)]
    texts = [(i, " ".join([*rng.choices(words, k=50), text, *rng.choices(words, k=50)])) for i, text in items]
    texts += [(100 + i, text.replace("w1 ", "other ")) for i, text in items]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    one = {tuple(r) for r in d.contaminated(docs, bench).collect()}
    monkeypatch.setattr(d, "INDEX_CHARS", 600)
    assert len(list(d.indexes(bench))) > 5
    many = {tuple(r) for r in d.contaminated(docs, bench).collect()}
    close = lambda rows: {(doc, item): pytest.approx(rest) for doc, item, *rest in rows}
    assert {(r[0], r[1]): list(r[2:]) for r in many} == close(one) and len(one) >= 40
