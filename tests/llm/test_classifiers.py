"""Toxicity and quality models on made-up texts with held-out accuracy."""

import random

import pytest

from stillwater.llm import quality_grades, toxicity

INSULTS = ["gromblet", "fuzzwit", "snarkle"]  # invented insults


def texts(rng, n):
    syllables = ["ta", "re", "mi", "so", "lun", "der", "kal", "ve", "on", "pi"]
    return [" ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 200))) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    docs, labels = [], []
    for i, text in enumerate(texts(rng, 1500)):
        toxic, poor = i % 5 == 0, i % 7 == 3
        words = text.split()
        if toxic:
            for _ in range(3):  # each time another ending
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS) + "".join(rng.choices("abcdefgh", k=2)))
        docs.append((i, " ".join(f"{w}#%" if poor and k % 2 else w for k, w in enumerate(words))))
        labels.append((i, int(not poor), int(toxic)))
    docs += [(5000, None), (5001, ""), (5001, ""), (None, "x"), (5002, "lun der " * 60000)]
    labels += [(5000, 1, 0), (5001, None, None), (9999, 1, 1)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as toxic", "2 as score", "3 as label"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").selectExpr("*", "'x' as text"),
    )


def test_toxicity_of_unseen_spellings(tables):
    rows = toxicity.toxicity_scores(*tables).collect()
    assert len(rows) == tables[0].count() and all(0 <= r.score <= 1 for r in rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)
    held = [r for r in rows if r.held_out and (r.doc_id or 9999) < 1500]
    assert 350 < len(held) < 650
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in held) > 0.95 * len(held)
    odd = [(r.doc_id, r.score) for r in rows if r.doc_id is None or r.doc_id >= 5000]
    assert len(odd) == 5 and all(score < 0.7 for _, score in odd), odd


def test_dropping_toxic_rows(tables):
    docs, labels = tables
    kept = toxicity.drop_toxic(docs, toxicity.fit(docs, labels))
    assert kept.columns == docs.columns and 1150 < kept.count() < 1260


def test_quality_grades(tables):
    rows = quality_grades.quality_grades(*tables).collect()
    assert len(rows) == tables[0].count()
    known = [r for r in rows if r.doc_id is not None and r.doc_id < 1500]
    assert sum(r.keep == (r.doc_id % 7 != 3) for r in known) > 0.97 * len(known)
    assert all(0 <= r.expected_grade <= 2 and 0 <= r.tail_probability <= 1 for r in rows)


def test_grades_stay_in_order():
    rng = random.Random(1)
    examples = [(t + " zz" * (g * 12), float(g)) for g in range(4) for t in texts(rng, 80)]
    grader = quality_grades.train(examples)
    assert (grader.thresholds[1:] > grader.thresholds[:-1]).all()
    means = [sum(grader.expected(grader.tails(t)) for t, g in examples if g == k) / 80 for k in range(4)]
    assert means == sorted(means) and means[3] - means[0] > 1.5


def test_without_labels_or_rows(tables):
    docs, labels = tables
    assert all(r.score < 0.01 for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect())
    assert quality_grades.quality_grades(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
