"""Language profiles: held-out accuracy, and vectors against their plain definition."""

import os
import random

import numpy as np
import pytest

from stillwater.llm import language_id

SYLLABLES = {  # made-up languages
    "aa": "ka ti ro mu ne sa lo ki".split(),
    "bb": "sch ein ung der ver ich auf ost".split(),
    "cc": "ña ció que los ar en es ido".split(),
}


def speech(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def plain_vector(text):
    letters = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + " "
    total = np.zeros(language_id.SIZE)
    for i in range(len(letters) - 2):
        bound = 1
        for k, c in enumerate(letters[i : i + 3]):
            vector = language_id._letter(ord(c))[: language_id.SIZE]
            bound = bound * np.roll(vector, -(2 - k)).astype(int)
        total += bound
    return total / np.linalg.norm(total)


def test_vectors_equal_their_definition():
    texts = ["a", "Ab, cd! ", " x", "9 é-É 9", "ΑΒΓ абв 漢字かな", "word " * 50]
    together = language_id.text_vectors(["", "...", *texts, "12"])
    assert not together[[0, 1, -1]].any()
    for text, vector in zip(texts, together[2:]):
        assert np.allclose(vector, plain_vector(text), atol=1e-5)


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, speech(rng, lang, rng.randrange(5, 60)), lang, 7.0) for i, lang in enumerate(["aa", "bb", "cc"] * 100)]
    rows += [(300, None, "aa", 1.0), (301, "", None, 1.0), (302, "12 - 34 ...", "bb", 1.0)]
    rows += [(303, speech(rng, "cc", 40_000), None, 1.0), (None, speech(rng, "bb", 30), "aa", 1.0)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, score double")
    got = language_id.languages(docs).collect()
    assert len(got) == len(rows) + 3 and all(0 <= r.score <= 1 for r in got)
    known = {r[0]: r[2] for r in rows[:300]}
    tested = [r for r in got if r.doc_id in known and r.held_out]
    assert len(tested) > 40 and all(r.lang_pred == known[r.doc_id] for r in tested)
    found = {r.doc_id: r for r in got}
    assert [found[i].lang_pred for i in (300, 301, 302, 303, None)] == ["und", "und", "und", "cc", "bb"]
    assert found[300].score == 0
    nothing = language_id.fit(docs.limit(0))
    assert {r.lang_pred for r in language_id.predict(docs, nothing).collect()} == {"und"}
    assert language_id.languages(docs.limit(0)).collect() == []


def test_accuracy_on_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    tested = language_id.languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    right, n = tested.selectExpr("avg(int(lang_pred = lang))", "count(*)").first()
    assert n > 200 and right >= 0.99


@pytest.fixture(scope="module")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
