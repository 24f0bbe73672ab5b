"""Grade the quality of texts by ordinal regression.

One weighted sum of hashed text features places a text on a line, and ordered
thresholds cut the line into grades.  Their logistic tails give the probability
of at least each grade, which selects texts better than a single label would.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import labelled_texts, map_rows, texts

BITS = 16
#: Labelled texts per grade that the model is fitted on, at most, and their greatest length.
SAMPLE = 1500
SAMPLE_CHARS = 8000
#: Least probability of the wanted grade for a text to be kept.
KEEP = 0.5
_DIGIT, _UPPER = np.uint32(ord("0")), np.uint32(ord("A"))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, values): shares of hashed character trigrams, and marks of the text's shape.

    The shape is how much of the text is symbols, digits, upper case and
    repeated words, each as one of ten steps that is hashed like a trigram.
    """
    raw = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = max(len(raw), 1)
    digit, upper, lower = ((raw >= a) & (raw <= b) for a, b in ((48, 57), (65, 90), (97, 122)))
    letters = lower | upper | (raw >= 192)
    chars = np.where(digit, _DIGIT, np.where(upper, _UPPER, raw))
    buckets, counts = np.empty(0, np.int64), np.empty(0)
    if len(raw) > 2:
        mixed = (chars[:-2] * np.uint32(0x9E3779B1)) ^ (chars[1:-1] * np.uint32(0x85EBCA77)) ^ (chars[2:] * np.uint32(0xC2B2AE3D))
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x2C1B3C6D)
        all_counts = np.bincount(mixed >> np.uint32(32 - BITS), minlength=1 << BITS)
        buckets = np.flatnonzero(all_counts)
        counts = np.sqrt(all_counts[buckets] / (n - 2))
    words = text.split()
    known = len(words) or 1
    shape = (
        1 - (letters.sum() + digit.sum() + (raw <= 32).sum()) / n,
        digit.sum() / n,
        upper.sum() / n,
        sum(a == b for a, b in zip(words, words[1:])) / known,
        1 - len(set(words)) / known,
        min(1.0, np.log10(known + 1) / 4),
    )
    marks = [k * 10 + min(9, int(10 * share**0.5)) for k, share in enumerate(shape)]
    return np.append(buckets, [(1 << BITS) + m for m in marks]), np.append(counts, np.full(len(marks), 0.5))


@dataclass(frozen=True)
class Grader:
    """Shared feature weights and ascending thresholds between the ``grades``."""

    grades: tuple[float, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: str) -> np.ndarray:
        """Probability of at least the second, third ... grade."""
        buckets, values = features(text)
        return 1 / (1 + np.exp(np.clip(self.thresholds - values @ self.weights[buckets], -30, 30)))

    def expected(self, tails: np.ndarray) -> float:
        return float(self.grades[0] + np.diff(self.grades) @ tails)


def train(examples: list[tuple[str, float]], shares: dict[float, float] | None = None, passes: int = 12, seed: int = 3) -> Grader:
    """Fit cumulative-link weights and thresholds to graded texts.

    ``shares`` are the grades' shares among all texts, by which the examples
    weigh.  With fewer than two grades, every text gets the one there is.
    """
    grades = tuple(sorted({g for _, g in examples}))
    weights = np.zeros((1 << BITS) + 60)
    if len(grades) < 2:
        return Grader(grades or (0.0,), weights, np.empty(0))
    rows = [features(text) for text, _ in examples]
    level = np.array([grades.index(g) for _, g in examples])
    counts = np.bincount(level) / len(level)
    weigh = np.array([(shares or {}).get(g, counts[k]) / counts[k] for k, g in enumerate(grades)])
    # steps between thresholds stay positive, so the thresholds stay in order
    first, steps = 0.0, np.zeros(len(grades) - 2)
    seen, seen_cut = np.full(len(weights), 1e-3), np.full(len(grades) - 1, 1e-3)
    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            buckets, values = rows[i]
            cuts = first + np.concatenate(([0.0], np.cumsum(np.exp(steps))))
            at = values @ weights[buckets]
            below = np.concatenate(([0.0], 1 / (1 + np.exp(np.clip(at - cuts, -30, 30))), [1.0]))
            k = level[i]
            # d log P(level) / d at = P(<= k) + P(<= k - 1) - 1 for the logistic link
            slope = weigh[k] * (below[k + 1] + below[k] - 1)
            change = slope * values
            seen[buckets] += change**2
            weights[buckets] += 0.3 * change / np.sqrt(seen[buckets])
            density = below * (1 - below)
            chance = max(below[k + 1] - below[k], 1e-9)
            by_cut = np.zeros(len(cuts) + 2)
            by_cut[k + 1] += density[k + 1] / chance
            by_cut[k] -= density[k] / chance
            by_cut = weigh[k] * by_cut[1:-1]
            moves = np.array([by_cut.sum(), *(by_cut[j + 1 :].sum() * np.exp(steps[j]) for j in range(len(steps)))])
            seen_cut += moves**2
            moves = 0.1 * moves / np.sqrt(seen_cut)
            first, steps = first + moves[0], steps + moves[1:]
    return Grader(grades, weights, first + np.concatenate(([0.0], np.cumsum(np.exp(steps)))))


def fit(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> Grader:
    """Learn from a bounded sample of rated documents.

    ``ratings`` has (doc_id, grade).  Up to ``sample`` texts of each grade are
    taken, of at most ``SAMPLE_CHARS`` characters, in the order of a hash of
    their doc_id.
    """
    known = ratings.select("doc_id", F.col("grade").cast("double").alias("label")).where("label is not null")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    examples = labelled_texts(docs, known, sample, SAMPLE_CHARS)
    return train(examples, {g: n / sum(counts.values()) for g, n in counts.items()})


def grade_documents(docs: DataFrame, grader: Grader, wanted: float | None = None) -> DataFrame:
    """(doc_id, expected_grade, tail_probability, keep) for every row of ``docs``.

    The tail is the probability of grade ``wanted`` or more, the second grade
    if none is named.  A missing text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grader)
    at = 1 if wanted is None else sum(g < wanted for g in grader.grades)

    def make() -> Callable:
        grader = shared.value

        def grade(text: str) -> tuple[float, float, bool]:
            tails = grader.tails(text)
            tail = 1.0 if at < 1 else float(tails[at - 1]) if at <= len(tails) else float(wanted is None)
            return grader.expected(tails), tail, tail >= KEEP

        return lambda columns: ((key, *grade(text)) for key, text in zip(*columns))

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, expected_grade double, tail_probability double, keep boolean"
    return map_rows(texts(docs), schema, make)


def quality_grades(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Grade every document by its labels: 0 for poor, 1 for good but toxic, 2 for good texts.

    ``keep`` selects by the probability of a text that is not poor.
    """
    toxic = F.coalesce(F.col("toxic"), F.lit(0)) == 1
    grade = F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, F.when(toxic, 1).otherwise(2))
    return grade_documents(docs, fit(docs, labels.select("doc_id", grade.alias("grade"))), wanted=1)
