"""Toxicity of texts from embeddings of character n-grams.

A passage is the average of the vectors of its n-grams, and a linear softmax
tells toxic from other passages; vectors and softmax are trained together.
Misspelt and inflected words share most n-grams with words that were seen.  A
text is scored by its most toxic passage, so insults are not diluted in long
texts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import labelled_texts, map_rows, texts
from stillwater.llm.ngrams import BITS, by_word, characters, window_means, word_grams
from stillwater.session import ship_package

SIZES = (3, 4, 5)
#: Words in a passage.
WORDS = 16
#: Passages that a later round of training sees if four passes give as many.
LEAST_SEEN = 20_000
#: Labelled texts per class that the model is fitted on, at most, and their greatest length.
SAMPLE = 1500
SAMPLE_CHARS = 8000
DIMENSIONS = 8
THRESHOLD = 0.7


@dataclass(frozen=True)
class Model:
    """What scoring needs: each n-gram's share in the passage's logit, and the scale of text scores."""

    weights: np.ndarray
    slope: float
    offset: float

    def passages(self, text: str) -> np.ndarray:
        """Mean weight of the n-grams of every passage."""
        grams, word = _grams(text)
        return window_means(self.weights[grams], word, WORDS)

    def score(self, text: str) -> float:
        """Probability that the text is toxic, from its most toxic passage."""
        return float(_sigmoid(self.slope * self.passages(text).max() + self.offset))


def _sigmoid(x: np.ndarray | float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    chars = characters(text)
    return by_word(*word_grams(chars, SIZES), chars)


def _passages(text: str) -> list[np.ndarray]:
    """The n-grams of each passage; passages do not overlap here."""
    grams, word = _grams(text)
    order = np.argsort(word, kind="stable")
    cuts = np.flatnonzero(np.diff(word[order] // WORDS)) + 1
    return [part for part in np.split(grams[order], cuts) if len(part)]


class _Network:
    """n-gram vectors averaged into a softmax of two classes, fitted by Adagrad."""

    def __init__(self, seed: int = 7) -> None:
        self.rng = np.random.default_rng(seed)
        self.vectors = self.rng.normal(0, 0.1, (1 << BITS, DIMENSIONS)).astype(np.float32)
        self.output = self.rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        self.seen = np.full(1 << BITS, 1e-4, np.float32)
        self.seen_output = 1e-4

    def weights(self) -> np.ndarray:
        """Each n-gram's share in the logit of the second class against the first."""
        return self.vectors @ (self.output[:, 1] - self.output[:, 0]) + (self.bias[1] - self.bias[0])

    def fit(self, passages: list[np.ndarray], labels: np.ndarray, rate: float = 0.3, batch: int = 128) -> None:
        """One pass over the passages in random order."""
        order = self.rng.permutation(len(passages))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            parts = [passages[i] for i in rows]
            lengths = np.array([len(p) for p in parts])
            grams = np.concatenate(parts)
            begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            mean = np.add.reduceat(self.vectors[grams], begins, axis=0) / lengths[:, None]
            logits = mean @ self.output + self.bias
            wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(rows)), labels[rows]] -= 1
            back = wrong @ self.output.T / lengths[:, None] * 32
            self.seen_output += float(((mean.T @ wrong) ** 2).mean())
            step = rate / np.sqrt(self.seen_output)
            self.output -= step * (mean.T @ wrong)
            self.bias -= step * 0.1 * wrong.sum(axis=0)
            each = np.repeat(back, lengths, axis=0)
            unique, inverse = np.unique(grams, return_inverse=True)
            change = np.stack([np.bincount(inverse, each[:, d], len(unique)) for d in range(DIMENSIONS)], axis=1)
            self.seen[unique] += (change**2).mean(axis=1)
            self.vectors[unique] -= (rate * change / np.sqrt(self.seen[unique])[:, None]).astype(np.float32)


def _fit_weights(texts: list[list[np.ndarray]], toxic: np.ndarray, rounds: int = 4) -> np.ndarray:
    """n-gram weights from labelled texts, of which only some passages are toxic.

    At first every passage has the label of its text.  Later rounds keep, of
    toxic texts, the most toxic passage and those already taken for toxic.
    The weights are shifted so that half of the clean passages are below zero.
    """
    network = _Network()
    flat = [p for text in texts for p in text]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    keep, labels = np.ones(len(flat), bool), toxic[owner].astype(int)
    lengths = np.array([len(p) for p in flat])
    begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    grams = np.concatenate(flat)
    for turn in range(rounds):
        chosen = np.flatnonzero(keep)
        for _ in range(min(4, -(-LEAST_SEEN // len(chosen))) if turn else 1):
            network.fit([flat[i] for i in chosen], labels[chosen])
        logit = np.add.reduceat(network.weights()[grams], begins) / lengths
        most = np.full(len(texts), -np.inf)
        np.maximum.at(most, owner, logit)
        keep = np.where(labels == 1, (logit == most[owner]) | (logit > 0), True)
    return network.weights() - np.median(logit[labels == 0])


def _calibrate(logits: np.ndarray, toxic: np.ndarray, share: float) -> tuple[float, float]:
    """Slope and offset of the logistic curve over the texts' highest logits.

    The slope is that of the best fit.  The offset puts ``THRESHOLD`` where
    decisions are best by F1, with toxic texts weighed as the ``share`` of all
    texts that they are.
    """
    weight = np.where(toxic, share / toxic.sum(), (1 - share) / (~toxic).sum())
    middle, spread = logits.mean(), logits.std() + 1e-9
    x = np.stack(((logits - middle) / spread, np.ones(len(logits))), axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ w)
        slope = x.T @ (weight * (p - toxic)) + 1e-4 * w * (1, 0)
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2), slope)
    order = np.argsort(-logits, kind="stable")
    hits, taken = np.cumsum((weight * toxic)[order]), np.cumsum(weight[order])
    best = int(np.argmax(2 * hits / (taken + share)))
    ordered = logits[order]
    # averaged weights say less about clean texts than either half does, so the lower end of the gap is safe
    cut = 0.2 * ordered[best] + 0.8 * ordered[min(best + 1, len(ordered) - 1)]
    slope = max(float(w[0] / spread), 1e-6)
    return slope, float(np.log(THRESHOLD / (1 - THRESHOLD)) - slope * cut)


def train(examples: list[tuple[str, int]], share: float = 0.1) -> Model:
    """A model from (text, toxic) pairs; ``share`` of all texts are toxic.

    Two sets of weights are learnt from half of the texts each and averaged.
    Scores are calibrated on what each set says about the other half, which it
    has not seen.  With one class only, every score is that class.
    """
    examples = [(text, toxic) for text, toxic in examples if len(_grams(text)[0])]
    toxic = np.array([t for _, t in examples], bool)
    if min(toxic.sum(), (~toxic).sum()) < 2:
        return Model(np.zeros(1 << BITS, np.float32), 0.0, 6.0 if len(toxic) and toxic.mean() > 0.5 else -6.0)
    half = np.zeros(len(toxic), int)
    for label in (False, True):
        half[toxic == label] = np.arange((toxic == label).sum()) % 2
    top, both = np.empty(len(toxic)), []
    for side in (0, 1):
        rows = np.flatnonzero(half == side)
        both.append(_fit_weights([_passages(examples[i][0]) for i in rows], toxic[rows]).astype(np.float32))
        judge = Model(both[-1], 1.0, 0.0)
        for i in np.flatnonzero(half != side):
            top[i] = judge.passages(examples[i][0]).max()
    return Model((both[0] + both[1]) / 2, *_calibrate(top, toxic, share))


def in_fold(key: Column, fold: int, folds: int = 3) -> Column:
    """Whether the checksum of the key, written as text, leaves this remainder."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, held_out: int = 1, sample: int = SAMPLE) -> Model:
    """Learn from a bounded sample of labelled documents outside the held-out fold.

    Up to ``sample`` texts of each class are taken, of at most
    ``SAMPLE_CHARS`` characters, in the order of a hash of their doc_id.  Rows
    with no text or no label teach nothing.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & ~in_fold(F.col("doc_id"), held_out)
    )
    share = known.agg(F.avg("label")).first()[0] or 0.0
    return train(labelled_texts(docs, known, sample, SAMPLE_CHARS), share)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``docs``; a missing text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make() -> Callable:
        model = shared.value
        return lambda columns: ((key, model.score(text)) for key, text in zip(*columns))

    return map_rows(texts(docs), f"doc_id {dict(docs.dtypes)['doc_id']}, score double", make)


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more; every other row stays as it is."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def clean(column: pd.Series) -> pd.Series:
        return column.map(lambda text: shared.value.score(text or "") < threshold).astype(bool)

    return docs.where(clean("text"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out of training, its score and the decision."""
    return score_documents(docs, fit(docs, labels)).select(
        "doc_id",
        in_fold(F.col("doc_id"), 1).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
