"""Recognise the language of a text by hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A sequence of letters is the
product of its letters' vectors, each rotated by its distance from the end, so
that other letters or another order give an unrelated vector.  A text is the
sum over its sequences, a language is the sum over its texts, and a text has
the language whose vector points most nearly the same way.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import map_rows, texts

#: Components of every vector, and letters of a sequence.
SIZE = 2048
LETTERS = 3
UNKNOWN = "und"
#: Characters whose texts are turned into vectors together, and letter sequences per matrix product.
TOGETHER = 1 << 20
BLOCK = 1 << 12
#: A text's vector of length 1 is summed up in whole steps of this size, so that the order of texts doesn't matter.
STEP = 2.0**-24


@functools.cache
def _is_letter() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@functools.lru_cache(maxsize=1 << 14)
def _letter(code: int) -> np.ndarray:
    """The vector of one letter, with its first components repeated at the end so that rotations are slices."""
    vector = np.random.default_rng(code).integers(0, 2, SIZE, np.int8) * np.int8(2) - np.int8(1)
    return np.concatenate((vector, vector[: LETTERS - 1]))


def text_vectors(texts: list[str]) -> np.ndarray:
    """For each text the sum of the vectors of all its letter sequences, scaled to length 1.

    Case doesn't matter, and whatever stands between words counts as one
    space.  A text without letters gets zeros.
    """
    encoded = [f" {text.lower()} ".encode("utf-32-le", "surrogatepass") for text in texts]
    codes = np.frombuffer(b"".join(encoded), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(e) // 4 for e in encoded])
    letter = _is_letter()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1] | (owner[1:] != owner[:-1])
    kept[:1] = True
    codes, owner = np.where(letter, codes, 32)[kept], owner[kept]
    alphabet = np.unique(codes)
    place = np.zeros(0x110000, np.int64)
    place[alphabet] = np.arange(len(alphabet))
    codes = place[codes]
    inside = owner[LETTERS - 1 :] == owner[: 1 - LETTERS]
    sequence = np.zeros(len(inside), np.int64)
    for k in range(LETTERS):
        sequence = sequence * len(alphabet) + codes[k : k + len(inside)]
    kinds = len(alphabet) ** LETTERS
    found, count = np.unique((owner[LETTERS - 1 :] * kinds + sequence)[inside], return_counts=True)
    owner, sequence = np.divmod(found, kinds)
    table = np.stack([_letter(c) for c in alphabet.tolist()])
    distinct = np.unique(sequence)
    total = np.zeros((len(texts), SIZE), np.float32)
    for start in range(0, len(distinct), BLOCK):
        part = distinct[start : start + BLOCK]
        column = np.searchsorted(part, sequence)
        here = np.flatnonzero((sequence >= part[0]) & (sequence <= part[-1]))
        counts = np.zeros((len(texts), len(part)), np.float32)
        counts[owner[here], column[here]] = count[here]
        vectors = np.ones((len(part), SIZE), np.int8)
        for k in range(LETTERS):
            part, last = np.divmod(part, len(alphabet))
            vectors *= table[last, k : k + SIZE]
        total += counts @ vectors.astype(np.float32)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)


def _vectors(texts: list[str]) -> Iterator[np.ndarray]:
    """The vector of each text, computed for up to ``TOGETHER`` characters or for one text at once."""
    start, total = 0, 0
    for end, text in enumerate(texts):
        if end > start and total + len(text) > TOGETHER:
            yield from text_vectors(texts[start:end])
            start, total = end, 0
        total += len(text)
    if texts:
        yield from text_vectors(texts[start:])


@dataclass
class Profiles:
    """The languages in order, and a vector of length 1 for each."""

    languages: list[str]
    vectors: np.ndarray

    def predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """For each text the nearest language (the first of equally near ones) and its cosine, at least 0."""
        for vector in _vectors(texts):
            if not self.languages or not vector.any():
                yield UNKNOWN, 0.0
                continue
            near = self.vectors @ vector
            best = int(near.argmax())
            yield self.languages[best], float(min(max(near[best], 0.0), 1.0))


def fit(docs: DataFrame) -> Profiles:
    """Sum up the texts of each value of ``lang``.

    All rows with a language and a letter teach, each as much as any other.
    Tasks add up what they read, so one vector per task and language is
    shuffled, and the driver receives one per language.
    """

    def make() -> Callable:
        def add(columns: list[list]) -> Iterable[tuple]:
            sums: dict[str, np.ndarray] = {}
            for lang, vector in zip(columns[0], _vectors(columns[1])):
                if vector.any():
                    sums[lang] = sums.get(lang, 0) + np.rint(vector / STEP).astype(np.int64)
            return list(sums.items())

        return add

    known = docs.where("lang is not null and text is not null").select("lang", "text")
    parts = map_rows(known, "lang string, part array<bigint>", make)
    sums = parts.select("lang", F.posexplode("part")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    rows = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "total"))).alias("v")).orderBy("lang").collect()
    vectors = np.array([[x.total for x in r.v] for r in rows], np.float64).reshape(len(rows), SIZE)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return Profiles([r.lang for r in rows], (vectors / np.maximum(lengths, 1)).astype(np.float32))


def predict(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs``, from its whole text alone.

    Texts that are missing or have no letter get ``und`` and 0, as do all
    texts if no language was learnt.  Repeated rows give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def make() -> Callable:
        profiles = shared.value
        return lambda columns: ((key, *found) for key, found in zip(columns[0], profiles.predict(columns[1])))

    return map_rows(texts(docs), f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double", make)


def in_fold(key: Column, fold: int = 2, folds: int = 4) -> Column:
    """Whether the checksum of the key, written as text, leaves this remainder."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def languages(docs: DataFrame) -> DataFrame:
    """Per document whether it was held out of learning, its language and how near that is."""
    profiles = fit(docs.where(~in_fold(F.col("doc_id"))))
    return predict(docs, profiles).select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
