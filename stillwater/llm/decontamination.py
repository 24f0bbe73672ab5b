"""Find benchmark items inside training texts.

The items are the indexed documents and every passage of every text is a query
against them.  Scores are BM25, as a share of what the item scores against
itself.  A passage that can't reach the threshold is skipped by its words'
upper bounds; the others go through the inverted index by block-max WAND.
Whatever scores enough is verified: both the question and the answer of the
item have to be there, by their shingles of five words.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import map_rows, texts
from stillwater.session import cut, ship_package

K1, B = 1.2, 0.75
#: Least share of an item's own score.
MIN_SCORE = 0.6
SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
#: Blocks that the items of an index are dealt over, at most.
BLOCKS = 64
#: Characters of benchmark text in one index; a larger benchmark is searched in several turns.
INDEX_CHARS = 1_000_000

#: ASCII characters that end a word, as white space does.
BREAKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())
LAST_SENTENCE = re.compile(r"(?s)^(.*[.!?])\s+(\S.*)$")


def words_of(text: str) -> list[str]:
    """The lower-case words of a text."""
    text = text.lower()
    for mark in BREAKS:
        text = text.replace(mark, " ")
    return text.split()


def shingles(words: list[str], width: int = SHINGLE_WORDS) -> set[tuple[str, ...]]:
    """All runs of ``width`` words; a shorter text is one run."""
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}


@dataclass
class Benchmark:
    """Number and mean length of all items with words, and how many items have each word."""

    items: int
    mean: float
    frequency: dict[str, int]


class Index:
    """An inverted index of benchmark items, small enough to be sent to every executor.

    ``whole`` describes the benchmark that the items are part of, so that an
    item scores the same in whatever index it is; without it they are all.
    """

    def __init__(self, items: list[tuple[int, str]], whole: Benchmark | None = None) -> None:
        split = []
        for item_id, text in items:
            words = words_of(text)
            if words:
                parts = LAST_SENTENCE.match(text.strip())
                answer = len(words_of(parts[2])) if parts else 0
                # either part reaches into the other if it has fewer words than a shingle
                question = words[: max(len(words) - answer, SHINGLE_WORDS)]
                split.append((len(words), item_id, words, question, words[-max(answer, SHINGLE_WORDS) :]))
        split.sort(key=lambda x: x[:2])
        self.ids = [x[1] for x in split]
        self.parts = [(shingles(x[3]), shingles(x[4])) for x in split]
        self.longest = max((x[0] for x in split), default=0)
        if whole is None:
            mean = sum(x[0] for x in split) / max(1, len(split))
            whole = Benchmark(len(split), mean, Counter(w for x in split for w in set(x[2])))
        self.terms = {w: i for i, w in enumerate(dict.fromkeys(w for x in split for w in x[2]))}
        postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        self.size = -(-len(split) // BLOCKS) or 1
        self.tops = np.zeros((len(self.terms), -(-len(split) // self.size)), np.float32)
        for number, (length, _, words, _, _) in enumerate(split):
            weight = {}
            for word, count in Counter(words).items():
                holding = whole.frequency[word]
                idf = math.log(1 + (whole.items - holding + 0.5) / (holding + 0.5))
                weight[word] = idf * count * (K1 + 1) / (count + K1 * (1 - B + B * length / whole.mean))
            total, block = sum(weight.values()), number // self.size
            for word, value in weight.items():
                term, share = self.terms[word], value / total
                postings[term].append((number, share))
                self.tops[term, block] = max(self.tops[term, block], share)
        self.postings = [tuple(zip(*rows)) for rows in postings]

    def search(self, terms: set[int], block: int, least: float = MIN_SCORE) -> Iterator[tuple[int, float]]:
        """(number, score) of every item of a block that scores ``least`` or more, by WAND."""
        least -= 1e-6
        end = (block + 1) * self.size
        cursors = []
        for term in terms:
            if self.tops[term, block]:
                numbers, shares = self.postings[term]
                cursors.append([bisect_left(numbers, block * self.size), numbers, shares, self.tops[term, block]])
        while cursors:
            cursors.sort(key=lambda c: c[1][c[0]])
            # the first item at which the words so far could reach the threshold
            pivot = int(np.searchsorted(np.cumsum([c[3] for c in cursors]), least))
            if pivot == len(cursors):
                return
            item = cursors[pivot][1][cursors[pivot][0]]
            score = 0.0
            for cursor in cursors:
                at = cursor[0] = bisect_left(cursor[1], item, cursor[0])
                if at < len(cursor[1]) and cursor[1][at] == item:
                    score += cursor[2][at]
                    cursor[0] += 1
            if score >= least:
                yield item, score
            cursors = [c for c in cursors if c[0] < len(c[1]) and c[1][c[0]] < end]

    def passages(self, terms: np.ndarray, positions: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(start, end, blocks) of every passage that may find something, and the blocks to search.

        Passages are twice the longest item and overlap by half, so that each
        item fits into one.
        """
        once = np.unique(positions // self.longest * len(self.terms) + terms)
        half, once = np.divmod(once, len(self.terms))
        reach = np.zeros((half[-1] + 1, self.tops.shape[1]), np.float32)
        begins = np.flatnonzero(np.diff(half, prepend=-1))
        reach[half[begins]] = np.add.reduceat(self.tops[once], begins, axis=0)
        reach[:-1] += reach[1:].copy()
        for i in np.flatnonzero((reach >= MIN_SCORE - 1e-3).any(axis=1)):
            yield i * self.longest, (i + 2) * self.longest, np.flatnonzero(reach[i] >= MIN_SCORE - 1e-3)

    def find(self, text: str) -> dict[int, tuple[float, float, float]]:
        """Score, question overlap and answer overlap of each item that a text contains, by item_id."""
        words = words_of(text)
        terms = np.fromiter(map(self.terms.get, words, repeat(-1)), np.int64, len(words))
        positions = np.flatnonzero(terms >= 0)
        if not len(positions):
            return {}
        found: dict[int, tuple[float, float, float]] = {}
        for start, end, blocks in self.passages(terms[positions], positions):
            passage = set(terms[start:end].tolist()) - {-1}
            there: dict[int, set] = {}
            for number, score in (hit for block in blocks for hit in self.search(passage, block)):
                overlaps = []
                for part in self.parts[number]:
                    width = len(next(iter(part)))
                    if width not in there:
                        there[width] = shingles(words[start:end], width)
                    overlaps.append(len(part & there[width]) / len(part))
                if min(overlaps) >= MIN_OVERLAP:
                    row = (score, *overlaps)
                    found[self.ids[number]] = max(row, found.get(self.ids[number], row))
        return found


def indexes(benchmark: DataFrame) -> Iterator[Index]:
    """Indexes that together hold every item; each has a bounded amount of text.

    Words are counted over the whole benchmark, and each index gets the counts
    of its own words.
    """
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    turns = math.ceil(total / INDEX_CHARS) or 1
    turn_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)).alias("turn")

    def make() -> Callable:
        def count(columns: list[list]) -> Iterator[tuple]:
            for turn, text in zip(*columns):
                words = words_of(text)
                if words:
                    yield turn, len(words), list(set(words))

        return count

    counted = cut(map_rows(items.select(turn_of, "text"), "turn bigint, length bigint, words array<string>", make))
    n, mean = counted.agg(F.count("*"), F.avg("length")).first()
    words = counted.select("turn", F.explode("words").alias("word"))
    frequency = words.groupBy("word").agg(F.count("*").alias("n"), F.collect_set("turn").alias("turns"))
    frequency = cut(frequency)
    for turn in range(turns):
        rows = items.where(turn_of == turn).collect()
        own = frequency.where(F.array_contains("turns", F.lit(turn).cast("long"))).select("word", "n").collect()
        yield Index([(r.item_id, r.text) for r in rows], Benchmark(n, mean or 0.0, {r.word: r.n for r in own}))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) of every item found in a document.

    Missing and empty texts contain nothing and are contained in nothing;
    repeated documents give repeated rows.
    """
    spark, found = docs.sparkSession, None
    ids = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {ids[0]}, item_id {ids[1]}, score double, question_overlap double, answer_overlap double"
    for index in indexes(benchmark):
        shared = spark.sparkContext.broadcast(index)

        def make(shared=shared) -> Callable:
            index = shared.value
            return lambda columns: (
                (key, item, *row) for key, text in zip(*columns) for item, row in index.find(text).items()
            )

        part = map_rows(texts(docs), schema, make)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item; every other row stays as it is."""
    ship_package(docs.sparkSession)
    for index in indexes(benchmark):
        docs = docs.where(_clean(docs.sparkSession.sparkContext.broadcast(index))("text"))
    return docs


def _clean(shared: Broadcast[Index]) -> Callable:
    @F.pandas_udf("boolean")
    def clean(column: pd.Series) -> pd.Series:
        return column.map(lambda text: not shared.value.find(text or "")).astype(bool)

    return clean
