"""Find stretches of a text that say the same words over and over.

Word sequences are compressed to a grammar first: the most frequent pairs of
neighbours get names of their own until each text is one name.  Every
repetition crosses the seam of the smallest name that covers it, so the seam
of each name is searched once, however often the name is used, and what is
found there is copied to all places where the name stands.  Copies of a text
that meet in one batch therefore cost little more than one of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import map_rows, texts

#: A repetition has at least this many words and says its period at least this often.
LEAST_WORDS = 24
LEAST_TIMES = 3
#: Words that are compressed together; a longer text is compressed alone and whole.
TOGETHER = 1 << 18


@dataclass
class Grammar:
    """Rules of two parts each, and every place where their names stand.

    Rule ``r`` spells the words from ``start[r]`` to ``end[r]``; its second
    part begins at ``seam[r]``.  ``used`` and ``at`` list rule and first word
    of each place, ordered by rule.
    """

    start: np.ndarray
    seam: np.ndarray
    end: np.ndarray
    used: np.ndarray
    at: np.ndarray


def compress(words: np.ndarray, owner: np.ndarray, least: int = LEAST_WORDS) -> Grammar:
    """Replace frequent pairs by names until every sequence is one name.

    ``words`` are numbers from 0 and ``owner`` says which sequence each
    belongs to.  A pair is replaced wherever it is more frequent than the
    pairs that it overlaps; doing all of these at once takes a few dozen
    steps instead of one for each pair.  Rules for fewer than ``least`` words
    are left out of the result.
    """
    symbol, start = words.astype(np.int64), np.arange(len(words))
    end, free = start + 1, int(words.max(initial=-1)) + 1
    pairs, names = np.empty(0, np.int64), np.empty(0, np.int64)
    rules, places = [], []
    while True:
        inside = owner[1:] == owner[:-1]
        if not inside.any():
            break
        pair = symbol[:-1] << 32 | symbol[1:]
        kinds, kind, count = np.unique(pair[inside], return_inverse=True, return_counts=True)
        # ties are broken by a hash, so that equally rare pairs don't wait for each other
        order = np.lexsort((kinds * 0x9E3779B97F4A7C1 >> 20, count))
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        weight = np.full(len(pair), -1)
        weight[inside] = rank[kind]
        # a word said n times gives n - 1 equal pairs in a row, of which every second is replaced
        first = np.flatnonzero(np.append(True, weight[1:] != weight[:-1]))
        around = np.concatenate(([-1], weight[first], [-1]))
        top = (around[1:-1] > around[:-2]) & (around[1:-1] > around[2:])
        row = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(weight))))
        left = np.flatnonzero(top[row] & ((np.arange(len(weight)) - first[row]) % 2 == 0))

        chosen, example, which = np.unique(pair[left], return_index=True, return_inverse=True)
        slot = np.searchsorted(pairs, chosen)
        new = np.append(pairs, -1)[slot] != chosen
        fresh = free + np.arange(new.sum())
        free += len(fresh)
        pairs, names = np.insert(pairs, slot[new], chosen[new]), np.insert(names, slot[new], fresh)
        example = left[example[new]]
        rules.append(np.stack([fresh, start[example], start[example + 1], end[example + 1]]))

        symbol[left] = names[np.searchsorted(pairs, chosen)][which]
        end[left] = end[left + 1]
        long = left[end[left] - start[left] >= least]
        places.append(np.stack([symbol[long], start[long]]))
        kept = np.ones(len(symbol), bool)
        kept[left + 1] = False
        symbol, start, end, owner = symbol[kept], start[kept], end[kept], owner[kept]
    name, low, seam, high = np.concatenate([np.empty((4, 0), np.int64), *rules], axis=1)
    long = high - low >= least
    used, at = np.concatenate([np.empty((2, 0), np.int64), *places], axis=1)
    order = np.argsort(used, kind="stable")
    return Grammar(low[long], seam[long], high[long], np.searchsorted(name[long], used[order]), at[order])


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges first..last (exclusive), and the range that each is from."""
    sizes = np.maximum(last - first, 0)
    source = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(source)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[source], source


def _candidates(words: np.ndarray, g: Grammar, least: int, times: int) -> Iterator[tuple[int, int, int]]:
    """(rule, period, place) where words beside a rule's seam stand again one period later, in order.

    A repetition across a seam covers the ``size`` words before or after it,
    and the same words one period before or after those.
    """
    size = max(1, least // 3)
    if len(words) < size:
        return
    gram = words.astype(np.uint64)
    mixed = gram[: len(gram) - size + 1].copy()
    for k in range(1, size):  # equal words give equal numbers; a chance match fails later
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + gram[k : len(gram) - size + 1 + k]
    order = np.argsort(mixed, kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(np.append(False, mixed[order][1:] != mixed[order][:-1]))
    n = len(words)
    sorted_places = number[order] * n + order
    most = (g.end - g.start) // times
    found = []
    for anchor in (g.seam, g.seam - size):
        rule = np.flatnonzero((anchor >= g.start) & (anchor + size <= g.end))
        a = anchor[rule]
        base = number[a] * n
        low = np.searchsorted(sorted_places, base + np.maximum(g.start[rule], a - most[rule]))
        high = np.searchsorted(sorted_places, base + np.minimum(g.end[rule] - size, a + most[rule]), "right")
        index, source = _ranges(low, high)
        other, a = sorted_places[index] % n, a[source]
        again = other != a
        found.append(np.stack([rule[source], np.abs(other - a), np.minimum(other, a)])[:, again])
    rule, period, place = np.concatenate(found, axis=1)
    order = np.lexsort((place, period, rule))
    yield from zip(rule[order].tolist(), period[order].tolist(), place[order].tolist())


def _reach(same: Callable[[int, int], np.ndarray], at: int, stop: int) -> int:
    """How far from ``at`` towards ``stop`` everything is the same, looked up in growing pieces."""
    step = 32
    while at < stop:
        piece = same(at, min(at + step, stop))
        if not piece.all():
            return at + int(piece.argmin())
        at, step = at + len(piece), 2 * step
    return stop


def find_runs(
    words: np.ndarray, owner: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES
) -> np.ndarray:
    """(start, end, period) of every maximal repetition, ordered by start and then period.

    A repetition has at least ``least`` words and ``times`` periods (3 or
    more), and its period is the smallest that it has.  None goes beyond the
    sequence that ``owner`` assigns its words to.
    """
    g = compress(words, owner, least)
    crossing: dict[int, list[tuple[int, int, int]]] = {}
    size = max(1, least // 3)
    for rule, period, place in _candidates(words, g, least, times):
        known = crossing.setdefault(rule, [])
        if any(period % p == 0 and s <= place and place + period + size <= e for s, e, p in known):
            continue  # several periods of a repetition that is known already
        low, seam, high = int(g.start[rule]), int(g.seam[rule]), int(g.end[rule])
        end = period + _reach(lambda a, b: words[a:b] == words[a + period : b + period], place, high - period)
        back = _reach(
            lambda a, b: (words[place - b : place - a] == words[place + period - b : place + period - a])[::-1],
            0, place - low,
        )
        start = place - back
        if start < seam < end and end - start >= max(least, times * period):
            known.append((start, end, period))
    found = [(rule, *run) for rule, runs in crossing.items() for run in runs]
    if not found:
        return np.empty((0, 3), np.int64)
    rule, start, end, period = np.array(found, np.int64).T
    index, source = _ranges(np.searchsorted(g.used, rule), np.searchsorted(g.used, rule, "right"))
    shift = g.at[index] - g.start[rule[source]]
    start, end, period = start[source] + shift, end[source] + shift, period[source]
    # pieces lie inside the whole repetition, which the name that covers it has found
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (len(words) + 1) + end
    whole = np.append(True, reach[1:] > np.maximum.accumulate(reach)[:-1])
    runs = np.stack([start, end, period], axis=1)[whole]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _together(sequences: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """The sequences in order, in groups of up to ``TOGETHER`` words or of one sequence."""
    group, total = [], 0
    for words in sequences:
        if group and total + len(words) > TOGETHER:
            yield group
            group, total = [], 0
        group.append(words)
        total += len(words)
    if group:
        yield group


def collapse(texts: Iterable[str], least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> Iterator[tuple[list, str]]:
    """For each text its repetitions as (start, length, period) in words, and the text without them.

    Words are what white space in ASCII separates.  Of every repetition only
    the first period is kept; kept words are joined by one space.
    """
    for group in _together([text.encode().split() for text in texts]):
        numbers: dict[bytes, int] = {}
        sizes = [len(words) for words in group]
        ids = np.fromiter((numbers.setdefault(w, len(numbers)) for words in group for w in words), np.int64, sum(sizes))
        runs = find_runs(ids, np.repeat(np.arange(len(group)), sizes), least, times)
        change = np.zeros(len(ids) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        kept = np.cumsum(change) == 0
        first = np.cumsum([0, *sizes]).tolist()
        cuts = np.searchsorted(runs[:, 0], first)
        for i, words in enumerate(group):
            own = runs[cuts[i] : cuts[i + 1]]
            if len(own):
                words = [words[k] for k in np.flatnonzero(kept[first[i] : first[i + 1]])]
            yield [(s - first[i], e - s, p) for s, e, p in own.tolist()], b" ".join(words).decode()


def repetitions(docs: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """(doc_id, runs: array of (start, length, period), collapsed) for every row of ``docs``.

    ``collapsed`` is the text with each repetition said once.  A missing or
    empty text has no runs and an empty ``collapsed``.  Repeated rows give
    repeated results, and a row without doc_id is treated like any other.
    """

    def make() -> Callable:
        return lambda columns: ((key, *found) for key, found in zip(columns[0], collapse(columns[1], least, times)))

    kind = dict(docs.dtypes)["doc_id"]
    run = "struct<start:bigint,length:bigint,period:bigint>"
    return map_rows(texts(docs), f"doc_id {kind}, runs array<{run}>, collapsed string", make)


def _most_repeated(runs: Column) -> Column:
    """The run with the greatest quotient of length and period, the first of equal ones; NULL without runs."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the most repeated one, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is a thousand times length by period, rounded down.
    """
    found = repetitions(docs).withColumn("top", _most_repeated(F.col("runs")))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
