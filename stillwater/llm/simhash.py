"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwater.llm.batches import map_rows, texts
from stillwater.llm.components import connected_components
from stillwater.session import cut, ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
#: The 32 two-bit segments of a fingerprint are dealt over this many groups.
GROUPS = 6


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash as a signed number; zero for a text without words.

    Words are split at ASCII white space after A-Z became lower case.  Each
    shingle of ``width`` words, repeats included, votes with its XXH64 hash; a
    bit is set if more than half of the hashes have it.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - width + 1)
    last = ends[-n:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), last.tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).view(np.uint64).reshape(n, 8)
    # eight byte-wide counters are added at once; a byte holds up to 255 votes
    sums = np.add.reduceat(bits, np.arange(0, n, 255), axis=0).view(np.uint8).reshape(-1, 64)
    majority = sums.sum(axis=0, dtype=np.int64) * 2 > n
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for every row of ``docs``."""

    def make() -> Callable:
        return lambda columns: ((key, fingerprint(text, width)) for key, text in zip(*columns))

    return map_rows(texts(docs), f"doc_id {dict(docs.dtypes)['doc_id']}, bits long", make)


def segment_counts(bits: Column) -> Column:
    """Number of set bits in each two-bit segment, packed in place into 64 bits."""
    upper, low_bits = F.shiftrightunsigned(bits, 1), F.lit(0x5555555555555555)
    two = bits.bitwiseAND(upper).bitwiseAND(low_bits)
    return F.shiftleft(two, 1).bitwiseOR(bits.bitwiseXOR(upper).bitwiseAND(low_bits))


def _cells(counts: Column, max_distance: int) -> Column:
    """The grid cells of a vector of segment counts.

    The Manhattan distance of two such vectors is never above the Hamming
    distance of the fingerprints.  Vectors within ``max_distance`` differ in
    at most that many groups of segments, so they share the cell over some
    choice of the other groups.
    """
    groups = [sum(3 << (2 * s) for s in range(32) if s % GROUPS == g) for g in range(GROUPS)]
    cells = []
    for k, kept in enumerate(combinations(groups, GROUPS - max_distance)):
        mask = sum(kept)
        mask -= (mask >> 63) << 64
        cells.append(F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(mask))))
    return F.array(*cells)


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hamming distances; counted unsigned, since NumPy counts the bits of a signed number's magnitude."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def _forest(bits: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join the fingerprints of a cell just as all close pairs would, at most one each.

    Breadth first: whatever has been reached is not compared again, so a dense
    group of copies takes few passes and never yields all of its pairs.
    """
    left = bits
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _apart(left, at) <= max_distance
            if near.any():
                reached, left = left[near], left[~near]
                queue.extend(reached)
                yield np.full(len(reached), at), reached


def links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(a, b) pairs of fingerprints at most ``max_distance`` bits apart, enough to connect all such pairs.

    ``distinct`` has each fingerprint once in ``bits``.
    """
    if not 0 <= max_distance < GROUPS:
        raise ValueError(f"max_distance must be from 0 to {GROUPS - 1}")
    ship_package(distinct.sparkSession)
    dealt = (
        distinct.select("bits", F.explode(_cells(segment_counts(F.col("bits")), max_distance)).alias("cell"))
        .repartition("cell")
        .sortWithinPartitions("cell")
    )

    def join(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept_cell, kept_bits = np.empty(0, np.int64), np.empty(0, np.int64)
        ended = pd.DataFrame({"cell": [], "bits": []}, dtype=np.int64)
        for frame, last in _with_last(frames, ended):
            cell = np.concatenate((kept_cell, frame["cell"].to_numpy()))
            bits = np.concatenate((kept_bits, frame["bits"].to_numpy()))
            starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1]))) if len(cell) else np.empty(0, int)
            ends = np.append(starts[1:], len(cell))
            if not last and len(starts):  # the last cell may go on in the next batch
                kept_cell, kept_bits = cell[starts[-1] :], bits[starts[-1] :]
                starts, ends = starts[:-1], ends[:-1]
            size = ends - starts
            pair = starts[size == 2]
            close = _apart(bits[pair], bits[pair + 1]) <= max_distance if len(pair) else np.empty(0, bool)
            found = [(bits[pair[close]], bits[pair[close] + 1])] if len(pair) else []
            for s, e in zip(starts[size > 2], ends[size > 2]):
                found.extend(_forest(bits[s:e], max_distance))
            if found:
                a, b = (np.concatenate(side) for side in zip(*found))
                yield pd.DataFrame({"a": a, "b": b})

    return dealt.mapInPandas(join, "a long, b long")


def _with_last(frames: Iterable[pd.DataFrame], ended: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, bool]]:
    for frame in frames:
        yield frame, False
    yield ended, True


def near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """(doc_id, bits, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id that chains of fingerprints at most
    ``max_distance`` bits apart lead to.  A missing text counts as empty, and
    texts without words are copies of each other.  Rows that repeat a doc_id
    each get a row; rows without a doc_id take part and get the component of
    their fingerprint.  Copies meet in one row per fingerprint before any
    comparison, however many there are.
    """
    marked = cut(fingerprints(docs, width))
    first = cut(marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = cut(connected_components(links(first, max_distance)))
    rooted = first.join(roots, first.bits == roots.node, "left").select("bits", "first_id", "root")
    smallest = cut(rooted.where("root is not null").groupBy("root").agg(F.min("first_id").alias("least_id")))
    component = cut(
        rooted.join(smallest, "root", "left").select("bits", F.coalesce("least_id", "first_id").alias("component_id"))
    )
    return marked.join(component, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: that with the smallest doc_id.

    Rows that share a doc_id are one document and stay or go together; rows
    without a doc_id stay.
    """
    copies = near_duplicates(docs, width, max_distance).where("doc_id != component_id")
    gone = copies.select(F.col("doc_id").alias("__copy_id")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["__copy_id"], "left_anti")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint as 16 hexadecimal digits and the smallest doc_id of its group."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
