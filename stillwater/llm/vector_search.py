"""Exact nearest vectors by inner product, with an index of distances to pivots.

Every vector belongs to its nearest pivot and is kept in order of its distance
to it, in blocks: one block is an annulus around a pivot.  For a query q and a
vector x of an annulus, the triangle inequality bounds their distance from
below by how far q's own distance to the pivot lies outside the annulus.  Since
q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2, that bounds the inner product from above.
Queries first search their closest annuli, then only those whose bound can
still reach the scores found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stillwater.session import cut, ship_package

#: Vectors that the pivots are chosen from, at most.
PIVOT_SAMPLE = 4096
PIVOTS = 16
#: Vectors in one annulus and queries in one block, at most.
ANNULUS = 8192
QUERIES = 1024
#: Annuli that each block of queries searches to learn what scores to beat.
FIRST_ANNULI = 2

_BLOCK = "pivot int, low double, high double, norm double, near array<double>, far array<double>, ids array<long>, x binary"


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, x): every component as ``floor(scale * component)``.

    Vectors without an id, and those that are null or hold null or non-finite
    components, are left out.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.exists("embedding", bad)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("x"),
    )


def choose_pivots(vectors: DataFrame, width: int, pivots: int = PIVOTS) -> np.ndarray:
    """Pivots far from each other, out of a sample of bounded size."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("x").collect()
    points = _matrix([r.x for r in rows], width)
    chosen = [0]
    distance = _distances(points, points[:1])[:, 0]
    while len(chosen) < min(pivots, len(points)) and distance.max() > 0:
        chosen.append(int(distance.argmax()))
        distance = np.minimum(distance, _distances(points, points[chosen[-1:]])[:, 0])
    return points[chosen]


def _matrix(rows: Iterable, width: int) -> np.ndarray:
    """Vectors as rows of one array; missing components at the end count as zero."""
    rows = list(rows)
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((points - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def _blocks(vectors: DataFrame, pivots: np.ndarray, size: int) -> DataFrame:
    """The vectors in blocks of up to ``size``, by nearest pivot and distance to it."""
    width = pivots.shape[1]

    def key(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                distance = _distances(_matrix(frame["x"], width), pivots)
                yield frame.assign(pivot=distance.argmin(axis=1).astype(np.int32), distance=distance.min(axis=1))

    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            held = frame if held is None else pd.concat((held, frame), ignore_index=True)
            while len(held) >= 2 * size:
                yield block(held[:size])
                held = held[size:].reset_index(drop=True)
        for start in range(0, 0 if held is None else len(held), size):
            yield block(held[start : start + size])

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for pivot, part in rows.groupby("pivot"):
            part = part.sort_values("vec_id", kind="stable")
            x = _matrix(part["x"], width)
            to = _distances(x, pivots)
            parts.append(
                {
                    "pivot": pivot, "low": part["distance"].min(), "high": part["distance"].max(),
                    "norm": math.sqrt((x**2).sum(axis=1).max()), "near": to.min(axis=0), "far": to.max(axis=0),
                    "ids": part["vec_id"].to_numpy(np.int64), "x": x.tobytes(),
                }
            )
        return pd.DataFrame(parts)

    keyed = vectors.mapInPandas(key, "vec_id long, x array<double>, pivot int, distance double")
    parts = max(1, math.ceil(vectors.count() / size))
    order = ["pivot", "distance", "vec_id"]
    packed = keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(pack, _BLOCK)
    return cut(packed.withColumn("block", F.monotonically_increasing_id()))


def _top(pairs: DataFrame, queries: DataFrame, annuli: DataFrame, width: int, k: int) -> DataFrame:
    """The ``k`` best vectors of each query in each annulus that ``pairs`` sends it to."""

    def search(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                q_ids, ids = row.q_ids, row.ids
                scores = _products(np.frombuffer(row.q_x).reshape(-1, width), np.frombuffer(row.x).reshape(-1, width))
                # the rows that hold k + 1 ids for certain: one more, since the query itself may be among them
                take = int(np.sort(np.unique(ids, return_counts=True)[1])[-k - 1 :].sum())
                for start in range(0, len(q_ids), 128):  # bounds what is held beside the scores
                    yield best(q_ids[start : start + 128], ids, scores[start : start + 128], take)

    def best(q_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, take: int) -> pd.DataFrame:
        n = len(ids)
        if np.abs(scores).max(initial=0) < 2**62 // n:
            # the ids ascend, so that a smaller id wins a tie
            order = scores * n + np.arange(n - 1, -1, -1)
            top = np.argpartition(order, n - take, axis=1)[:, n - take :]
        else:
            top = np.argsort(-scores, axis=1, kind="stable")[:, :take]
        found = pd.DataFrame(
            {
                "query_id": np.repeat(q_ids, take),
                "vec_id": ids[top].ravel(),
                "score": np.take_along_axis(scores, top, axis=1).ravel(),
            }
        )
        return found[found["query_id"] != found["vec_id"]]

    sent = queries.select(F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("x").alias("q_x"))
    rows = pairs.select("q_block", "block").join(sent, "q_block").join(annuli.select("block", "ids", "x"), "block")
    return rows.select("q_ids", "q_x", "ids", "x").mapInPandas(search, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of each query with their rank; a pair found more than once counts once, by its highest score."""
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    pairs = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return pairs.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers: by floating point where that is exact."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query.

    Both tables have (vec_id, x), x an array of whole numbers.  A query is not
    compared with the vector of its own id; ties go to the smaller id; a query
    with fewer than ``k`` other vectors gets them all.  Shorter vectors count
    as filled up with zeros.  Repeated rows count once; an id with several
    vectors stands for all of them, and the best pair of two ids counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = cut(vectors), cut(queries)
    width = vectors.union(queries).agg(F.max(F.size("x"))).first()[0] or 1
    if vectors.isEmpty() or queries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = choose_pivots(vectors, width)
    annuli, asked = _blocks(vectors, pivots, ANNULUS), _blocks(queries, pivots, QUERIES)
    around = asked.select(F.col("block").alias("q_block"), F.col("norm").alias("q_norm"), "near", "far")
    at = F.col("pivot") + 1
    gap = F.greatest(
        F.lit(0.0), F.col("low") - F.element_at("far", at), F.element_at("near", at) - F.col("high")
    )
    bound = (F.col("q_norm") ** 2 + F.col("norm") ** 2 - gap**2) / 2
    pairs = annuli.select("block", "pivot", "low", "high", "norm").crossJoin(around)  # of blocks, not of vectors
    closest = Window.partitionBy("q_block").orderBy(gap, F.desc("norm"), "block")
    pairs = cut(pairs.select("q_block", "block", bound.alias("bound"), F.row_number().over(closest).alias("turn")))
    first = cut(_top(pairs.where(F.col("turn") <= FIRST_ANNULI), asked, annuli, width, k))
    # what a query has to beat: its k-th score so far, if it has as many
    so_far = _ranked(first, k).where(F.col("rank") == k)
    home = asked.select("block", F.size("ids").alias("n"), F.explode("ids").alias("query_id"))
    beaten = (
        home.join(so_far, "query_id")
        .groupBy(F.col("block").alias("q_block"), "n")
        .agg(F.min("score").alias("least"), F.count("*").alias("full"))
        .where("full = n")
    )
    open_pairs = (
        pairs.where(F.col("turn") > FIRST_ANNULI)
        .join(beaten, "q_block", "left")
        .where("least is null or bound >= least - 1e-6 * abs(bound) - 1")
    )
    found = first.union(_top(open_pairs, asked, annuli, width, k))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_of_every(vectors: DataFrame, step: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest other vectors of every vector whose id is divisible by ``step``."""
    whole = whole_vectors(vectors)
    return nearest(whole, whole.where(F.col("vec_id") % step == 0), k)
