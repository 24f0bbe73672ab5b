"""Results stored delivery by delivery give the same comparison as all runs at once."""

from __future__ import annotations

import logging
import random

import pytest
from pyspark.sql import functions as F

from stillwater.operators import cohorts

SUMMARY = "strategy string, run string, subject string, mean_fd double, n_conf long, include int"
METRICS = ["perc_fc_fd_uncorr", "pearson_fc_fd", "distance_dependence", "tdof_loss"]


class Jobs:
    """Made-up results of some runs, in place of cleaning them."""

    def __init__(self, spark, runs):
        self.spark, self.cleaned_runs = spark, set()
        rows, edges = [], []
        for run in runs:
            rng = random.Random(run)
            fd = rng.uniform(0.05, 0.3)
            for s in ("A", "B"):
                rows.append((s, run, run, fd, 5 + len(run), int(fd <= 0.2)))
                edges += [(s, run, a, b, rng.uniform(-1, 1), 0.0) for a in range(1, 5) for b in range(1, a + 1)]
        self._summary = spark.createDataFrame(rows, SUMMARY)
        self._edges = spark.createDataFrame(edges, "strategy string, run string, roi_a int, roi_b int, weight double, delta double")
        self.catalog = spark.createDataFrame([(r,) for r in runs], "path string")
        pairs = [(a, b, float(a * a - b)) for a in range(1, 5) for b in range(1, a + 1)]
        self.distances = spark.createDataFrame(pairs, "roi_a int, roi_b int, distance double")
        self.kept = spark.createDataFrame([("A",), ("B",)], "strategy string")

    def _chosen(self, rows):
        return rows.join(self.catalog.select(F.col("path").alias("run")), "run", "left_semi")

    @property
    def motion_summary(self):
        return self._chosen(self._summary)

    @property
    def cleaned_edges(self):
        self.cleaned_runs |= {r.path for r in self.catalog.collect()}
        return self._chosen(self._edges)


def test_repeated_keys_of_separate_batches(spark):
    one = spark.createDataFrame([("A", "r1", 1.0), ("A", "r2", 2.0)], "strategy string, run string, mean_fd double")
    two = spark.createDataFrame([(3.0, "r2", "A"), (4.0, "r2", "B")], "mean_fd double, run string, strategy string")
    merged, repeated = cohorts.merge_batches([("one", one), ("two", two)])
    assert {tuple(r) for r in merged.collect()} == {("A", "r1", 1.0), ("B", "r2", 4.0)}
    assert [tuple(r) for r in repeated.collect()] == [("A", "r2", ["one", "two"])]
