"""Strategy quality: how much motion artifact is left in connectivity.

Edges of every run are lined up with the run's mean framewise displacement and
the regions' distance.  Per strategy and cohort, each edge's weight is
correlated with motion across runs (QC-FC); the share of significant edges,
the median correlation, its dependence on distance, the density of mean
weights and the regressor cost make the scorecard.

Cohort statistics depend only on *which runs* a cohort holds, and most
strategies share the same cohorts.  Each (strategy, cohort) is therefore
reduced to an order-independent signature of its run set, edge statistics are
aggregated once per distinct signature, and the results are joined back to the
strategies.  This keeps the edge aggregate's input proportional to the number
of distinct cohorts instead of strategies x cohorts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwater.session import cut

COHORT_ORDER = ("All", "No_high_motion")
SQRT2 = math.sqrt(2.0)
SIGNIFICANCE = 0.05
DENSITY_POINTS = 200


# -- matrices and edges ------------------------------------------------------------


# Reference SQL (DuckDB) of matrix_to_edges over region_distances.
MATRIX_TO_EDGES_SQL = r"""
WITH r AS (
    SELECT DISTINCT path, "row", "values" FROM region_distances
), c AS (
    SELECT path, "row", unnest(range(len("values"))) AS col, "values" FROM r
)
SELECT path,
       CAST("row" * ("row" + 1) / 2 + col AS BIGINT) AS edge_idx,
       CAST("row" + 1 AS INTEGER) AS roi_a,
       CAST(col + 1 AS INTEGER) AS roi_b,
       CASE WHEN col = "row" THEN "values"[col + 1] / sqrt(2) ELSE "values"[col + 1] END AS value
FROM c
WHERE col <= "row"
"""

# Reference SQL (DuckDB) of edges_to_matrix: rows rebuilt from the lower triangle.
EDGES_TO_MATRIX_SQL = r"""
WITH r AS (
    SELECT DISTINCT path, "row", "values" FROM region_distances
), lower AS (
    SELECT path, "row" AS a, col AS b, "values"[col + 1] AS v
    FROM (SELECT path, "row", unnest(range(len("values"))) AS col, "values" FROM r)
    WHERE col <= "row"
), full_cells AS (
    SELECT path, a AS "row", b AS col, v FROM lower
    UNION ALL
    SELECT path, b AS "row", a AS col, v FROM lower WHERE a <> b
)
SELECT path, CAST("row" AS INTEGER) AS "row", list(v ORDER BY col) AS "values"
FROM full_cells
GROUP BY path, "row"
"""


def matrix_to_edges(matrix_rows: DataFrame) -> DataFrame:
    """Lower triangle of each ``(path, row, values)`` matrix in row order, diagonal / sqrt(2)."""
    rows = matrix_rows.dropDuplicates(["path", "row"])
    cells = rows.select("path", "row", F.posexplode("values").alias("col", "value")).filter(
        F.col("col") <= F.col("row")
    )
    return cells.select(
        "path",
        (F.col("row").cast("long") * (F.col("row") + 1) / 2 + F.col("col")).cast("long").alias("edge_idx"),
        (F.col("row") + 1).cast("int").alias("roi_a"),
        (F.col("col") + 1).cast("int").alias("roi_b"),
        F.when(F.col("col") == F.col("row"), F.col("value") / F.lit(SQRT2)).otherwise(F.col("value")).alias("value"),
    )


def edges_to_matrix(edges: DataFrame) -> DataFrame:
    """Full symmetric rows ``(path, row, values)`` from lower-triangle edges, diagonal x sqrt(2)."""
    e = edges.select("path", (F.col("roi_a") - 1).alias("a"), (F.col("roi_b") - 1).alias("b"), "value")
    mirrored = e.select(
        "path",
        F.explode(
            F.when(
                F.col("a") == F.col("b"),
                F.array(F.struct(F.col("a").alias("row"), F.col("b").alias("col"),
                                 (F.col("value") * F.lit(SQRT2)).alias("v"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("a").alias("row"), F.col("b").alias("col"), F.col("value").alias("v")),
                    F.struct(F.col("b").alias("row"), F.col("a").alias("col"), F.col("value").alias("v")),
                )
            )
        ).alias("c"),
    ).select("path", "c.row", "c.col", "c.v")
    return mirrored.groupBy("path", "row").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("col", "v"))), lambda x: x["v"]).alias("values")
    ).select("path", F.col("row").cast("int").alias("row"), "values")


def region_distances(distance_rows: DataFrame) -> DataFrame:
    """``(roi_a, roi_b, distance)`` for roi_a >= roi_b of the study's distance matrix.

    The matrix is a fixed table of the atlas (regions squared entries); when
    several matrix files exist, the smallest path is used.
    """
    first = distance_rows.agg(F.min("path").alias("path"))
    rows = distance_rows.join(first, "path").dropDuplicates(["path", "row"])
    cells = rows.select("row", F.posexplode("values").alias("col", "distance")).filter(F.col("col") <= F.col("row"))
    return cells.select(
        (F.col("row") + 1).cast("int").alias("roi_a"), (F.col("col") + 1).cast("int").alias("roi_b"), "distance"
    )


def edge_context(edges: DataFrame, run_motion: DataFrame, distances: DataFrame) -> DataFrame:
    """Each run edge with its run's mean FD and its regions' distance.

    ``run_motion`` is ``(run, mean_fd)``; runs without it are left out.
    Distances are a fixed, atlas-sized table; the planner broadcasts it when
    its measured size allows.
    """
    motion = run_motion.filter(F.col("mean_fd").isNotNull()).select("run", "mean_fd")
    return (
        edges.join(motion, "run")
        .join(distances, ["roi_a", "roi_b"], "left")
        .select("run", "roi_a", "roi_b", "weight", "mean_fd", "distance")
    )


# -- cohorts -------------------------------------------------------------------------


def cohort_signatures(cohorts: DataFrame) -> DataFrame:
    """``(strategy, cohort, cleaned, sig_n, sig_a, sig_b)``: an order-independent
    signature of each cohort's run set (count and two 64-bit hash XORs)."""
    return cohorts.groupBy("strategy", "cohort").agg(
        F.first("cleaned").alias("cleaned"),
        F.count(F.lit(1)).alias("sig_n"),
        F.bit_xor(F.xxhash64("run")).alias("sig_a"),
        F.bit_xor(F.hash("run").cast("long")).alias("sig_b"),
    )


SIG = ["sig_n", "sig_a", "sig_b"]


def signature_members(cohorts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Distinct ``(signature, run)`` memberships."""
    return (
        cohorts.join(signatures.select("strategy", "cohort", *SIG), ["strategy", "cohort"])
        .select(*SIG, "run")
        .distinct()
    )


# -- QC-FC ---------------------------------------------------------------------------


#: Degrees of freedom up to which the finite series is used; it has half as many terms.
FEW_DEGREES = 200
#: Terms that the series and the fraction for more degrees of freedom need for full precision.
TERMS = 40


def _pvalue_of_many(r: Column, nu: Column) -> Column:
    """Two-sided p of r for many degrees of freedom, in a fixed number of steps.

    It is the regularised incomplete beta function I(1 - r^2; nu/2, 1/2).  Near
    r = 0 its complement is summed as a power series in r^2, which converges
    fast there; elsewhere the continued fraction does, and keeps the relative
    precision of tiny values.
    """
    a, x = nu / 2.0, r * r
    # gamma(a + 1/2) / gamma(a) by its asymptotic series
    series = [1, -1 / 8, 1 / 128, 5 / 1024, -21 / 32768, -399 / 262144]
    ratio = F.sqrt(a) * sum((F.lit(c) / F.pow(a, F.lit(i)) for i, c in enumerate(series[1:], 1)), F.lit(series[0]))
    front = F.when(x < 1, F.exp(a * F.log1p(-x))).otherwise(0.0) * F.abs(r) * ratio / math.sqrt(math.pi)

    def add(acc, k):
        return F.struct(
            (acc["term"] * (a + 0.5 + k) * x / (k + 1.5)).alias("term"), (acc["total"] + acc["term"]).alias("total")
        )

    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    near = 1 - 2 * front * F.aggregate(F.sequence(F.lit(0), F.lit(TERMS - 1)), start, add)["total"]

    def descend(rest, m):
        even = m * (0.5 - m) * (1 - x) / ((a + 2 * m - 1) * (a + 2 * m))
        odd = (a + m - 1) * (a + m - 0.5) * (1 - x) / ((a + 2 * m - 2) * (a + 2 * m - 1))
        return 1 - odd / (1 + even / rest)

    far = front / a / F.aggregate(F.sequence(F.lit(TERMS), F.lit(1), F.lit(-1)), F.lit(1.0), descend)
    return F.when(a * x < 3, near).otherwise(far)


def pearson_pvalue(r: Column, n: Column) -> Column:
    """Exact two-sided p of Pearson's r from n pairs (Student t with n - 2 d.f.).

    Up to ``FEW_DEGREES`` it uses the finite series of the t distribution's CDF
    (Abramowitz and Stegun 26.7.3-4): for even d.f. a sum of ``nu/2`` terms, for
    odd d.f. an arcsine plus ``(nu-1)/2`` terms.  For more runs the work stays
    the same.  NULL for n < 2 or NULL r; 1 for n = 2.
    """
    r = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)) + 0 * r  # rounding may leave r just outside; NULL stays NULL
    nu = n - 2
    s = F.abs(r)
    c = 1 - r * r
    even = (nu % 2) == 0
    m = F.least(F.when(even, nu / 2).otherwise((nu - 1) / 2), F.lit(FEW_DEGREES // 2)).cast("int")
    ks = F.when(m >= 1, F.sequence(F.lit(0), m - 1)).otherwise(F.array().cast("array<int>"))
    init = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))

    def step(acc, k):
        ratio = F.when(even, (2 * k - 1) / (2.0 * k)).otherwise((2.0 * k) / (2 * k + 1))
        term = F.when(k == 0, F.lit(1.0)).otherwise(acc["term"] * c * ratio)
        return F.struct(term.alias("term"), (acc["total"] + term).alias("total"))

    total = F.aggregate(ks, init, step)["total"]
    p_even = 1 - s * total
    p_odd = 1 - (2 / F.lit(math.pi)) * (F.asin(s) + s * F.sqrt(c) * total)
    p = F.when(nu > FEW_DEGREES, _pvalue_of_many(r, nu)).when(even, p_even).otherwise(p_odd)
    return F.when(r.isNull() | n.isNull() | (n < 2), F.lit(None).cast("double")).when(n == 2, F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), p))
    )


def edge_weight_pivot(edges: DataFrame, motion: DataFrame, kept: DataFrame) -> DataFrame:
    """``(cohort, roi_a, roi_b, weights)``: an edge's mean weight under every kept strategy.

    ``weights`` has one ``(strategy, weight)`` per strategy in the order of
    their names; the weight is NULL where no run of the cohort has the edge.
    A diagonal weight counts as 1/sqrt(2), as in the flattened matrices.
    """
    cohort = F.explode(F.when(F.col("include") == 1, F.array(F.lit("All"), F.lit("No_high_motion"))).otherwise(
        F.array(F.lit("All"))))
    members = motion.select("run", "strategy", cohort.alias("cohort"))
    weight = F.when(F.col("roi_a") == F.col("roi_b"), 1 / math.sqrt(2)).otherwise(F.col("weight"))
    means = (
        edges.select("run", "strategy", "roi_a", "roi_b", weight.alias("weight"))
        .join(members, ["run", "strategy"])
        .groupBy("cohort", "roi_a", "roi_b", "strategy").agg(F.avg("weight").alias("weight"))
        .groupBy("cohort", "roi_a", "roi_b")
        .agg(F.map_from_entries(F.collect_list(F.struct("strategy", "weight"))).alias("by_strategy"))
    )
    every = edges.select("roi_a", "roi_b").distinct().select(
        F.explode(F.array(F.lit("All"), F.lit("No_high_motion"))).alias("cohort"), "roi_a", "roi_b"
    )
    names = kept.agg(F.array_sort(F.collect_set("strategy")).alias("names"))
    weights = F.transform("names", lambda s: F.struct(
        s.alias("strategy"), F.try_element_at("by_strategy", s).alias("weight")))
    return every.join(means, ["cohort", "roi_a", "roi_b"], "left").crossJoin(F.broadcast(names)).select(
        "cohort", "roi_a", "roi_b", weights.alias("weights")
    )


def safe_corr(x: str, y: str) -> Column:
    """Pearson correlation as an aggregate; NULL when undefined (fewer than two
    rows or zero variance) instead of an error or NaN."""
    c = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(F.count(F.lit(1)) >= 2, F.when(~F.isnan(c), c))


def edge_stats(rows: DataFrame, keys) -> DataFrame:
    """Per group ``keys`` and edge: n, r, p, mean weight (diagonal scaled) and distance.

    ``rows`` holds ``(*keys, roi_a, roi_b, weight, mean_fd, distance)``, one row
    per run edge in the group.  Hash aggregation combines partial moments in
    each task, so an edge shared by many runs never gathers them in one place.
    """
    keys = list(keys)
    diag = F.col("roi_a") == F.col("roi_b")
    stats = rows.groupBy(*keys, "roi_a", "roi_b").agg(
        F.count(F.lit(1)).alias("n"),
        safe_corr("weight", "mean_fd").alias("r_raw"),
        F.avg(F.when(diag, F.col("weight") / F.lit(SQRT2)).otherwise(F.col("weight"))).alias("mean_weight"),
        F.first("distance").alias("distance"),
    )
    defined = F.col("r_raw").isNotNull() & ~diag & (F.col("n") >= 2)
    return stats.select(
        *keys, "roi_a", "roi_b", F.col("n").cast("long").alias("n"),
        F.when(defined, F.col("r_raw")).otherwise(F.lit(0.0)).alias("r"),
        F.when(defined, pearson_pvalue(F.col("r_raw"), F.col("n"))).alias("p"),
        "mean_weight", "distance",
    )


class QualityInputs:
    """Edge statistics per group and the map from groups to (strategy, cohort).

    With stand-in edges (the same for every strategy), groups are distinct
    cohort signatures; with cleaned edges, each (strategy, cohort) is a group.
    """

    def __init__(self, context: DataFrame, cohorts: DataFrame, per_strategy: bool = False):
        self.cohorts = cohorts
        if per_strategy:
            self.keys = ["strategy", "cohort"]
            self.groups = cohorts.groupBy("strategy", "cohort").agg(F.first("cleaned").alias("cleaned"))
            rows = context.join(cohorts.select("strategy", "run", "cohort"), ["strategy", "run"])
            self.stats = cut(edge_stats(rows, self.keys))
        else:
            self.keys = list(SIG)
            self.groups = cut(cohort_signatures(cohorts))
            members = signature_members(cohorts, self.groups)
            self.stats = cut(edge_stats(context.join(members, "run"), self.keys))

    def _to_strategies(self, per_group: DataFrame) -> DataFrame:
        if self.keys == ["strategy", "cohort"]:
            return per_group
        return self.groups.join(per_group, self.keys)

    def qcfc(self) -> DataFrame:
        return self._to_strategies(self.stats).select(
            "strategy", "cohort", "roi_a", "roi_b", "n", "r", "p", "mean_weight"
        )

    def pvalues(self) -> DataFrame:
        return self.qcfc().filter(F.col("p").isNotNull()).select("strategy", "cohort", "roi_a", "roi_b", "p")

    def significant(self) -> DataFrame:
        per = self.stats.groupBy(*self.keys).agg(
            (100.0 * F.count(F.when(F.col("p") < SIGNIFICANCE, 1)) / F.count(F.lit(1))).alias("perc_fc_fd_uncorr")
        )
        return self._to_strategies(per).select("strategy", "cohort", "perc_fc_fd_uncorr")

    def median(self) -> DataFrame:
        per = self.stats.groupBy(*self.keys).agg(F.median("r").alias("pearson_fc_fd"))
        return self._to_strategies(per).select("strategy", "cohort", "pearson_fc_fd")

    def approx_median(self, accuracy: int = 100000) -> DataFrame:
        """Median r per strategy and cohort from a bounded quantile sketch."""
        per = self.stats.groupBy(*self.keys).agg(
            F.count(F.lit(1)).cast("long").alias("n_edges"),
            F.percentile_approx("r", 0.5, accuracy).alias("pearson_fc_fd"),
        )
        return self._to_strategies(per).select("strategy", "cohort", "n_edges", "pearson_fc_fd")

    def distance_dependence(self) -> DataFrame:
        per = self.stats.groupBy(*self.keys).agg(safe_corr("r", "distance").alias("distance_dependence"))
        return self._to_strategies(per).select("strategy", "cohort", "distance_dependence")

    def spearman_distance_dependence(self) -> DataFrame:
        ranked = self.stats.select(*self.keys, "r", "distance")
        ranked = average_rank(ranked, self.keys, "r", "rank_r")
        ranked = average_rank(ranked, self.keys, "distance", "rank_d")
        per = ranked.groupBy(*self.keys).agg(safe_corr("rank_r", "rank_d").alias("distance_dependence"))
        return self._to_strategies(per).select("strategy", "cohort", "distance_dependence")

    def density(self, points: int = DENSITY_POINTS) -> DataFrame:
        """Density per group, computed once per distinct cohort and joined to strategies."""
        dens = kernel_density(self.stats.select(*self.keys, "mean_weight"), self.keys, points)
        sizes = self._to_strategies(self.stats.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n")))
        return scale_by_share(self._to_strategies(dens), sizes.select("strategy", "cohort", "n"))


def average_rank(df: DataFrame, keys, value: str, out: str) -> DataFrame:
    """Rank of ``value`` within ``keys`` (1 = smallest), ties sharing their mean rank.

    Ranks come from a count per distinct value and a running sum over the
    distinct values, so ties never need a second pass over the rows.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = counts.withColumn("_end", F.sum("_c").over(w)).select(
        *keys, value, ((F.col("_end") - F.col("_c") + 1 + F.col("_end")) / 2.0).alias(out)
    )
    return df.join(ranks, [*keys, value], "left")


def kernel_density(weights: DataFrame, keys, points: int = DENSITY_POINTS) -> DataFrame:
    """Unit-area Gaussian kernel density of ``mean_weight`` per group ``keys``.

    Bandwidth: sample SD x n^(-1/5); ``points`` grid points from min - 3h to
    max + 3h.  Each value meets the fixed grid only, so work is values x
    points; groups with zero or undefined bandwidth give no rows.
    Returns ``(*keys, n, g, x, density)``.
    """
    keys = list(keys)
    stats = weights.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("mean_weight").alias("sd"),
        F.min("mean_weight").alias("lo_v"), F.max("mean_weight").alias("hi_v"),
    )
    h = F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    stats = stats.select("*", h.alias("h")).filter(F.col("h").isNotNull() & ~F.isnan("h") & (F.col("h") > 0))
    lo = F.col("lo_v") - 3 * F.col("h")
    hi = F.col("hi_v") + 3 * F.col("h")
    grid = stats.select(
        *keys, "n", "h",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda g: lo + g * (hi - lo) / (points - 1))
        ).alias("g", "x"),
    )
    contrib = weights.select(*keys, "mean_weight").join(grid, keys).select(
        *keys, "g", "x", "n", "h",
        F.exp(-0.5 * F.pow((F.col("x") - F.col("mean_weight")) / F.col("h"), 2)).alias("k"),
    )
    dens = contrib.groupBy(*keys, "g", "x", "n", "h").agg(F.sum("k").alias("ksum"))
    return dens.select(
        *keys, F.col("n").cast("long").alias("n"), F.col("g").cast("int").alias("g"), "x",
        (F.col("ksum") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def scale_by_share(density: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``scaled``: density x the cohort's share of all values of its strategy.

    ``sizes`` is ``(strategy, cohort, n)`` for every group with values.
    """
    totals = sizes.groupBy("strategy").agg(F.sum("n").alias("n_strategy"))
    return density.join(totals, "strategy").select(
        "strategy", "cohort", "g", "x", "density",
        (F.col("density") * F.col("n") / F.col("n_strategy")).alias("scaled"),
    )


def edge_density(weights: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Kernel density of mean edge weights per strategy and cohort, unit-area and share-scaled."""
    sizes = weights.groupBy("strategy", "cohort").agg(F.count(F.lit(1)).alias("n"))
    return scale_by_share(kernel_density(weights, ["strategy", "cohort"], points), sizes)


def strategy_scorecard(strategies: DataFrame, cohorts: DataFrame, quality: QualityInputs,
                       dof: DataFrame) -> DataFrame:
    """Two rows per strategy (All, No_high_motion), empty cohorts included."""
    both = F.array(*[F.struct(F.lit(c).alias("cohort"), F.lit(c != "All").alias("cleaned")) for c in COHORT_ORDER])
    grid = strategies.select("strategy", F.inline(both))
    sizes = cohorts.groupBy("strategy", "cohort").agg(F.count(F.lit(1)).cast("long").alias("sub_no"))
    return (
        grid.join(sizes, ["strategy", "cohort"], "left")
        .join(quality.significant(), ["strategy", "cohort"], "left")
        .join(quality.median(), ["strategy", "cohort"], "left")
        .join(quality.distance_dependence(), ["strategy", "cohort"], "left")
        .join(dof.select("strategy", "tdof_loss"), "strategy", "left")
        .select(
            "strategy", "cohort", "cleaned", F.coalesce("sub_no", F.lit(0)).cast("long").alias("sub_no"),
            "perc_fc_fd_uncorr", "pearson_fc_fd", "distance_dependence", "tdof_loss",
        )
    )


RANKED_METRICS = {
    "rank_significant": "perc_fc_fd_uncorr", "rank_median": "pearson_fc_fd",
    "rank_distance": "distance_dependence", "rank_dof": "tdof_loss",
}
# Metrics that differ by less than this many decimals count as equal.
RANK_DECIMALS = 6


def rank_strategies(scorecard: DataFrame) -> DataFrame:
    """Each strategy's rank by every metric within its cohort; 1 is the metric nearest to zero.

    Equal metrics share a rank.  An undefined metric has none and doesn't
    count for the others.
    """
    ranks = []
    for name, metric in RANKED_METRICS.items():
        size = F.round(F.abs(F.col(metric)), RANK_DECIMALS)
        order = Window.partitionBy("cohort").orderBy(size.asc_nulls_last())
        ranks.append(F.when(F.col(metric).isNotNull(), F.rank().over(order)).cast("int").alias(name))
    return scorecard.select("strategy", "cohort", *ranks)
