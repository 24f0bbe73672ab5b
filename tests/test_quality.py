"""QC-FC statistics: p-values, ranks, density, matrix round trips, shrinkage."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stillwater.operators import quality as Q
from stillwater.operators import regions as R


def _t_two_sided_p(r: float, n: int) -> float:
    """Brute-force p by numerically integrating the Student t density."""
    nu = n - 2
    t = abs(r) * math.sqrt(nu / (1 - r * r))
    xs = np.linspace(0, t, 200001)
    coef = math.gamma((nu + 1) / 2) / (math.sqrt(nu * math.pi) * math.gamma(nu / 2))
    dens = coef * (1 + xs * xs / nu) ** (-(nu + 1) / 2)
    return 1 - 2 * np.trapezoid(dens, xs)


def test_pvalue_known_values(spark):
    df = spark.createDataFrame(
        [(0.8, 4), (0.8, 5), (0.5, 10), (0.3, 2), (0.3, 1), (None, 10), (-0.5, 10), (0.2, 3)], "r double, n long"
    )
    got = [row[0] for row in df.select(Q.pearson_pvalue(F.col("r"), F.col("n"))).collect()]
    assert got[0] == pytest.approx(0.2, abs=1e-9)
    assert got[1] == pytest.approx(0.104088, abs=1e-6)
    assert got[2] == pytest.approx(0.141113, abs=1e-6)
    assert got[3] == 1.0
    assert got[4] is None and got[5] is None
    assert got[6] == pytest.approx(got[2])
    assert got[7] == pytest.approx(_t_two_sided_p(0.2, 3), abs=1e-6)


@pytest.mark.parametrize("n", [6, 7, 30, 101])
def test_pvalue_matches_integration(spark, n):
    rs = [0.05, 0.3, 0.77]
    df = spark.createDataFrame([(r, n) for r in rs], "r double, n long")
    got = [row[0] for row in df.select(Q.pearson_pvalue(F.col("r"), F.col("n"))).collect()]
    for r, p in zip(rs, got):
        assert p == pytest.approx(_t_two_sided_p(r, n), abs=1e-6)


def _finite_series_p(r, n):
    """The t distribution's finite series with all its terms, summed without rounding errors."""
    nu, s, c = n - 2, abs(r), 1 - r * r
    even = nu % 2 == 0
    term, terms = 1.0, []
    for k in range(nu // 2 if even else (nu - 1) // 2):
        if k:
            term *= c * ((2 * k - 1) / (2 * k) if even else 2 * k / (2 * k + 1))
        terms.append(term)
    total = math.fsum(terms)
    return 1 - s * total if even else 1 - 2 / math.pi * (math.asin(s) + s * math.sqrt(c) * total)


def test_pvalue_of_many_runs_equals_the_full_series(spark):
    rows = [(r, n) for n in (202, 203, 204, 500, 5001) for r in (0.0, 1e-9, 0.01, -0.03, 0.1, 0.17, 0.1733, 0.5, 0.97, 1.0)]
    df = spark.createDataFrame(rows, "r double, n long")
    got = df.select("r", "n", Q.pearson_pvalue(F.col("r"), F.col("n")).alias("p")).collect()
    assert max(abs(row.p - _finite_series_p(row.r, row.n)) for row in got) < 1e-12
    assert all(row.p > 0 for row in got if row.r == 0.5 and row.n < 1000)  # tiny, but not lost


def test_average_rank_ties(spark):
    vals = [3.0, 1.0, 3.0, 2.0, 3.0, 5.0]
    df = spark.createDataFrame([("g", v) for v in vals] + [("h", 1.0)], "k string, v double")
    out = Q.average_rank(df, ["k"], "v", "rk").filter("k = 'g'").toPandas()
    expect = pd.Series(vals).rank(method="average")
    got = out.sort_values("v")["rk"].to_numpy()
    assert np.allclose(np.sort(got), np.sort(expect.to_numpy()))


def test_edge_density_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(0.3, 0.1, size=40)
    b = rng.normal(0.1, 0.2, size=25)
    rows = [("s", "All", float(v)) for v in a] + [("s", "No_high_motion", float(v)) for v in b]
    rows += [("flat", "All", 0.5), ("flat", "All", 0.5)]  # made-up group with zero bandwidth
    df = spark.createDataFrame(rows, "strategy string, cohort string, mean_weight double")
    out = Q.edge_density(df).toPandas()
    assert set(out["strategy"]) == {"s"}
    for cohort, v in (("All", a), ("No_high_motion", b)):
        part = out[out.cohort == cohort].sort_values("g")
        h = v.std(ddof=1) * len(v) ** (-0.2)
        xs = np.linspace(v.min() - 3 * h, v.max() + 3 * h, 200)
        dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        assert np.allclose(part["x"], xs)
        assert np.allclose(part["density"], dens)
        assert np.allclose(part["scaled"], dens * len(v) / (len(a) + len(b)))


def test_matrix_round_trip(spark):
    m = np.array([[0.0, 2.0, 3.0], [2.0, 0.5, 4.0], [3.0, 4.0, 1.0]])
    rows = [("m", i, m[i].tolist()) for i in range(3)] + [("m", 1, m[1].tolist())]  # a repeated row
    df = spark.createDataFrame(rows, "path string, row int, values array<double>")
    edges = Q.matrix_to_edges(df).toPandas().sort_values("edge_idx")
    assert edges["edge_idx"].tolist() == list(range(6))
    assert edges["value"].tolist()[2] == pytest.approx(0.5 / math.sqrt(2))
    back = Q.edges_to_matrix(Q.matrix_to_edges(df)).toPandas().sort_values("row")
    assert np.allclose(np.stack(back["values"].to_numpy()), m)


def test_shrunk_correlation_hand_values():
    cols = [np.array([1, 2, 3, 4, 5, 6.0]), np.array([2, 1, 4, 3, 6, 5.0]), np.array([6, 5, 3, 4, 1, 2.0])]
    z = np.stack([(c - c.mean()) / c.std() for c in cols], axis=1)
    w, delta = R.shrunk_correlation(z)
    assert delta == pytest.approx(0.189093, abs=1e-6)
    assert w[1, 0] == pytest.approx(0.671895, abs=1e-6)
    assert w[2, 0] == pytest.approx(-0.718232, abs=1e-6)
    assert w[2, 1] == pytest.approx(-0.764570, abs=1e-6)
    assert np.allclose(np.diag(w), 1.0)


def _cohort_rows():
    # Invented runs: four runs, two strategies sharing the All cohort.
    return [
        ("A", "r1", "All", False), ("A", "r2", "All", False), ("A", "r3", "All", False), ("A", "r4", "All", False),
        ("B", "r1", "All", False), ("B", "r2", "All", False), ("B", "r3", "All", False), ("B", "r4", "All", False),
        ("A", "r1", "No_high_motion", True), ("A", "r2", "No_high_motion", True), ("A", "r3", "No_high_motion", True),
        ("B", "r1", "No_high_motion", True),
    ]


def test_qcfc_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    runs = ["r1", "r2", "r3", "r4"]
    fd = dict(zip(runs, [0.1, 0.3, 0.2, 0.5]))
    ctx = []
    for run in runs:
        for a in (1, 2, 3):
            for b in range(1, a + 1):
                w = 1.0 if a == b else float(rng.normal())
                ctx.append((run, a, b, w, fd[run], float(a + b)))
    context = spark.createDataFrame(ctx, "run string, roi_a int, roi_b int, weight double, mean_fd double, distance double")
    cohorts = spark.createDataFrame(_cohort_rows(), "strategy string, run string, cohort string, cleaned boolean")
    q = Q.QualityInputs(context, cohorts)
    got = q.qcfc().toPandas()
    cdf = pd.DataFrame(ctx, columns=["run", "roi_a", "roi_b", "weight", "mean_fd", "distance"])
    for (s, c), members in pd.DataFrame(_cohort_rows(), columns=["s", "run", "c", "cl"]).groupby(["s", "c"]):
        sub = cdf[cdf.run.isin(members.run)]
        for (a, b), e in sub.groupby(["roi_a", "roi_b"]):
            row = got[(got.strategy == s) & (got.cohort == c) & (got.roi_a == a) & (got.roi_b == b)].iloc[0]
            assert row.n == len(e)
            if a == b or len(e) < 2:
                assert row.r == 0.0 and pd.isna(row.p)
            else:
                assert row.r == pytest.approx(np.corrcoef(e.weight, e.mean_fd)[0, 1])
            mw = (e.weight / math.sqrt(2)).mean() if a == b else e.weight.mean()
            assert row.mean_weight == pytest.approx(mw)
    med = q.median().toPandas().set_index(["strategy", "cohort"])
    for (s, c), part in got.groupby(["strategy", "cohort"]):
        assert med.loc[(s, c), "pearson_fc_fd"] == pytest.approx(part.r.median())
    sig = q.significant().toPandas().set_index(["strategy", "cohort"])
    for (s, c), part in got.groupby(["strategy", "cohort"]):
        assert sig.loc[(s, c), "perc_fc_fd_uncorr"] == pytest.approx(100 * (part.p < 0.05).mean())
