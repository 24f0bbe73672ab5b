"""Time series held as ``array<double>`` columns: detrending and z-scoring.

These run inside the JVM (higher-order array functions), so per-series
detrending and z-scoring need no Python worker and no shuffle.

Per-series scalars (mean, slope, SD) are bound through the ``finish`` lambda
of ``aggregate``, which runs once per row; the element-wise ``transform``
inside it refers to them as lambda variables.  Writing the scalar as a
separate column is not enough: the optimizer may inline it back into the
element lambda, where it would be recomputed for every element (O(T^2)).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A series is flat when its SD is at most this fraction of its scale.
FLAT_TOLERANCE = 1e-10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def array_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def has_null(arr: Column) -> Column:
    return F.exists(arr, lambda x: x.isNull())


def max_abs(values) -> Column:
    return F.aggregate(_col(values), F.lit(0.0), lambda acc, x: F.greatest(acc, F.abs(x)))


def detrend(values) -> Column:
    """``values`` minus its least-squares line over t = 0..T-1.

    NULL when the series is NULL or holds a NULL; a constant series gives
    exact zeros.
    """
    y = _col(values)
    init = F.struct(
        F.lit(0).cast("long").alias("i"), F.lit(0.0).alias("sy"), F.lit(0.0).alias("sty")
    )

    def merge(acc, v):
        return F.struct(
            (acc["i"] + 1).alias("i"), (acc["sy"] + v).alias("sy"), (acc["sty"] + acc["i"] * v).alias("sty")
        )

    def finish(acc):
        n = acc["i"].cast("double")
        tbar = (n - 1) / 2
        stt = n * (n * n - 1) / 12
        mean = acc["sy"] / n
        slope = F.when(stt > 0, (acc["sty"] - tbar * acc["sy"]) / stt).otherwise(F.lit(0.0))
        return F.transform(y, lambda v, t: v - mean - slope * (t - tbar))

    resid = F.aggregate(y, init, merge, finish)
    zeros = F.transform(y, lambda v: F.lit(0.0))
    return (
        F.when(y.isNull() | has_null(y), F.lit(None))
        .when(F.size(y) == 0, y)
        .when(F.array_max(y) == F.array_min(y), zeros)
        .otherwise(resid)
    )


def standardize(values, scale_of=None) -> Column:
    """Z-score with the population SD; flat series become zeros.

    A series is flat when ``sd <= 1e-10 * max(1, max|s|)`` with ``s`` the
    series ``scale_of`` (default: the input itself).  NULL stays NULL.
    """
    x = _col(values)
    ref = _col(scale_of) if scale_of is not None else x
    init = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total"))

    def with_mean(acc):
        n = acc["n"].cast("double")
        mean = acc["total"] / n

        def with_ss(ss):
            sd = F.sqrt(ss / n)

            def with_scale(scale):
                return F.when(sd <= F.lit(FLAT_TOLERANCE) * scale, F.transform(x, lambda v: F.lit(0.0))).otherwise(
                    F.transform(x, lambda v: (v - mean) / sd)
                )

            return F.aggregate(ref, F.lit(1.0), lambda a, v: F.greatest(a, F.abs(v)), with_scale)

        return F.aggregate(x, F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean), with_ss)

    value = F.aggregate(
        x, init, lambda a, v: F.struct((a["n"] + 1).alias("n"), (a["total"] + v).alias("total")), with_mean
    )
    return F.when(x.isNull(), F.lit(None)).when(F.size(x) == 0, x).otherwise(value)


def dot(a, b) -> Column:
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def fill_null(values, fill: float = 0.0) -> Column:
    return F.transform(_col(values), lambda v: F.coalesce(v, F.lit(fill)))


def with_cleaned(df: DataFrame, src: str, out: str) -> DataFrame:
    """Add ``out`` = z-scored, detrended ``src`` (flatness judged on ``src``).

    Each array is its own projection: ``src`` and the detrended series are
    referenced several times by the next step, so the optimizer keeps them as
    computed columns instead of rebuilding them for every reference.
    """
    staged = df.select("*", detrend(src).alias("_detrended"))
    return staged.select("*", standardize("_detrended", scale_of=src).alias(out)).drop("_detrended")
