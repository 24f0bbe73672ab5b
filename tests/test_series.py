"""Detrending and z-scoring of array series against hand-worked values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stillwater.functions import series as S


def _run(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "y array<double>")
    out = df.select(S.detrend("y").alias("d")).select("d", S.standardize("d").alias("z")).collect()
    return [(r["d"], r["z"]) for r in out]


def test_detrend_matches_hand_values(spark):
    (d, _), = _run(spark, [[1.0, 3.0, 2.0, 6.0, 4.0, 8.0]])
    assert np.allclose(d, [0, 0.8, -1.4, 1.4, -1.8, 1.0])


def test_standardize_residual(spark):
    resid = [0.4375, 0.1875, -0.4375, 0.0, -1.625, 1.4375]
    df = spark.createDataFrame([(resid,)], "y array<double>")
    (z,), = df.select(S.standardize("y")).collect()
    assert np.allclose(z, [0.473377, 0.202876, -0.473377, 0, -1.758256, 1.555380], atol=1e-6)


def test_constant_null_and_empty_series(spark):
    out = _run(spark, [[2.0, 2.0, 2.0], None, [1.0, None, 2.0], []])
    assert out[0] == ([0.0, 0.0, 0.0], [0.0, 0.0, 0.0])
    assert out[1] == (None, None)
    assert out[2] == (None, None)
    assert out[3] == ([], [])


def test_nearly_flat_series_is_zero_relative_to_scale(spark):
    base = 1e6
    y = [base + 1e-7 * (i % 2) for i in range(10)]
    df = spark.createDataFrame([(y,)], "y array<double>")
    (z,), = df.select(S.standardize(S.detrend("y"), scale_of="y")).collect()
    assert all(v == 0.0 for v in z)


def test_two_frames_detrend_to_zero(spark):
    (d, z), = _run(spark, [[1.0, 5.0]])
    assert np.allclose(d, 0) and z == [0.0, 0.0]


@pytest.mark.parametrize("length", [3, 7, 40])
def test_matches_numpy(spark, length):
    rng = np.random.default_rng(length)
    y = rng.normal(size=length) + np.arange(length) * 0.3
    (d, z), = _run(spark, [y.tolist()])
    t = np.arange(length)
    slope, icpt = np.polyfit(t, y, 1)
    expect = y - (icpt + slope * t)
    assert np.allclose(d, expect, atol=1e-9)
    ez = (expect - expect.mean()) / expect.std()
    assert np.allclose(z, ez, atol=1e-9)
