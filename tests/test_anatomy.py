"""Cubic spline resampling kernels and nearest-voxel geometry."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stillwater.functions import geometry as G
from stillwater.operators import anatomy as A


def test_spline_interpolates_grid_values():
    rng = np.random.default_rng(1)
    vol = rng.normal(size=(6, 7, 5))
    coef = A.spline_coefficients(vol)
    ii, jj, kk = np.meshgrid(*[np.arange(s) for s in vol.shape], indexing="ij")
    coords = np.stack([ii.ravel(), jj.ravel(), kk.ravel()]).astype(float)
    assert np.allclose(A.cubic_sample(coef, coords), vol.ravel(), atol=1e-8)


def test_spline_reproduces_smooth_field_inside():
    x, y, z = np.meshgrid(np.arange(30.0), np.arange(30.0), np.arange(30.0), indexing="ij")
    vol = 0.3 * x - 0.2 * y + 0.1 * z + 0.01 * x * y
    coef = A.spline_coefficients(vol)
    pts = np.array([[15.5, 14.25, 14.75], [13.3, 15.1, 15.9]]).T
    expect = 0.3 * pts[0] - 0.2 * pts[1] + 0.1 * pts[2] + 0.01 * pts[0] * pts[1]
    assert np.allclose(A.cubic_sample(coef, pts), expect, atol=1e-6)


def test_points_outside_grid_are_zero():
    coef = A.spline_coefficients(np.ones((4, 4, 4)))
    pts = np.array([[-1.5, 0.0, 0.0], [2.0, 5.2, 1.0]]).T
    assert np.allclose(A.cubic_sample(coef, pts), 0.0)


def test_weights_add_up_to_the_sum_of_the_spline():
    rng = np.random.default_rng(4)
    for shape in ((6, 7, 5), (1, 4, 2)):
        vol = rng.normal(size=shape)
        coords = rng.uniform(-1, np.array(shape), size=(50, 3)).T
        want = A.cubic_sample(A.spline_coefficients(vol), coords).sum()
        assert np.isclose((A.spline_weights(shape, coords) * vol).sum(), want)


def test_tissue_signals_are_means_of_the_resampled_image(spark, small_study):
    """Every AROMA frame is resampled in full and averaged over masks read voxel by voxel."""
    from stillwater.plans import jobs

    study = jobs.StudyJobs(spark, small_study)
    got = {(r.run, r.name, r.t): r.value for r in study.tissue.collect()}
    headers = {r.path: r for r in study.study.image_headers.collect()}
    atlas = study.atlas.first()
    template = np.reshape(atlas.a_affine, (4, 4))
    resampled = {(r.path, r.frame): np.array(r.data) for r in jobs.resample_continuous(spark, small_study).collect()}
    runs = [r for r in study.catalog.collect() if any(path == r.aroma for path, _ in resampled)]
    assert runs and got
    wanted = {}
    for run in runs:
        for name, path, low, high in (("csf", run.segmentation, 2.5, 3.5), ("white_matter", run.segmentation, 1.5, 2.5),
                                      ("global_signal", run.mask, 0.5, 9)):
            if path is None or path not in headers:
                continue
            h = headers[path]
            labels = np.array(study.study.image_frames.filter(F.col("path") == path).first().data)
            to_mask = np.linalg.inv(np.reshape(h.affine, (4, 4))) @ template
            chosen = []
            for v, ijk in enumerate(np.ndindex(atlas.anx, atlas.any, atlas.anz)):
                i, j, k = (int(np.floor(c + 0.5)) for c in (to_mask @ [*ijk, 1])[:3])
                if 0 <= i < h.shape[0] and 0 <= j < h.shape[1] and 0 <= k < h.shape[2]:
                    if low <= labels[(i * h.shape[1] + j) * h.shape[2] + k] <= high:
                        chosen.append(v)
            if chosen:
                wanted |= {(run.path, name, t): data[chosen].mean() for (p, t), data in resampled.items() if p == run.aroma}
    assert got.keys() == wanted.keys()
    assert np.allclose([got[k] for k in wanted], list(wanted.values()), rtol=1e-9)


def test_inverse_affine_round_trip(spark):
    aff = [2.0, 0.1, 0.0, -19.0, 0.0, -2.0, 0.3, 23.0, 0.0, 0.0, 2.5, -19.0, 0.0, 0.0, 0.0, 1.0]
    df = spark.createDataFrame([(aff,)], "a array<double>")
    (inv,), = df.select(G.inverse_affine(F.col("a"))).collect()
    assert np.allclose(np.asarray(inv).reshape(4, 4), np.linalg.inv(np.asarray(aff).reshape(4, 4)))


def test_nearest_rounds_half_up(spark):
    df = spark.createDataFrame([(0.5,), (-0.5,), (1.49,), (-1.51,)], "c double")
    got = [r[0] for r in df.select(G.nearest(F.col("c"))).collect()]
    assert got == [1, 0, 1, -2]


def test_frames_of_one_grid_share_their_weights(monkeypatch):
    together = []
    resample = A.resample_volumes
    monkeypatch.setattr(A, "resample_volumes", lambda src, *grid: together.append(src.shape[3]) or resample(src, *grid))
    monkeypatch.setattr(A, "RESAMPLED_TOGETHER", 4 * 5 * 6 * 3)
    volumes = np.random.default_rng(3).normal(size=(5, 3, 4, 5))
    affine = np.diag([2.0, 2.0, 2.0, 1.0]).ravel()
    turned = np.array([[1.6, -1.2, 0, 0.5], [1.2, 1.6, 0, -0.5], [0, 0, 1.5, 0], [0, 0, 0, 1]]).ravel()
    batch = pd.DataFrame({
        "path": list("abcde"), "frame": range(5), "data": list(volumes.reshape(5, -1)), "nx": 3, "ny": 4, "nz": 5,
        "affine": [affine, affine, turned, affine, affine], "tnx": 4, "tny": 5, "tnz": 6, "t_affine": [np.eye(4).ravel()] * 5,
    })
    found = pd.concat(A._resample_batches(iter([batch]))).set_index("frame")
    assert sorted(together) == [1, 1, 3]
    for row in batch.itertuples():
        coords = (np.linalg.inv(row.affine.reshape(4, 4)) @ A.template_points((4, 5, 6)))[:3]
        assert found.path[row.frame] == row.path
        assert np.allclose(found.data[row.frame], A.cubic_sample(A.spline_coefficients(volumes[row.frame]), coords))
