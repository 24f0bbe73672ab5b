"""Region signals and connectivity against a NumPy computation over the raw tables."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stillwater.functions import cleaning as C
from stillwater.operators import regions as R
from stillwater.sources.tables import Study


def _numpy_regions(folder):
    heads = pd.read_parquet(os.path.join(folder, "image_headers.parquet"))
    frames = pd.read_parquet(os.path.join(folder, "image_frames.parquet"))
    atlas_row = heads[heads.path.str.contains("atlas") & heads.path.str.endswith("_dseg.nii.gz")
                      & ~heads.path.str.contains("/anat/")].sort_values("path").iloc[0]
    atlas = np.asarray(frames[(frames.path == atlas_row.path) & (frames.frame == 0)].iloc[0].data).astype(int)
    a_aff = np.asarray(atlas_row.affine).reshape(4, 4)
    anx, any_, anz = atlas_row["shape"][:3]
    out = {}
    for h in heads[heads.path.str.contains("desc-preproc_bold")].itertuples():
        nx, ny, nz, nt = h.shape
        f = frames[frames.path == h.path].drop_duplicates("frame").sort_values("frame")
        if f.frame.tolist() != list(range(nt)) or any(len(d) != nx * ny * nz for d in f.data):
            continue
        data = np.stack([np.asarray(d, dtype=float) for d in f.data])
        if h.scl_slope != 0 and np.isfinite(h.scl_slope):
            data = data * h.scl_slope + h.scl_inter
        good = ~np.isnan(data).any(axis=0)
        v = np.arange(nx * ny * nz)
        ijk = np.stack([v // (ny * nz), (v // nz) % ny, v % nz, np.ones_like(v)])
        mm = np.asarray(h.affine).reshape(4, 4) @ ijk
        a = np.floor(np.linalg.inv(a_aff) @ mm + 0.5).astype(int)[:3]
        inside = (a[0] >= 0) & (a[0] < anx) & (a[1] >= 0) & (a[1] < any_) & (a[2] >= 0) & (a[2] < anz)
        lab = np.zeros(len(v), dtype=int)
        lab[inside] = atlas[(a[0][inside] * any_ + a[1][inside]) * anz + a[2][inside]]
        lab[~good] = 0
        for roi in sorted(set(lab) - {0}):
            raw = data[:, lab == roi].mean(axis=1)
            d = C.detrend_rows(raw[None, :])
            z = C.zscore_rows(d, scale_of=raw[None, :])[0]
            out[(h.path, roi)] = (int((lab == roi).sum()), z)
    return out


def test_region_signals_match_numpy(spark, small_study):
    s = Study(spark, small_study)
    got = R.region_signals(s.image_headers, s.image_frames).toPandas()
    expect = _numpy_regions(small_study)
    assert len(got) == len(expect) and len(got) > 0
    for row in got.itertuples():
        n, z = expect[(row.run, row.roi)]
        assert row.n_voxels == n
        assert np.allclose(row.values, z, atol=1e-8)


def test_connectivity_matches_numpy(spark, small_study):
    s = Study(spark, small_study)
    signals = R.region_signals(s.image_headers, s.image_frames)
    edges = R.connectivity(signals).toPandas()
    sig = signals.toPandas()
    for run, part in sig.groupby("run"):
        part = part.sort_values("roi")
        z = np.stack(part["values"].to_list(), axis=1)
        w, delta = R.shrunk_correlation(z)
        e = edges[edges.run == run]
        assert len(e) == len(part) * (len(part) + 1) // 2
        rois = part.roi.to_list()
        for r in e.sample(50, random_state=0).itertuples():
            assert r.weight == pytest.approx(w[rois.index(r.roi_a), rois.index(r.roi_b)], abs=1e-9)
            assert r.delta == pytest.approx(delta)


def test_region_sums_in_cleaning_task_equal_explode_path(spark, small_study):
    from stillwater.operators import denoise as dn
    from stillwater.plans import jobs

    j = jobs.StudyJobs(spark, small_study)
    s = j.study
    fused = dn.cleaned_region_series(j.images, j.atlas, j.plans(j.pair_reasons)).toPandas()
    separate = dn.cleaned_region_signals(j.cleaned, s.image_headers, s.image_frames).toPandas()
    merged = fused.merge(separate, on=["strategy", "run", "roi"])
    assert len(merged) == len(fused) == len(separate) > 0
    assert (merged.n_voxels_x == merged.n_voxels_y).all()
    for a, b in zip(merged.values_x, merged.values_y):
        assert np.allclose(a, b, atol=1e-8)


def test_voxels_missing_in_any_frame_leave_their_region(spark):
    from stillwater.operators import regions

    eye = [float(i % 5 == 0) for i in range(16)]
    nan = float("nan")
    frames = {"x_desc-preproc_bold.nii": [[1.0, nan, 3.0, 5.0], [2.0, 4.0, 6.0, nan]], "y_desc-preproc_bold.nii": [[1.0] * 4] * 2}
    headers = spark.createDataFrame(
        [(path, [1, 1, 4, 2], eye, [1.0] * 4, "float32", 0.0, 0.0) for path in frames],
        "path string, shape array<int>, affine array<double>, zooms array<double>, datatype string, scl_slope double, scl_inter double",
    )
    rows = [(path, t, data) for path, series in frames.items() for t, data in enumerate(series)]
    stored = spark.createDataFrame(rows, "path string, frame int, data array<float>")
    atlas = spark.createDataFrame([("a", 1, 1, 4, eye, [7.0, 7.0, 7.0, 2.0])],
                                  "atlas string, anx int, `any` int, anz int, a_affine array<double>, a_labels array<double>")
    scaled, labels = regions.region_inputs(headers, stored, atlas)
    assert {r.path[0]: r["labels"] for r in labels.collect()} == {"x": [7, 0, 7, 0], "y": [7, 7, 7, 2]}
    means = {(r.roi, r.frame): r.value for r in regions.region_frame_means(scaled, labels).collect() if r.path[0] == "x"}
    assert means == {(7, 0): 2.0, (7, 1): 4.0}


def test_more_runs_are_dealt_among_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(R, "RUNS_TOGETHER", 2)
    eye = [float(i % 5 == 0) for i in range(16)]
    paths = [f"{i}_desc-preproc_bold.nii" for i in range(40)]
    headers = spark.createDataFrame(
        [(path, [1, 1, 4, 3], eye, [1.0] * 4, "float32", 0.0, 0.0) for path in paths],
        "path string, shape array<int>, affine array<double>, zooms array<double>, datatype string, scl_slope double, scl_inter double",
    )
    rows = [(path, t, [float(t), float(t * t), 1.0 - t, 2.0]) for path in paths for t in range(3)]
    frames = spark.createDataFrame(rows, "path string, frame int, data array<float>")
    atlas = spark.createDataFrame([("a", 1, 1, 4, eye, [7.0, 7.0, 2.0, 2.0])],
                                  "atlas string, anx int, `any` int, anz int, a_affine array<double>, a_labels array<double>")
    edges = R.connectivity(R.region_signals(headers, frames, atlas))
    held = edges.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("run").alias("runs")).collect()
    assert sum(row.runs for row in held) == len(paths)  # a run's edges stay in one task
    assert len(held) > 8  # more tasks than the session's shuffles have by default
