"""Cleaning of voxel blocks that meet their run's plans in one task."""

import numpy as np
import pandas as pd

import pytest

from stillwater.functions import cleaning as C
from stillwater.operators import denoise as dn
from stillwater.operators import regions as reg
from stillwater.operators import signal as sig
from stillwater.sources import images

PLAN = "strategy string, path string, version string, tr double, high_pass double, low_pass double, " \
    "col_idx int, design array<double>"


def test_runs_without_a_plan_have_no_rows(spark):
    runs = ["a", "b", "c", "d", "e"]
    series = spark.createDataFrame(
        [(run, 0, 0, [1.0, 2.0, 4.0], "raw") for run in runs],
        "path string, block int, voxel int, values array<double>, version string",
    )
    plans = spark.createDataFrame([("none", "c", "raw", None, None, None, None, None)], PLAN)
    blocks = spark.createDataFrame([(run, 0) for run in runs], "path string, block int")
    cleaned = sig.clean_blocks(series, blocks, plans, filter_step=False, standardize_step=False)
    assert [row.path for row in cleaned.collect()] == ["c"]


def test_long_batches_are_smoothed_in_portions(monkeypatch):
    monkeypatch.setattr(sig, "SMOOTHED_TOGETHER", 100)
    volumes = np.random.default_rng(0).normal(size=(10, 2, 3, 4))
    batch = pd.DataFrame({"frame": range(10), "data": list(volumes.reshape(10, -1)), "nx": 2, "ny": 3, "nz": 4,
                          "sx": 4.0, "sy": 4.0, "sz": 4.0})
    parts = list(sig._smooth_batches(6.0)(iter([batch])))
    assert [len(part) for part in parts] == [4, 4, 2]
    whole = C.smooth_volumes(volumes, (4.0, 4.0, 4.0), 6.0).reshape(10, -1)
    assert np.allclose(np.stack(pd.concat(parts)["data"].to_list()), whole)


@pytest.mark.parametrize("blocks", [1, 3])
def test_connectivity_of_images_in_one_and_in_several_blocks(spark, monkeypatch, blocks):
    monkeypatch.setattr(images, "BLOCK_VALUES", 64 * 12 if blocks > 1 else 1 << 20)
    values = np.random.default_rng(1).normal(size=(12, 160)).astype("float32")
    labels = np.arange(160) % 4  # every region lies in every block
    eye = [float(i % 5 == 0) for i in range(16)]
    path = "x_desc-preproc_bold.nii"
    headers = spark.createDataFrame(
        [(path, [4, 5, 8, 12], eye, [1.0] * 4, "float32", 0.0, 0.0)],
        "path string, shape array<int>, affine array<double>, zooms array<double>, datatype string, scl_slope double, scl_inter double",
    )
    frames = spark.createDataFrame([(path, t, row.tolist()) for t, row in enumerate(values)],
                                   "path string, frame int, data array<float>")
    atlas = spark.createDataFrame([("a", 4, 5, 8, eye, labels.astype(float).tolist())],
                                  "atlas string, anx int, `any` int, anz int, a_affine array<double>, a_labels array<double>")
    plans = spark.createDataFrame([("none", path, dn.UNSMOOTHED, None, None, None, None, None)], PLAN)
    runs = sig.RunImages(headers, frames)
    assert runs.blocks().count() == blocks

    packed = dn.run_connectivity(runs, atlas, plans, filter_step=False)
    gathered = "hashpartitioning(strategy" in packed._jdf.queryExecution().toString()
    assert gathered == (blocks > 1)  # only parts of an image have to meet again
    edges = reg.unpacked_edges(packed).orderBy("roi_a", "roi_b").collect()
    cleaned = C.zscore_rows(C.detrend_rows(values.T.astype(float)))
    means = np.stack([cleaned[labels == roi].mean(axis=0) for roi in (1, 2, 3)])
    expected, delta = reg.shrunk_correlation(C.zscore_rows(C.detrend_rows(means)).T)
    assert [(e.roi_a, e.roi_b) for e in edges] == [(1, 1), (2, 1), (2, 2), (3, 1), (3, 2), (3, 3)]
    assert np.allclose([e.weight for e in edges], expected[np.tril_indices(3)])
    assert np.allclose([e.delta for e in edges], delta)


def test_small_images_are_cleaned_from_their_stored_frames(spark, monkeypatch):
    values = np.random.default_rng(2).normal(size=(12, 160)).round(2)
    values[3, 7] = np.nan
    path, affine = "x_desc-preproc_bold.nii", [4.0 if i % 5 == 0 else 0.0 for i in range(16)]
    headers = spark.createDataFrame(
        [(path, [4, 5, 8, 12], affine, [4.0] * 4, "float32", 2.0, 100.0)],
        "path string, shape array<int>, affine array<double>, zooms array<double>, datatype string, scl_slope double, scl_inter double",
    )
    stored = [(path, t, row.tolist()) for t, row in enumerate(values)]
    frames = spark.createDataFrame(stored[::-1] + stored[4:6], "path string, frame int, data array<float>")
    design = [float(t % 3) for t in range(12)]
    plans = spark.createDataFrame([("a", path, dn.SMOOTHED, None, None, None, 0, design),
                                   ("b", path, dn.UNSMOOTHED, None, None, None, None, None)], PLAN)
    runs = sig.RunImages(headers, frames)
    results = {}
    for blocks, size in ((1, 1 << 20), (3, 64 * 12)):
        monkeypatch.setattr(images, "BLOCK_VALUES", size)
        assert runs.blocks().count() == blocks
        cleaned = dn.denoise_runs(runs, plans)
        smoothed_first = "MapInPandas" in cleaned._jdf.queryExecution().toString()
        assert smoothed_first == (blocks > 1)  # smoothed frames are several times larger than stored ones
        results[blocks] = {(row.strategy, row.run, row.voxel): row["values"] for row in cleaned.collect()}
    assert len(results[1]) == 2 * 160 and results[1].keys() == results[3].keys()
    assert all(np.allclose(results[1][key], results[3][key]) for key in results[1])
