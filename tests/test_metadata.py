"""Inherited sidecars, published outputs, lost regions, distances and ranks against plain loops."""

from __future__ import annotations

import json
import random
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from stillwater.operators import catalog, metadata, quality, regions


def tokens(name):
    return {t for t in name.split("/")[-1].split("_")[:-1] if "-" in t}


def plain_metadata(run, sidecars):
    """The applying sidecars from the nearest to the furthest, asked field by field."""
    above = ["/".join(run.split("/")[:n]) for n in range(len(run.split("/")))]
    apply = []
    for path, doc in sidecars.items():
        folder = path.rpartition("/")[0]
        if isinstance(doc, dict) and folder in above and tokens(path) <= tokens(run):
            apply.append((-above.index(folder), -len(tokens(path)), path, doc))
    out = []
    for field in ("TaskName", "RepetitionTime"):
        value = source = None
        for *_, path, doc in sorted(apply, key=lambda a: a[:3]):
            found = doc.get(field)
            if field == "RepetitionTime":
                try:
                    found = None if isinstance(found, bool) or found is None else float(found)
                except (TypeError, ValueError):
                    found = None
            elif not isinstance(found, str):
                found = None
            if found is not None:
                value, source = found, path
                break
        out += [value, source]
    return tuple(out)


def test_inherited_sidecars(spark):
    rng = random.Random(6)
    parts = ["sub-1", "sub-2", "ses-a", "task-rest", "task-Rest", "run-1", "acq-x.5"]
    places = ["", "d", "d/e", "d/e/f", "other"]
    name = lambda end: "_".join([*rng.sample(parts, rng.randrange(5)), end])
    runs = {f"{place}/{name('bold.nii.gz')}".lstrip("/") for place in places for _ in range(12)}
    values = [None, 2, 2.5, "3.5", "slow", True, [1]]
    docs = {}
    for place in places:
        for _ in range(15):
            doc = {k: v for k, v in (("TaskName", rng.choice(["rest", " Rest", None, 4])),
                                     ("RepetitionTime", rng.choice(values))) if rng.random() < 0.7}
            docs[f"{place}/{name('bold.json')}".lstrip("/")] = rng.choice([doc, doc, doc, doc, [doc]])
    rows = [(path, datetime(2026, 1, 2), json.dumps(doc)) for path, doc in docs.items()]
    rows += [(path, datetime(2026, 1, 1), '{"RepetitionTime": 99}') for path in docs]  # older versions
    rows += [("notbold.json", datetime(2026, 1, 1), '{"RepetitionTime": 99}'), ("d/bold.json", datetime(2025, 1, 1), "{")]
    docs.setdefault("d/bold.json", None)
    texts = spark.createDataFrame(rows, "path string, modified timestamp, body string")
    found = metadata.run_metadata(spark.createDataFrame([(r,) for r in runs], "path string"), texts).collect()
    got = {r.path: tuple(r)[1:] for r in found}
    assert len(found) == len(runs)
    assert got == {run: plain_metadata(run, docs) for run in runs}
    assert sum(v[2] is not None for v in got.values()) > 20


def test_output_inventory(spark):
    folder = "derivatives/denoise/sub-1/"
    files = {
        folder + "ses-a/x_bold_denoised_pipeline-A_b.nii.gz": ("image", "A_b", "d/x_bold.nii.gz", False),
        folder + "ses-a/x_conf_prep_pipeline-A_b.tsv": ("design", "A_b", "d/x_bold.nii.gz", False),
        folder + "ses-a/x_bold_prep_pipeline-gone.tsv": ("design", "gone", "d/x_bold.nii.gz", True),
        folder + "ses-a/x_conf_denoised_pipeline-A_b.nii.gz": ("image", "A_b", None, True),
        folder + "x_bold_denoised_pipeline-A_b.nii.gz": ("image", "A_b", None, True),
        folder + "ses-a/x_bold_denoised_pipeline-A_b_conn_mat.npy": ("matrix", "A_b", "d/x_bold.nii.gz", False),
        folder + "ses-a/x_bold_conn_mat.npy": ("matrix", None, "d/x_bold.nii.gz", False),
        folder + "ses-a/x_denoised_pipeline-A_denoised_pipeline-b.nii.gz": ("image", "A_denoised_pipeline-b", None, True),
        folder + "ses-a/notes.tsv": None,
        "derivatives/other/sub-1/ses-a/x_bold_conn_mat.npy": None,
    }
    listing = spark.createDataFrame([(path,) for path in files], "path string")
    runs = spark.createDataFrame(
        [("e/x_bold.nii.gz", "1", "a", None), ("d/x_bold.nii.gz", "1", "a", "d/x_conf.tsv")],
        "path string, subject string, session string, confounds_tsv string",
    )
    kept = spark.createDataFrame([("A_b",)], "strategy string")
    got = {r.path: tuple(r)[1:] for r in catalog.output_inventory(listing, runs, kept).collect()}
    assert got == {path: found for path, found in files.items() if found}


def test_lost_regions_and_distances(spark):
    grid = lambda scale: [scale, 0.0, 0.0, 5.0, 0.0, -scale, 0.0, 0.0, 0.0, 0.0, scale, 1.0, 0.0, 0.0, 0.0, 1.0]
    labels = [0.0, 7.0, 7.0, 2.0, 2.0, 9.0, 0.0, 9.0]  # 2 x 2 x 2 voxels
    atlas = spark.createDataFrame([("a", 2, 2, 2, grid(2.0), labels)],
                                  'atlas string, anx int, `any` int, anz int, a_affine array<double>, a_labels array<double>')
    volumes = spark.createDataFrame([("same", 2, 2, 2, grid(2.0)), ("coarse", 1, 1, 1, grid(4.0)), ("also", 1, 1, 1, grid(4.0))],
                                    "path string, nx int, ny int, nz int, affine array<double>")
    lost = {tuple(r) for r in regions.lost_regions(volumes, atlas).collect()}
    assert lost == {(run, roi, 2) for run in ("coarse", "also") for roi in (2, 7, 9)}
    got = {(r.roi_a, r.roi_b): r.distance for r in regions.atlas_distances(atlas).collect()}
    centres = {7: (5, -1, 2), 2: (6, -1, 2), 9: (7, -1, 3)}
    assert got.keys() == {(a, b) for a in centres for b in centres if a >= b}
    for (a, b), distance in got.items():
        assert np.isclose(distance, np.linalg.norm(np.subtract(centres[a], centres[b])))


def test_ranks(spark):
    card = spark.createDataFrame(
        [("s", "All", 3.0, -0.2, None, 5.0), ("t", "All", 1.0, 0.2000000001, -0.1, 5.0), ("u", "All", 2.0, 0.1, 0.4, 9.0),
         ("s", "No_high_motion", 9.0, None, None, 5.0)],
        "strategy string, cohort string, perc_fc_fd_uncorr double, pearson_fc_fd double, distance_dependence double, tdof_loss double",
    )
    got = {(r.strategy, r.cohort): tuple(r)[2:] for r in quality.rank_strategies(card).collect()}
    assert got == {("s", "All"): (3, 2, None, 1), ("t", "All"): (1, 2, 1, 1), ("u", "All"): (2, 1, 2, 3),
                   ("s", "No_high_motion"): (1, None, None, 1)}
