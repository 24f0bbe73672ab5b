"""Atlas regions: labels carried onto run grids, tissue masks, region signals
and per-run connectivity.

Labels depend only on a run's voxel grid (shape and affine), not on the run,
so they are computed once per distinct grid and joined by grid.  Region
signals are reduced frame by frame: every stored frame already holds the whole
volume, so one array of region means leaves it, and only ``regions x frames``
values per run are gathered.
The voxel time series are never transposed for this job.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwater.functions import cleaning as C
from stillwater.functions import geometry as G
from stillwater.functions import series as S
from stillwater.sources import images

PREPROC_MARK = "desc-preproc_bold"
GRID_COLUMNS = ["nx", "ny", "nz", "affine"]
# Runs whose signals and edges one task works out, and bytes of frames that it gets (at least one run's).
RUNS_TOGETHER = 16
FRAMES_TOGETHER = 32 << 20
# Segmentation bands, bounds included: label 2 is white matter, 3 is CSF.
TISSUE_BANDS = (("WM", 1.5, 2.5), ("CSF", 2.5, 3.5))


def atlas_predicate() -> Column:
    """The study atlas: a label image outside any subject's anat folder."""
    p = F.col("path")
    return p.contains("atlas") & p.endswith("_dseg.nii.gz") & ~p.contains("/anat/")


def segmentation_predicate() -> Column:
    p = F.col("path")
    return p.endswith("_dseg.nii.gz") & p.contains("/anat/")


def preproc_predicate() -> Column:
    return F.col("path").contains(PREPROC_MARK)


def label_images(image_headers: DataFrame, image_frames: DataFrame, predicate: Column) -> DataFrame:
    """3-D label images as one row each: ``(path, nx, ny, nz, affine, labels)``.

    ``labels`` holds the scaled frame-0 values.  The path predicate is applied
    to the frame scan too, so Parquet skips every other image.
    """
    h = images._header_fields(image_headers.filter(predicate))
    f = (
        image_frames.filter(predicate & (F.col("frame") == 0))
        .groupBy("path")
        .agg(F.first("data").alias("data"))
    )
    return h.join(f, "path").select(
        "path", "nx", "ny", "nz", "affine",
        F.transform(
            "data", lambda x: images.scale_expr(x.cast("double"), F.col("scl_slope"), F.col("scl_inter"))
        ).alias("labels"),
    )


def atlas_image(image_headers: DataFrame, image_frames: DataFrame, path: str | None = None) -> DataFrame:
    """The atlas label image at ``path``, or the study's only one.

    It is an error if the study has no image at ``path``.  Reading fails when
    no path is given and several atlases match.
    """
    chosen = atlas_predicate() if path is None else F.col("path") == path
    found = label_images(image_headers, image_frames, chosen)
    if path is not None and found.isEmpty():
        raise ValueError(f"the study has no atlas {path}")
    count = image_headers.filter(chosen).agg(F.count_distinct("path").alias("n_atlases"))
    several = F.raise_error(F.lit("several atlases match: choose one by its path"))
    return found.crossJoin(count).select(  # one row each
        F.col("path").alias("atlas"), F.col("nx").alias("anx"), F.col("ny").alias("any"), F.col("nz").alias("anz"),
        F.col("affine").alias("a_affine"),
        F.when(F.col("n_atlases") > 1, several.cast("array<double>")).otherwise(F.col("labels")).alias("a_labels"),
    )


def run_volumes(image_headers: DataFrame, image_frames: DataFrame) -> DataFrame:
    """Complete preprocessed run images with their grid and scaling."""
    return images.complete_volumes(image_headers, image_frames, preproc_predicate())


def _label_at(voxel: Column) -> Column:
    """Atlas label of a target-grid voxel; needs grid and atlas columns in scope."""
    i, j, k = G.split_index(voxel, F.col("ny"), F.col("nz"))
    x, y, z = G.apply_affine(F.col("affine"), i, j, k)
    ai, aj, ak = [G.nearest(c) for c in G.apply_affine(F.col("a_inverse"), x, y, z)]
    inside = (
        (ai >= 0) & (ai < F.col("anx")) & (aj >= 0) & (aj < F.col("any")) & (ak >= 0) & (ak < F.col("anz"))
    )
    idx = G.flat_index(ai, aj, ak, F.col("any"), F.col("anz"))
    return F.when(inside, F.element_at(F.col("a_labels"), idx + 1)).otherwise(F.lit(0.0)).cast("int")


def grid_label_arrays(volumes: DataFrame, atlas: DataFrame) -> DataFrame:
    """One row per distinct run grid: ``(nx, ny, nz, affine, atlas, labels array<int>)``.

    Grids are few (one per acquisition geometry), and the atlas is one row, so
    the pairing is a broadcast of a single row.
    """
    grids = volumes.select(*GRID_COLUMNS).distinct()
    a = atlas.withColumn("a_inverse", G.inverse_affine(F.col("a_affine")))
    paired = grids.join(F.broadcast(a), F.lit(True))
    n_vox = F.col("nx") * F.col("ny") * F.col("nz")
    return paired.select(
        *GRID_COLUMNS, "atlas",
        F.transform(F.sequence(F.lit(0), n_vox - 1), lambda v: _label_at(v)).alias("labels"),
    )


def resample_nearest(image_headers: DataFrame, image_frames: DataFrame) -> DataFrame:
    """Atlas label of every run voxel by nearest atlas voxel; background voxels left out."""
    vols = run_volumes(image_headers, image_frames)
    grids = grid_label_arrays(vols, atlas_image(image_headers, image_frames))
    per_grid = grids.select(*GRID_COLUMNS, F.posexplode("labels").alias("voxel", "roi")).filter(F.col("roi") != 0)
    return vols.select("path", *GRID_COLUMNS).join(per_grid, GRID_COLUMNS).select(
        F.col("path").alias("run"), F.col("voxel").cast("int").alias("voxel"), F.col("roi").cast("int").alias("roi")
    )


def lost_regions(volumes: DataFrame, atlas: DataFrame) -> DataFrame:
    """``(run, roi, atlas_voxels)``: atlas labels that no voxel of a run's grid carries.

    They are lacking in the run's region signals and connectivity.  Labels are
    compared once for each distinct grid.
    """
    grids = grid_label_arrays(volumes, atlas)
    present = grids.select(*GRID_COLUMNS, F.explode(F.array_distinct("labels")).alias("roi"))
    labels = atlas.select(F.explode(F.transform("a_labels", lambda x: x.cast("int"))).alias("roi")).filter("roi != 0")
    sizes = labels.groupBy("roi").agg(F.count(F.lit(1)).cast("int").alias("atlas_voxels"))
    missing = grids.select(*GRID_COLUMNS).crossJoin(sizes).join(present, [*GRID_COLUMNS, "roi"], "left_anti")
    return volumes.select("path", *GRID_COLUMNS).join(missing, GRID_COLUMNS).select(
        F.col("path").alias("run"), "roi", "atlas_voxels"
    )


def atlas_distances(atlas: DataFrame) -> DataFrame:
    """``(atlas, roi_a, roi_b, distance)``: mm between the centres of all region pairs, roi_a >= roi_b.

    A region's centre is the mean position of its voxels.
    """
    voxels = atlas.select("atlas", "any", "anz", "a_affine", F.posexplode("a_labels").alias("voxel", "label"))
    i, j, k = G.split_index(F.col("voxel"), F.col("any"), F.col("anz"))
    x, y, z = G.apply_affine(F.col("a_affine"), i, j, k)
    placed = voxels.select("atlas", F.col("label").cast("int").alias("roi"), x.alias("x"), y.alias("y"), z.alias("z"))
    centres = placed.filter("roi != 0").groupBy("atlas", "roi").agg(*[F.avg(c).alias(c) for c in "xyz"])
    a, b = (centres.select("atlas", *[F.col(c).alias(f"{c}_{side}") for c in ("roi", *"xyz")]) for side in "ab")
    square = lambda c: F.pow(F.col(f"{c}_a") - F.col(f"{c}_b"), 2)
    return a.join(b, "atlas").filter("roi_a >= roi_b").select(
        "atlas", "roi_a", "roi_b", F.sqrt(square("x") + square("y") + square("z")).alias("distance")
    )


# Reference SQL (DuckDB) of tissue_masks.
TISSUE_MASKS_SQL = r"""
WITH seg AS (
    SELECT f.path, first(f.data) AS data, first(h.scl_slope) AS slope, first(h.scl_inter) AS inter
    FROM image_frames f JOIN image_headers h ON f.path = h.path
    WHERE f.frame = 0 AND contains(f.path, '/anat/') AND f.path LIKE '%\_dseg.nii.gz' ESCAPE '\'
    GROUP BY f.path
), vox AS (
    SELECT path, unnest(range(len(data))) AS voxel, data, slope, inter FROM seg
), val AS (
    SELECT path, voxel,
           CASE WHEN slope <> 0 AND isfinite(slope) THEN data[voxel + 1] * slope + inter
                ELSE data[voxel + 1] END AS value
    FROM vox
)
SELECT path AS segmentation, CAST(voxel AS INTEGER) AS voxel, 'WM' AS tissue FROM val WHERE value BETWEEN 1.5 AND 2.5
UNION ALL
SELECT path, CAST(voxel AS INTEGER), 'CSF' FROM val WHERE value BETWEEN 2.5 AND 3.5
"""


def tissue_masks(image_headers: DataFrame, image_frames: DataFrame) -> DataFrame:
    """White-matter and CSF voxels of every subject segmentation (bands include both bounds)."""
    segs = label_images(image_headers, image_frames, segmentation_predicate())
    bands = F.array(*[F.struct(F.lit(t).alias("tissue"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
                      for t, lo, hi in TISSUE_BANDS])
    voxels = segs.select(F.col("path").alias("segmentation"), F.posexplode("labels").alias("voxel", "value"))
    return voxels.select("segmentation", "voxel", "value", F.inline(bands)).filter(
        F.col("value").between(F.col("lo"), F.col("hi"))
    ).select("segmentation", F.col("voxel").cast("int").alias("voxel"), "tissue")


# -- region signals --------------------------------------------------------------


def _null_voxels(frames: DataFrame) -> DataFrame:
    """``(path, bad array<int>)``: sorted voxels that are NULL in any frame.

    Each frame contributes only its own NULL positions, so the shuffle carries
    the damaged voxels alone; images without NULLs produce no rows.
    """
    idx = F.filter(
        F.sequence(F.lit(0), F.size("data") - 1), lambda i: F.element_at(F.col("data"), i + 1).isNull()
    )
    return (
        frames.filter(F.exists("data", lambda x: x.isNull()))
        .select("path", F.explode(idx).alias("voxel"))
        .groupBy("path")
        .agg(F.array_sort(F.collect_set("voxel")).alias("bad"))
    )


def _without_voxels():
    """A function of a run's labels and of voxels that lose theirs; linear in both, and called once per run."""

    @F.pandas_udf("array<int>")
    def zeroed(labels: pd.Series, bad: pd.Series) -> pd.Series:
        out = []
        for row, voxels in zip(labels, bad):
            row = np.array(row, dtype="int32")
            if voxels is not None:
                row[np.asarray(voxels, dtype=int)] = 0
            out.append(row)
        return pd.Series(out, dtype=object)

    return zeroed


def region_inputs(image_headers: DataFrame, image_frames: DataFrame, atlas: DataFrame | None = None,
                  vols: DataFrame | None = None):
    """Scaled frames of complete runs and per-run effective label arrays.

    Returns ``(frames, run_labels)``: frames ``(path, frame, data)``, and
    ``(path, atlas, labels)`` with labels of voxels that are NULL in any frame
    set to 0, so they drop out of every region.
    """
    vols = run_volumes(image_headers, image_frames) if vols is None else vols
    frames = images.scaled_frames(vols, image_frames).select("path", "frame", "data")
    atlas = atlas_image(image_headers, image_frames) if atlas is None else atlas
    grids = grid_label_arrays(vols, atlas)
    bad = _null_voxels(frames)
    run_labels = (
        vols.select("path", *GRID_COLUMNS)
        .join(grids, GRID_COLUMNS)
        .join(bad, "path", "left")
        .select("path", "atlas", _without_voxels()("labels", "bad").alias("labels"))
    )
    return frames, run_labels


def _region_means():
    """A function of a frame and its run's labels: the mean of each region, in the order of the labels."""

    @F.pandas_udf("array<double>")
    def means(data: pd.Series, labels: pd.Series) -> pd.Series:
        known, out = None, []
        for values, row in zip(data, labels):
            if known is None or not np.array_equal(known, row):  # frames of one run follow each other
                known, inside = row, np.flatnonzero(row)
                _, region, sizes = np.unique(row[inside], return_inverse=True, return_counts=True)
            out.append(np.bincount(region, weights=values[inside], minlength=len(sizes)) / sizes)
        return pd.Series(out, dtype=object)

    return means


def _region_sizes():
    """A function of a run's labels: its regions in order, with their number of voxels."""

    @F.pandas_udf("array<struct<roi: int, n_voxels: int>>")
    def sizes(labels: pd.Series) -> pd.Series:
        counted = (np.unique(row[row != 0], return_counts=True) for row in labels)
        return pd.Series([[{"roi": int(r), "n_voxels": int(n)} for r, n in zip(*pair)] for pair in counted], dtype=object)

    return sizes


def run_regions(run_labels: DataFrame) -> DataFrame:
    """``(path, regions)``: every run's regions with their voxel counts, in the order of their labels."""
    return run_labels.select("path", _region_sizes()("labels").alias("regions"))


def packed_frame_means(frames: DataFrame, run_labels: DataFrame) -> DataFrame:
    """``(path, frame, means)``: one mean for each of the run's regions, in the order of ``run_regions``."""
    return frames.join(run_labels.select("path", "labels"), "path").select(
        "path", "frame", _region_means()("data", "labels").alias("means")
    )


def region_frame_means(frames: DataFrame, run_labels: DataFrame) -> DataFrame:
    """``(path, roi, frame, value)``: mean of a region's voxels in each frame; repeated frames count once."""
    means = packed_frame_means(frames, run_labels).dropDuplicates(["path", "frame"])
    return means.join(run_regions(run_labels), "path").select(
        "path", "frame", F.inline(F.arrays_zip(F.col("regions.roi").alias("roi"), F.col("means").alias("value")))
    ).select("path", "roi", "frame", "value")


def run_tasks(image_headers: DataFrame) -> tuple[int, int]:
    """Tasks for the frames and for the signals of all runs: a larger study has more of them, not larger ones."""
    h = images._header_fields(image_headers.filter(preproc_predicate()))
    size = 8 * F.col("n_vox").cast("long") * F.col("n_expected")
    runs, n_bytes = h.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    least = image_headers.sparkSession.sparkContext.defaultParallelism
    return max(least, min(runs, math.ceil(n_bytes / FRAMES_TOGETHER))), max(least, math.ceil(runs / RUNS_TOGETHER))


def region_signals(image_headers: DataFrame, image_frames: DataFrame, atlas: DataFrame | None = None,
                   vols: DataFrame | None = None) -> DataFrame:
    """Detrended, z-scored mean signal of every atlas region of every complete run.

    ``atlas`` defaults to the study atlas found among ``image_headers``,
    ``vols`` to its complete runs; jobs pass both when they have them written.
    A run's means meet in one row, as small as its connectivity needs them.
    """
    frames, run_labels = region_inputs(image_headers, image_frames, atlas, vols)
    for_frames, for_signals = run_tasks(image_headers)
    means = packed_frame_means(frames.repartition(for_frames, "path"), run_labels)
    runs = means.repartition(for_signals, "path").groupBy("path").agg(
        F.array_sort(F.collect_list(F.struct("frame", "means"))).alias("stored")
    )
    once = F.filter("stored", lambda x, i: (i == 0) | (F.col("stored")[i - 1]["frame"] != x["frame"]))
    series = F.transform("regions", lambda region, i: F.struct(
        region["roi"].alias("roi"), region["n_voxels"].alias("n_voxels"),
        F.transform("frames", lambda f: f["means"][i]).alias("raw"),
    ))
    raw = runs.select("path", once.alias("frames")).join(run_regions(run_labels), "path").select(
        "path", F.inline(series)
    )
    return S.with_cleaned(raw, "raw", "values").select(F.col("path").alias("run"), "roi", "n_voxels", "values")


# -- connectivity ----------------------------------------------------------------

EDGE_SCHEMA = "run string, roi_a int, roi_b int, weight double, delta double"


def shrunk_correlation(z: np.ndarray):
    """Ledoit-Wolf shrunk correlation of z-scored columns ``z`` (frames x regions).

    Returns ``(weights, delta)`` with unit diagonal.
    """
    t_len, p = z.shape
    s = z.T @ z / t_len
    f = float((s * s).sum())
    mu = float(np.trace(s)) / p
    g = float(((z * z).sum(axis=1) ** 2).sum())
    d = f - p * mu * mu
    b = (g / t_len - f) / t_len
    delta = 0.0 if d == 0 else min(b, d) / d
    c = (1 - delta) * s + delta * mu * np.eye(p)
    diag = np.sqrt(np.clip(np.diag(c), 0, None))
    with np.errstate(divide="ignore", invalid="ignore"):
        w = c / np.outer(diag, diag)
    np.fill_diagonal(w, 1.0)
    return w, delta


def packed_edges(rois: np.ndarray, means: np.ndarray) -> dict:
    """One row with all edges of an image, from its regions' raw means (regions x frames).

    ``weights`` is the lower triangle, row by row, with regions in the order of ``rois``.
    """
    if len(rois) == 0:
        return {"rois": [], "weights": [], "delta": []}
    w, delta = shrunk_correlation(C.zscore_rows(C.detrend_rows(means), scale_of=means).T)
    return {"rois": [rois.astype("int32")], "weights": [w[np.tril_indices(len(rois))]], "delta": [delta]}


def unpacked_edges(packed: DataFrame) -> DataFrame:
    """``(..., roi_a, roi_b, weight, delta)``: a row for each edge of :func:`packed_edges`."""
    keys = [c for c in packed.columns if c not in ("rois", "weights", "delta")]
    rows = F.transform("rois", lambda a, i: F.struct(
        a.alias("roi_a"), F.slice("rois", F.lit(1), i + 1).alias("others"),
        F.slice("weights", (i * (i + 1) / 2).cast("int") + 1, i + 1).alias("part"),
    ))
    return packed.select(*keys, "delta", F.inline(rows)).select(
        *keys, "roi_a", F.inline(F.arrays_zip(F.col("others").alias("roi_b"), F.col("part").alias("weight"))), "delta"
    )


def _connectivity_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("roi")
    rois = pdf["roi"].to_numpy().astype("int32")
    z = np.stack([np.asarray(v, dtype=float) for v in pdf["values"]], axis=1)
    w, delta = shrunk_correlation(z)
    a, b = np.tril_indices(len(rois))
    return pd.DataFrame({
        "run": pdf["run"].iloc[0], "roi_a": rois[a], "roi_b": rois[b], "weight": w[a, b], "delta": delta,
    })


def connectivity(signals: DataFrame) -> DataFrame:
    """Shrunk correlation of every region pair (roi_a >= roi_b) of each run.

    A run's region signals are one small matrix (frames x regions); it is
    solved by one matrix product in the task that holds the run.
    """
    usable = signals.filter(F.col("values").isNotNull())
    return usable.select("run", "roi", "values").groupBy("run").applyInPandas(_connectivity_group, EDGE_SCHEMA)


def group_edges(edges: DataFrame, atlas: DataFrame) -> DataFrame:
    """Per run: regions and edges present against the atlas' label count."""
    n_labels = atlas.select(
        F.size(F.array_remove(F.array_distinct(F.transform("a_labels", lambda x: x.cast("int"))), 0))
        .cast("int").alias("n_labels")
    )
    per_run = edges.groupBy("run").agg(
        F.count_distinct("roi_a").cast("int").alias("n_regions"), F.count(F.lit(1)).cast("long").alias("n_edges")
    )
    return per_run.join(F.broadcast(n_labels), F.lit(True)).select(
        "run", "n_regions", "n_edges", "n_labels",
        ((F.col("n_regions") == F.col("n_labels"))
         & (F.col("n_edges") == F.col("n_labels") * (F.col("n_labels") + 1) / 2)).alias("complete"),
    )
