"""Voxel-series cleaning: smoothing, detrending, temporal filtering, confound
regression and standardisation.

Smoothing is spatial, so it runs frame by frame before the frames are
transposed into series.  Everything after it is temporal and runs on voxel
blocks: a block of series and the designs of its run meet in one cogrouped
task keyed by ``(image, block)``.  The series side is already partitioned that
way by the transposition, so only the small design side moves; a run's design
is repeated once per block, never once per voxel.

An image that fits into one block needs no separate smoothing and transposition:
its stored frames go to one task, which does both.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwater.functions import cleaning as C
from stillwater.functions import series as S
from stillwater.operators import regions as reg
from stillwater.session import cut
from stillwater.sources import images

PREPROC_MARK = "desc-preproc_bold"
DEFAULT_HIGH_PASS = 0.008
DEFAULT_LOW_PASS = 0.08
# The two versions of an image that strategies clean.
SMOOTHED = "smoothed"
UNSMOOTHED = "unsmoothed"


@dataclass(frozen=True)
class CleaningSettings:
    """Filter cutoffs in Hz, and whether images of strategies that smooth are smoothed."""

    high_pass: float = DEFAULT_HIGH_PASS
    low_pass: float = DEFAULT_LOW_PASS
    smooth: bool = True


def preproc_filter() -> Column:
    return F.col("path").contains(PREPROC_MARK)


def voxel_sizes(affine: Column) -> list[Column]:
    """Voxel size along i, j, k: the norms of the affine's first three columns."""
    return [F.sqrt(affine[a] * affine[a] + affine[4 + a] * affine[4 + a] + affine[8 + a] * affine[8 + a])
            for a in range(3)]


# Voxel values that a task smooths at once: about 8 MB of doubles.
SMOOTHED_TOGETHER = 1 << 20


def _smooth_batches(fwhm: float):
    def smoothed(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf.copy()
        rows = [None] * len(pdf)
        keys = pdf[["nx", "ny", "nz", "sx", "sy", "sz"]].astype(float).apply(tuple, axis=1)
        for key, pos in keys.groupby(keys).indices.items():
            nx, ny, nz, sx, sy, sz = key
            vols = np.stack([np.asarray(pdf["data"].iloc[p], dtype=float) for p in pos]).reshape(
                len(pos), int(nx), int(ny), int(nz)
            )
            for p, row in zip(pos, C.smooth_volumes(vols, (sx, sy, sz), fwhm).reshape(len(pos), -1)):
                rows[p] = row
        out["data"] = pd.Series(rows, index=out.index, dtype=object)
        return out

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                yield pdf
                continue
            step = max(1, SMOOTHED_TOGETHER // max(1, int((pdf["nx"] * pdf["ny"] * pdf["nz"]).max())))
            for start in range(0, len(pdf), step):
                yield smoothed(pdf.iloc[start : start + step])

    return run


def smoothed_frames(frames: DataFrame, fwhm: float = C.SMOOTHING_FWHM) -> DataFrame:
    """Gaussian-smooth every frame; frames must carry ``nx, ny, nz, affine``.

    Runs per frame inside the scan stage (no shuffle); NULL voxels count as 0.
    """
    sizes = voxel_sizes(F.col("affine"))
    prepared = frames.withColumn("data", S.fill_null("data")).select(
        "*", sizes[0].alias("sx"), sizes[1].alias("sy"), sizes[2].alias("sz")
    )
    return prepared.mapInPandas(_smooth_batches(fwhm), prepared.schema).drop("sx", "sy", "sz")


class RunImages:
    """Complete preprocessed run images, audited once and shared by every job.

    The volume table has one small row per image and is written once; the
    frames are only read when series are built.
    """

    def __init__(self, image_headers: DataFrame, image_frames: DataFrame):
        self.frames = image_frames
        self.volumes = cut(images.complete_volumes(image_headers, image_frames, preproc_filter()))

    def series(self, smooth: bool = False, carry=("ny", "nz", "affine"), paths: DataFrame | None = None) -> DataFrame:
        """Voxel series ``(path, block, voxel, values, ...)`` of all runs, or of those in ``paths``."""
        volumes = self.volumes if paths is None else self.volumes.join(paths, "path", "left_semi")
        frames = images.scaled_frames(volumes, self.frames, nan_to_zero=smooth)
        if smooth:
            frames = smoothed_frames(frames)
        return images.frames_to_series(frames, carry=carry)

    def blocks(self) -> DataFrame:
        """``(path, block)`` of every block the series are cut into."""
        bsz = images.block_size(F.col("n_expected"), F.col("n_vox"))
        return self.volumes.select(
            "path", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n_vox") / bsz).cast("int") - 1)).alias("block")
        )


def preproc_series(image_headers: DataFrame, image_frames: DataFrame, smooth: bool = False,
                   carry=("ny", "nz", "affine")) -> DataFrame:
    """Voxel series ``(path, block, voxel, values, ...)`` of complete preprocessed runs."""
    return RunImages(image_headers, image_frames).series(smooth, carry)


def spatial_smooth(image_headers: DataFrame, image_frames: DataFrame) -> DataFrame:
    """Every frame of every preprocessed run blurred with a 6 mm FWHM Gaussian."""
    return preproc_series(image_headers, image_frames, smooth=True).select("path", "voxel", "values")


def detrend(image_headers: DataFrame, image_frames: DataFrame) -> DataFrame:
    """Each preprocessed voxel series minus its least-squares line."""
    s = preproc_series(image_headers, image_frames)
    return s.select("path", "voxel", S.detrend("values").alias("values"))


def standardize(image_headers: DataFrame, image_frames: DataFrame) -> DataFrame:
    """Detrended voxel series z-scored; flat series become zero."""
    s = preproc_series(image_headers, image_frames)
    return S.with_cleaned(s.select("path", "voxel", F.col("values").alias("raw")), "raw", "values").select(
        "path", "voxel", "values"
    )


# -- block cleaning --------------------------------------------------------------

# Tasks for each core, at least, so that a few long runs don't hold up the others.
TASKS_PER_CORE = 4
# Longest runs that the zero-phase filters' end padding does not fit into.
SHORT_BAND_PASS = 33
SHORT_HIGH_PASS = 18

SERIES_SCHEMA = "strategy string, path string, voxel int, values array<double>"
REGION_SUM_SCHEMA = "strategy string, path string, roi int, n long, sums array<double>"
EDGE_SCHEMA = "strategy string, path string, rois array<int>, weights array<double>, delta double"
FRAME_PART_SCHEMA = "strategy string, path string, frame int, voxel int, part array<float>"


def voxel_rows(voxels: np.ndarray, rois: np.ndarray | None, cleaned: np.ndarray) -> dict:
    """One row per voxel with its cleaned series."""
    return {"voxel": voxels.astype("int32"), "values": list(cleaned)}


def region_sums(voxels: np.ndarray, rois: np.ndarray | None, cleaned: np.ndarray) -> dict:
    """One row per region of the block: its voxel count and per-frame sums."""
    keep = rois != 0
    labels, inverse = np.unique(rois[keep], return_inverse=True)
    sums = np.zeros((len(labels), cleaned.shape[1]))
    np.add.at(sums, inverse, cleaned[keep])
    counts = np.bincount(inverse, minlength=len(labels))
    return {"roi": labels.astype("int32"), "n": counts.astype("int64"), "sums": list(sums)}


def region_edges(voxels: np.ndarray, rois: np.ndarray | None, cleaned: np.ndarray) -> dict:
    """One row with the connectivity of an image whose voxels are all in the block."""
    found = region_sums(voxels, rois, cleaned)
    means = [total / n for total, n in zip(found["sums"], found["n"])]
    return reg.packed_edges(found["roi"], np.array(means))


def frame_parts(voxels: np.ndarray, rois: np.ndarray | None, cleaned: np.ndarray) -> dict:
    """One row per frame with the block's values, starting at the block's first voxel."""
    parts = cleaned.T.astype("float32")
    return {"frame": np.arange(len(parts), dtype="int32"), "voxel": int(voxels[0]), "part": list(parts)}


RESULT_SCHEMAS = {
    voxel_rows: SERIES_SCHEMA, region_sums: REGION_SUM_SCHEMA, region_edges: EDGE_SCHEMA, frame_parts: FRAME_PART_SCHEMA,
}


def _given_series(left: pd.DataFrame, right: pd.DataFrame) -> dict:
    """``{version: (voxels, series)}`` of a block that arrives as voxel series."""
    versions = {}
    for version, grp in left.groupby("version"):
        grp = grp.sort_values("voxel")
        y = np.stack([np.nan_to_num(np.asarray(v, dtype=float)) for v in grp["values"]])
        versions[version] = (grp["voxel"].to_numpy(), y)
    return versions


def _series_of_frames(left: pd.DataFrame, right: pd.DataFrame) -> dict:
    """The same of a whole image that arrives as stored frames; repeated frames are kept once.

    ``right`` has the image's grid and scaling in a row without strategy.
    """
    image = right.dropna(subset=["nx"]).iloc[0]
    data = np.stack([np.asarray(v, dtype=float) for v in left["data"]])
    if image["scl_slope"] != 0 and np.isfinite(image["scl_slope"]):
        data = data * image["scl_slope"] + image["scl_inter"]
    frames = left["frame"].to_numpy()
    order = sorted(range(len(frames)), key=lambda i: (frames[i], np.nan_to_num(data[i], nan=-np.inf).tolist()))
    data = data[[i for at, i in enumerate(order) if at == 0 or frames[i] != frames[order[at - 1]]]]
    wanted, versions = set(right["version"].dropna()), {}
    if SMOOTHED in wanted:
        grid = [int(image[n]) for n in ("nx", "ny", "nz")]
        smooth = C.smooth_volumes(data.reshape(-1, *grid), [image[s] for s in ("sx", "sy", "sz")])
        versions[SMOOTHED] = smooth.reshape(data.shape)
    if UNSMOOTHED in wanted:
        versions[UNSMOOTHED] = np.nan_to_num(data)
    return {version: (np.arange(data.shape[1]), np.ascontiguousarray(y.T)) for version, y in versions.items()}


def _clean_group(steps: dict, result, read=_given_series):
    """Build the cogroup function applying each strategy's steps to a block, whose series ``read`` yields.

    ``steps`` maps step names to booleans: ``detrend``, ``filter``,
    ``standardize``.  Per-strategy settings (cutoffs, TR, version) arrive in
    the design side's rows, the block's atlas labels in a row without strategy.
    """
    columns = [field.split()[0] for field in RESULT_SCHEMAS[result].split(", ")]
    # Untyped columns: Arrow cannot turn an empty column of numbers into one of arrays.
    empty = pd.DataFrame({name: [] for name in columns}, dtype=object)

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return empty
        out = []
        rois = None
        if "labels" in right:
            rois = np.asarray(right["labels"].dropna().iloc[0])
        versions = read(left, right)
        prepared = {}
        for strategy, spec in right.groupby("strategy"):
            first = spec.iloc[0]
            if first["version"] not in versions:
                continue
            voxels, y = versions[first["version"]]
            n = y.shape[1]
            filtering, band = None, None
            if steps.get("filter", True) and (pd.notna(first["high_pass"]) or pd.notna(first["low_pass"])):
                hp = None if pd.isna(first["high_pass"]) else float(first["high_pass"])
                lp = None if pd.isna(first["low_pass"]) else float(first["low_pass"])
                hp, lp = C.band_for(float(first["tr"]), hp, lp)
                band = (float(first["tr"]), hp, lp)
                filtering = lambda rows, band=band: C.filter_rows(rows, *band)
            cols = spec.dropna(subset=["col_idx"]).sort_values("col_idx")
            x = (
                np.stack([np.nan_to_num(np.asarray(v, dtype=float)) for v in cols["design"]], axis=1)
                if len(cols) else np.zeros((n, 0))
            )
            if x.shape[0] != n:
                raise ValueError(f"{first['path']}: {x.shape[0]} design rows for {n} frames under {strategy}")
            if (first["version"], band) not in prepared:  # most strategies share it
                yy = C.detrend_rows(y) if steps.get("detrend", True) else y
                prepared[first["version"], band] = filtering(yy) if filtering else yy
            yy = C.residualize(prepared[first["version"], band], C.prepare_design(x, filtering))
            if steps.get("standardize", True):
                yy = C.zscore_rows(yy, scale_of=y)
            rows = pd.DataFrame(result(voxels, rois, yy))
            rows.insert(0, "strategy", strategy)
            rows.insert(1, "path", first["path"])
            out.append(rows)
        if not out:
            return empty
        return pd.concat(out, ignore_index=True)

    return run


def clean_blocks(series: DataFrame, blocks: DataFrame, plans: DataFrame, detrend_step: bool = True,
                 filter_step: bool = True, standardize_step: bool = True, result=voxel_rows,
                 labels: DataFrame | None = None) -> DataFrame:
    """Apply per-strategy cleaning to voxel blocks.

    ``series``: ``(path, block, voxel, values, version)``, partitioned by
    ``(path, block)``.  ``plans``: one row per (path, strategy) design column or
    a single row with NULL ``col_idx`` for a design without columns, holding
    ``strategy, path, version, tr, high_pass, low_pass, col_idx, design``.
    ``blocks`` lists the ``(path, block)`` keys of ``series``.

    ``result`` says what leaves the task: ``voxel_rows``, ``frame_parts``,
    ``region_sums`` or, for images of one block, ``region_edges``.  The last two
    need ``labels``, the ``(path, block, labels)`` of every block's voxels.
    """
    plan_blocks = plans.join(blocks, "path")
    if labels is not None:
        plan_blocks = plan_blocks.unionByName(labels, allowMissingColumns=True)
    fn = _clean_group({"detrend": detrend_step, "filter": filter_step, "standardize": standardize_step}, result)
    return (
        series.select("path", "block", "voxel", "values", "version")
        .groupBy("path", "block")
        .cogroup(plan_blocks.groupBy("path", "block"))
        .applyInPandas(fn, RESULT_SCHEMAS[result])
    )


def clean_images(runs: RunImages, plans: DataFrame, filter_step: bool = True, result=voxel_rows,
                 labels: DataFrame | None = None) -> DataFrame:
    """:func:`clean_blocks` for images of one block, from their stored frames.

    Only the stored values are shuffled, once for both versions of an image,
    and tasks are counted by images.  ``labels`` is ``(path, labels)``.
    """
    sizes = [size.alias(name) for size, name in zip(voxel_sizes(F.col("affine")), ("sx", "sy", "sz"))]
    planned = plans.select("path").distinct()
    grids = runs.volumes.select("path", "nx", "ny", "nz", *sizes, "scl_slope", "scl_inter")
    facts = plans.unionByName(grids.join(planned, "path", "left_semi"), allowMissingColumns=True)
    if labels is not None:
        facts = facts.unionByName(labels.join(planned, "path", "left_semi"), allowMissingColumns=True)
    frames = runs.frames.select("path", "frame", "data").join(planned, "path", "left_semi")
    least = TASKS_PER_CORE * plans.sparkSession.sparkContext.defaultParallelism
    tasks = max(least, math.ceil(runs.volumes.count() / reg.RUNS_TOGETHER))
    frames, facts = (side.repartition(tasks, "path").groupBy("path") for side in (frames, facts))
    fn = _clean_group({"filter": filter_step}, result, _series_of_frames)
    return frames.cogroup(facts).applyInPandas(fn, RESULT_SCHEMAS[result])


def motion_regression_inputs(catalog: DataFrame, text_files: DataFrame, image_headers: DataFrame,
                             image_frames: DataFrame):
    """Runs eligible for motion-parameter regression and their six packed columns."""
    from stillwater.operators.design import FAMILY_COLUMNS
    from stillwater.sources import texts

    motion = FAMILY_COLUMNS["motion"]
    tables = texts.confound_tables(text_files)
    values = texts.confound_values(tables).filter(F.col("name").isin(*motion))
    vols = images.complete_volumes(image_headers, image_frames, preproc_filter()).select(
        "path", F.col("n_expected").alias("n_t")
    )
    runs = catalog.filter(F.col("confounds_tsv").isNotNull()).select(
        "path", F.col("confounds_tsv").alias("file")
    ).join(vols, "path").join(tables.select("file", "n_frames"), "file").filter(F.col("n_frames") == F.col("n_t"))
    cols = values.groupBy("file", "name").agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("n_value"),
        F.transform(F.array_sort(F.collect_list(F.struct("t", "value"))), lambda x: x["value"]).alias("design"),
    )
    complete = cols.filter(F.col("n") == F.col("n_value")).groupBy("file").agg(
        F.count(F.lit(1)).alias("n_cols"))
    eligible = runs.join(complete.filter(F.col("n_cols") == len(motion)), "file").join(
        tables.select("file", "n_frames"), "file", "left_semi")
    design = eligible.join(cols, "file").filter(F.col("n") == F.col("n_frames")).select(
        "path", F.expr(f"array_position(array({', '.join(repr(m) for m in motion)}), name) - 1").cast("int")
        .alias("col_idx"), "design",
    )
    return eligible.select("path"), design


def regress_confounds(catalog: DataFrame, text_files: DataFrame, image_headers: DataFrame,
                      image_frames: DataFrame) -> DataFrame:
    """Detrended voxel series minus their projection on the run's six motion parameters."""
    _, design = motion_regression_inputs(catalog, text_files, image_headers, image_frames)
    runs = RunImages(image_headers, image_frames)
    plans = cut(design.select(
        F.lit("motion").alias("strategy"), "path", F.lit("raw").alias("version"), F.lit(None).cast("double").alias("tr"),
        F.lit(None).cast("double").alias("high_pass"), F.lit(None).cast("double").alias("low_pass"),
        "col_idx", "design",
    ))
    series = runs.series(carry=(), paths=plans.select("path").distinct()).withColumn("version", F.lit("raw"))
    out = clean_blocks(series, runs.blocks(), plans, filter_step=False, standardize_step=False)
    return out.select(F.col("path").alias("run"), "voxel", "values")


def temporal_filter(catalog: DataFrame, image_headers: DataFrame, image_frames: DataFrame,
                    high_pass: float = DEFAULT_HIGH_PASS, low_pass: float = DEFAULT_LOW_PASS) -> DataFrame:
    """Detrended voxel series of every run filtered both ways used by strategies:
    ``band`` (high- and low-pass) and ``high`` (high-pass only, for aCompCor).

    Runs too short for a filter's end padding, or sampled too slowly for one of
    its cutoffs, have no rows in that band; the report of rejected pairs names
    them.
    """
    images_ = RunImages(image_headers, image_frames)
    series = images_.series().withColumn("version", F.lit("raw"))
    runs = catalog.filter((F.col("tr") > 0) & (F.col("tr") < 1 / (2 * high_pass))).select("path", "tr").join(
        images_.volumes.select("path", F.col("n_expected").alias("n_t")), "path"
    )
    bands = F.array(
        F.struct(F.lit("band").alias("strategy"), F.lit(high_pass).alias("high_pass"),
                 F.lit(low_pass).cast("double").alias("low_pass")),
        F.struct(F.lit("high").alias("strategy"), F.lit(high_pass).alias("high_pass"),
                 F.lit(None).cast("double").alias("low_pass")),
    )
    longer_than = F.when(F.col("strategy") == "band", SHORT_BAND_PASS).otherwise(SHORT_HIGH_PASS)
    fast_enough = F.coalesce("low_pass", "high_pass") < 1 / (2 * F.col("tr"))
    plans = runs.select("path", "tr", "n_t", F.inline(bands)).filter((F.col("n_t") > longer_than) & fast_enough).select(
        "strategy", "path", F.lit("raw").alias("version"), "tr", "high_pass", "low_pass",
        F.lit(None).cast("int").alias("col_idx"), F.lit(None).cast("array<double>").alias("design"),
    )
    out = clean_blocks(series, images_.blocks(), plans, standardize_step=False)
    return out.select("path", F.col("strategy").alias("band"), "voxel", "values")
