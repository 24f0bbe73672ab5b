"""Cleaning every run under every kept strategy, and the full strategy comparison.

A strategy decides four things about a run: whether its image is smoothed
(not for AROMA strategies, which clean the ordinary image unsmoothed), which
temporal filter applies (high-pass only with aCompCor, band-pass otherwise),
which design is regressed out, and nothing else.  So only two versions of each
run's voxel series exist, smoothed and unsmoothed.  Images that fit into one
block are smoothed and transposed in the task that cleans them; of larger ones,
each version is transposed into voxel blocks once.  Every strategy's design is
applied to a block inside the task that holds it.  Voxel data are never copied
per strategy through a shuffle; only the small packed designs travel to the
blocks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.functions import series as S
from stillwater.operators import design as des
from stillwater.operators import quality as qual
from stillwater.operators import regions as reg
from stillwater.operators import signal as sig
from stillwater.session import cut
from stillwater.sources import images

SMOOTHED, UNSMOOTHED = sig.SMOOTHED, sig.UNSMOOTHED


def override_tissue_signals(inputs: des.DesignInputs, tissue: DataFrame) -> DataFrame:
    """Designs of AROMA strategies with white-matter, CSF and global-signal
    columns recomputed from each run's AROMA image."""
    aroma = inputs.pairs.filter("aroma").select("run", "strategy")
    return des.design_build(inputs.with_tissue(tissue), include_aroma=True).join(
        aroma, ["run", "strategy"], "left_semi"
    )


def strategy_settings(kept: DataFrame, settings: sig.CleaningSettings = sig.CleaningSettings()) -> DataFrame:
    """``(strategy, version, high_pass, low_pass)`` of every kept strategy."""
    smooth = ~F.col("aroma") & F.lit(settings.smooth)
    return kept.select(
        "strategy",
        F.when(smooth, F.lit(SMOOTHED)).otherwise(F.lit(UNSMOOTHED)).alias("version"),
        F.lit(settings.high_pass).cast("double").alias("high_pass"),
        F.when(~F.col("acompcor"), F.lit(settings.low_pass)).cast("double").alias("low_pass"),
    )


def cleaning_plans(inputs: des.DesignInputs, catalog: DataFrame, reasons: DataFrame, kept: DataFrame,
                   settings: sig.CleaningSettings = sig.CleaningSettings()) -> DataFrame:
    """One row per (run, strategy, design column), or one row with NULL
    ``col_idx`` when the design has no columns; with version, TR and cutoffs.

    ``reasons`` lists every pair (see ``readiness.pair_reasons``); those
    without a reason against them are planned.  The plans are written once,
    since the choice of images and the cleaning itself both read them.
    """
    pairs = reasons.filter(F.col("reason").isNull()).select("run", "strategy")
    runs = catalog.select(F.col("path").alias("run"), "tr")
    eligible = pairs.join(runs, "run").join(strategy_settings(kept, settings), "strategy")
    packed = inputs.complete_columns.select("run", "strategy", "col_idx", F.col("points.value").alias("design"))
    return cut(eligible.join(packed, ["run", "strategy"], "left").select(
        "strategy", F.col("run").alias("path"), "version", "tr", "high_pass", "low_pass", "col_idx", "design"
    ))


def needed_series(runs: sig.RunImages, plans: DataFrame) -> DataFrame:
    """Voxel series of every planned run, only in the versions that its plans use."""
    versions = []
    for version, smooth in ((SMOOTHED, True), (UNSMOOTHED, False)):
        paths = plans.filter(F.col("version") == version).select("path").distinct()
        versions.append(runs.series(smooth=smooth, carry=(), paths=paths).withColumn("version", F.lit(version)))
    return versions[0].unionByName(versions[1])


def label_blocks(runs: sig.RunImages, atlas: DataFrame) -> DataFrame:
    """``(path, block, labels)``: the atlas region of each voxel, cut into the blocks of the series."""
    grids = reg.grid_label_arrays(runs.volumes, atlas).drop("atlas")
    size = images.block_size(F.col("n_expected"), F.col("n_vox")).alias("size")
    whole = runs.volumes.select("path", *reg.GRID_COLUMNS, size).join(grids, reg.GRID_COLUMNS)
    return whole.join(runs.blocks(), "path").select(
        "path", "block", F.slice("labels", F.col("block") * F.col("size") + 1, F.col("size")).alias("labels")
    )


def region_sums_to_signals(sums: DataFrame) -> DataFrame:
    """Combine per-block region sums into detrended, z-scored region series.

    A region spans few blocks, so each (strategy, run, roi) gathers a handful
    of partial sums.
    """
    combined = sums.groupBy("strategy", "path", "roi").agg(
        F.sum("n").alias("n"), F.collect_list("sums").alias("parts")
    )
    total = F.aggregate(
        F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))), F.col("parts")[0],
        lambda acc, part: F.zip_with(acc, part, lambda a, b: a + b),
    )
    summed = combined.select("strategy", F.col("path").alias("run"), "roi", "n", total.alias("total"))
    raw = summed.select("strategy", "run", "roi", F.col("n").cast("int").alias("n_voxels"),
                        F.transform("total", lambda v: v / F.col("n")).alias("raw"))
    return S.with_cleaned(raw, "raw", "values").select("strategy", "run", "roi", "n_voxels", "values")


def by_size(runs: sig.RunImages, plans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The plans of images that fit into one block, and those of larger ones."""
    n_vox = F.col("n_vox")
    small = runs.volumes.filter(n_vox <= images.block_size(F.col("n_expected"), n_vox)).select("path")
    return plans.join(small, "path", "left_semi"), plans.join(small, "path", "left_anti")


def clean_large_images(runs: sig.RunImages, plans: DataFrame, filter_step: bool = True, result=sig.voxel_rows,
                       labels: DataFrame | None = None) -> DataFrame:
    """``result`` of every block of the planned images, which are smoothed and transposed first."""
    if labels is not None:
        labels = labels.join(plans.select("path").distinct(), "path", "left_semi")
    return sig.clean_blocks(
        needed_series(runs, plans), runs.blocks(), plans, filter_step=filter_step, result=result, labels=labels
    )


def clean_planned(runs: sig.RunImages, plans: DataFrame, result=sig.voxel_rows, labels: DataFrame | None = None) -> DataFrame:
    """``result`` of every block of every planned image, whatever its size."""
    small, large = by_size(runs, plans)
    cleaned = sig.clean_images(runs, small, result=result, labels=None if labels is None else labels.drop("block"))
    if large.isEmpty():
        return cleaned
    return cleaned.unionByName(clean_large_images(runs, large, result=result, labels=labels))


def cleaned_region_series(runs: sig.RunImages, atlas: DataFrame, plans: DataFrame) -> DataFrame:
    """Region signals of every planned pair, reduced in the cleaning tasks."""
    return region_sums_to_signals(clean_planned(runs, plans, sig.region_sums, label_blocks(runs, atlas)))


def denoise_runs(runs: sig.RunImages, plans: DataFrame) -> DataFrame:
    """Cleaned voxel series ``(strategy, run, voxel, values)`` of every planned pair."""
    return clean_planned(runs, plans).withColumnRenamed("path", "run")


def denoised_frames(runs: sig.RunImages, plans: DataFrame) -> DataFrame:
    """Cleaned images frame by frame: ``(strategy, run, frame, voxel, part)``.

    ``part`` holds the values of consecutive voxels from ``voxel`` on.
    """
    return clean_planned(runs, plans, sig.frame_parts).withColumnRenamed("path", "run")


def cleaned_region_signals(cleaned: DataFrame, image_headers: DataFrame, image_frames: DataFrame) -> DataFrame:
    """Region means of cleaned voxel series, detrended and z-scored per region.

    ``cleaned`` is ``(strategy, run, voxel, values)``.  Labels come from the
    run's grid; the per-frame means are partial aggregates in each task.
    """
    vols = reg.run_volumes(image_headers, image_frames)
    grids = reg.grid_label_arrays(vols, reg.atlas_image(image_headers, image_frames))
    labels = vols.select(F.col("path").alias("run"), *reg.GRID_COLUMNS).join(grids, reg.GRID_COLUMNS).select(
        "run", F.posexplode("labels").alias("voxel", "roi")
    ).filter(F.col("roi") != 0)
    samples = cleaned.join(labels, ["run", "voxel"]).select(
        "strategy", "run", "roi", F.posexplode("values").alias("t", "value")
    )
    means = samples.groupBy("strategy", "run", "roi", "t").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n")
    )
    raw = means.groupBy("strategy", "run", "roi").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("t", "value"))), lambda s: s["value"]).alias("raw"),
        F.max("n").cast("int").alias("n_voxels"),
    )
    return S.with_cleaned(raw, "raw", "values").select("strategy", "run", "roi", "n_voxels", "values")


def _edges_of_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """The edges of one cleaned image from the region sums of its blocks."""
    rois, at = np.unique(pdf["roi"].to_numpy(), return_inverse=True)
    total = np.zeros((len(rois), len(pdf["sums"].iloc[0])))
    np.add.at(total, at, np.stack(pdf["sums"].to_list()))
    out = pd.DataFrame(reg.packed_edges(rois, total / np.bincount(at, weights=pdf["n"])[:, None]))
    out.insert(0, "strategy", pdf["strategy"].iloc[0])
    out.insert(1, "path", pdf["path"].iloc[0])
    return out


def run_connectivity(runs: sig.RunImages, atlas: DataFrame, plans: DataFrame, filter_step: bool = True) -> DataFrame:
    """Shrunk correlation of every cleaned run under every strategy, one row for each pair.

    Returns ``(strategy, run, rois, weights, delta)``; ``regions.unpacked_edges``
    gives the edges as rows.  An image of one block is finished in the task
    that cleans it.  The blocks of larger images yield region sums, and only
    these are gathered.
    """
    small, large = by_size(runs, plans)
    labels = label_blocks(runs, atlas)
    edges = sig.clean_images(runs, small, filter_step, sig.region_edges, labels.drop("block"))
    if not large.isEmpty():
        sums = clean_large_images(runs, large, filter_step, sig.region_sums, labels)
        edges = edges.unionByName(sums.groupBy("strategy", "path").applyInPandas(_edges_of_sums, sig.EDGE_SCHEMA))
    return edges.withColumnRenamed("path", "run")


def compare_strategies(edges: DataFrame, run_motion: DataFrame, distances: DataFrame, cohorts: DataFrame,
                       kept: DataFrame, dof: DataFrame) -> DataFrame:
    """Two-cohort scorecard of every kept strategy from its own cleaned edges."""
    context = (
        edges.join(run_motion.filter(F.col("mean_fd").isNotNull()), "run")
        .join(distances, ["roi_a", "roi_b"], "left")
        .select("strategy", "run", "roi_a", "roi_b", "weight", "mean_fd", "distance")
    )
    quality = qual.QualityInputs(context, cohorts, per_strategy=True)
    return qual.strategy_scorecard(kept, cohorts, quality, dof)


# -- does regressing out motion remove its effect on connectivity? ----------------------------

SLICE_DESIGNS = ("empty", "fd")


def motion_slice_plans(catalog: DataFrame, text_files: DataFrame, image_headers: DataFrame,
                       image_frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plans of the two slice designs and each run's mean FD.

    Runs: complete images whose newest confound table has the six motion
    columns without NULLs, a framewise_displacement column, and as many data
    lines as the image has frames.  ``empty`` regresses nothing; ``fd``
    regresses framewise displacement with NULL read as 0.
    """
    eligible, _ = sig.motion_regression_inputs(catalog, text_files, image_headers, image_frames)
    from stillwater.sources import texts

    tables = texts.confound_tables(text_files)
    values = texts.confound_values(tables).filter(F.col("name") == des.FD_COLUMN)
    runs = catalog.select("path", F.col("confounds_tsv").alias("file")).join(eligible, "path")
    fd = values.groupBy("file").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("t", "value"))),
                    lambda x: F.coalesce(x["value"], F.lit(0.0))).alias("design"),
        F.avg("value").alias("mean_fd"),
    )
    runs = runs.join(fd, "file")
    none = F.lit(None)
    common = [F.lit(UNSMOOTHED).alias("version"), none.cast("double").alias("tr"),
              none.cast("double").alias("high_pass"), none.cast("double").alias("low_pass")]
    empty = runs.select(F.lit("empty").alias("strategy"), "path", *common,
                        none.cast("int").alias("col_idx"), none.cast("array<double>").alias("design"))
    with_fd = runs.select(F.lit("fd").alias("strategy"), "path", *common, F.lit(0).alias("col_idx"), "design")
    return empty.unionByName(with_fd), runs.select(F.col("path").alias("run"), "mean_fd")


def motion_regression_slice(catalog: DataFrame, text_files: DataFrame, image_headers: DataFrame,
                            image_frames: DataFrame) -> DataFrame:
    """Median edge-motion correlation with and without framewise displacement regressed out."""
    plans, motion = motion_slice_plans(catalog, text_files, image_headers, image_frames)
    runs = sig.RunImages(image_headers, image_frames)
    plans = cut(plans)
    atlas = reg.atlas_image(image_headers, image_frames)
    edges = reg.unpacked_edges(cut(run_connectivity(runs, atlas, plans, filter_step=False)))
    rows = edges.filter(F.col("roi_a") != F.col("roi_b")).join(motion, "run")
    per_edge = rows.groupBy("strategy", "roi_a", "roi_b").agg(
        F.coalesce(qual.safe_corr("weight", "mean_fd"), F.lit(0.0)).alias("r")
    )
    n_runs = rows.groupBy("strategy").agg(F.count_distinct("run").alias("n_runs"))
    per_design = per_edge.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n_edges"), F.median("r").alias("median_r")
    )
    return per_design.join(n_runs, "strategy").select(
        F.col("strategy").alias("design"), F.col("n_runs").cast("long").alias("n_runs"),
        F.col("n_edges").cast("long").alias("n_edges"), "median_r",
    )
