"""Run cohorts and motion statistics built on the per-run motion summary.

Every run belongs to the ``All`` cohort of a strategy; runs that pass the
exclusion limits also belong to ``No_high_motion``.  The summaries here feed
the strategy scorecard and the report's motion plots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.operators.design import MAX_FD_LIMIT, MEAN_FD_LIMIT, SPIKE_PERCENT_LIMIT
from stillwater.session import cut

COHORTS = ("All", "No_high_motion")
METRIC_LIMITS = (("mean_fd", MEAN_FD_LIMIT), ("max_fd", MAX_FD_LIMIT), ("perc_spikes", SPIKE_PERCENT_LIMIT))


def cohorts(summary: DataFrame) -> DataFrame:
    """``(strategy, run, cohort, cleaned)``: All for every run, No_high_motion if included."""
    rows = F.array(
        F.struct(F.lit("All").alias("cohort"), F.lit(False).alias("cleaned")),
        F.when(
            F.col("include") == 1, F.struct(F.lit("No_high_motion").alias("cohort"), F.lit(True).alias("cleaned"))
        ),
    )
    return summary.select(
        "strategy", "run", F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("c")
    ).select("strategy", "run", "c.cohort", "c.cleaned")


def excluded_subjects(summary: DataFrame) -> DataFrame:
    """Distinct ``sub-<label>`` of runs excluded under any strategy."""
    return (
        summary.filter(F.col("include") == 0)
        .select(F.concat(F.lit("sub-"), F.col("subject")).alias("subject"))
        .distinct()
    )


def dof_loss(summary: DataFrame) -> DataFrame:
    """Mean regressor count per strategy over all its runs."""
    return summary.groupBy("strategy").agg(
        F.count(F.lit(1)).cast("long").alias("n_runs"), F.avg("n_conf").alias("tdof_loss")
    )


def motion_distribution(summary: DataFrame) -> DataFrame:
    """Box-plot statistics of mean FD, max FD and spike percentage per strategy and task."""
    long = summary.select(
        "strategy",
        "task",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                             F.lit(limit).alias("limit"))
                    for m, limit in METRIC_LIMITS
                ]
            )
        ).alias("m"),
    ).select("strategy", "task", "m.metric", "m.value", "m.limit").filter(F.col("value").isNotNull())
    keys = ["strategy", "task", "metric"]
    quart = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
        F.first("limit").alias("limit"),
        F.count(F.when(F.col("value") > F.col("limit"), 1)).alias("n_above"),
    ).select(
        *keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        "limit", "n_above",
    )
    iqr = F.col("q3") - F.col("q1")
    whiskers = (
        long.join(quart.select(*keys, "q1", "q3"), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("value") >= F.col("q1") - 1.5 * iqr, F.col("value"))).alias("whisker_low"),
            F.max(F.when(F.col("value") <= F.col("q3") + 1.5 * iqr, F.col("value"))).alias("whisker_high"),
        )
    )
    return quart.join(whiskers, keys).select(
        *keys, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high", "limit",
        F.col("n_above").cast("long").alias("n_above"),
    )


def merge_tagged(tagged: DataFrame, key=("strategy", "run"), batch: str = "batch") -> tuple[DataFrame, DataFrame]:
    """Merge summary rows produced by separate batches (named in ``batch``).

    A key produced by more than one batch is rejected from the result and
    reported with the batches that produced it.  One aggregate over the key
    finds repeats; rows travel through a single shuffle on the key.
    """
    key = list(key)
    counts = tagged.groupBy(*key).agg(
        F.count_distinct(batch).alias("n_batches"), F.array_sort(F.collect_set(batch)).alias("batches")
    )
    repeated = counts.filter(F.col("n_batches") > 1).select(*key, "batches")
    merged = tagged.join(repeated.select(*key), key, "left_anti").drop(batch)
    return merged, repeated


def merge_batches(batches: list[tuple[str, DataFrame]], key=("strategy", "run")) -> tuple[DataFrame, DataFrame]:
    """Union separately computed batches by column name, then :func:`merge_tagged`."""
    tagged = None
    for name, df in batches:
        part = df.withColumn("batch", F.lit(name))
        tagged = part if tagged is None else tagged.unionByName(part)
    return merge_tagged(tagged, key)


SUMMARY_BATCH_COLUMNS = ["strategy", "run", "mean_fd", "max_fd", "n_spikes", "perc_spikes", "n_conf", "include"]


def merge_folder_batches(catalog: DataFrame, kept: DataFrame, text_files: DataFrame):
    """Motion summaries computed separately for each derivative folder and merged.

    Returns the merged summaries and the ``(strategy, run)`` keys that several
    folders gave, which are left out.  There are as many folders as deliveries.
    """
    from stillwater.operators.design import DesignInputs, motion_summary

    folders = [r.folder for r in catalog.select("folder").distinct().orderBy("folder").collect()] or [""]
    batches = [
        (folder, cut(motion_summary(DesignInputs(catalog.filter(F.col("folder") == folder), kept, text_files))
                     .select(*SUMMARY_BATCH_COLUMNS)))
        for folder in folders
    ]
    return merge_batches(batches)


def approx_motion_quantiles(frames: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th FD percentiles per task with exact counts.

    ``percentile_approx`` keeps a bounded sketch per group and partition, so a
    task holding a third of all frames costs no more memory than a small one;
    its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("fd", F.array(F.lit(0.05), F.lit(0.5), F.lit(0.95)), accuracy)
    return (
        frames.filter(F.col("fd").isNotNull())
        .groupBy("task")
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q"))
        .select("task", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )
