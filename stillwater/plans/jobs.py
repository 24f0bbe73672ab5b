"""Study-level jobs: each takes a session and the folder holding a study's
tables and returns the job's result as a lazy DataFrame.

The :class:`StudyJobs` object builds shared intermediate tables (run catalogue,
kept strategies, parsed confounds, region signals, edges) once per job, so a
job that needs several of them reads each input table once.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwater.operators import anatomy as ana
from stillwater.operators import catalog as cat
from stillwater.operators import cohorts as coh
from stillwater.operators import denoise as dn
from stillwater.operators import design as des
from stillwater.operators import ledger
from stillwater.operators import metadata as meta
from stillwater.operators import quality as qual
from stillwater.operators import readiness as ready
from stillwater.operators import regions as reg
from stillwater.operators import signal as sig
from stillwater.operators import strategies as strat
from stillwater.sources import images as img
from stillwater.sources import texts as txt
from stillwater.session import cut, ensure_checkpoint_dir, scratch_path
from stillwater.sources import folder as files
from stillwater.sources import sinks
from stillwater.sources.tables import Study, table_path
from stillwater.streaming import jobs as streams

# Selectors a user might pass on the command line; used by the report of unknown ones.
DEFAULT_SUBJECTS = ("00001", "dense01", "99999")
DEFAULT_SESSIONS = ("baseline", "w00000", "later")
DEFAULT_TASKS = ("rest", "Rest", "nback")
# Problems that a job writes to the log; tables hold all of them.
LOGGED = 100
DEFAULT_STRATEGY_NAMES = ("24HMP_8Phys", "pipeline-Null", "gsr‑only", "Null", "unknown_one")


@dataclass(frozen=True)
class Choice:
    """What a caller wants cleaned and how; None stands for all, or for the study's only atlas.

    Names are compared exactly, with case and leading zeros.
    """

    subjects: tuple[str, ...] | None = None
    sessions: tuple[str, ...] | None = None
    tasks: tuple[str, ...] | None = None
    strategies: tuple[str, ...] | None = None
    atlas: str | None = None
    settings: sig.CleaningSettings = sig.CleaningSettings()


class StudyJobs:
    """Shared building blocks of the jobs over one study folder."""

    def __init__(self, spark: SparkSession, root: str, choice: Choice = Choice(), with_late: bool = False):
        self.spark = spark
        self.study = Study(spark, root, with_late)
        self.choice = choice

    def later(self) -> "StudyJobs":
        """The same jobs over the runs of the study's later delivery alone.

        Images are read from the delivery; the atlas, the strategies and the
        distances are the study's, and texts and listing are looked up in both.
        """
        other = StudyJobs(self.spark, self.study.root, self.choice, with_late=True)
        for name in ("image_headers", "image_frames"):
            setattr(other.study, name, self.study.delivered(name))
        for shared in ("atlas", "distances", "all_strategies"):
            setattr(other, shared, getattr(self, shared))
        other.all_runs = cut(cat.study_catalog(
            other.study.dataset_files, other.study.text_files, other.study.image_headers
        ).join(self.study.delivered("dataset_files").select("path"), "path", "left_semi"))
        return other

    # -- tables --------------------------------------------------------------
    @cached_property
    def all_runs(self) -> DataFrame:
        s = self.study
        return cut(cat.study_catalog(s.dataset_files, s.text_files, s.image_headers))

    @cached_property
    def catalog(self) -> DataFrame:
        runs = self.all_runs
        for column, names in (("subject", self.choice.subjects), ("session", self.choice.sessions),
                              ("task", self.choice.tasks)):
            if names is not None:
                runs = runs.filter(F.col(column).isin(*names))
        return runs

    @cached_property
    def all_strategies(self) -> DataFrame:
        return cut(strat.kept_strategies(self.study.strategy_files))

    @cached_property
    def kept(self) -> DataFrame:
        names = self.choice.strategies
        return self.all_strategies if names is None else self.all_strategies.filter(F.col("strategy").isin(*names))

    @cached_property
    def unmatched_choices(self) -> DataFrame:
        """``(kind, value)`` of every chosen name that matches no run or strategy."""
        c = self.choice
        names = cat.unknown_selectors(self.all_runs, c.subjects or (), c.sessions or (), c.tasks or ())
        wanted = self.spark.createDataFrame([("strategy", n) for n in c.strategies or ()], "kind string, value string")
        known = self.all_strategies.select(F.col("strategy").alias("value"))
        return names.unionByName(wanted.join(known, "value", "left_anti"))

    @cached_property
    def images(self) -> sig.RunImages:
        """The runs' images, audited once for every step that reads them."""
        return sig.RunImages(self.study.image_headers, self.study.image_frames)

    @cached_property
    def atlas(self) -> DataFrame:
        return cut(reg.atlas_image(self.study.image_headers, self.study.image_frames, self.choice.atlas))

    @cached_property
    def digests(self) -> DataFrame:
        """What each strategy's results are made with; see :mod:`stillwater.operators.ledger`."""
        return cut(ledger.digests(self.kept, self.choice.settings, self.atlas))

    @cached_property
    def design_inputs(self) -> des.DesignInputs:
        return des.DesignInputs(self.catalog, self.kept, self.study.text_files)

    @cached_property
    def motion_summary(self) -> DataFrame:
        return cut(des.motion_summary(self.design_inputs))

    @cached_property
    def cohorts(self) -> DataFrame:
        return coh.cohorts(self.motion_summary)

    @cached_property
    def run_motion(self) -> DataFrame:
        """``(run, mean_fd)`` from the newest version of each run's confound table."""
        d = self.design_inputs
        fd = (
            d.values.filter(F.col("name") == des.FD_COLUMN)
            .groupBy("file")
            .agg(F.avg("value").alias("mean_fd"))
        )
        return cut(d.runs.select("run", "file").join(fd, "file").select("run", "mean_fd"))

    @cached_property
    def region_signals(self) -> DataFrame:
        s = self.study
        return reg.region_signals(s.image_headers, s.image_frames, self.atlas, self.images.volumes)

    @cached_property
    def edges(self) -> DataFrame:
        return cut(reg.connectivity(self.region_signals))

    @cached_property
    def distances(self) -> DataFrame:
        """Region distances as supplied, or between the atlas' own regions if the study brings none."""
        supplied = self.study.region_distances
        if supplied.isEmpty():
            return cut(reg.atlas_distances(self.atlas).drop("atlas"))
        return cut(qual.region_distances(supplied))

    @cached_property
    def edge_context(self) -> DataFrame:
        return qual.edge_context(self.edges, self.run_motion, self.distances)

    @cached_property
    def quality(self) -> qual.QualityInputs:
        return qual.QualityInputs(self.edge_context, self.cohorts)

    @cached_property
    def tissue(self) -> DataFrame:
        s = self.study
        return cut(ana.tissue_signals(self.catalog, s.image_headers, s.image_frames, self.atlas))

    @cached_property
    def full_inputs(self) -> des.DesignInputs:
        """Design inputs with the tissue signals that AROMA strategies need."""
        return self.design_inputs.with_tissue(self.tissue)

    @cached_property
    def pair_reasons(self) -> DataFrame:
        return ready.pair_reasons(
            self.full_inputs, self.catalog, self.images.volumes, self.kept, self.choice.settings
        )

    def plans(self, reasons: DataFrame) -> DataFrame:
        return dn.cleaning_plans(self.full_inputs, self.catalog, reasons, self.kept, self.choice.settings)

    @cached_property
    def cleaned(self) -> DataFrame:
        return dn.denoise_runs(self.images, self.plans(self.pair_reasons))

    @cached_property
    def cleaned_matrices(self) -> DataFrame:
        """The edges of every cleaned run and strategy pair, one row for each pair."""
        return cut(dn.run_connectivity(self.images, self.atlas, self.plans(self.pair_reasons)))

    @cached_property
    def cleaned_edges(self) -> DataFrame:
        return reg.unpacked_edges(self.cleaned_matrices).select(
            "strategy", "run", "roi_a", "roi_b", "weight", "delta"
        )


# -- catalogue and strategies ---------------------------------------------------------


def study_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per preprocessed run with entities, TR and companion files."""
    return StudyJobs(spark, root).catalog


def strategy_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every strategy document parsed, coerced, validated and marked kept or not."""
    return strat.strategy_catalog(Study(spark, root).strategy_files)


def strategy_errors(spark: SparkSession, root: str) -> DataFrame:
    """What is wrong with each invalid strategy document, one row per field."""
    return strat.strategy_errors(Study(spark, root).strategy_files)


def strategy_features(spark: SparkSession, root: str) -> DataFrame:
    return strat.strategy_features(Study(spark, root).strategy_files)


def strategy_select(spark: SparkSession, root: str) -> DataFrame:
    return strat.strategy_select(Study(spark, root).strategy_files, list(DEFAULT_STRATEGY_NAMES))


def strategy_grid(spark: SparkSession, root: str) -> DataFrame:
    j = StudyJobs(spark, root)
    return cat.strategy_grid(j.catalog, j.kept)


def text_versions(spark: SparkSession, root: str) -> DataFrame:
    return txt.text_versions(Study(spark, root).text_files)


def confound_ingest(spark: SparkSession, root: str) -> DataFrame:
    return txt.confound_ingest(Study(spark, root).text_files)


def component_ingest(spark: SparkSession, root: str) -> DataFrame:
    return txt.component_ingest(Study(spark, root).text_files)


def derivative_provenance(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return txt.derivative_provenance(s.dataset_files, s.text_files)


# Reference SQL (DuckDB) of unknown_selectors with the default requests.
UNKNOWN_SELECTORS_SQL = cat.unknown_selectors_sql(DEFAULT_SUBJECTS, DEFAULT_SESSIONS, DEFAULT_TASKS)


def unknown_selectors(spark: SparkSession, root: str) -> DataFrame:
    return cat.unknown_selectors(
        StudyJobs(spark, root).catalog, DEFAULT_SUBJECTS, DEFAULT_SESSIONS, DEFAULT_TASKS
    )


def entity_consistency(spark: SparkSession, root: str) -> DataFrame:
    return cat.entity_consistency(Study(spark, root).dataset_files)


def listing_reconcile(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return cat.listing_reconcile(s.dataset_files, s.text_files, s.image_headers)


def publish_outputs(spark: SparkSession, root: str) -> DataFrame:
    j = StudyJobs(spark, root)
    return cat.publish_outputs(j.catalog, j.kept)


def resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    j = StudyJobs(spark, root)
    return cat.resume_after_stop(j.catalog, j.kept, j.study.dataset_files)


def output_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Published files of earlier runs, with their source run and whether that is still there."""
    j = StudyJobs(spark, root)
    return cat.output_inventory(j.study.dataset_files, j.catalog, j.kept)


def run_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Task name and repetition time of every run, with the sidecars that they come from.

    Runs without a repetition time are logged.
    """
    s = Study(spark, root)
    found = cut(meta.run_metadata(cat.run_files(s.dataset_files), s.text_files))
    log_all(found.filter("tr is null").select("path"), "no sidecar gives a repetition time for %s")
    return found


# -- designs and motion ------------------------------------------------------------------


def design_build(spark: SparkSession, root: str) -> DataFrame:
    return des.design_build(StudyJobs(spark, root).design_inputs)


def confound_gaps(spark: SparkSession, root: str) -> DataFrame:
    return des.confound_gaps(StudyJobs(spark, root).design_inputs)


def design_rank(spark: SparkSession, root: str) -> DataFrame:
    return des.design_rank(StudyJobs(spark, root).design_inputs)


def motion_summary(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).motion_summary


def cohorts(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).cohorts


def excluded_subjects(spark: SparkSession, root: str) -> DataFrame:
    return coh.excluded_subjects(StudyJobs(spark, root).motion_summary)


def dof_loss(spark: SparkSession, root: str) -> DataFrame:
    return coh.dof_loss(StudyJobs(spark, root).motion_summary)


def motion_distribution(spark: SparkSession, root: str) -> DataFrame:
    return coh.motion_distribution(StudyJobs(spark, root).motion_summary)


def merge_summary_batches(spark: SparkSession, root: str) -> DataFrame:
    """Motion summaries computed per derivative folder and merged; repeated keys are left out and logged."""
    j = StudyJobs(spark, root)
    merged, repeated = coh.merge_folder_batches(j.catalog, j.kept, j.study.text_files)
    log_all(repeated, "strategy %s and run %s come from several folders: %s")
    return merged


def approx_motion_quantiles(spark: SparkSession, root: str) -> DataFrame:
    j = StudyJobs(spark, root)
    d = j.design_inputs
    fd = d.values.filter(F.col("name") == des.FD_COLUMN).select("file", F.col("value").alias("fd"))
    frames = d.runs.select("file", "task").join(fd, "file")
    return coh.approx_motion_quantiles(frames)


# -- images and cleaning --------------------------------------------------------------------


def image_audit(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return img.image_audit(s.image_headers, s.image_frames)


def image_ingest(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return img.image_ingest(s.image_headers, s.image_frames)


def import_images(spark: SparkSession, folder: str) -> DataFrame:
    """Voxel series of every whole image file below ``folder``; the others are logged with the reason."""
    tables = scratch_path(spark, f"imported/{uuid.uuid4().hex}")
    headers, frames = files.import_images(spark, folder, tables)
    problems = files.image_problems(headers, frames)
    log_all(problems, "%s gives no series: %s")
    series = img.image_ingest(headers.filter(F.col("problem").isNull()), frames, stills=True)
    return series.select("path", "voxel", "x", "y", "z", "values")


def spatial_smooth(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return sig.spatial_smooth(s.image_headers, s.image_frames)


def detrend(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return sig.detrend(s.image_headers, s.image_frames)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return sig.standardize(s.image_headers, s.image_frames)


def temporal_filter(spark: SparkSession, root: str) -> DataFrame:
    j = StudyJobs(spark, root)
    return sig.temporal_filter(j.catalog, j.study.image_headers, j.study.image_frames)


def regress_confounds(spark: SparkSession, root: str) -> DataFrame:
    j = StudyJobs(spark, root)
    s = j.study
    return sig.regress_confounds(j.catalog, s.text_files, s.image_headers, s.image_frames)


# -- regions, edges and quality ----------------------------------------------------------------


def resample_nearest(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return reg.resample_nearest(s.image_headers, s.image_frames)


def tissue_masks(spark: SparkSession, root: str) -> DataFrame:
    s = Study(spark, root)
    return reg.tissue_masks(s.image_headers, s.image_frames)


def lost_regions(spark: SparkSession, root: str) -> DataFrame:
    """Atlas regions that vanish on each run's voxel grid."""
    j = StudyJobs(spark, root)
    return reg.lost_regions(j.images.volumes, j.atlas)


def atlas_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distances between all regions of the study's atlas, from its label image."""
    return reg.atlas_distances(StudyJobs(spark, root).atlas)


def region_signals(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).region_signals


def connectivity(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).edges


def group_edges(spark: SparkSession, root: str) -> DataFrame:
    j = StudyJobs(spark, root)
    return reg.group_edges(j.edges, j.atlas)


def matrix_to_edges(spark: SparkSession, root: str) -> DataFrame:
    return qual.matrix_to_edges(Study(spark, root).region_distances)


def edges_to_matrix(spark: SparkSession, root: str) -> DataFrame:
    return qual.edges_to_matrix(qual.matrix_to_edges(Study(spark, root).region_distances))


def edge_context(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).edge_context


def qcfc(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).quality.qcfc()


def pearson_pvalue(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).quality.pvalues()


def qcfc_significant(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).quality.significant()


def qcfc_median(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).quality.median()


def approx_qcfc_median(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).quality.approx_median()


def distance_dependence(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).quality.distance_dependence()


def spearman_distance_dependence(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).quality.spearman_distance_dependence()


def edge_density(spark: SparkSession, root: str) -> DataFrame:
    return StudyJobs(spark, root).quality.density()


def strategy_scorecard(spark: SparkSession, root: str) -> DataFrame:
    j = StudyJobs(spark, root)
    return qual.strategy_scorecard(j.kept, j.cohorts, j.quality, coh.dof_loss(j.motion_summary))


# -- cleaning and the full comparison --------------------------------------------------------


def denoise_runs(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned voxel series of every run under every kept strategy."""
    return StudyJobs(spark, root).cleaned


def run_connectivity(spark: SparkSession, root: str) -> DataFrame:
    """Shrunk region correlations of every cleaned run under every kept strategy."""
    return StudyJobs(spark, root).cleaned_edges


EXAMPLE_CHOICE = Choice(
    subjects=("dense01", "00001"),
    tasks=("rest",),
    strategies=("24HMP_8Phys", "ICA-AROMA_2Phys"),
    atlas="atlases/atl-Lattice200_space-MNI152NLin2009cAsym_res-2_dseg.nii.gz",
    settings=sig.CleaningSettings(high_pass=0.01, low_pass=0.1, smooth=False),
)


def chosen_connectivity(spark: SparkSession, root: str, choice: Choice = EXAMPLE_CHOICE) -> DataFrame:
    """Region correlations of the chosen runs under the chosen strategies and settings.

    Only chosen pairs are cleaned; chosen names that match nothing are logged.
    """
    j = StudyJobs(spark, root, choice)
    for unmatched in j.unmatched_choices.collect():  # at most the names that the caller gave
        logging.getLogger(__name__).warning("no %s is named %s", unmatched.kind, unmatched.value)
    return j.cleaned_edges


def comparison(j: StudyJobs) -> DataFrame:
    """Scorecard of the study's strategies over the runs that were cleaned."""
    cleaned = j.cleaned_matrices.select("run", "strategy").distinct()
    used = j.cohorts.join(cleaned, ["run", "strategy"], "left_semi")
    return dn.compare_strategies(
        j.cleaned_edges, j.run_motion, j.distances, used, j.kept, coh.dof_loss(j.motion_summary)
    )


def compare_strategies(spark: SparkSession, root: str) -> DataFrame:
    """The whole comparison: files and strategies in, a two-cohort scorecard per strategy out."""
    return comparison(StudyJobs(spark, root))


def rank_strategies(spark: SparkSession, root: str) -> DataFrame:
    """Strategies of a comparison over both deliveries of a study, ranked by each metric."""
    return qual.rank_strategies(comparison(StudyJobs(spark, root, with_late=True)))


def rejected_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every run and strategy pair that cannot be cleaned, with the first reason."""
    return StudyJobs(spark, root).pair_reasons.filter(F.col("reason").isNotNull())


def edge_weight_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean cleaned edge weights of all strategies side by side, per cohort and edge."""
    j = StudyJobs(spark, root)
    return qual.edge_weight_pivot(j.cleaned_edges, j.motion_summary, j.kept)


def catalog_problems(spark: SparkSession, root: str) -> DataFrame:
    """Runs that lack something, and companions for which several files match."""
    j = StudyJobs(spark, root)
    return cat.catalog_problems(j.catalog, j.study.dataset_files)


def ingest_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every confound line, component document and image that ingestion set aside."""
    s = Study(spark, root)
    texts = txt.confound_quarantine(txt.confound_tables(s.text_files)).select(
        F.col("file").alias("path"), "line", F.lit("cell_count").alias("reason")
    )
    documents = txt.component_quarantine(s.text_files).select(F.col("file").alias("path"), "reason")
    images = img.image_quarantine(s.image_headers, s.image_frames).select("path", "reason")
    whole = documents.unionByName(images).withColumn("line", F.lit(None).cast("int"))
    return texts.unionByName(whole)


def tissue_signals(spark: SparkSession, root: str) -> DataFrame:
    """Mean CSF, white-matter and brain signal of every AROMA image, per frame."""
    return StudyJobs(spark, root).tissue


def override_tissue_signals(spark: SparkSession, root: str) -> DataFrame:
    """Designs of AROMA strategies with tissue columns recomputed from the AROMA image."""
    j = StudyJobs(spark, root)
    return dn.override_tissue_signals(j.design_inputs, j.tissue)


def resample_continuous(spark: SparkSession, root: str) -> DataFrame:
    """AROMA frames interpolated by cubic B-splines onto the 2 mm template grid."""
    s = Study(spark, root)
    return ana.resample_continuous(s.image_headers, s.image_frames)


OUTPUT_DIR_KEY = "stillwater.output.dir"


def output_root(spark: SparkSession) -> str:
    """Where published files go: the session's ``stillwater.output.dir``, else a
    fresh folder under the shared checkpoint folder."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured
    import os

    return os.path.join(ensure_checkpoint_dir(spark), "published", uuid.uuid4().hex)


def log_all(rows: DataFrame, message: str) -> None:
    """Log ``message`` for the first ``LOGGED`` of these rows, filled with their columns."""
    for row in rows.distinct().orderBy(*rows.columns).limit(LOGGED).collect():
        logging.getLogger(__name__).warning(message, *row)


def record_folder(folder: str) -> str:
    """Where the record of finished results lies in an output folder."""
    return f"{folder.rstrip('/')}/record.parquet"


def _write_images(j: StudyJobs, reasons: DataFrame, outputs: DataFrame, folder: str) -> DataFrame:
    """Clean the pairs of ``reasons`` that have none against them, write their images and record them.

    Runs that would share an output path are logged and not written.
    """
    own, shared = cat.with_own_path(outputs, "output")
    log_all(shared.select("output", "run"), "%s is not written, since another run has its path: %s")
    plans = j.plans(reasons.join(own, ["run", "strategy"], "left_semi"))
    named = own.join(j.catalog.select(F.col("path").alias("run"), "tr"), "run")
    written = cut(sinks.write_images(dn.denoised_frames(j.images, plans), j.images.volumes, named, folder))
    made = plans.select(F.col("path").alias("run"), "strategy").distinct().join(j.digests, "strategy")
    ledger.record(made.withColumn("edges_digest", F.lit(None).cast("string")), record_folder(folder))
    return written


def volume_export(spark: SparkSession, root: str) -> DataFrame:
    """Write every cleaned run image as one compressed image file per run and strategy.

    Returns ``(path, n_bytes)`` of the written files.
    """
    j = StudyJobs(spark, root)
    outputs = cat.output_images(j.catalog, j.kept, j.study.dataset_files)
    return _write_images(j, j.pair_reasons, outputs, output_root(spark))


def resume_denoise(spark: SparkSession, root: str) -> DataFrame:
    """Continue a stopped cleaning: clean and write only what is missing or out of date.

    An image is out of date if it is older than its inputs, or if the output
    folder's record says that it was made with other settings.
    Returns every pair with its output path, whether it was ``kept``,
    ``rejected`` or ``cleaned``, and the number of frames written.
    """
    j = StudyJobs(spark, root)
    pair = ["run", "strategy"]
    folder = output_root(spark)
    changed = ledger.pending(ledger.recorded(spark, record_folder(folder)), j.digests).filter("image")
    outputs = cut(
        cat.output_images(j.catalog, j.kept, j.study.dataset_files).join(changed.select(*pair, "image"), pair, "left")
        .withColumn("reason", F.coalesce("reason", F.when(F.col("image"), "changed"))).drop("image")
    )
    pending = j.pair_reasons.join(outputs.filter(F.col("reason").isNotNull()), pair, "left_semi")
    written = _write_images(j, pending, outputs, folder).select(
        F.expr("substring(path, {})".format(len(sinks.mounted(folder).rstrip("/")) + 2)).alias("output"),
        F.lit(True).alias("written"),
    )
    frames = j.images.volumes.select(F.col("path").alias("run"), F.col("n_expected").alias("frames"))
    action = (
        F.when(F.col("state").isNull(), "kept").when(F.col("reason").isNotNull(), "rejected").otherwise("cleaned")
    )
    return (
        outputs.withColumnRenamed("reason", "state").join(j.pair_reasons, pair)
        .join(written, "output", "left").join(frames, "run", "left")
        .select("run", "strategy", "output", action.alias("action"), F.when(F.col("written"), F.col("frames")).alias("frames"))
    )


def publish_results(spark: SparkSession, root: str) -> DataFrame:
    """Compare all strategies over both deliveries of a study and write the result tables as files.

    Returns each written file with its header and number of lines.
    """
    j = StudyJobs(spark, root, with_late=True)
    weights = qual.edge_weight_pivot(j.cleaned_edges, j.motion_summary, j.kept)
    lines = sinks.result_lines(
        j.motion_summary, comparison(j), weights, coh.excluded_subjects(j.motion_summary), j.kept
    )
    folder = f"{output_root(spark)}/results"
    written = cut(sinks.write_lines(lines, folder)).select(F.regexp_extract("path", "[^/]*$", 0).alias("file"))
    return sinks.written_tables(spark, folder).join(written, "file", "left_semi")


def publish_run_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the design and matrix of every cleaned run, and each strategy's matrices in one file.

    Returns ``(file, kind, shape, total)`` of the files as read back.  Regions
    that a run lacks, and runs that would share a path, are logged.
    """
    j = StudyJobs(spark, root)
    cleaned = cut(j.cleaned_matrices.select("run", "strategy").distinct())
    outputs = cat.publish_outputs(j.catalog, j.kept).filter("kind != 'image'").join(cleaned, ["run", "strategy"], "left_semi")
    own, shared = cat.with_own_path(cut(outputs), "path")
    log_all(shared.select("path", "run"), "%s is not written, since another run has its path: %s")
    lost = reg.lost_regions(j.images.volumes, j.atlas).join(cleaned.select("run").distinct(), "run", "left_semi")
    log_all(lost.groupBy("run").agg(F.array_sort(F.collect_list("roi")).alias("regions")), "%s lacks the regions %s")

    folder = sinks.mounted(output_root(spark))
    designs = sinks.write_design_tsvs(j.full_inputs.complete_design, own.filter("kind = 'design'"), folder)
    labels = j.atlas.select(F.explode(F.array_distinct("a_labels")).alias("label")).filter("label != 0")
    labels = sorted(int(row.label) for row in labels.collect())  # as many as the atlas has regions
    matrices = sinks.write_matrices(j.cleaned_edges, own.filter("kind = 'matrix'"), labels, folder)
    files = sinks.read_back(cut(designs).unionByName(matrices))
    kind = F.when(F.size("shape") == 3, "group").when(F.col("path").endswith(".npy"), "matrix").otherwise("design")
    name = F.substring("path", F.lit(len(folder.rstrip("/")) + 2), F.length("path"))
    return cut(files.select(name.alias("file"), kind.alias("kind"), "shape", "total"))


def motion_regression_slice(spark: SparkSession, root: str) -> DataFrame:
    """Median edge-motion correlation per design: nothing regressed, or framewise displacement."""
    j = StudyJobs(spark, root)
    s = j.study
    return dn.motion_regression_slice(j.catalog, s.text_files, s.image_headers, s.image_frames)


# -- streaming ------------------------------------------------------------------------------------


def stream_motion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Motion figures per confound file, kept current as text file versions stream in."""
    Study(spark, root)
    return streams.run_motion_summary(spark, table_path(root, "text_files"))


def stream_run_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Preprocessed run counts per folder, subject and task from the streamed listing."""
    Study(spark, root)
    return streams.run_catalog_counts(spark, table_path(root, "dataset_files"))


def stream_frame_audit(spark: SparkSession, root: str) -> DataFrame:
    """Image audit kept current as frames stream in."""
    Study(spark, root)
    return streams.run_frame_audit(spark, table_path(root, "image_headers"), table_path(root, "image_frames"))


def stream_region_signals(spark: SparkSession, root: str) -> DataFrame:
    """Region signals of each run emitted as soon as its frames are complete on the stream."""
    Study(spark, root)
    return streams.run_region_signals(spark, table_path(root, "image_headers"), table_path(root, "image_frames"))
