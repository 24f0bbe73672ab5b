"""Nuisance design matrices, motion summaries and design diagnostics.

For every run with a confound table and every strategy, the design is built
column by column: ``(run, strategy, col_idx, name, points)``, with the column's
values in frame order.  A small *column plan* per pair decides which columns
enter and in what order; each then comes as a whole from one join with the
run's confound series.  The long form has a row for each value and is only
made where it is the result.

Column order: non-steady-state indicators; cosine drifts when aCompCor is on;
the families white matter, CSF, global signal and motion, each as its raw
columns followed by the temporal derivative, quadratic and derivative-quadratic
expansions; up to five retained CSF then five retained WM aCompCor components
in document order; one indicator per spike frame.
"""

from __future__ import annotations

import copy
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stillwater.operators.catalog import with_strategies
from stillwater.session import cut
from stillwater.sources import texts

# Confound columns of each signal family, in design order.
FAMILY_COLUMNS = {
    "wm": ["white_matter"],
    "csf": ["csf"],
    "gs": ["global_signal"],
    "motion": ["trans_x", "trans_y", "trans_z", "rot_x", "rot_y", "rot_z"],
}
FAMILY_ORDER = ["wm", "csf", "gs", "motion"]
TISSUE_FAMILIES = ("wm", "csf", "gs")
TISSUE_SOURCES = ["white_matter", "csf", "global_signal"]
EXPANSIONS = ["raw", "td", "quad", "td_quad"]
FD_COLUMN = "framewise_displacement"
DVARS_COLUMN = "std_dvars"
COMPONENTS_PER_MASK = 5
COMPONENT_MASKS = ["CSF", "WM"]

USED_COLUMNS = [c for cols in FAMILY_COLUMNS.values() for c in cols] + [FD_COLUMN, DVARS_COLUMN]

# Exclusion limits for a run: mean FD (mm), max FD (mm), spike percentage.
MEAN_FD_LIMIT = 0.2
MAX_FD_LIMIT = 5.0
SPIKE_PERCENT_LIMIT = 40.0


# Designs whose columns one task builds, or sorts and solves.
DESIGNS_IN_TASK = 100


class DesignInputs:
    """Confound tables of the catalogued runs, parsed once and shared by the
    design, summary and gap jobs."""

    def __init__(self, catalog: DataFrame, kept: DataFrame, text_files: DataFrame):
        self.spark = catalog.sparkSession
        runs = catalog.filter(F.col("confounds_tsv").isNotNull()).select(
            F.col("path").alias("run"), "subject", "session", "task",
            F.col("confounds_tsv").alias("file"), F.col("confounds_json").alias("json"),
        )
        # Only the tables of catalogued runs are parsed.
        tables = texts.confound_tables(text_files).join(runs.select("file").distinct(), "file", "left_semi")
        self.tables = cut(tables.select("file", "header", "lines", "n_frames"))
        self.header = cut(texts.confound_header(self.tables))
        # Columns any design or summary can use; the rest of each table is never shuffled.
        self.values = (
            texts.confound_values(self.tables)
            .filter(
                F.col("name").isin(*USED_COLUMNS)
                | F.col("name").contains("non_steady_state")
                | F.col("name").contains("cosine")
                | F.col("name").startswith("a_comp_cor")
            )
        )
        self.values = cut(self.values)
        self.components = cut(texts.component_ingest(text_files))
        self.runs = cut(runs)
        self.pairs = cut(with_strategies(self.runs, kept))
        self.tissue = None

    def with_tissue(self, tissue: DataFrame) -> "DesignInputs":
        """Use ``(run, name, t, value)`` tissue signals for AROMA strategies.

        Their ``white_matter``, ``csf`` and ``global_signal`` columns are then
        taken from these signals (before expansion) instead of the TSV.
        Returns a copy; the shared parsed tables are not rebuilt.
        """
        other = copy.copy(self)
        other.tissue = tissue
        other.__dict__.pop("complete_columns", None)
        return other

    @cached_property
    def complete_columns(self) -> DataFrame:
        """The design columns of every buildable pair, AROMA strategies included, written once."""
        return cut(packed_columns(self, include_aroma=True))

    @property
    def complete_design(self) -> DataFrame:
        """The same columns in long form."""
        return long_form(self.complete_columns)

    # -- column plan -------------------------------------------------------

    @staticmethod
    def _family_plan(interleaved: bool):
        """Literal array of every possible family column with its sort key."""
        rows = []
        for f_idx, fam in enumerate(FAMILY_ORDER):
            for m_idx, src in enumerate(FAMILY_COLUMNS[fam]):
                for e_idx, exp in enumerate(EXPANSIONS):
                    name = src if exp == "raw" else f"{src}_{exp}"
                    if interleaved:
                        order = [2, f_idx, 0 if exp == "raw" else 1, m_idx, e_idx]
                    else:
                        order = [2, f_idx, e_idx, m_idx, 0]
                    rows.append(
                        F.struct(
                            F.lit(fam).alias("family"), F.lit(src).alias("source"), F.lit(exp).alias("expansion"),
                            F.lit(name).alias("name"), F.array(*[F.lit(o) for o in order]).alias("sort_key"),
                        )
                    )
        return F.array(*rows)

    def column_plan(self, interleaved: bool = False) -> DataFrame:
        """``(run, strategy, sort_key, name, source, expansion)`` for every
        non-spike design column present in the run's confound table."""
        pairs = self.pairs
        hdr = self.header
        non_steady = pairs.join(hdr.filter(F.col("name").contains("non_steady_state")), "file").select(
            "run", "strategy", "file", F.array(F.lit(0), "ordinal").alias("sort_key"),
            "name", F.col("name").alias("source"), F.lit("raw").alias("expansion"),
        )
        cosine = pairs.filter("acompcor").join(hdr.filter(F.col("name").contains("cosine")), "file").select(
            "run", "strategy", "file", F.array(F.lit(1), "ordinal").alias("sort_key"),
            "name", F.col("name").alias("source"), F.lit("raw").alias("expansion"),
        )
        setting = F.expr(
            "CASE family WHEN 'wm' THEN wm WHEN 'csf' THEN csf WHEN 'gs' THEN gs ELSE motion END"
        )
        fam_pairs = pairs.select("*", F.inline(self._family_plan(interleaved)))
        fam_pairs = fam_pairs.filter(
            (setting != "off")
            & (
                (F.col("expansion") == "raw")
                | ((F.col("expansion") == "td") & setting.contains("_td"))
                | (F.col("expansion").isin("quad", "td_quad") & setting.contains("_td") & setting.contains("_quad"))
            )
        )
        present = hdr.select("file", F.col("name").alias("source"))
        if self.tissue is not None:
            recomputed = self.runs.select("run", "file").join(
                self.tissue.select("run", F.col("name").alias("source")).distinct(), "run"
            ).select("file", "source")
            present = present.unionByName(recomputed).distinct()
        families = fam_pairs.join(present, ["file", "source"], "left_semi").select(
            "run", "strategy", "file", "sort_key", "name", "source", "expansion"
        )
        acompcor = (
            pairs.filter("acompcor")
            .join(self.top_components(), "json")
            .join(present.withColumnRenamed("source", "name"), ["file", "name"], "left_semi")
            .select(
                "run", "strategy", "file",
                F.array(F.lit(3), F.when(F.col("mask") == "CSF", 0).otherwise(1), "rank").alias("sort_key"),
                "name", F.col("name").alias("source"), F.lit("raw").alias("expansion"),
            )
        )
        return non_steady.unionByName(cosine).unionByName(families).unionByName(acompcor)

    def top_components(self) -> DataFrame:
        """``(json, name, mask, rank)`` of the components a run's aCompCor designs use, in document order."""
        order = Window.partitionBy("file", "mask").orderBy("ordinal")
        usable = F.col("retained") & F.col("mask").isin(*COMPONENT_MASKS) & F.col("name").startswith("a_comp_cor")
        ranked = self.components.filter(usable).withColumn("rank", F.row_number().over(order))
        return ranked.filter(F.col("rank") <= COMPONENTS_PER_MASK).select(
            F.col("file").alias("json"), "name", "mask", "rank"
        )

    # -- spikes ------------------------------------------------------------

    def motion_frames(self) -> DataFrame:
        """``(file, t, fd, dvars)`` from each confound table (NULL when absent)."""
        v = self.values.filter(F.col("name").isin(FD_COLUMN, DVARS_COLUMN))
        return v.groupBy("file", "t").agg(
            F.max(F.when(F.col("name") == FD_COLUMN, F.col("value"))).alias("fd"),
            F.max(F.when(F.col("name") == DVARS_COLUMN, F.col("value"))).alias("dvars"),
        )

    def spikes(self) -> DataFrame:
        """``(run, strategy, spike, t)``: flagged frames numbered in time order."""
        flagged = (
            self.pairs.filter("spikes_on")
            .select("run", "strategy", "file", "fd_th", "dvars_th")
            .join(self.motion_frames(), "file")
            .filter(
                F.coalesce((F.col("fd_th") > 0) & (F.col("fd") > F.col("fd_th")), F.lit(False))
                | F.coalesce((F.col("dvars_th") > 0) & (F.col("dvars") > F.col("dvars_th")), F.lit(False))
            )
        )
        w = Window.partitionBy("run", "strategy").orderBy("t")
        return flagged.select("run", "strategy", "t", (F.row_number().over(w) - 1).cast("int").alias("spike"))

    # -- requirements ------------------------------------------------------

    def required_columns(self) -> DataFrame:
        """``(run, strategy, file, missing)`` for required columns the table lacks."""
        req = []
        for fam in FAMILY_ORDER:
            cond = F.col(fam) != "off"
            if fam in TISSUE_FAMILIES:
                cond = cond & ~F.col("aroma")
            for src in FAMILY_COLUMNS[fam]:
                req.append(F.when(cond, F.lit(src)))
        req.append(F.when(F.coalesce(F.col("fd_th") > 0, F.lit(False)), F.lit(FD_COLUMN)))
        req.append(F.when(F.coalesce(F.col("dvars_th") > 0, F.lit(False)), F.lit(DVARS_COLUMN)))
        needed = self.pairs.select(
            "run", "strategy", "file", F.explode(F.filter(F.array(*req), lambda c: c.isNotNull())).alias("missing")
        )
        present = self.header.select("file", F.col("name").alias("missing"))
        return needed.join(present, ["file", "missing"], "left_anti")

    def lacking_columns(self) -> DataFrame:
        """``(run, strategy, missing)`` for everything a pair's design needs and can't have.

        Besides required columns these are components that the metadata names
        but the table lacks and, once tissue signals are given, those that an
        AROMA strategy needs and the run's AROMA image did not yield.
        """
        keys = ["run", "strategy"]
        lacking = self.required_columns().select(*keys, "missing")
        present = self.header.select("file", F.col("name").alias("missing"))
        components = self.pairs.filter("acompcor").join(self.top_components(), "json")
        components = components.select(*keys, "file", F.col("name").alias("missing"))
        lacking = lacking.unionByName(components.join(present, ["file", "missing"], "left_anti").select(*keys, "missing"))
        if self.tissue is None:
            return lacking
        wanted = [F.when(F.col(fam) != "off", F.lit(src)) for fam in TISSUE_FAMILIES for src in FAMILY_COLUMNS[fam]]
        signals = self.pairs.filter("aroma").select(
            *keys, F.explode(F.filter(F.array(*wanted), lambda c: c.isNotNull())).alias("missing")
        )
        known = self.tissue.select("run", F.col("name").alias("missing")).distinct()
        return lacking.unionByName(signals.join(known, ["run", "missing"], "left_anti").select(*keys, "missing"))


def confound_gaps(inputs: DesignInputs) -> DataFrame:
    """Required confound columns missing from each run's table, per strategy."""
    return inputs.required_columns().select("run", "strategy", "missing").distinct()


def _gathered_series(values: DataFrame, *keys: str) -> DataFrame:
    """One row per series: its ``points`` ``(t, value, td)`` in frame order, ``td`` being the change since the last."""
    stored = values.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("t", "value"))).alias("stored"))
    change = lambda x, i: F.when(i == 0, F.lit(0.0)).otherwise(x["value"] - F.col("stored")[i - 1]["value"])
    return stored.select(*keys, F.transform("stored", lambda x, i: F.struct(
        x["t"].alias("t"), x["value"].alias("value"), change(x, i).alias("td"))).alias("series"))


def design_pairs(inputs: DesignInputs, include_aroma: bool = False) -> DataFrame:
    """Pairs whose design can be built: nothing that it needs is missing."""
    pairs = inputs.pairs if include_aroma else inputs.pairs.filter(~F.col("aroma"))
    rejected = inputs.lacking_columns().select("run", "strategy").distinct()
    return pairs.join(rejected, ["run", "strategy"], "left_anti")


def rejected_pairs(inputs: DesignInputs) -> DataFrame:
    """Non-AROMA pairs rejected for missing columns, with the missing names."""
    return (
        inputs.lacking_columns()
        .join(inputs.pairs.filter(~F.col("aroma")).select("run", "strategy"), ["run", "strategy"])
        .groupBy("run", "strategy")
        .agg(F.array_sort(F.collect_set("missing")).alias("missing"))
    )


def design_columns(inputs: DesignInputs, pairs: DataFrame, interleaved: bool = False) -> DataFrame:
    """``(run, strategy, file, col_idx, name, source, expansion, spike_t)`` per column."""
    plan = inputs.column_plan(interleaved).join(pairs.select("run", "strategy"), ["run", "strategy"], "left_semi")
    w = Window.partitionBy("run", "strategy").orderBy("sort_key")
    plan = plan.withColumn("col_idx", (F.row_number().over(w) - 1).cast("int"))
    counts = plan.groupBy("run", "strategy").agg(F.count(F.lit(1)).cast("int").alias("n_plain"))
    spikes = (
        inputs.spikes()
        .join(pairs.select("run", "strategy", "file"), ["run", "strategy"])
        .join(counts, ["run", "strategy"], "left")
        .select(
            "run", "strategy", "file",
            (F.coalesce("n_plain", F.lit(0)) + F.col("spike")).cast("int").alias("col_idx"),
            F.concat(F.lit("spike_"), F.col("spike").cast("string")).alias("name"),
            F.lit(None).cast("string").alias("source"), F.lit("spike").alias("expansion"),
            F.col("t").alias("spike_t"),
        )
    )
    plain = plan.select(
        "run", "strategy", "file", "col_idx", "name", "source", "expansion", F.lit(None).cast("int").alias("spike_t")
    )
    return plain.unionByName(spikes)


def design_tasks(inputs: DesignInputs) -> int:
    """Tasks among which the designs of all pairs are dealt."""
    return 1 + inputs.pairs.count() // DESIGNS_IN_TASK


def packed_columns(inputs: DesignInputs, interleaved: bool = False, include_aroma: bool = False) -> DataFrame:
    """``(run, strategy, col_idx, name, points)`` of every buildable pair; ``points`` are ``(t, value)`` in order.

    Every strategy repeats a run's series, so the columns are many times larger
    than what they are joined from; the join's tasks are counted by designs.
    """
    keys = ["run", "strategy", "col_idx", "name"]
    tasks = design_tasks(inputs)

    def matched(columns: DataFrame, found: DataFrame, *by: str) -> DataFrame:
        return columns.repartition(tasks, *by).join(found.repartition(tasks, *by), list(by))

    cols = design_columns(inputs, design_pairs(inputs, include_aroma), interleaved)
    taken = cols.filter(F.col("expansion") != "spike")
    series = _gathered_series(inputs.values.withColumnRenamed("name", "source"), "file", "source")
    if inputs.tissue is None:
        found = matched(taken, series, "file", "source").select(*keys, "expansion", "series")
    else:
        aroma = inputs.pairs.filter("aroma").select("run", "strategy", F.lit(True).alias("aroma"))
        taken = taken.join(aroma, ["run", "strategy"], "left")
        recomputed = F.col("aroma").isNotNull() & F.col("source").isin(*TISSUE_SOURCES)
        tissue = _gathered_series(inputs.tissue.withColumnRenamed("name", "source"), "run", "source")
        found = matched(taken.filter(~recomputed), series, "file", "source").select(*keys, "expansion", "series")
        found = found.unionByName(
            matched(taken.filter(recomputed), tissue, "run", "source").select(*keys, "expansion", "series")
        )

    def points(value):
        return F.transform("series", lambda x: F.struct(x["t"].alias("t"), value(x).alias("value")))

    expanded = (
        F.when(F.col("expansion") == "raw", points(lambda x: x["value"]))
        .when(F.col("expansion") == "td", points(lambda x: x["td"]))
        .when(F.col("expansion") == "quad", points(lambda x: x["value"] * x["value"]))
        .otherwise(points(lambda x: x["td"] * x["td"]))
    )
    spikes = matched(cols.filter(F.col("expansion") == "spike"), inputs.tables.select("file", "n_frames"), "file")
    frames = F.transform(F.sequence(F.lit(0), F.col("n_frames") - 1), lambda t: F.struct(
        t.cast("int").alias("t"), F.when(t == F.col("spike_t"), 1.0).otherwise(0.0).alias("value")))
    return found.select(*keys, expanded.alias("points")).unionByName(spikes.select(*keys, frames.alias("points")))


def long_form(columns: DataFrame) -> DataFrame:
    """``(run, strategy, col_idx, name, t, value)``: a row for each value of the columns."""
    return columns.select("run", "strategy", "col_idx", "name", F.inline("points"))


def design_build(inputs: DesignInputs, interleaved: bool = False, include_aroma: bool = False) -> DataFrame:
    """Long-form design ``(run, strategy, col_idx, name, t, value)`` of every buildable pair."""
    return long_form(packed_columns(inputs, interleaved, include_aroma))


def inclusion_flag(mean_fd, max_fd, perc_spikes, mean_limit: float = MEAN_FD_LIMIT,
                   max_limit: float = MAX_FD_LIMIT, spike_limit: float = SPIKE_PERCENT_LIMIT):
    """0 when any figure strictly exceeds its limit (NULL never does), else 1."""
    return F.when(
        F.coalesce(mean_fd > mean_limit, F.lit(False))
        | F.coalesce(max_fd > max_limit, F.lit(False))
        | F.coalesce(perc_spikes > spike_limit, F.lit(False)),
        0,
    ).otherwise(1)


def motion_summary(inputs: DesignInputs) -> DataFrame:
    """Per run and kept strategy: FD statistics, spikes, regressor count, inclusion."""
    fd = (
        inputs.values.filter(F.col("name") == FD_COLUMN)
        .groupBy("file")
        .agg(F.avg("value").alias("mean_fd"), F.max("value").alias("max_fd"))
    )
    frames = inputs.tables.select("file", "n_frames")
    spikes = inputs.spikes().groupBy("run", "strategy").agg(F.count(F.lit(1)).alias("n_spikes"))
    plain = inputs.column_plan().groupBy("run", "strategy").agg(F.count(F.lit(1)).alias("n_plain"))
    out = (
        inputs.pairs.select("run", "strategy", "subject", "session", "task", "file")
        .join(frames, "file", "left")
        .join(fd, "file", "left")
        .join(spikes, ["run", "strategy"], "left")
        .join(plain, ["run", "strategy"], "left")
    )
    n_spikes = F.coalesce("n_spikes", F.lit(0)).cast("long")
    perc = F.try_divide(100.0 * n_spikes, F.col("n_frames"))
    include = inclusion_flag(F.col("mean_fd"), F.col("max_fd"), perc)
    return out.select(
        "strategy", "run", "subject", "session", "task",
        F.col("n_frames").cast("int").alias("n_frames"),
        "mean_fd", "max_fd",
        n_spikes.alias("n_spikes"),
        perc.alias("perc_spikes"),
        (F.coalesce("n_plain", F.lit(0)) + n_spikes).cast("long").alias("n_conf"),
        include.cast("int").alias("include"),
    )


def _rank_of_group(pdf: pd.DataFrame) -> pd.DataFrame:
    n_frames = int(pdf["n_frames"].iloc[0])
    cols = pdf.dropna(subset=["col_idx"])
    k = int(cols["col_idx"].nunique()) if len(cols) else 0
    rank = 0
    if k > 0 and n_frames > 0:
        x = np.zeros((n_frames, k))
        idx = {c: i for i, c in enumerate(sorted(cols["col_idx"].unique()))}
        for col, t, value in zip(cols["col_idx"], cols["t"], cols["value"]):
            ok = (t >= 0) & (t < n_frames)
            x[t[ok], idx[col]] = np.nan_to_num(np.asarray(value, dtype=float)[ok])
        x = detrend_matrix(x)
        s = np.linalg.svd(x, compute_uv=False)
        if s.size and s[0] > 0:
            tol = max(n_frames, k) * s[0] * np.finfo(float).eps
            rank = int((s > tol).sum())
    return pd.DataFrame(
        {
            "run": [pdf["run"].iloc[0]],
            "strategy": [pdf["strategy"].iloc[0]],
            "n_frames": [n_frames],
            "n_conf": [k],
            "rank": [rank],
        }
    )


def detrend_matrix(x: np.ndarray) -> np.ndarray:
    """Remove each column's least-squares line over t = 0..T-1."""
    t_len = x.shape[0]
    if t_len == 0:
        return x
    t = np.arange(t_len, dtype=float)
    tc = t - t.mean()
    denom = (tc * tc).sum()
    xc = x - x.mean(axis=0)
    slope = (tc[:, None] * xc).sum(axis=0) / denom if denom > 0 else np.zeros(x.shape[1])
    return xc - tc[:, None] * slope


def design_rank(inputs: DesignInputs) -> DataFrame:
    """Numerical rank and residual degrees of freedom of every buildable design.

    Each design is one small group (frames x columns), solved by SVD on the
    executor that holds it.  The tasks are counted by designs, since their
    columns repeat each other and look small when they are compressed.
    """
    tasks = design_tasks(inputs)
    pairs = design_pairs(inputs).join(inputs.tables.select("file", "n_frames"), "file")
    pairs, design = (x.repartition(tasks, "run", "strategy") for x in (pairs, packed_columns(inputs)))
    rows = pairs.select("run", "strategy", "n_frames").join(design, ["run", "strategy"], "left").select(
        "run", "strategy", "n_frames", "col_idx", F.col("points.t").alias("t"), F.col("points.value").alias("value")
    )
    ranked = rows.groupBy("run", "strategy").applyInPandas(
        _rank_of_group, "run string, strategy string, n_frames int, n_conf int, rank int"
    )
    return ranked.select(
        "run", "strategy", "n_frames", "n_conf", "rank",
        (F.col("n_frames") - F.col("rank")).cast("int").alias("residual_dof"),
        (F.col("n_frames") - F.col("rank") <= 0).alias("exhausted"),
        (F.col("n_conf") - F.col("rank")).cast("int").alias("duplicated"),
    )
