"""Which run and strategy pairs can be cleaned, and why the others cannot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.operators import design as des
from stillwater.operators.signal import SHORT_BAND_PASS, SHORT_HIGH_PASS, CleaningSettings
from stillwater.session import cut


def pair_reasons(inputs: des.DesignInputs, catalog: DataFrame, volumes: DataFrame, kept: DataFrame,
                 settings: CleaningSettings = CleaningSettings()) -> DataFrame:
    """``(run, strategy, reason)`` of every catalogued run under every kept strategy.

    ``reason`` is the first obstacle, or NULL if the pair can be cleaned.
    ``inputs`` must carry the tissue signals of the AROMA images.
    """
    keys = ["run", "strategy"]
    well_formed = F.size(F.filter("lines", lambda x: F.size(F.split(x, "\t")) == F.size("header")))
    tables = inputs.tables.select("file", "n_frames", well_formed.alias("n_lines"))
    images = volumes.select(F.col("path").alias("run"), F.col("n_expected").alias("n_image"))
    components = inputs.components.select(F.col("file").alias("json"), F.lit(True).alias("has_components")).distinct()
    aroma = inputs.tissue.groupBy("run").agg(F.count_distinct("t").alias("n_aroma"))
    missing = inputs.lacking_columns().select(*keys, F.lit(True).alias("lacks_column")).distinct()
    nulls = (
        inputs.complete_columns
        .filter(F.exists("points.value", lambda x: x.isNull()))
        .select(*keys, F.lit(True).alias("has_null"))
        .distinct()
    )
    runs = catalog.select(
        F.col("path").alias("run"), "tr", F.col("confounds_tsv").alias("file"), F.col("confounds_json").alias("json")
    )
    facts = (
        runs.join(images, "run", "left").join(tables, "file", "left").join(components, "json", "left")
        .join(aroma, "run", "left")
        .crossJoin(kept.select("strategy", F.col("aroma").alias("is_aroma"), "acompcor"))  # every pair is wanted
        .join(missing, keys, "left").join(nulls, keys, "left")
    )
    cutoff = F.when(F.col("acompcor"), settings.high_pass).otherwise(settings.low_pass)
    shortest = F.when(F.col("acompcor"), SHORT_HIGH_PASS).otherwise(SHORT_BAND_PASS)
    wrong_length = (F.col("n_lines") != F.col("n_image")) | (F.col("is_aroma") & (F.col("n_aroma") != F.col("n_image")))
    reason = (
        F.when(F.col("n_image").isNull(), "no_image")
        .when(F.coalesce("n_frames", F.lit(0)) == 0, "no_confounds")
        .when(F.coalesce(F.col("tr") <= 0, F.lit(True)), "no_tr")
        .when(F.col("acompcor") & F.col("has_components").isNull(), "no_components")
        .when(F.col("is_aroma") & F.col("n_aroma").isNull(), "no_aroma")
        .when(F.col("lacks_column"), "missing_column")
        .when(wrong_length, "length_mismatch")
        .when(F.col("has_null"), "null_regressor")
        .when(F.col("n_image") <= shortest, "short_run")
        .when(cutoff >= 1 / (2 * F.col("tr")), "bad_cutoff")
    )
    return cut(facts.select(*keys, reason.alias("reason")))
