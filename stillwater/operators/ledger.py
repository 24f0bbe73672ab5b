"""What results were made with, and which are out of date after a change.

Every finished result is recorded with digests of all settings that its rules
use.  A later plan gives the digests that results should have now; only where
they differ is work to be done again.  Texts that describe a strategy, or
settings that a strategy ignores, don't enter a digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stillwater.operators.signal import CleaningSettings
from stillwater.sources.tables import read_if_present

#: What a strategy removes; its name is the key and its description decides nothing.
REMOVED = ("wm", "csf", "gs", "motion", "acompcor", "aroma", "spikes_on", "fd_th", "dvars_th")
DIGESTS = ("image_digest", "edges_digest")


def _digest(*values: Column) -> Column:
    """SHA-256 of the values; a missing one differs from every other."""
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


def digests(kept: DataFrame, settings: CleaningSettings, atlas: DataFrame) -> DataFrame:
    """``(strategy, image_digest, edges_digest)``: what cleaned images and edges depend on.

    The low-pass filter doesn't apply with aCompCor, and images of AROMA
    strategies are never smoothed.  Edges also depend on the atlas' labels and
    grid, whatever its file is called.
    """
    image = _digest(
        F.lit(float(settings.high_pass)).alias("high_pass"),
        F.when(~F.col("acompcor"), F.lit(float(settings.low_pass))).alias("low_pass"),
        (~F.col("aroma") & F.lit(settings.smooth)).alias("smooth"),
        *REMOVED,
    )
    regions = atlas.select(_digest(*[F.col(c) for c in atlas.columns if c != "atlas"]).alias("regions"))
    cleaned = kept.select("strategy", image.alias("image_digest")).crossJoin(regions)  # one atlas
    return cleaned.select("strategy", "image_digest", _digest(F.col("image_digest"), F.col("regions")).alias("edges_digest"))


def pending(finished: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(run, strategy, image, edges)`` for each finished pair of which something is out of date.

    ``finished`` has the digests that each ``(run, strategy)`` was made with, a
    missing one standing for a result that was never made; ``wanted`` has those
    of each strategy now.  Pairs of strategies that are gone are not listed.
    """
    now = wanted.select("strategy", *[F.col(d).alias(f"{d}_now") for d in DIGESTS])
    differs = lambda d: ~F.col(d).eqNullSafe(F.col(f"{d}_now"))
    compared = finished.join(now, "strategy").select(
        "run", "strategy", differs("image_digest").alias("image"), differs("edges_digest").alias("edges")
    )
    return compared.filter("image or edges")


def record(done: DataFrame, folder: str) -> None:
    """Add finished pairs ``(run, strategy, image_digest, edges_digest)`` to the record in ``folder``."""
    done.select("run", "strategy", *DIGESTS).withColumn("recorded", F.current_timestamp()).write.mode("append").parquet(folder)


def recorded(spark: SparkSession, folder: str) -> DataFrame:
    """The newest entry of every pair in the record in ``folder``; none if there is no record yet."""
    entries = read_if_present(spark, folder)
    if entries is None:
        return spark.createDataFrame([], "run string, strategy string, image_digest string, edges_digest string")
    newest = Window.partitionBy("run", "strategy").orderBy(F.desc("recorded"), *DIGESTS)
    return entries.withColumn("age", F.row_number().over(newest)).filter("age = 1").drop("age", "recorded")
