"""Access to the study's tables, one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stillwater.session import ship_package

STUDY_TABLES = (
    "dataset_files",
    "text_files",
    "image_headers",
    "image_frames",
    "strategy_files",
    "region_distances",
)


def table_path(root: str, name: str) -> str:
    """Location of one table of a study stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a study stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing lies at ``path``; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# The tables that a later delivery of the same study adds its rows to.
LATE_TABLES = {
    "dataset_files": "late_files",
    "text_files": "late_texts",
    "image_headers": "late_headers",
    "image_frames": "late_frames",
}


class Study:
    """Lazily read tables of one study folder, with its late delivery if wanted."""

    def __init__(self, spark: SparkSession, root: str, with_late: bool = False):
        self.spark = spark
        self.root = root
        self.with_late = with_late
        ship_package(spark)

    def delivered(self, name: str) -> DataFrame:
        """What the late delivery adds to one table."""
        table = read_table(self.spark, self.root, LATE_TABLES[name])
        return spread_frames(table) if name == "image_frames" else table

    def __getattr__(self, name: str) -> DataFrame:
        if name not in STUDY_TABLES:
            raise AttributeError(name)
        table = read_table(self.spark, self.root, name)
        if self.with_late and name in LATE_TABLES:
            table = table.unionByName(read_table(self.spark, self.root, LATE_TABLES[name]))
        if name == "image_frames":
            table = spread_frames(table)
        setattr(self, name, table)
        return table


def spread_frames(frames: DataFrame) -> DataFrame:
    """Frames spread over the session's cores when the scan yields fewer splits.

    Frame rows are large and their per-row work (audits, smoothing,
    interpolation) is heavy, so a small study stored in one or two files
    would otherwise run it in one or two tasks.  A scan of a large study
    already has many more splits than cores and is returned as it is.
    """
    cores = frames.sparkSession.sparkContext.defaultParallelism
    if frames.rdd.getNumPartitions() >= cores:
        return frames
    return frames.repartition(cores, "path", "frame")
