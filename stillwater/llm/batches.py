"""Small helpers shared by the text operators: reading tables and mapping rows in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stillwater.session import ship_package

#: Rows handed to one call of a row function; long texts are held only this many at a time.
ROWS = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder; the path may be in any store that Spark reads."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def map_rows(
    df: DataFrame,
    schema: str,
    make: Callable[[], Callable[[list[list]], Iterable[tuple]]],
) -> DataFrame:
    """Apply a row function to the columns of ``df`` and return its rows under ``schema``.

    ``make`` is called once per task and returns a function that takes a chunk
    as one list per column and yields result tuples.  Nothing is kept between
    chunks unless that function keeps it, so memory stays bounded and a task
    can be repeated on another executor.
    """
    spark = df.sparkSession
    ship_package(spark)
    target = _arrow_schema(spark, schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                rows = list(function([column.to_pylist() for column in part.columns]))
                if rows:
                    columns = [pa.array(c, type=f.type) for c, f in zip(zip(*rows), target)]
                    yield pa.RecordBatch.from_arrays(columns, schema=target)

    return df.mapInArrow(run, schema)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def texts(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key and whole text of every row; a missing text counts as empty."""
    return df.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias(text))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> list[tuple[str, float]]:
    """A bounded sample of (text, label) to fit a classifier on.

    ``labels`` has (doc_id, label).  Of each label, up to ``per_label`` texts
    of 1 to ``max_chars`` characters are taken in the order of a hash of their
    doc_id.  They are chosen by id, so only chosen texts are moved.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    usable = docs.where(F.length("text").between(1, max_chars)).select("doc_id", "text")
    known = usable.select("doc_id").distinct().join(labels.distinct(), "doc_id")
    rows = []
    for label in sorted(r.label for r in labels.select("label").distinct().collect()):
        chosen = known.where(F.col("label") == label).select("doc_id").orderBy(*order).limit(per_label)
        texts = usable.join(F.broadcast(chosen), "doc_id").orderBy(*order, "text").limit(per_label)
        rows += [(r.text, label) for r in texts.select("text").collect()]
    return rows
