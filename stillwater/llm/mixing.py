"""Interleave sources by target weights.

Time is counted in documents.  A source of weight w (all weights add up to 1)
earns w documents in each unit of time, so its n-th block of b documents is
released at ``n * b / w`` and due at ``(n + 1) * b / w``.  The documents of a
block are spread evenly over that window, and whatever is due first goes next.

What is due by any time t are the whole documents of every source's share, at
most one less than the share each.  So no source strays from its share by as
many documents as there are sources, however long the corpus: less than one
block, since blocks are made at least that long.  Once a source has ended, the
others go on with their weights in proportion.

Deadlines follow from a document's number within its source alone.  Numbers
come from counts for each partition, so no source passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stillwater.session import cut

#: Documents in a block.
BLOCK = 64
#: Bits of a row's number within its partition, as Spark numbers rows; those above number the partition.
ROW_BITS = 33


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """``docs`` in mixed order, with the running number of each row's block in ``mix_block``.

    Without ``weights``, sources weigh by the square root of their size, which
    lifts small ones.  A source that ``weights`` lacks gets the least of the
    weights given.  Rows without a source are a source of their own, and
    repeated rows are rows like any other.  A source's rows keep the order of
    their partitions and are shuffled by a hash within them.

    Every block has each source's share of ``block`` documents (or of as many
    as there are sources, if that is more), and fewer in all once a source has
    ended.  ``mix_block`` replaces a column of that name.
    """
    if weights is not None and (not weights or min(weights.values()) <= 0):
        raise ValueError("weights must be positive")
    name = F.coalesce(docs["source"].cast("string"), F.lit("\0"))
    docs = docs.drop("mix_block")
    order = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = docs.withColumns({"__source": name, "__order": order}).sortWithinPartitions("__source", "__order")
    # written once: a row keeps its number if a later task is repeated
    rows = cut(rows.withColumn("__row", F.monotonically_increasing_id()).drop("__order"))
    rows = rows.withColumn("__part", F.shiftright("__row", ROW_BITS))

    runs = rows.groupBy("__source", "__part").agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    runs = cut(runs)
    weight = F.sqrt("__size")
    if weights is not None:
        given = F.create_map(*(F.lit(x) for item in weights.items() for x in (item[0], float(item[1]))))
        weight = F.coalesce(F.try_element_at(given, F.col("__source")), F.lit(float(min(weights.values()))))
    sources = runs.groupBy("__source").agg(F.sum("__n").alias("__size")).select("__source", weight.alias("__weight"))
    whole = sources.agg(F.sum("__weight").alias("weight"), F.count("*").alias("sources")).first()
    if not whole.sources:
        return docs.withColumn("mix_block", F.lit(0).cast("long"))

    earlier = Window.partitionBy("__source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("__n").over(earlier), F.lit(0).cast("long"))
    # a row for each source in each partition: Spark broadcasts it if its files are small enough
    runs = cut(runs.withColumn("__before", before).join(sources, "__source").drop("__n"))
    placed = rows.join(runs, ["__source", "__part"])
    number = F.col("__row") - F.col("__first") + F.col("__before") + 1
    # rounded, so that a share that is whole at the end of a block counts as whole
    placed = placed.withColumn("__due", F.round(number * F.lit(whole.weight) / F.col("__weight"), 6))
    placed = placed.withColumn("mix_block", F.ceil(F.col("__due") / max(block, whole.sources)) - 1)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["__due", "__source"]
    mixed = placed.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    return mixed.select(*docs.columns, "mix_block")
