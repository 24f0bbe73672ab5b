"""Task name and repetition time of each run, from sidecars at any level of the folder tree.

A sidecar says something about every image below its folder whose name has all
key-value tokens of the sidecar's own name, and what stands nearer to an image
overrides what stands further up, field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stillwater.functions import jsonvalues as J
from stillwater.functions import paths as P
from stillwater.sources.texts import current_texts

SIDECAR_NAME = r"(^|/|_)bold\.json$"


def tokens(path: Column | str) -> Column:
    """The key-value tokens of a file name; its last part is the suffix."""
    parts = F.split(P.base_name(path), "_")
    return F.array_distinct(F.filter(F.slice(parts, 1, F.size(parts) - 1), lambda t: t.contains("-")))


def folders(path: Column | str) -> Column:
    """The folder of a file and all above it, the root being an empty name."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def sidecars(text_files: DataFrame) -> DataFrame:
    """``(sidecar, folder, tokens, task_name, tr)`` of every sidecar in its newest version."""
    named = text_files.filter(F.col("path").rlike(SIDECAR_NAME))
    parsed = current_texts(named).select("path", J.parse("body").alias("doc")).filter(J.kind(F.col("doc")) == "object")
    name = J.get(F.col("doc"), "$.TaskName")
    return parsed.select(
        F.col("path").alias("sidecar"), P.directory("path").alias("folder"), tokens("path").alias("tokens"),
        F.when(J.kind(name) == "string", J.as_string(name)).alias("task_name"),
        J.number_like(J.get(F.col("doc"), "$.RepetitionTime")).alias("tr"),
    )


def _filed(found: DataFrame) -> DataFrame:
    """Sidecars with ``token``, the one of their tokens that the fewest sidecars have (none: empty)."""
    each = found.select("sidecar", F.explode("tokens").alias("token"))
    counts = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest = each.join(counts, "token").groupBy("sidecar").agg(F.min(F.struct("n", "token"))["token"].alias("token"))
    return found.join(rarest, "sidecar", "left").withColumn("token", F.coalesce("token", F.lit("")))


def run_metadata(runs: DataFrame, text_files: DataFrame) -> DataFrame:
    """``(path, task_name, task_source, tr, tr_source)`` of every run in ``runs`` (path).

    Runs look for sidecars by folder and by one token, under which each
    sidecar is filed; the rest of its tokens is compared afterwards.  So a
    folder that holds all files of a study is no hot key.  Of several sidecars
    with a usable value the deepest wins, then the one with most tokens, then
    the smallest path.
    """
    own = runs.select("path", tokens("path").alias("own"), F.explode(folders("path")).alias("folder"))
    lookups = own.select("*", F.explode(F.array_append("own", "")).alias("token"))
    found = lookups.join(_filed(sidecars(text_files)), ["folder", "token"]).filter(
        F.size(F.array_except("tokens", "own")) == 0
    )
    depth = F.when(F.col("folder") == "", 0).otherwise(F.size(F.split("folder", "/")))

    def nearest(field: str) -> Column:
        rank = F.struct((-depth).alias("depth"), (-F.size("tokens")).alias("n"), F.col("sidecar").alias("source"), F.col(field).alias("value"))
        return F.min(F.when(F.col(field).isNotNull(), rank)).alias(field)

    best = found.groupBy("path").agg(nearest("task_name"), nearest("tr"))
    return runs.select("path").join(best, "path", "left").select(
        "path", F.col("task_name.value").alias("task_name"), F.col("task_name.source").alias("task_source"),
        F.col("tr.value").alias("tr"), F.col("tr.source").alias("tr_source"),
    )
