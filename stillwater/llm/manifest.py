"""A Merkle tree over a dataset, with a proof for every row.

Anyone who holds the root can check one row with the digests beside its path
and needs no other row.  Rows are the leaves, in the order of their number
within their group; groups hang below the root in the order of their name.

Positions come from bitmaps of the numbers that a group holds: a row's place
is the number of bits set before its own.  Counts of set bits are summed up
over ever larger spans of numbers, so no group is sorted or passes through one
task.  Then runs of neighbouring nodes are reduced level by level, each run
being a small array keyed by its place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwater.session import cut

#: Nodes that become one node of the next level.
WIDTH = 16
#: Bits of a number: those within a word, then those of words and spans within the next larger span; 14 are left.
WORD_BITS = 6
SPAN_BITS = (14, 15, 15)
#: Parts of a group that are joined with what is known of the group.
SPREAD = 256


def value_digest(*values: Column) -> Column:
    """SHA-256 of the values as text, each led by its length in bytes; a missing one is written ``-``."""
    texts = [v.cast("string") for v in values]
    written = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _before(counts: DataFrame, spans: tuple[int, ...]) -> DataFrame:
    """(grp, key, n, ...) with the total ``n`` of all smaller keys of the group as ``before``.

    Totals run within spans of keys, and those of whole spans come from one
    row for each span in turn, so a task sorts no more rows than a span has.
    """
    smaller = Window.partitionBy("grp", "span").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("n").over(smaller), F.lit(0).cast("long"))
    if not spans:
        return counts.withColumn("span", F.lit(0)).withColumn("before", within).drop("span")
    counts = counts.withColumn("span", F.shiftright("key", spans[0]))
    larger = counts.groupBy("grp", F.col("span").alias("key")).agg(F.sum("n").alias("n"))
    larger = _before(larger, spans[1:]).select("grp", F.col("key").alias("span"), F.col("before").alias("base"))
    joined = counts.withColumn("within", within).join(larger, ["grp", "span"])
    return joined.withColumn("before", F.col("base") + F.col("within")).drop("span", "base", "within")


def positions(ids: DataFrame) -> DataFrame:
    """``ids`` (grp, id, ...) with ``at``, the number of different smaller ids in the group.

    Bitmaps hold 64 numbers in a word; words without a number are not stored.
    """
    place = f"int(id & {2**WORD_BITS - 1})"
    ids = ids.withColumn("key", F.shiftright("id", WORD_BITS))
    words = ids.groupBy("grp", "key").agg(F.expr(f"bit_or(shiftleft(1L, {place}))").alias("bits"))
    words = _before(words.withColumn("n", F.bit_count("bits").cast("long")), SPAN_BITS)
    lower = F.expr(f"bit_count(bits & ~shiftleft(-1L, {place}))")
    return ids.join(words.drop("n"), ["grp", "key"]).withColumn("at", F.col("before") + lower).drop("key", "bits", "before")


def _of_group(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``nodes`` (grp, at, ...) with the columns of ``groups`` (grp, ...).

    Each group's row is repeated for ``SPREAD`` parts of its nodes, so that a
    group with most of the nodes is dealt to many tasks.
    """
    parts = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return nodes.withColumn("part", (F.col("at") % SPREAD).cast("int")).join(parts, ["grp", "part"]).drop("part")


def _reduce(nodes: DataFrame) -> list[DataFrame]:
    """Reduce nodes (grp, at, last, digest) until each group has one, and return the runs of all levels.

    ``last`` is the greatest ``at`` of the group.  Runs have (grp, at, last,
    slots, digest), ``slots`` being the nodes' digests in order and ``last``
    that of their level.  A group with a single node passes it on as it is.
    """
    levels = []
    height, last = 0, nodes.agg(F.max("last")).first()[0]
    while last is not None and (height == 0 or last > 0):
        place = F.struct((F.col("at") % WIDTH).alias("slot"), "digest")
        runs = nodes.groupBy("grp", F.expr(f"at div {WIDTH}").alias("at")).agg(
            F.first("last").alias("last"), F.array_sort(F.collect_list(place))["digest"].alias("slots")
        )
        whole = F.sha2(F.array_join("slots", ""), 256)
        runs = cut(runs.withColumn("digest", F.when(F.col("last") == 0, F.col("slots")[0]).otherwise(whole)))
        levels.append(runs)
        nodes = runs.select("grp", "at", F.expr(f"last div {WIDTH}").alias("last"), "digest")
        height, last = height + 1, last // WIDTH
    return levels


def _extended(slot: Column) -> Column:
    """``proof`` with the step from the given node of a run in front, if the run became a new node."""
    part = lambda start, n: F.array_join(F.slice("slots", start, n), "")
    others = F.size("slots") - slot - 1
    step = F.struct(part(F.lit(1), slot).alias("left"), part(slot + 2, others).alias("right"))
    return F.when(F.col("last") == 0, F.col("proof")).otherwise(F.concat(F.array(step), "proof"))


def _prove(nodes: DataFrame, levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``nodes`` (grp, at, ...) with ``proof``, the steps from each to the root.

    ``above`` has (grp, proof) for the last node of each group.  Proofs grow
    from the top downwards and meet the nodes in the last join only.
    """
    above = above.withColumn("at", F.lit(0).cast("long"))
    for runs in reversed(levels[1:]):
        steps = runs.drop("digest").join(above, ["grp", "at"]).select("*", F.posexplode("slots").alias("slot", "digest"))
        above = steps.select("grp", (F.col("at") * WIDTH + F.col("slot")).alias("at"), _extended(F.col("slot")).alias("proof"))
    runs = levels[0].drop("digest").join(above, ["grp", "at"]).withColumnRenamed("at", "run")
    joined = nodes.withColumn("run", F.expr(f"at div {WIDTH}")).join(runs, ["grp", "run"])
    return joined.withColumn("proof", _extended((F.col("at") % WIDTH).cast("int"))).drop("run", "last", "slots")


def row_digest(text: Column | str = "text") -> Column:
    """Digest of one row of documents: its number, source, language, length and text."""
    return value_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text) if isinstance(text, str) else text)


def manifest(docs: DataFrame, **kept: Column) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof) for every row of ``docs``, and the columns in ``kept``.

    ``subroot`` belongs to the row's source and ``root`` to all documents.
    ``proof`` is an array of steps, each with the joined digests on the
    ``left`` and on the ``right`` of the row's own; :func:`folded` follows it.

    Rows without a source form the first group.  A missing doc_id counts as
    the smallest number.  Rows of a source that repeat a doc_id share one
    leaf, the smallest of their digests: equal rows all agree with the root,
    of different ones only one does.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    number = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)).cast("long"))
    own = F.struct("doc_id", row_digest().alias("leaf"), *(c.alias(name) for name, c in kept.items()))
    rows = cut(docs.select(group.alias("grp"), number.alias("id"), own.alias("own")))
    rows = cut(positions(rows))
    leaves = rows.groupBy("grp", "at").agg(F.min("own.leaf").alias("digest"))
    levels = _reduce(_of_group(leaves, rows.groupBy("grp").agg(F.max("at").alias("last"))))
    if not levels:
        empty = "string subroot, string root, array<struct<left:string,right:string>> proof"
        return rows.select("own.*", *(F.lit(None).cast(c.rsplit(" ", 1)[0]).alias(c.rsplit(" ", 1)[1]) for c in empty.split(", ")))

    # one row for each source: their order needs no bitmaps
    order = F.row_number().over(Window.orderBy("grp")).cast("long") - 1
    sources = levels[-1].select(F.col("grp").alias("name"), F.col("digest").alias("subroot"), order.alias("at"))
    sources = cut(sources.withColumn("grp", F.lit("")))
    upper = _reduce(sources.select("grp", "at", F.lit(sources.count() - 1).cast("long").alias("last"), F.col("subroot").alias("digest")))
    none = F.array().cast("array<struct<left:string,right:string>>")
    proofs = _prove(sources, upper, upper[-1].select("grp", none.alias("proof"))).select(F.col("name").alias("grp"), "subroot", "proof")
    root = upper[-1].first().digest
    proven = _prove(_of_group(rows, proofs.select("grp", "subroot")), levels, proofs.drop("subroot"))
    return proven.select("own.*", "subroot", F.lit(root).alias("root"), "proof")


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to along its proof."""
    return F.aggregate(proof, digest, lambda d, step: F.sha2(F.concat(step["left"], d, step["right"]), 256))


def audit(docs: DataFrame, received: str = "received") -> DataFrame:
    """Check every row of ``docs`` against the root as if ``received`` were its text.

    The tree is built from ``text``.  ``proof_sha256`` is the digest of all
    digests of the row's proof in order, ``folded_root`` is where the received
    text leads, and ``verified`` says whether that is the root.  See
    :func:`manifest` for missing values and repeated rows; an empty table
    gives no rows.
    """
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    tree = manifest(docs, seen=row_digest(received))
    return tree.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("seen"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
