"""Which results are out of date after which change."""

from dataclasses import replace

from pyspark.sql import functions as F

from stillwater.operators import ledger
from stillwater.operators.signal import CleaningSettings

KEPT = "strategy string, description string, wm string, csf string, gs string, motion string, acompcor boolean, aroma boolean, spikes_on boolean, fd_th double, dvars_th double"


def test_only_what_a_strategy_uses_matters(spark, tmp_path):
    rows = [("plain", "a", "raw", "raw", "off", "raw", False, False, False, None, None),
            ("comp", "b", "off", "off", "off", "raw", True, False, True, 0.5, None),
            ("aroma", "c", "raw", "raw", "off", "off", False, True, False, None, None)]
    kept = spark.createDataFrame(rows, KEPT)
    atlas = spark.createDataFrame([("x.nii", 1, [0.0, 1.0])], "atlas string, anx int, a_labels array<double>")
    settings = CleaningSettings()
    made = ledger.digests(kept, settings, atlas)
    folder = str(tmp_path / "record")
    assert ledger.recorded(spark, folder).collect() == []
    pairs = spark.createDataFrame([("r1",), ("r2",)], "run string").crossJoin(made)
    ledger.record(pairs.withColumn("image_digest", F.lit("older")), folder)
    ledger.record(pairs, folder)
    finished = ledger.recorded(spark, folder)

    def redo(kept=kept, settings=settings, atlas=atlas):
        found = ledger.pending(finished, ledger.digests(kept, settings, atlas)).collect()
        assert {r.run for r in found} <= {"r1", "r2"} and len(found) % 2 == 0
        return {r.strategy: (r.image, r.edges) for r in found}

    both, edges = (True, True), (False, True)
    assert redo() == {}
    assert redo(settings=replace(settings, high_pass=0.01)) == dict.fromkeys(("plain", "comp", "aroma"), both)
    assert redo(settings=replace(settings, low_pass=0.1)) == {"plain": both, "aroma": both}
    assert redo(settings=replace(settings, smooth=False)) == {"plain": both, "comp": both}
    assert redo(atlas=atlas.withColumn("atlas", F.lit("renamed"))) == {}
    assert redo(atlas=atlas.withColumn("a_labels", F.reverse("a_labels"))) == dict.fromkeys(("plain", "comp", "aroma"), edges)
    assert redo(kept=kept.withColumn("description", F.lit("new"))) == {}
    assert redo(kept=kept.withColumn("fd_th", F.when(F.col("spikes_on"), 0.2))) == {"comp": both}
    images_only = finished.withColumn("edges_digest", F.lit(None).cast("string"))
    assert all(not r.image and r.edges for r in ledger.pending(images_only, made).collect())
