"""Every run and strategy pair is either cleaned or reported, and reports name planted faults."""

import math

import pytest
from pyspark.sql import functions as F

from stillwater.operators import catalog, quality, readiness
from stillwater.plans import jobs
from stillwater.sources import images


@pytest.fixture(scope="module")
def study(spark, small_study):
    return jobs.StudyJobs(spark, small_study)


def reasons(study, catalog=None, volumes=None, tissue=None):
    s = study.study
    inputs = study.design_inputs.with_tissue(study.tissue if tissue is None else tissue)
    volumes = volumes if volumes is not None else jobs.reg.run_volumes(s.image_headers, s.image_frames)
    found = readiness.pair_reasons(inputs, catalog if catalog is not None else study.catalog, volumes, study.kept)
    return {(r.run, r.strategy): r.reason for r in found.collect()}


def test_each_pair_is_cleaned_or_listed(study):
    found = study.pair_reasons.collect()
    assert len(found) == study.catalog.count() * study.kept.count()
    cleaned = {(r.run, r.strategy) for r in study.cleaned.select("run", "strategy").distinct().collect()}
    assert cleaned == {(r.run, r.strategy) for r in found if r.reason is None} and cleaned


def test_planted_faults(study):
    aroma = {r.strategy for r in study.kept.filter("aroma").collect()}
    acompcor = {r.strategy for r in study.kept.filter("acompcor").collect()}
    good = {pair for pair, reason in reasons(study).items() if reason is None}
    without = reasons(study, tissue=study.tissue.limit(0))
    assert {without[p] for p in good if p[1] in aroma} <= {"no_aroma"}
    assert {without[p] for p in good if p[1] not in aroma} == {None}
    slow = reasons(study, study.catalog.withColumn("tr", F.lit(7.0)))
    assert {slow[p] for p in good if p[1] not in acompcor} == {"bad_cutoff"}
    assert {slow[p] for p in good if p[1] in acompcor} <= {None}
    volumes = jobs.reg.run_volumes(study.study.image_headers, study.study.image_frames)
    longer = reasons(study, volumes=volumes.withColumn("n_expected", F.col("n_expected") + 1))
    assert {longer[p] for p in good} == {"length_mismatch"}
    no_tr = reasons(study, study.catalog.withColumn("tr", F.lit(0.0)))
    assert {no_tr[p] for p in good} == {"no_tr"}


def test_incomplete_designs_are_rejected(study):
    kept = {r.strategy: r for r in study.kept.collect()}
    good = {pair for pair, reason in reasons(study).items() if reason is None}
    needs = {
        name for name, s in kept.items() if s.aroma and {s.wm, s.csf} != {"off"}
    }
    assert any(strategy in needs for _, strategy in good)
    partly = reasons(study, tissue=study.tissue.filter("name = 'global_signal'"))
    for pair in good:
        assert partly[pair] == ("missing_column" if pair[1] in needs else None)

    inputs = study.design_inputs.with_tissue(study.tissue)
    used = {r.json: r.name for r in inputs.top_components().filter("mask = 'WM'").collect()}
    gone = F.array(*[F.lit(name) for name in set(used.values())])
    inputs.header = inputs.header.filter(~F.array_contains(gone, F.col("name")))
    volumes = study.images.volumes
    found = readiness.pair_reasons(inputs, study.catalog, volumes, study.kept).collect()
    for r in found:
        if (r.run, r.strategy) in good:
            assert r.reason == ("missing_column" if kept[r.strategy].acompcor else None)


def test_several_companions_are_reported(study):
    files = study.study.dataset_files
    table = study.catalog.filter("confounds_tsv is not null").first()
    other = table.confounds_tsv.replace("_desc-confounds", "_desc-confoundsagain")
    copy = files.limit(1).withColumn("path", F.lit(other))
    found = catalog.catalog_problems(study.catalog, files.unionByName(copy)).collect()
    before = catalog.catalog_problems(study.catalog, files).collect()
    assert {tuple(r) for r in found} - {tuple(r) for r in before} <= {(table.path, "several_confounds_tsv")}


def test_image_quarantine_names_first_fault(spark):
    flat = "path string, shape array<int>, affine array<double>, zooms array<double>, datatype string"
    eye = [float(i % 5 == 0) for i in range(16)]
    headers = spark.createDataFrame([(p, [1, 1, 2, 2], eye, [1.0] * 4, "float32") for p in "abcd"], flat)
    rows = [("a", 0, 2), ("a", 1, 2), ("b", 0, 2), ("c", 0, 2), ("c", 5, 2), ("d", 0, 3), ("d", 7, 2)]
    headers = headers.selectExpr("*", "1d as scl_slope", "0d as scl_inter")
    frames = spark.createDataFrame([(p, t, [0.5] * n) for p, t, n in rows], "path string, frame int, data array<float>")
    found = {r.path: r.reason for r in images.image_quarantine(headers, frames).collect()}
    assert found == {"b": "missing_frame", "c": "extra_frame", "d": "bad_length"}


def test_edge_weight_pivot(spark):
    edges = spark.createDataFrame(
        [("r1", "s", 2, 1, 0.2), ("r2", "s", 2, 1, 0.6), ("r1", "t", 2, 2, 1.0)],
        "run string, strategy string, roi_a int, roi_b int, weight double",
    )
    motion = spark.createDataFrame(
        [("r1", "s", 0), ("r2", "s", 1), ("r1", "t", 0)], "run string, strategy string, include int"
    )
    kept = spark.createDataFrame([("t",), ("s",), ("u",)], "strategy string")
    found = {
        (r.cohort, r.roi_a, r.roi_b): {w.strategy: w.weight for w in r.weights}
        for r in quality.edge_weight_pivot(edges, motion, kept).collect()
    }
    assert found.keys() == {(c, 2, b) for c in ("All", "No_high_motion") for b in (1, 2)}
    assert found["All", 2, 1] == {"s": pytest.approx(0.4), "t": None, "u": None}
    assert found["No_high_motion", 2, 1]["s"] == 0.6 and list(found["All", 2, 1]) == ["s", "t", "u"]
    assert found["All", 2, 2]["t"] == pytest.approx(1 / math.sqrt(2))
    assert found["No_high_motion", 2, 2] == {"s": None, "t": None, "u": None}


def test_pvalue_of_r_just_above_one(spark):
    row = spark.range(1).select(
        quality.pearson_pvalue(F.lit(1.0000000000000002), F.lit(5)).alias("p"),
        quality.pearson_pvalue(F.lit(None).cast("double"), F.lit(5)).alias("none"),
    ).first()
    assert row.p == pytest.approx(0, abs=1e-12) and row.none is None
