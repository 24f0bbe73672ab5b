"""Design matrices and motion summaries on small confound tables built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stillwater.operators import cohorts as coh
from stillwater.operators import design as des
from stillwater.operators import strategies as strat

MOTION = ["trans_x", "trans_y", "trans_z", "rot_x", "rot_y", "rot_z"]
T0 = dt.datetime(2025, 3, 1, 12, 0)


def _tsv(columns, rows, crlf=False):
    end = "\r\n" if crlf else "\n"
    lines = ["\t".join(columns)] + ["\t".join(r) for r in rows]
    return end.join(lines) + end


def _strategy(name, wm=False, csf=False, gs=False, motion=False, acompcor=False, spikes=False):
    return json.dumps({
        "name": name, "description": name,
        "confounds": {"wm": wm, "csf": csf, "gs": gs, "motion": motion, "acompcor": acompcor},
        "aroma": False, "spikes": spikes,
    })


@pytest.fixture(scope="module")
def inputs(spark):
    # Confound tables, component metadata and strategies made up for the test.
    fd = ["n/a", "0.2", "0.3", "0.1", "0.1"]
    dvars = ["n/a", "3", "1", "3.5", "1"]
    comps = [f"a_comp_cor_{i:02d}" for i in range(12)]
    cols1 = ["framewise_displacement", "std_dvars", "white_matter", "csf", "global_signal", *MOTION,
             "non_steady_state_outlier00", "cosine00", *comps]
    rows1 = []
    for t in range(5):
        rows1.append([fd[t], dvars[t], str(1 + t), str(2 * t), "0.5", *[str(0.1 * (t + i)) for i in range(6)],
                      "1" if t == 0 else "0", str(0.01 * t), *[str((t + 1) * (i + 1) % 7) for i in range(12)]])
    cols2 = ["framewise_displacement", "std_dvars", "white_matter", "csf", "global_signal", *MOTION]
    rows2 = [[fd[t], dvars[t], str(t), str(t), str(t), *["0"] * 6] for t in range(5)]
    # Component metadata in document order: CSF and WM interleaved, two combined, one not retained.
    masks = ["CSF", "WM", "CSF", "CSF", "combined", "CSF", "WM", "CSF", "WM", "CSF", "combined", "CSF"]
    meta = {name: {"Mask": m, "Retained": name != "a_comp_cor_05", "Method": "aCompCor"}
            for name, m in zip(comps, masks)}
    a = "d/sub-01/func/sub-01_task-rest_desc-confounds_timeseries"
    b = "d/sub-02/func/sub-02_task-rest_desc-confounds_timeseries"
    texts = spark.createDataFrame(
        [
            (a + ".tsv", T0, _tsv(cols1, rows1)),
            (a + ".tsv", T0 - dt.timedelta(days=1), _tsv(cols1, rows1[:2])),  # an older, shorter version
            (a + ".json", T0, json.dumps(meta)),
            (b + ".tsv", T0, _tsv(cols2, rows2, crlf=True)),
        ],
        "path string, modified timestamp, body string",
    )
    catalog = spark.createDataFrame(
        [
            ("d/sub-01/func/sub-01_task-rest_bold.nii.gz", "01", None, "rest", a + ".tsv", a + ".json"),
            ("d/sub-02/func/sub-02_task-rest_bold.nii.gz", "02", None, "rest", b + ".tsv", None),
        ],
        "path string, subject string, session string, task string, confounds_tsv string, confounds_json string",
    )
    docs = spark.createDataFrame(
        [
            ("custom/fd2.json", _strategy("fd2", motion={"temp_deriv": False, "quad_terms": False},
                                          spikes={"fd_th": 0.2, "dvars_th": 3})),
            ("custom/wmquad.json", _strategy("wmquad", wm={"temp_deriv": False, "quad_terms": True})),
            ("custom/null.json", _strategy("null")),
            ("custom/comp.json", _strategy("comp", acompcor=True)),
            ("custom/full.json", _strategy("full", wm={"temp_deriv": True, "quad_terms": True})),
        ],
        "path string, body string",
    )
    kept = strat.kept_strategies(docs)
    return des.DesignInputs(catalog, kept, texts)


def _design(inputs):
    return des.design_build(inputs).toPandas()


def test_spikes_follow_thresholds(inputs):
    d = _design(inputs)
    sp = d[(d.strategy == "fd2") & d.name.str.startswith("spike_")]
    first = sp[sp.run.str.contains("sub-01")]
    ones = first[first.value == 1.0].sort_values("name")
    assert ones[["name", "t"]].values.tolist() == [["spike_0", 2], ["spike_1", 3]]
    assert len(first) == 2 * 5


def test_summary_and_inclusion(inputs):
    s = des.motion_summary(inputs).toPandas().set_index(["strategy", "run"])
    row = s.loc[("fd2", "d/sub-01/func/sub-01_task-rest_bold.nii.gz")]
    assert row.mean_fd == pytest.approx(0.175)
    assert row.max_fd == pytest.approx(0.3)
    assert row.n_spikes == 2 and row.perc_spikes == pytest.approx(40.0)
    assert row.include == 1
    assert row.n_frames == 5
    # one non-steady column, six motion columns and two spikes
    assert row.n_conf == 1 + 6 + 2


def test_quadratic_without_derivative_gives_raw_only(inputs):
    d = _design(inputs)
    cols = (d[(d.strategy == "wmquad") & d.run.str.contains("sub-01")]
            .drop_duplicates("col_idx").sort_values("col_idx").name.tolist())
    assert cols == ["non_steady_state_outlier00", "white_matter"]


def test_null_strategy_without_indicators_has_no_columns(inputs):
    d = _design(inputs)
    assert d[(d.strategy == "null") & d.run.str.contains("sub-02")].empty
    s = des.motion_summary(inputs).toPandas().set_index(["strategy", "run"])
    assert s.loc[("null", "d/sub-02/func/sub-02_task-rest_bold.nii.gz")].n_conf == 0


def test_component_order_and_cosines(inputs):
    d = _design(inputs)
    cols = (d[(d.strategy == "comp") & d.run.str.contains("sub-01")]
            .drop_duplicates("col_idx").sort_values("col_idx").name.tolist())
    csf = ["a_comp_cor_00", "a_comp_cor_02", "a_comp_cor_03", "a_comp_cor_07", "a_comp_cor_09"]
    wm = ["a_comp_cor_01", "a_comp_cor_06", "a_comp_cor_08"]
    assert cols == ["non_steady_state_outlier00", "cosine00", *csf, *wm]


def test_full_expansion_order_and_values(inputs):
    d = _design(inputs)
    part = d[(d.strategy == "full") & d.run.str.contains("sub-01")]
    cols = part.drop_duplicates("col_idx").sort_values("col_idx").name.tolist()
    assert cols == ["non_steady_state_outlier00", "white_matter", "white_matter_td", "white_matter_quad",
                    "white_matter_td_quad"]
    wm = {n: part[part.name == n].sort_values("t").value.tolist() for n in cols[1:]}
    assert wm["white_matter"] == [1, 2, 3, 4, 5]
    assert wm["white_matter_td"] == [0, 1, 1, 1, 1]
    assert wm["white_matter_quad"] == [1, 4, 9, 16, 25]
    assert wm["white_matter_td_quad"] == [0, 1, 1, 1, 1]


def test_missing_columns_reported(inputs):
    gaps = des.confound_gaps(inputs).toPandas()
    assert gaps.empty


def test_inclusion_limits_are_strict(spark):
    rows = [("s", "r", 100, 0.2, 5.0, 40.0), ("s", "r2", 100, 0.21, 5.0, 40.0), ("s", "r3", 100, 0.2, 5.1, 40.0),
            ("s", "r4", 100, 0.2, 5.0, 41.0)]
    df = spark.createDataFrame(rows, "strategy string, run string, n int, mean_fd double, max_fd double, p double")
    flags = df.select("run", des.inclusion_flag(F.col("mean_fd"), F.col("max_fd"), F.col("p")).alias("i")).collect()
    assert {r.run: r.i for r in flags} == {"r": 1, "r2": 0, "r3": 0, "r4": 0}


def test_cohorts_and_excluded_subjects(spark):
    summary = spark.createDataFrame(
        [("s", "a", "01", 1), ("s", "b", "02", 0), ("t", "a", "01", 0)],
        "strategy string, run string, subject string, include int",
    )
    c = coh.cohorts(summary).toPandas()
    assert sorted(map(tuple, c[["strategy", "run", "cohort"]].values.tolist())) == [
        ("s", "a", "All"), ("s", "a", "No_high_motion"), ("s", "b", "All"), ("t", "a", "All")]
    ex = sorted(r.subject for r in coh.excluded_subjects(summary).collect())
    assert ex == ["sub-01", "sub-02"]


def test_each_design_column_is_one_row(inputs):
    columns = des.packed_columns(inputs).toPandas()
    assert not columns.duplicated(["run", "strategy", "col_idx"]).any()
    design = _design(inputs).set_index(["run", "strategy", "col_idx", "t"])["value"]
    assert len(design) == sum(map(len, columns.points)) > 0
    for col in columns.itertuples():
        assert [p["t"] for p in col.points] == sorted(p["t"] for p in col.points)


def test_designs_are_dealt_among_tasks_by_their_number(inputs, monkeypatch):
    monkeypatch.setattr(des, "DESIGNS_IN_TASK", 1)
    plain = des.packed_columns(inputs).filter(~F.col("name").startswith("spike"))
    assert plain.select(F.spark_partition_id().alias("task")).distinct().count() > 2
