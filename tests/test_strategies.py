"""Strategy documents: coercion, validation, keeping, selection and features."""

import json
import os

import pytest

from stillwater.operators import strategies as S


def _doc(**over):
    base = {
        "name": "s", "description": "d",
        "confounds": {"wm": False, "csf": False, "gs": False,
                      "motion": {"temp_deriv": True, "quad_terms": False}, "acompcor": False},
        "aroma": False, "spikes": False,
    }
    base.update(over)
    return json.dumps(base)


@pytest.fixture(scope="module")
def parsed(spark):
    # Documents made up for the test, including a deliberately truncated one.
    rows = [
        ("custom/a_good.json", _doc(name="good")),
        ("custom/b_strings.json", _doc(name="strings", aroma="FALSE",
                                       confounds={"wm": "False", "csf": {"quad_terms": "TRUE", "temp_deriv": "true"},
                                                  "gs": "false", "motion": "False", "acompcor": "True"})),
        ("custom/c_bool_threshold.json", _doc(name="boolth", spikes={"fd_th": True, "dvars_th": 3})),
        ("custom/d_string_threshold.json", _doc(name="strth", spikes={"fd_th": "0.5", "dvars_th": 3})),
        ("custom/e_false_threshold.json", _doc(name="falseth", spikes={"fd_th": 0.3, "dvars_th": False})),
        ("custom/f_extra.json", json.dumps({**json.loads(_doc(name="extra")), "smoothing": True})),
        ("custom/g_missing_quad.json", _doc(name="missq", confounds={"wm": {"temp_deriv": True}, "csf": False,
                                                                    "gs": False, "motion": False,
                                                                    "acompcor": False})),
        ("custom/h_truncated.json", '{"name": "trunc", "descr'),
        ("custom/i_yes.json", _doc(name="yes", aroma="yes")),
        ("custom/j_copy.json", _doc(name="good")),
        ("custom/k_not_object.json", "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "path string, body string")
    return {r.path.split("/")[1]: r for r in S.strategy_catalog(df).collect()}


def test_valid_documents(parsed):
    good = parsed["a_good.json"]
    assert good.valid and good.kept and good.motion == "raw_td" and good.wm == "off"
    strings = parsed["b_strings.json"]
    assert strings.valid and strings.csf == "raw_td_quad" and strings.acompcor is True and strings.aroma is False
    falseth = parsed["e_false_threshold.json"]
    assert falseth.valid and falseth.fd_th == 0.3 and falseth.dvars_th is None


@pytest.mark.parametrize("name", ["c_bool_threshold.json", "d_string_threshold.json", "f_extra.json",
                                  "g_missing_quad.json", "h_truncated.json", "i_yes.json", "k_not_object.json"])
def test_invalid_documents(parsed, name):
    row = parsed[name]
    assert not row.valid and not row.kept and row.wm is None and row.fd_th is None


def test_errors_name_each_field(spark):
    # Documents made up for the test, each with deliberate faults.
    off = {"wm": False, "csf": False, "gs": False, "motion": False, "acompcor": False}
    rows = [
        ("good", _doc()),
        ("several", _doc(name=None, spikes={"fd_th": "0.5", "limit": 1}, confounds={
            **off, "wm": {"temp_deriv": "perhaps", "extra": 1}, "gs": True, "motion": None})),
        ("no_confounds", json.dumps({k: v for k, v in json.loads(_doc()).items() if k != "confounds"})),
        ("list", "[1, 2]"), ("cut", '{"name": "trunc'), ("empty", ""),
    ]
    found = S.strategy_errors(spark.createDataFrame(rows, "path string, body string")).collect()
    assert sorted(((r.path, r.field or "", r.error) for r in found)) == sorted([
        ("several", "name", "type"), ("several", "spikes.fd_th", "type"), ("several", "spikes.limit", "extra"),
        ("several", "spikes.dvars_th", "missing"), ("several", "confounds.wm.temp_deriv", "type"),
        ("several", "confounds.wm.extra", "extra"), ("several", "confounds.wm.quad_terms", "missing"),
        ("several", "confounds.gs", "type"), ("several", "confounds.motion", "type"),
        ("no_confounds", "confounds", "missing"),
        ("list", "", "bad_json"), ("cut", "", "bad_json"), ("empty", "", "bad_json"),
    ])


def test_name_kept_for_invalid_string_name_and_smallest_path_wins(parsed):
    assert parsed["c_bool_threshold.json"].name == "boolth"
    assert parsed["h_truncated.json"].name is None
    assert parsed["j_copy.json"].valid and not parsed["j_copy.json"].kept


def test_bundled_catalogue_is_thirty_seven_valid_documents(spark, small_study):
    files = spark.read.parquet(os.path.join(small_study, "strategy_files.parquet"))
    bundled = S.strategy_catalog(files).filter("path LIKE 'strategies/%'").collect()
    assert len(bundled) == 37
    assert all(r.valid for r in bundled)
    # Custom documents reuse two bundled names; their paths sort first, so they are the kept ones.
    assert {r.name for r in bundled if not r.kept} == {"24HMP_8Phys", "Null"}
    by_name = {r.name: r for r in bundled}
    assert by_name["24HMP_8Phys_4GS_spikes-FD2"].fd_th == 0.2
    assert by_name["24HMP_8Phys_4GS_spikes-FD2"].motion == "raw_td_quad"
    assert by_name["ICA-AROMA_2Phys"].aroma and by_name["ICA-AROMA_2Phys"].gs == "off"


def test_selection_by_name_or_stem(spark, small_study):
    files = spark.read.parquet(os.path.join(small_study, "strategy_files.parquet"))
    picked = {r.strategy for r in S.strategy_select(files, ["Null", "pipeline-Null", "24HMP_8Phys", "nope"]).collect()}
    assert "Null" in picked and "24HMP_8Phys" in picked and len(picked) == 2
    missing = [r.requested for r in S.unmatched_strategy_names(files, ["Null", "nope"]).collect()]
    assert missing == ["nope"]


def test_features_six_rows_per_strategy(spark):
    df = spark.createDataFrame([("custom/x.json", _doc(name="x", confounds={
        "wm": {"temp_deriv": False, "quad_terms": True}, "csf": False, "gs": False, "motion": False,
        "acompcor": True}, spikes={"fd_th": 0.2, "dvars_th": 3}))], "path string, body string")
    rows = {r.feature: r for r in S.strategy_features(df).collect()}
    assert list(rows) == ["WM", "CSF", "GS", "aCompCor", "ICA-AROMA", "Spikes"]
    assert rows["WM"].included and rows["WM"].quad_terms and not rows["WM"].temp_deriv
    assert not rows["CSF"].included and rows["CSF"].temp_deriv is False
    assert rows["aCompCor"].included and rows["aCompCor"].temp_deriv is None
    assert rows["Spikes"].included and not rows["ICA-AROMA"].included
