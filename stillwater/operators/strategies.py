"""Cleaning strategies: parse, coerce, validate and select strategy documents.

A strategy names the nuisance signal families to remove (white matter, CSF,
global signal, head motion), whether each is expanded with temporal
derivatives and quadratic terms, whether aCompCor components or the AROMA
image are used, and the motion thresholds that flag spike frames.  Documents
are rows, so every later job joins strategies instead of looping over them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwater.functions import jsonvalues as J

# Exact key sets a valid strategy document must have, at each level.
TOP_KEYS = ["aroma", "confounds", "description", "name", "spikes"]
CONFOUND_KEYS = ["acompcor", "csf", "gs", "motion", "wm"]
OPTION_KEYS = ["quad_terms", "temp_deriv"]
SPIKE_KEYS = ["dvars_th", "fd_th"]
FAMILIES = ["wm", "csf", "gs", "motion"]


def _keys_are(keys_col: str, keys: Sequence[str]) -> Column:
    return F.coalesce(
        F.array_sort(F.col(keys_col)) == F.array(*[F.lit(k) for k in sorted(keys)]), F.lit(False)
    )


def _stage_fields(df: DataFrame, parent: str, fields: Sequence[str], prefix: str) -> DataFrame:
    """Add ``<prefix><field>`` (sub-value) and ``k_<prefix><field>`` (its JSON kind) columns.

    Sub-values are separate columns referenced by several rules, so each JSON
    path is extracted once per document.
    """
    out = df.select("*", *[J.get(F.col(parent), f"$.{f}").alias(f"{prefix}{f}") for f in fields])
    return out.select("*", *[J.kind(F.col(f"{prefix}{f}")).alias(f"k_{prefix}{f}") for f in fields])


def _bool_like(col: str) -> Column:
    """A JSON boolean, or the string true/false in any case; NULL otherwise."""
    k = F.col(f"k_{col}")
    v = F.col(col)
    low = F.lower(J.as_string(v))
    return (
        F.when(k == "boolean", J.as_boolean(v))
        .when((k == "string") & (low == "true"), F.lit(True))
        .when((k == "string") & (low == "false"), F.lit(False))
    )


ERROR_TYPE = "struct<field:string,error:string>"


def _error(field: Column, error: str) -> Column:
    return F.struct(field.alias("field"), F.lit(error).alias("error"))


def _key_errors(keys_col: str, required: Sequence[str], prefix: str) -> list[Column]:
    """Missing and extra keys of an object; NULL where the value is no object."""
    keys, wanted = F.col(keys_col), F.array(*[F.lit(k) for k in required])
    return [
        F.transform(F.array_except(wanted, keys), lambda k: _error(F.concat(F.lit(prefix), k), "missing")),
        F.transform(F.array_except(keys, wanted), lambda k: _error(F.concat(F.lit(prefix), k), "extra")),
    ]


def _type_error(keys_col: str, key: str, prefix: str, accepted: Column) -> Column:
    """An error if the object has the key with a value of a kind not accepted there."""
    wrong = F.array_contains(keys_col, key) & ~F.coalesce(accepted, F.lit(False))
    return F.when(wrong, F.array(_error(F.lit(prefix + key), "type")))


def parse_strategies(strategy_files: DataFrame) -> DataFrame:
    """Every strategy document with its typed fields and validation errors.

    Columns: ``path, name, description, valid, errors array<struct<field, error>>, wm, csf,
    gs, motion`` (expansion strings ``off``/``raw[_td][_quad]``),
    ``<family>_td, <family>_quad`` flags, ``acompcor, aroma, spikes_on,
    fd_th, dvars_th``.
    """
    doc = strategy_files.select("path", J.parse("body").alias("v"))
    doc = doc.select("*", J.kind(F.col("v")).alias("k_v"), J.object_keys(F.col("v")).alias("keys_v"))
    doc = _stage_fields(doc, "v", ["name", "description", "confounds", "aroma", "spikes"], "")
    doc = doc.select(
        "*", J.object_keys(F.col("confounds")).alias("keys_confounds"),
        J.object_keys(F.col("spikes")).alias("keys_spikes"),
    )
    doc = _stage_fields(doc, "confounds", [*FAMILIES, "acompcor"], "c_")
    doc = _stage_fields(doc, "spikes", SPIKE_KEYS, "s_")
    for fam in FAMILIES:
        doc = doc.select("*", J.object_keys(F.col(f"c_{fam}")).alias(f"keys_c_{fam}"))
        doc = _stage_fields(doc, f"c_{fam}", OPTION_KEYS, f"{fam}_")

    # Typed values, one column each.
    typed = [
        _bool_like("c_acompcor").alias("t_acompcor"),
        _bool_like("aroma").alias("t_aroma"),
        F.coalesce(_bool_like("spikes") == F.lit(False), F.lit(False)).alias("spikes_off"),
        ((F.col("k_spikes") == "object") & _keys_are("keys_spikes", SPIKE_KEYS)).alias("spikes_object"),
    ]
    for key in SPIKE_KEYS:
        typed += [
            F.when(F.col(f"k_s_{key}") == "number", J.as_double(F.col(f"s_{key}"))).alias(f"t_{key}"),
            (F.col(f"k_s_{key}") == "number").alias(f"num_{key}"),
            F.coalesce(_bool_like(f"s_{key}") == F.lit(False), F.lit(False)).alias(f"false_{key}"),
        ]
    for fam in FAMILIES:
        typed += [
            _bool_like(f"{fam}_temp_deriv").alias(f"t_{fam}_td"),
            _bool_like(f"{fam}_quad_terms").alias(f"t_{fam}_quad"),
            F.coalesce(_bool_like(f"c_{fam}") == F.lit(False), F.lit(False)).alias(f"off_{fam}"),
        ]
    doc = doc.select("*", *typed)
    fam_object = {
        fam: (
            (F.col(f"k_c_{fam}") == "object") & _keys_are(f"keys_c_{fam}", OPTION_KEYS)
            & F.col(f"t_{fam}_td").isNotNull() & F.col(f"t_{fam}_quad").isNotNull()
        )
        for fam in FAMILIES
    }
    doc = doc.select("*", *[fam_object[f].alias(f"obj_{f}") for f in FAMILIES])

    whole = F.coalesce(F.col("k_v") == "object", F.lit(False))
    found = [
        F.when(~whole, F.array(_error(F.lit(None).cast("string"), "bad_json"))),
        *_key_errors("keys_v", TOP_KEYS, ""),
        *_key_errors("keys_confounds", CONFOUND_KEYS, "confounds."),
        *_key_errors("keys_spikes", SPIKE_KEYS, "spikes."),
        _type_error("keys_v", "name", "", F.col("k_name") == "string"),
        _type_error("keys_v", "description", "", F.col("k_description") == "string"),
        _type_error("keys_v", "confounds", "", F.col("k_confounds") == "object"),
        _type_error("keys_v", "aroma", "", F.col("t_aroma").isNotNull()),
        _type_error("keys_v", "spikes", "", F.col("spikes_off") | (F.col("k_spikes") == "object")),
        _type_error("keys_confounds", "acompcor", "confounds.", F.col("t_acompcor").isNotNull()),
    ]
    for key in SPIKE_KEYS:
        found.append(_type_error("keys_spikes", key, "spikes.", F.col(f"num_{key}") | F.col(f"false_{key}")))
    for fam in FAMILIES:
        inside, keys = f"confounds.{fam}.", f"keys_c_{fam}"
        found += [
            _type_error("keys_confounds", fam, "confounds.", F.col(f"off_{fam}") | (F.col(f"k_c_{fam}") == "object")),
            *_key_errors(keys, OPTION_KEYS, inside),
            _type_error(keys, "temp_deriv", inside, F.col(f"t_{fam}_td").isNotNull()),
            _type_error(keys, "quad_terms", inside, F.col(f"t_{fam}_quad").isNotNull()),
        ]
    none = F.array().cast(f"array<{ERROR_TYPE}>")
    doc = doc.withColumn("errors", F.flatten(F.array(*[F.coalesce(e, none) for e in found])))
    doc = doc.withColumn("valid", F.size("errors") == 0)
    valid = F.col("valid")
    cols = [
        "path",
        F.when(F.col("k_name") == "string", J.as_string(F.col("name"))).alias("name"),
        F.when(valid, J.as_string(F.col("description"))).alias("description"),
        "valid",
        "errors",
    ]
    for fam in FAMILIES:
        td, quad = F.col(f"t_{fam}_td"), F.col(f"t_{fam}_quad")
        expansion = F.when(F.col(f"off_{fam}"), "off").when(
            F.col(f"obj_{fam}"),
            F.concat(F.lit("raw"), F.when(td, "_td").otherwise(""), F.when(quad, "_quad").otherwise("")),
        )
        cols += [
            F.when(valid, expansion).alias(fam),
            F.when(valid, F.when(F.col(f"obj_{fam}"), td).when(F.col(f"off_{fam}"), F.lit(False))).alias(f"{fam}_td"),
            F.when(valid, F.when(F.col(f"obj_{fam}"), quad).when(F.col(f"off_{fam}"), F.lit(False)))
            .alias(f"{fam}_quad"),
        ]
    cols += [
        F.when(valid, F.col("t_acompcor")).alias("acompcor"),
        F.when(valid, F.col("t_aroma")).alias("aroma"),
        F.when(valid, F.col("spikes_object")).alias("spikes_on"),
        F.when(valid & F.col("spikes_object"), F.col("t_fd_th")).alias("fd_th"),
        F.when(valid & F.col("spikes_object"), F.col("t_dvars_th")).alias("dvars_th"),
    ]
    parsed = doc.select(*cols)
    first_path = F.min(F.when(F.col("valid"), F.col("path"))).over(Window.partitionBy("name"))
    return parsed.withColumn("kept", F.col("valid") & (F.col("path") == first_path))


def _sql_bool(path: str) -> str:
    """DuckDB expression: a JSON boolean or the string true/false in any case, else NULL."""
    return (
        f"CASE json_type(j, '{path}') WHEN 'BOOLEAN' THEN CAST(json_extract(j, '{path}') AS BOOLEAN) "
        f"WHEN 'VARCHAR' THEN CASE lower(json_extract_string(j, '{path}')) WHEN 'true' THEN true "
        f"WHEN 'false' THEN false END END"
    )


def _sql_keys(path: str) -> str:
    return f"CASE WHEN json_type(j, '{path}') = 'OBJECT' THEN list_sort(json_keys(j, '{path}')) END"


def _sql_family(fam: str) -> str:
    p = f"$.confounds.{fam}"
    return (
        f"{_sql_bool(p)} AS {fam}_b, {_sql_keys(p)} AS {fam}_keys, "
        f"{_sql_bool(p + '.temp_deriv')} AS {fam}_td, {_sql_bool(p + '.quad_terms')} AS {fam}_quad"
    )


def _sql_number(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
            f"THEN CAST(json_extract(j, '{path}') AS DOUBLE) END")


_FAMILY_OK = " AND ".join(
    f"(coalesce({f}_b = false, false) OR (coalesce({f}_keys = ['quad_terms', 'temp_deriv'], false) "
    f"AND {f}_td IS NOT NULL AND {f}_quad IS NOT NULL))"
    for f in FAMILIES
)
_THRESHOLD_OK = " AND ".join(
    f"({k}_n IS NOT NULL OR coalesce({k}_b = false, false))" for k in SPIKE_KEYS
)
_EXPANSION = {
    f: (f"CASE WHEN coalesce({f}_b = false, false) THEN 'off' ELSE 'raw' || "
        f"CASE WHEN {f}_td THEN '_td' ELSE '' END || CASE WHEN {f}_quad THEN '_quad' ELSE '' END END")
    for f in FAMILIES
}

# Reference SQL (DuckDB) of strategy_catalog: the same validation rules over the raw documents.
STRATEGY_CATALOG_SQL = f"""
WITH docs AS (
    SELECT path, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM strategy_files
), fields AS (
    SELECT path,
           j IS NOT NULL AND json_type(j) = 'OBJECT' AS is_object,
           {_sql_keys('$')} AS top_keys,
           json_type(j, '$.name') AS name_kind,
           json_extract_string(j, '$.name') AS name_text,
           json_type(j, '$.description') AS description_kind,
           {_sql_keys('$.confounds')} AS confound_keys,
           {_sql_bool('$.confounds.acompcor')} AS acompcor,
           {_sql_bool('$.aroma')} AS aroma,
           {_sql_bool('$.spikes')} AS spikes_b,
           {_sql_keys('$.spikes')} AS spike_keys,
           {_sql_number('$.spikes.fd_th')} AS fd_th_n, {_sql_bool('$.spikes.fd_th')} AS fd_th_b,
           {_sql_number('$.spikes.dvars_th')} AS dvars_th_n, {_sql_bool('$.spikes.dvars_th')} AS dvars_th_b,
           {", ".join(_sql_family(f) for f in FAMILIES)}
    FROM docs
), checked AS (
    SELECT *,
           coalesce(spike_keys = ['dvars_th', 'fd_th'], false) AS spikes_object,
           coalesce(is_object AND top_keys = ['aroma', 'confounds', 'description', 'name', 'spikes']
               AND name_kind = 'VARCHAR' AND description_kind = 'VARCHAR'
               AND confound_keys = ['acompcor', 'csf', 'gs', 'motion', 'wm']
               AND acompcor IS NOT NULL AND aroma IS NOT NULL
               AND (coalesce(spikes_b = false, false)
                    OR (coalesce(spike_keys = ['dvars_th', 'fd_th'], false) AND {_THRESHOLD_OK}))
               AND {_FAMILY_OK}, false) AS valid
    FROM fields
), typed AS (
    SELECT path,
           CASE WHEN name_kind = 'VARCHAR' THEN name_text END AS name,
           valid,
           {", ".join(f"CASE WHEN valid THEN {_EXPANSION[f]} END AS {f}" for f in FAMILIES)},
           CASE WHEN valid THEN acompcor END AS acompcor,
           CASE WHEN valid THEN aroma END AS aroma,
           CASE WHEN valid AND spikes_object THEN fd_th_n END AS fd_th,
           CASE WHEN valid AND spikes_object THEN dvars_th_n END AS dvars_th
    FROM checked
)
SELECT path, name, valid, wm, csf, gs, motion, acompcor, aroma, fd_th, dvars_th,
       valid AND path = min(CASE WHEN valid THEN path END) OVER (PARTITION BY name) AS kept
FROM typed
"""


CATALOG_COLUMNS = [
    "path", "name", "valid", "wm", "csf", "gs", "motion", "acompcor", "aroma", "fd_th", "dvars_th", "kept",
]


def strategy_catalog(strategy_files: DataFrame) -> DataFrame:
    """One row per strategy document: typed configuration, validity and whether kept."""
    return parse_strategies(strategy_files).select(*CATALOG_COLUMNS)


def strategy_errors(strategy_files: DataFrame) -> DataFrame:
    """What is wrong with each invalid document: ``(path, field, error)``.

    ``field`` is the dotted path of a key that is ``missing``, ``extra`` or of
    the wrong ``type``; a body that is no JSON object has the error
    ``bad_json`` and no field.  Nothing inside such a value is reported.
    """
    return parse_strategies(strategy_files).select("path", F.inline("errors"))


def kept_strategies(strategy_files: DataFrame) -> DataFrame:
    """Kept strategies with their typed configuration, ``strategy`` = name."""
    return (
        parse_strategies(strategy_files)
        .filter(F.col("kept"))
        .drop("errors", "valid", "kept")
        .withColumnRenamed("name", "strategy")
    )


def strategy_features(strategy_files: DataFrame) -> DataFrame:
    """Six report rows per kept strategy: WM, CSF, GS, aCompCor, ICA-AROMA, Spikes."""
    s = kept_strategies(strategy_files)
    null_bool = F.lit(None).cast("boolean")
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("feature"),
                (F.col(fam) != "off").alias("included"),
                F.col(f"{fam}_td").alias("temp_deriv"),
                F.col(f"{fam}_quad").alias("quad_terms"),
            )
            for label, fam in (("WM", "wm"), ("CSF", "csf"), ("GS", "gs"))
        ],
        F.struct(F.lit("aCompCor").alias("feature"), F.col("acompcor").alias("included"),
                 null_bool.alias("temp_deriv"), null_bool.alias("quad_terms")),
        F.struct(F.lit("ICA-AROMA").alias("feature"), F.col("aroma").alias("included"),
                 null_bool.alias("temp_deriv"), null_bool.alias("quad_terms")),
        F.struct(F.lit("Spikes").alias("feature"), F.col("spikes_on").alias("included"),
                 null_bool.alias("temp_deriv"), null_bool.alias("quad_terms")),
    )
    return s.select("strategy", F.inline(rows))


def _requested(spark, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(n,) for n in dict.fromkeys(names)], "requested string")


def _strategy_matches(strategy_files: DataFrame, names: Sequence[str]) -> DataFrame:
    spark = strategy_files.sparkSession
    parsed = parse_strategies(strategy_files)
    kept = parsed.filter("kept").select(F.col("name").alias("strategy"), "path")
    stems = parsed.filter(F.col("path").startswith("strategies/") & F.col("name").isNotNull()).select(
        F.regexp_extract("path", r"^strategies/(.*)\.json$", 1).alias("stem"), F.col("name").alias("target")
    )
    req = _requested(spark, names)
    by_name = req.join(kept, req.requested == kept.strategy).select("requested", "strategy", "path")
    by_stem = (
        req.join(stems, req.requested == stems.stem)
        .join(kept, F.col("target") == kept.strategy)
        .select("requested", "strategy", "path")
    )
    return by_name.unionByName(by_stem)


def strategy_select(strategy_files: DataFrame, names: Sequence[str] | str = "all") -> DataFrame:
    """Kept strategies a user names (exact name or bundled file stem), or all."""
    if isinstance(names, str):
        names = [names]
    if list(names) == ["all"]:
        return parse_strategies(strategy_files).filter("kept").select(F.col("name").alias("strategy"), "path")
    return _strategy_matches(strategy_files, names).select("strategy", "path").distinct()


def unmatched_strategy_names(strategy_files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Requested strategy names that match no kept strategy."""
    spark = strategy_files.sparkSession
    if list(names) == ["all"]:
        return spark.createDataFrame([], "requested string")
    matched = _strategy_matches(strategy_files, names).select("requested")
    return _requested(spark, names).join(matched, "requested", "left_anti")
