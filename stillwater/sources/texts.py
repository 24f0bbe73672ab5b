"""Delivered text files: current versions, confound tables, component metadata
and derivative descriptions.

Text files can be delivered several times; a version is identified by its
``modified`` time and rows equal in ``(path, modified)`` are copies.  Every job
here works on the newest version of each path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.functions import jsonvalues as J


def text_versions(text_files: DataFrame) -> DataFrame:
    """One current row per path with version and delivery counts.

    Rows are hash-partitioned once on ``path``; the per-version and per-path
    aggregates then reuse that partitioning, so bodies cross the network once.
    """
    by_version = (
        text_files.select("path", "modified", "body")
        .repartition("path")
        .groupBy("path", "modified")
        .agg(F.first("body").alias("body"), F.count(F.lit(1)).alias("copies"))
    )
    return by_version.groupBy("path").agg(
        F.max("modified").alias("modified"),
        F.max_by("body", "modified").alias("body"),
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.sum("copies").cast("int").alias("n_rows"),
    )


# Reference SQL (DuckDB) of text_versions, used by the tests as an oracle.
TEXT_VERSIONS_SQL = """
SELECT path,
       max(modified) AS modified,
       arg_max(body, modified) AS body,
       CAST(count(DISTINCT modified) AS INTEGER) AS n_versions,
       CAST(count(*) AS INTEGER) AS n_rows
FROM text_files
GROUP BY path
"""


def current_texts(text_files: DataFrame) -> DataFrame:
    """Newest version of every path: ``(path, modified, body)``."""
    return text_files.groupBy("path").agg(
        F.max("modified").alias("modified"), F.max_by("body", "modified").alias("body")
    )


def is_confound_table(path) -> F.Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(".tsv") & p.contains("confounds")


def is_component_document(path) -> F.Column:
    p = F.col(path) if isinstance(path, str) else path
    return p.endswith(".json") & p.contains("desc-confounds")


def split_lines(body) -> F.Column:
    """Lines of a text split on LF, trailing CR removed, final empty line dropped.

    The final newline is removed before splitting, so the split runs once.
    """
    text = F.regexp_replace(body, "\r?\n\\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(text, "\n"), lambda s: F.regexp_replace(s, "\r\\z", ""))
    )


def confound_tables(text_files: DataFrame) -> DataFrame:
    """Current confound TSVs with their header and data lines.

    Columns: ``file, modified, header array<string>, lines array<string>,
    n_frames int`` where ``lines`` excludes the header.
    """
    cur = current_texts(text_files.filter(is_confound_table("path")))
    lines = split_lines(F.col("body"))
    return (
        cur.select(F.col("path").alias("file"), "modified", lines.alias("all_lines"))
        .select("file", "modified", "all_lines", F.size("all_lines").alias("n_lines"))
        .select(
            "file",
            "modified",
            F.when(F.col("n_lines") > 0, F.split(F.element_at("all_lines", 1), "\t")).alias("header"),
            F.when(F.col("n_lines") > 1, F.slice("all_lines", F.lit(2), F.col("n_lines") - 1))
            .otherwise(F.array().cast("array<string>"))
            .alias("lines"),
        )
        .withColumn("n_frames", F.size("lines").cast("int"))
    )


def confound_header(tables: DataFrame) -> DataFrame:
    """``(file, ordinal, name)`` for every header cell of every confound table."""
    return tables.filter(F.col("header").isNotNull()).select(
        "file", F.posexplode("header").alias("ordinal", "name")
    ).withColumn("ordinal", F.col("ordinal").cast("int"))


def _data_lines(tables: DataFrame) -> DataFrame:
    return tables.select("file", "header", F.posexplode("lines").alias("t", "line")).withColumn(
        "cells", F.split("line", "\t")
    )


def confound_values(tables: DataFrame) -> DataFrame:
    """Long form ``(file, t, ordinal, name, value)`` of well-formed data lines."""
    lines = _data_lines(tables).filter(F.size("cells") == F.size("header"))
    return lines.select(
        "file",
        F.col("t").cast("int").alias("t"),
        "header",
        F.posexplode("cells").alias("ordinal", "cell"),
    ).select(
        "file",
        "t",
        F.col("ordinal").cast("int").alias("ordinal"),
        F.element_at("header", F.col("ordinal") + 1).alias("name"),
        J.decimal_or_null("cell").alias("value"),
    )


def confound_quarantine(tables: DataFrame) -> DataFrame:
    """Data lines whose cell count differs from the header's.

    ``line`` is the 1-based line number in the file (the header is line 1).
    """
    lines = _data_lines(tables).filter(F.size("cells") != F.size("header"))
    return lines.select(
        "file",
        (F.col("t") + 2).cast("int").alias("line"),
        F.size("cells").alias("n_cells"),
        F.size("header").alias("n_expected"),
    )


# Reference SQL (DuckDB) of confound_ingest: newest TSV versions in long form.
CONFOUND_INGEST_SQL = r"""
WITH cur AS (
    SELECT path AS file, arg_max(body, modified) AS body
    FROM text_files
    WHERE path LIKE '%.tsv' AND contains(path, 'confounds')
    GROUP BY path
), split_lines AS (
    SELECT file,
           list_transform(
               string_split(regexp_replace(body, '\r?\n$', ''), chr(10)),
               lambda x: regexp_replace(x, '\r$', '')) AS ls,
           regexp_replace(body, '\r?\n$', '') AS text
    FROM cur
), tables AS (
    SELECT file, ls, string_split(ls[1], chr(9)) AS header
    FROM split_lines
    WHERE text <> ''
), data_lines AS (
    SELECT file, header, ls, unnest(range(len(ls) - 1)) AS t
    FROM tables
), cells AS (
    SELECT file, header, t, string_split(ls[t + 2], chr(9)) AS cells
    FROM data_lines
), good AS (
    SELECT file, header, t, cells, unnest(range(len(header))) AS o
    FROM cells
    WHERE len(cells) = len(header)
)
SELECT file,
       CAST(t AS INTEGER) AS t,
       CAST(o AS INTEGER) AS ordinal,
       header[o + 1] AS name,
       CASE WHEN regexp_full_match(trim(cells[o + 1]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(cells[o + 1]) AS DOUBLE) END AS value
FROM good
"""


def confound_ingest(text_files: DataFrame) -> DataFrame:
    """Every current confound TSV as one row per frame and column."""
    return confound_values(confound_tables(text_files))


def _component_documents(text_files: DataFrame) -> DataFrame:
    cur = current_texts(text_files.filter(is_component_document("path")))
    return cur.select(
        F.col("path").alias("file"),
        F.when(J.kind(J.parse("body")) == "object", F.from_json("body", "map<string,variant>")).alias("doc"),
    )


def _sql_typed(entry: str, field: str, kind: str, cast: str) -> str:
    return (f"CASE WHEN json_type({entry}, '$.{field}') = '{kind}' "
            f"THEN CAST(json_extract{'_string' if cast == 'VARCHAR' else ''}({entry}, '$.{field}') AS {cast}) END")


# Reference SQL (DuckDB) of component_ingest: keys of the newest documents in document order.
COMPONENT_INGEST_SQL = f"""
WITH cur AS (
    SELECT path AS file, arg_max(body, modified) AS body
    FROM text_files
    WHERE path LIKE '%.json' AND contains(path, 'desc-confounds')
    GROUP BY path
), docs AS (
    SELECT file, CAST(body AS JSON) AS j FROM cur WHERE json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT'
), keyed AS (
    SELECT file, j, json_keys(j) AS ks FROM docs
), entries AS (
    SELECT file, o AS ordinal, ks[o + 1] AS name, json_extract(j, '$."' || ks[o + 1] || '"') AS e
    FROM (SELECT file, j, ks, unnest(range(len(ks))) AS o FROM keyed)
)
SELECT file, CAST(ordinal AS INTEGER) AS ordinal, name,
       {_sql_typed("e", "Mask", "VARCHAR", "VARCHAR")} AS mask,
       {_sql_typed("e", "Method", "VARCHAR", "VARCHAR")} AS method,
       {_sql_typed("e", "Retained", "BOOLEAN", "BOOLEAN")} AS retained,
       CASE WHEN json_type(e, '$.VarianceExplained') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
            THEN CAST(json_extract(e, '$.VarianceExplained') AS DOUBLE) END AS variance_explained
FROM entries
"""

# Reference SQL (DuckDB) of derivative_provenance.
DERIVATIVE_PROVENANCE_SQL = r"""
WITH folders AS (
    SELECT DISTINCT regexp_extract(path, '^(derivatives/[^/]+)/', 1) AS folder
    FROM dataset_files WHERE regexp_extract(path, '^(derivatives/[^/]+)/', 1) <> ''
), descriptions AS (
    SELECT regexp_replace(path, '/dataset_description\.json$', '') AS folder, arg_max(body, modified) AS body
    FROM text_files WHERE path LIKE '%/dataset_description.json' GROUP BY path
), docs AS (
    SELECT f.folder, d.body, CASE WHEN json_valid(d.body) THEN CAST(d.body AS JSON) END AS j
    FROM folders f LEFT JOIN descriptions d ON d.folder = f.folder
), versions AS (
    SELECT *,
           CASE WHEN json_type(j, '$.BIDSVersion') = 'VARCHAR' THEN json_extract_string(j, '$.BIDSVersion') END AS v
    FROM docs
), judged AS (
    SELECT *,
           coalesce(regexp_full_match(v, '[0-9]+\.[0-9]+\.[0-9]+'), false) AS good_version,
           coalesce(TRY_CAST(split_part(v, '.', 1) AS INTEGER) = 1 AND TRY_CAST(split_part(v, '.', 2) AS INTEGER) <= 3,
                    false) AS legacy,
           CASE WHEN json_type(j, '$.GeneratedBy') = 'ARRAY' THEN json_array_length(j, '$.GeneratedBy') END AS n_gen
    FROM versions
), names AS (
    SELECT folder, o, json_type(j, '$.GeneratedBy[' || o || '].Name') AS kind,
           json_extract_string(j, '$.GeneratedBy[' || o || '].Name') AS name
    FROM (SELECT folder, j, unnest(range(CAST(n_gen AS BIGINT))) AS o FROM judged WHERE n_gen > 0)
), gen_ok AS (
    SELECT folder, bool_and(kind IS NOT DISTINCT FROM 'VARCHAR') AS ok FROM names GROUP BY folder
), errors AS (
    SELECT j2.*, CASE
        WHEN body IS NULL THEN 'missing_file'
        WHEN j IS NULL THEN 'bad_json'
        WHEN NOT good_version THEN 'bad_version'
        WHEN legacy AND json_type(j, '$.PipelineDescription.Name') IS DISTINCT FROM 'VARCHAR' THEN 'missing_name'
        WHEN legacy THEN NULL
        WHEN NOT coalesce(g.ok, false) THEN 'missing_name' END AS error
    FROM judged j2 LEFT JOIN gen_ok g ON g.folder = j2.folder
)
SELECT folder, 0 AS ordinal, json_extract_string(j, '$.PipelineDescription.Name') AS producer,
       CAST(NULL AS VARCHAR) AS error
FROM errors WHERE error IS NULL AND legacy
UNION ALL
SELECT n.folder, CAST(n.o AS INTEGER), n.name, CAST(NULL AS VARCHAR)
FROM errors e JOIN names n ON n.folder = e.folder WHERE e.error IS NULL AND NOT e.legacy
UNION ALL
SELECT folder, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), error FROM errors WHERE error IS NOT NULL
"""


def component_ingest(text_files: DataFrame) -> DataFrame:
    """One row per component of every current component document, in document order."""
    docs = _component_documents(text_files).filter(F.col("doc").isNotNull())
    rows = docs.select("file", "doc", F.posexplode(F.map_keys("doc")).alias("ordinal", "name"))
    entry = F.col("doc")[F.col("name")]

    def typed(field: str, kind: str, value):
        sub = J.get(entry, f"$.{field}")
        return F.when(J.kind(sub) == kind, value(sub))

    return rows.select(
        "file",
        F.col("ordinal").cast("int").alias("ordinal"),
        "name",
        typed("Mask", "string", J.as_string).alias("mask"),
        typed("Method", "string", J.as_string).alias("method"),
        typed("Retained", "boolean", J.as_boolean).alias("retained"),
        typed("VarianceExplained", "number", J.as_double).alias("variance_explained"),
    )


def component_quarantine(text_files: DataFrame) -> DataFrame:
    """Component documents that do not parse as one JSON object."""
    return (
        _component_documents(text_files)
        .filter(F.col("doc").isNull())
        .select("file", F.lit("bad_json").alias("reason"))
    )


def derivative_provenance(dataset_files: DataFrame, text_files: DataFrame) -> DataFrame:
    """Producer names of every derivative folder, or the error that prevents them."""
    folders = (
        dataset_files.select(F.regexp_extract("path", r"^(derivatives/[^/]+)/", 1).alias("folder"))
        .filter(F.col("folder") != "")
        .distinct()
    )
    descriptions = current_texts(
        text_files.filter(F.col("path").endswith("/dataset_description.json"))
    ).select(F.regexp_replace("path", "/dataset_description.json$", "").alias("folder"), "body")
    docs = folders.join(descriptions, "folder", "left").withColumn("v", J.parse("body"))

    version_v = J.get(F.col("v"), "$.BIDSVersion")
    version = F.when(J.kind(version_v) == "string", J.as_string(version_v))
    parts = F.regexp_extract(version, r"^([0-9]+)\.([0-9]+)\.([0-9]+)$", 0)
    good_version = version.isNotNull() & (parts != "")
    major = F.split(version, r"\.")[0].cast("int")
    minor = F.split(version, r"\.")[1].cast("int")
    legacy = (major == 1) & (minor <= 3)

    pipeline_name = J.get(F.col("v"), "$.PipelineDescription.Name")
    generated = F.call_function("try_variant_get", F.col("v"), F.lit("$.GeneratedBy"), F.lit("array<variant>"))
    names = F.transform(
        generated,
        lambda e: F.when(
            J.kind(J.get(e, "$.Name")) == "string", J.as_string(J.get(e, "$.Name"))
        ),
    )
    generated_ok = (
        generated.isNotNull()
        & (F.size(generated) > 0)
        & (J.kind(J.get(F.col("v"), "$.GeneratedBy")) == "array")
        & F.forall(names, lambda n: n.isNotNull())
    )
    error = (
        F.when(F.col("body").isNull(), "missing_file")
        .when(F.col("v").isNull(), "bad_json")
        .when(~good_version, "bad_version")
        .when(legacy & (J.kind(pipeline_name) != "string"), "missing_name")
        .when(legacy & (J.kind(pipeline_name) == "string"), None)
        .when(~generated_ok, "missing_name")
    )
    producers = F.when(
        error.isNull(),
        F.when(legacy, F.array(J.as_string(pipeline_name))).otherwise(names),
    )
    staged = docs.select("folder", error.alias("error"), producers.alias("producers"))
    good = staged.filter(F.col("error").isNull()).select(
        "folder", F.posexplode("producers").alias("ordinal", "producer"), F.lit(None).cast("string").alias("error")
    )
    bad = staged.filter(F.col("error").isNotNull()).select(
        "folder", F.lit(None).cast("int").alias("ordinal"), F.lit(None).cast("string").alias("producer"), "error"
    )
    return good.select(
        "folder", F.col("ordinal").cast("int").alias("ordinal"), "producer", "error"
    ).unionByName(bad)
