"""Study catalogue: preprocessed runs, their companion files, repetition time,
work lists and output paths.

A run is a preprocessed BOLD image in standard space.  Its companions (confound
table and metadata, AROMA image, brain mask, anatomical segmentation) are found
by equi-joins on the folder and the ``sub``/``ses``/``task``/``run`` entities,
absent entities matching absent ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stillwater.functions import jsonvalues as J
from stillwater.functions import paths as P
from stillwater.sources.texts import current_texts

RUN_SPACE = "MNI152NLin2009cAsym"
IMAGE_EXTENSIONS = (".nii", ".nii.gz")
ENTITY_KEYS = ("sub", "ses", "task", "run")

CATALOG_COLUMNS = [
    "path", "folder", "subject", "session", "task", "run", "tr", "confounds_tsv", "confounds_json",
    "aroma", "mask", "segmentation", "n_confounds", "readable",
]


def listed_files(dataset_files: DataFrame) -> DataFrame:
    """The listing with folder, entities, suffix and extension parsed from each path."""
    return P.with_entities(dataset_files.select("path", "size_bytes", "modified")).withColumn(
        "folder", P.study_folder("path")
    )


def is_run():
    return (
        (F.col("suffix") == "bold")
        & (F.col("e_desc") == "preproc")
        & (F.col("e_space") == RUN_SPACE)
        & F.col("extension").isin(*IMAGE_EXTENSIONS)
    )


def run_files(dataset_files: DataFrame) -> DataFrame:
    return listed_files(dataset_files).filter(is_run())


def _companion_kind():
    return (
        F.when((F.col("e_desc") == "confounds") & (F.col("extension") == ".tsv"), "confounds_tsv")
        .when((F.col("e_desc") == "confounds") & (F.col("extension") == ".json"), "confounds_json")
        .when((F.col("e_desc") == "smoothAROMAnonaggr") & (F.col("suffix") == "bold"), "aroma")
        .when(
            (F.col("e_desc") == "brain") & (F.col("suffix") == "mask") & (F.col("e_space") == RUN_SPACE), "mask"
        )
    )


def _null_safe(left: DataFrame, right: DataFrame, keys):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def companions(dataset_files: DataFrame) -> DataFrame:
    """Every (run, kind, candidate path) pairing, segmentation included."""
    files = listed_files(dataset_files)
    runs = files.filter(is_run()).select(
        F.col("path").alias("run_path"), "folder", *[F.col(f"e_{k}").alias(k) for k in ENTITY_KEYS]
    )
    cands = files.withColumn("kind", _companion_kind()).filter(F.col("kind").isNotNull()).select(
        F.col("path").alias("cand"), "kind", "folder", *[F.col(f"e_{k}").alias(k) for k in ENTITY_KEYS]
    )
    keys = ["folder", *ENTITY_KEYS]
    paired = runs.join(cands, _null_safe(runs, cands, keys)).select("run_path", "kind", "cand")
    segs = files.filter(
        F.col("path").contains("/anat/") & (F.col("e_res") == "2") & (F.col("suffix") == "dseg")
    ).select(F.col("path").alias("cand"), F.col("folder").alias("s_folder"), F.col("e_sub").alias("s_sub"))
    seg_pairs = runs.join(
        segs, (runs.folder == segs.s_folder) & (runs["sub"] == segs.s_sub)
    ).select("run_path", F.lit("segmentation").alias("kind"), "cand")
    return paired.unionByName(seg_pairs)


def _repetition_time(body):
    v = J.parse(body)
    return J.number_like(J.get(v, "$.RepetitionTime"))


def study_catalog(dataset_files: DataFrame, text_files: DataFrame, image_headers: DataFrame) -> DataFrame:
    """One row per preprocessed BOLD run with entities, TR and companion files."""
    files = listed_files(dataset_files)
    runs = files.filter(is_run()).select(
        "path",
        "folder",
        F.col("e_sub").alias("subject"),
        F.col("e_ses").alias("session"),
        F.col("e_task").alias("task"),
        F.col("e_run").alias("run"),
    )
    pairs = companions(dataset_files)
    picked = pairs.groupBy("run_path").agg(
        *[F.min(F.when(F.col("kind") == k, F.col("cand"))).alias(k)
          for k in ("confounds_tsv", "confounds_json", "aroma", "mask", "segmentation")],
        F.count(F.when(F.col("kind") == "confounds_tsv", 1)).cast("int").alias("n_confounds"),
    )
    texts = current_texts(text_files.filter(F.col("path").endswith(".json")))
    sidecar_tr = texts.select(F.col("path").alias("sidecar"), _repetition_time("body").alias("run_tr"))
    task_tr = texts.select(F.col("path").alias("task_sidecar"), _repetition_time("body").alias("task_tr"))
    headers = image_headers.select(F.col("path").alias("header_path")).distinct()
    out = (
        runs.join(picked, runs.path == picked.run_path, "left")
        .withColumn("sidecar", F.regexp_replace("path", r"\.nii(\.gz)?$", ".json"))
        .withColumn("task_sidecar", F.concat_ws("/", F.when(F.col("folder") != "", F.col("folder")),
                                                   F.concat(F.lit("task-"), F.col("task"), F.lit("_bold.json"))))
        .join(sidecar_tr, "sidecar", "left")
        .join(task_tr, "task_sidecar", "left")
        .join(headers, F.col("path") == F.col("header_path"), "left")
    )
    return out.select(
        "path", "folder", "subject", "session", "task", "run",
        F.coalesce("run_tr", "task_tr").alias("tr"),
        "confounds_tsv", "confounds_json", "aroma", "mask", "segmentation",
        F.coalesce("n_confounds", F.lit(0)).cast("int").alias("n_confounds"),
        F.col("header_path").isNotNull().alias("readable"),
    )


def _sql_entity(key: str) -> str:
    return f"nullif(regexp_extract(base, '(?:^|_){key}-([^_.]+)', 1), '') AS e_{key}"


def _sql_number(path: str) -> str:
    return (
        f"CASE WHEN json_type(j, '{path}') IN ('DOUBLE', 'UBIGINT', 'BIGINT') "
        f"THEN CAST(json_extract(j, '{path}') AS DOUBLE) "
        f"WHEN json_type(j, '{path}') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '{path}')), "
        f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST(trim(json_extract_string(j, '{path}')) AS DOUBLE) END"
    )


# Reference SQL (DuckDB) of study_catalog: runs, companions by null-safe entity match, TR from sidecars.
STUDY_CATALOG_SQL = f"""
WITH base_files AS (
    SELECT path,
           regexp_extract(path, '[^/]*$', 0) AS base,
           CASE WHEN position('/sub-' IN path) > 0 THEN substr(path, 1, position('/sub-' IN path) - 1)
                ELSE '' END AS folder
    FROM dataset_files
), files AS (
    SELECT path, folder, base,
           {", ".join(_sql_entity(k) for k in ("sub", "ses", "task", "run", "space", "desc", "res"))},
           nullif(regexp_extract(base, '(?:^|_)([^_.\\-]+)(?:\\.[^_]*)?$', 1), '') AS suffix,
           nullif(regexp_extract(base, '^[^.]*(\\..*)$', 1), '') AS extension
    FROM base_files
), runs AS (
    SELECT * FROM files
    WHERE suffix = 'bold' AND e_desc = 'preproc' AND e_space = '{RUN_SPACE}' AND extension IN ('.nii', '.nii.gz')
), candidates AS (
    SELECT path AS cand, folder, e_sub, e_ses, e_task, e_run,
           CASE WHEN e_desc = 'confounds' AND extension = '.tsv' THEN 'confounds_tsv'
                WHEN e_desc = 'confounds' AND extension = '.json' THEN 'confounds_json'
                WHEN e_desc = 'smoothAROMAnonaggr' AND suffix = 'bold' THEN 'aroma'
                WHEN e_desc = 'brain' AND suffix = 'mask' AND e_space = '{RUN_SPACE}' THEN 'mask' END AS kind
    FROM files
), paired AS (
    SELECT r.path, c.kind, c.cand
    FROM runs r JOIN candidates c
      ON c.kind IS NOT NULL AND r.folder = c.folder AND r.e_sub IS NOT DISTINCT FROM c.e_sub
     AND r.e_ses IS NOT DISTINCT FROM c.e_ses AND r.e_task IS NOT DISTINCT FROM c.e_task
     AND r.e_run IS NOT DISTINCT FROM c.e_run
    UNION ALL
    SELECT r.path, 'segmentation', s.path
    FROM runs r JOIN files s
      ON contains(s.path, '/anat/') AND s.e_res = '2' AND s.suffix = 'dseg'
     AND s.folder = r.folder AND s.e_sub = r.e_sub
), picked AS (
    SELECT path,
           min(CASE WHEN kind = 'confounds_tsv' THEN cand END) AS confounds_tsv,
           min(CASE WHEN kind = 'confounds_json' THEN cand END) AS confounds_json,
           min(CASE WHEN kind = 'aroma' THEN cand END) AS aroma,
           min(CASE WHEN kind = 'mask' THEN cand END) AS mask,
           min(CASE WHEN kind = 'segmentation' THEN cand END) AS segmentation,
           count(CASE WHEN kind = 'confounds_tsv' THEN 1 END) AS n_confounds
    FROM paired GROUP BY path
), sidecars AS (
    SELECT path, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
    FROM (SELECT path, arg_max(body, modified) AS body FROM text_files WHERE path LIKE '%.json' GROUP BY path)
), tr AS (
    SELECT path, {_sql_number('$.RepetitionTime')} AS tr FROM sidecars
)
SELECT r.path, r.folder, r.e_sub AS subject, r.e_ses AS session, r.e_task AS task, r.e_run AS run,
       coalesce(own.tr, task_level.tr) AS tr,
       p.confounds_tsv, p.confounds_json, p.aroma, p.mask, p.segmentation,
       CAST(coalesce(p.n_confounds, 0) AS INTEGER) AS n_confounds,
       r.path IN (SELECT path FROM image_headers) AS readable
FROM runs r
LEFT JOIN picked p ON p.path = r.path
LEFT JOIN tr own ON own.path = regexp_replace(r.path, '\\.nii(\\.gz)?$', '.json')
LEFT JOIN tr task_level
  ON task_level.path = concat_ws('/', nullif(r.folder, ''), 'task-' || r.e_task || '_bold.json')
"""


_CATALOG_AND_KEPT = (
    "WITH catalog AS ({catalog}), strategies AS ({strategies}), "
    "kept AS (SELECT name AS strategy, aroma AS strategy_aroma FROM strategies WHERE kept)"
)


def _with_catalog(body: str) -> str:
    from stillwater.operators.strategies import STRATEGY_CATALOG_SQL

    return _CATALOG_AND_KEPT.format(catalog=STUDY_CATALOG_SQL, strategies=STRATEGY_CATALOG_SQL) + body


# Reference SQL (DuckDB) of strategy_grid.
STRATEGY_GRID_SQL = _with_catalog("""
SELECT c.path AS run, k.strategy,
       c.readable AND c.confounds_tsv IS NOT NULL AND c.tr IS NOT NULL
           AND (NOT coalesce(k.strategy_aroma, false) OR c.aroma IS NOT NULL) AS ready
FROM catalog c CROSS JOIN kept k
""")

_PUBLISHED_PAIRS = r""", named AS (
    SELECT c.path AS run, k.strategy, c.confounds_tsv,
           'derivatives/denoise/sub-' || c.subject || '/'
               || CASE WHEN c.session IS NOT NULL THEN 'ses-' || c.session || '/' ELSE '' END AS folder,
           regexp_replace(regexp_extract(c.path, '[^/]*$', 0), '\.nii(\.gz)?$', '')
               || '_denoised_pipeline-' || k.strategy || '.nii.gz' AS image,
           regexp_replace(regexp_extract(c.confounds_tsv, '[^/]*$', 0), '\.tsv$', '')
               || '_prep_pipeline-' || k.strategy || '.tsv' AS design
    FROM catalog c CROSS JOIN kept k
    WHERE c.readable AND c.confounds_tsv IS NOT NULL
)
"""

# Reference SQL (DuckDB) of publish_outputs.
PUBLISH_OUTPUTS_SQL = _with_catalog(_PUBLISHED_PAIRS + r"""
SELECT run, strategy, 'design' AS kind, folder || design AS path FROM named
UNION ALL
SELECT run, strategy, 'image', folder || image FROM named
UNION ALL
SELECT run, strategy, 'matrix', folder || regexp_replace(image, '\.nii\.gz$', '') || '_conn_mat.npy' FROM named
""")

# Reference SQL (DuckDB) of resume_after_stop.
RESUME_AFTER_STOP_SQL = _with_catalog(_PUBLISHED_PAIRS + r"""
, judged AS (
    SELECT n.run, n.strategy, n.folder || n.image AS output,
           CASE WHEN o.modified IS NULL THEN 'missing'
                WHEN o.modified < r.modified OR o.modified < t.modified THEN 'stale' END AS reason
    FROM named n
    LEFT JOIN dataset_files o ON o.path = n.folder || n.image
    LEFT JOIN dataset_files r ON r.path = n.run
    LEFT JOIN dataset_files t ON t.path = n.confounds_tsv
)
SELECT run, strategy, output, reason FROM judged WHERE reason IS NOT NULL
""")


def unknown_selectors_sql(subjects, sessions, tasks) -> str:
    """Reference SQL (DuckDB) of unknown_selectors for the given requests."""
    values = [("subject", v) for v in subjects] + [("session", v) for v in sessions] + [("task", v) for v in tasks]
    rows = ", ".join("('{}', '{}')".format(k, v.replace("'", "''")) for k, v in values)
    return _with_catalog(f"""
, requested(kind, value) AS (VALUES {rows})
, known AS (
    SELECT 'subject' AS kind, subject AS value FROM catalog
    UNION SELECT 'session', session FROM catalog
    UNION SELECT 'task', task FROM catalog
)
SELECT DISTINCT r.kind, r.value FROM requested r
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.kind = r.kind AND k.value = r.value)
""")


def catalog_problems(catalog: DataFrame, dataset_files: DataFrame) -> DataFrame:
    """``(run, problem)``: runs lacking confounds, TR or a readable image, and
    companions for which several listed files match."""
    problems = F.array(
        F.when(F.col("confounds_tsv").isNull(), F.lit("no_confounds")),
        F.when(F.col("tr").isNull(), F.lit("no_tr")),
        F.when(~F.col("readable"), F.lit("unreadable")),
    )
    lacking = catalog.select(
        F.col("path").alias("run"), F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")
    )
    several = (
        companions(dataset_files)
        .groupBy(F.col("run_path").alias("run"), "kind")
        .agg(F.count_distinct("cand").alias("n"))
        .filter(F.col("n") > 1)
        .select("run", F.concat(F.lit("several_"), "kind").alias("problem"))
    )
    return lacking.unionByName(several)


def unknown_selectors(
    catalog: DataFrame,
    subjects: Sequence[str] = (),
    sessions: Sequence[str] = (),
    tasks: Sequence[str] = (),
) -> DataFrame:
    """Requested subjects, sessions and tasks that no catalogued run has."""
    spark = catalog.sparkSession
    requested = [("subject", s) for s in subjects] + [("session", s) for s in sessions] + [
        ("task", t) for t in tasks
    ]
    req = spark.createDataFrame(sorted(set(requested)), "kind string, value string")
    known = catalog.select(
        F.explode(
            F.array(
                F.struct(F.lit("subject").alias("kind"), F.col("subject").alias("value")),
                F.struct(F.lit("session").alias("kind"), F.col("session").alias("value")),
                F.struct(F.lit("task").alias("kind"), F.col("task").alias("value")),
            )
        ).alias("kv")
    ).select("kv.*").filter(F.col("value").isNotNull()).distinct()
    return req.join(known, ["kind", "value"], "left_anti")


# Reference SQL (DuckDB) of entity_consistency.
ENTITY_CONSISTENCY_SQL = r"""
WITH f AS (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory,
           regexp_extract(path, '[^/]*$', 0) AS name
    FROM dataset_files
), tagged AS (
    SELECT directory, 'sub' AS entity, regexp_extract(name, '(?:^|_)sub-([^_.]+)', 1) AS value FROM f
    WHERE regexp_matches(name, '(?:^|_)sub-[^_.]+')
    UNION ALL
    SELECT directory, 'ses' AS entity, regexp_extract(name, '(?:^|_)ses-([^_.]+)', 1) AS value FROM f
    WHERE regexp_matches(name, '(?:^|_)sub-[^_.]+')
)
SELECT directory, entity, count(DISTINCT value) AS n_values
FROM tagged
GROUP BY directory, entity
HAVING count(DISTINCT value) > 1
"""


def entity_consistency(dataset_files: DataFrame) -> DataFrame:
    """Directories whose files disagree on the ``sub`` or ``ses`` entity."""
    files = dataset_files.select("path").filter(P.entity("path", "sub").isNotNull())
    files = files.select(
        P.directory("path").alias("directory"),
        F.explode(
            F.array(
                F.struct(F.lit("sub").alias("entity"), P.entity("path", "sub").alias("value")),
                F.struct(F.lit("ses").alias("entity"), P.entity("path", "ses").alias("value")),
            )
        ).alias("e"),
    ).select("directory", "e.entity", F.coalesce(F.col("e.value"), F.lit("")).alias("value"))
    counted = files.groupBy("directory", "entity").agg(F.count_distinct("value").alias("n_values"))
    return counted.filter(F.col("n_values") > 1).select("directory", "entity", F.col("n_values").cast("long"))


# Reference SQL (DuckDB) of listing_reconcile.
LISTING_RECONCILE_SQL = r"""
WITH cur AS (
    SELECT path, max(modified) AS modified, arg_max(body, modified) AS body
    FROM text_files GROUP BY path
), content AS (
    SELECT path FROM cur UNION SELECT path FROM image_headers
)
SELECT path, 'no_content' AS problem FROM dataset_files
WHERE (path LIKE '%.json' OR path LIKE '%.tsv' OR path LIKE '%.nii' OR path LIKE '%.nii.gz')
  AND path NOT IN (SELECT path FROM content)
UNION ALL
SELECT path, 'unlisted' FROM content WHERE path NOT IN (SELECT path FROM dataset_files)
UNION ALL
SELECT c.path, 'size_mismatch' FROM cur c JOIN dataset_files d ON c.path = d.path
WHERE d.size_bytes <> strlen(c.body)
UNION ALL
SELECT c.path, 'time_mismatch' FROM cur c JOIN dataset_files d ON c.path = d.path
WHERE d.modified <> c.modified
"""


def listing_reconcile(dataset_files: DataFrame, text_files: DataFrame, image_headers: DataFrame) -> DataFrame:
    """Every disagreement between the listing and delivered texts and images."""
    listed = dataset_files.select("path", "size_bytes", "modified")
    texts = current_texts(text_files).select(
        "path", F.col("modified").alias("t_modified"),
        F.octet_length("body").alias("t_size"),
    )
    content = texts.select("path").unionByName(image_headers.select("path")).distinct()
    no_content = (
        listed.filter(
            F.col("path").endswith(".json") | F.col("path").endswith(".tsv")
            | F.col("path").endswith(".nii") | F.col("path").endswith(".nii.gz")
        )
        .join(content, "path", "left_anti")
        .select("path", F.lit("no_content").alias("problem"))
    )
    unlisted = content.join(listed, "path", "left_anti").select("path", F.lit("unlisted").alias("problem"))
    both = texts.join(listed, "path")
    size = both.filter(F.col("size_bytes") != F.col("t_size")).select("path", F.lit("size_mismatch").alias("problem"))
    time = both.filter(F.col("modified") != F.col("t_modified")).select(
        "path", F.lit("time_mismatch").alias("problem")
    )
    return no_content.unionByName(unlisted).unionByName(size).unionByName(time)


def with_strategies(runs: DataFrame, kept: DataFrame) -> DataFrame:
    """Pair every run row with every kept strategy: each pair is a piece of work."""
    return runs.crossJoin(kept)


def strategy_grid(catalog: DataFrame, kept: DataFrame) -> DataFrame:
    """Every catalogued run paired with every kept strategy, with readiness."""
    pairs = with_strategies(_with_aroma_alias(catalog), kept.select("strategy", "aroma"))
    ready = (
        F.col("readable") & F.col("confounds_tsv").isNotNull() & F.col("tr").isNotNull()
        & (~F.coalesce(F.col("aroma"), F.lit(False)) | F.col(ALIAS_AROMA_PATH).isNotNull())
    )
    return pairs.select(F.col("path").alias("run"), "strategy", ready.alias("ready"))


ALIAS_AROMA_PATH = "aroma_path"


def _with_aroma_alias(catalog: DataFrame) -> DataFrame:
    return catalog.withColumnRenamed("aroma", ALIAS_AROMA_PATH)


def output_folder(catalog_cols=None):
    """``derivatives/denoise/sub-<subject>/[ses-<session>/]`` of a run."""
    return F.concat(
        F.lit("derivatives/denoise/sub-"), F.col("subject"), F.lit("/"),
        F.when(F.col("session").isNotNull(), F.concat(F.lit("ses-"), F.col("session"), F.lit("/"))).otherwise(""),
    )


def denoised_image_name(strategy_col: str = "strategy"):
    return F.concat(
        P.strip_image_extension(P.base_name("path")), F.lit("_denoised_pipeline-"), F.col(strategy_col),
        F.lit(".nii.gz"),
    )


def publishable_pairs(catalog: DataFrame, kept: DataFrame) -> DataFrame:
    """Readable runs with a confound table, paired with every kept strategy."""
    runs = catalog.filter(F.col("readable") & F.col("confounds_tsv").isNotNull())
    return with_strategies(runs, kept.select("strategy"))


def publish_outputs(catalog: DataFrame, kept: DataFrame) -> DataFrame:
    """Published path of the design, cleaned image and matrix of every pair."""
    pairs = publishable_pairs(catalog, kept)
    folder = output_folder()
    image = denoised_image_name()
    design = F.concat(
        F.regexp_replace(P.base_name("confounds_tsv"), r"\.tsv$", ""), F.lit("_prep_pipeline-"),
        F.col("strategy"), F.lit(".tsv"),
    )
    matrix = F.concat(F.regexp_replace(image, r"\.nii\.gz$", ""), F.lit("_conn_mat.npy"))
    rows = F.array(
        F.struct(F.lit("design").alias("kind"), F.concat(folder, design).alias("path")),
        F.struct(F.lit("image").alias("kind"), F.concat(folder, image).alias("path")),
        F.struct(F.lit("matrix").alias("kind"), F.concat(folder, matrix).alias("path")),
    )
    return pairs.select(F.col("path").alias("run"), "strategy", F.inline(rows))


def output_images(catalog: DataFrame, kept: DataFrame, dataset_files: DataFrame) -> DataFrame:
    """``(run, strategy, output, reason)``: the published image of every run under every strategy.

    ``reason`` is ``missing`` if the image is not listed, ``stale`` if it is
    older than the run or its confound table, and NULL if it is finished.
    """
    pairs = with_strategies(catalog, kept.select("strategy")).select(
        F.col("path").alias("run"), "strategy", "confounds_tsv",
        F.concat(output_folder(), denoised_image_name()).alias("output"),
    )
    listed = dataset_files.select("path", "modified")
    out_mod = listed.select(F.col("path").alias("output"), F.col("modified").alias("out_modified"))
    run_mod = listed.select(F.col("path").alias("run"), F.col("modified").alias("run_modified"))
    tsv_mod = listed.select(F.col("path").alias("confounds_tsv"), F.col("modified").alias("tsv_modified"))
    joined = pairs.join(out_mod, "output", "left").join(run_mod, "run", "left").join(tsv_mod, "confounds_tsv", "left")
    reason = F.when(F.col("out_modified").isNull(), "missing").when(
        (F.col("out_modified") < F.col("run_modified")) | (F.col("out_modified") < F.col("tsv_modified")), "stale"
    )
    return joined.select("run", "strategy", "output", reason.alias("reason"))


def resume_after_stop(catalog: DataFrame, kept: DataFrame, dataset_files: DataFrame) -> DataFrame:
    """Run and strategy pairs whose cleaned image is missing or older than its inputs."""
    runs = catalog.filter(F.col("readable") & F.col("confounds_tsv").isNotNull())
    return output_images(runs, kept, dataset_files).filter(F.col("reason").isNotNull())


def with_own_path(outputs: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Outputs whose ``path`` no other one has, and those that would share theirs.

    Runs of the same name in two derivative folders are published to one place.
    """
    sharing = F.count(F.lit(1)).over(Window.partitionBy(path))
    counted = outputs.withColumn("sharing", sharing)
    return counted.filter("sharing = 1").drop("sharing"), counted.filter("sharing > 1").drop("sharing")


PUBLISHED_FOLDER = "derivatives/denoise/"
# File name forms of published outputs: kind, start of the strategy's name, end.
PUBLISHED_NAMES = (
    ("image", "_denoised_pipeline-", ".nii.gz"),
    ("design", "_prep_pipeline-", ".tsv"),
    ("matrix", "_denoised_pipeline-", "_conn_mat.npy"),
    ("matrix", None, "_conn_mat.npy"),
)


def _published_form(name: Column) -> Column:
    """``(kind, stem, strategy)`` of a published file's name, or NULL; the stem is as short as possible."""
    found = F.lit(None)
    for kind, mark, end in reversed(PUBLISHED_NAMES):
        rest = F.left(name, F.length(name) - len(end))
        at = F.instr(rest, mark) if mark else F.length(rest) + 1
        strategy = F.substring(rest, at + len(mark), F.length(rest)) if mark else F.lit(None).cast("string")
        form = F.struct(F.lit(kind).alias("kind"), F.left(rest, at - 1).alias("stem"), strategy.alias("strategy"))
        found = F.when(name.endswith(end) & (at > 0), form).otherwise(found)
    return found


def output_inventory(dataset_files: DataFrame, catalog: DataFrame, kept: DataFrame) -> DataFrame:
    """``(path, kind, strategy, run, orphan)`` of every published image, design and matrix in the listing.

    ``run`` is the catalogued run that the output's folders and name point to,
    the smallest path if several do.  An output is an ``orphan`` if that run or
    the strategy in its name is no longer there.
    """
    folder = rf"^{PUBLISHED_FOLDER}sub-([^/]+)/(?:ses-([^/]+)/)?[^/]+$"
    outputs = dataset_files.filter(F.col("path").startswith(PUBLISHED_FOLDER)).select(
        "path", _published_form(P.base_name("path")).alias("form"),
        F.regexp_extract("path", folder, 1).alias("subject"), F.regexp_extract("path", folder, 2).alias("session"),
    ).filter("form is not null").select("path", "form.*", "subject", "session")

    image = P.strip_image_extension(P.base_name("path"))
    table = F.regexp_replace(P.base_name("confounds_tsv"), r"\.tsv$", "")
    stems = [F.struct(F.lit(kind).alias("kind"), image.alias("stem")) for kind in ("image", "design", "matrix")]
    names = catalog.select(
        F.col("path").alias("source"), "subject", F.coalesce("session", F.lit("")).alias("session"),
        F.inline(F.array(*stems, F.struct(F.lit("design").alias("kind"), table.alias("stem")))),
    )
    keys = ["subject", "session", "kind", "stem"]
    runs = names.groupBy(*keys).agg(F.min("source").alias("run"))
    known = kept.select("strategy", F.lit(True).alias("known"))
    gone = F.col("run").isNull() | (F.col("strategy").isNotNull() & F.col("known").isNull())
    return outputs.join(runs, keys, "left").join(known, "strategy", "left").select(
        "path", "kind", "strategy", "run", gone.alias("orphan")
    )
