"""Column expressions over study file paths: base names, entities, suffixes.

File names follow ``key-value`` tokens joined by ``_``, then a suffix and an
extension, e.g. ``sub-01_ses-a_task-rest_desc-preproc_bold.nii.gz``.  All
matching is case-sensitive, as the naming convention is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path) -> Column:
    """Last ``/``-separated part of a path."""
    return F.element_at(F.split(_col(path), "/"), -1)


def directory(path) -> Column:
    """Path before the last ``/`` (empty for a bare file name)."""
    p = _col(path)
    return F.regexp_extract(p, r"^(.*)/[^/]*$", 1)


def entity(path, key: str) -> Column:
    """Value of the ``key-value`` token ``key`` in the file name, or NULL."""
    value = F.regexp_extract(base_name(path), rf"(?:^|_){key}-([^_.]+)", 1)
    return F.when(value != "", value)


def suffix(path) -> Column:
    """The last ``_`` token of the file name before its extension."""
    value = F.regexp_extract(base_name(path), r"(?:^|_)([^_.\-]+)(?:\.[^_]*)?$", 1)
    return F.when(value != "", value)


def extension(path) -> Column:
    """Everything from the first dot of the file name, e.g. ``.nii.gz``."""
    value = F.regexp_extract(base_name(path), r"^[^.]*(\..*)$", 1)
    return F.when(value != "", value)


def strip_image_extension(name) -> Column:
    """File name without a trailing ``.nii.gz`` or ``.nii``."""
    return F.regexp_replace(_col(name), r"\.nii(\.gz)?$", "")


def study_folder(path) -> Column:
    """Path before the first ``/sub-``: the dataset or derivative folder."""
    p = _col(path)
    return F.when(F.instr(p, "/sub-") > 0, F.substring_index(p, "/sub-", 1)).otherwise(F.lit(""))


def with_entities(df, path_col: str = "path", keys=("sub", "ses", "task", "run", "space", "desc", "res")):
    """Add one column per entity key plus ``suffix`` and ``extension``."""
    out = df
    for key in keys:
        out = out.withColumn(f"e_{key}", entity(path_col, key))
    return out.withColumn("suffix", suffix(path_col)).withColumn("extension", extension(path_col))
