"""Decoded images: audit headers against frames and turn frames into voxel series.

Images arrive as one row per stored frame holding the whole volume as a flat
array (index ``(i*ny + j)*nz + k``).  Cleaning works on time series, so frames
are transposed once: each frame is cut into blocks of voxels, the blocks of an
image are gathered by ``(path, block)`` in a single shuffle, and each group is
turned into per-voxel series.  A group holds ``frames x block`` values, so its
size is bounded by the block size, never by the image or the study.  The time
axis is never split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of stored values per (image, block) group: about 8 MB of doubles.
BLOCK_VALUES = 1 << 20
MIN_BLOCK_VOXELS = 64


def _header_fields(headers: DataFrame) -> DataFrame:
    shape = F.col("shape")
    return headers.select(
        "path",
        "shape",
        "affine",
        "zooms",
        "datatype",
        "scl_slope",
        "scl_inter",
        shape[0].alias("nx"),
        shape[1].alias("ny"),
        shape[2].alias("nz"),
        (shape[0] * shape[1] * shape[2]).alias("n_vox"),
        F.when(F.size(shape) == 4, shape[3]).otherwise(F.lit(1)).cast("int").alias("n_expected"),
    )


# Reference SQL (DuckDB) of image_audit.
IMAGE_AUDIT_SQL = r"""
WITH h AS (
    SELECT path,
           CASE WHEN len(shape) = 4 THEN shape[4] ELSE 1 END AS n_expected,
           shape[1] * shape[2] * shape[3] AS n_vox
    FROM image_headers
), fr AS (
    SELECT path, frame, count(*) AS n_rows,
           min(len(data)) AS min_len, max(len(data)) AS max_len,
           max(len(list_filter(data, lambda x: isnan(x)))) AS n_nan
    FROM image_frames
    GROUP BY path, frame
), agg AS (
    SELECT h.path, h.n_expected,
           count(CASE WHEN fr.frame >= 0 AND fr.frame < h.n_expected THEN 1 END) AS n_present,
           count(CASE WHEN fr.frame IS NOT NULL AND NOT (fr.frame >= 0 AND fr.frame < h.n_expected) THEN 1 END)
               AS n_outside,
           coalesce(sum(fr.n_rows - 1), 0) AS n_repeated,
           coalesce(bool_or(fr.min_len <> h.n_vox OR fr.max_len <> h.n_vox), false) AS bad_length,
           coalesce(sum(fr.n_nan), 0) AS n_nan
    FROM h LEFT JOIN fr ON h.path = fr.path
    GROUP BY h.path, h.n_expected, h.n_vox
)
SELECT path,
       CAST(n_expected AS INTEGER) AS n_expected,
       CAST(n_present AS INTEGER) AS n_present,
       CAST(n_repeated AS BIGINT) AS n_repeated,
       bad_length,
       CAST(n_nan AS BIGINT) AS n_nan,
       (n_present = n_expected AND n_outside = 0 AND NOT bad_length) AS complete
FROM agg
"""


def frame_stats(image_frames: DataFrame) -> DataFrame:
    """Per stored frame: copies, NaN count of one copy, shortest and longest length.

    Frame data are reduced to a length and a NaN count in the scan's own
    stage; only these four numbers per frame cross the network.
    """
    # array_remove treats NaN as equal to NaN, so the size difference counts NaNs
    # with a built-in function instead of a per-element lambda.
    nan = F.lit(float("nan")).cast("float")
    per_row = image_frames.select(
        "path", "frame", F.size("data").alias("len"),
        (F.size("data") - F.size(F.array_remove("data", nan))).alias("nan"),
    )
    return per_row.groupBy("path", "frame").agg(
        F.count(F.lit(1)).alias("rows"), F.max("nan").alias("nan"),
        F.min("len").alias("min_len"), F.max("len").alias("max_len"),
    )


def audit_from_frame_stats(image_headers: DataFrame, per_frame: DataFrame) -> DataFrame:
    """Roll per-frame statistics up to one audit row per image header."""
    h = _header_fields(image_headers)
    joined = h.select("path", "n_expected", "n_vox").join(per_frame, "path", "left")
    in_range = (F.col("frame") >= 0) & (F.col("frame") < F.col("n_expected"))
    agg = joined.groupBy("path", "n_expected", "n_vox").agg(
        F.count(F.when(in_range, 1)).cast("int").alias("n_present"),
        F.count(F.when(F.col("frame").isNotNull() & ~in_range, 1)).alias("n_outside"),
        F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)).cast("long").alias("n_repeated"),
        F.coalesce(
            F.max((F.col("min_len") != F.col("n_vox")) | (F.col("max_len") != F.col("n_vox"))), F.lit(False)
        ).alias("bad_length"),
        F.coalesce(F.sum("nan"), F.lit(0)).cast("long").alias("n_nan"),
    )
    return agg.select(
        "path", "n_expected", "n_present", "n_repeated", "bad_length", "n_nan", "n_outside",
        ((F.col("n_present") == F.col("n_expected")) & (F.col("n_outside") == 0) & ~F.col("bad_length")).alias(
            "complete"
        ),
    )


def image_audit(image_headers: DataFrame, image_frames: DataFrame) -> DataFrame:
    """Per image: expected and present frames, repeats, bad lengths, NaN count, completeness."""
    return audit_from_frame_stats(image_headers, frame_stats(image_frames)).drop("n_outside")


def image_quarantine(image_headers: DataFrame, image_frames: DataFrame, stills: bool = False) -> DataFrame:
    """4-D images (with ``stills``, also 3-D ones) that cannot be decoded, with the reason."""
    audit = audit_from_frame_stats(image_headers, frame_stats(image_frames))
    four_d = image_headers.filter((F.size("shape") == 4) | F.lit(stills)).select("path")
    reason = (
        F.when(F.col("bad_length"), "bad_length").when(F.col("n_outside") > 0, "extra_frame").otherwise("missing_frame")
    )
    return audit.join(four_d, "path", "left_semi").filter(~F.col("complete")).select(
        "path", reason.alias("reason"), "n_expected", "n_present"
    )


def complete_volumes(image_headers: DataFrame, image_frames: DataFrame, path_filter: Column | None = None,
                     stills: bool = False) -> DataFrame:
    """Headers of complete 4-D images (optionally filtered, or with 3-D ones) with geometry columns."""
    h = _header_fields(image_headers).filter((F.size("shape") == 4) | F.lit(stills))
    if path_filter is not None:
        h = h.filter(path_filter)
    audit = image_audit(image_headers.join(h.select("path"), "path", "left_semi"), image_frames)
    ok = audit.filter("complete").select("path")
    return h.join(ok, "path", "left_semi")


def scale_expr(x: Column, slope: Column, inter: Column) -> Column:
    """Stored value to physical value: ``x * slope + inter`` when slope is non-zero and finite."""
    use = (slope != 0) & ~F.isnan(slope) & (F.abs(slope) != F.lit(float("inf")))
    return F.when(use, x * slope + inter).otherwise(x)


def scaled_frames(volumes: DataFrame, image_frames: DataFrame, nan_to_zero: bool = False) -> DataFrame:
    """Frames of the given volumes, scaled to doubles; NaN becomes NULL (or 0)."""
    frames = image_frames.join(
        volumes.select("path", "scl_slope", "scl_inter", "n_vox", "n_expected", "nx", "ny", "nz", "affine"),
        "path",
    )
    fill = F.lit(0.0) if nan_to_zero else F.lit(None).cast("double")
    data = F.transform(
        "data",
        lambda x: F.when(F.isnan(x), fill).otherwise(
            scale_expr(x.cast("double"), F.col("scl_slope"), F.col("scl_inter"))
        ),
    )
    return frames.select(
        "path", "frame", data.alias("data"), "n_vox", "n_expected", "nx", "ny", "nz", "affine"
    )


def block_size(n_expected: Column, n_vox: Column) -> Column:
    """Voxels per block so that a block group holds about ``BLOCK_VALUES`` values."""
    per_block = F.greatest(F.lit(MIN_BLOCK_VOXELS), F.floor(F.lit(BLOCK_VALUES) / F.greatest(n_expected, F.lit(1))))
    return F.least(per_block, F.greatest(n_vox, F.lit(1))).cast("int")


def frames_to_series(frames: DataFrame, carry=()) -> DataFrame:
    """Transpose frames ``(path, frame, data, n_vox, n_expected, ...)`` into voxel series.

    Returns ``(path, block, voxel, values, *carry)``, hash-partitioned by
    ``(path, block)``; repeated frames are kept once.  ``carry`` names
    per-image columns (geometry, scaling) that travel with each block, so no
    later join on ``path`` has to move the series again.
    """
    carry = list(carry)
    bsz = block_size(F.col("n_expected"), F.col("n_vox"))
    cut = frames.withColumn("bsz", bsz).select(
        "path", "frame", "data", "bsz", *carry,
        F.explode(F.sequence(F.lit(0), F.ceil(F.col("n_vox") / F.col("bsz")).cast("int") - 1)).alias("block"),
    ).select(
        "path", "block", "bsz", *carry,
        F.struct("frame", F.slice("data", F.col("block") * F.col("bsz") + 1, F.col("bsz")).alias("part")).alias("f"),
    )
    grouped = cut.groupBy("path", "block").agg(
        F.first("bsz").alias("bsz"), *[F.first(c).alias(c) for c in carry], F.collect_list("f").alias("fs")
    )
    ordered = grouped.select(
        "path", "block", "bsz", *carry, F.array_sort(F.col("fs")).alias("fs")
    ).select(
        "path", "block", "bsz", *carry,
        F.filter("fs", lambda x, i: (i == 0) | (F.col("fs")[i - 1]["frame"] != x["frame"])).alias("fs"),
    )
    transposed = ordered.select(
        "path", "block", "bsz", *carry,
        F.transform(
            F.sequence(F.lit(0), F.size(F.col("fs")[0]["part"]) - 1),
            lambda v: F.transform("fs", lambda f: f["part"][v]),
        ).alias("series"),
    )
    return transposed.select(
        "path", "block", "bsz", *carry, F.posexplode("series").alias("pos", "values")
    ).select(
        "path", "block", (F.col("block") * F.col("bsz") + F.col("pos")).cast("int").alias("voxel"), "values", *carry
    )


def voxel_coordinates(voxel: Column, ny: Column, nz: Column, affine: Column):
    """(i, j, k, x, y, z) of a flat voxel index under a row-major 4x4 affine."""
    i = F.floor(voxel / (ny * nz)).cast("int")
    j = (F.floor(voxel / nz) % ny).cast("int")
    k = (voxel % nz).cast("int")
    x = affine[0] * i + affine[1] * j + affine[2] * k + affine[3]
    y = affine[4] * i + affine[5] * j + affine[6] * k + affine[7]
    z = affine[8] * i + affine[9] * j + affine[10] * k + affine[11]
    return i, j, k, x, y, z


def image_ingest(image_headers: DataFrame, image_frames: DataFrame, path_filter: Column | None = None,
                 stills: bool = False) -> DataFrame:
    """Every complete 4-D image as one scaled series per voxel with its position.

    With ``stills``, 3-D images count as images of one frame.
    """
    vols = complete_volumes(image_headers, image_frames, path_filter, stills)
    out = frames_to_series(scaled_frames(vols, image_frames), carry=("ny", "nz", "affine"))
    i, j, k, x, y, z = voxel_coordinates(F.col("voxel"), F.col("ny"), F.col("nz"), F.col("affine"))
    return out.select(
        "path", "voxel", i.alias("i"), j.alias("j"), k.alias("k"), x.alias("x"), y.alias("y"), z.alias("z"), "values"
    )
