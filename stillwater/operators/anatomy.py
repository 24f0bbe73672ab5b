"""AROMA images and anatomy: tissue signals and continuous resampling.

AROMA strategies replace the white-matter, CSF and global-signal regressors by
means recomputed from the run's AROMA image: interpolated onto the template
grid by cubic splines and averaged over a mask.  Interpolating and averaging
are both linear in the image, so together they are one weight per voxel of the
AROMA grid.  These weights are worked out once for each mask; a frame's signal
is then a single product of the stored frame with them, and no frame is ever
resampled for it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillwater.operators import regions as reg
from stillwater.session import cut
from stillwater.sources import images

AROMA_MARK = "desc-smoothAROMAnonaggr"
BRAIN_MASK_MARK = "desc-brain_mask"
# Confound column each recomputed signal replaces, with its source mask and value band.
TISSUE_SIGNALS = (("csf", "segmentation", 2.5, 3.5), ("white_matter", "segmentation", 1.5, 2.5),
                  ("global_signal", "mask", 0.5, float("inf")))


def aroma_volumes(image_headers: DataFrame, image_frames: DataFrame) -> DataFrame:
    return images.complete_volumes(image_headers, image_frames, F.col("path").contains(AROMA_MARK))


def _template(image_headers: DataFrame, image_frames: DataFrame, atlas: DataFrame | None = None) -> DataFrame:
    """The template grid, which is that of the atlas, as one row."""
    atlas = reg.atlas_image(image_headers, image_frames) if atlas is None else atlas
    return atlas.select(
        F.col("anx").alias("tnx"), F.col("any").alias("tny"), F.col("anz").alias("tnz"),
        F.col("a_affine").alias("t_affine"),
    )


def _weight_rows(batches):
    """Weights of each tissue of a mask on an image's grid, in rows as ``WEIGHTS_SCHEMA`` has them."""
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            points = template_points((r.tnx, r.tny, r.tnz))
            placed = lambda affine: np.linalg.inv(np.reshape(affine, (4, 4))) @ np.reshape(r.t_affine, (4, 4)) @ points
            near = np.floor(placed(r.affine)[:3] + 0.5).astype(int)
            shape = (r.nx, r.ny, r.nz)
            inside = np.all((near >= 0) & (near < np.reshape(shape, (3, 1))), axis=0)
            labels = np.zeros(points.shape[1])
            labels[inside] = np.asarray(r.labels, dtype=float)[np.ravel_multi_index(near[:, inside], shape)]
            at = placed(r.a_affine)[:3]
            for name, kind, low, high in TISSUE_SIGNALS:
                chosen = (labels >= low) & (labels <= high)
                if kind == r.kind and chosen.any():
                    weights = spline_weights((r.anx, r.any, r.anz), at[:, chosen]) / chosen.sum()
                    rows.append((r.run, r.aroma, name, weights.ravel()))
        yield pd.DataFrame(rows, columns=["run", "aroma", "name", "weights"])


WEIGHTS_SCHEMA = "run string, aroma string, name string, weights array<double>"


def mask_weights(runs: DataFrame, volumes: DataFrame, masks: DataFrame, template: DataFrame) -> DataFrame:
    """``(run, aroma, name, weights)``: how much each AROMA voxel adds to the mean over a tissue.

    ``masks`` are label images; they are read at the template's voxels, each
    taking the label of the nearest mask voxel.  A tissue without a voxel has
    no row.
    """
    grids = volumes.select(
        F.col("path").alias("aroma"), F.col("nx").alias("anx"), F.col("ny").alias("any"), F.col("nz").alias("anz"),
        F.col("affine").alias("a_affine"),
    )
    uses = runs.select("run", "aroma", F.inline(F.array(
        F.struct(F.col("segmentation").alias("path"), F.lit("segmentation").alias("kind")),
        F.struct(F.col("mask").alias("path"), F.lit("mask").alias("kind")),
    )))
    prepared = uses.join(grids, "aroma").join(masks, "path").join(F.broadcast(template), F.lit(True))  # one row
    return prepared.drop("path", "atlas").mapInPandas(_weight_rows, WEIGHTS_SCHEMA)


def _weighted_frames(batches):
    """Signals of frames that follow the weights of their image."""
    image, weights, previous = None, [], None
    for pdf in batches:
        rows = []
        for r in pdf.itertuples(index=False):
            if r.aroma != image:
                image, weights, previous = r.aroma, [], None
            if r.frame < 0:
                weights.append((r.run, r.name, np.asarray(r.weights)))
            elif r.frame != previous:  # a repeated copy adds nothing
                previous = r.frame
                data = np.asarray(r.data, dtype=float)
                if r.scl_slope != 0 and np.isfinite(r.scl_slope):
                    data = data * r.scl_slope + r.scl_inter
                data = np.nan_to_num(data, nan=0.0)
                rows += [(run, name, r.frame, float(data @ w)) for run, name, w in weights]
        yield pd.DataFrame(rows, columns=["run", "name", "t", "value"])


def tissue_signals(catalog: DataFrame, image_headers: DataFrame, image_frames: DataFrame,
                   atlas: DataFrame | None = None) -> DataFrame:
    """``(run, name, t, value)``: mean CSF, white-matter and brain signal of each run's AROMA image.

    Equal to the mean over each mask of what :func:`resample_continuous`
    gives.  Every image's weights travel to the task that reads its frames,
    which holds one frame at a time.
    """
    vols = cut(aroma_volumes(image_headers, image_frames))
    runs = catalog.filter(F.col("aroma").isNotNull()).select(
        F.col("path").alias("run"), "aroma", "segmentation", "mask"
    )
    masks = reg.label_images(
        image_headers, image_frames, reg.segmentation_predicate() | F.col("path").contains(BRAIN_MASK_MARK)
    )
    weights = mask_weights(runs, vols, masks, _template(image_headers, image_frames, atlas))
    frames = image_frames.join(vols.select("path", "scl_slope", "scl_inter"), "path").select(
        F.col("path").alias("aroma"), "frame", "data", "scl_slope", "scl_inter"
    )
    both = weights.withColumn("frame", F.lit(-1)).unionByName(frames, allowMissingColumns=True)
    ordered = both.repartition("aroma").sortWithinPartitions("aroma", "frame")
    return ordered.mapInPandas(_weighted_frames, "run string, name string, t int, value double")


# -- cubic resampling ----------------------------------------------------------------------------

SPLINE_POLE = np.sqrt(3.0) - 2.0
# Template values that a task interpolates at once: about 8 MB of doubles.
RESAMPLED_TOGETHER = 1 << 20


def _prefilter_axis(c: np.ndarray, axis: int) -> np.ndarray:
    """Cubic B-spline coefficients along one axis, mirror-symmetric boundaries."""
    c = np.moveaxis(np.array(c, dtype=float), axis, 0)
    n = c.shape[0]
    if n == 1:
        return np.moveaxis(c, 0, axis)
    z = SPLINE_POLE
    c = c * (1 - z) * (1 - 1 / z)
    # Exact causal start for a mirror-symmetric signal of period 2n - 2.
    k = np.arange(1, n - 1)
    weights = z ** k + z ** (2 * n - 2 - k)
    start = c[0] + z ** (n - 1) * c[n - 1] + np.tensordot(weights, c[1:n - 1], axes=(0, 0))
    c[0] = start / (1 - z ** (2 * n - 2))
    for k in range(1, n):
        c[k] = c[k] + z * c[k - 1]
    c[n - 1] = (z / (z * z - 1)) * (z * c[n - 2] + c[n - 1])
    for k in range(n - 2, -1, -1):
        c[k] = z * (c[k + 1] - c[k])
    return np.moveaxis(c, 0, axis)


def spline_coefficients(vol: np.ndarray) -> np.ndarray:
    """Coefficients of a volume's spline; a fourth axis holds volumes of one grid."""
    out = vol
    for axis in range(3):
        out = _prefilter_axis(out, axis)
    return out


def _bspline(t: np.ndarray) -> np.ndarray:
    a = np.abs(t)
    return np.where(a < 1, 2 / 3 - a * a + a ** 3 / 2, np.where(a < 2, (2 - a) ** 3 / 6, 0.0))


def _basis(coords: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The four coefficients around each coordinate on an axis of ``n``, mirrored at its ends, and their weights."""
    around = np.floor(coords).astype(int)[:, None] - 1 + np.arange(4)
    period = max(2 * n - 2, 1)
    index = np.mod(around, period) if n > 1 else np.zeros_like(around)
    return np.where(index >= n, period - index, index), _bspline(coords[:, None] - around)


def cubic_sample(coef: np.ndarray, coords: np.ndarray) -> np.ndarray:
    """Evaluate the cubic spline with coefficients ``coef`` at voxel coordinates ``coords`` (3 x n).

    Points outside the source grid give 0.  Volumes on a fourth axis of
    ``coef`` share the weights of the points and give a column each.
    """
    shape, volumes = np.array(coef.shape[:3]), coef.shape[3:]
    each = (-1, *(1 for _ in volumes))
    out = np.zeros((coords.shape[1], *volumes))
    idx, wts = zip(*(_basis(c, n) for c, n in zip(coords, coef.shape)))
    for a in range(4):
        for b in range(4):
            for c in range(4):
                weight = wts[0][:, a] * wts[1][:, b] * wts[2][:, c]
                out += weight.reshape(each) * coef[idx[0][:, a], idx[1][:, b], idx[2][:, c]]
    inside = np.all((coords >= -1e-9) & (coords <= (shape[:, None] - 1) + 1e-9), axis=0)
    return np.where(inside.reshape(each), out, 0.0)


def spline_weights(shape, coords: np.ndarray) -> np.ndarray:
    """Weights by which a volume of ``shape`` adds up to the sum of its spline at ``coords`` (3 x n).

    ``(weights * volume).sum()`` equals the sum of :func:`cubic_sample` over
    the points.  The basis functions are summed up first, and the filter that
    turns a volume into coefficients is applied backwards to these sums.
    """
    inside = np.all((coords >= -1e-9) & (coords <= np.reshape(shape, (3, 1)) - 1 + 1e-9), axis=0)
    (i, x), (j, y), (k, z) = (_basis(c, n) for c, n in zip(coords[:, inside], shape))
    out = np.zeros(int(np.prod(shape)))
    for a, b, c in np.ndindex(4, 4, 4):
        flat = (i[:, a] * shape[1] + j[:, b]) * shape[2] + k[:, c]
        out += np.bincount(flat, x[:, a] * y[:, b] * z[:, c], len(out))
    filters = [_prefilter_axis(np.eye(n), 0) for n in shape]
    return np.einsum("abc,ai,bj,ck->ijk", out.reshape(shape), *filters, optimize=True)


def template_points(shape) -> np.ndarray:
    """Homogeneous voxel coordinates (4 x n) of a grid, in flat voxel order."""
    return np.concatenate([np.indices(shape).reshape(3, -1), np.ones((1, int(np.prod(shape))))])


def _axis_weights(coords: np.ndarray, n: int) -> np.ndarray:
    """What each of ``n`` coefficients on an axis adds at each coordinate; nothing beyond its ends."""
    index, weights = _basis(coords, n)
    out = np.zeros((len(coords), n))
    np.add.at(out, (np.arange(len(coords))[:, None], index), weights)
    return np.where(((coords >= -1e-9) & (coords <= n - 1 + 1e-9))[:, None], out, 0.0)


def resample_volumes(src: np.ndarray, to_src: np.ndarray, shape) -> np.ndarray:
    """Volumes of one grid (``nx, ny, nz, volumes``) at every voxel of another one: a column for each volume.

    ``to_src`` leads from voxels of the grid with ``shape`` to those of ``src``.
    If the axes of both grids are parallel, each is interpolated on its own.
    """
    coef = spline_coefficients(src)
    scale = np.diag(to_src)[:3]
    if not np.array_equal(to_src[:3, :3], np.diag(scale)):
        return cubic_sample(coef, (to_src @ template_points(shape))[:3])
    axes = [_axis_weights(np.arange(n) * scale[a] + to_src[a, 3], src.shape[a]) for a, n in enumerate(shape)]
    return np.einsum("ai,bj,ck,ijkv->abcv", *axes, coef, optimize=True).reshape(-1, src.shape[3])


def _resample_batches(batches):
    """Frames on the template grid; those of one source grid are interpolated together."""
    for pdf in batches:
        grids = pd.Series([(r.nx, r.ny, r.nz, *r.affine) for r in pdf.itertuples(index=False)], dtype=object)
        for (nx, ny, nz, *affine), pos in grids.groupby(grids).indices.items():
            first = pdf.iloc[pos[0]]
            to_src = np.linalg.inv(np.reshape(affine, (4, 4))) @ np.reshape(first["t_affine"], (4, 4))
            shape = (int(first["tnx"]), int(first["tny"]), int(first["tnz"]))
            step = max(1, RESAMPLED_TOGETHER // math.prod(shape))
            for start in range(0, len(pos), step):
                part = pdf.iloc[pos[start : start + step]]
                src = np.stack([np.nan_to_num(np.asarray(d, dtype=float)) for d in part["data"]], axis=-1)
                data = resample_volumes(src.reshape(nx, ny, nz, -1), to_src, shape)
                yield pd.DataFrame({
                    "path": part["path"].to_numpy(), "frame": part["frame"].to_numpy(),
                    "data": list(np.ascontiguousarray(data.T)),
                })


def resample_continuous(image_headers: DataFrame, image_frames: DataFrame) -> DataFrame:
    """Every frame of every AROMA image interpolated by cubic B-splines onto the atlas (template) grid.

    Each stored frame is a whole volume, so only repeated frames have to meet
    before they are interpolated.  Returns ``(path, frame, data)`` with
    ``data`` in the template grid's flat voxel order.
    """
    vols = aroma_volumes(image_headers, image_frames)
    atlas = _template(image_headers, image_frames)
    stored = image_frames.filter(F.col("path").contains(AROMA_MARK)).dropDuplicates(["path", "frame"])
    frames = images.scaled_frames(vols, stored).select(
        "path", "frame", "data", "nx", "ny", "nz", "affine"
    )
    prepared = frames.join(F.broadcast(atlas), F.lit(True))
    return prepared.mapInPandas(_resample_batches, "path string, frame int, data array<double>")
