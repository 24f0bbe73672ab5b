"""Voxel-grid geometry as column expressions: flat voxel indices, voxel to mm
through a row-major 4x4 affine, and the inverse affine.

Every expression is lazy and runs inside whole-stage code generation, so
moving labels between grids needs no Python worker and no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_index(voxel: Column, ny: Column, nz: Column):
    """(i, j, k) of the flat index ``(i*ny + j)*nz + k``."""
    i = F.floor(voxel / (ny * nz)).cast("int")
    j = (F.floor(voxel / nz) % ny).cast("int")
    k = (voxel % nz).cast("int")
    return i, j, k


def flat_index(i: Column, j: Column, k: Column, ny: Column, nz: Column) -> Column:
    return ((i * ny + j) * nz + k).cast("int")


def apply_affine(affine: Column, i: Column, j: Column, k: Column):
    """Map voxel coordinates to mm (or any affine target) with a row-major 4x4."""
    x = affine[0] * i + affine[1] * j + affine[2] * k + affine[3]
    y = affine[4] * i + affine[5] * j + affine[6] * k + affine[7]
    z = affine[8] * i + affine[9] * j + affine[10] * k + affine[11]
    return x, y, z


def inverse_affine(affine: Column) -> Column:
    """Row-major 4x4 inverse of an affine whose last row is ``0 0 0 1``.

    The 3x3 linear part is inverted by its adjugate; the translation becomes
    ``-A^-1 t``.  A singular affine gives NULL.
    """
    a = [[affine[4 * r + c] for c in range(3)] for r in range(3)]
    t = [affine[4 * r + 3] for r in range(3)]
    cof = [[None] * 3 for _ in range(3)]
    for r in range(3):
        for c in range(3):
            r1, r2 = [x for x in range(3) if x != r]
            c1, c2 = [x for x in range(3) if x != c]
            minor = a[r1][c1] * a[r2][c2] - a[r1][c2] * a[r2][c1]
            cof[r][c] = minor if (r + c) % 2 == 0 else -minor
    det = a[0][0] * cof[0][0] + a[0][1] * cof[0][1] + a[0][2] * cof[0][2]
    inv = [[cof[c][r] / det for c in range(3)] for r in range(3)]
    shift = [-(inv[r][0] * t[0] + inv[r][1] * t[1] + inv[r][2] * t[2]) for r in range(3)]
    flat = []
    for r in range(3):
        flat += [inv[r][0], inv[r][1], inv[r][2], shift[r]]
    flat += [F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)]
    return F.when(det != 0, F.array(*[f.cast("double") for f in flat]))


def nearest(c: Column) -> Column:
    """Round half up, as ``floor(c + 0.5)``."""
    return F.floor(c + 0.5).cast("int")


def voxel_sizes(affine: Column) -> list[Column]:
    """Voxel size along i, j, k: the norms of the affine's first three columns."""
    return [F.sqrt(affine[a] * affine[a] + affine[4 + a] * affine[4 + a] + affine[8 + a] * affine[8 + a])
            for a in range(3)]
