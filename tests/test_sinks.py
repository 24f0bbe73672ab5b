"""File outputs: NIfTI round trip, atomic writes, design TSVs."""

import gzip
import os
import struct

import numpy as np
import pandas as pd
import pytest

from stillwater.operators import catalog


def read_image(path):
    """Sizes, voxel sizes and values of a compressed image, read at their NIfTI-1 offsets."""
    raw = gzip.decompress(path.read_bytes())
    assert struct.unpack_from("<i", raw, 0)[0] == 348 and raw[344:348] == b"n+1\x00"
    assert struct.unpack_from("<h", raw, 70)[0] == 16
    n, *shape = struct.unpack_from("<5h", raw, 40)
    return shape[:n], struct.unpack_from("<4f", raw, 80), np.frombuffer(raw, "<f4", offset=352)


def test_outputs_that_share_a_path(spark):
    rows = [("a", "s", "x"), ("b", "s", "x"), ("a", "t", "y")]
    own, shared = catalog.with_own_path(spark.createDataFrame(rows, "run string, strategy string, path string"), "path")
    assert [tuple(r) for r in own.collect()] == [("a", "t", "y")]
    assert {r.run for r in shared.collect()} == {"a", "b"}
