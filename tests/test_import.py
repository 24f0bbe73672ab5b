"""Image files and whole study folders, written by the tests and imported."""

from __future__ import annotations

import gzip
import logging

import numpy as np
import pytest

from stillwater.plans import jobs


def test_folder_without_images(spark, tmp_path):
    assert jobs.import_images(spark, str(tmp_path)).collect() == []
