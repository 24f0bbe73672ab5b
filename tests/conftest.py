"""Shared fixtures: one local Spark session and the folder of test studies."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def _session():
    from stillwater.session import local_session

    return local_session(cores=4, shuffle_partitions=8, app="stillwater-tests")


@pytest.fixture(scope="session")
def spark():
    session = _session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 studies (and ``odd``)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_study(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_study(data_dir) -> str:
    return os.path.join(data_dir, "odd")


def duck_views(con, folder: str, tables) -> None:
    """Register the study's Parquet tables as DuckDB views under their names."""
    for t in tables:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
