"""A small local session for the text operators."""

import pytest

from stillwater.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=4, shuffle_partitions=4, app="llm-tests")
