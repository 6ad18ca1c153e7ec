"""One local Spark session for the whole test run."""

import pytest

from helpers import make_session


@pytest.fixture(scope="session")
def spark():
    yield make_session()
