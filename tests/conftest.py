import math
import os

import pytest

from courtline.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores="*", shuffle_partitions=8, app="courtline-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


def normalise(value):
    """Comparable form of a result value: floats to 6 places, sequences to tuples."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def sorted_rows(rows, columns):
    return sorted((tuple(normalise(r[c]) for c in columns) for r in rows), key=repr)
