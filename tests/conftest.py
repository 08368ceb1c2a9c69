import os
from contextlib import ExitStack

import pytest

from tests.building import make_edge_case_tables, write_tables
from tests.sessions import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    with ExitStack() as stack:

        def set_conf(key, value):
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)

        yield set_conf


@pytest.fixture(scope="session")
def samples():
    """Return the root directory of the sample datasets at all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(samples):
    """Return the directory of the sample dataset with about 10,000 people."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_sample(samples):
    """Return the directory of the sample dataset with about 100,000 people."""
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return a directory of small tables with many edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
