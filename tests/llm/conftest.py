import os

import pytest


@pytest.fixture(scope="session")
def small_sample(samples):
    """Return the directory of the sample dataset with about 200 documents."""
    return os.path.join(samples, "sf0.001")
