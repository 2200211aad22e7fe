"""Use few shuffle partitions to speed up the many small jobs that the corpus operators run."""

import pytest

from eventweir.session import SHUFFLE_PARTITIONS_KEY, scoped_settings


@pytest.fixture(scope="package", autouse=True)
def three_partitions(spark):
    with scoped_settings(spark, {SHUFFLE_PARTITIONS_KEY: "3"}):
        yield
