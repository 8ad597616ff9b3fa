"""Reduce the number of shuffle partitions, since the test corpora are small."""

import pytest

from meterlake.session import setting


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield
