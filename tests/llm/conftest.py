"""Spark configuration for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_tasks_of_many_batches(configure):
    """Limit shuffles to two partitions and shrink Arrow batches so each task gets several, as on a large corpus."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    configure("spark.sql.shuffle.partitions", 2)
