"""Registry of all queries that run on a directory of raw tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirhouse.analytics import queries as analytics
from weirhouse.estimation import queries as estimation
from weirhouse.jobs import queries as jobs
from weirhouse.plans import queries as plans
from weirhouse.quality import queries as quality
from weirhouse.streaming import queries as streaming

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, plans, quality, analytics, estimation, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
