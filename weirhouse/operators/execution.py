"""Helpers that control Spark execution without affecting results."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from weirhouse import tuning
from weirhouse.functions.sql import to_select_list

_MAX_CONCURRENT_JOBS = 8


def with_columns_evaluated_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each expression only once per row.

    Predicate pushdown inlines a regular column's expression into every filter that references it. Spark never does
    this for generator output, while filters on the other columns are still pushed down to the scan.
    """
    return rows.selectExpr(
        "*", f"inline(array(struct({', '.join(to_select_list(expressions))})))"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed from lineage."""
    with tuning.tune_for_caching(rows.sparkSession):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
