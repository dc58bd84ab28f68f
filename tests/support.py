"""Test helpers for building small tables, simulating job crashes and comparing rows regardless of order."""

import importlib
import inspect
import io
import itertools
import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weirhouse.functions.sql import to_ddl
from weirhouse.reports import REPORTS
from weirhouse.schemas import RAW_TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job's process being killed."""


@contextmanager
def stop_at(
    owner: type, method: str, call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Inject a crash at the given call of a method and assert that the ``with`` block fails with it.

    The crash is raised before the method runs, or after it returns if ``afterwards`` is set.
    """
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, crashing_wrapper)
        yield


def make_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame through Arrow so that, unlike one created from a list, reading it needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def make_raw_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema. Columns omitted from a row are null."""
    rows = list(rows)
    assert all(row.keys() <= RAW_TABLES[table_name].keys() for row in rows)
    schema = pa.schema(
        {
            column: ARROW_TYPES[data_type]
            for column, data_type in RAW_TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Return the result of ``make_raw_table`` as a DataFrame."""
    return spark.createDataFrame(
        make_raw_table(table_name, rows),
        StructType.fromDDL(to_ddl(RAW_TABLES[table_name])),
    )


def timestamp_at_minute(minute: int) -> datetime:
    """Return a naive timestamp ``minute`` minutes after the start of a DST gap in the test session's time zone."""
    return datetime(2025, 3, 9, 2) + timedelta(minutes=minute)


def make_poll(
    poll_id: int,
    run_minute: int,
    extracted: int | None = None,
    observed: int | None = None,
    **overrides,
) -> dict:
    """Build a synthetic record of a successful poll.

    Times are minute offsets for ``timestamp_at_minute``. ``extracted`` and ``observed`` default to ``run_minute``.
    """
    observed_at = timestamp_at_minute(
        run_minute if observed is None else observed
    ).replace(tzinfo=UTC)
    return {
        "poll_id": poll_id,
        "run_at": timestamp_at_minute(run_minute),
        "zip": "01234",
        "status": 200,
        "extracted_at": timestamp_at_minute(
            run_minute if extracted is None else extracted
        ),
        "body": json.dumps({"id": 7, "dt": int(observed_at.timestamp())}),
        **overrides,
    }


def write_tables(output_dir: Path, **rows: Iterable[dict]) -> str:
    """Write every raw table to ``output_dir`` as Parquet. Tables with no rows provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in RAW_TABLES:
        pq.write_table(
            make_raw_table(table_name, rows.pop(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    assert not rows
    return str(output_dir)


def expected_sql(query: Callable) -> str | None:
    """Return the query's reference DuckDB SQL from its package's ``expected_sql`` module, or None if it has none."""
    package = inspect.getmodule(query).__package__
    if importlib.util.find_spec(f"{package}.expected_sql") is None:
        return None
    return getattr(
        importlib.import_module(f"{package}.expected_sql"),
        f"{query.__name__.upper()}_SQL",
        None,
    )


QUERIES_WITH_SQL = [name for name, query in REPORTS.items() if expected_sql(query)]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in RAW_TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order. Floats may differ by ``tolerance``."""
    actual, expected = (
        sorted(to_tuples(rows), key=_order) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_equal(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame matches the SQL result's column names, types and rows, and return the row count."""
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"found {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_same_rows(actual, expected)
    return actual.num_rows


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [
        (field.name, field.type.id, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def _order(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(
        float(f"{value:.9e}") for value in row if isinstance(value, float)
    )


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 100)
    return a == b
