"""Data quality checks for uploads and records that would fail a load or a build."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.functions.casts import parse, try_parse
from weirhouse.functions.sql import to_select_list, identifier, literal
from weirhouse.operators.execution import cached, with_columns_evaluated_once
from weirhouse.operators.joins import broadcast_if_small, join_lookup
from weirhouse.operators.profiling import type_mask_agg, narrowest_type
from weirhouse.schemas import Columns
from weirhouse.sinks.table import Table
from weirhouse.sources.csv import CsvFiles

# Raw columns that are stored as strings but must be parseable as timestamps in staging.
_TIME_STRING_COLUMNS = (
    "sample_date",
    "fdr_date_result",
    "sample_date_min",
    "sample_date_max",
    "month_and_year_date",
)


def with_time_types(columns: Columns) -> Columns:
    """Return a raw table's schema with its timestamp string columns typed as ``timestamp_ntz``."""
    return {
        name: "timestamp_ntz" if name in _TIME_STRING_COLUMNS else dtype
        for name, dtype in columns.items()
    }


def load_or_quarantine(
    files: CsvFiles,
    columns: Columns,
    target: Table,
    quarantine: Table,
    origin: Sequence[str] = ("file_name", "record_no"),
) -> tuple[int, int]:
    """Append records that pass ``screened`` to ``target`` and the rest to ``quarantine``. Return both row counts."""
    target.create_if_absent(columns)
    with screened(files, columns, target.columns(), origin) as (valid_df, invalid_df):
        return target.append(valid_df.drop(*origin)), quarantine.append(invalid_df)


@contextmanager
def screened(
    files: CsvFiles, columns: Columns, stored: Columns, origin: Sequence[str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Validate the records and yield the valid ones, cast to the ``stored`` types, and the invalid ones.

    Both DataFrames include the ``origin`` lineage columns. A record is invalid if a value cannot be parsed as its type
    in ``columns``, if a value maps to none of those columns, or if it has more fields than its header. Invalid records
    retain their ``header`` and raw ``fields``, and ``faults`` lists each error's ``column_name``, ``bad_value`` and
    ``expected_type``, which is null for an unmapped value.
    """
    parse_errors = ", ".join(
        _parse_error_expr(name, dtype)
        for name, dtype in columns.items()
        if dtype != "string"
    )
    unmapped_error = "struct(get(header, at) AS column_name, get(fields, at) AS bad_value, string(NULL) AS expected_type)"
    errors_expr = f"concat(array_compact(array({parse_errors})), transform(strays, at -> {unmapped_error}))"
    cast_exprs = to_select_list({name: parse(name, stored[name]) for name in columns})
    with cached(
        with_columns_evaluated_once(
            files.as_text(list(columns), origin), faults=errors_expr
        ).drop("strays")
    ) as records:
        yield records.filter("size(faults) = 0").selectExpr(
            *origin, *cast_exprs
        ), records.filter("size(faults) > 0")


def _parse_error_expr(column: str, dtype: str) -> str:
    value = identifier(column)
    error_struct = f"struct({literal(column)} AS column_name, {value} AS bad_value, {literal(dtype)} AS expected_type)"
    return f"IF({value} IS NOT NULL AND {try_parse(value, dtype)} IS NULL, {error_struct}, NULL)"


def detect_schema_drift(files: CsvFiles) -> DataFrame:
    """Return the columns that are missing from an upload or whose inferred type differs from the dataset-wide type.

    Uploads with no records or with duplicate column names are excluded.
    """
    cells = files.without_colliding().cells()
    column_masks = cells.groupBy("dataset", "upload_id", "column_name").agg(
        F.expr(type_mask_agg("value")).alias("kinds")
    )
    file_masks = storage.materialize(
        column_masks.groupBy("dataset", "upload_id").agg(
            F.map_from_entries(F.collect_list(F.struct("column_name", "kinds"))).alias(
                "file_kinds"
            )
        )
    )
    dataset_types = (
        file_masks.selectExpr("dataset", "explode(file_kinds) AS (column_name, kinds)")
        .groupBy("dataset", "column_name")
        .agg(F.expr(narrowest_type("bit_or(kinds)")).alias("dataset_type"))
    )
    file_type = f"coalesce({narrowest_type('try_element_at(file_kinds, column_name)')}, 'absent')"
    return (
        join_lookup(file_masks, broadcast_if_small(dataset_types), ["dataset"])
        .selectExpr(
            "upload_id",
            "dataset",
            "column_name",
            f"{file_type} AS file_type",
            "dataset_type",
        )
        .filter("file_type != dataset_type")
    )
