"""Source freshness: the time range covered by each raw table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from weirhouse.functions.sql import literal
from weirhouse.functions.times import utc_from_epoch, wall_time
from weirhouse.operators.execution import union_all, with_columns_evaluated_once

# The time column of each timestamped raw table.
TIME_COLUMNS = {
    "lab_results": "sample_date",
    "field_results": "sample_date",
    "weather_history": "dt",
    "weather_polls": "extracted_at",
    "sector_feed_named": "year",
    "sector_feed_dated": "month_and_year_date",
    "utility_usage": "month",
}

_TIME_PARSERS = {"string": wall_time, "bigint": utc_from_epoch, "timestamp_ntz": str}


def compute_time_ranges(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``earliest`` and ``latest`` timestamps, and its counts of null and unparseable timestamps.

    The latest timestamp reveals a stalled feed. Unparseable timestamps would fail the next build.
    """
    return union_all(
        _compute_time_range(name, df, TIME_COLUMNS[name]) for name, df in tables.items()
    )


def _compute_time_range(table_name: str, df: DataFrame, column: str) -> DataFrame:
    parse_time = _TIME_PARSERS[dict(df.dtypes)[column]]
    return with_columns_evaluated_once(df, moment=parse_time(column)).selectExpr(
        f"{literal(table_name)} AS table_name",
        f"{literal(column)} AS column_name",
        "count(*) AS row_count",
        f"count(*) - count({column}) AS undated_rows",
        f"count({column}) - count(moment) AS unreadable_rows",
        "min(moment) AS earliest",
        "max(moment) AS latest",
    )
