"""Type inference for string columns, and column-level table profiling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirhouse.functions import text
from weirhouse.functions.sql import to_select_list, identifier, literal
from weirhouse.operators.execution import union_all

_INTEGER, _NUMBER, _BOOLEAN, _TEXT = 1, 2, 4, 8

_STATISTICS = {
    "row_count": "count(*)",
    "filled": "count({value})",
    "null_rows": "count(*) - count({value})",
    "least_value": "min({amount})",
    "greatest_value": "max({amount})",
}
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def type_mask_agg(value_expr: str) -> str:
    """Return a SQL aggregate for the bitmask of types inferred from string values. Combine masks with ``bit_or``."""
    return (
        f"bit_or(CASE WHEN {value_expr} IS NULL THEN 0 "
        f"WHEN {text.parse_integer(value_expr)} IS NOT NULL THEN {_INTEGER} "
        f"WHEN {text.number(value_expr)} IS NOT NULL THEN {_NUMBER} "
        f"WHEN {text.boolean(value_expr)} IS NOT NULL THEN {_BOOLEAN} ELSE {_TEXT} END)"
    )


def narrowest_type(type_mask: str) -> str:
    """Return SQL for the name of the narrowest type covering all types in a mask. An empty mask gives ``double``."""
    return (
        f"CASE WHEN {type_mask} = {_INTEGER} THEN 'bigint' WHEN {type_mask} <= {_INTEGER | _NUMBER} THEN 'double' "
        f"WHEN {type_mask} = {_BOOLEAN} THEN 'boolean' WHEN {type_mask} IS NOT NULL THEN 'string' END"
    )


def describe_columns(df: DataFrame, statistics: Sequence[str]) -> DataFrame:
    """Return one row per column with ``column_name``, ``column_type`` and the requested statistics, in a single scan.

    Supports ``row_count``, ``filled`` and ``null_rows``, plus ``least_value`` and ``greatest_value`` for numeric columns.
    """
    profile_structs = []
    for name, dtype in df.dtypes:
        value_expr, numeric_expr = identifier(name), _numeric_value_expr(name, dtype)
        stat_exprs = {
            stat: _STATISTICS[stat].format(value=value_expr, amount=numeric_expr)
            for stat in statistics
        }
        fields = to_select_list(
            {"column_name": literal(name), "column_type": literal(dtype), **stat_exprs}
        )
        profile_structs.append(f"struct({', '.join(fields)})")
    return df.selectExpr(
        f"array({', '.join(profile_structs)}) AS described"
    ).selectExpr("inline(described)")


def describe_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], statistics: Sequence[str]
) -> DataFrame:
    """Run ``describe_columns`` on each table and union the results, with ``table_name`` as the first column."""
    if not tables:
        return describe_tables(spark, {"": spark.range(0)}, statistics).filter("false")
    return union_all(
        describe_columns(df, statistics).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name, df in tables.items()
    )


def describe_values(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return counts, exact ``distinct_values`` and a numeric ``total`` for each column of each non-empty table.

    All tables are unpivoted into one value column, so a single aggregation covers any number of tables and columns.
    """
    if not tables:
        return describe_values(spark, {"": spark.range(0)})

    def build_stack_args(name: str, dtype: str) -> str:
        # Adding zero normalises -0.0 to 0.0.
        value_expr = identifier(name) + (" + 0" if dtype in _NUMERIC_TYPES else "")
        return f"{literal(name)}, {literal(dtype)}, string({value_expr}), {_numeric_value_expr(name, dtype)}"

    unpivoted_df = union_all(
        df.selectExpr(
            f"{literal(table_name)} AS table_name",
            f"stack({len(df.columns)}, {', '.join(build_stack_args(*column) for column in df.dtypes)}) "
            "AS (column_name, column_type, value, amount)",
        )
        for table_name, df in tables.items()
    )
    return unpivoted_df.groupBy("table_name", "column_name", "column_type").agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("filled"),
        F.count_distinct("value").alias("distinct_values"),
        F.sum("amount").alias("total"),
    )


def _numeric_value_expr(name: str, dtype: str) -> str:
    return f"double({identifier(name) if dtype in _NUMERIC_TYPES else 'NULL'})"
