"""Not-null and uniqueness checks, and the checks declared for the warehouse."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.sql import identifier, literal, literal_list
from weirhouse.operators.execution import union_all
from weirhouse.plans import staging
from weirhouse.warehouse import Warehouse


@dataclass(frozen=True)
class Check:
    """A ``not_null`` or ``unique`` check on one column of a model."""

    model: str
    column: str
    name: str

    def __post_init__(self) -> None:
        if self.name not in ("not_null", "unique"):
            raise ValueError(f"Unknown check {self.name!r}")


DECLARED_CHECKS = (
    Check("stg_quality_stations", "station_id", "not_null"),
    Check("stg_quality_stations", "station_name", "not_null"),
)

EXAMPLE_CHECKS = (
    Check("example_literal_rows", "id", "not_null"),
    Check("example_literal_rows", "id", "unique"),
    Check("example_filtered_rows", "id", "not_null"),
    Check("example_filtered_rows", "id", "unique"),
)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(f"{identifier(column)} IS NULL")


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicate value of ``column`` as ``key_value``, with its ``occurrences``. Nulls are ignored."""
    values_df = df.selectExpr(f"{identifier(column)} AS key_value").filter(
        "key_value IS NOT NULL"
    )
    return (
        values_df.groupBy("key_value")
        .agg(F.count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )


def find_duplicate_keys(keys: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Run ``find_duplicate_values`` for each ``check_name: (df, column)`` entry, casting the values to strings."""
    return union_all(
        find_duplicate_values(df, column).selectExpr(
            f"{literal(name)} AS check_name",
            "string(key_value) AS key_value",
            "occurrences",
        )
        for name, (df, column) in keys.items()
    )


def run_checks(
    checks: Sequence[Check], read_model: Callable[[str], DataFrame]
) -> DataFrame:
    """Run the checks and return one row per check, with its ``failures`` count and ``passed`` flag.

    All not-null checks on a model share a single scan.
    """

    def build_result_expr(check: Check, failures_expr: str) -> str:
        return f"struct({literal_list([check.model, check.column, check.name])}, {failures_expr})"

    not_null_exprs, result_dfs = defaultdict(list), []
    for check in checks:
        if check.name == "not_null":
            not_null_exprs[check.model].append(
                build_result_expr(
                    check, f"count_if({identifier(check.column)} IS NULL)"
                )
            )
        else:
            duplicates_df = find_duplicate_values(read_model(check.model), check.column)
            result_dfs.append(
                duplicates_df.selectExpr(
                    f"array({build_result_expr(check, 'count(*)')}) AS outcomes"
                )
            )
    for model, exprs in not_null_exprs.items():
        result_dfs.append(
            read_model(model).selectExpr(f"array({', '.join(exprs)}) AS outcomes")
        )

    report_df = union_all(result_dfs).selectExpr(
        "inline(outcomes) AS (model, column_name, check_name, failures)"
    )
    return report_df.withColumn("passed", F.col("failures") == 0)


def publish_example_models(warehouse: Warehouse) -> None:
    """Publish two small models that demonstrate the checks: the first always fails not-null, the second passes."""
    table = warehouse.table("staging", "example_literal_rows")
    table.replace(warehouse.spark.sql("SELECT explode(array(1, NULL)) AS id"))
    warehouse.publish_view(
        "example_filtered_rows", f"SELECT id FROM {table.name} WHERE id = 1"
    )


def check_warehouse(warehouse: Warehouse, with_examples: bool = True) -> DataFrame:
    """Publish the models that the declared checks reference and run the checks. A failure does not stop the others."""
    for view in dict.fromkeys(check.model for check in DECLARED_CHECKS):
        staging.publish(warehouse, view)
    if not with_examples:
        return run_checks(DECLARED_CHECKS, warehouse.staged)
    publish_example_models(warehouse)
    return run_checks(DECLARED_CHECKS + EXAMPLE_CHECKS, warehouse.staged)
