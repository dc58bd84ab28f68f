"""Load JSON responses from the open-data catalogue into raw tables (full refresh), or export them as CSV."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from weirhouse import storage, tuning
from weirhouse.functions import casts, text
from weirhouse.functions.sql import to_select_list, literal
from weirhouse.operators.execution import map_concurrently
from weirhouse.operators.profiling import type_mask_agg, narrowest_type
from weirhouse.schemas import Columns
from weirhouse.sinks.csv_batches import CsvBatches, write_batches
from weirhouse.sources import json_records
from weirhouse.sources.fetch import fetch
from weirhouse.sources.web import RequestService
from weirhouse.warehouse import Warehouse

DATASETS = (
    "sector_feed_named",
    "sector_feed_dated",
    "single_family",
    "multi_family",
    "utility_usage",
)


def fetch_catalog(
    pages: DataFrame, service: RequestService, warehouse: Warehouse
) -> DataFrame:
    """Fetch the pages identified by ``dataset`` and ``url``, and return the responses for ``refresh_catalog``.

    The job fails if any page still fails after retries, because a full refresh without it would silently lose rows.
    """
    run = fetch(
        pages.select("dataset", "url"), service, warehouse.landing("catalog_answers")
    )
    failure = run.failures().first()
    if failure:
        raise ConnectionError(
            f"{failure.url} answered with status {failure.status}; see {run.folder} for all pages"
        )
    return run.answers()


def land_records(responses: DataFrame, landing_folder: str) -> DataFrame:
    """Write the response records to a new run folder as JSON Lines, partitioned by dataset, and read them back."""
    run_folder = f"{landing_folder}/run_{storage.new_run_id()}"
    records = json_records.records(responses).select("record", "dataset")
    with tuning.tune_for_writing(responses.sparkSession):
        records.write.partitionBy("dataset").json(run_folder)
    # Spark reads an empty partition value back as null.
    return (
        responses.sparkSession.read.schema(records.schema)
        .json(run_folder)
        .fillna("", "dataset")
    )


def infer_fields(records: DataFrame) -> DataFrame:
    """Return one row per ``dataset`` and ``key``, with its sanitized ``column_name`` and narrowest ``column_type``."""
    values = records.selectExpr("dataset", "explode(record)")
    return (
        values.withColumn("value", F.expr(text.nullify_null_tokens("value")))
        .groupBy("dataset", "key")
        .agg(F.expr(narrowest_type(type_mask_agg("value"))).alias("column_type"))
        .selectExpr(
            "dataset",
            "key",
            f"{text.sanitize_column_name('key')} AS column_name",
            "column_type",
        )
    )


def refresh_catalog(
    responses: DataFrame,
    warehouse: Warehouse,
    datasets: Sequence[str] = DATASETS,
    declared_schemas: Mapping[str, Columns] | None = None,
) -> list[str]:
    """Overwrite the data and schema of each dataset's raw table, and return the names of the refreshed tables.

    Each table gets all its columns from ``declared_schemas``, even those missing from the records, plus a column with
    an inferred type for every other key. Datasets with neither a declared schema nor records are skipped. The job
    fails if two keys have the same sanitized name.
    """
    declared_schemas = declared_schemas or {}
    records = land_records(
        responses.filter(F.col("dataset").isin(*datasets)), warehouse.landing("catalog")
    )
    fields_by_dataset = defaultdict(list)
    for field in infer_fields(records).collect():
        fields_by_dataset[field.dataset].append(field)

    tables = {
        dataset: _cast_records(
            records.filter(F.col("dataset") == dataset),
            declared_schemas.get(dataset, {}),
            fields_by_dataset[dataset],
        )
        for dataset in datasets
        if dataset in declared_schemas or fields_by_dataset[dataset]
    }
    map_concurrently(
        warehouse.spark,
        lambda dataset: warehouse.raw(dataset).replace(tables[dataset]),
        tables,
    )
    return list(tables)


def _cast_records(
    records: DataFrame, declared_columns: Columns, inferred_fields: Sequence[Row]
) -> DataFrame:
    """Cast one dataset's records to typed columns: ``declared_columns`` first, then the remaining ``inferred_fields``."""
    is_case_insensitive = (
        records.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "false"
    )
    columns = dict(declared_columns)
    key_by_column = {}
    fields_lowercase_first = sorted(
        inferred_fields,
        key=lambda field: (field.column_name.lower(), field.column_name.swapcase()),
    )
    for dataset, key, name, data_type in fields_lowercase_first:
        if name in key_by_column:
            raise ValueError(
                f"In {dataset}, the keys {key_by_column[name]!r} and {key!r} both become {name}"
            )
        # A case-insensitive session cannot distinguish "Year" from "year", so "Year" is stored as "Year_".
        while (
            is_case_insensitive
            and name not in declared_columns
            and name.lower() in map(str.lower, columns)
        ):
            name += "_"
        key_by_column[name] = key
        columns.setdefault(name, data_type)

    value_exprs = {
        name: text.nullify_null_tokens(_get_record_value(key))
        for name, key in key_by_column.items()
    }
    string_exprs = {name: value_exprs.get(name, "string(NULL)") for name in columns}
    cast_exprs = {
        name: casts.parse(name, data_type) for name, data_type in columns.items()
    }
    return records.selectExpr(*to_select_list(string_exprs)).selectExpr(
        *to_select_list(cast_exprs)
    )


def export_csv(responses: DataFrame, folder: str) -> dict[str, CsvBatches]:
    """Export each dataset to its own folder as CSV, using the original keys in sorted order as the header."""
    spark = responses.sparkSession
    records = land_records(responses, storage.new_scratch_path(spark, "catalog"))
    headers: dict[str, list[str]] = defaultdict(list)
    for dataset, key in sorted(json_records.dataset_fields(records).collect()):
        headers[dataset].append(key)

    def export_dataset(dataset: str) -> CsvBatches:
        select_list = to_select_list(
            {key: _get_record_value(key) for key in headers[dataset]}
        )
        dataset_df = records.filter(F.col("dataset") == dataset).selectExpr(
            *select_list
        )
        return write_batches(dataset_df, f"{folder}/dataset_{quote(dataset, safe='')}")

    return dict(zip(headers, map_concurrently(spark, export_dataset, headers)))


def _get_record_value(key: str) -> str:
    return f"try_element_at(record, {literal(key)})"
