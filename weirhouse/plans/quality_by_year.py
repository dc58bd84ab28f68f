"""The water quality mart, partitioned by sample year so new and late-arriving results rewrite only affected years.

Raw rows are tagged with their load number, and the mart stores the last load it includes as a high-water mark. An
incremental refresh therefore transforms only the new raw rows, and rewrites only the partitions they belong to.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse import schemas
from weirhouse.functions.sql import to_select_list
from weirhouse.plans.staging import RawRelation, lab_result_columns
from weirhouse.sinks.table import Table
from weirhouse.sources.csv import CsvFiles

_LAST_LOAD_PROPERTY = "weirhouse.last_load"


def append_uploads(uploads: DataFrame, raw_table: Table) -> int:
    """Append uploads that are not yet in the raw table as one numbered load. Return the number of rows added."""
    _prepare_raw_table(raw_table)
    new_uploads = uploads.join(
        raw_table.read().select("upload_id").distinct(), "upload_id", "left_anti"
    )
    load_no = _get_last_load_no(raw_table) + 1
    raw_table.set_property(_LAST_LOAD_PROPERTY, str(load_no))
    parsed_df = CsvFiles.from_uploads(new_uploads).select(
        schemas.LAB_RESULTS, keep=["upload_id"]
    )
    return raw_table.append(parsed_df.withColumn("load_no", F.lit(load_no)))


def rebuild(raw_table: Table, mart: Table) -> None:
    """Fully rebuild the mart from the raw table."""
    _prepare_raw_table(raw_table)
    mart.replace(
        _rebalance_by_year(_read_typed_results(raw_table)), partition_by="sample_year"
    )
    mart.set_property(_LAST_LOAD_PROPERTY, str(_get_last_load_no(raw_table)))


def refresh(raw_table: Table, mart: Table) -> DataFrame:
    """Incrementally refresh the mart from the raw table and return a summary of each stored year.

    A refresh that was interrupted between partitions is safe to rerun. If raw rows were added or removed other than
    by ``append_uploads``, the mart is fully rebuilt.
    """
    if not _contains_earlier_loads(raw_table, mart):
        rebuild(raw_table, mart)
        return _summarize_by_year(mart.read(), is_new=F.lit(True))

    is_new = _is_after_last_load(mart)
    new_df = _read_typed_results(raw_table).filter(is_new)
    affected_years = [
        year for (year,) in new_df.select("sample_year").distinct().collect()
    ]
    if affected_years:
        in_affected_year = F.col("sample_year").isin(affected_years) | (
            F.col("sample_year").isNull() & F.lit(None in affected_years)
        )
        existing_df = mart.read().filter(in_affected_year & ~is_new)
        # Existing rows are already partitioned by year on disk, so only the new rows are shuffled.
        mart.replace_partitions(
            existing_df.unionByName(_rebalance_by_year(new_df)), "sample_year"
        )
    mart.set_property(_LAST_LOAD_PROPERTY, str(_get_last_load_no(raw_table)))
    return _summarize_by_year(mart.read(), is_new)


def _prepare_raw_table(raw_table: Table) -> None:
    raw_table.create_if_absent(schemas.LAB_RESULTS)
    raw_table.add_column_if_absent("upload_id", "bigint")
    raw_table.add_column_if_absent("load_no", "int")


def _get_last_load_no(table: Table) -> int:
    return int(table.get_property(_LAST_LOAD_PROPERTY) or 0)


def _is_after_last_load(mart: Table) -> Column:
    return F.col("load_no").isNotNull() & (F.col("load_no") > _get_last_load_no(mart))


def _contains_earlier_loads(raw_table: Table, mart: Table) -> bool:
    if (
        not mart.exists()
        or mart.get_property(_LAST_LOAD_PROPERTY) is None
        or "load_no" not in raw_table.columns()
    ):
        return False
    is_earlier_load = ~_is_after_last_load(mart)
    return (
        raw_table.read().filter(is_earlier_load).count()
        == mart.read().filter(is_earlier_load).count()
    )


def _read_typed_results(raw_table: Table) -> DataFrame:
    columns = lab_result_columns(RawRelation(raw_table.name, raw_table.columns()))
    return (
        raw_table.read()
        .selectExpr(*to_select_list(columns), "load_no")
        .withColumn("sample_year", F.year("sample_date"))
    )


def _rebalance_by_year(df: DataFrame) -> DataFrame:
    # Rebalancing writes a small year as one file and splits a large year across multiple tasks.
    return df.hint("rebalance", F.col("sample_year"))


def _summarize_by_year(mart_df: DataFrame, is_new: Column) -> DataFrame:
    return (
        mart_df.groupBy("sample_year")
        .agg(
            F.count_if(is_new).alias("rows_added"),
            F.count("*").alias("row_count"),
            F.count_distinct("station_id").alias("stations"),
            F.max("sample_date").alias("latest_sample"),
        )
        .withColumn("rewritten", F.col("rows_added") > 0)
    )
