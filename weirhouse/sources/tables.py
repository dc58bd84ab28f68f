"""Read raw tables stored as ``<name>.parquet`` in a single folder."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse.functions.sql import to_ddl
from weirhouse.schemas import RAW_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table's file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(to_ddl(RAW_TABLES[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several raw tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
