"""The warehouse's three layers: raw tables, staging views and mart tables."""

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from weirhouse import storage
from weirhouse.functions.sql import identifier, literal
from weirhouse.sinks.table import Table


def table_name(dataset: str) -> str:
    """Sanitize a dataset name into a valid table name, adding a hash suffix to altered names to avoid collisions."""
    name = re.sub(r"[^a-z0-9_]+", "_", dataset.lower())
    return (
        name
        if name and name == dataset
        else f"{name}_{hashlib.sha256(dataset.encode()).hexdigest()[:8]}"
    )


class Warehouse:
    """The catalog schemas ``raw``, ``staging`` and ``marts``, stored under one shared root directory.

    ``prefix`` is prepended to the schema names to isolate multiple warehouses in one catalog.
    """

    def __init__(self, spark: SparkSession, root_dir: str, prefix: str = ""):
        self.spark = spark
        self.folder = storage.ensure_folder(spark, root_dir)
        self.prefix = prefix
        self._created: set[str] = set()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, for runs that must not touch production tables."""
        return cls(
            spark,
            storage.new_scratch_path(spark, "warehouse"),
            prefix=f"run_{storage.new_run_id()}_",
        )

    def schema(self, layer: str) -> str:
        """Return the name of a layer's catalog schema, creating the schema if it does not exist."""
        schema_name = identifier(self.prefix + layer)
        if layer not in self._created:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {literal(f'{self.folder}/{layer}')}"
            )
            self._created.add(layer)
        return schema_name

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table in the given layer. The table need not exist yet."""
        return Table(
            self.spark,
            f"{self.schema(layer)}.{identifier(name)}",
            f"{self.folder}/{layer}/{name}",
        )

    def raw(self, name: str) -> Table:
        """Return a table in the raw layer, which holds ingested, untransformed rows."""
        return self.table("raw", name)

    def mart(self, name: str) -> Table:
        """Return a table in the marts layer, which is published for analysts."""
        return self.table("marts", name)

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a staging view from a SQL query, which is evaluated on every read."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.schema('staging')}.{identifier(name)} AS {query}"
        )

    def staged(self, name: str) -> DataFrame:
        """Read a staging table or view as a DataFrame."""
        return self.spark.table(f"{self.schema('staging')}.{identifier(name)}")

    def landing(self, feed: str) -> str:
        """Return the landing directory for a feed's raw responses."""
        return f"{self.folder}/landing/{feed}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint directory for a stream."""
        return f"{self.folder}/checkpoints/{stream_name}"
