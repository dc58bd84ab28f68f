"""Parquet tables in the Spark catalog, with append, overwrite and streaming writes."""

import logging
from dataclasses import dataclass, field
from itertools import dropwhile
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weirhouse import storage, tuning
from weirhouse.functions.sql import to_select_list, to_ddl, identifier, literal
from weirhouse.schemas import Columns

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_INFO_HEADER = "# Partition Information"
_ATTACHED_PROPERTY = "weirhouse.attached"
# Partition column that separates appended rows from attached data.
_ORIGIN = "_weirhouse_origin"


@dataclass(frozen=True)
class Table:
    """The catalog table ``name``, with its data files stored under ``folder``.

    An overwrite writes to a new version folder before updating the catalog. As a result, a failed load leaves the old
    data readable, a table can be overwritten by a query that reads from it, and loads never delete files. Each table
    supports one writer at a time.
    """

    spark: SparkSession
    name: str
    folder: str
    _own_versions: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh and read the table, including rows added by a stream or another session."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).drop(_ORIGIN)

    def columns(self) -> Columns:
        """Return the table's column names and types."""
        return {
            name: dtype
            for name, dtype in self.spark.table(self.name).dtypes
            if name != _ORIGIN
        }

    def create_if_absent(
        self, columns: Columns, partition_by: str | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._create(
                columns,
                storage.ensure_folder(self.spark, self._new_version()),
                partition_by,
            )

    def companion(self, suffix: str) -> "Table":
        """Return the sibling table ``<name>_<suffix>``."""
        name = (
            f"{self.name[:-1]}_{suffix}`"
            if self.name.endswith("`")
            else f"{self.name}_{suffix}"
        )
        return Table(self.spark, name, f"{self.folder}_{suffix}")

    def attach(self, path: str) -> None:
        """Register existing Parquet data as this table without copying it, replacing any previous contents.

        Nothing is ever written to ``path``; appended rows go to the table's own folder.
        """
        location = storage.qualify_path(self.spark, path)
        columns = dict(self.spark.read.parquet(location).dtypes)
        if self.exists():
            self._drop(self._details())
        self.spark.sql(
            f"CREATE TABLE {self.name} ({to_ddl(columns)}) USING parquet LOCATION {literal(location)} "
            f"TBLPROPERTIES ({literal(_ATTACHED_PROPERTY)} = 'true')"
        )

    def add_column_if_absent(self, name: str, dtype: str) -> None:
        """Add a column to the schema if it is missing. It is null for existing rows."""
        if name not in self.columns():
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl({name: dtype})})"
            )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table schema by name. Missing columns are null; unknown or mistyped columns raise."""
        target_schema = self.columns()
        source_schema = dict(df.dtypes)
        mismatched_columns = {
            name: dtype
            for name, dtype in source_schema.items()
            if target_schema.get(name) != dtype
        }
        if mismatched_columns:
            raise ValueError(
                f"{self.name} has no place for the columns {to_ddl(mismatched_columns)}"
            )
        column_exprs = {
            name: (
                identifier(name)
                if name in source_schema
                else f"CAST(NULL AS {target_schema[name]})"
            )
            for name in target_schema
        }
        return df.selectExpr(*to_select_list(column_exprs))

    def append(self, df: DataFrame) -> int:
        """Append ``df`` by column name without modifying existing files, and return the number of rows written."""
        self.create_if_absent(dict(df.dtypes))
        if self.get_property(_ATTACHED_PROPERTY):
            self._open_for_appends()
        observation, df = Observation(), self.aligned(df)
        if _ORIGIN in self.spark.table(self.name).columns:
            df = df.withColumn(_ORIGIN, F.lit("appended"))
        with tuning.tune_for_writing(df.sparkSession):
            df.observe(observation, F.count("*").alias("rows")).write.insertInto(
                self.name
            )
        self.spark.catalog.refreshTable(self.name)
        row_count = observation.get["rows"]
        log.info("Appended %d rows to %s", row_count, self.name)
        return row_count

    def append_stream(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming append using Spark's file sink, whose metadata log provides exactly-once semantics.

        Readers only see files listed in that log, so nothing else may write to this table.
        """
        return writer.toTable(self.name, format="parquet", path=f"{self.folder}/stream")

    def replace(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Overwrite the table's data and schema.

        For an unpartitioned table with an unchanged schema, the swap is a single catalog update, so readers always see
        either the old data or the new data. Otherwise the table is dropped and recreated, and briefly does not exist.
        """
        version_path = self._new_version()
        columns = dict(df.dtypes)
        log.info("Replacing %s by %s", self.name, version_path)
        with tuning.tune_for_writing(df.sparkSession):
            df.write.parquet(version_path, partitionBy=partition_by)
        if self.exists():
            details = self._details()
            if (
                not partition_by
                and _PARTITION_INFO_HEADER not in details
                and list(self.columns().items()) == df.dtypes
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} SET LOCATION {literal(version_path)}"
                )
                if _ATTACHED_PROPERTY in details.get("Table Properties", ""):
                    self.set_property(_ATTACHED_PROPERTY, None)
                return
            self._drop(details)
        self._create(columns, version_path, partition_by)
        if partition_by:
            self._adopt_partitions(version_path)

    def replace_partitions(
        self, df: DataFrame, partition_by: str, rows_per_file: int = 0
    ) -> None:
        """Overwrite only the partitions present in ``df``, each in a single catalog update."""
        self.create_if_absent(dict(df.dtypes), partition_by)
        version_path = self._new_version()
        log.info("Replacing partitions of %s by those in %s", self.name, version_path)
        with tuning.tune_for_writing(df.sparkSession):
            writer = self.aligned(df).write.option("maxRecordsPerFile", rows_per_file)
            writer.parquet(version_path, partitionBy=partition_by)
        self._adopt_partitions(version_path)

    def partitions(self) -> list[str | None]:
        """Return the partition values as strings."""
        return [_parse_partition_folder(name)[1] for name in self._partition_names()]

    def superseded_folders(self) -> list[str]:
        """Return the obsolete version folders, which can be deleted once the queries reading them have finished."""
        details = self._details()
        locations = [details["Location"]]
        if _PARTITION_INFO_HEADER in details:
            locations += [
                self._details(_partition_clause(name))["Location"]
                for name in self._partition_names()
            ]
        if not any(
            unquote(location).startswith(f"{self.folder}/") for location in locations
        ):
            return []
        versions = storage.list_subfolders(self.spark, self.folder)
        in_use = [
            version
            for version in versions
            if any(version in location for location in locations)
        ]
        # A folder newer than every version in use may belong to a load that is still running.
        return [
            f"{self.folder}/{version}"
            for version in versions
            if version not in in_use and version < in_use[-1]
        ]

    def discard_own_superseded(self, spared: int = 12) -> None:
        """Delete the obsolete version folders written by this instance, retaining its latest ``spared`` versions.

        This stops a stream from accumulating a copy of the table per micro-batch. With a five-minute trigger interval,
        the default retention gives readers an hour.
        """
        expired_versions = self._own_versions[
            : max(len(self._own_versions) - spared, 0)
        ]
        for version_path in set(expired_versions).intersection(
            self.superseded_folders() if expired_versions else ()
        ):
            storage.delete_owned_folder(self.spark, version_path)
            self._own_versions.remove(version_path)

    def recover_partitions(self) -> None:
        """Register partitions that an interrupted append wrote but did not add to the catalog."""
        self.spark.catalog.recoverPartitions(self.name)

    def get_property(self, key: str) -> str | None:
        """Return a table property, or None if it is not set."""
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            key
        )

    def set_property(self, key: str, value: str | None) -> None:
        """Set a table property, or unset it if ``value`` is None."""
        if value is None:
            self.spark.sql(
                f"ALTER TABLE {self.name} UNSET TBLPROPERTIES IF EXISTS ({literal(key)})"
            )
        else:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET TBLPROPERTIES ({literal(key)} = {literal(value)})"
            )

    def _open_for_appends(self) -> None:
        """Make an attached table writable by giving it its own folder, with the attached data as one partition.

        The new table is fully built under a temporary name and then renamed, so the table briefly does not exist. A
        partition location must be a flat folder, so a single file or nested folders are copied instead.
        """
        details = self._details()
        if not storage.is_flat_folder(self.spark, details["Location"]):
            self.replace(self.read())
            return
        temp_table = Table(
            self.spark, self.companion(storage.new_run_id()).name, self.folder
        )
        temp_table.create_if_absent({**self.columns(), _ORIGIN: "string"}, _ORIGIN)
        partition_spec = f"PARTITION ({_ORIGIN} = 'attached') LOCATION {literal(details['Location'])}"
        self.spark.sql(f"ALTER TABLE {temp_table.name} ADD {partition_spec}")
        self._drop(details)
        self.spark.sql(f"ALTER TABLE {temp_table.name} RENAME TO {self.name}")

    def _new_version(self) -> str:
        self._own_versions.append(f"{self.folder}/v{storage.new_run_id()}")
        return self._own_versions[-1]

    def _drop(self, details: dict[str, str]) -> None:
        if details["Type"] != "EXTERNAL":
            raise ValueError(
                f"{self.name} was not made by this library, and dropping it would delete its files"
            )
        self.spark.sql(f"DROP TABLE {self.name}")

    def _details(self, partition_spec: str = "") -> dict[str, str]:
        """Return catalog metadata for the table or a partition. Partition entries are listed first and take priority."""
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} {partition_spec}"
        ).collect()
        metadata_rows = dropwhile(
            lambda row: not row.col_name.startswith("#"), describe_rows
        )
        return {row.col_name: row.data_type for row in reversed(list(metadata_rows))}

    def _partition_names(self) -> list[str]:
        return [
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        ]

    def _create(
        self, columns: Columns, location: str, partition_by: str | None
    ) -> None:
        partitioning = (
            f"PARTITIONED BY ({identifier(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(columns)}) USING parquet {partitioning} "
            f"LOCATION {literal(location)}"
        )

    def _adopt_partitions(self, version_path: str) -> None:
        existing_partitions = set(self.partitions())
        new_partitions = []
        for subfolder in storage.list_subfolders(self.spark, version_path):
            partition_spec = _partition_clause(subfolder)
            location = f"LOCATION {literal(f'{version_path}/{subfolder}')}"
            if _parse_partition_folder(subfolder)[1] in existing_partitions:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {partition_spec} SET {location}"
                )
            else:
                new_partitions.append(f"{partition_spec} {location}")
        if new_partitions:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(new_partitions)}")


def _parse_partition_folder(folder_name: str) -> tuple[str, str | None]:
    column, value = map(unquote, folder_name.split("=", 1))
    return column, None if value == _NULL_PARTITION else value


def _partition_clause(folder_name: str) -> str:
    column, value = _parse_partition_folder(folder_name)
    return f"PARTITION ({identifier(column)} = {'NULL' if value is None else literal(value)})"
