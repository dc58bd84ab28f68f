"""Test the table load modes and the state each leaves after an interrupted write."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    timestamp_at_minute,
    make_df,
    make_poll,
    stop_at,
    to_tuples,
    write_tables,
)
from weirhouse.jobs import queries
from weirhouse.jobs.resumable_load import ResumableLoader
from weirhouse.sinks.compaction import compact
from weirhouse.sinks.table import Table


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.raw("readings")


@pytest.fixture
def readings(spark):
    def make_readings(*minutes: int | None):
        df = make_df(
            spark,
            [(None if n is None else timestamp_at_minute(n),) for n in minutes],
            "read_at timestamp_ntz",
        )
        return df.selectExpr("read_at", "date(read_at) AS read_on").coalesce(1)

    return make_readings


def test_create_if_absent_does_not_modify_existing_table(spark, table):
    table.append(spark.range(3))
    table.create_if_absent({"other": "string"})
    assert_same_rows(table.read(), [(0,), (1,), (2,)])


def test_append_matches_columns_by_name_and_keeps_existing_files(spark, table):
    table.append(spark.sql("SELECT 1 AS a, 'x' AS b, 0.5D AS c"))
    old_files = set(table.read().inputFiles())
    assert table.append(spark.sql("SELECT 'y' AS b, 2 AS a")) == 1
    assert_same_rows(table.read(), [(1, "x", 0.5), (2, "y", None)])
    assert old_files < set(table.read().inputFiles())


@pytest.mark.parametrize("misfit", ["1 AS unknown", "'1' AS a"])
def test_append_rejects_schema_mismatch(spark, table, misfit):
    table.append(spark.sql("SELECT 1 AS a"))
    with pytest.raises(ValueError, match="has no place for"):
        table.append(spark.sql(f"SELECT {misfit}"))


def test_replace_overwrites_rows_and_schema_and_can_read_from_target(spark, table):
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    table.replace(table.read().selectExpr("string(id) AS label"))
    assert table.columns() == {"label": "string"}
    assert_same_rows(table.read(), [("1",), ("2",)])


def test_failed_replace_preserves_existing_rows(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(50).filter("assert_true(id < 49) IS NULL"))
    assert_same_rows(table.read(), [(0,), (1,)])


def test_replace_never_deletes_externally_written_files(spark, warehouse, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "theirs"))
    attached_table = warehouse.raw("attached")
    managed_table = warehouse.raw("managed")
    attached_table.attach(str(tmp_path / "theirs"))
    attached_table.replace(spark.sql("SELECT 'new' AS label"))
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 2

    spark.range(2).write.saveAsTable(managed_table.name)
    with pytest.raises(ValueError, match="would delete its files"):
        managed_table.replace(spark.sql("SELECT 'new' AS label"))
    assert managed_table.read().count() == 2


def test_reattach_reads_new_source_and_append_does_not_write_to_it(
    spark, table, tmp_path
):
    for row_count in (2, 5):
        spark.range(row_count).write.parquet(str(tmp_path / f"source_{row_count}"))
        table.attach(str(tmp_path / f"source_{row_count}"))
        assert table.read().count() == row_count
    source_files = sorted(tmp_path.rglob("*"))
    table.append(spark.range(1))
    files_after_first_append = set(table.read().inputFiles())
    table.append(spark.range(1))
    assert table.read().count() == 7 and sorted(tmp_path.rglob("*")) == source_files
    assert files_after_first_append < set(table.read().inputFiles())


def test_append_to_attached_table_does_not_copy_source_files(spark, table, tmp_path):
    source_dir = str(tmp_path / "100% their rows")
    spark.range(2).write.parquet(source_dir)
    table.attach(source_dir)
    table.add_column_if_absent("note", "string")
    table.append(spark.sql("SELECT 'new' AS note, 2L AS id"))
    assert_same_rows(table.read(), [(0, None), (1, None), (2, "new")])
    assert set(spark.read.parquet(source_dir).inputFiles()) < set(
        table.read().inputFiles()
    )
    assert (
        table.columns() == {"id": "bigint", "note": "string"}
        and not table.superseded_folders()
    )

    table.replace(table.read().filter("id > 0"))
    assert_same_rows(table.read(), [(1, None), (2, "new")])
    assert spark.read.parquet(source_dir).count() == 2


def test_cleanup_deletes_only_superseded_folders_written_by_same_instance(
    spark, warehouse, table
):
    warehouse.raw("readings").replace(spark.range(1))
    for row_count in (2, 3, 4):
        table.replace(spark.range(row_count))
    other_writer_dir, _, retained_dir = table.superseded_folders()
    table.discard_own_superseded(spared=2)
    assert (
        table.superseded_folders() == [other_writer_dir, retained_dir]
        and table.read().count() == 4
    )


def test_replace_partitions_preserves_other_partitions(spark, table):
    table.replace(
        spark.sql("VALUES (1, 'a/b'), (2, 'c'), (3, NULL) AS rows (value, part)"),
        partition_by="part",
    )
    table.replace_partitions(
        spark.sql("VALUES (4, 'a/b'), (5, NULL), (6, 'd') AS rows (value, part)"),
        "part",
    )
    assert_same_rows(table.read(), [(4, "a/b"), (2, "c"), (5, None), (6, "d")])


def test_only_unreferenced_folders_are_superseded(spark, table):
    def write_partitions(*parts: int) -> None:
        table.replace_partitions(
            spark.createDataFrame([(0, part) for part in parts], "value int, part int"),
            "part",
        )

    write_partitions(1, 2)
    first_load_dir = Path(table.read().inputFiles()[0]).parents[1].name
    write_partitions(1)
    assert table.superseded_folders() == []
    write_partitions(2)
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        first_load_dir
    ]


@pytest.mark.parametrize("failing_write", [2, 3, 4])
def test_resumed_load_writes_each_file_exactly_once(spark, warehouse, failing_write):
    contents = [
        "code\na\na\n",
        "code\nb\n",
        "code\nc\n",
        "code\n",
        "code\nb\n",
        "code\nd\n",
    ]
    rows = [
        (upload_id, f"{upload_id}.csv", content)
        for upload_id, content in enumerate(contents)
    ]
    uploads_df = make_df(
        spark, rows, "upload_id bigint, file_name string, content string"
    )
    loader = ResumableLoader(
        warehouse.raw("codes"),
        warehouse.raw("ledger"),
        {"code": "string"},
        files_per_batch=2,
    )

    with stop_at(Table, "replace_partitions", failing_write):
        loader.run(uploads_df)
    loader.run(uploads_df)

    assert loader.run(uploads_df) == 0
    stored_rows = to_tuples(loader.target.read().select("upload_id", "code"))
    assert sorted(stored_rows) == [(0, "a"), (0, "a"), (1, "b"), (2, "c"), (5, "d")]


def test_large_backlog_does_not_increase_batch_size(spark, warehouse):
    uploads_df = spark.range(1000).selectExpr(
        "id AS upload_id", "'a.csv' AS file_name", "'code\\n' || id AS content"
    )
    loader = ResumableLoader(
        warehouse.raw("codes"),
        warehouse.raw("ledger"),
        {"code": "string"},
        files_per_batch=3,
    )
    assert loader.run(uploads_df, max_batches=2) == 2
    assert_same_rows(
        loader.target.read().groupBy("batch_no").max("upload_id"), [(1, 2), (2, 5)]
    )


def test_compaction_rewrites_only_eligible_closed_partitions_after_interruption(
    spark, table
):
    def make_partition(day: int, row_count: int, num_files: int):
        return spark.range(row_count, numPartitions=num_files).selectExpr(
            "0 AS value", f"DATE '2025-03-0{day}' AS day"
        )

    table.replace(
        make_partition(1, 6, 6)
        .union(make_partition(2, 2, 1))
        .union(make_partition(3, 30, 1))
        .union(make_partition(4, 3, 3)),
        "day",
    )
    rows_before = to_tuples(table.read())
    files_before = set(table.read().inputFiles())
    with stop_at(Table, "_adopt_partitions"):
        compact(table, "day", date(2025, 3, 4), rows_per_file=20)
    report = sorted(
        to_tuples(compact(table, "day", date(2025, 3, 4), rows_per_file=20))
    )
    assert [row[1:] for row in report] == [
        (6, 6, 1, True),
        (2, 1, 1, False),
        (30, 1, 2, True),
        (3, 3, 3, False),
    ]
    assert_same_rows(table.read(), rows_before)
    assert len(files_before & set(table.read().inputFiles())) == 4
    assert (
        compact(table, "day", date(2025, 3, 4), rows_per_file=20)
        .filter("rewritten")
        .isEmpty()
    )


def test_poll_compaction_keeps_hourly_files_for_latest_day(spark, tmp_path):
    polls = [
        make_poll(poll_id, minute)
        for poll_id, minute in enumerate([0, 60, 120, 1440, 1445, 1500])
    ]
    stored_df = queries.compact_landed_polls(
        spark, write_tables(tmp_path, weather_polls=polls)
    )
    rows_per_file_df = stored_df.groupBy("compacted", "data_file").count()
    assert_same_rows(
        rows_per_file_df.drop("data_file"), [(True, 3), (False, 2), (False, 1)]
    )
