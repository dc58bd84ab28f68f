"""Tests for reading, loading and exporting CSV files. All file contents are synthetic."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, make_df, run_sql, to_tuples
from weirhouse.functions.expected_sql import nullify_null_tokens
from weirhouse.jobs import csv_load, queries
from weirhouse.quality.uploads import load_or_quarantine
from weirhouse.schemas import LAB_RESULTS
from weirhouse.sinks.csv_batches import write_batches
from weirhouse.sources.csv import CsvFiles

GAUGE_SCHEMA = {"gauge_id": "bigint", "level": "double", "note": "string"}


def write_csv_folder(folder: Path, *contents: str) -> str:
    folder.mkdir(exist_ok=True)
    for i, content in enumerate(contents):
        (folder / f"file {i}.csv").write_bytes(content.encode())
    return str(folder)


def generate_random_csv(
    n_records: int, line_ending: str
) -> tuple[str, list[list[str]]]:
    rng = random.Random(n_records)
    rows = [
        rng.choices([*EDGE_CASE_TEXTS, "plain", '"', ",", "\n\n", "x" * 300], k=3)
        for _ in range(n_records)
    ]
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator=line_ending)
    for row in [["a", "b, too", "c"], *rows]:
        writer.writerow(row)
        buffer.write(line_ending * (rng.random() < 0.1))
    return "\ufeff" + buffer.getvalue(), rows


@pytest.fixture(params=["folder", "table"])
def read(request, spark, tmp_path):
    """Return a function that builds ``CsvFiles`` from CSV strings, backed by either a folder or an uploads table."""
    if request.param == "folder":
        return lambda *contents: CsvFiles.from_folder(
            spark, write_csv_folder(tmp_path, *contents)
        )
    schema_ddl = "file_name string, content string"
    return lambda *contents: CsvFiles.from_uploads(
        make_df(spark, [("a.csv", text) for text in contents], schema_ddl)
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_random_csv_round_trips(read, configure, ending):
    configure("spark.sql.csv.parser.inputBufferSize", 128)
    content, rows = generate_random_csv(300, ending)
    records_df = read(content).records()
    assert_same_rows(records_df.select("record_no", "fields"), enumerate(rows, start=1))
    assert to_tuples(records_df.select("names").distinct()) == [(["a", "b_too", "c"],)]


def test_treats_quotes_in_unquoted_fields_as_literals(read):
    rng = random.Random(6)
    fields = [
        '12" well',
        'x""',
        'x"""y',
        '","',
        '"\n"',
        '"a,\n\n"',
        '"\n"",b"',
        '""""',
        '"\r\n,"""',
        "plain",
    ]
    contents = [
        "a,b\n" + "\n".join(",".join(rng.choices(fields, k=2)) for _ in range(25))
        for _ in range(4)
    ]
    expected = [
        row
        for content in contents
        for row in enumerate(csv.reader(io.StringIO(content, newline="")))
    ]
    records_df = read(*contents).records().select("record_no", "fields")
    assert_same_rows(
        records_df, [(record_no, row) for record_no, row in expected if record_no]
    )


def test_preserves_text_after_closing_quote_and_allows_multiline_header(read):
    files = read('\ufeff\r\n"gauge\r\nid",note\r\n1,"Mill" Creek\n2,"a" "b"\r\n')
    assert_same_rows(
        files.select(GAUGE_SCHEMA, ["record_no"]),
        [(1, 1, None, '"Mill" Creek'), (2, 2, None, '"a" "b"')],
    )


@pytest.mark.parametrize("record", ["1,x,y", "1,x,,,y"])
def test_record_with_extra_fields_raises_instead_of_truncating(read, record):
    files = read(f"a,b\n{record}\n")
    for read_method in (files.records, files.cells):
        with pytest.raises(PySparkException, match="longer than the header"):
            read_method().collect()


def test_every_record_is_loaded_or_quarantined(read, warehouse):
    files = read(
        "gauge_id,Level\n1,7.4\n2,NA\n",
        "gauge_id,level,colour\n3,1,red\n",
        "gauge_id,level\n4,7,4,NA\n5,2\n",
    )
    target = warehouse.raw("gauges")
    quarantine = warehouse.raw("quarantine")
    assert load_or_quarantine(files, GAUGE_SCHEMA, target, quarantine) == (2, 3)
    assert_same_rows(target.read(), [(2, None, None), (5, 2.0, None)])
    assert_same_rows(
        quarantine.read().select("header", "fields", "faults.column_name"),
        [
            (["gauge_id", "Level"], ["1", "7.4"], ["Level"]),
            (["gauge_id", "level", "colour"], ["3", "1", "red"], ["colour"]),
            (["gauge_id", "level"], ["4", "7", "4", "NA"], [None, None]),
        ],
    )


def test_single_line_mode_splits_file_across_partitions_and_preserves_order(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", 4096)
    folder = write_csv_folder(
        tmp_path,
        "gauge_id\r\n" + "".join(f"{gauge_id}\r\n" for gauge_id in range(1, 3001)),
    )
    files = CsvFiles.from_folder(spark, folder, multi_line=False)
    assert (
        files.select(GAUGE_SCHEMA).selectExpr("spark_partition_id()").distinct().count()
        > 1
    )
    assert (
        files.select(GAUGE_SCHEMA, keep=["record_no"])
        .filter("record_no = gauge_id")
        .count()
        == 3000
    )


def test_loads_large_and_compressed_files_from_hadoop_file_system(warehouse, tmp_path):
    warehouse.spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.uploads.link./in", tmp_path.as_uri()
    )
    write_csv_folder(tmp_path, "gauge_id,note\n" + f"1,{'x' * 1000}\n" * 5000)
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(b'note,gauge_id\n"two\nlines",2\n')
    )
    (tmp_path / "_hidden.csv").write_text("gauge_id\n3\n")
    report = csv_load.load_folder(
        "viewfs://uploads/in", warehouse.raw("gauges"), GAUGE_SCHEMA
    )
    assert (report.files, report.rows, report.hidden_files) == (
        2,
        5001,
        ("viewfs://uploads/in/_hidden.csv",),
    )
    assert to_tuples(warehouse.raw("gauges").read().filter("gauge_id = 2")) == [
        (2, None, "two\nlines")
    ]


def test_reads_selected_files_without_listing_others(spark, tmp_path):
    selected_names = ["a b+c%20.csv", "[ab]{c,d}.csv", "a*.csv", "año?.csv"]
    for gauge_id, name in enumerate([*selected_names, "ac.csv", "años.csv"]):
        (tmp_path / name).write_text(f"gauge_id\n{gauge_id}\n")
    paths_by_name = dict(
        to_tuples(
            CsvFiles.from_folder(spark, str(tmp_path)).files.select(
                "file_name", "file_path"
            )
        )
    )
    qualified_names = [f"file:{tmp_path / name}" for name in selected_names]
    files = CsvFiles.from_folder(
        spark, str(tmp_path), only=[paths_by_name[name] for name in qualified_names]
    )
    records_df = files.select({"gauge_id": "bigint"}, keep=["file_name"])
    assert_same_rows(
        records_df, [(name, gauge_id) for gauge_id, name in enumerate(qualified_names)]
    )
    assert len(records_df.inputFiles()) == len(selected_names)


def test_reads_very_long_field(spark, tmp_path):
    note = 'one "quoted" line,\n' * 50_000
    escaped_note = note.replace('"', '""')
    files = CsvFiles.from_folder(
        spark, write_csv_folder(tmp_path, f'gauge_id,note\n1,"{escaped_note}"')
    )
    assert to_tuples(files.select(GAUGE_SCHEMA)) == [(1, None, note)]


def test_matches_columns_by_normalized_name_and_reload_appends_duplicates(
    warehouse, tmp_path
):
    folder = write_csv_folder(
        tmp_path,
        'note,gauge / id\r\n" a ",007\r\n"NA",8',
        "gauge id,level,note\n\n9,1e2\n",
        "level\n",
    )
    target = warehouse.raw("gauges")
    expected = [(7, None, " a "), (8, None, None), (9, 100.0, None)]

    report = csv_load.load_folder(folder, target, GAUGE_SCHEMA)
    assert (report.files, report.rows) == (3, 3)
    assert_same_rows(target.read(), expected)

    csv_load.load_folder(folder, target, GAUGE_SCHEMA)
    assert_same_rows(target.read(), 2 * expected)


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("gauge id,gauge-id\n1,2\n", "Column names collide"),
        ("gauge id,gauge-id\n", "Column names collide"),
        ("gauge_id,colour\n1,red\n", r"Unknown columns \[colour\]"),
        ("gauge_id\n1,2\n", "longer than the header"),
        ("gauge_id,level\n1,4d\n", "unfit for double: 4d"),
    ],
)
def test_invalid_file_fails_load_without_partial_write(
    warehouse, tmp_path, content, complaint
):
    target = warehouse.raw("gauges")
    with pytest.raises(PySparkException, match=complaint):
        csv_load.load_folder(
            write_csv_folder(tmp_path, "gauge_id\n5\n", content), target, GAUGE_SCHEMA
        )
    assert target.read().isEmpty()


def test_infers_schema_across_all_files(warehouse, tmp_path):
    first_csv = "count,level,open?,code,spare\n007,1,true,5,\n"
    second_csv = "level,open?,code\n2.5,FALSE,1F\n"
    target = warehouse.raw("visits")
    report = csv_load.load_folder_with_inferred_schema(
        write_csv_folder(tmp_path, first_csv, second_csv, "a b,a-b\n1,2\n"), target
    )

    assert (report.files, report.rows, report.rejected_files) == (2, 2, 1)
    assert [
        Path(name).name
        for (name,) in to_tuples(warehouse.raw("visits_rejected").read())
    ] == ["file 2.csv"]
    expected_schema = {
        "code": "string",
        "count": "bigint",
        "level": "double",
        "open_": "boolean",
        "spare": "double",
    }
    assert target.columns() == expected_schema
    assert_same_rows(
        target.read().select(*expected_schema),
        [("5", 7, 1.0, True, None), ("1F", None, 2.5, False, None)],
    )


def test_upsert_is_idempotent(warehouse, tmp_path):
    target = warehouse.raw("gauges")
    csv_load.load_folder(
        write_csv_folder(tmp_path / "old", "gauge_id,level\n1,1\n1,1\n2,2\n,0\n"),
        target,
        GAUGE_SCHEMA,
    )
    updates_folder = write_csv_folder(
        tmp_path / "new",
        "gauge_id,level\n1,5\n3,3\n,9\n",
        "gauge_id,note\n1,early\n1,late\n",
    )
    expected = [(1, None, "late"), (2, 2.0, None), (3, 3.0, None), (None, 0.0, None)]
    for _ in range(2):
        csv_load.upsert_folder(updates_folder, target, GAUGE_SCHEMA, key="gauge_id")
        assert_same_rows(target.read().drop("outcome"), expected)


def test_upsert_fails_on_invalid_value_even_in_superseded_record(warehouse, tmp_path):
    with pytest.raises(PySparkException, match="unfit for double: high"):
        updates_folder = write_csv_folder(tmp_path, "gauge_id,level\n1,high\n1,2\n")
        csv_load.upsert_folder(
            updates_folder, warehouse.raw("gauges"), GAUGE_SCHEMA, key="gauge_id"
        )


def test_batches_respect_size_limit_and_are_listed_in_manifest(spark, tmp_path):
    export = write_batches(
        spark.range(60, numPartitions=1), str(tmp_path), batch_size=25
    )
    manifest = export.manifest()
    batch_entries = spark.read.json(f"{manifest['batch_files']}/part-*").collect()
    assert manifest["batch_count"] == 3 and {row.run_id for row in batch_entries} == {
        manifest["run_id"]
    }
    assert sorted(row.records for row in batch_entries) == [10, 25, 25]
    assert {row.batch_file for row in batch_entries} == {
        file.name for file in Path(export.folder).glob("*.csv")
    }


def test_exported_text_round_trips_through_both_readers(spark, tmp_path):
    notes = [
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "ends\r",
        "\n",
        " ",
        "\t",
        "\0",
        "note",
        None,
    ]
    rows = [(i, 10.0**-i, note) for i, note in enumerate(notes)]
    export = write_batches(
        make_df(spark, rows, "gauge_id bigint, level double, note string"),
        str(tmp_path),
    )
    assert_same_rows(export.read().drop("batch_file"), rows, tolerance=0)
    assert_same_rows(
        CsvFiles.from_folder(spark, export.folder).select(GAUGE_SCHEMA),
        rows,
        tolerance=0,
    )


def test_single_column_export_preserves_nulls(spark, tmp_path):
    rows = [("note",), (None,), (" ",), ("#1",)]
    export = write_batches(make_df(spark, rows, "note string"), str(tmp_path))
    assert_same_rows(export.read().select("note"), rows)


def test_csv_rechunk_query_matches_source_table(spark, sample_dir):
    select_list = ", ".join(
        nullify_null_tokens(name) if data_type == "string" else name
        for name, data_type in LAB_RESULTS.items()
    )
    rechunked_df = queries.csv_rechunk(spark, sample_dir, batch_size=1_000)
    assert_same_rows(
        rechunked_df.drop("batch_file"),
        run_sql(f"SELECT {select_list} FROM lab_results", sample_dir),
        0,
    )
    assert (
        max(
            row_count
            for _, row_count in rechunked_df.groupBy("batch_file").count().collect()
        )
        == 1_000
    )
