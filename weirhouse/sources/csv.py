"""Read CSV files whose headers differ from file to file.

Spark's CSV source reads the files by position in a single scan. Each record is then joined to its file's header, so
columns are matched by name. CSV content stored in a table column is parsed with Spark's string functions instead.

Fields are comma-delimited and records end with LF or CRLF, except inside double quotes, where a quote is escaped by
doubling it. A leading byte-order mark and empty lines are skipped. Spaces, backslashes and text after a closing quote
are preserved.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.functions import casts, text
from weirhouse.functions.sql import (
    to_select_list,
    to_ddl,
    identifier,
    literal,
    literal_list,
)
from weirhouse.operators.execution import with_columns_evaluated_once
from weirhouse.operators.joins import broadcast_if_small, join_lookup
from weirhouse.schemas import Columns

# Quoting only begins at the start of a field. Possessive quantifiers prevent a stack overflow on long fields.
_RECORD_PATTERN = literal(r'(?:[^"\r\n]++|(?<![^,\n])(?:"[^"]*+")++|"|\r(?!\n))++')
_FIELD_PATTERN = literal(r'((?:"[^"]*")*+[^,]*),')
# The raw record from Spark's reader, minus the leading empty lines that the reader skipped.
_TRIMMED_LINE = r"trim(LEADING '\n' FROM line)"
_BYTE_ORDER_MARK = literal("\ufeff")
_LEADING_CRLF_PATTERN = literal(r"\A\ufeff?\n?\r\n")
_HAS_DUPLICATE_NAMES = "(size(array_distinct(names)) < size(names))"
# Maximum lines in a header, as quoted names may contain line breaks. A quote still unclosed by then fails the read.
_HEADER_LINES = 8
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

FILE_NAME_EXPR = "url_decode(replace(file_path, '+', '%2B')) AS file_name"
"""SQL expression that derives ``file_name`` from Spark's URL-encoded ``file_path``."""


def split_records(content: str) -> str:
    """Return SQL that splits a file's content into an array of records, header first."""
    return f"regexp_extract_all(trim(LEADING {_BYTE_ORDER_MARK} FROM {content}), {_RECORD_PATTERN}, 0)"


def header_fields(content: str) -> str:
    """Return SQL that extracts a file's column names without parsing the rest; null if it has no header."""
    return _split_fields(_extract_header(content))


def _extract_header(content: str) -> str:
    return f"regexp_substr(trim(LEADING {_BYTE_ORDER_MARK} FROM {content}), {_RECORD_PATTERN})"


def _extract_raw_fields(record: str) -> str:
    return f"regexp_extract_all(concat({record}, ','), {_FIELD_PATTERN}, 1)"


def _split_fields(record: str) -> str:
    unquoted = "substr(f, 2, length(f) - 2)"
    is_quoted = f"""f LIKE '"%"' AND NOT contains(replace({unquoted}, '""'), '"')"""
    quote_aware_split = f"""transform({_extract_raw_fields(record)}, f -> IF({is_quoted}, replace({unquoted}, '""', '"'), f))"""
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files."""

    files: DataFrame
    """One row per file, with ``file_name``, any other identifying columns, and its column ``names``."""
    expand: Callable[[DataFrame, bool], DataFrame]
    """Expands file rows to one row per record, adding the raw ``fields`` and, optionally, a 1-based ``record_no``."""
    count: Callable[[], int]
    """Returns the number of files."""

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        clean_names: bool = True,
        only: Sequence[str] | None = None,
        multi_line: bool = True,
    ) -> "CsvFiles":
        """Read all files under a folder, plain or compressed, or ``only`` those with the given ``_metadata.file_path``.

        ``file_name`` is the full path. Each file is read by a single task unless ``multi_line`` is disabled, which is
        only safe if no field contains a line break. Invalid UTF-8 fails the read. Passing ``only`` skips listing the
        folder.
        """
        paths = (
            folder
            if only is None
            else [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(path)) for path in only]
        )

        def scan(reader: DataFrameReader) -> DataFrame:
            df = reader.option("recursiveFileLookup", True).load(paths)
            return df.selectExpr(
                "*", "_metadata.file_path", "_metadata.file_block_start AS block"
            )

        lines = scan(spark.read.format("text").option("lineSep", "\n"))
        headers_df = with_columns_evaluated_once(
            _first_lines(lines), names=_header_names("content", clean_names)
        )
        # Spark mistakes a leading empty CRLF line for the header and returns the real header as a data record.
        late_header = f"IF(content RLIKE {_LEADING_CRLF_PATTERN}, {_extract_header('content')}, NULL) AS late_header"
        files = broadcast_if_small(
            headers_df.selectExpr("file_path", FILE_NAME_EXPR, "names", late_header)
        )
        width = (files.agg(F.max(F.size("names"))).first()[0] or 0) + 1
        expand = partial(
            _join_headers, scan(_record_reader(spark, width, multi_line)), width
        )
        return cls(
            files,
            expand,
            lambda: len(only) if only else storage.count_input_files(lines),
        )

    @classmethod
    def from_uploads(cls, uploads: DataFrame, clean_names: bool = True) -> "CsvFiles":
        """Read files from a table with ``file_name`` and ``content``, without a shuffle. Other columns pass through."""
        return cls(
            with_columns_evaluated_once(
                uploads, names=_header_names("content", clean_names)
            ),
            _explode_records,
            uploads.count,
        )

    def colliding(self) -> DataFrame:
        """Return the ``file_name`` of each file with duplicate column names."""
        return self.files.filter(_HAS_DUPLICATE_NAMES).select("file_name")

    def without_colliding(self) -> "CsvFiles":
        """Return a copy that excludes files with duplicate column names."""
        return replace(self, files=self.files.filter(f"NOT {_HAS_DUPLICATE_NAMES}"))

    def records(self) -> DataFrame:
        """Return one row per record, with ``record_no`` and ``fields`` aligned to the header. Null tokens become null.

        As in ``cells`` and ``select``, a record with more fields than its header fails the query.
        """
        fields_expr = f"transform(names, (name, place) -> {text.nullify_null_tokens('get(fields, place)')})"
        return _validate_field_count(self.expand(self.files, True)).withColumn(
            "fields", F.expr(fields_expr)
        )

    def cells(self) -> DataFrame:
        """Unpivot the records into one row per ``column_name`` and ``value``."""
        unpivot_expr = "inline(arrays_zip(names, fields)) AS (column_name, value)"
        cells = _validate_field_count(self.expand(self.files, False)).selectExpr(
            "* EXCEPT (names, fields)", unpivot_expr
        )
        return cells.withColumn("value", F.expr(text.nullify_null_tokens("value")))

    def select(self, columns: Columns, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per record: the ``keep`` columns, then ``columns`` matched by name and cast to their types.

        Columns missing from a file are null. The query fails on duplicate column names, on a column that is not in
        ``columns``, and on a value that cannot be parsed as its type.
        """
        unknown_columns = f"array_except(names, array({literal_list(columns)}))"
        error_message = (
            f"concat('Unknown columns ', string({unknown_columns}), ' in ', file_name)"
        )
        validated_files = self.files.filter(
            f"assert_true(NOT {_HAS_DUPLICATE_NAMES}, concat('Column names collide in ', file_name)) IS NULL AND "
            f"assert_true(size({unknown_columns}) = 0, {error_message}) IS NULL"
        )
        records = _validate_field_count(
            self.expand(
                _with_column_positions(validated_files, columns), "record_no" in keep
            )
        )
        keep_columns = list(map(identifier, keep))
        cast_exprs = {name: casts.parse(name, dtype) for name, dtype in columns.items()}
        return records.selectExpr(
            *keep_columns, *_column_projections(columns)
        ).selectExpr(*keep_columns, *to_select_list(cast_exprs))

    def as_text(self, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
        """Return every record, even if malformed: the ``keep`` columns, then ``columns`` as strings, matched by name.

        No data is dropped: ``header`` and ``fields`` hold the full raw record, and ``strays`` lists the indices of
        unmapped fields, meaning those beyond the header and non-null values under an unknown or duplicate column name.
        """
        records = self.expand(
            _with_column_positions(self.files, columns), "record_no" in keep
        )
        has_value = f"{text.nullify_null_tokens('get(fields, at)')} IS NOT NULL"
        unmapped_indices = f"filter(array_except(sequence(0, size(fields) - 1), places), at -> at >= size(names) OR {has_value})"
        raw_columns = "names AS header", "fields", f"{unmapped_indices} AS strays"
        return records.selectExpr(
            *map(identifier, keep), *_column_projections(columns), *raw_columns
        )


def _with_column_positions(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    target_names = f"array({literal_list(columns)})"
    return with_columns_evaluated_once(
        files,
        places=f"transform({target_names}, name -> int(array_position(names, name)) - 1)",
    )


def _column_projections(columns: Sequence[str]) -> list[str]:
    return to_select_list(
        {
            name: text.nullify_null_tokens(f"get(fields, get(places, {i}))")
            for i, name in enumerate(columns)
        }
    )


def _header_names(content: str, clean_names: bool) -> str:
    header = f"coalesce({header_fields(content)}, array())"
    return (
        f"transform({header}, name -> {text.sanitize_column_name('name')})"
        if clean_names
        else header
    )


def _validate_field_count(records: DataFrame) -> DataFrame:
    return records.filter(
        "assert_true(size(fields) <= size(names), concat('A record is longer than the header in ', file_name)) IS NULL"
    )


def _explode_records(uploads: DataFrame, numbered: bool) -> DataFrame:
    lines = uploads.selectExpr(
        "* EXCEPT (content)",
        f"posexplode({split_records('content')}) AS (record_no, line)",
    )
    records = with_columns_evaluated_once(
        lines.filter("record_no > 0"), fields=_split_fields("line")
    ).drop("line")
    return (
        records.withColumn("record_no", F.col("record_no").cast("bigint"))
        if numbered
        else records.drop("record_no")
    )


def _first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's first lines as ``content``. Spark also applies the rank filter before the shuffle."""
    is_non_empty = "octet_length(validate_utf8(value)) > 0"
    indexed_df = with_columns_evaluated_once(lines, filled=is_non_empty).withColumn(
        "id", F.monotonically_increasing_id()
    )
    rank = F.row_number().over(Window.partitionBy("file_path").orderBy("id"))
    head_df = (
        indexed_df.filter("filled AND block = 0")
        .withColumn("rank", rank)
        .filter(f"rank <= {_HEADER_LINES}")
    )
    content_expr = "array_join(sort_array(collect_list(struct(rank, value))).value, '\\n') || '\\n' AS content"
    quotes_closed = f"""NOT exists({_extract_raw_fields(_extract_header("content"))}, f -> f RLIKE '^"[^"]*$')"""
    check = f"assert_true({quotes_closed}, concat('A quote is left open in the header of ', file_path)) IS NULL"
    return head_df.groupBy("file_path").agg(F.expr(content_expr)).filter(check)


def _record_reader(
    spark: SparkSession, width: int, multi_line: bool
) -> DataFrameReader:
    """Build a reader for ``width`` string fields. Records with any other field count keep their raw text in ``line``."""
    schema = to_ddl(
        dict.fromkeys([*(f"_c{i}" for i in range(width)), "line"], "string")
    )
    options = {
        "header": True,
        "escape": '"',
        "columnNameOfCorruptRecord": "line",
        "columnPruning": False,
    }
    reader = spark.read.format("csv").schema(schema).options(**options)
    # Set lineSep explicitly, because auto-detection would also normalize line endings inside quoted fields.
    return reader.options(multiLine=True, lineSep="\n") if multi_line else reader


def _strip_trailing_cr(place: int) -> str:
    """Return SQL that strips the CR the reader leaves on an unquoted field at the end of a CRLF line."""
    field = f"_c{place}"
    stripped = f"left(_c{place}, length(_c{place}) - 1)"
    ends_line = (
        f"_c{place + 1} IS NULL AND endswith(',' || {_TRIMMED_LINE}, ',' || {stripped})"
    )
    return f"IF(endswith({field}, '\\r') AND {ends_line}, {stripped}, {field})"


def _join_headers(
    records: DataFrame, width: int, files: DataFrame, numbered: bool
) -> DataFrame:
    """Join records to their file's header. Only those with excess commas are re-parsed to check for extra fields."""
    reader_fields = f"array({', '.join([*map(_strip_trailing_cr, range(width - 1)), f'_c{width - 1}'])})"
    comma_count = "octet_length(line) - octet_length(replace(line, ','))"
    fields_expr = f"""CASE WHEN line IS NULL THEN read
        WHEN {_TRIMMED_LINE} = late_header THEN NULL
        WHEN {comma_count} >= size(names) AND size({_extract_raw_fields(_TRIMMED_LINE)}) > size(names) THEN {_split_fields(_TRIMMED_LINE)}
        ELSE slice(read, 1, size(names)) END"""
    non_empty_df = with_columns_evaluated_once(
        records.filter(f"NOT {_TRIMMED_LINE} <=> ''"), read=reader_fields
    ).select("file_path", "block", "line", "read")
    joined_df = (_with_record_numbers(non_empty_df) if numbered else non_empty_df).join(
        files, "file_path"
    )
    if numbered:
        joined_df = joined_df.withColumn(
            "record_no", F.expr("record_no - int(late_header IS NOT NULL)")
        )
    parsed_df = with_columns_evaluated_once(joined_df, fields=fields_expr).filter(
        "fields IS NOT NULL"
    )
    return parsed_df.drop("file_path", "block", "line", "read", "late_header")


def _with_record_numbers(records: DataFrame) -> DataFrame:
    """Add ``record_no`` without shuffling the records, relying on IDs being consecutive within each file block."""
    indexed_df = storage.materialize(
        records.withColumn("id", F.monotonically_increasing_id())
    )
    keys = ["file_path", "block"]
    block_stats = indexed_df.groupBy(*keys).agg(
        F.max("id").alias("last"), F.count("*").alias("records")
    )
    offsets_df = block_stats.selectExpr(
        *keys,
        "sum(records) OVER (PARTITION BY file_path ORDER BY block) - last AS shift",
    )
    joined_df = join_lookup(indexed_df, broadcast_if_small(offsets_df), keys)
    return joined_df.selectExpr("* EXCEPT (id, shift)", "id + shift AS record_no")
