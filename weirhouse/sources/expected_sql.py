"""DuckDB subqueries equivalent to the sources, used by the other packages' ``expected_sql`` modules."""

from weirhouse.functions.expected_sql import (
    sanitize_column_name,
    number,
    nullify_null_tokens,
    wall_time,
)
from weirhouse.schemas import Columns

LAB_VALUES = f"(SELECT *, {number('result')} AS amount, {wall_time('sample_date')} AS sample_time FROM lab_results)"

CSV_LINES = r"""(
    SELECT upload_id, dataset, file_name, generate_subscripts(lines, 1) - 1 AS record_no,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-3], '""', '"') ELSE left(field, -1) END
            FOR field IN regexp_extract_all(unnest(lines) || ',', '("[^"]*"|[^",])*,')] AS fields
    FROM (
        SELECT *, [regexp_replace(line, '\r$', '')
            FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '("[^"]*"|[^"\n])+') IF line != chr(13)] AS lines
        FROM csv_uploads
    )
)"""

CSV_HEADERS = f"""(
    SELECT *, count(*) OVER (PARTITION BY upload_id, clean_name) > 1 AS collides
    FROM (
        SELECT upload_id, dataset, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS raw_name,
            {sanitize_column_name("unnest(fields)")} AS clean_name
        FROM {CSV_LINES} WHERE record_no = 0
    )
)"""

CSV_CELLS = f"""(
    SELECT upload_id, dataset, file_name, record_no, position, clean_name AS column_name,
        {nullify_null_tokens("fields[position]")} AS value
    FROM {CSV_LINES} JOIN {CSV_HEADERS} USING (upload_id, dataset) WHERE record_no > 0
)"""

CATALOG_RECORDS = """(
    SELECT dataset, response_id, generate_subscripts(items, 1)::INT AS record_no,
        unnest(items)::MAP(VARCHAR, VARCHAR) AS record
    FROM (SELECT *, json_extract(TRY_CAST(body AS JSON), '$[*]') AS items FROM catalog_responses WHERE status = 200)
    WHERE list_bool_and([coalesce(json_type(item) = 'OBJECT', false) FOR item IN items])
)"""

CATALOG_FIELDS = f"""(
    SELECT dataset, response_id, record_no, field_name, record[field_name] AS field_value
    FROM {CATALOG_RECORDS}
    JOIN (SELECT DISTINCT dataset, unnest(map_keys(record)) AS field_name FROM {CATALOG_RECORDS}) USING (dataset)
)"""

CATALOG_CELLS = f"""(
    SELECT *, {sanitize_column_name("field_name")} AS column_name, {nullify_null_tokens("field_value")} AS value
    FROM {CATALOG_FIELDS}
)"""


def _typed_columns(columns: Columns) -> str:
    return ", ".join(
        f"""(max(value) FILTER (column_name = '{name}'))::{dtype} AS "{name}" """
        for name, dtype in columns.items()
    )


def upload_records_sql(dataset: str, columns: Columns) -> str:
    """Return SQL for the typed records of a dataset's uploads, preceded by ``upload_id`` and ``record_no``."""
    return f"""(
        SELECT upload_id, record_no, {_typed_columns(columns)} FROM {CSV_CELLS}
        WHERE dataset = '{dataset}' GROUP BY upload_id, record_no
    )"""


def catalog_records_sql(dataset: str, columns: Columns) -> str:
    """Return SQL for the typed records of a catalog dataset."""
    return f"""(
        SELECT {_typed_columns(columns)} FROM {CATALOG_CELLS}
        WHERE dataset = '{dataset}' GROUP BY response_id, record_no
    )"""


def json_field(path: str, dtype: str) -> str:
    """Return SQL that extracts a field of the JSON column ``doc`` as ``dtype``; null if missing or of another type."""
    allowed_types = {
        "VARCHAR": "'VARCHAR'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }.get(dtype, "'BIGINT', 'UBIGINT'")
    return f"(CASE WHEN json_type(doc, '$.{path}') IN ({allowed_types}) THEN TRY_CAST(doc ->> '$.{path}' AS {dtype}) END)"


PARSED_POLLS = f"""(
    SELECT *, {json_field("id", "BIGINT")} AS id, {json_field("dt", "BIGINT")} AS dt,
        coalesce(status = 200 AND extracted_at IS NOT NULL AND id IS NOT NULL, false) AS is_good,
        md5(id || replace(strftime(extracted_at, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')) AS _pk
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM weather_polls)
)"""

GOOD_POLLS = f"(SELECT * FROM {PARSED_POLLS} WHERE is_good)"

LOCATIONS = f"""(
    SELECT zip, {json_field("name", "VARCHAR")} AS name, {json_field("lat", "DOUBLE")} AS lat,
        {json_field("lon", "DOUBLE")} AS lon
    FROM (SELECT *, TRY_CAST(body AS JSON) AS doc FROM postal_lookups WHERE status = 200)
    WHERE lat IS NOT NULL AND lon IS NOT NULL
)"""


def polls_after_watermark(polls: str) -> str:
    """Return SQL for the polls extracted after the high watermark, the latest ``extracted_at`` of all earlier runs."""
    return f"""(
        SELECT * FROM {polls}
        QUALIFY extracted_at > coalesce(
            max(extracted_at) OVER (ORDER BY run_at RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), '-infinity'
        )
    )"""
