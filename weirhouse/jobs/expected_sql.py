"""DuckDB reference queries that define the expected results of the ingestion jobs."""

from weirhouse import schemas
from weirhouse.functions.expected_sql import infer_type, parse_integer, number, utc_time
from weirhouse.sources.expected_sql import (
    CATALOG_CELLS,
    CATALOG_FIELDS,
    CSV_CELLS,
    CSV_HEADERS,
    CSV_LINES,
    GOOD_POLLS,
    LOCATIONS,
    catalog_records_sql,
    json_field,
    polls_after_watermark,
    upload_records_sql,
)


def _loaded_rows_sql(dataset: str) -> str:
    return f"SELECT * EXCLUDE (upload_id, record_no) FROM {upload_records_sql(dataset, schemas.RAW_TABLES[dataset])}"


INGEST_STATIONS_CSV_SQL = _loaded_rows_sql("stations")

INGEST_LAB_RESULTS_CSV_SQL = _loaded_rows_sql("lab_results")

INGEST_WEATHER_HISTORY_CSV_SQL = _loaded_rows_sql("weather_history")

APPEND_LOAD_SQL = (
    f"SELECT * FROM period_of_record UNION ALL {_loaded_rows_sql('period_of_record')}"
)

INGEST_ANY_CSV_SQL = f"""
WITH accepted AS (SELECT * FROM {CSV_HEADERS} QUALIFY NOT bool_or(collides) OVER (PARTITION BY upload_id)),
cells AS (SELECT * FROM {CSV_CELLS} WHERE upload_id IN (SELECT upload_id FROM accepted)),
sizes AS (SELECT dataset, count(DISTINCT (upload_id, record_no)) AS records FROM cells GROUP BY dataset),
described AS (
    SELECT dataset, column_name, {infer_type("value")} AS column_type, count(value) AS filled,
        min({number("value")}) AS low, max({number("value")}) AS high
    FROM (SELECT DISTINCT dataset, clean_name AS column_name FROM accepted) LEFT JOIN cells USING (dataset, column_name)
    GROUP BY dataset, column_name
)
SELECT dataset, column_name, column_type, coalesce(records, 0) AS row_count, filled,
    if(column_type != 'string', low, NULL) AS least_value, if(column_type != 'string', high, NULL) AS greatest_value
FROM described LEFT JOIN sizes USING (dataset)
"""

UPSERT_STATIONS_SQL = f"""
WITH winners AS (
    SELECT * EXCLUDE (upload_id, record_no) FROM {upload_records_sql("stations", schemas.STATIONS)} WHERE station_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY upload_id DESC, record_no DESC) = 1
)
SELECT *, if(station_id IN (SELECT station_id FROM stations), 'updated', 'inserted') AS outcome FROM winners
UNION ALL
SELECT *, 'kept' FROM stations ANTI JOIN winners USING (station_id)
"""

RESUME_CSV_LOAD_SQL = f"""
SELECT upload_id, file_name, count(*) AS stored_rows, count(DISTINCT sample_code) AS samples
FROM {upload_records_sql("field_results", {"sample_code": "string"})} JOIN csv_uploads USING (upload_id)
WHERE upload_id IN (SELECT min(upload_id) FROM csv_uploads WHERE dataset = 'field_results' GROUP BY content)
GROUP BY ALL
"""

CSV_SCAN_SQL = f"SELECT upload_id, record_no, list(value ORDER BY position) AS fields FROM {CSV_CELLS} GROUP BY ALL"

SANITIZE_COLUMNS_SQL = f"SELECT * EXCLUDE (dataset) FROM {CSV_HEADERS}"

LOAD_MANIFEST_SQL = f"""
SELECT *, (sum(records) OVER same_dataset)::BIGINT AS dataset_records,
    (sum(batches) OVER same_dataset)::BIGINT AS dataset_batches
FROM (
    SELECT upload_id, dataset, file_name, coalesce(max(record_no), 0) AS records,
        ceil(records / 25000)::BIGINT AS batches
    FROM csv_uploads LEFT JOIN {CSV_LINES} USING (upload_id, dataset, file_name)
    GROUP BY upload_id, dataset, file_name
)
WINDOW same_dataset AS (PARTITION BY dataset)
"""

INGEST_CATALOG_SQL = f"""
SELECT dataset, column_name, {infer_type("value")} AS column_type, count(*) AS row_count, count(value) AS filled,
    CASE column_type WHEN 'bigint' THEN count(DISTINCT {parse_integer("value")})
        WHEN 'double' THEN count(DISTINCT {number("value")})
        WHEN 'boolean' THEN count(DISTINCT lower(value)) ELSE count(DISTINCT value) END AS distinct_values,
    if(column_type != 'string', sum({number("value")}), NULL) AS total
FROM {CATALOG_CELLS}
WHERE dataset IN ('sector_feed_named', 'sector_feed_dated', 'single_family', 'multi_family', 'utility_usage')
GROUP BY dataset, column_name
"""

INFER_COLUMN_TYPES_SQL = f"""
SELECT dataset, field_name, column_name, {infer_type("value")} AS column_type FROM {CATALOG_CELLS} GROUP BY ALL
"""

REPLACE_LOAD_SQL = "SELECT * FROM " + catalog_records_sql(
    "utility_usage",
    {**schemas.UTILITY_USAGE, "_zone": "bigint", "billing_note": "string"},
)

JSON_RECORDS_SCAN_SQL = f"SELECT * FROM {CATALOG_FIELDS}"

JSON_TO_CSV_SQL = f"""
SELECT dataset, list(field_name ORDER BY field_name) AS header, list(value ORDER BY field_name) AS fields
FROM {CATALOG_CELLS} GROUP BY dataset, response_id, record_no
"""

REST_FETCH_SQL = """
WITH recorded AS (
    SELECT url, list({status: status, body: body} ORDER BY response_id) AS answers,
        if(answers[1].status = 200, 1, 2) AS attempts
    FROM catalog_responses GROUP BY url
)
SELECT url, attempts, answers[attempts].status AS status, coalesce(status = 200, false) AS ok,
    if(ok, md5(answers[attempts].body), NULL) AS body_md5
FROM recorded
"""

GEOCODE_LOOKUP_SQL = f"""
SELECT zip, polls, lat IS NOT NULL AS resolved, name, lat, lon
FROM (SELECT zip, count(*) AS polls FROM weather_polls GROUP BY zip) LEFT JOIN {LOCATIONS} USING (zip)
"""

LIVE_WEATHER_FLATTENED_SQL = f"""
WITH polled AS (
    SELECT poll_id, zip, id AS town_id, {utc_time("dt")} AS observed_at,
        {json_field("coord.lat", "DOUBLE")} AS lat, {json_field("coord.lon", "DOUBLE")} AS lon,
        {json_field("main.temp", "DOUBLE")} AS temp_k, {json_field("main.humidity", "INT")} AS humidity,
        {json_field("wind.speed", "DOUBLE")} AS wind_speed, {json_field("wind.gust", "DOUBLE")} AS wind_gust,
        {json_field("rain.1h", "DOUBLE")} AS rain_1h, {json_field("clouds.all", "INT")} AS clouds_all
    FROM {GOOD_POLLS}
),
conditions AS (
    SELECT poll_id, generate_subscripts(entries, 1)::INT AS entry_no, unnest(entries) AS doc
    FROM (SELECT poll_id, json_extract(doc, '$.weather[*]') AS entries FROM {GOOD_POLLS})
)
SELECT poll_id, coalesce(entry_no, 0) AS condition_no, polled.* EXCLUDE (poll_id),
    {json_field("id", "INT")} AS condition_id, {json_field("main", "VARCHAR")} AS condition_main
FROM polled LEFT JOIN conditions USING (poll_id)
"""

INCREMENTAL_APPEND_SQL = """
WITH mark AS (
    SELECT max(extracted_at) AS high_water_mark FROM weather_polls
    WHERE 2 * epoch_us(run_at) < (SELECT epoch_us(min(run_at)) + epoch_us(max(run_at)) FROM weather_polls)
)
SELECT poll_id, zip, extracted_at, high_water_mark FROM weather_polls, mark
WHERE high_water_mark IS NULL OR extracted_at > high_water_mark
"""

INGEST_LIVE_WEATHER_SQL = f"""
SELECT poll_id, _pk, zip, lat, lon, id, {json_field("name", "VARCHAR")} AS name, dt, extracted_at
FROM {polls_after_watermark(f"{GOOD_POLLS} JOIN {LOCATIONS} USING (zip)")}
"""

BACKFILL_LATE_POLLS_SQL = f"""
SELECT _pk, poll_id, zip, extracted_at, run_at FROM {GOOD_POLLS} ANTI JOIN {polls_after_watermark(GOOD_POLLS)} USING (_pk)
QUALIFY poll_id = min(poll_id) OVER (PARTITION BY _pk)
"""
