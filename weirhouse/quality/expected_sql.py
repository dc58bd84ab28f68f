"""DuckDB reference queries that define the expected results of the quality checks."""

from weirhouse.analytics.expected_sql import FEED_VALUES, SAMPLE_MINERAL_TABLE_SQL
from weirhouse.functions.expected_sql import (
    infer_type,
    parse_integer,
    parse_named_month_start,
    number,
    utc_time,
    wall_time,
)
from weirhouse.functions.times import MONTH_NAMES
from weirhouse.schemas import RAW_TABLES
from weirhouse.sources.expected_sql import (
    CSV_CELLS,
    CSV_HEADERS,
    GOOD_POLLS,
    PARSED_POLLS,
)

RUN_DATA_CHECKS_SQL = """
SELECT *, failures = 0 AS passed
FROM (
    VALUES
        ('stg_quality_stations', 'station_id', 'not_null', (SELECT count(*) - count(station_id) FROM stations)),
        ('stg_quality_stations', 'station_name', 'not_null', (SELECT count(*) - count(station_name) FROM stations)),
        ('example_literal_rows', 'id', 'not_null', 1),
        ('example_literal_rows', 'id', 'unique', 0),
        ('example_filtered_rows', 'id', 'not_null', 0),
        ('example_filtered_rows', 'id', 'unique', 0)
) outcomes (model, column_name, check_name, failures)
"""

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS null_rows, null_rows = 0 AS passed FROM {table}"""
    for table in ("stations", "lab_results", "field_results", "period_of_record")
    for column in RAW_TABLES[table]
)

CHECK_UNIQUE_SQL = f"""
SELECT check_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'station_id' AS check_name, station_id::VARCHAR AS key_value FROM stations
    UNION ALL SELECT 'station_number', station_number FROM stations
    UNION ALL SELECT 'hourly_pk', dt::VARCHAR FROM weather_history
    UNION ALL SELECT 'live_pk', _pk FROM {GOOD_POLLS}
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

VALIDATE_FIELD_UPLOADS_SQL = f"""
SELECT upload_id, record_no, column_name, value AS bad_value FROM {CSV_CELLS}
WHERE dataset = 'field_results' AND value IS NOT NULL AND CASE
    WHEN column_name = 'station_id' THEN {parse_integer("value")} IS NULL
    WHEN column_name IN ('latitude', 'longitude', 'sample_depth', 'fdr_result', 'fdr_reporting_limit')
        THEN {number("value")} IS NULL
    WHEN column_name IN ('sample_date', 'fdr_date_result') THEN {wall_time("value")} IS NULL
END
"""

CSV_SCHEMA_DRIFT_SQL = f"""
WITH cells AS (SELECT * FROM {CSV_CELLS} WHERE upload_id NOT IN (SELECT upload_id FROM {CSV_HEADERS} WHERE collides)),
in_dataset AS (SELECT dataset, column_name, {infer_type("value")} AS dataset_type FROM cells GROUP BY ALL),
in_file AS (SELECT upload_id, column_name, {infer_type("value")} AS own_type FROM cells GROUP BY ALL)
SELECT upload_id, dataset, column_name, coalesce(own_type, 'absent') AS file_type, dataset_type
FROM (SELECT DISTINCT upload_id, dataset FROM cells)
JOIN in_dataset USING (dataset) LEFT JOIN in_file USING (upload_id, column_name)
WHERE file_type != dataset_type
"""

ORPHAN_STATION_RESULTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, station_id, count(*) AS row_count, count(DISTINCT parameter) AS parameters
        FROM {table} ANTI JOIN stations USING (station_id) GROUP BY station_id"""
    for table in ("lab_results", "field_results", "period_of_record")
)


def _coverage_differences_sql(
    results_table: str, published_table: str, *keys: str
) -> str:
    key_list = ", ".join(keys)
    return f"""
    WITH found AS (
        SELECT {key_list}, true AS is_found, count(DISTINCT sample_code) AS found_count,
            min({wall_time("sample_date")}) AS found_first, max({wall_time("sample_date")}) AS found_last
        FROM {results_table} GROUP BY {key_list}
    ),
    listed AS (
        SELECT {key_list}, true AS is_listed, max(sample_count) AS listed_count,
            min({wall_time("sample_date_min")}) AS listed_first, max({wall_time("sample_date_max")}) AS listed_last
        FROM {published_table} GROUP BY {key_list}
    )
    SELECT {key_list},
        CASE WHEN is_listed IS NULL THEN 'not_listed' WHEN is_found IS NULL THEN 'no_results'
            ELSE 'differs' END AS issue,
        found_count, found_first, found_last, listed_count, listed_first, listed_last
    FROM found FULL JOIN listed USING ({key_list})
    WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
        AND (is_found, found_count, found_first, found_last)
            IS DISTINCT FROM (is_listed, listed_count, listed_first, listed_last)
    """


RECONCILE_PERIOD_OF_RECORD_SQL = _coverage_differences_sql(
    "lab_results", "period_of_record", "station_id", "parameter"
)

RECONCILE_STATION_REGISTER_SQL = _coverage_differences_sql(
    "(FROM lab_results UNION ALL BY NAME FROM field_results)", "stations", "station_id"
)

SAMPLE_ION_BALANCE_SQL = f"""
SELECT station_id, sample_code, sample_time,
    calcium / 20.04 + magnesium / 12.15 + sodium / 22.99 + potassium / 39.10 AS cations,
    chloride / 35.45 + sulfate / 48.03 + alkalinity / 50.04 AS anions,
    100 * (cations - anions) / nullif(cations + anions, 0) AS error_percent, abs(error_percent) <= 5 AS balanced
FROM ({SAMPLE_MINERAL_TABLE_SQL}) WHERE minerals = 7
"""

CONFLICTING_LAB_RESULTS_SQL = """
SELECT station_id, sample_code, parameter, count(*) AS row_count, count(DISTINCT lab_results) AS distinct_rows,
    count(DISTINCT (result, units)) AS distinct_results,
    CASE WHEN distinct_rows = 1 THEN 'repeat' WHEN distinct_results > 1 THEN 'conflict' ELSE 'variant' END AS kind
FROM lab_results WHERE station_id IS NOT NULL AND sample_code IS NOT NULL AND parameter IS NOT NULL
GROUP BY station_id, sample_code, parameter HAVING count(*) > 1
"""

CONSUMPTION_FEED_CONFLICTS_SQL = f"""
SELECT sector, month_date, count(DISTINCT mgd) AS distinct_values,
    min(mgd) FILTER (feed = 'named') AS named_min, max(mgd) FILTER (feed = 'named') AS named_max,
    min(mgd) FILTER (feed = 'dated') AS dated_min, max(mgd) FILTER (feed = 'dated') AS dated_max
FROM {FEED_VALUES} GROUP BY sector, month_date HAVING distinct_values > 1
"""

UNDATED_CONSUMPTION_SQL = f"""
SELECT month, if(month IN {MONTH_NAMES}, 'year', 'month_name') AS reason, count(*) AS row_count,
    count(DISTINCT sector) AS sectors
FROM sector_feed_named WHERE {parse_named_month_start("month", "year")} IS NULL GROUP BY ALL
"""

SOURCE_FRESHNESS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER ({column} IS NULL) AS undated_rows,
        count(*) FILTER ({column} IS NOT NULL AND {parse_time(column)} IS NULL) AS unreadable_rows,
        min({parse_time(column)}) AS earliest, max({parse_time(column)}) AS latest FROM {table}"""
    for table, column, parse_time in (
        ("lab_results", "sample_date", wall_time),
        ("field_results", "sample_date", wall_time),
        ("weather_history", "dt", utc_time),
        ("weather_polls", "extracted_at", str),
        ("sector_feed_named", "year", wall_time),
        ("sector_feed_dated", "month_and_year_date", wall_time),
        ("utility_usage", "month", wall_time),
    )
)

POLL_HEALTH_DAILY_SQL = f"""
SELECT zip, run_at::DATE AS run_date, count(*) AS deliveries, count(*) FILTER (is_good) AS good,
    count(*) FILTER (status = 200 AND NOT is_good) AS bad_answers, count(*) FILTER (status IS NULL) AS timeouts,
    count(*) FILTER (status != 200) AS http_errors, count(*) FILTER (is_good AND extracted_at < run_at) AS late,
    count(DISTINCT run_at) AS runs, count(DISTINCT dt) FILTER (is_good) AS observations
FROM {PARSED_POLLS} GROUP BY ALL
"""
