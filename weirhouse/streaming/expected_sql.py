"""DuckDB SQL for the expected contents of each stream's target table after all input has been processed."""

from weirhouse import schemas
from weirhouse.functions.expected_sql import utc_time, wall_time
from weirhouse.sources.expected_sql import (
    GOOD_POLLS,
    LAB_VALUES,
    PARSED_POLLS,
    json_field,
    polls_after_watermark,
    upload_records_sql,
)

_TEMP_K = json_field("main.temp", "DOUBLE")

STREAM_LIVE_WEATHER_LOAD_SQL = f"""
SELECT poll_id, _pk, zip, id, dt, extracted_at, run_at FROM {polls_after_watermark(GOOD_POLLS)}
"""

STREAM_NEW_OBSERVATIONS_SQL = f"""
SELECT zip, {utc_time("dt")} AS observed_at, poll_id, run_at, {_TEMP_K} AS temp_k
FROM {GOOD_POLLS} WHERE run_at <= observed_at + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY zip, dt ORDER BY run_at, poll_id) = 1
"""

STREAM_HOURLY_WEATHER_SQL = f"""
SELECT zip, date_trunc('hour', extracted_at) AS hour_start, count(*) AS polls,
    min({_TEMP_K}) AS min_temp_k, avg({_TEMP_K}) AS mean_temp_k, max({_TEMP_K}) AS max_temp_k,
    max({json_field("wind.speed", "DOUBLE")}) AS max_wind_speed
FROM {GOOD_POLLS} WHERE run_at <= extracted_at + INTERVAL 2 HOUR GROUP BY ALL
"""

STREAM_CURRENT_CONDITIONS_SQL = f"""
SELECT zip, poll_id, {utc_time("dt")} AS observed_at, {json_field("name", "VARCHAR")} AS city_name, {_TEMP_K} AS temp_k,
    {json_field("main.humidity", "INT")} AS humidity, {json_field("weather[0].main", "VARCHAR")} AS condition_main
FROM {GOOD_POLLS} WHERE dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zip ORDER BY dt DESC, extracted_at DESC, poll_id DESC) = 1
"""

STREAM_POLL_OUTAGES_SQL = f"""
WITH ups AS (
    SELECT zip, run_at AS last_up, lead(run_at) OVER (PARTITION BY zip ORDER BY run_at) AS next_up
    FROM (SELECT DISTINCT zip, run_at FROM {PARSED_POLLS} WHERE is_good)
)
SELECT *, (
    SELECT count(*) FROM weather_polls p WHERE p.zip = ups.zip AND p.run_at > last_up AND p.run_at < next_up
) AS failed_polls
FROM ups WHERE next_up > last_up + INTERVAL 15 MINUTE
"""

STREAM_LAB_ALERTS_SQL = f"""
SELECT station_id, sample_code, parameter,
    CASE WHEN units IN ('mg/L', 'mg/l') THEN amount
        WHEN units IN ('ug/L', 'µg/L') THEN amount / 1000 END AS amount_mg_l,
    bound::DOUBLE AS limit_mg_l, entries IS NOT NULL AS registered, register_county
FROM {LAB_VALUES}
JOIN (VALUES ('Nitrate', 10), ('Arsenic', 0.01), ('Lead', 0.015), ('Selenium', 0.05)) limits (parameter, bound)
    USING (parameter)
LEFT JOIN (SELECT station_id, count(*) AS entries, max(county_name) AS register_county FROM stations GROUP BY ALL)
    USING (station_id)
WHERE amount_mg_l > limit_mg_l
"""

STREAM_CSV_UPLOADS_SQL = f"""
SELECT parameter, count(*) AS records, count(DISTINCT upload_id) AS uploads,
    min({wall_time("sample_date")}) AS first_sample, max({wall_time("sample_date")}) AS last_sample
FROM {upload_records_sql("lab_results", schemas.LAB_RESULTS)} GROUP BY parameter
"""
