"""DuckDB reference queries that define the expected contents of the staging views and marts."""

from weirhouse import schemas
from weirhouse.functions.expected_sql import (
    local_time,
    parse_named_month_start,
    format_double,
    wall_time,
)
from weirhouse.sources.expected_sql import (
    GOOD_POLLS,
    catalog_records_sql,
    upload_records_sql,
)

STG_SECTOR_CONSUMPTION_SQL = f"""
SELECT {parse_named_month_start("month", "year")} AS month_date, sector, month, {wall_time("year")}::DATE AS year_date,
    water_consumption_mgd
FROM sector_feed_named
"""

STG_WATER_CONSUMPTION_SQL = f"""
SELECT * REPLACE (
    month_transform::SMALLINT AS month_transform, year::SMALLINT AS year,
    {wall_time("month_and_year_date")}::DATE AS month_and_year_date
)
FROM sector_feed_dated
"""

STG_SINGLE_FAMILY_CONSUMPTION_SQL = f"""
SELECT month, month_number::SMALLINT AS month_number, year::SMALLINT AS year, quantity_avg_mm_gal_day,
    {wall_time("full_date")}::DATE AS full_date
FROM {catalog_records_sql("single_family", schemas.SINGLE_FAMILY)}
"""

STG_MULTI_FAMILY_CONSUMPTION_SQL = f"""
SELECT month, month_number_::SMALLINT AS month_number, year::SMALLINT AS year, avg_mm_gal_water_day,
    {wall_time("full_date")}::DATE AS full_date
FROM {catalog_records_sql("multi_family", schemas.MULTI_FAMILY)}
"""

STG_MUNICIPAL_UTILITY_USAGE_SQL = f"""
SELECT {wall_time("month")}::DATE AS month_date,
    {", ".join(f"round_even({name}, 0)::INT AS {name}" for name in schemas.UTILITY_MEASURES)}
FROM utility_usage
"""

_TYPED_COVERAGE = f"""* REPLACE (
    station_id::VARCHAR AS station_id, sample_count::INT AS sample_count,
    {wall_time("sample_date_min")} AS sample_date_min, {wall_time("sample_date_max")} AS sample_date_max
)"""

STG_QUALITY_STATIONS_SQL = f"SELECT {_TYPED_COVERAGE} FROM stations"

STG_QUALITY_PERIOD_OF_RECORD_SQL = f"SELECT {_TYPED_COVERAGE} FROM period_of_record"

STG_QUALITY_FIELD_RESULTS_SQL = f"""
SELECT * REPLACE (
    station_id::VARCHAR AS station_id, {wall_time("sample_date")} AS sample_date,
    {wall_time("fdr_date_result")} AS fdr_date_result
)
FROM field_results
"""

STG_QUALITY_LAB_RESULTS_SQL = f"""
SELECT * REPLACE (
    station_id::VARCHAR AS station_id, {wall_time("sample_date")} AS sample_date,
    {format_double("sample_depth")} AS sample_depth, {format_double("reporting_limit")} AS reporting_limit
)
FROM lab_results
"""

_DATE_UTC = wall_time(r"regexp_replace(trim(left(dt_iso, -3)), ' [+-]\d{4}$', '')")

STG_WEATHER_HOURLY_ROW_FOR_ROW_SQL = f"""
SELECT dt::VARCHAR AS _pk, {_DATE_UTC} AS date_utc, timezone::VARCHAR AS timezone,
    'Richmond' AS city_name, 'Ca' AS state_name,
    {format_double("lat")} AS latitude, {format_double("lon")} AS longitude,
    "temp"::REAL AS temperature_fahrenheit, {format_double("visibility")} AS visibility, dew_point::REAL AS dew_point,
    feels_like::REAL AS feels_like_f, temp_min::REAL AS temp_min_f, temp_max::REAL AS temp_max_f,
    pressure::INT AS pressure, sea_level, grnd_level, humidity::INT AS humidity,
    wind_speed::REAL AS wind_speed, wind_deg::INT AS wind_deg, wind_gust::REAL AS wind_gust,
    rain_1h::REAL AS rain_1h, rain_3h::REAL AS rain_3h, snow_1h::REAL AS snow_1h, snow_3h::REAL AS snow_3h,
    clouds_all, weather_id::VARCHAR AS weather_id, weather_main, weather_description, weather_icon,
    {local_time("date_utc")} AS date_pst
FROM weather_history
"""

STG_WEATHER_HOURLY_SQL = f"""
WITH typed AS ({STG_WEATHER_HOURLY_ROW_FOR_ROW_SQL})
SELECT own.* REPLACE (partner.date_pst AS date_pst)
FROM typed own JOIN typed partner ON own._pk = partner._pk
    AND own.latitude IS NOT DISTINCT FROM partner.latitude AND own.longitude IS NOT DISTINCT FROM partner.longitude
"""

FACT_WEATHER_HOURLY_SQL = STG_WEATHER_HOURLY_SQL

FACT_WATER_QUALITY_SQL = STG_QUALITY_LAB_RESULTS_SQL

FACT_MUNICIPAL_UTILITY_USAGE_SQL = STG_MUNICIPAL_UTILITY_USAGE_SQL

PUBLISH_MART_TO_DATABASE_SQL = FACT_MUNICIPAL_UTILITY_USAGE_SQL


def _consumption_sql(named_feed: str, dated_feed: str) -> str:
    return f"""
        SELECT sector, month, water_consumption_mgd, {parse_named_month_start("month", "year")} AS month_date
        FROM {named_feed}
        UNION
        SELECT sector, month, water_consumption_mgd, {wall_time("month_and_year_date")}::DATE FROM {dated_feed}
    """


FACT_WATER_CONSUMPTION_SQL = _consumption_sql("sector_feed_named", "sector_feed_dated")

CATALOG_TO_CONSUMPTION_MART_SQL = _consumption_sql(
    catalog_records_sql("sector_feed_named", schemas.SECTOR_FEED_NAMED),
    catalog_records_sql("sector_feed_dated", schemas.SECTOR_FEED_DATED),
)

DIM_CALENDAR_SQL = """
SELECT md5(d::VARCHAR) AS _pk, d AS calendar_date, month(d)::INT AS month, year(d)::INT AS year, day(d)::INT AS day,
    make_date(year(d), month(d), 1) AS month_date, rpad(monthname(d), 9, ' ') AS month_name,
    dayofyear(d)::INT AS day_of_year, dayofweek(d)::INT AS day_of_week, rpad(dayname(d), 9, ' ') AS day_name,
    quarter(d)::INT AS quarter, d - isodow(d)::INT + 1 AS week_start, d - isodow(d)::INT + 7 AS week_end
FROM (
    SELECT unnest(
        generate_series(TIMESTAMP '2010-01-01', greatest(max(run_at), TIMESTAMP '2010-01-01'), INTERVAL 1 DAY)
    )::DATE AS d
    FROM weather_polls
)
"""

_RELATIONS = {
    ("staging", "stg_weather_5min"): GOOD_POLLS,
    ("staging", "stg_weather_hourly"): STG_WEATHER_HOURLY_SQL,
    ("staging", "stg_sector_consumption"): STG_SECTOR_CONSUMPTION_SQL,
    ("staging", "stg_water_consumption"): STG_WATER_CONSUMPTION_SQL,
    ("staging", "stg_single_family_consumption"): STG_SINGLE_FAMILY_CONSUMPTION_SQL,
    ("staging", "stg_multi_family_consumption"): STG_MULTI_FAMILY_CONSUMPTION_SQL,
    ("staging", "stg_municipal_utility_usage"): STG_MUNICIPAL_UTILITY_USAGE_SQL,
    ("staging", "stg_quality_stations"): STG_QUALITY_STATIONS_SQL,
    ("staging", "stg_quality_field_results"): STG_QUALITY_FIELD_RESULTS_SQL,
    ("staging", "stg_quality_lab_results"): STG_QUALITY_LAB_RESULTS_SQL,
    ("staging", "stg_quality_period_of_record"): STG_QUALITY_PERIOD_OF_RECORD_SQL,
    ("marts", "calendar"): DIM_CALENDAR_SQL,
    ("marts", "general_water_consumption"): FACT_WATER_CONSUMPTION_SQL,
    ("marts", "municipal_family_utility_usage"): FACT_MUNICIPAL_UTILITY_USAGE_SQL,
    ("marts", "water_quality_lab_results"): FACT_WATER_QUALITY_SQL,
    ("marts", "weather_hourly"): FACT_WEATHER_HOURLY_SQL,
}

BUILD_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{layer}' AS layer, '{name}' AS relation_name, count(*) AS row_count FROM ({query})"
    for (layer, name), query in _RELATIONS.items()
)

REFRESH_QUALITY_MART_YEARS_SQL = f"""
SELECT year({wall_time("sample_date")})::INT AS sample_year, count(*) FILTER (is_new) AS rows_added,
    count(*) AS row_count, count(DISTINCT station_id) AS stations, max({wall_time("sample_date")}) AS latest_sample,
    bool_or(is_new) AS rewritten
FROM (
    SELECT station_id, sample_date, false AS is_new FROM lab_results
    UNION ALL
    SELECT station_id, sample_date, true FROM {upload_records_sql("lab_results", schemas.LAB_RESULTS)}
)
GROUP BY 1
"""
