"""Column names and Spark types of the raw tables."""

Columns = dict[str, str]

STATION_COLUMNS: Columns = {
    "station_id": "bigint",
    "station_name": "string",
    "full_station_name": "string",
    "station_number": "string",
    "station_type": "string",
    "latitude": "double",
    "longitude": "double",
    "county_name": "string",
}

SAMPLE_COLUMNS: Columns = {
    "sample_code": "string",
    "sample_date": "string",
    "sample_depth": "double",
    "sample_depth_units": "string",
}

COVERAGE_COLUMNS: Columns = {
    "sample_count": "bigint",
    "sample_date_min": "string",
    "sample_date_max": "string",
}

STATIONS: Columns = {**STATION_COLUMNS, **COVERAGE_COLUMNS}

PERIOD_OF_RECORD: Columns = {
    **STATION_COLUMNS,
    "parameter": "string",
    **COVERAGE_COLUMNS,
}

LAB_RESULTS: Columns = {
    **STATION_COLUMNS,
    **SAMPLE_COLUMNS,
    "parameter": "string",
    "result": "string",
    "reporting_limit": "double",
    "units": "string",
    "method_name": "string",
}

FIELD_RESULTS: Columns = {
    **STATION_COLUMNS,
    **SAMPLE_COLUMNS,
    "anl_data_type": "string",
    "parameter": "string",
    "fdr_result": "double",
    "fdr_text_result": "string",
    "fdr_date_result": "string",
    "fdr_reporting_limit": "double",
    "uns_name": "string",
    "mth_name": "string",
    "fdr_footnote": "string",
}

WEATHER_HISTORY: Columns = {
    "dt": "bigint",
    "dt_iso": "string",
    "timezone": "bigint",
    "lat": "double",
    "lon": "double",
    "temp": "double",
    "visibility": "double",
    "dew_point": "double",
    "feels_like": "double",
    "temp_min": "double",
    "temp_max": "double",
    "pressure": "bigint",
    "sea_level": "double",
    "grnd_level": "double",
    "humidity": "bigint",
    "wind_speed": "double",
    "wind_deg": "bigint",
    "wind_gust": "double",
    "rain_1h": "double",
    "rain_3h": "double",
    "snow_1h": "double",
    "snow_3h": "double",
    "clouds_all": "bigint",
    "weather_id": "bigint",
    "weather_main": "string",
    "weather_description": "string",
    "weather_icon": "string",
}

WEATHER_POLLS: Columns = {
    "poll_id": "bigint",
    "run_at": "timestamp_ntz",
    "zip": "string",
    "status": "int",
    "extracted_at": "timestamp_ntz",
    "body": "string",
}

# Observations from valid polls, with a surrogate key. The six columns from coord to sys are JSON strings.
WEATHER_5MIN: Columns = {
    "poll_id": "bigint",
    "_pk": "string",
    "zip": "string",
    "lat": "double",
    "lon": "double",
    "run_at": "timestamp_ntz",
    "extracted_at": "timestamp_ntz",
    "id": "bigint",
    "dt": "bigint",
    "name": "string",
    "timezone": "bigint",
    "base": "string",
    "visibility": "double",
    "cod": "int",
    "coord": "string",
    "weather": "string",
    "main": "string",
    "wind": "string",
    "clouds": "string",
    "sys": "string",
    "extracted_on": "date",
}

WEATHER_RESPONSES: Columns = {
    "response_id": "bigint",
    "tick_at": "timestamp_ntz",
    "lat": "double",
    "lon": "double",
    "status": "int",
    "received_at": "timestamp_ntz",
    "body": "string",
}

POSTAL_LOOKUPS: Columns = {"zip": "string", "status": "int", "body": "string"}

SECTOR_FEED_NAMED: Columns = {
    "sector": "string",
    "month": "string",
    "year": "string",
    "water_consumption_mgd": "double",
}

SECTOR_FEED_DATED: Columns = {
    "sector": "string",
    "month": "string",
    "month_transform": "bigint",
    "year": "bigint",
    "water_consumption_mgd": "double",
    "month_and_year_date": "string",
}

SINGLE_FAMILY: Columns = {
    "month": "string",
    "month_number": "bigint",
    "year": "bigint",
    "quantity_avg_mm_gal_day": "double",
    "full_date": "string",
}

MULTI_FAMILY: Columns = {
    "month": "string",
    "month_number_": "bigint",
    "year": "bigint",
    "avg_mm_gal_water_day": "double",
    "full_date": "string",
}

UTILITY_MEASURES = (
    "electricity_use_kwh",
    "electricity_cost",
    "natural_gas_use_therms",
    "natural_gas_cost",
    "water_use_ccf",
    "water_cost",
    "total_utility_cost",
)

UTILITY_USAGE: Columns = {
    "month": "string",
    **dict.fromkeys(UTILITY_MEASURES, "double"),
}

CATALOG_RESPONSES: Columns = {
    "response_id": "bigint",
    "dataset": "string",
    "url": "string",
    "status": "int",
    "body": "string",
}

CSV_UPLOADS: Columns = {
    "upload_id": "bigint",
    "dataset": "string",
    "file_name": "string",
    "uploaded_at": "timestamp_ntz",
    "content": "string",
}

RAW_TABLES: dict[str, Columns] = {
    "stations": STATIONS,
    "period_of_record": PERIOD_OF_RECORD,
    "lab_results": LAB_RESULTS,
    "field_results": FIELD_RESULTS,
    "weather_history": WEATHER_HISTORY,
    "weather_polls": WEATHER_POLLS,
    "weather_responses": WEATHER_RESPONSES,
    "postal_lookups": POSTAL_LOOKUPS,
    "sector_feed_named": SECTOR_FEED_NAMED,
    "sector_feed_dated": SECTOR_FEED_DATED,
    "single_family": SINGLE_FAMILY,
    "multi_family": MULTI_FAMILY,
    "utility_usage": UTILITY_USAGE,
    "catalog_responses": CATALOG_RESPONSES,
    "csv_uploads": CSV_UPLOADS,
}
