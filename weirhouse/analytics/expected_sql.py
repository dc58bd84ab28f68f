"""DuckDB reference queries that define the expected output of each report."""

from weirhouse.functions.expected_sql import (
    distance_km,
    local_time,
    parse_month_start,
    parse_named_month_start,
    non_detect,
    number,
    utc_time,
    wall_time,
)
from weirhouse.functions.keys import SURROGATE_KEY_NULL_PLACEHOLDER
from weirhouse.sources.expected_sql import CATALOG_RECORDS, LAB_VALUES

EXTRACT_PARAMETER_SQL = """
SELECT station_id, county_name, sample_code, sample_date, result, reporting_limit, units
FROM lab_results WHERE parameter = 'Nitrate'
"""

SURROGATE_KEY_SQL = f"""
SELECT station_id, sample_code, parameter, method_name,
    md5(array_to_string(
        [coalesce(part, '{SURROGATE_KEY_NULL_PLACEHOLDER}')
            FOR part IN [station_id::VARCHAR, sample_code, parameter, method_name]],
        '-'
    )) AS _pk,
    count(*) AS row_count
FROM lab_results GROUP BY station_id, sample_code, parameter, method_name
"""

UNIFIED_MEASUREMENTS_SQL = f"""
WITH measured AS (
    SELECT 'lab' AS origin, station_id, sample_code, sample_time, parameter, units, CASE
        WHEN amount IS NOT NULL THEN {{sign: '=', value: amount}}
        WHEN trimmed[1] IN ('<', '>') AND bound IS NOT NULL THEN {{sign: trimmed[1], value: bound}}
        WHEN upper(trimmed) = 'ND' THEN {{sign: '<', value: reporting_limit}}
    END AS reading
    FROM (SELECT *, trim(result, ' ') AS trimmed, {number("trimmed[2:]")} AS bound FROM {LAB_VALUES})
    UNION ALL
    SELECT 'field', station_id, sample_code, {wall_time("sample_date")}, parameter, uns_name,
        CASE WHEN fdr_result IS NOT NULL THEN {{sign: '=', value: fdr_result}} END
    FROM field_results
)
SELECT origin, station_id, sample_code, sample_time, parameter, reading.sign AS qualifier,
    if(units IN ('ug/L', 'µg/L'), reading.value / 1000, reading.value) AS amount,
    if(units IN ('ug/L', 'µg/L', 'mg/l'), 'mg/L', units) AS units
FROM measured
"""

LATEST_LAB_RESULTS_SQL = f"""
SELECT station_id, parameter, sample_time, result, units, sample_code FROM {LAB_VALUES}
WHERE station_id IS NOT NULL AND parameter IS NOT NULL AND result IS NOT NULL AND sample_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, parameter
    ORDER BY sample_time DESC, result DESC, units DESC NULLS LAST, sample_code DESC NULLS LAST
) = 1
"""

_MINERALS = (
    "Calcium",
    "Magnesium",
    "Sodium",
    "Potassium",
    "Chloride",
    "Sulfate",
    "Alkalinity",
)

SAMPLE_MINERAL_TABLE_SQL = f"""
SELECT station_id, sample_code, min(sample_time) AS sample_time,
    {", ".join(f"avg(DISTINCT amount) FILTER (parameter = '{name}') AS {name.lower()}" for name in _MINERALS)},
    count(DISTINCT parameter)::INT AS minerals
FROM {LAB_VALUES}
WHERE station_id IS NOT NULL AND sample_code IS NOT NULL AND lower(units) = 'mg/l' AND amount IS NOT NULL
    AND parameter IN {_MINERALS}
GROUP BY station_id, sample_code
"""

FIELD_LAB_AGREEMENT_SQL = f"""
SELECT *, field_value / lab_value AS field_to_lab
FROM (
    SELECT station_id, sample_code, parameter, units, avg(DISTINCT amount) AS lab_value
    FROM {LAB_VALUES} WHERE amount > 0 GROUP BY ALL
) JOIN (
    SELECT station_id, sample_code, parameter, uns_name AS units, avg(DISTINCT fdr_result) AS field_value
    FROM field_results WHERE fdr_result > 0 GROUP BY ALL
) USING (station_id, sample_code, parameter, units)
"""

COUNTY_PARAMETER_YEARLY_SQL = f"""
SELECT county_name, parameter, units, year(sample_time)::INT AS sample_year, count(*) AS results,
    count(DISTINCT station_id) AS stations, count(*) FILTER ({non_detect("result")}) AS non_detects,
    count(amount) AS measured, min(amount) AS min_value, avg(amount) AS mean_value, median(amount) AS median_value,
    max(amount) AS max_value
FROM {LAB_VALUES} WHERE parameter IS NOT NULL AND sample_time IS NOT NULL GROUP BY ALL
"""

_SERIES_VALUES = f"""(
    SELECT * FROM {LAB_VALUES}
    WHERE station_id IS NOT NULL AND parameter IS NOT NULL AND units IS NOT NULL AND amount IS NOT NULL
)"""

TOP_STATIONS_BY_COUNTY_SQL = f"""
SELECT county_name, parameter, units, (row_number() OVER league)::INT AS station_rank,
    station_id, measured, median_value
FROM (
    SELECT county_name, parameter, units, station_id, count(*) AS measured, quantile_disc(amount, 0.5) AS median_value
    FROM {_SERIES_VALUES} WHERE county_name IS NOT NULL GROUP BY ALL
)
WINDOW league AS (PARTITION BY county_name, parameter, units ORDER BY median_value DESC, station_id)
QUALIFY station_rank <= 5
"""

STATION_TRENDS_SQL = f"""
WITH yearly AS (
    SELECT station_id, parameter, units, year(sample_time)::INT AS y, quantile_disc(amount, 0.5) AS v
    FROM {_SERIES_VALUES} WHERE sample_time IS NOT NULL GROUP BY ALL
)
SELECT station_id, parameter, units, count(DISTINCT a.y)::INT + 1 AS years, min(a.y) AS first_year,
    max(b.y) AS last_year, quantile_disc((b.v - a.v) / (b.y - a.y), 0.5) AS slope_per_year,
    sum(sign(b.v - a.v))::INT AS kendall_s
FROM yearly a JOIN yearly b USING (station_id, parameter, units) WHERE a.y < b.y
GROUP BY station_id, parameter, units HAVING years >= 5
"""

LAB_RESULT_OUTLIERS_SQL = f"""
WITH centred AS (
    SELECT station_id, parameter, units, sample_code, amount, quantile_disc(amount, 0.5) OVER series AS series_median
    FROM {_SERIES_VALUES} WINDOW series AS (PARTITION BY station_id, parameter, units)
    QUALIFY count(*) OVER series >= 10
),
scaled AS (
    SELECT *, quantile_disc(abs(amount - series_median), 0.5) OVER (PARTITION BY station_id, parameter, units)
        AS series_mad
    FROM centred
)
SELECT *, 0.6745 * (amount - series_median) / series_mad AS score FROM scaled WHERE series_mad > 0 AND abs(score) > 3.5
"""

EXCEEDANCE_EPISODES_SQL = f"""
WITH days AS (
    SELECT station_id, sample_time::DATE AS d, max(if({non_detect("result")}, 0, amount)) AS v FROM {LAB_VALUES}
    WHERE parameter = 'Nitrate' AND units = 'mg/L' AND station_id IS NOT NULL AND sample_time IS NOT NULL
    GROUP BY ALL HAVING v IS NOT NULL
),
marked AS (
    SELECT *, count(*) FILTER (v <= 10) OVER in_order AS episode, lead(d) OVER in_order AS next_day
    FROM days WINDOW in_order AS (PARTITION BY station_id ORDER BY d)
)
SELECT station_id, min(d) AS first_day, max(d) AS last_day, count(*) AS sampled_days, max(v) AS peak_value,
    last(next_day ORDER BY d) AS cleared_on
FROM marked WHERE v > 10 GROUP BY station_id, episode
"""

SAMPLING_CALENDAR_ROLLUP_SQL = f"""
WITH sampled AS (SELECT station_id, sample_time::DATE AS sampled_on FROM {LAB_VALUES}),
calendar AS (
    SELECT unnest(
        generate_series(DATE '2010-01-01', greatest(max(sampled_on), DATE '2010-01-01'), INTERVAL 1 DAY)
    )::DATE AS d
    FROM sampled
),
periods AS (
    SELECT d, unnest(['month', 'quarter', 'year', 'all']) AS grain,
        unnest([date_trunc('month', d), date_trunc('quarter', d), date_trunc('year', d), '2010-01-01'])::DATE
            AS period_start
    FROM calendar
)
SELECT grain, period_start, count(DISTINCT d) AS days, count(DISTINCT sampled_on) AS sampled_days,
    count(sampled_on) AS results, count(DISTINCT station_id) AS stations
FROM periods LEFT JOIN sampled ON d = sampled_on GROUP BY ALL
"""

STATION_NAME_HISTORY_SQL = f"""
WITH named AS (
    SELECT station_id, {wall_time("sample_date")} AS t, max(station_name) AS station_name
    FROM (FROM lab_results UNION ALL BY NAME FROM field_results)
    WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND t IS NOT NULL GROUP BY station_id, t
),
changes AS (
    SELECT *, station_name IS DISTINCT FROM lag(station_name) OVER (PARTITION BY station_id ORDER BY t) AS changed
    FROM named
),
versions AS (SELECT *, (sum(changed::INT) OVER (PARTITION BY station_id ORDER BY t))::INT AS version_no FROM changes)
SELECT station_id, version_no, station_name, min(t) AS valid_from,
    lead(min(t)) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to, count(*) AS sample_times
FROM versions GROUP BY station_id, version_no, station_name
"""

_STATION_POSITIONS = """(
    SELECT DISTINCT station_id, latitude, longitude FROM stations
    WHERE station_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)
)"""

STATION_SITE_GROUPS_SQL = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT a.station_id, b.station_id AS neighbour FROM {_STATION_POSITIONS} a JOIN {_STATION_POSITIONS} b
    ON b.latitude BETWEEN a.latitude - 0.001 AND a.latitude + 0.001
    WHERE {distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 0.1
),
reachable AS (
    SELECT station_id, station_id AS member FROM stations WHERE station_id IS NOT NULL
    UNION
    SELECT reachable.station_id, neighbour FROM reachable JOIN links ON member = links.station_id
)
SELECT station_id, min(member) AS site_id, count(*) AS site_size FROM reachable GROUP BY station_id
"""

WEATHER_HOURS = f"""(
    SELECT lat, lon, dt, {local_time(utc_time("dt"))} AS local_time, max("temp") AS temp_f, max(humidity) AS humidity,
        max(rain_1h) AS rain_1h, max(snow_1h) AS snow_1h, max(wind_gust) AS wind_gust
    FROM weather_history WHERE lat IS NOT NULL AND lon IS NOT NULL AND dt IS NOT NULL GROUP BY lat, lon, dt
)"""

WEATHER_DAILY_SQL = f"""
SELECT lat, lon, local_time::DATE AS local_date, count(*)::INT AS hours,
    min(temp_f) AS min_temp_f, avg(temp_f) AS mean_temp_f, max(temp_f) AS max_temp_f,
    sum(coalesce(rain_1h, 0)) AS rain_mm, sum(coalesce(snow_1h, 0)) AS snow_mm,
    if(min_temp_f IS NULL, NULL, greatest(65 - (min_temp_f + max_temp_f) / 2, 0)) AS heating_degrees,
    if(min_temp_f IS NULL, NULL, greatest((min_temp_f + max_temp_f) / 2 - 65, 0)) AS cooling_degrees
FROM {WEATHER_HOURS} GROUP BY lat, lon, local_date
"""

ROLLING_WEATHER_24H_SQL = f"""
SELECT lat, lon, dt, (count(*) OVER past_day)::INT AS hours, sum(coalesce(rain_1h, 0)) OVER past_day AS rain_24h_mm,
    avg(temp_f) OVER past_day AS mean_temp_f, max(wind_gust) OVER past_day AS max_gust
FROM {WEATHER_HOURS} WINDOW past_day AS (PARTITION BY lat, lon ORDER BY dt RANGE 86399 PRECEDING)
"""

RAIN_EVENTS_SQL = f"""
WITH wet AS (
    SELECT *, dt - lag(dt) OVER (PARTITION BY lat, lon ORDER BY dt) AS pause FROM {WEATHER_HOURS} WHERE rain_1h > 0
),
numbered AS (SELECT *, count(*) FILTER (pause > 21600) OVER (PARTITION BY lat, lon ORDER BY dt) AS storm FROM wet)
SELECT lat, lon, {utc_time("min(dt)")} AS started_at, {utc_time("max(dt)")} AS ended_at, count(*)::INT AS wet_hours,
    sum(rain_1h) AS rain_mm, max(rain_1h) AS peak_mm
FROM numbered GROUP BY lat, lon, storm
"""

WEATHER_MISSING_HOURS_SQL = f"""
SELECT lat, lon, {utc_time("dt")} AS last_seen, {utc_time("next_dt")} AS next_seen,
    ceil((next_dt - dt) / 3600)::BIGINT - 1 AS missing_hours
FROM (SELECT *, lead(dt) OVER (PARTITION BY lat, lon ORDER BY dt) AS next_dt FROM {WEATHER_HOURS})
WHERE next_dt - dt > 3600
"""

FILL_TEMPERATURE_GAPS_SQL = f"""
WITH readings AS (SELECT lat, lon, dt, temp_f FROM {WEATHER_HOURS} WHERE temp_f IS NOT NULL AND dt % 3600 = 0),
grid AS (SELECT lat, lon, unnest(generate_series(min(dt), max(dt), 3600)) AS dt FROM readings GROUP BY lat, lon)
SELECT grid.*,
    CASE WHEN a.dt = b.dt THEN a.temp_f
        WHEN b.dt - a.dt <= 21600 THEN a.temp_f + (b.temp_f - a.temp_f) * (grid.dt - a.dt) / (b.dt - a.dt)
    END AS temp_f,
    CASE WHEN a.dt = b.dt THEN 'observed' WHEN b.dt - a.dt <= 21600 THEN 'interpolated' ELSE 'missing' END AS origin
FROM grid
ASOF JOIN readings a ON grid.lat = a.lat AND grid.lon = a.lon AND grid.dt >= a.dt
ASOF JOIN readings b ON grid.lat = b.lat AND grid.lon = b.lon AND grid.dt <= b.dt
"""

TEMPERATURE_ANOMALIES_SQL = f"""
SELECT *, avg(mean_temp_f) OVER alike AS normal_f, (count(*) OVER alike)::INT AS normal_days,
    mean_temp_f - normal_f AS anomaly_f
FROM (
    SELECT lat, lon, local_time::DATE AS local_date, avg(temp_f) AS mean_temp_f
    FROM {WEATHER_HOURS} WHERE temp_f IS NOT NULL GROUP BY ALL
)
WINDOW alike AS (PARTITION BY lat, lon, month(local_date))
"""


def _nearest_location_sql(source_sql: str) -> str:
    return f"""(
        SELECT *, {distance_km("latitude", "longitude", "lat", "lon")} AS distance_km
        FROM (SELECT DISTINCT latitude, longitude FROM {source_sql}), (SELECT DISTINCT lat, lon FROM places)
        QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY distance_km, lat, lon) = 1
    )"""


NEAREST_WEATHER_PLACE_SQL = f"""
WITH places AS (SELECT * FROM weather_history WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT * FROM {_STATION_POSITIONS} JOIN {_nearest_location_sql(_STATION_POSITIONS)} USING (latitude, longitude)
"""

_FIELD_READINGS = f"""(
    SELECT *, {wall_time("sample_date")} AS sample_time FROM field_results
    WHERE sample_time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
        AND (latitude != 0 OR longitude != 0)
)"""

SAMPLES_WITH_WEATHER_SQL = f"""
WITH places AS {WEATHER_HOURS},
visits AS (
    SELECT DISTINCT station_id, sample_time, latitude, longitude, lat, lon
    FROM {_FIELD_READINGS} LEFT JOIN {_nearest_location_sql(_FIELD_READINGS)} USING (latitude, longitude)
    WHERE station_id IS NOT NULL
)
SELECT visits.*, dt, temp_f AS "temp", humidity, rain_1h
FROM visits LEFT JOIN places ON visits.lat = places.lat AND visits.lon = places.lon
    AND local_time BETWEEN sample_time - INTERVAL 3 HOUR AND sample_time
QUALIFY row_number() OVER (PARTITION BY station_id, sample_time, latitude, longitude ORDER BY dt DESC) = 1
"""

TURBIDITY_AFTER_RAIN_SQL = f"""
WITH places AS {WEATHER_HOURS},
readings AS (
    SELECT county_name, fdr_result, (
        SELECT sum(coalesce(rain_1h, 0)) FROM places
        WHERE places.lat = near.lat AND places.lon = near.lon
            AND local_time::DATE BETWEEN sample_time::DATE - 3 AND sample_time::DATE - 1
    ) AS prior_rain
    FROM {_FIELD_READINGS} JOIN {_nearest_location_sql(_FIELD_READINGS)} near USING (latitude, longitude)
    WHERE parameter = 'Turbidity' AND fdr_result >= 0
)
SELECT county_name, prior_rain > 0 AS after_rain, count(*) AS readings, median(fdr_result) AS median_ntu,
    avg(prior_rain) AS mean_prior_rain_mm
FROM readings WHERE prior_rain IS NOT NULL GROUP BY ALL
"""

FEED_VALUES = f"""(
    SELECT * FROM (
        SELECT 'named' AS feed, sector, {parse_named_month_start("month", "year")} AS month_date, water_consumption_mgd AS mgd
        FROM sector_feed_named
        UNION ALL
        SELECT 'dated', sector, {parse_month_start("month_and_year_date")}, water_consumption_mgd FROM sector_feed_dated
    )
    WHERE sector IS NOT NULL AND month_date IS NOT NULL AND mgd IS NOT NULL
)"""

CONSUMPTION_YEAR_OVER_YEAR_SQL = f"""
WITH used AS (SELECT sector, month_date, avg(DISTINCT mgd) AS mgd FROM {FEED_VALUES} GROUP BY ALL),
months AS (
    SELECT sector, unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date
    FROM used GROUP BY sector
),
shifted AS (SELECT sector, (month_date + INTERVAL 1 YEAR)::DATE AS month_date, mgd AS prior_year_mgd FROM used)
SELECT sector, month_date, mgd, mgd * day(last_day(month_date)) AS million_gallons, prior_year_mgd,
    mgd / nullif(prior_year_mgd, 0) AS year_ratio
FROM months LEFT JOIN used USING (sector, month_date) LEFT JOIN shifted USING (sector, month_date)
"""

CONSUMPTION_WEATHER_RESPONSE_SQL = f"""
WITH used AS (SELECT sector, month_date, avg(DISTINCT mgd) AS mgd FROM {FEED_VALUES} WHERE feed = 'dated' GROUP BY ALL),
warmth AS (
    SELECT date_trunc('month', local_time)::DATE AS month_date, favg(temp_f) AS temp_f
    FROM {WEATHER_HOURS} WHERE temp_f IS NOT NULL GROUP BY 1
)
SELECT sector, count(*)::INT AS months, avg(mgd) AS mean_mgd,
    if(min(temp_f) < max(temp_f), regr_slope(mgd, temp_f), NULL) AS mgd_per_degree,
    if(min(temp_f) < max(temp_f) AND min(mgd) < max(mgd), corr(mgd, temp_f), NULL) AS correlation
FROM used JOIN warmth USING (month_date) GROUP BY sector HAVING count(*) >= 3
"""

RESIDENTIAL_USE_COMPARISON_SQL = f"""
WITH used AS (
    SELECT {parse_month_start("record['full_date']")} AS month_date,
        if(dataset = 'single_family', {number("record['quantity_avg_mm_gal_day']")}, NULL) AS single_use,
        if(dataset = 'multi_family', {number("record['avg_mm_gal_water_day']")}, NULL) AS multi_use
    FROM {CATALOG_RECORDS}
)
SELECT month_date, count(single_use) AS single_records, count(multi_use) AS multi_records,
    sum(single_use) AS single_mgd, sum(multi_use) AS multi_mgd,
    single_mgd / nullif(single_mgd + multi_mgd, 0) AS single_share
FROM used WHERE month_date IS NOT NULL AND coalesce(single_use, multi_use) IS NOT NULL GROUP BY month_date
"""

UTILITY_COSTS_YEARLY_SQL = f"""
WITH billed AS (
    SELECT year({wall_time("month")})::INT AS bill_year, unnest(['electricity', 'natural_gas', 'water']) AS utility,
        round_even(unnest([electricity_use_kwh, natural_gas_use_therms, water_use_ccf]), 0) AS used,
        round_even(unnest([electricity_cost, natural_gas_cost, water_cost]), 0) AS paid
    FROM utility_usage
)
SELECT bill_year, utility, count(used + paid) AS bills,
    coalesce(sum(used) FILTER (paid IS NOT NULL), 0)::BIGINT AS total_use,
    coalesce(sum(paid) FILTER (used IS NOT NULL), 0)::BIGINT AS total_cost,
    total_cost / nullif(total_use, 0) AS unit_cost
FROM billed WHERE bill_year IS NOT NULL GROUP BY bill_year, utility
"""
