"""Staging models. Each selects, casts and renames the columns of one raw table, and is stored as a view.

Extra raw columns are ignored and a missing column is an error. A value that cannot be cast fails any query that
reads it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from weirhouse import tuning
from weirhouse.functions import casts, times
from weirhouse.functions.sql import to_select_list, identifier, literal
from weirhouse.schemas import STATION_COLUMNS, UTILITY_MEASURES, Columns
from weirhouse.sinks.database import DatabaseTable
from weirhouse.warehouse import Warehouse

# Default location labels for weather rows.
CITY = "Richmond"
STATE = "Ca"

# Salt buckets that spread one hour's join over up to this many tasks: one per bit of a 64-bit mask.
_NUM_BUCKETS = 64

_STATION_TYPES = {**STATION_COLUMNS, "station_id": "string"}
_COVERAGE_TYPES = {
    "sample_count": "int",
    "sample_date_min": "timestamp_ntz",
    "sample_date_max": "timestamp_ntz",
}
_UTC_TIME = casts.require_converted(
    "dt_iso", times.parse_timestamp_ignoring_zone("dt_iso"), "timestamp_ntz"
)
_LOCAL_TIME = times.utc_to_local(_UTC_TIME)


@dataclass(frozen=True)
class RawRelation:
    """A raw table's name and schema. Loaders may infer the schema, so casts start from the actual column types."""

    name: str
    columns: Columns
    row_number: str = "_metadata.row_index"
    """SQL expression for a number that distinguishes rows and is deterministic across scans."""

    def convert(self, column: str, target_type: str) -> str:
        """Return the SQL expression that casts a raw column to ``target_type``."""
        if column not in self.columns:
            raise ValueError(f"{self.name} has no column {column}")
        return casts.convert(column, self.columns[column], target_type)

    def typed(self, **target_types: str) -> dict[str, str]:
        """Return cast expressions for several columns, keyed by their original names."""
        return {
            column: self.convert(column, target_type)
            for column, target_type in target_types.items()
        }

    def select(self, columns: dict[str, str]) -> str:
        """Build the query that selects ``columns`` from the raw table."""
        return f"SELECT {', '.join(to_select_list(columns))} FROM {self.name}"


def sector_consumption(raw: RawRelation) -> str:
    """Stage the sector feed that has only month names. Its ``year`` column is an arbitrary date in that year."""
    year_date = raw.convert("year", "date")
    return raw.select(
        {
            "month_date": times.parse_named_month_start(
                raw.convert("month", "string"), year_date
            ),
            **raw.typed(sector="string", month="string"),
            "year_date": year_date,
            **raw.typed(water_consumption_mgd="double"),
        }
    )


def water_consumption(raw: RawRelation) -> str:
    """Stage the sector feed that supplies its own month dates."""
    return raw.select(
        raw.typed(
            sector="string",
            month="string",
            month_transform="smallint",
            year="smallint",
            water_consumption_mgd="double",
            month_and_year_date="date",
        )
    )


def single_family_consumption(raw: RawRelation) -> str:
    """Stage monthly water consumption of single-family homes."""
    return raw.select(
        raw.typed(
            month="string",
            month_number="smallint",
            year="smallint",
            quantity_avg_mm_gal_day="double",
            full_date="date",
        )
    )


def multi_family_consumption(raw: RawRelation) -> str:
    """Monthly water use of multi-family homes. The catalogue calls the month's number ``month number #``."""
    return raw.select(
        {
            **raw.typed(month="string"),
            "month_number": raw.convert("month_number_", "smallint"),
            **raw.typed(
                year="smallint", avg_mm_gal_water_day="double", full_date="date"
            ),
        }
    )


def municipal_utility_usage(raw: RawRelation) -> str:
    """Stage monthly utility bills, rounding all usage and cost measures to integers."""
    measures = raw.typed(**dict.fromkeys(UTILITY_MEASURES, "int"))
    return raw.select({"month_date": raw.convert("month", "date"), **measures})


def quality_stations(raw: RawRelation) -> str:
    """Stage the monitoring station register, including the publisher's sample counts and date ranges."""
    return raw.select(raw.typed(**_STATION_TYPES, **_COVERAGE_TYPES))


def quality_period_of_record(raw: RawRelation) -> str:
    """Stage the published coverage for each station and parameter."""
    return raw.select(
        raw.typed(**_STATION_TYPES, parameter="string", **_COVERAGE_TYPES)
    )


def quality_field_results(raw: RawRelation) -> str:
    """Stage field measurements."""
    return raw.select(
        raw.typed(
            **_STATION_TYPES,
            sample_code="string",
            sample_date="timestamp_ntz",
            sample_depth="double",
            sample_depth_units="string",
            anl_data_type="string",
            parameter="string",
            fdr_result="double",
            fdr_text_result="string",
            fdr_date_result="timestamp_ntz",
            fdr_reporting_limit="double",
            uns_name="string",
            mth_name="string",
            fdr_footnote="string",
        )
    )


def quality_lab_results(raw: RawRelation) -> str:
    """Stage lab results. ``result`` stays a string because it may be a non-detect or a free-text remark."""
    return raw.select(lab_result_columns(raw))


def lab_result_columns(raw: RawRelation) -> dict[str, str]:
    """Return the column expressions of ``quality_lab_results``, for jobs that cast only part of the raw table."""
    return raw.typed(
        **_STATION_TYPES,
        sample_code="string",
        sample_date="timestamp_ntz",
        sample_depth="string",
        sample_depth_units="string",
        parameter="string",
        result="string",
        reporting_limit="string",
        units="string",
        method_name="string",
    )


def weather_5min(raw: RawRelation, state: str = STATE) -> str:
    """Stage live observations, parsing the six nested fields as JSON. Duplicate JSON keys keep their last value."""
    return raw.select(
        {
            **raw.typed(_pk="string"),
            "extracted_at_local": raw.convert("extracted_at", "timestamp_ntz"),
            **raw.typed(id="string"),
            "city_name": raw.convert("name", "string"),
            "state_name": literal(state),
            **raw.typed(timezone="string", cod="int"),
            "coordinates": raw.convert("coord", "variant"),
            **raw.typed(
                weather="variant", base="string", main="variant", visibility="string"
            ),
            **raw.typed(wind="variant", clouds="variant", dt="string", sys="variant"),
        }
    )


def weather_hourly_row_for_row(
    raw: RawRelation, city: str = CITY, state: str = STATE
) -> str:
    """Stage hourly weather history with local time, one output row per raw row."""
    return raw.select({**_hourly_columns(raw, city, state), "date_pst": _LOCAL_TIME})


def weather_hourly(raw: RawRelation, city: str = CITY, state: str = STATE) -> str:
    """Stage hourly weather history, pairing each row with the local time of every row for the same location and hour.

    As in a self-join, n rows that share an hour fan out to n squared. Rows with a null ``dt`` are dropped, though their
    timestamp must still parse. Reports on the mart rely on these row counts. To avoid a full self-join, the few hours
    with multiple rows are counted from a narrow projection, and each of their rows is replicated that many times.
    """
    select_list = ", ".join(to_select_list(_hourly_columns(raw, city, state)))
    return f"""
        WITH timed AS (SELECT *, int(pmod({raw.row_number}, {_NUM_BUCKETS})) AS lane FROM {raw.name}),
        stamps AS (
            SELECT dt, lat, lon, dt_iso, count(*) AS copies, bit_or(shiftleft(1L, lane)) AS lanes
            FROM timed WHERE dt IS NOT NULL GROUP BY dt, lat, lon, dt_iso
        ),
        hours AS (
            SELECT *, sum(copies) OVER same_hour AS hour_rows, bit_or(lanes) OVER same_hour AS hour_lanes
            FROM stamps WINDOW same_hour AS (PARTITION BY dt, lat, lon)
        ),
        partners AS (
            SELECT dt, lat, lon, {_LOCAL_TIME} AS partner_time, copies,
                explode(filter(sequence(0, {_NUM_BUCKETS - 1}), bit -> bit_get(hour_lanes, bit) = 1)) AS lane
            FROM hours WHERE hour_rows > 1
        ),
        paired AS (
            SELECT t.*, partner_time, copies FROM timed t
            LEFT JOIN partners p ON t.dt = p.dt AND t.lane = p.lane AND t.lat <=> p.lat AND t.lon <=> p.lon
        ),
        typed AS (
            SELECT {select_list}, IF(copies IS NULL, {_LOCAL_TIME}, partner_time) AS date_pst, nvl(copies, 1) AS copies
            FROM paired WHERE dt IS NOT NULL OR (dt_iso IS NOT NULL AND {_UTC_TIME} IS NULL)
        )
        SELECT * EXCEPT (copies, copy) FROM typed LATERAL VIEW explode(array_repeat(true, int(copies))) AS copy
    """


def _hourly_columns(raw: RawRelation, city: str, state: str) -> dict[str, str]:
    return {
        "_pk": raw.convert("dt", "string"),
        "date_utc": _UTC_TIME,
        **raw.typed(timezone="string"),
        "city_name": literal(city),
        "state_name": literal(state),
        "latitude": raw.convert("lat", "string"),
        "longitude": raw.convert("lon", "string"),
        "temperature_fahrenheit": raw.convert("temp", "float"),
        **raw.typed(visibility="string", dew_point="float"),
        "feels_like_f": raw.convert("feels_like", "float"),
        "temp_min_f": raw.convert("temp_min", "float"),
        "temp_max_f": raw.convert("temp_max", "float"),
        **raw.typed(
            pressure="int", sea_level="double", grnd_level="double", humidity="int"
        ),
        **raw.typed(wind_speed="float", wind_deg="int", wind_gust="float"),
        **raw.typed(
            rain_1h="float",
            rain_3h="float",
            snow_1h="float",
            snow_3h="float",
            clouds_all="bigint",
        ),
        **raw.typed(
            weather_id="string",
            weather_main="string",
            weather_description="string",
            weather_icon="string",
        ),
    }


MODELS: dict[str, tuple[str, Callable[..., str]]] = {
    "stg_weather_5min": ("weather_5min", weather_5min),
    "stg_weather_hourly": ("weather_history", weather_hourly),
    "stg_sector_consumption": ("sector_feed_named", sector_consumption),
    "stg_water_consumption": ("sector_feed_dated", water_consumption),
    "stg_single_family_consumption": ("single_family", single_family_consumption),
    "stg_multi_family_consumption": ("multi_family", multi_family_consumption),
    "stg_municipal_utility_usage": ("utility_usage", municipal_utility_usage),
    "stg_quality_stations": ("stations", quality_stations),
    "stg_quality_field_results": ("field_results", quality_field_results),
    "stg_quality_lab_results": ("lab_results", quality_lab_results),
    "stg_quality_period_of_record": ("period_of_record", quality_period_of_record),
}
"""Maps each view in a full build to its raw source table and model function."""

ALL_MODELS = {
    **MODELS,
    "stg_weather_hourly_row_for_row": ("weather_history", weather_hourly_row_for_row),
}
"""``MODELS`` plus the views that are published only on request."""


def source_of(view: str) -> str:
    """Return the name of a view's raw source table."""
    return ALL_MODELS[view][0]


def publish(warehouse: Warehouse, view: str, **labels: str) -> DataFrame:
    """Create or replace a staging view and return its rows. Weather views take ``city`` and ``state`` labels."""
    source, model = ALL_MODELS[view]
    table = warehouse.raw(source)
    with tuning.tune_for_views(warehouse.spark):
        warehouse.publish_view(
            view, model(RawRelation(table.name, table.columns()), **labels)
        )
    return warehouse.staged(view)


def publish_from_database(
    source: DatabaseTable,
    view: str,
    prefix: str = "",
    partition_column: str | None = None,
    **labels: str,
) -> DataFrame:
    """Publish a staging view named ``prefix + view`` over a raw table in an external database, and return its rows.

    The view is created in ``global_temp`` and lasts for the application. A persistent view would store the database
    credentials in the catalog, and session-scoped views are listed among the relations of every schema.
    """
    df = source.read(partition_column)
    raw_view = identifier(f"{prefix}{view}_source")
    stg_view = identifier(prefix + view)
    schema = identifier(source.spark.conf.get("spark.sql.globalTempDatabase"))
    df.createOrReplaceGlobalTempView(raw_view)
    query = ALL_MODELS[view][1](
        RawRelation(f"{schema}.{raw_view}", dict(df.dtypes), row_number="xxhash64(*)"),
        **labels,
    )
    with tuning.tune_for_views(source.spark):
        source.spark.sql(
            f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {stg_view} AS {query}"
        )
    return source.spark.table(f"{schema}.{stg_view}")
