"""Weather API source: geocode postal codes, poll for current weather, and parse the JSON responses."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from weirhouse import storage
from weirhouse.functions.keys import observation_key
from weirhouse.functions.sql import (
    to_select_list,
    to_ddl,
    literal,
    timestamp_ntz_literal,
)
from weirhouse.functions.times import utc_from_epoch
from weirhouse.operators.execution import with_columns_evaluated_once
from weirhouse.operators.joins import broadcast_if_small, join_lookup
from weirhouse.schemas import WEATHER_POLLS
from weirhouse.sources.fetch import fetch
from weirhouse.sources.json_records import json_string, with_parsed_json
from weirhouse.sources.tables import read_table
from weirhouse.sources.web import HttpService

TIMEOUT_SECONDS = 5
MAX_ATTEMPTS = 2
API_KEY_ENV_VAR = "WEIRHOUSE_WEATHER_KEY"

# Nested fields that are stored as JSON strings, mapped to their expected opening bracket.
NESTED_FIELD_BRACKETS = {
    "coord": "{",
    "weather": "[",
    "main": "{",
    "wind": "{",
    "clouds": "{",
    "sys": "{",
}

# Detects JSON strings that may start with a bracket (literal or escaped) and could be mistaken for a nested field.
_BRACKET_IN_STRING = " OR ".join(
    f"contains(body, {literal(prefix)})"
    for prefix in ('"[', '"{', '"\\u005', '"\\u007')
)

_POLL_ID_EXPR = "xxhash64(zip, run_at)"
_OBSERVATION_KEY = f"{observation_key('document.id', 'extracted_at')} AS _pk"


class WeatherSource(Protocol):
    """Interface for sources of geocoding and weather responses."""

    def geocode(self, postal_codes: DataFrame) -> DataFrame:
        """Add the geocoder's ``status`` and ``body`` to rows with a distinct ``zip``."""

    def observe(self, locations: DataFrame) -> DataFrame:
        """Return polls for rows with ``zip``, ``lat`` and ``lon``.

        Each poll has its location's columns plus ``poll_id``, ``run_at``, ``status``, ``extracted_at`` and ``body``.
        """


@dataclass(frozen=True)
class RecordedWeatherSource:
    """Replays recorded geocoder responses and weather polls."""

    postal_lookups: DataFrame
    weather_polls: DataFrame

    def geocode(self, postal_codes: DataFrame) -> DataFrame:
        """Look up the recorded response for each postal code; unmatched codes get nulls."""
        return postal_codes.join(self.postal_lookups, "zip", "left")

    def observe(self, locations: DataFrame) -> DataFrame:
        """Return all recorded polls for the locations, across all runs."""
        return join_lookup(self.weather_polls, broadcast_if_small(locations), ["zip"])


@dataclass(frozen=True)
class RecordedResponseSource:
    """Replays recorded geocoder responses, and weather responses keyed by coordinates and tick."""

    postal_lookups: DataFrame
    responses: DataFrame

    def geocode(self, postal_codes: DataFrame) -> DataFrame:
        """Look up the recorded response for each postal code; unmatched codes get nulls."""
        return postal_codes.join(self.postal_lookups, "zip", "left")

    def observe(self, locations: DataFrame) -> DataFrame:
        """Replay each location's response at ``run_at``, retrying like the live client. Unmatched requests time out."""
        join_keys = ["run_at", "lat", "lon"]
        recorded_df = self.responses.withColumnsRenamed(
            {"tick_at": "run_at", "received_at": "extracted_at"}
        )
        attempt_window = Window.partitionBy(*join_keys).orderBy("response_id")
        attempts_df = recorded_df.withColumn(
            "attempt", F.row_number().over(attempt_window)
        ).filter(f"attempt <= {MAX_ATTEMPTS}")
        first_success_order = F.expr("IF(status = 200, attempt, NULL)").asc_nulls_last()
        priority_window = Window.partitionBy(*join_keys).orderBy(
            first_success_order, F.desc("attempt")
        )
        final_attempt_df = attempts_df.withColumn(
            "choice", F.row_number().over(priority_window)
        ).filter("choice = 1")
        polls_df = locations.join(
            final_attempt_df.select(*join_keys, "status", "extracted_at", "body"),
            join_keys,
            "left",
        )
        return polls_df.withColumn("poll_id", F.expr(_POLL_ID_EXPR))


@dataclass(frozen=True)
class LiveWeatherSource:
    """Calls the live API. ``geocoder_url`` is templated on ``{zip}``, ``weather_url`` on ``{lat}`` and ``{lon}``."""

    geocoder_url: str
    weather_url: str
    http: HttpService = HttpService(
        timeout=TIMEOUT_SECONDS, key_variable=API_KEY_ENV_VAR
    )

    def geocode(self, postal_codes: DataFrame) -> DataFrame:
        """Call the geocoder for each postal code."""
        requests = postal_codes.withColumn(
            "url", _render_url_template(self.geocoder_url, zip=F.col("zip"))
        )
        return self._ask(requests).drop("extracted_at")

    def observe(self, locations: DataFrame) -> DataFrame:
        """Poll each location. ``run_at`` defaults to the current time if the column is missing."""
        if "run_at" not in locations.columns:
            locations = locations.withColumn(
                "run_at", F.expr(timestamp_ntz_literal(self.http.clock()))
            )
        coordinates = {
            axis: F.col(axis).cast("decimal(9, 6)") for axis in ("lat", "lon")
        }
        requests = locations.withColumn(
            "url", _render_url_template(self.weather_url, **coordinates)
        )
        return self._ask(requests).withColumn("poll_id", F.expr(_POLL_ID_EXPR))

    def _ask(self, requests: DataFrame) -> DataFrame:
        """Send the requests with retries. Responses are materialized, so rereading them sends no new requests."""
        folder = storage.new_scratch_path(requests.sparkSession, "answers")
        return fetch(requests, self.http, folder, MAX_ATTEMPTS).outcomes.drop(
            "url", "attempts", "ok"
        )


def _render_url_template(template: str, **values: Column) -> Column:
    url = F.lit(template)
    for name, value in values.items():
        url = F.replace(url, F.lit(f"{{{name}}}"), F.url_encode(value.cast("string")))
    return url


def geocode(postal_codes: DataFrame, source: WeatherSource) -> DataFrame:
    """Add ``resolved``, ``name``, ``lat`` and ``lon`` to rows with a distinct ``zip``.

    A code is resolved if the response is complete JSON with both coordinates; otherwise the other three are null.
    """
    parsed_df = with_parsed_json(
        source.geocode(postal_codes), "struct<name variant, lat double, lon double>"
    )
    return parsed_df.withColumn(
        "resolved", F.expr("document.lat IS NOT NULL AND document.lon IS NOT NULL")
    ).selectExpr(
        *postal_codes.columns,
        "resolved",
        f"IF(resolved, {json_string('document.name')}, NULL) AS name",
        "IF(resolved, document.lat, NULL) AS lat",
        "IF(resolved, document.lon, NULL) AS lon",
    )


def read_poll_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ``weather_polls`` table."""
    return read_table(spark, data_dir, "weather_polls")


def read_landed_polls(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read polls from the Parquet files under a landing folder, using ``spark.read`` or ``spark.readStream``."""
    schema = to_ddl({**WEATHER_POLLS, "lat": "double", "lon": "double"})
    return reader.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def parse_polls(polls: DataFrame, *fields: str) -> DataFrame:
    """Replace ``body`` with a parsed ``document`` holding the town ``id`` and the given fields, and add ``good``.

    ``good`` flags valid polls: status 200, an extraction time, and a complete JSON object body with an integer id.
    """
    schema = f"struct<{', '.join(('id bigint', *fields))}>"
    parsed_df = with_parsed_json(
        polls, schema, wanted="status = 200 AND extracted_at IS NOT NULL"
    )
    return parsed_df.selectExpr("* EXCEPT (body)", "document.id IS NOT NULL AS good")


def filter_valid_polls(polls: DataFrame, *fields: str) -> DataFrame:
    """Return only the valid polls, with ``document`` as in ``parse_polls``."""
    return (
        parse_polls(polls.filter("status = 200 AND extracted_at IS NOT NULL"), *fields)
        .filter("good")
        .drop("good")
    )


def sky_condition_sql(entry: str) -> str:
    """Return SQL that parses ``id`` and ``main`` from one ``weather array<string>`` entry, independent of the rest."""
    return f"from_json({entry}, 'id int, main variant')"


def flatten_polls(polls: DataFrame) -> DataFrame:
    """Flatten valid polls into typed columns, with one row per reported sky condition, numbered from 1.

    A poll with no conditions still produces one row, numbered 0. Units are not converted.
    """
    valid_df = filter_valid_polls(
        polls,
        "dt bigint",
        "coord struct<lat double, lon double>",
        "main struct<temp double, humidity int>",
        "wind struct<speed double, gust double>",
        "rain struct<`1h` double>",
        "clouds struct<`all` int>",
        "weather array<string>",
    )
    exploded_df = valid_df.selectExpr(
        "*", "posexplode_outer(document.weather) AS (index, entry)"
    )
    return with_columns_evaluated_once(
        exploded_df, condition=sky_condition_sql("entry")
    ).selectExpr(
        "poll_id",
        "coalesce(index + 1, 0) AS condition_no",
        "zip",
        "document.id AS town_id",
        f"{utc_from_epoch('document.dt')} AS observed_at",
        "document.coord.lat",
        "document.coord.lon",
        "document.main.temp AS temp_k",
        "document.main.humidity",
        "document.wind.speed AS wind_speed",
        "document.wind.gust AS wind_gust",
        "document.rain.`1h` AS rain_1h",
        "document.clouds.`all` AS clouds_all",
        "condition.id AS condition_id",
        f"{json_string('condition.main')} AS condition_main",
    )


def extract_observation_keys(polls: DataFrame) -> DataFrame:
    """Return ``poll_id`` and ``_pk`` for each valid poll. This is much cheaper than parsing the full document."""
    return filter_valid_polls(polls).selectExpr("poll_id", _OBSERVATION_KEY)


def build_observations(polls: DataFrame) -> DataFrame:
    """Convert valid polls to keyed rows for the raw live weather table, one column per known top-level JSON key."""
    scalar_fields = (
        "dt bigint",
        "name variant",
        "timezone bigint",
        "base variant",
        "visibility double",
        "cod int",
    )
    nested_schema = to_ddl(
        {
            field: "array<string>" if bracket == "[" else "struct<_: int>"
            for field, bracket in NESTED_FIELD_BRACKETS.items()
        }
    )
    polls = with_columns_evaluated_once(
        polls,
        typed=f"IF({_BRACKET_IN_STRING}, from_json(body, {literal(nested_schema)}), NULL)",
    )
    valid_df = filter_valid_polls(
        polls, *scalar_fields, *(f"{field} string" for field in NESTED_FIELD_BRACKETS)
    )
    coordinate_exprs = {
        axis: axis if axis in polls.columns else "double(NULL)"
        for axis in ("lat", "lon")
    }
    nested_exprs = {
        field: f"IF(document.{field} LIKE '{bracket}%' AND (typed IS NULL OR typed.{field} IS NOT NULL), "
        f"document.{field}, NULL)"
        for field, bracket in NESTED_FIELD_BRACKETS.items()
    }
    return valid_df.selectExpr(
        "poll_id",
        _OBSERVATION_KEY,
        "zip",
        *to_select_list(coordinate_exprs),
        "run_at",
        "extracted_at",
        "document.id",
        "document.dt",
        f"{json_string('document.name')} AS name",
        "document.timezone",
        f"{json_string('document.base')} AS base",
        "document.visibility",
        "document.cod",
        *to_select_list(nested_exprs),
        "CAST(extracted_at AS DATE) AS extracted_on",
    )
