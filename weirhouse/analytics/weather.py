"""Time series analytics over the hourly weather history. A location is identified by ``lat`` and ``lon``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.analytics.measurements import filter_not_null
from weirhouse.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    local_date,
    utc_from_epoch,
)
from weirhouse.operators.sequences import (
    TimeSeriesSpec,
    collapse_consecutive_runs,
    with_next_row,
)

LOCATION_KEY = ("lat", "lon")

# Each location's series is partitioned into time blocks of this many seconds, so it can be spread across tasks.
_BLOCK_SECONDS = 30 * SECONDS_PER_DAY
HOURS = TimeSeriesSpec(LOCATION_KEY, "dt", block=f"floor(dt / {_BLOCK_SECONDS})")

# The temperature in degrees Fahrenheit at which a building needs neither heating nor cooling.
_DEGREE_DAY_BASE_F = 65


def hours(history_df: DataFrame, *measures: str) -> DataFrame:
    """Deduplicate to one row per location and ``dt``, taking the maximum of each measure."""
    keys = [*LOCATION_KEY, "dt"]
    valid_df = filter_not_null(history_df, keys)
    if not measures:
        return valid_df.select(*keys).distinct()
    return valid_df.groupBy(*keys).agg(
        *(F.max(measure).alias(measure) for measure in measures)
    )


def get_hourly_temperatures(history_df: DataFrame) -> DataFrame:
    """Return the deduplicated hourly readings with a non-null ``temp``."""
    return hours(filter_not_null(history_df, ["temp"]), "temp")


def daily(history_df: DataFrame) -> DataFrame:
    """Aggregate temperature, rain, snow and degree days by location and local date. A full day has 23 to 25 hours."""
    daily_df = (
        hours(history_df, "temp", "rain_1h", "snow_1h")
        .groupBy(*LOCATION_KEY, F.expr(local_date("dt")).alias("local_date"))
        .agg(
            F.count("*").cast("int").alias("hours"),
            F.min("temp").alias("min_temp_f"),
            F.avg("temp").alias("mean_temp_f"),
            F.max("temp").alias("max_temp_f"),
            F.zeroifnull(F.sum("rain_1h")).alias("rain_mm"),
            F.zeroifnull(F.sum("snow_1h")).alias("snow_mm"),
        )
    )
    temp_diff_expr = f"((min_temp_f + max_temp_f) / 2 - {_DEGREE_DAY_BASE_F})"
    return daily_df.selectExpr(
        "*",
        f"IF({temp_diff_expr} >= 0, 0D, -{temp_diff_expr}) AS heating_degrees",
        f"IF({temp_diff_expr} <= 0, 0D, {temp_diff_expr}) AS cooling_degrees",
    )


def compute_rolling_24h(history_df: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour reading count, rainfall, mean temperature and maximum gust per location and hour."""
    # Replicate each block's last day into the next block, so no window has to cross a partition boundary.
    block_ids = F.expr(
        f"sequence({HOURS.block}, floor((dt + {SECONDS_PER_DAY - 1}) / {_BLOCK_SECONDS}))"
    )
    window = (
        Window.partitionBy(*LOCATION_KEY, "block")
        .orderBy("dt")
        .rangeBetween(1 - SECONDS_PER_DAY, 0)
    )
    return (
        hours(history_df, "temp", "rain_1h", "wind_gust")
        .withColumn("block", F.explode(block_ids))
        .select(
            *LOCATION_KEY,
            "dt",
            "block",
            F.count("*").over(window).cast("int").alias("hours"),
            F.zeroifnull(F.sum("rain_1h").over(window)).alias("rain_24h_mm"),
            F.avg("temp").over(window).alias("mean_temp_f"),
            F.max("wind_gust").over(window).alias("max_gust"),
        )
        .filter(f"block = {HOURS.block}")
        .drop("block")
    )


def sessionize_rain_events(
    history_df: DataFrame, max_gap_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Group each location's wet hours into rain events, starting a new one after a gap over ``max_gap_seconds``."""
    measures = {
        "wet_hours": (F.sum, F.lit(1)),
        "rain_mm": (F.sum, "rain_1h"),
        "peak_mm": (F.max, "rain_1h"),
    }
    wet_hours_df = hours(history_df.filter("rain_1h > 0"), "rain_1h")
    return collapse_consecutive_runs(
        wet_hours_df, HOURS, max_step=max_gap_seconds, measures=measures
    ).selectExpr(
        *LOCATION_KEY,
        f"{utc_from_epoch('first_time')} AS started_at",
        f"{utc_from_epoch('last_time')} AS ended_at",
        "int(wet_hours) AS wet_hours",
        "rain_mm",
        "peak_mm",
    )


def find_gaps(history_df: DataFrame) -> DataFrame:
    """Return the gaps in each location's history, with their bounding timestamps and number of missing hours."""
    gaps_df = with_next_row(hours(history_df), HOURS, "dt").filter(
        f"next.dt - dt > {SECONDS_PER_HOUR}"
    )
    return gaps_df.selectExpr(
        *LOCATION_KEY,
        f"{utc_from_epoch('dt')} AS last_seen",
        f"{utc_from_epoch('next.dt')} AS next_seen",
        f"(next.dt - dt - 1) DIV {SECONDS_PER_HOUR} AS missing_hours",
    )


def fill_missing_temperatures(
    history_df: DataFrame, max_gap_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Return every whole hour from each location's first temperature to its last, with the ``origin`` of each value.

    Hours between readings at most ``max_gap_seconds`` apart are linearly ``interpolated``; others stay ``missing``.
    """
    readings_df = with_next_row(
        get_hourly_temperatures(history_df.filter(f"dt % {SECONDS_PER_HOUR} = 0")),
        HOURS,
        "dt",
        "temp",
    )

    # Expand each reading into the hours up to the next one. Exploding in two steps keeps arrays small for long gaps.
    last_hour_expr = f"coalesce(next.dt - {SECONDS_PER_HOUR}, dt)"
    chunks_df = readings_df.selectExpr(
        "*", f"explode(sequence(dt, {last_hour_expr}, {_BLOCK_SECONDS}L)) AS start"
    )
    hourly_df = chunks_df.selectExpr(
        "*",
        f"explode(sequence(start, least(start + {_BLOCK_SECONDS - SECONDS_PER_HOUR}, {last_hour_expr}), {SECONDS_PER_HOUR}L)) AS hour",
    )

    can_interpolate = f"next.dt - dt <= {max_gap_seconds}"
    interpolation_expr = "temp + (next.temp - temp) * (hour - dt) / (next.dt - dt)"
    return hourly_df.selectExpr(
        *LOCATION_KEY,
        "hour",
        f"CASE WHEN hour = dt THEN temp WHEN {can_interpolate} THEN {interpolation_expr} END AS temp_f",
        f"CASE WHEN hour = dt THEN 'observed' WHEN {can_interpolate} THEN 'interpolated' ELSE 'missing' END AS origin",
    ).withColumnRenamed("hour", "dt")


def compute_temperature_anomalies(history_df: DataFrame) -> DataFrame:
    """Compare each local day's mean temperature with the location's normal for that calendar month."""
    daily_df = (
        get_hourly_temperatures(history_df)
        .groupBy(*LOCATION_KEY, F.expr(local_date("dt")).alias("local_date"))
        .agg(F.avg("temp").alias("mean_temp_f"))
    )
    # Each window partition holds at most 31 rows per year of history.
    month_window = Window.partitionBy(*LOCATION_KEY, F.month("local_date"))
    return daily_df.select(
        "*",
        F.avg("mean_temp_f").over(month_window).alias("normal_f"),
        F.count("*").over(month_window).cast("int").alias("normal_days"),
    ).withColumn("anomaly_f", F.col("mean_temp_f") - F.col("normal_f"))
