"""Name history and site clustering for monitoring stations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.analytics.measurements import dated, filter_not_null
from weirhouse.functions.geo import has_valid_coordinates
from weirhouse.operators.components import connected_components
from weirhouse.operators.execution import union_all
from weirhouse.operators.joins import join_lookup
from weirhouse.operators.proximity import build_proximity_edges
from weirhouse.operators.sequences import (
    TimeSeriesSpec,
    collapse_consecutive_runs,
    with_preceding_aggregate,
)


def get_station_coordinates(stations: DataFrame) -> DataFrame:
    """Return the distinct valid ``latitude`` and ``longitude`` pairs for each ``station_id``."""
    valid_df = filter_not_null(stations, ["station_id"]).filter(
        has_valid_coordinates("latitude", "longitude")
    )
    return valid_df.select("station_id", "latitude", "longitude").distinct()


def build_name_history(*measurement_dfs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of station names from measurements, with contiguous validity periods.

    If a station has several names at one timestamp, the lexicographically greatest is used. Reverting to an earlier
    name starts a new version.
    """
    columns = ["station_id", "station_name", "sample_date"]
    raw_names_df = union_all(
        filter_not_null(df, columns).select(*columns) for df in measurement_dfs
    ).distinct()
    names_df = (
        dated(raw_names_df)
        .groupBy("station_id", "sample_time")
        .agg(F.max("station_name").alias("station_name"))
    )
    versions_df = collapse_consecutive_runs(
        names_df,
        TimeSeriesSpec(["station_id"], "sample_time", block="year(sample_time)"),
        same=["station_name"],
        measures={"sample_times": (F.sum, F.lit(1))},
    )
    version_spec = TimeSeriesSpec(
        ["station_id"], "first_time", block="year(first_time)"
    )
    return with_preceding_aggregate(
        storage.materialize(versions_df),
        version_spec,
        "earlier_versions",
        F.sum,
        F.lit(1),
    ).selectExpr(
        "station_id",
        "int(coalesce(earlier_versions, 0) + 1) AS version_no",
        "station_name",
        "first_time AS valid_from",
        "next_time AS valid_to",
        "sample_times",
    )


def cluster_stations_into_sites(
    stations: DataFrame, max_distance_m: float = 100
) -> DataFrame:
    """Cluster stations into sites: the connected components of stations within ``max_distance_m`` metres.

    ``site_id`` is the site's smallest station id. A station with no neighbours or valid coordinates forms its own site.
    """
    edges_df = build_proximity_edges(
        get_station_coordinates(stations).withColumnRenamed("station_id", "id"),
        max_distance_m / 1000,
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "station_id"
    )
    members_df = (
        filter_not_null(stations, ["station_id"])
        .select("station_id")
        .distinct()
        .join(components_df, "station_id", "left")
        .withColumn("component", F.coalesce("component", "station_id"))
    )
    sites_df = members_df.groupBy("component").agg(
        F.min("station_id").alias("site_id"), F.count("*").alias("site_size")
    )
    return join_lookup(members_df, sites_df, ["component"]).drop("component")
