"""Exact nearest-neighbour search over geographic coordinates, with no distance limit."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from weirhouse import settings, storage
from weirhouse.functions.geo import distance_km
from weirhouse.operators.cells import (
    bounding_box,
    grid_cell,
    sum_over_axes,
    with_vector,
)
from weirhouse.operators.execution import union_all
from weirhouse.operators.joins import join_lookup

_POSITION_COLUMNS = ("latitude", "longitude")
_NEAREST_PLACE_AGG = f"min(struct({distance_km(*_POSITION_COLUMNS, 'lat', 'lon')} AS distance_km, lat, lon)) AS best"

# Well above the rounding error of squared distances on the unit sphere, so that tied places are never pruned.
_TOLERANCE = 1e-14


def with_nearest_place(
    df: DataFrame, places: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the ``lat`` and ``lon`` of the nearest place to rows with a non-null ``latitude`` and ``longitude``.

    Ties are broken by the smaller ``lat``, then the smaller ``lon``. If there are no places, both columns are null or,
    when ``how`` is ``inner``, the result is empty. A small set of places is inlined as literals; a larger one uses a
    grid search.
    """
    max_candidates = settings.MAX_CANDIDATES.get(df.sparkSession)
    places = (
        places.filter("lat IS NOT NULL AND lon IS NOT NULL")
        .select("lat", "lon")
        .distinct()
    )
    place_rows = sorted(places.limit(max_candidates + 1).collect())
    if not place_rows:
        return df.selectExpr("*", "double(NULL) AS lat", "double(NULL) AS lon").filter(
            F.lit(how != "inner")
        )
    if len(place_rows) <= max_candidates:
        matched_df = df.withColumn(
            "best", F.explode(F.array(_nearest_place_expr(place_rows)))
        )
    else:
        nearest_df = _search_grid(
            df.select(*_POSITION_COLUMNS).distinct(), places, max_candidates
        )
        matched_df = join_lookup(df, nearest_df, _POSITION_COLUMNS, "left")
    return matched_df.select(*df.columns, "best.lat", "best.lon")


def _nearest_place_expr(places: list[Row]) -> Column:
    place_literals = ", ".join(
        f"struct({lat!r}D AS lat, {lon!r}D AS lon)" for lat, lon in places
    )
    distance_struct = f"struct({distance_km(*_POSITION_COLUMNS, 'place.lat', 'place.lon')} AS distance_km, place.lat, place.lon)"
    return F.expr(
        f"array_min(transform(array({place_literals}), place -> {distance_struct}))"
    )


def _search_grid(
    positions: DataFrame, places: DataFrame, max_candidates: int
) -> DataFrame:
    """Search a coarse-to-fine grid, keeping for each cell the places that could be nearest to one of its positions.

    A cell is resolved by brute-force comparison once it has at most ``max_candidates`` candidates or a single position.
    """
    pending = storage.materialize(
        with_vector(positions, "latitude", "longitude", "at").withColumn(
            "parent", F.lit(0)
        )
    )
    candidates = with_vector(places, "lat", "lon", "place").withColumn(
        "parent", F.lit(0)
    )
    cell_size, match_dfs = 1.0, []
    while True:
        cell_positions = pending.withColumn("cell", grid_cell("at", cell_size))
        cells = cell_positions.groupBy("parent", "cell").agg(
            bounding_box("at").alias("box")
        )
        candidates = storage.materialize(
            _prune_candidates(join_lookup(candidates, cells, ["parent"]))
        )

        is_point = F.expr(
            f"max({sum_over_axes('(box.high.{axis} - box.low.{axis})')}) < {_TOLERANCE}"
        )
        cell_status = candidates.groupBy("cell").agg(
            ((F.count("*") <= max_candidates) | is_point).alias("settled")
        )
        cell_positions = storage.materialize(
            join_lookup(cell_positions.drop("parent"), cell_status, ["cell"])
        )

        candidate_pairs = join_lookup(
            cell_positions.filter("settled"),
            candidates.select("cell", "lat", "lon"),
            ["cell"],
        )
        match_dfs.append(
            candidate_pairs.groupBy(*_POSITION_COLUMNS).agg(F.expr(_NEAREST_PLACE_AGG))
        )

        pending = (
            cell_positions.filter("NOT settled")
            .drop("settled")
            .withColumnRenamed("cell", "parent")
        )
        if pending.isEmpty():
            return union_all(match_dfs)
        candidates = candidates.drop("box").withColumnRenamed("cell", "parent")
        cell_size /= 4


def _prune_candidates(candidates: DataFrame) -> DataFrame:
    """Drop candidates that are farther, from every point in a cell's bounding box, than the one nearest its centre."""
    squared_distance_to_centre = sum_over_axes(
        "pow(place.{axis} - (box.low.{axis} + box.high.{axis}) / 2, 2)"
    )
    distances_df = candidates.withColumn("squared", F.expr(squared_distance_to_centre))
    nearest_to_centre = distances_df.groupBy("cell").agg(
        F.min(F.struct("squared", "place")).alias("favourite")
    )

    # The difference of two squared distances is linear in the position, so this bounds how much it can change
    # within the bounding box.
    max_delta = sum_over_axes(
        "(box.high.{axis} - box.low.{axis}) * abs(place.{axis} - favourite.place.{axis})"
    )
    pruned_df = join_lookup(distances_df, nearest_to_centre, ["cell"]).filter(
        f"squared - favourite.squared <= {max_delta} + {_TOLERANCE}"
    )
    return pruned_df.select("cell", "box", "lat", "lon", "place")
