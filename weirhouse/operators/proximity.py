"""Build a proximity graph of nearby points without enumerating every pair within range."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse import settings, storage
from weirhouse.functions.geo import chord_length
from weirhouse.operators.cells import (
    AXES,
    bounding_box,
    grid_cell,
    sum_over_axes,
    with_vector,
)
from weirhouse.operators.execution import union_all
from weirhouse.operators.joins import join_lookup

_MIN_SQUARED_DISTANCE = sum_over_axes(
    "pow(greatest(box_a.low.{axis} - box_b.high.{axis}, box_b.low.{axis} - box_a.high.{axis}, 0D), 2)"
)
_MAX_SQUARED_DISTANCE = sum_over_axes(
    "pow(greatest(box_a.high.{axis} - box_b.low.{axis}, box_b.high.{axis} - box_a.low.{axis}), 2)"
)
_SQUARED_DISTANCE = sum_over_axes("pow(at_a.{axis} - at_b.{axis}, 2)")


def build_proximity_edges(points: DataFrame, radius_km: float) -> DataFrame:
    """Return edges ``a``, ``b`` with the same connected components as linking all points at most ``radius_km`` apart.

    Points have ``id``, ``latitude`` and ``longitude``. They are bucketed into grid cells small enough that all points
    in a cell are within range, and each is linked only to its cell's smallest id. Two cells are then linked if any
    pair of their points is within range. Bounding boxes decide most cases; otherwise sparse cells are compared point
    by point and dense cells are subdivided.
    """
    chord_radius = chord_length(radius_km)
    max_candidates = settings.MAX_CANDIDATES.get(points.sparkSession)
    cell_size = chord_radius / 2
    squared_radius = f"{chord_radius**2!r}D"
    point_vectors = with_vector(points, "latitude", "longitude", "at").select(
        "id", "at"
    )
    distinct_points = point_vectors.groupBy("at").agg(F.min("id").alias("id"))
    grouped_by_cell = distinct_points.groupBy(grid_cell("at", cell_size).alias("cell"))
    cells = storage.materialize(
        grouped_by_cell.agg(F.min("id").alias("id"), *_extent_aggregates())
    )

    cell_members = point_vectors.select(
        F.col("id").alias("a"), grid_cell("at", cell_size).alias("cell")
    )
    edge_dfs = [
        join_lookup(
            cell_members, cells.select("cell", F.col("id").alias("b")), ["cell"]
        ).select("a", "b")
    ]

    pair_status_expr = f"CASE WHEN {_MAX_SQUARED_DISTANCE} <= {squared_radius} THEN 'linked' WHEN spots_a <= {max_candidates} / spots_b THEN 'sparse' END"
    cell_pairs = _pair_neighbouring_cells(cells, chord_radius)
    while True:
        cell_pairs = storage.materialize(
            cell_pairs.filter(
                f"{_MIN_SQUARED_DISTANCE} <= {squared_radius}"
            ).withColumn("verdict", F.expr(pair_status_expr))
        )

        cell_points = distinct_points.select(
            grid_cell("at", cell_size).alias("cell"), "at"
        )
        sparse_matches = _join_cell_data(
            cell_pairs.filter("verdict = 'sparse'"), cell_points
        ).filter(f"{_SQUARED_DISTANCE} <= {squared_radius}")
        new_edges = union_all(
            df.select("a", "b")
            for df in (cell_pairs.filter("verdict = 'linked'"), sparse_matches)
        )
        edge_dfs.append(new_edges)

        dense_pairs = cell_pairs.filter("verdict IS NULL").select(
            "a", "b", "cell_a", "cell_b"
        )
        if dense_pairs.isEmpty():
            return union_all(edge_dfs)
        cell_size /= 2
        subcells = cell_points.groupBy(
            "cell", grid_cell("at", cell_size).alias("part")
        ).agg(*_extent_aggregates())
        cell_pairs = (
            _join_cell_data(
                dense_pairs.join(new_edges, ["a", "b"], "left_anti"), subcells
            )
            .drop("cell_a", "cell_b")
            .withColumnsRenamed({"part_a": "cell_a", "part_b": "cell_b"})
        )


def _extent_aggregates() -> tuple[Column, Column]:
    return bounding_box("at").alias("box"), F.count("*").alias("spots")


def _suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
    return df.toDF(*(f"{name}_{suffix}" for name in df.columns))


def _join_cell_data(cell_pairs: DataFrame, cell_data: DataFrame) -> DataFrame:
    for suffix in ("a", "b"):
        cell_pairs = cell_pairs.join(
            _suffix_columns(cell_data, suffix), f"cell_{suffix}"
        )
    return cell_pairs


def _pair_neighbouring_cells(cells: DataFrame, chord_radius: float) -> DataFrame:
    """Pair each cell once with every cell in the tiles within range. A tile holds a bounded number of cells."""
    tile_size = 2 * chord_radius
    cell_tiles = _suffix_columns(cells, "b")
    for axis in AXES:
        # A cell is assigned to the tile of its low corner, which may lie up to one cell width beyond the radius.
        first_tile = F.floor(
            (F.col(f"box_b.low.{axis}") - 1.51 * chord_radius) / tile_size
        )
        last_tile = F.floor(
            (F.col(f"box_b.high.{axis}") + 1.01 * chord_radius) / tile_size
        )
        cell_tiles = cell_tiles.withColumn(
            axis, F.explode(F.sequence(first_tile, last_tile))
        )
    return (
        _suffix_columns(cells, "a")
        .join(
            cell_tiles,
            (grid_cell("box_a.low", tile_size) == F.struct(*AXES))
            & F.expr("cell_a < cell_b"),
        )
        .drop(*AXES)
        .withColumnsRenamed({"id_a": "a", "id_b": "b"})
    )
