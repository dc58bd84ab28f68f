"""A 3D grid of cubic cells over the unit sphere, shared by the spatial operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse.functions.geo import to_unit_vector
from weirhouse.functions.sql import to_select_list

AXES = ("x", "y", "z")


def with_vector(df: DataFrame, lat: str, lon: str, output_col: str) -> DataFrame:
    """Add the unit vector for ``lat`` and ``lon`` as ``output_col``, a struct of ``x``, ``y`` and ``z``."""
    return df.withColumn(
        output_col,
        F.expr(f"struct({', '.join(to_select_list(to_unit_vector(lat, lon)))})"),
    )


def grid_cell(vector_col: str, cell_size: float) -> Column:
    """Return the grid cell that contains a vector. Halving ``cell_size`` splits each cell into eight."""
    return F.struct(
        *(
            F.floor(F.col(f"{vector_col}.{axis}") / cell_size).alias(axis)
            for axis in AXES
        )
    )


def bounding_box(vector_col: str) -> Column:
    """Aggregate vectors into their axis-aligned bounding box, a struct of the ``low`` and ``high`` corners."""
    low, high = (
        F.struct(*(agg_fn(f"{vector_col}.{axis}").alias(axis) for axis in AXES))
        for agg_fn in (F.min, F.max)
    )
    return F.struct(low.alias("low"), high.alias("high"))


def sum_over_axes(template: str) -> str:
    """Build a SQL expression that sums ``template`` over all axes, substituting each for ``{axis}``."""
    return "(" + " + ".join(template.format(axis=axis) for axis in AXES) + ")"
