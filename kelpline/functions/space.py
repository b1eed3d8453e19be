"""3D Cartesian coordinates, in which a cubic grid needs no special handling of the poles or the date line.

A point is a struct (x, y, z) in metres from the Earth's centre, and a bounding box is a struct (low, high) of
two points. The Euclidean distance between two points never exceeds their great-circle distance.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    explode,
    floor,
    greatest,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
)

from kelpline.functions.geo import EARTH_RADIUS_M

AXES = ("x", "y", "z")


def _build_axis_struct(axis_expr: Callable[[str], Column]) -> Column:
    return struct(*(axis_expr(axis).alias(axis) for axis in AXES))


def _euclidean_norm(components: Iterable[Column]) -> Column:
    x, y, z = (F.pow(component, 2) for component in components)
    return sqrt(x + y + z)


def point(latitude: Column, longitude: Column) -> Column:
    """Convert latitude and longitude to a Cartesian point on the sphere."""
    lat = radians(latitude)
    lon = radians(longitude)
    unit_vector = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    return _build_axis_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_M)


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _euclidean_norm(a[axis] - b[axis] for axis in AXES)


def grid_cell(position: Column, cell_size: Column | float) -> Column:
    """Return the integer coordinates of the grid cell that contains the point."""
    return _build_axis_struct(lambda axis: floor(position[axis] / cell_size))


def point_bounding_box(position: Column) -> Column:
    """Return the bounding box of a single point."""
    return struct(position.alias("low"), position.alias("high"))


def bounding_box(points: Column) -> Column:
    """Aggregate points into their minimum axis-aligned bounding box."""
    low = _build_axis_struct(lambda axis: F.min(points[axis]))
    high = _build_axis_struct(lambda axis: F.max(points[axis]))
    return struct(low.alias("low"), high.alias("high"))


def min_box_distance(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance between any point in box ``a`` and any point in box ``b``."""
    return _euclidean_norm(
        greatest(a.low[axis] - b.high[axis], b.low[axis] - a.high[axis], lit(0.0))
        for axis in AXES
    )


def max_box_distance(a: Column, b: Column) -> Column:
    """Return an upper bound on the distance between any point in box ``a`` and any point in box ``b``."""
    return _euclidean_norm(
        greatest(a.high[axis] - b.low[axis], b.high[axis] - a.low[axis])
        for axis in AXES
    )


def explode_grid_cells(
    df: DataFrame,
    output_col: str,
    box: Column,
    buffer: Column | float,
    cell_size: Column | float,
) -> DataFrame:
    """Explode each row into one per grid cell (``output_col``) that intersects its box expanded by ``buffer``."""
    for axis in AXES:
        first = floor((box.low[axis] - buffer) / cell_size)
        last = floor((box.high[axis] + buffer) / cell_size)
        df = df.withColumn(f"_cell_{axis}", explode(sequence(first, last)))
    cell = _build_axis_struct(lambda axis: col(f"_cell_{axis}"))
    return df.withColumn(output_col, cell).drop(*(f"_cell_{axis}" for axis in AXES))
