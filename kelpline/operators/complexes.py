"""Group nearby sites into complexes by single-linkage clustering.

Sites are assigned to a 3D grid with cells small enough that all sites in a cell are linked. This reduces the
problem to finding neighbouring cells with at least one link between them, and bounding boxes resolve most cases.
Dense reefs therefore never require an all-pairs comparison of sites.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from kelpline.functions import space
from kelpline.functions.geo import EARTH_RADIUS_M
from kelpline.functions.logic import all_not_null
from kelpline.operators.components import connected_components
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_KEY
from kelpline.sources.scratch import checkpoint

# Maximum pairwise point comparisons between two boxes. Pairs that need more are subdivided.
MAX_COMPARISONS = 1024

_SUBDIVISIONS = 4
_ENDS = ("a", "b")


def _compute_cell_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Compute the parent cell, point count and bounding box of each grid cell."""
    point = col("point")
    parent = space.grid_cell(point, cell_size * _SUBDIVISIONS)
    cell = space.grid_cell(point, cell_size)
    return points.groupBy(parent.alias("parent"), cell.alias("cube")).agg(
        count("*").alias("points"), space.bounding_box(point).alias("box")
    )


def _suffix_columns(rows: DataFrame, end: str) -> DataFrame:
    return rows.toDF(*(f"{name}_{end}" for name in rows.columns))


def _find_neighbouring_cells(
    points: DataFrame, cell_size: float, max_distance: float
) -> DataFrame:
    """Find candidate pairs (a, b) of nearby cells. Each cell probes at most eight parent cells."""
    cells = _compute_cell_boxes(points, cell_size)
    probes = space.explode_grid_cells(
        _suffix_columns(cells, "a"),
        "parent_b",
        col("box_a"),
        max_distance,
        cell_size * _SUBDIVISIONS,
    )
    pairs = probes.join(_suffix_columns(cells, "b"), "parent_b").filter(
        col("cube_a") < col("cube_b")
    )
    return pairs.withColumns({"a": col("cube_a"), "b": col("cube_b")})


def _classify_box_pairs(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Prune box pairs that are too far apart and label the rest ``linked``, ``compare`` or ``subdivide``."""
    box_a, box_b = col("box_a"), col("box_b")
    classification = (
        when(space.max_box_distance(box_a, box_b) <= max_distance, "linked")
        .when(col("points_a") <= MAX_COMPARISONS / col("points_b"), "compare")
        .otherwise("subdivide")
    )
    nearby_pairs = pairs.filter(space.min_box_distance(box_a, box_b) <= max_distance)
    return nearby_pairs.select(
        *_ENDS, "cube_a", "cube_b", classification.alias("verdict")
    )


def _subdivide_pairs(pairs: DataFrame, boxes: DataFrame) -> DataFrame:
    pairs = pairs.withColumnsRenamed({"cube_a": "parent_a", "cube_b": "parent_b"}).drop(
        "verdict"
    )
    return reduce(
        lambda rows, end: join_lookup(
            rows, _suffix_columns(boxes, end), [f"parent_{end}"]
        ),
        _ENDS,
        pairs,
    )


def _get_confirmed_links(
    classified_pairs: DataFrame,
    points: DataFrame,
    cell_size: float,
    max_distance: float,
) -> DataFrame:
    cell_points = points.withColumn("cube", space.grid_cell(col("point"), cell_size))
    candidates = classified_pairs.filter(col("verdict") == "compare")
    point_pairs = reduce(
        lambda rows, end: join_lookup(
            _suffix_columns(cell_points, end), rows, [f"cube_{end}"]
        ),
        _ENDS,
        candidates,
    )
    matches = point_pairs.filter(
        space.chord_distance(col("point_a"), col("point_b")) <= max_distance
    )
    return (
        classified_pairs.filter(col("verdict") == "linked")
        .select(*_ENDS)
        .union(matches.select(*_ENDS))
        .distinct()
    )


def _find_cell_links(
    points: DataFrame, cell_size: float, max_distance: float
) -> DataFrame:
    """Find cell pairs (a, b) where a point in one is within ``max_distance`` of a point in the other."""
    classified_pairs = checkpoint(
        _classify_box_pairs(
            _find_neighbouring_cells(points, cell_size, max_distance), max_distance
        )
    )
    links = _get_confirmed_links(classified_pairs, points, cell_size, max_distance)
    while not (
        dense_pairs := classified_pairs.filter(col("verdict") == "subdivide")
    ).isEmpty():
        cell_size /= _SUBDIVISIONS
        links = checkpoint(links)
        unresolved_pairs = join_lookup(dense_pairs, links, _ENDS, "left_anti")
        classified_pairs = checkpoint(
            _classify_box_pairs(
                _subdivide_pairs(
                    unresolved_pairs, _compute_cell_boxes(points, cell_size)
                ),
                max_distance,
            )
        )
        links = links.union(
            _get_confirmed_links(classified_pairs, points, cell_size, max_distance)
        )
    return links


def _first_member() -> Column:
    return F.min(
        struct(
            col("state").alias("complex_state"), col("site_name").alias("complex_site")
        )
    )


def find_site_complexes(sites: DataFrame, link_m: float = 300.0) -> DataFrame:
    """Cluster sites connected by links of at most ``link_m``; label each with its complex's first member and size."""
    max_distance = 2 * EARTH_RADIUS_M * math.sin(link_m / (2 * EARTH_RADIUS_M))
    cell_size = 0.999 * max_distance / math.sqrt(3)
    point = when(
        all_not_null("latitude", "longitude"),
        space.point(col("latitude"), col("longitude")),
    )
    sites = checkpoint(sites.select(*SITE_KEY, point.alias("point")))
    has_coordinates = all_not_null("point")

    links = _find_cell_links(
        sites.filter(has_coordinates).select("point").distinct(),
        cell_size,
        max_distance,
    )
    site_cells = sites.withColumn("node", space.grid_cell(col("point"), cell_size))
    labelled = join_lookup(
        site_cells, connected_components(links), ["node"], "left"
    ).select(
        *SITE_KEY,
        coalesce("component", "node").alias("component"),
        when(~has_coordinates, struct(*SITE_KEY)).alias("alone"),
    )
    complexes = labelled.groupBy("component", "alone").agg(
        _first_member().alias("first"), count("*").alias("complex_size")
    )
    return join_lookup(labelled, complexes, ["component", "alone"]).select(
        *SITE_KEY, "first.*", "complex_size"
    )
