"""Detect hot and cold spots of a site measure using the Getis-Ord Gi* statistic over each site's neighbourhood.

Neighbourhood sums are exact but avoid a pairwise self-join by pre-aggregating sites into 3D grid cells. Each point
adds the totals of cells fully inside its radius, skips cells fully outside it, and re-evaluates boundary cells on
a finer grid. A dense cluster of sites is therefore handled as a single cell for nearly all points in range.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, stddev_pop, try_divide, when

from kelpline.functions import space
from kelpline.functions.geo import EARTH_RADIUS_M
from kelpline.functions.logic import all_not_null
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_KEY
from kelpline.sources.scratch import materialize

# Critical z-score for two-tailed significance at the 5% level.
Z_SCORE_THRESHOLD = 1.96

_SUBDIVISIONS = 8


def _probe_grid_cells(
    probes: DataFrame, sites: DataFrame, cell_size: float, max_distance: float
) -> DataFrame:
    """Compare each probe ``point`` with the grid cells of ``cell_size`` inside its ``parent`` cell.

    For each point, returns one row of totals with a null parent, and one row per boundary cell still to be refined.
    """
    point = col("point")
    parent = space.grid_cell(point, cell_size * _SUBDIVISIONS)
    cell = space.grid_cell(point, cell_size)
    aggs = F.count("*").alias("sites_nearby"), F.sum("excess").alias("excess")
    cells = sites.groupBy(parent.alias("parent"), cell.alias("cube")).agg(
        *aggs, space.bounding_box(point).alias("box")
    )
    boxes = space.point_bounding_box(point), col("box")
    boundary_cell = when(
        space.max_box_distance(*boxes) > max_distance, col("cube")
    ).alias("parent")
    nearby_cells = join_lookup(probes, cells, ["parent"]).filter(
        space.min_box_distance(*boxes) <= max_distance
    )
    return nearby_cells.groupBy(point, boundary_cell).agg(
        *(F.sum(name).alias(name) for name in ("sites_nearby", "excess"))
    )


def _aggregate_neighbourhoods(sites: DataFrame, radius_m: float) -> DataFrame:
    """Count the sites within the radius of each distinct ``point`` and sum their ``excess``."""
    chord_length = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    cell_size = 2 * chord_length
    points = sites.select("point").distinct()
    results = None
    probes = space.explode_grid_cells(
        points,
        "parent",
        space.point_bounding_box(col("point")),
        chord_length,
        cell_size,
    )
    while results is None or not probes.isEmpty():
        cell_size /= _SUBDIVISIONS
        level_results = materialize(
            _probe_grid_cells(probes, sites, cell_size, chord_length)
        )
        results = level_results if results is None else results.union(level_results)
        probes = level_results.filter(all_not_null("parent")).select("point", "parent")
    resolved = results.filter(col("parent").isNull()).groupBy("point")
    return resolved.agg(
        *(F.sum(name).alias(name) for name in ("sites_nearby", "excess"))
    )


def find_hotspots(
    sites: DataFrame, measure: str, radius_m: float = 10_000.0
) -> DataFrame:
    """Compare a measure's local mean around each site with its global mean, using sites with a name and coordinates.

    The z-score is null if the neighbourhood contains every site or the measure is constant.
    """
    value = col(measure)
    point = space.point(col("latitude"), col("longitude")).alias("point")
    sites = materialize(
        sites.filter(all_not_null("site_name", "latitude", "longitude")).select(
            *SITE_KEY, value, point
        )
    )
    stddev = when(F.min(value) < F.max(value), stddev_pop(value))
    count, mean, stddev = (
        lit(stat).cast("double")
        for stat in sites.agg(F.count("*"), avg(value), stddev).first()
    )

    neighbourhoods = _aggregate_neighbourhoods(
        sites.withColumn("excess", value - mean), radius_m
    )
    n_nearby = col("sites_nearby")
    z_score = col("z_score")
    excess = col("excess") / n_nearby
    std_error = stddev * sqrt(try_divide(count - n_nearby, n_nearby * (count - 1)))
    label = (
        when(z_score >= Z_SCORE_THRESHOLD, "high")
        .when(z_score <= -Z_SCORE_THRESHOLD, "low")
        .otherwise("neither")
    )
    return (
        join_lookup(sites, neighbourhoods, ["point"])
        .select(
            *SITE_KEY,
            value,
            n_nearby,
            (mean + excess).alias("local_mean"),
            try_divide(excess, std_error).alias("z_score"),
        )
        .withColumn("spot", label)
    )
