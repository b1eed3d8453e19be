"""Exact k-nearest-neighbour search on the sphere, using equi-joins on a hierarchical grid.

Grid cells are cubes of 1 m, 2 m, 4 m and so on up to the size of the Earth. The smallest cell containing a
position and k other sites bounds that position's search radius, and at most 27 surrounding cells of matching
size are then probed. The radius adapts to site density, so one pass handles both dense clusters and distant
outliers, such as a site placed in Asia by a missing minus sign.

A site is only compared with positions whose cells at the next finer level were nearly empty. Few such
positions fit around a site at each level, so the number of comparisons is linear in the number of sites.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    log2,
    row_number,
    sequence,
    when,
)

from kelpline.functions import space
from kelpline.functions.geo import EARTH_RADIUS_M, great_circle_m, round_metres
from kelpline.functions.logic import all_not_null
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_KEY
from kelpline.sources.scratch import checkpoint

_TOP_LEVEL = 24
_POSITION_COLUMNS = ("latitude", "longitude")
_NEIGHBOUR_ALIASES = {
    "state": "neighbour_state",
    "site_name": "neighbour_site",
    "latitude": "neighbour_latitude",
    "longitude": "neighbour_longitude",
    "point": "neighbour_point",
}

# Distances are ranked in whole metres, so a site up to a metre beyond the search radius can still tie.
_TIE_MARGIN_M = 1.001


def _cell_size() -> Column:
    return F.pow(2.0, "level")


def _top_n_per_group(
    df: DataFrame, n: int, per: tuple[str, ...], by: tuple[str, ...]
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Each task applies the limit before the shuffle."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*per).orderBy(*by))
    )
    return ranked.filter(col("rank") <= n)


def _assign_grid_cells(candidates: DataFrame) -> DataFrame:
    levels = candidates.withColumn("level", explode(sequence(lit(0), lit(_TOP_LEVEL))))
    return levels.withColumn("cell", space.grid_cell(col("point"), _cell_size()))


def _compute_search_radius(gridded: DataFrame, min_sites: int) -> DataFrame:
    """Compute a straight-line radius (``reach``) per position that contains at least ``min_sites`` sites."""
    cells = gridded.groupBy("level", "cell").agg(
        count("*").alias("sites"), space.bounding_box(col("point")).alias("box")
    )
    has_min_sites = col("sites") >= min_sites
    max_distance = when(
        has_min_sites,
        space.max_box_distance(space.point_bounding_box(col("point")), col("box")),
    )
    eligible_cells = cells.filter(has_min_sites | (col("level") == _TOP_LEVEL))
    return (
        join_lookup(gridded.filter(col("rank") == 1), eligible_cells, ["level", "cell"])
        .groupBy(*_POSITION_COLUMNS, "point")
        .agg(
            (least(F.min(max_distance), lit(2 * EARTH_RADIUS_M)) + _TIE_MARGIN_M).alias(
                "reach"
            )
        )
    )


def nearest_sites(sites: DataFrame, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest neighbours of each site with coordinates, ranked by whole metres, state and name.

    Co-located sites share one search, and only the first ``k + 1`` by state and name are candidate
    neighbours, so any number of sites can share a position.
    """
    limit = k + 1
    query_point = col("point")
    radius = col("reach")
    located_sites = checkpoint(
        sites.filter(all_not_null(*_POSITION_COLUMNS)).select(
            *SITE_KEY, *_POSITION_COLUMNS
        )
    )
    candidates = _top_n_per_group(
        located_sites, limit, per=_POSITION_COLUMNS, by=SITE_KEY
    )
    gridded = _assign_grid_cells(
        candidates.withColumn("point", space.point(*map(col, _POSITION_COLUMNS)))
    )

    queries = _compute_search_radius(gridded, limit).withColumn(
        "level", ceil(log2(radius)).cast("int")
    )
    probes = space.explode_grid_cells(
        queries, "cell", space.point_bounding_box(query_point), radius, _cell_size()
    )
    distance = great_circle_m(
        *map(col, (*_POSITION_COLUMNS, "neighbour_latitude", "neighbour_longitude"))
    )
    sort_key = ("distance_m", "neighbour_state", "neighbour_site")
    matches = (
        join_lookup(
            gridded.withColumnsRenamed(_NEIGHBOUR_ALIASES), probes, ["level", "cell"]
        )
        .filter(space.chord_distance(query_point, col("neighbour_point")) <= radius)
        .withColumn("distance_m", round_metres(distance))
        .select(*_POSITION_COLUMNS, *sort_key)
    )

    is_self_match = (col("state") == col("neighbour_state")) & (
        col("site_name") == col("neighbour_site")
    )
    neighbours = join_lookup(
        located_sites,
        _top_n_per_group(matches, limit, per=_POSITION_COLUMNS, by=sort_key),
        _POSITION_COLUMNS,
    ).filter(~is_self_match)
    return _top_n_per_group(neighbours, k, per=SITE_KEY, by=sort_key).select(
        *SITE_KEY,
        col("rank").cast("long").alias("neighbour_rank"),
        "neighbour_state",
        "neighbour_site",
        "distance_m"
    )
