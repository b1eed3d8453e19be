"""Geographic regions and distances."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, coalesce, cos, lit, radians, sin, sqrt, when

from kelpline.protocol import CA_LAST_REGION, CA_REGION_LIMITS, CALIFORNIA

EARTH_RADIUS_M = 6_371_000.0


def ca_region(
    state: Column, latitude: Column, limits: Mapping[str, float] = CA_REGION_LIMITS
) -> Column:
    """Return the California region for a latitude (the southernmost if it is null); null in other states."""
    region_cases = (
        when(latitude >= min_latitude, name) for name, min_latitude in limits.items()
    )
    return when(state == CALIFORNIA, coalesce(*region_cases, lit(CA_LAST_REGION)))


def coast_region(state: Column, latitude: Column) -> Column:
    """Return the region within California, or the state elsewhere."""
    return coalesce(ca_region(state, latitude), state)


def great_circle_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in metres; null if any coordinate is null."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = F.abs(lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term)
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def round_metres(distance: Column) -> Column:
    """Round a distance to the nearest metre and cast it to bigint."""
    return F.round(distance).cast("long")
