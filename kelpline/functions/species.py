"""Species code expressions and sampling-effort correction."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, lit, try_divide, when

from kelpline.functions.logic import null_to_false
from kelpline.functions.text import WHITE_SPACE, trim_space
from kelpline.protocol import CANOPY_KELPS, FULL_TRANSECT_M, GIANT_KELP, SIZE_BINS


def recode_species(code: Column, mapping: Mapping[str, str] = SIZE_BINS) -> Column:
    """Replace species codes using ``mapping``, leaving unmapped codes unchanged."""
    return coalesce(*(when(code == old, new) for old, new in mapping.items()), code)


def is_canopy(species: Column) -> Column:
    """Return whether the species is a canopy kelp; never null."""
    return null_to_false(species.isin(*CANOPY_KELPS))


def is_holdfast(species: str = GIANT_KELP) -> Column:
    """Return whether a raw row is one plant of the species: amount is 1 and the trimmed classcode matches."""
    code = col("classcode")
    matches_species = (code == species) | (btrim(code, lit(WHITE_SPACE)) == species)
    return (col("amount") == 1) & code.contains(species) & matches_species


def valid_species_code() -> Column:
    """Return the trimmed classcode of a raw row with a positive amount and distance, otherwise null."""
    return when(
        (col("amount") > 0) & (col("distance") > 0), trim_space(col("classcode"))
    )


def extrapolate(
    count: Column, distance: Column, full_m: float = FULL_TRANSECT_M
) -> Column:
    """Scale a count made over ``distance`` metres to a full transect; null for a distance of 0."""
    return try_divide(count, distance) * full_m
