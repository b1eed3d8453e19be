"""Diversity indices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, exp, greatest, lit, log, when

INDEX_DECIMAL_PLACES = 4


def shannon_entropy(abundance: Column) -> Column:
    """Aggregate one row per species into Shannon's H = -sum(p ln p); 0 if there are no abundances.

    The form ln(T) - sum(a ln a) / T with T = sum(a) needs no precomputed total, which avoids a window or sort
    and allows partial aggregation before the shuffle. Abundances must be positive or null.
    """
    total = F.sum(abundance)
    entropy = log(total) - F.sum(abundance * log(abundance)) / total
    return when(count(abundance) > 1, greatest(entropy, lit(0.0))).otherwise(0.0)


def shannon_index(abundance: Column) -> Column:
    """Aggregate abundances into the published Shannon index: the entropy rounded to four decimals."""
    return F.round(shannon_entropy(abundance), INDEX_DECIMAL_PLACES)


def pielou_evenness(shannon: Column, richness: Column) -> Column:
    """Return the Shannon index divided by its maximum, ln(richness); 0 with fewer than two species."""
    return when(
        richness > 1, F.round(shannon / log(richness), INDEX_DECIMAL_PLACES)
    ).otherwise(0.0)


def hill_number(shannon: Column) -> Column:
    """Return the effective number of species for a Shannon index, exp(H)."""
    return F.round(exp(shannon), INDEX_DECIMAL_PLACES)
