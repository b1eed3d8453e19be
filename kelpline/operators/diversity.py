"""Compute abundances and diversity indices from staged counts.

Every step uses partial aggregation: a site's rows are reduced to one per species before the shuffle, so large
sites cause no skew after the scan. The models take these *species totals* as input, so a job that needs several
of them can compute the totals once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from kelpline.functions.geo import ca_region
from kelpline.functions.indices import hill_number, pielou_evenness, shannon_index
from kelpline.functions.means import (
    mean_position,
    merge_position_aggs,
    partial_position_aggs,
)
from kelpline.functions.species import extrapolate
from kelpline.operators.sites import SITE_KEY

COMMUNITY_KEY = ("site_name", "year", "state")

# Negative counts can cancel positive ones; a sum this small relative to its terms is floating-point error.
ZERO_TOLERANCE = 1e-12


def abundance_term() -> Column:
    """Return a staged row's contribution to abundance: stipes for canopy kelp, null if unidentified, else plants."""
    return when(col("is_canopy_kelp"), col("stipes_extrapolated")).when(
        ~col("is_no_blade_kelp"), col("amount_extrapolated")
    )


def abundance_sums(term: Column) -> list[Column]:
    """Return the signed and absolute sums of abundance terms. Both can be re-aggregated by summing."""
    return [F.sum(term).alias("net_amount"), F.sum(F.abs(term)).alias("gross_amount")]


def positive_abundance() -> Column:
    """Return the net abundance from the ``abundance_sums`` columns, or null if it is not positive."""
    return when(
        col("net_amount") > col("gross_amount") * ZERO_TOLERANCE, col("net_amount")
    )


def aggregate_species(staged: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate abundance (if any), position partials and ``extra_aggs`` per community and recorded species."""
    return (
        staged.groupBy(*COMMUNITY_KEY, "species")
        .agg(*abundance_sums(abundance_term()), *partial_position_aggs(), *extra_aggs)
        .withColumn("normalized_amount", positive_abundance())
    )


def normalized_abundance(species_totals: DataFrame) -> DataFrame:
    """Return the positive effort-corrected abundance of each species per site and year."""
    return species_totals.filter(col("normalized_amount").isNotNull()).select(
        *COMMUNITY_KEY, "species", "normalized_amount"
    )


def diversity_measures(
    species_col: str = "species", amount_col: str = "normalized_amount"
) -> list[Column]:
    """Return diversity aggregates over one row per species. A null species affects the index but not the richness."""
    return [
        shannon_index(col(amount_col)).alias("shannon_index"),
        count(when(col(amount_col).isNotNull(), col(species_col))).alias(
            "species_richness"
        ),
    ]


def compute_diversity(
    abundance: DataFrame,
    keys: Sequence[str] = COMMUNITY_KEY,
    species_col: str = "species",
    amount_col: str = "normalized_amount",
) -> DataFrame:
    """Compute the Shannon index and richness per ``keys`` from one row per species with a positive or null amount."""
    return abundance.groupBy(*keys).agg(*diversity_measures(species_col, amount_col))


def aggregate_communities(species_totals: DataFrame) -> DataFrame:
    """Compute the position, diversity and number of abundances for every surveyed site-year, with or without algae.

    Positions are aggregated in the same pass as abundances, which avoids a second scan and a join to a site table.
    """
    return (
        species_totals.groupBy(*COMMUNITY_KEY)
        .agg(
            *merge_position_aggs(),
            *diversity_measures(),
            count("normalized_amount").alias("abundances"),
        )
        .select(
            *COMMUNITY_KEY,
            *mean_position(),
            "shannon_index",
            "species_richness",
            "abundances",
        )
    )


def _derived_indices() -> dict[str, Column]:
    shannon = col("shannon_index")
    return {
        "pielou_evenness": pielou_evenness(shannon, col("species_richness")),
        "hill_1d": hill_number(shannon),
    }


def biodiversity(species_totals: DataFrame) -> DataFrame:
    """Build the biodiversity mart for the years in ``species_totals``.

    Rows with a null site name mix many locations, so their output row is kept but reports no diversity.
    """
    named_site_amount = when(col("site_name").isNotNull(), col("normalized_amount"))
    sites = aggregate_communities(
        species_totals.withColumn("normalized_amount", named_site_amount)
    )
    region = ca_region(col("state"), col("latitude"))
    return sites.drop("abundances").withColumns(
        {**_derived_indices(), "ca_region": region}
    )


def compute_fauna_diversity(sites: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the diversity of animal counts at each of the ``sites``. ``is_surveyed`` separates zero from unknown."""
    term = when(
        col("classcode").isNotNull(), extrapolate(col("amount"), col("distance"))
    )
    abundance = (
        counts.groupBy(
            "state", col("site").alias("site_name"), col("classcode").alias("species")
        )
        .agg(*abundance_sums(term))
        .withColumn("normalized_amount", positive_abundance())
    )
    return (
        sites.join(compute_diversity(abundance, SITE_KEY), list(SITE_KEY), "left")
        .select(
            *sites.columns,
            col("species_richness").isNotNull().alias("is_surveyed"),
            coalesce("shannon_index", lit(0.0)).alias("shannon_index"),
            coalesce("species_richness", lit(0)).alias("species_richness"),
        )
        .withColumns(_derived_indices())
    )
