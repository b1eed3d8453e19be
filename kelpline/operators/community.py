"""Community-level algae metrics, computed from effort-corrected abundances.

The operators take staged counts (see ``staging``). Window functions run over aggregated abundances (one row
per site, year and species), never over raw observations.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    exp,
    lag,
    least,
    lit,
    log,
    rank,
    row_number,
    sqrt,
    try_divide,
    when,
)

from kelpline.functions.geo import coast_region
from kelpline.functions.indices import shannon_entropy, hill_number
from kelpline.functions.logic import all_not_null, null_to_false
from kelpline.functions.means import LATITUDE
from kelpline.functions.species import extrapolate
from kelpline.operators.diversity import (
    COMMUNITY_KEY,
    aggregate_communities,
    normalized_abundance,
    aggregate_species,
)
from kelpline.operators.sites import SITE_KEY, SITE_YEAR_KEY, filter_valid_site_years
from kelpline.protocol import FULL_TRANSECT_M, URCHIN

# Species with a dedicated column in the community matrix.
MATRIX_SPECIES = {
    "giant_kelp": "Giant Kelp",
    "feather_boa_kelp": "Feather Boa Kelp",
    "southern_sea_palm": "Southern Sea Palm",
    "torn_kelp": "Torn Kelp",
    "laminaria_spp": "Laminaria Spp",
    "horn_weed": "Horn Weed",
    "wire_weed": "Wire Weed",
}


def _filter_with_site_and_year(staged: DataFrame) -> DataFrame:
    return staged.filter(all_not_null("site_name", "year"))


def _filter_identified_species(staged: DataFrame) -> DataFrame:
    return _filter_with_site_and_year(staged).filter(all_not_null("classcode"))


def _survey_year() -> Column:
    return col("year").alias("survey_year")


def _get_sites_with_region(staged: DataFrame) -> DataFrame:
    sites = aggregate_communities(aggregate_species(_filter_with_site_and_year(staged)))
    return sites.withColumn("region", coast_region(col("state"), col("latitude")))


def species_shares(staged: DataFrame) -> DataFrame:
    """Return each abundance with its share of the site-year total and its rank; ties to six decimals share a rank."""
    amount = col("normalized_amount")
    community_window = Window.partitionBy(*COMMUNITY_KEY)
    total = F.sum(amount).over(community_window)
    return normalized_abundance(
        aggregate_species(_filter_with_site_and_year(staged))
    ).select(
        *SITE_KEY,
        "year",
        "species",
        amount,
        total.alias("site_total"),
        (amount / total).alias("share"),
        rank()
        .over(community_window.orderBy(F.round(amount, 6).desc()))
        .cast("long")
        .alias("abundance_rank"),
    )


def compute_composition(staged: DataFrame) -> DataFrame:
    """Compute each species' ``share`` per site and year, excluding rows without a species code."""
    return species_shares(_filter_identified_species(staged)).select(
        *SITE_KEY, "year", "species", "share"
    )


def hellinger_transform(composition: DataFrame) -> DataFrame:
    """Convert each site to a unit vector, with the square root of each species' share as its ``value``.

    Rounding gives identical communities identical vectors, regardless of floating-point summation order.
    """
    return composition.select(
        *SITE_KEY, "species", F.round(sqrt("share"), 12).alias("value")
    )


def top_sites(snapshot: DataFrame, per_region: int = 10) -> DataFrame:
    """Return each region's most diverse sites by Hill number. Each task shuffles only its local top N."""
    rank_window = Window.partitionBy("region").orderBy(desc("hill_1d"), "site_name")
    return (
        _get_sites_with_region(snapshot)
        .withColumn("hill_1d", hill_number(col("shannon_index")))
        .withColumn("site_rank", row_number().over(rank_window))
        .filter(col("site_rank") <= per_region)
        .select(
            "region",
            col("site_rank").cast("long"),
            "site_name",
            "shannon_index",
            "hill_1d",
        )
    )


def diversity_classes(snapshot: DataFrame) -> DataFrame:
    """Compute the count and share of each region's sites in each Shannon index class."""
    shannon = col("shannon_index")
    richness = col("abundances")
    diversity_class = (
        when(richness == 0, "no_species")
        .when(richness == 1, "one_species")
        .when(shannon < 1, "low")
        .when(shannon < 2, "moderate")
        .when(shannon <= 3, "good")
        .otherwise("high")
    )
    return (
        _get_sites_with_region(snapshot)
        .groupBy("region", diversity_class.alias("diversity_class"))
        .agg(F.count("*").alias("sites"))
        .withColumn(
            "share", col("sites") / F.sum("sites").over(Window.partitionBy("region"))
        )
    )


def regional_diversity(staged: DataFrame) -> DataFrame:
    """Compute alpha (within-site), gamma (pooled) and beta (gamma / alpha) diversity per region and year.

    Sites are weighted equally. Each site's shares sum to 1 and its entropy is a sum over its species, so all three
    can be derived from sums per region, year and species.
    """
    community_window = Window.partitionBy(*COMMUNITY_KEY)
    share = col("share")
    pooled = (
        aggregate_species(_filter_identified_species(staged))
        .select(
            "state",
            "year",
            "species",
            (
                col("normalized_amount")
                / F.sum("normalized_amount").over(community_window)
            ).alias("share"),
            *LATITUDE.merged(community_window),
        )
        .filter(share.isNotNull())
        .groupBy(
            coast_region(col("state"), LATITUDE.value()).alias("region"),
            _survey_year(),
            "species",
        )
        .agg(
            F.sum(share).alias("share"),
            F.sum(-share * log(share)).alias("within_sites"),
        )
    )
    site_count = F.round(F.sum(share))
    alpha = exp(F.sum("within_sites") / site_count)
    gamma = exp(shannon_entropy(share))
    return pooled.groupBy("region", "survey_year").agg(
        site_count.cast("long").alias("sites"),
        alpha.alias("alpha"),
        (gamma / alpha).alias("beta"),
        gamma.alias("gamma"),
    )


def community_matrix(
    staged: DataFrame, columns: Mapping[str, str] = MATRIX_SPECIES
) -> DataFrame:
    """Pivot abundances to one row per site and year, with a column per named species and one for all others."""
    species = col("species")
    conditions = {column: species == name for column, name in columns.items()}
    conditions["other_species"] = ~null_to_false(species.isin(*columns.values()))
    aggregations = (
        coalesce(F.sum(when(condition, col("normalized_amount"))), lit(0.0)).alias(
            column
        )
        for column, condition in conditions.items()
    )
    return (
        aggregate_species(_filter_with_site_and_year(staged))
        .groupBy(*SITE_KEY, _survey_year())
        .agg(*aggregations)
    )


def compute_turnover(staged: DataFrame) -> DataFrame:
    """Compute species gained, lost and retained, and share overlap, against a site's previous year with abundances."""
    year = col("year")
    amount = col("normalized_amount")
    community_window = Window.partitionBy(*COMMUNITY_KEY)
    site_window = Window.partitionBy(*SITE_KEY).orderBy(year)
    species_window = Window.partitionBy(*SITE_KEY, "species").orderBy(year)
    abundances = (
        normalized_abundance(aggregate_species(_filter_identified_species(staged)))
        .withColumn("visit", dense_rank().over(site_window))
        .withColumn("share", amount / F.sum(amount).over(community_window))
    )
    is_retained = lag("visit").over(species_window) == col("visit") - 1
    share_overlap = when(is_retained, least("share", lag("share").over(species_window)))
    site_years = (
        abundances.withColumn("in_common", share_overlap)
        .groupBy(*SITE_KEY, year)
        .agg(
            F.count("*").alias("richness"),
            F.count("in_common").alias("species_kept"),
            coalesce(F.sum("in_common"), lit(0.0)).alias("similarity"),
        )
    )
    return site_years.select(
        *SITE_KEY,
        _survey_year(),
        lag(year).over(site_window).alias("previous_year"),
        (col("richness") - col("species_kept")).alias("species_gained"),
        (lag("richness").over(site_window) - col("species_kept")).alias("species_lost"),
        "species_kept",
        "similarity",
    ).filter(all_not_null("previous_year"))


def subsampling_effect(staged: DataFrame) -> DataFrame:
    """Compute raw totals, totals extrapolated to full transects and their ratio per state, year and species."""
    count = when(col("is_canopy_kelp"), col("stipes_raw")).otherwise(col("amount_raw"))
    distance = col("distance")
    return (
        staged.filter(all_not_null("year", "classcode") & (count > 0) & (distance > 0))
        .groupBy("state", _survey_year(), "species")
        .agg(
            F.count("*").alias("row_count"),
            count_if(distance < FULL_TRANSECT_M).alias("subsampled_rows"),
            F.sum(count).alias("raw_total"),
            F.sum(extrapolate(count, distance)).alias("extrapolated_total"),
        )
        .withColumn("uplift", col("extrapolated_total") / col("raw_total"))
    )


def urchins_and_diversity(staged: DataFrame, invertebrates: DataFrame) -> DataFrame:
    """Join the algae Shannon index with urchins per full transect, for site-years with both survey types."""
    amount = col("amount")
    distance = col("distance")
    is_transect = all_not_null("survey_date", "transect")
    is_urchin = (
        is_transect & col("classcode").contains(URCHIN) & (amount > 0) & (distance > 0)
    )
    transect_count = count_if(is_transect)
    urchins = (
        filter_valid_site_years(invertebrates)
        .groupBy(*SITE_YEAR_KEY, "survey_date", "transect")
        .agg(
            F.sum(when(is_urchin, extrapolate(amount, distance)).otherwise(0.0)).alias(
                "urchins"
            )
        )
        .groupBy(*SITE_YEAR_KEY)
        .agg(
            transect_count.alias("invert_transects"),
            try_divide(F.sum("urchins"), transect_count).alias("urchins_per_transect"),
        )
    )
    algae = aggregate_communities(aggregate_species(staged)).select(
        *SITE_KEY, _survey_year(), "shannon_index"
    )
    return algae.join(urchins, list(SITE_YEAR_KEY))


def compute_type_profiles(shares: DataFrame, community_types: DataFrame) -> DataFrame:
    """Compute each species' mean share and frequency among the sites of each ``community_type``.

    ``indicator_value`` (Dufrêne and Legendre 1997) is 1 for a species found at all sites of the type and no others.
    """
    mean_share = col("mean_share")
    frequency = col("frequency")
    return (
        shares.join(community_types, list(SITE_KEY))
        .groupBy("community_type", "type_size", "species")
        .agg(
            (F.sum("share") / col("type_size")).alias("mean_share"),
            (F.count("*") / col("type_size")).alias("frequency"),
        )
        .withColumn(
            "indicator_value",
            frequency
            * mean_share
            / F.sum(mean_share).over(Window.partitionBy("species")),
        )
    )
