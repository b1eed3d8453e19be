"""Analyses of the algae communities underlying the biodiversity mart."""

from pyspark.sql import DataFrame, SparkSession

from kelpline.learning import bootstrap, clustering, ordination, similarity
from kelpline.operators import community
from kelpline.operators.hotspots import find_hotspots
from kelpline.operators.staging import stage_counts
from kelpline.plans.marts import build_biodiversity_mart
from kelpline.plans.models import stage_west_coast
from kelpline.protocol import REPORT_YEAR
from kelpline.sources.raw import INVERTEBRATES, read_observations
from kelpline.sources.scratch import checkpoint


def _stage_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_counts(read_observations(spark, data_dir))


def _load_composition(spark: SparkSession, data_dir: str, year: int) -> DataFrame:
    return community.compute_composition(stage_west_coast(spark, data_dir, year))


def species_shares(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute each species' abundance, share and rank per site to identify dominant species."""
    return community.species_shares(stage_west_coast(spark, data_dir, year)).drop(
        "year"
    )


def top_sites_by_hill(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank the top ten sites per region by Hill number (effective number of species)."""
    return community.top_sites(stage_west_coast(spark, data_dir, year))


def diversity_classes(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count sites by region and diversity class, with separate classes for zero and one species."""
    return community.diversity_classes(stage_west_coast(spark, data_dir, year))


def diversity_hotspots(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find diversity hot and cold spots to distinguish widespread barrens from isolated low-diversity sites."""
    return find_hotspots(
        build_biodiversity_mart(read_observations(spark, data_dir), year), "hill_1d"
    )


def regional_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose diversity per region and year into within-site (alpha) and between-site (beta) components."""
    return community.regional_diversity(_stage_all_years(spark, data_dir))


def community_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot abundance into a site-year by species matrix, the format ecology tools expect."""
    return community.community_matrix(_stage_all_years(spark, data_dir))


def community_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute species turnover at each site since its previous survey year."""
    return community.compute_turnover(_stage_all_years(spark, data_dir))


def subsampling_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much extrapolating to a full transect increases each species' total, by state and year."""
    return community.subsampling_effect(_stage_all_years(spark, data_dir))


def urchins_and_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join urchin density with algae diversity per site and year to identify urchin barrens."""
    return community.urchins_and_diversity(
        _stage_all_years(spark, data_dir), INVERTEBRATES.read(spark, data_dir)
    )


def community_ordination(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Project sites onto the first two principal components of species composition for an ordination plot."""
    return ordination.compute_pca_scores(_load_composition(spark, data_dir, year))


def community_types(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Cluster sites into five community types by species composition."""
    return clustering.cluster_communities(_load_composition(spark, data_dir, year))


def community_type_profiles(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Profile each community type by its composition and indicator species so that it can be labelled."""
    shares = checkpoint(_load_composition(spark, data_dir, year))
    return community.compute_type_profiles(
        shares, clustering.cluster_communities(shares)
    )


def similar_sites(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find each site's approximate five nearest neighbours by species composition across the whole coast."""
    return similarity.find_similar_sites(_load_composition(spark, data_dir, year))


def shannon_bootstrap(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each site's Shannon index to assess differences between sites."""
    return bootstrap.bootstrap_shannon_intervals(
        read_observations(spark, data_dir), year
    )
