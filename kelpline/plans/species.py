"""Species-level analyses across the three states."""

from pyspark.sql import DataFrame, SparkSession

from kelpline.operators import checklist, species
from kelpline.sources.raw import SPECIES_LIST, read_observations
from kelpline.sources.warehouse import publish_table


def all_species_density(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish individuals per metre by site, year and species, the all-species counterpart of the kelp mart."""
    return publish_table(
        "all_species_density",
        species.species_density(read_observations(spark, data_dir)),
        output_dir,
    )


def zero_filled_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish zero-filled counts for every listed species and transect, so years are comparable."""
    counts = checklist.zero_filled_counts(
        read_observations(spark, data_dir), SPECIES_LIST.read(spark, data_dir)
    )
    return publish_table("zero_filled_counts", counts, output_dir)


def species_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of surveyed sites where each listed species was found, per state and year."""
    return checklist.species_occupancy(
        read_observations(spark, data_dir), SPECIES_LIST.read(spark, data_dir)
    )


def species_gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites each species gained or lost per year, to track invasive algae."""
    return checklist.count_gains_and_losses(
        read_observations(spark, data_dir), SPECIES_LIST.read(spark, data_dir)
    )


def species_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find species pairs that co-occur on transects and compute their lift over chance."""
    return species.cooccurrence(read_observations(spark, data_dir))


def rarefied_richness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute species richness rarefied to three transects, since survey effort varies between sites."""
    return species.rarefied_richness(read_observations(spark, data_dir))


def depth_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each species' frequency and count per transect in 10-foot depth bands."""
    return species.depth_profile(read_observations(spark, data_dir))
