"""Standalone jobs for the staging and intermediate models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelpline.operators import diversity, kelp, sites, staging
from kelpline.protocol import REPORT_YEAR
from kelpline.sources.raw import ALGAE_CA, BAJA, read_observations
from kelpline.sources.warehouse import Warehouse, publish_tables

log = logging.getLogger(__name__)

INVALID_DATES = "invalid_survey_dates"


def warn_of_invalid_dates(warehouse: Warehouse) -> None:
    """Log the number of rows with invalid dates, if any, and the location of the report."""
    if (
        invalid_count := warehouse.read(INVALID_DATES)
        .agg(F.sum("row_count"))
        .first()[0]
    ):
        log.warning(
            "%d rows have a date that is not a real day; see %s",
            invalid_count,
            warehouse.location(INVALID_DATES),
        )


def _load_staged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_history(ALGAE_CA.read(spark, data_dir))


def invalid_survey_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List California's invalid date strings by site and year, so they can be traced to their data sheets."""
    return staging.count_invalid_dates(ALGAE_CA.read(spark, data_dir))


def stage_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage all California rows for the kelp models, and publish a report of unparseable dates."""
    warn_of_invalid_dates(
        publish_tables(
            spark, output_dir, {INVALID_DATES: invalid_survey_dates(spark, data_dir)}
        )
    )
    return _load_staged_history(spark, data_dir)


def stage_west_coast(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Stage one year of data from the three states as one table, with counts extrapolated to a full transect."""
    return staging.stage_snapshot(read_observations(spark, data_dir), year)


def stage_new_region(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Stage Baja California, whose counts arrive as strings, with the schema of the west-coast staging model."""
    return staging.stage_snapshot(read_observations(spark, data_dir, BAJA), year)


def normalized_abundance(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute normalized abundance per site and species: stipes for canopy kelps, plants for other species."""
    return diversity.normalized_abundance(
        diversity.aggregate_species(stage_west_coast(spark, data_dir, year))
    )


def shannon_diversity(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the Shannon index and species richness of every site with positive abundance."""
    return diversity.compute_diversity(normalized_abundance(spark, data_dir, year))


def west_coast_sites(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """List every site surveyed in the given year with its mean coordinates, regardless of abundance."""
    return sites.site_positions(stage_west_coast(spark, data_dir, year))


def site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List California's sites with their mean coordinates and the range and number of years surveyed."""
    return sites.site_history(_load_staged_history(spark, data_dir))


def kelp_transect_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Giant Kelp plants and stipes on each California transect, and compute stipes per metre and per 30 m."""
    return kelp.transect_density(
        kelp.aggregate_fragments(kelp.plants(_load_staged_history(spark, data_dir)))
    )


def kelp_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zero-count rows for California transects without Giant Kelp, to distinguish them from unsurveyed ones."""
    return kelp.infer_absences(
        kelp.aggregate_fragments(_load_staged_history(spark, data_dir))
    )
