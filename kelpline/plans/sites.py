"""Site network and survey effort analyses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kelpline.operators import complexes, neighbours, sites, sketches
from kelpline.protocol import REPORT_YEAR
from kelpline.sources.raw import read_observations


def survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how regularly each site was surveyed, since a gap in coverage can look like a loss of kelp."""
    return sites.survey_coverage(read_observations(spark, data_dir))


def approx_survey_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survey effort as approximate distinct counts of sites, surveys and transects per state and year."""
    return sketches.estimate_survey_effort(read_observations(spark, data_dir))


def nearest_sites(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find each site's three nearest neighbours among the sites surveyed in ``year``, for local comparison."""
    observations = read_observations(spark, data_dir).filter(col("survey_year") == year)
    return neighbours.nearest_sites(
        sites.site_positions(sites.filter_named_sites(observations))
    )


def site_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of sites linked within 300 m, to identify renamed sites and contiguous reefs."""
    return complexes.find_site_complexes(
        sites.site_positions(
            sites.filter_named_sites(read_observations(spark, data_dir))
        )
    )
