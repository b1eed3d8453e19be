"""Analyses and statistical models of Giant Kelp status, trends and plant size."""

from pyspark.sql import DataFrame, SparkSession

from kelpline.learning import detection, forecast, imputation, presence, year_index
from kelpline.operators import kelp_trends, sketches
from kelpline.protocol import REPORT_YEAR
from kelpline.sources.raw import read_california, read_observations


def kelp_site_year_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy and density per California site-year from 2018, counting transects without kelp as zero."""
    return kelp_trends.site_year_occupancy(read_california(spark, data_dir)).drop(
        "state"
    )


def kelp_status_grid(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the kelp status for every California site and year, distinguishing absent from unsurveyed."""
    return kelp_trends.build_status_grid(
        read_california(spark, data_dir), last_year=year
    ).drop("state")


def kelp_loss_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of kelp loss per California site, with their duration in survey years and recovery year."""
    return kelp_trends.find_loss_spells(read_california(spark, data_dir)).drop("state")


def kelp_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each California site's density with its previous survey year and its three-year rolling mean."""
    return kelp_trends.year_over_year(read_california(spark, data_dir)).drop("state")


def kelp_site_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the long-term linear trend in density at each California site."""
    return kelp_trends.site_trends(read_california(spark, data_dir)).drop("state")


def regional_kelp_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate California kelp metrics by region and year, with subtotals for each and a grand total."""
    return kelp_trends.regional_rollup(read_california(spark, data_dir))


def kelp_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate survey effort and kelp per year on a quarter-degree grid, for maps that cannot render every site."""
    return kelp_trends.aggregate_by_grid_cell(read_observations(spark, data_dir))


def approx_stipe_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of plant size (stipes per holdfast) for each state and year."""
    return sketches.stipe_quantiles(read_observations(spark, data_dir))


def kelp_year_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yearly density index for California, controlling for which sites were surveyed."""
    return year_index.density_index(read_california(spark, data_dir))


def kelp_detection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly site occupancy and per-transect detection probability to assess recorded absences."""
    return detection.estimate_occupancy_and_detection(read_california(spark, data_dir))


def kelp_presence_model(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Predict kelp presence on each California transect in ``year`` using a model trained on earlier years."""
    return presence.predict_presence(read_california(spark, data_dir), year).drop(
        "state"
    )


def kelp_forecast(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Forecast each California site's density in ``year`` from earlier years and include the observed value."""
    return forecast.forecast_density(read_california(spark, data_dir), year).drop(
        "state"
    )


def impute_missing_stipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing stipe counts for California plants, since missing counts bias densities downward."""
    return imputation.impute_stipes(read_california(spark, data_dir)).drop("state")
