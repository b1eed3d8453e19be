"""Site locations and survey history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    when,
)

from kelpline.functions.logic import all_not_null
from kelpline.functions.means import mean_position, partial_position_aggs

SITE_KEY = ("state", "site_name")
SITE_YEAR_KEY = (*SITE_KEY, "survey_year")


def filter_named_sites(observations: DataFrame) -> DataFrame:
    """Keep observations with a non-null ``site`` and rename that column to ``site_name``."""
    return observations.filter(all_not_null("site")).withColumnRenamed(
        "site", "site_name"
    )


def filter_valid_site_years(observations: DataFrame) -> DataFrame:
    """Apply ``filter_named_sites`` and drop observations with a null survey year."""
    return filter_named_sites(observations).filter(all_not_null("survey_year"))


def site_positions(df: DataFrame) -> DataFrame:
    """Compute unrounded mean coordinates per ``state`` and ``site_name``."""
    sites = df.groupBy(*SITE_KEY).agg(*partial_position_aggs())
    return sites.select("site_name", "state", *mean_position())


def site_history(history: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Compute each staged site's mean coordinates to six decimals and its range and count of survey years.

    Each row represents ``weight`` observations, so ``history`` may be pre-aggregated.
    """
    year_aggs = {
        "first_survey_year": F.min("survey_year"),
        "last_survey_year": F.max("survey_year"),
        "years_surveyed": count_distinct("survey_year"),
    }
    return (
        history.groupBy("site_name")
        .agg(
            *partial_position_aggs(weight),
            *(measure.alias(name) for name, measure in year_aggs.items())
        )
        .select("site_name", *mean_position(places=6), *year_aggs)
    )


def survey_coverage(observations: DataFrame) -> DataFrame:
    """Summarise each site's survey coverage: year range, gaps and longest run of consecutive years."""
    year = col("survey_year")
    site_window = Window.partitionBy(*SITE_KEY).orderBy(year)
    site_years = (
        filter_valid_site_years(observations)
        .select(*SITE_YEAR_KEY)
        .distinct()
        .withColumn("gap", year - lag(year).over(site_window) - 1)
        .withColumn(
            "run_start", F.max(when(~col("gap").eqNullSafe(0), year)).over(site_window)
        )
    )
    return site_years.groupBy(*SITE_KEY).agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        count("*").alias("years_surveyed"),
        (count("*") / (F.max(year) - F.min(year) + 1)).alias("coverage"),
        count_if(col("gap") > 0).alias("gaps"),
        coalesce(F.max("gap"), lit(0)).alias("longest_gap"),
        F.max(year - col("run_start") + 1).alias("longest_run"),
    )
