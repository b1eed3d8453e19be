"""Temporal and spatial Giant Kelp trends. All window functions here operate on one row per site-year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    grouping,
    lag,
    lit,
    map_from_entries,
    regr_slope,
    sequence,
    struct,
    try_divide,
    when,
)

from kelpline.functions.geo import ca_region
from kelpline.functions.logic import all_not_null
from kelpline.functions.means import LATITUDE
from kelpline.functions.species import is_holdfast
from kelpline.operators.sites import SITE_KEY, SITE_YEAR_KEY, filter_valid_site_years
from kelpline.operators.transects import aggregate_kelp_transects, yearly_kelp_density
from kelpline.protocol import ABSENCE_FROM_YEAR, FIRST_YEAR, REPORT_YEAR


def _yearly_holdfasts(observations: DataFrame) -> DataFrame:
    return (
        filter_valid_site_years(observations)
        .groupBy(*SITE_YEAR_KEY)
        .agg(count_if(is_holdfast()).alias("holdfasts"))
    )


def site_year_occupancy(
    observations: DataFrame, from_year: int = ABSENCE_FROM_YEAR
) -> DataFrame:
    """Compute kelp occupancy and mean density per site-year, treating transects without kelp as zero density."""
    has_kelp = col("holdfasts") > 0
    transect_count = count("*")
    kelp_count = count_if(has_kelp)
    status = (
        when(kelp_count == 0, "absent")
        .when(kelp_count == transect_count, "present")
        .otherwise("patchy")
    )
    return (
        aggregate_kelp_transects(observations.filter(col("survey_year") >= from_year))
        .groupBy(*SITE_YEAR_KEY)
        .agg(
            transect_count.alias("transects"),
            kelp_count.alias("transects_with_kelp"),
            status.alias("kelp_status"),
            avg(when(has_kelp, col("density")).otherwise(0.0)).alias(
                "mean_stipes_per_meter"
            ),
        )
    )


def build_status_grid(
    observations: DataFrame, first_year: int = FIRST_YEAR, last_year: int = REPORT_YEAR
) -> DataFrame:
    """Build a dense site-year grid of kelp status: present, absent, unreliable or unsurveyed.

    A year without kelp is unreliable if it precedes ``ABSENCE_FROM_YEAR``. Each site's years are collected
    into a map, bounded in size by the year range, and expanded into rows after the last shuffle.
    """
    year = col("survey_year")
    holdfasts_by_year = col("by_year")
    holdfasts = holdfasts_by_year[year]
    status = (
        when(holdfasts.isNull(), "unsurveyed")
        .when(holdfasts > 0, "present")
        .when(year >= ABSENCE_FROM_YEAR, "absent")
        .otherwise("unreliable")
    )
    return (
        _yearly_holdfasts(observations.filter(year.between(first_year, last_year)))
        .groupBy(*SITE_KEY)
        .agg(map_from_entries(collect_list(struct(year, "holdfasts"))).alias("by_year"))
        .withColumn(
            "survey_year",
            explode(sequence(lit(first_year).cast("long"), lit(last_year))),
        )
        .select(
            *SITE_YEAR_KEY,
            status.alias("kelp_status"),
            when(status != "unreliable", holdfasts).alias("holdfasts"),
            F.max(when(holdfasts > 0, year))
            .over(Window.partitionBy(*SITE_KEY).orderBy(year))
            .alias("last_present_year"),
        )
    )


def find_loss_spells(observations: DataFrame) -> DataFrame:
    """Find runs of absent years after a year with kelp. Unsurveyed and unreliable years never start or end a run."""
    year = col("survey_year")
    is_present = col("holdfasts") > 0
    site_window = Window.partitionBy(*SITE_KEY)
    present_year = when(is_present, year)
    return (
        _yearly_holdfasts(observations)
        .withColumns(
            {
                "last_seen_year": F.max(present_year).over(site_window.orderBy(year)),
                "recovered_year": F.min(present_year).over(
                    site_window.orderBy(year.desc())
                ),
            }
        )
        .filter(
            ~is_present & (year >= ABSENCE_FROM_YEAR) & all_not_null("last_seen_year")
        )
        .groupBy(*SITE_KEY, "last_seen_year", "recovered_year")
        .agg(
            F.min(year).alias("first_absent_year"),
            F.max(year).alias("last_absent_year"),
            count("*").alias("absent_years"),
        )
        .select(
            *SITE_KEY,
            "first_absent_year",
            "last_absent_year",
            "absent_years",
            "last_seen_year",
            "recovered_year",
        )
    )


def year_over_year(observations: DataFrame) -> DataFrame:
    """Compare each site-year's density with the previous measured year and add a three-year rolling mean."""
    site_window = Window.partitionBy(*SITE_KEY).orderBy("survey_year")
    return yearly_kelp_density(observations).select(
        *SITE_YEAR_KEY,
        col("density").alias("stipes_per_meter"),
        lag("survey_year").over(site_window).alias("previous_year"),
        try_divide("density", lag("density").over(site_window)).alias("change_ratio"),
        avg("density").over(site_window.rangeBetween(-2, 0)).alias("three_year_mean"),
    )


def site_trends(observations: DataFrame, min_years: int = 3) -> DataFrame:
    """Compute the least-squares slope of density against year for sites measured in at least ``min_years`` years."""
    return (
        yearly_kelp_density(observations)
        .groupBy(*SITE_KEY)
        .agg(
            count("*").alias("years_used"),
            F.min("survey_year").alias("first_year"),
            F.max("survey_year").alias("last_year"),
            avg("density").alias("mean_density"),
            regr_slope("density", "survey_year").alias("slope_per_year"),
        )
        .filter(col("years_used") >= min_years)
    )


def regional_rollup(observations: DataFrame) -> DataFrame:
    """Aggregate California kelp by region and year, with totals across regions ('All') and years (null).

    Each site belongs to one region, so totals across years count only its first year to avoid a distinct count.
    """
    year = col("survey_year")
    site_window = Window.partitionBy(*SITE_KEY)
    site_years = (
        aggregate_kelp_transects(observations)
        .groupBy(*SITE_YEAR_KEY)
        .agg(
            count("*").alias("transects"),
            F.sum("holdfasts").alias("holdfasts"),
            F.sum("density").alias("densities"),
            count("density").alias("measured"),
            *LATITUDE.merged(),
        )
        .select(
            year,
            "transects",
            "holdfasts",
            "densities",
            "measured",
            (year == F.min(year).over(site_window)).alias("is_first_year"),
            "state",
            *LATITUDE.merged(site_window),
        )
    )
    return (
        site_years.withColumn("ca_region", ca_region(col("state"), LATITUDE.value()))
        .cube("ca_region", year)
        .agg(
            when(grouping(year) == 1, count_if("is_first_year"))
            .otherwise(count("*"))
            .alias("sites"),
            F.sum("transects").alias("transects"),
            F.sum("holdfasts").alias("holdfasts"),
            try_divide(F.sum("densities"), F.sum("measured")).alias(
                "mean_stipes_per_meter"
            ),
        )
        .fillna({"ca_region": "All"})
    )


def aggregate_by_grid_cell(
    observations: DataFrame, cell_degrees: float = 0.25
) -> DataFrame:
    """Aggregate sites, transects and kelp by grid cell and year. Cells are keyed by their south-west corner."""
    corner = {
        f"cell_{axis}": floor(col(axis) / cell_degrees) * cell_degrees
        for axis in ("latitude", "longitude")
    }
    return (
        aggregate_kelp_transects(observations)
        .filter(all_not_null("latitude", "longitude"))
        .withColumns(corner)
        .groupBy(*corner, "survey_year")
        .agg(
            count_distinct(*SITE_KEY).alias("sites"),
            count("*").alias("transects"),
            count_if(col("holdfasts") > 0).alias("transects_with_kelp"),
            coalesce(F.sum("stipes_per_30m") / count("*"), lit(0.0)).alias(
                "stipes_per_30m"
            ),
        )
    )
