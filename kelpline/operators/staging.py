"""Staging transformations that rename, cast and flag raw data, preserving row counts and avoiding shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from kelpline.functions.logic import all_not_null, null_to_false
from kelpline.functions.species import extrapolate, is_canopy, recode_species
from kelpline.functions.text import parse_day, trim_space
from kelpline.protocol import FULL_TRANSECT_M, REPORT_YEAR, UNIDENTIFIED_KELP


def stage_history(raw: DataFrame, *extra_columns: Column) -> DataFrame:
    """Stage one region's full history for the kelp models.

    Species names are trimmed, and invalid dates become null (see ``count_invalid_dates``).
    ``extra_columns`` are passed through to the output.
    """
    return raw.select(
        col("site").alias("site_name"),
        "latitude",
        "longitude",
        "survey_year",
        parse_day(col("survey_date")).alias("survey_date"),
        "depth_ft",
        col("transect").alias("transect_number"),
        trim_space(col("classcode")).alias("species_common_name"),
        "amount",
        col("stipes").alias("stipe_count"),
        col("distance").alias("distance_surveyed_m"),
        (all_not_null("amount") & (col("amount") == 1)).alias("is_presence_record"),
        null_to_false(col("distance") < FULL_TRANSECT_M).alias("is_subsampled"),
        *extra_columns,
    )


def count_invalid_dates(raw: DataFrame) -> DataFrame:
    """Count rows by site and year for each date string that ``stage_history`` converts to null."""
    raw_date = col("survey_date")
    return (
        raw.filter(raw_date.isNotNull() & parse_day(raw_date).isNull())
        .groupBy(col("site").alias("site_name"), "survey_year", "survey_date")
        .agg(count("*").alias("row_count"))
    )


def stage_counts(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage observations for the diversity models, merging size bins and scaling counts to a full transect.

    Species names are not trimmed here, so a padded or misspelled code is treated as a separate species.
    ``extra_columns`` are passed through to the output.
    """
    species = recode_species(col("classcode"))
    distance = col("distance")
    return observations.select(
        col("site").alias("site_name"),
        col("survey_year").alias("year"),
        "classcode",
        species.alias("species"),
        col("amount").alias("amount_raw"),
        col("stipes").alias("stipes_raw"),
        distance,
        extrapolate(col("amount"), distance).alias("amount_extrapolated"),
        extrapolate(col("stipes"), distance).alias("stipes_extrapolated"),
        "latitude",
        "longitude",
        "state",
        is_canopy(species).alias("is_canopy_kelp"),
        null_to_false(species == UNIDENTIFIED_KELP).alias("is_no_blade_kelp"),
        *extra_columns,
    )


def stage_snapshot(observations: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Apply ``stage_counts`` to a single survey year."""
    return stage_counts(observations.filter(col("survey_year") == year))


def stage_history_and_counts(observations: DataFrame) -> DataFrame:
    """Stage the columns of both ``stage_history`` and ``stage_counts``, which share site name and coordinates."""
    history_columns = stage_history(observations).columns
    counts_columns = stage_counts(observations).columns
    staged = stage_counts(
        observations,
        *(name for name in observations.columns if name not in counts_columns),
    )
    return stage_history(
        staged, *(col(name) for name in counts_columns if name not in history_columns)
    )
