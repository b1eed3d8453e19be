"""Streaming diversity, kelp density and absence tables, computed from the latest version of each survey."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when

from kelpline.functions.logic import all_not_null, null_to_false
from kelpline.functions.species import is_holdfast
from kelpline.operators.diversity import (
    abundance_term,
    compute_diversity,
    positive_abundance,
)
from kelpline.operators.sites import SITE_KEY, SITE_YEAR_KEY
from kelpline.operators.staging import stage_counts
from kelpline.operators.transects import TRANSECT_KEY
from kelpline.protocol import ABSENCE_FROM_YEAR
from kelpline.streaming.live_table import AVAILABLE_NOW, LiveTable, Pace

_SURVEY = (*SITE_KEY, "survey_date")
_SURVEY_KEY = ("site_name", "state", "survey_date")
_DELIVERED_ROW = ("row_id", *_SURVEY, "batch_id")


def _filter_latest_versions(tallies: DataFrame) -> DataFrame:
    """Keep only the aggregates from each survey's latest batch.

    Every row produces a partial aggregate, even if the result excludes it. A survey's latest batch_id is therefore
    always stored, and rows from older batches are dropped however late they arrive.
    """
    with_latest_batch_df = tallies.withColumn(
        "newest", F.max("batch_id").over(Window.partitionBy(*_SURVEY))
    )
    return with_latest_batch_df.filter(col("batch_id") == col("newest")).drop("newest")


def _filter_valid_survey_keys(rows: DataFrame) -> DataFrame:
    return rows.filter(all_not_null("site", "survey_date"))


def _prepare_species_counts(rows: DataFrame) -> DataFrame:
    staged_df = stage_counts(
        _filter_valid_survey_keys(rows),
        "row_id",
        "batch_id",
        "survey_year",
        "survey_date",
    )
    abundance = abundance_term()
    amount_columns = abundance.alias("net_amount"), F.abs(abundance).alias(
        "gross_amount"
    )
    return staged_df.select(*_DELIVERED_ROW, "survey_year", "species", *amount_columns)


def _compute_diversity(tallies: DataFrame) -> DataFrame:
    abundance_df = (
        tallies.filter(all_not_null("survey_year"))
        .groupBy(*SITE_YEAR_KEY, "species")
        .agg(
            F.sum("net_amount").alias("net_amount"),
            F.sum("gross_amount").alias("gross_amount"),
        )
        .withColumn("normalized_amount", positive_abundance())
    )
    return compute_diversity(abundance_df, SITE_YEAR_KEY)


def _with_plant_count(rows: DataFrame) -> DataFrame:
    renamed_df = _filter_valid_survey_keys(rows).withColumnsRenamed(
        {"site": "site_name", "transect": "transect_number"}
    )
    return renamed_df.withColumn(
        "plant_count", null_to_false(is_holdfast()).cast("long")
    )


def _prepare_kelp_counts(rows: DataFrame) -> DataFrame:
    is_plant = col("plant_count") > 0
    return _with_plant_count(rows).select(
        *_DELIVERED_ROW,
        "transect_number",
        "plant_count",
        when(is_plant, col("stipes")).alias("total_stipes"),
        when(is_plant, col("distance")).alias("distance_surveyed_m"),
    )


def _compute_density(tallies: DataFrame) -> DataFrame:
    return tallies.filter(
        all_not_null("transect_number") & (col("plant_count") > 0)
    ).select(
        *_SURVEY,
        "transect_number",
        "batch_id",
        "plant_count",
        "total_stipes",
        "distance_surveyed_m",
        F.round(try_divide("total_stipes", "distance_surveyed_m"), 4).alias(
            "stipes_per_meter"
        ),
    )


def _prepare_observation_counts(rows: DataFrame) -> DataFrame:
    return _with_plant_count(rows).select(
        *_DELIVERED_ROW,
        "survey_year",
        "transect_number",
        "plant_count",
        lit(1).alias("row_count"),
    )


def _find_absences(tallies: DataFrame) -> DataFrame:
    is_eligible = all_not_null("transect_number") & (
        col("survey_year") >= ABSENCE_FROM_YEAR
    )
    return tallies.filter(is_eligible & (col("plant_count") == 0)).select(
        *TRANSECT_KEY, "batch_id", "row_count"
    )


BIODIVERSITY = LiveTable(
    "live_biodiversity",
    tally_key=_SURVEY_KEY,
    result_key=("site_name", "state"),
    tally=_prepare_species_counts,
    merges={"net_amount": F.sum, "gross_amount": F.sum},
    retain=_filter_latest_versions,
    report=_compute_diversity,
)
TRANSECT_DENSITY = LiveTable(
    "live_transect_density",
    tally_key=_SURVEY_KEY,
    result_key=_SURVEY_KEY,
    tally=_prepare_kelp_counts,
    merges={"plant_count": F.sum, "total_stipes": F.sum, "distance_surveyed_m": F.max},
    retain=_filter_latest_versions,
    report=_compute_density,
)
ABSENCES = LiveTable(
    "live_absences",
    tally_key=_SURVEY_KEY,
    result_key=_SURVEY_KEY,
    tally=_prepare_observation_counts,
    merges={"plant_count": F.sum, "row_count": F.sum},
    retain=_filter_latest_versions,
    report=_find_absences,
)


def stream_biodiversity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the Shannon index and species richness per site and year as surveys and corrections arrive."""
    return BIODIVERSITY.follow(spark, data_dir, output_dir, pace)


def stream_transect_density(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain Giant Kelp plant counts, stipe counts and density per transect; a correction can delete a row."""
    return TRANSECT_DENSITY.follow(spark, data_dir, output_dir, pace)


def stream_absences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the table of transects without Giant Kelp; a late or corrected kelp row retracts the absence."""
    return ABSENCES.follow(spark, data_dir, output_dir, pace)
