"""Incremental survey updates. A survey is keyed by state, site and date; its highest batch_id is the current version."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, lit, when

from kelpline.operators.joins import join_lookup, anti_join
from kelpline.sources.schemas import OBSERVATION_COLUMNS

SURVEY_KEY = ("state", "site", "survey_date")


def rejection_reason(states: Collection[str]) -> Column:
    """Return the rejection reason for an update row, or null if its survey key is valid for ``states``."""
    return (
        when(~col("state").isin(*states), "unknown_state")
        .when(col("site").isNull(), "no_site")
        .when(col("survey_date").isNull(), "no_date")
    )


def get_accepted_updates(updates: DataFrame, states: Collection[str]) -> DataFrame:
    """Return deduplicated update rows with a valid survey key. Redelivered rows are exact duplicates."""
    return updates.filter(rejection_reason(states).isNull()).distinct()


def rejected_updates(updates: DataFrame, states: Collection[str]) -> DataFrame:
    """Return deduplicated update rows with an invalid survey key, adding a ``reason`` column."""
    return (
        updates.withColumn("reason", rejection_reason(states))
        .filter(col("reason").isNotNull())
        .distinct()
    )


def keep_latest_batches(updates: DataFrame) -> DataFrame:
    """Keep the rows with the highest batch_id per survey, without shuffling a whole survey into one task."""
    latest_batches = updates.groupBy(*SURVEY_KEY).agg(
        F.max("batch_id").alias("batch_id")
    )
    return join_lookup(updates, latest_batches, (*SURVEY_KEY, "batch_id"), "left_semi")


def distinct_surveys(df: DataFrame) -> DataFrame:
    """Return the distinct survey keys of raw or update rows. Site comes first as the most selective scan filter."""
    return df.select("site", "state", "survey_date").distinct()


def distinct_sites(df: DataFrame) -> DataFrame:
    """Return the distinct (site, state) pairs of raw or update rows."""
    return df.select("site", "state").distinct()


def replace_surveys(
    observations: DataFrame, survey_keys: DataFrame, latest_updates: DataFrame
) -> DataFrame:
    """Replace the observations matching ``survey_keys`` with ``latest_updates``.

    ``batch_id`` is null for the original rows that are retained.
    """
    unchanged = anti_join(observations, survey_keys)
    return latest_updates.select("state", "batch_id", *OBSERVATION_COLUMNS).unionByName(
        unchanged, allowMissingColumns=True
    )


def summarize_versions(df: DataFrame) -> DataFrame:
    """Return the row count and total stipes per survey and batch_id."""
    return df.groupBy(*SURVEY_KEY, "batch_id").agg(
        count("*").alias("rows_after"),
        coalesce(F.sum("stipes"), lit(0)).alias("stipes_after"),
    )


def build_change_log(observations: DataFrame, update_totals: DataFrame) -> DataFrame:
    """Compare the row and stipe totals of each version in ``update_totals`` with the version it replaced.

    The original rows are treated as a version with a null batch_id, which sorts first. Spark filters them
    before aggregation if the updated survey keys are small enough to broadcast, and after it otherwise.
    """
    version_window = Window.partitionBy(*SURVEY_KEY).orderBy(
        col("batch_id").asc_nulls_first()
    )
    originals = summarize_versions(
        observations.withColumn("batch_id", lit(None).cast("long"))
    )
    versions = update_totals.unionByName(
        originals.join(distinct_surveys(update_totals), list(SURVEY_KEY), "left_semi")
    )
    rows_before = lag("rows_after", default=0).over(version_window)
    return versions.select(
        "state",
        col("site").alias("site_name"),
        "survey_date",
        "batch_id",
        count("batch_id").over(version_window).alias("version"),
        when(rows_before == 0, "insert").otherwise("replace").alias("change_type"),
        rows_before.alias("rows_before"),
        "rows_after",
        lag("stipes_after", default=0).over(version_window).alias("stipes_before"),
        "stipes_after",
        lead("batch_id").over(version_window).isNull().alias("is_current"),
    ).filter(col("batch_id").isNotNull())
