"""Transect aggregations, keyed by state, site, year, date string and number exactly as recorded on the datasheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bit_count, bit_or, col, count_if, when

from kelpline.functions.logic import all_not_null
from kelpline.functions.masks import mask_bit, mask_block
from kelpline.functions.means import partial_position_aggs
from kelpline.functions.species import extrapolate, is_holdfast
from kelpline.operators.sites import SITE_YEAR_KEY, filter_valid_site_years

TRANSECT_KEY = (*SITE_YEAR_KEY, "survey_date", "transect_number")


def filter_identified_transects(observations: DataFrame) -> DataFrame:
    """Keep observations with a complete transect key and rename its columns to match ``TRANSECT_KEY``."""
    valid_rows = filter_valid_site_years(observations).filter(
        all_not_null("survey_date", "transect")
    )
    return valid_rows.withColumnRenamed("transect", "transect_number")


def count_transects(df: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Count distinct ``transects`` per group in the output of ``filter_identified_transects``.

    Transect numbers are packed into a bitmask, so each survey shuffles as one row.
    """
    transect = col("transect_number")
    survey_key = dict.fromkeys([*group_key, *SITE_YEAR_KEY, "survey_date"])
    masks = df.groupBy(*survey_key, mask_block(transect)).agg(
        bit_or(mask_bit(transect)).alias("mask")
    )
    return masks.groupBy(*group_key).agg(F.sum(bit_count("mask")).alias("transects"))


def aggregate_kelp_transects(observations: DataFrame) -> DataFrame:
    """Aggregate Giant Kelp metrics, position and depth per transect. Spark prunes unused aggregates.

    ``density`` is stipes per metre. It is null without kelp, without stipe counts or without a positive
    distance. Position and depth use min and max, so they do not depend on the transect's row count.
    """
    is_kelp = col("is_holdfast")
    stipes = col("stipes")
    distance = col("distance")
    surveyed_distance = F.max(when(is_kelp, distance))
    return (
        filter_identified_transects(observations)
        .withColumn("is_holdfast", is_holdfast())
        .groupBy(*TRANSECT_KEY)
        .agg(
            count_if(is_kelp).alias("holdfasts"),
            when(
                surveyed_distance > 0, F.sum(when(is_kelp, stipes)) / surveyed_distance
            ).alias("density"),
            F.sum(when(is_kelp & (distance > 0), extrapolate(stipes, distance))).alias(
                "stipes_per_30m"
            ),
            F.min("latitude").alias("latitude"),
            F.min("longitude").alias("longitude"),
            F.max("depth_ft").alias("depth_ft"),
            *partial_position_aggs(),
        )
    )


def yearly_kelp_density(observations: DataFrame) -> DataFrame:
    """Compute the mean transect ``density`` per site-year, excluding transects where it is null."""
    measured_transects = aggregate_kelp_transects(
        observations.filter(is_holdfast())
    ).filter(col("density").isNotNull())
    return measured_transects.groupBy(*SITE_YEAR_KEY).agg(
        avg("density").alias("density")
    )
