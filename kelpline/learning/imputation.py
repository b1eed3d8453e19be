"""Impute missing stipe counts for Giant Kelp holdfasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from kelpline.functions.species import is_holdfast
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_KEY, SITE_YEAR_KEY
from kelpline.operators.transects import TRANSECT_KEY, filter_identified_transects
from kelpline.sources.scratch import checkpoint

HELD_OUT_TRANSECT = 6

# Prior strength: the number of counted plants at which a level has the same weight as its parent's estimate.
_PRIOR_PLANTS = {"site": 2.0, "site_year": 20.0, "transect": 20.0}

# Training counts are clamped to this minimum to avoid undefined or extreme logarithms.
_MIN_STIPES = 0.5


def _update_estimate(parent_estimate: Column, level: str) -> Column:
    prior_weight = _PRIOR_PLANTS[level]
    return (col(f"{level}_logs") + prior_weight * parent_estimate) / (
        col(f"{level}_plants") + prior_weight
    )


def impute_stipes(
    observations: DataFrame, held_out_transect: int = HELD_OUT_TRANSECT
) -> DataFrame:
    """Return the recorded stipes, estimated stipes per holdfast and imputed total for each kelp transect.

    Plant size is approximately log-normal, so the estimate is a geometric mean, which is robust even to a 100x
    data entry error. It starts from the global mean and is refined at the site, site-year and transect levels,
    each weighted by its sample size (hierarchical shrinkage). Plants on the held-out transect number are
    excluded from training so they can be used for evaluation.
    """
    stipes = col("stipes")
    is_training_row = stipes.isNotNull() & (col("transect_number") != held_out_transect)
    log_stipes = when(is_training_row, log(greatest(stipes, lit(_MIN_STIPES))))
    transects_df = checkpoint(
        filter_identified_transects(observations.filter(is_holdfast()))
        .groupBy(*TRANSECT_KEY)
        .agg(
            count("*").alias("holdfasts"),
            count_if(stipes.isNull()).alias("missing_holdfasts"),
            coalesce(F.sum(stipes), lit(0)).alias("recorded_stipes"),
            count(log_stipes).alias("transect_plants"),
            coalesce(F.sum(log_stipes), lit(0.0)).alias("transect_logs"),
        )
    )
    plant_count = F.sum("transect_plants")
    log_sum = F.sum("transect_logs")
    site_window = Window.partitionBy(*SITE_KEY)
    site_years_df = (
        transects_df.groupBy(*SITE_YEAR_KEY)
        .agg(plant_count.alias("site_year_plants"), log_sum.alias("site_year_logs"))
        .withColumns(
            {
                f"site_{stat}": F.sum(f"site_year_{stat}").over(site_window)
                for stat in ("plants", "logs")
            }
        )
    )
    log_estimate = lit(
        transects_df.agg(try_divide(log_sum, plant_count)).first()[0] or 0.0
    )
    for level in _PRIOR_PLANTS:
        log_estimate = _update_estimate(log_estimate, level)
    stipes_per_holdfast = F.round(exp(log_estimate), 4)
    return join_lookup(transects_df, site_years_df, SITE_YEAR_KEY).select(
        *TRANSECT_KEY,
        "holdfasts",
        "missing_holdfasts",
        "recorded_stipes",
        stipes_per_holdfast.alias("stipes_per_holdfast"),
        (col("recorded_stipes") + col("missing_holdfasts") * stipes_per_holdfast).alias(
            "completed_stipes"
        ),
    )
