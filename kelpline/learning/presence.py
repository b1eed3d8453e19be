"""Predict Giant Kelp presence on each transect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from kelpline.learning.regression import clamp, scale_depth, fit_linear, scale_latitude
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_KEY, SITE_YEAR_KEY
from kelpline.operators.transects import TRANSECT_KEY, aggregate_kelp_transects
from kelpline.protocol import ABSENCE_FROM_YEAR, REPORT_YEAR
from kelpline.sources.scratch import checkpoint

# Decay factor for a site's recent presence rate: the weight of each year relative to the following year.
_DECAY_RATE = 0.4


def _compute_historical_presence(transects_df: DataFrame, year: int) -> DataFrame:
    """Return the overall and recency-weighted presence rates for each site-year, using only prior years."""
    prior_years_window = (
        Window.partitionBy(*SITE_KEY)
        .orderBy("survey_year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_presence_rate(weight: Column) -> Column:
        return try_divide(
            *(
                F.sum(col(name) * weight).over(prior_years_window)
                for name in ("with_kelp", "transects")
            )
        )

    return (
        transects_df.groupBy(*SITE_YEAR_KEY)
        .agg(count("*").alias("transects"), F.sum("outcome").alias("with_kelp"))
        .select(
            *SITE_YEAR_KEY,
            compute_presence_rate(lit(1.0)).alias("usual_share"),
            compute_presence_rate(F.pow(_DECAY_RATE, year - col("survey_year"))).alias(
                "recent_share"
            ),
        )
    )


def predict_presence(
    observations: DataFrame, year: int = REPORT_YEAR, from_year: int = ABSENCE_FROM_YEAR
) -> DataFrame:
    """Return the observed kelp presence and its predicted probability for each transect in ``year``.

    The model is linear in the site's overall and recent presence rates, latitude and depth, and minimises the
    Brier score. As at prediction time, the rates for each training transect use only prior years. ``outcome``
    is null for the target year to prevent label leakage.
    """
    has_kelp = col("holdfasts") > 0
    is_target_year = col("survey_year") == year
    transects_df = checkpoint(
        aggregate_kelp_transects(
            observations.filter(col("survey_year").between(from_year, year))
        ).select(
            *TRANSECT_KEY,
            has_kelp.alias("has_kelp"),
            when(~is_target_year, has_kelp.cast("double")).alias("outcome"),
            scale_latitude(col("latitude")).alias("north"),
            scale_depth(col("depth_ft")).alias("deep"),
        )
    )
    # For known sites, fit a correction to the baseline rate so predictions fall back to it without training data.
    baseline_rate = col("usual_share")
    outcome = col("outcome")
    features_df = join_lookup(
        transects_df, _compute_historical_presence(transects_df, year), SITE_YEAR_KEY
    ).withColumns(
        {
            "usual": coalesce(baseline_rate, lit(0.0)),
            "trend": coalesce(col("recent_share") - baseline_rate, lit(0.0)),
            "at_known_site": outcome - baseline_rate,
            "at_new_site": when(baseline_rate.isNull(), outcome),
        }
    )
    correction, new_site_prediction = fit_linear(
        features_df,
        ["usual", "trend", "north", "deep"],
        ["at_known_site", "at_new_site"],
    )
    probability = coalesce(baseline_rate + correction, new_site_prediction)
    return features_df.filter(is_target_year).select(
        *SITE_KEY,
        "survey_date",
        "transect_number",
        "has_kelp",
        clamp(probability, 0.0, 1.0).alias("kelp_probability"),
    )
