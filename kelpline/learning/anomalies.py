"""Anomaly detection: score surveys against the values expected for their location, depth and season."""

import math
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    cos,
    count_if,
    dayofyear,
    expm1,
    greatest,
    lit,
    log1p,
    percentile,
    signum,
    sin,
    struct,
    try_divide,
    when,
)

from kelpline.functions.logic import all_not_null
from kelpline.functions.masks import mask_bit, mask_block
from kelpline.functions.species import extrapolate, is_canopy, is_holdfast
from kelpline.functions.text import parse_day, trim_space
from kelpline.learning.regression import scale_depth, fit_linear, scale_latitude
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_KEY, filter_named_sites
from kelpline.protocol import ABSENCE_FROM_YEAR
from kelpline.sources.scratch import checkpoint

ANOMALY_THRESHOLD = 4.0

MEASURES = (
    "stipes_per_holdfast",
    "holdfasts_per_transect",
    "understory_per_transect",
    "understory_rows_per_transect",
    "largest_plant_ratio",
)

_SURVEY_KEY = (*SITE_KEY, "survey_date")

# Prior strength: this many other surveys at a site carry the same weight as the coast-wide model.
_PRIOR_SURVEYS = 1.0

# Floor on the standard deviation, so that low-variance measures do not flag deviations of a few percent.
_MIN_STDDEV = 0.1


def _compute_survey_measures(observations: DataFrame) -> DataFrame:
    """Return one row per survey with its ``MEASURES`` and the covariates year, latitude and depth.

    ``largest_plant_ratio`` is the largest plant's stipe count divided by the mean of the others. It exposes a
    single mistyped count, which would barely affect the mean of a hundred plants.
    """
    amount = col("amount")
    distance = col("distance")
    is_kelp = col("is_holdfast")
    is_understory = col("is_understory")
    amount_per_30m = when(distance > 0, extrapolate(amount, distance))
    transects = F.sum(bit_count("mask"))
    max_stipes = F.max("largest_plant")
    mean_other_stipes = try_divide(
        F.sum("stipes") - max_stipes, F.sum("sized_plants") - 1
    )
    return (
        filter_named_sites(observations)
        .filter(all_not_null("survey_date"))
        .withColumns(
            {
                "is_holdfast": is_holdfast(),
                "is_understory": (amount > 0)
                & ~is_canopy(trim_space(col("classcode"))),
            }
        )
        .groupBy(*_SURVEY_KEY, mask_block(col("transect")))
        .agg(
            bit_or(mask_bit(col("transect"))).alias("mask"),
            F.count("*").alias("row_count"),
            F.sum(when(is_kelp, col("stipes").cast("double"))).alias("stipes"),
            F.count(when(is_kelp, col("stipes"))).alias("sized_plants"),
            F.max(when(is_kelp, col("stipes"))).alias("largest_plant"),
            F.sum(when(is_kelp, amount_per_30m)).alias("holdfasts"),
            F.sum(when(is_understory, amount_per_30m)).alias("understory"),
            count_if(is_understory).alias("understory_rows"),
            *(
                F.max(name).alias(name)
                for name in ("survey_year", "latitude", "depth_ft")
            ),
        )
        .groupBy(*_SURVEY_KEY)
        .agg(
            transects.alias("transects"),
            F.sum("row_count").alias("row_count"),
            try_divide(F.sum("stipes"), F.sum("sized_plants")).alias(
                "stipes_per_holdfast"
            ),
            *(
                (coalesce(F.sum(name), lit(0.0)) / greatest(transects, lit(1))).alias(
                    f"{name}_per_transect"
                )
                for name in ("holdfasts", "understory", "understory_rows")
            ),
            when(mean_other_stipes > 0, max_stipes / mean_other_stipes).alias(
                "largest_plant_ratio"
            ),
            F.max("survey_year").alias("survey_year"),
            F.max("latitude").alias("latitude"),
            avg("depth_ft").alias("depth_ft"),
        )
    )


def _build_features() -> dict[str, Column]:
    season_angle = dayofyear(parse_day(col("survey_date"))) * (2 * math.pi / 365.25)
    return {
        "north": scale_latitude(col("latitude")),
        "deep": scale_depth(col("depth_ft")),
        "spring": coalesce(sin(season_angle), lit(0.0)),
        "winter": coalesce(cos(season_angle), lit(0.0)),
        "early": when(col("survey_year") < ABSENCE_FROM_YEAR, 1.0).otherwise(0.0),
    }


def _add_residuals(surveys: DataFrame) -> DataFrame:
    """Add ``miss_<measure>``: the coast-wide residual minus a site effect estimated from the site's other surveys.

    With four or more surveys, the site effect excludes the highest and lowest residuals, so that one outlier does
    not inflate the scores of the site's other surveys.
    """
    aggs = {"total": F.sum, "surveys": F.count, "lowest": F.min, "highest": F.max}
    sites = surveys.groupBy(*SITE_KEY).agg(
        *(
            agg_fn(f"off_{name}").alias(f"{stat}_{name}")
            for name in MEASURES
            for stat, agg_fn in aggs.items()
        )
    )

    def adjust_residual(name: str) -> Column:
        residual, total, count, lowest, highest = (
            col(f"{prefix}_{name}") for prefix in ("off", *aggs)
        )
        is_trimmed = (count >= 4).cast("int")
        includes_self = ((count < 4) | ~residual.isin(lowest, highest)).cast("int")
        others_sum = total - is_trimmed * (lowest + highest) - includes_self * residual
        return residual - try_divide(
            others_sum, count - 2 * is_trimmed - includes_self + _PRIOR_SURVEYS
        )

    return join_lookup(surveys, sites, SITE_KEY).withColumns(
        {f"miss_{name}": adjust_residual(name) for name in MEASURES}
    )


def _robust_stddev(residual: Column) -> Column:
    """Aggregate residuals into a standard deviation estimated from the 95th percentile of their absolute values.

    This captures the natural patchiness of kelp but excludes the rare errors being detected. Rounding reduces
    the number of distinct values that the exact percentile has to count.
    """
    return percentile(F.round(F.abs(residual), 2), 0.95) / NormalDist().inv_cdf(0.975)


def score_surveys(observations: DataFrame) -> DataFrame:
    """Return one row per state, site and date with its anomaly ``score`` and most anomalous measure.

    Each of ``MEASURES`` is modelled on a log scale: coast-wide by latitude, depth, season and recording era,
    plus a site effect from the site's other surveys. The score is the largest absolute residual in standard
    deviations; ``observed`` and ``expected`` are in that measure's original unit.
    """
    features = _build_features()
    targets = {f"log_{name}": log1p(F.abs(name)) * signum(name) for name in MEASURES}
    measures_df = checkpoint(
        _compute_survey_measures(observations).withColumns(features | targets)
    )
    predictions = fit_linear(measures_df, list(features), list(targets))
    residuals = {
        f"off_{name}": col(f"log_{name}") - prediction
        for name, prediction in zip(MEASURES, predictions)
    }
    surveys = _add_residuals(measures_df.withColumns(residuals))

    stddevs = surveys.agg(
        *(_robust_stddev(col(f"miss_{name}")) for name in MEASURES)
    ).first()
    measure_scores = (
        struct(
            F.round(F.abs(f"miss_{name}") / max(stddev or 0.0, _MIN_STDDEV), 3).alias(
                "score"
            ),
            lit(name).alias("measure"),
            F.round(name, 2).alias("observed"),
            F.round(
                greatest(expm1(col(f"log_{name}") - col(f"miss_{name}")), lit(0.0)), 2
            ).alias("expected"),
        )
        for name, stddev in zip(MEASURES, stddevs)
    )
    scored_df = surveys.select(
        *_SURVEY_KEY, "transects", "row_count", greatest(*measure_scores).alias("worst")
    )
    return scored_df.select(
        *_SURVEY_KEY, "transects", "row_count", "worst.*"
    ).withColumn("is_suspect", col("score") >= ANOMALY_THRESHOLD)
