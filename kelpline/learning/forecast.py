"""Forecast each site's Giant Kelp density from its historical densities."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    lead,
    lit,
    log1p,
    percentile,
    try_divide,
)

from kelpline.operators.sites import SITE_KEY
from kelpline.operators.transects import yearly_kelp_density
from kelpline.protocol import REPORT_YEAR
from kelpline.sources.scratch import checkpoint

# Hyperparameter grid: the yearly decay factor of the EWMA, and the weight of the EWMA in the blend.
_DECAY_RATES = (0.4, 0.6, 0.8)
_BLEND_WEIGHTS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


def forecast_density(observations: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Return the forecast and observed density in ``year`` for each site surveyed before that year.

    The forecast blends the site's median, which is robust to data entry errors and outlier years, with an
    exponentially weighted moving average (EWMA). Hyperparameters are chosen by mean absolute error in a
    rolling-origin backtest, which evaluates all candidates in one aggregation and excludes ``year`` itself.
    """
    history_window = Window.partitionBy(*SITE_KEY).orderBy("survey_year")
    density = greatest("density", lit(0.0))
    median = col("median")

    def compute_ewma(decay: float) -> Column:
        weight = F.pow(decay, year - col("survey_year"))
        return expm1(
            try_divide(
                F.sum(weight * log1p(density)).over(history_window),
                F.sum(weight).over(history_window),
            )
        )

    origins_df = checkpoint(
        yearly_kelp_density(observations.filter(col("survey_year") <= year))
        .select(
            *SITE_KEY,
            "survey_year",
            percentile(density, 0.5).over(history_window).alias("median"),
            array(*map(compute_ewma, _DECAY_RATES)).alias("levels"),
            (lead("survey_year", default=year).over(history_window) == year).alias(
                "is_latest"
            ),
            lead("density").over(history_window).alias("next_density"),
        )
        .filter(col("survey_year") < year)
    )
    candidates = [
        (1 - blend_weight) * median
        + blend_weight * coalesce(col("levels")[decay_idx], median)
        for blend_weight, decay_idx in product(_BLEND_WEIGHTS, range(len(_DECAY_RATES)))
    ]
    mae_exprs = (
        F.round(avg(F.abs(candidate - col("next_density"))), 9)
        for candidate in candidates
    )
    backtest_mae = (
        origins_df.filter(~col("is_latest")).agg(array(*mae_exprs)).first()[0]
    )
    best_idx = min(range(len(candidates)), key=lambda i: backtest_mae[i] or 0.0)
    return origins_df.filter("is_latest").select(
        *SITE_KEY,
        candidates[best_idx].alias("forecast_density"),
        col("next_density").alias("observed_density"),
    )
