"""The single-season occupancy model (MacKenzie et al. 2002), fitted per year by maximum likelihood.

Kelp is present at a surveyed site with probability ``occupancy``, and each transect at an occupied site detects it
with probability ``detection``. The likelihood depends only on counts grouped by number of transects, so Spark
aggregates each year to a few rows before fitting.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from kelpline.operators.sites import SITE_YEAR_KEY
from kelpline.operators.transects import aggregate_kelp_transects
from kelpline.protocol import ABSENCE_FROM_YEAR

_GRID_POINTS = 256
_GRID_REFINEMENTS = 6
_BISECTION_STEPS = 50
_FIT_SCHEMA = "survey_year bigint, surveys bigint, surveys_with_kelp bigint, occupancy double, detection double"


def _fit_occupancy_model(
    occupied: int, hits: int, misses: int, sizes: np.ndarray, empty: np.ndarray
) -> tuple[float, float]:
    """Return the maximum likelihood estimate of (occupancy, detection), including boundary solutions.

    ``occupied`` surveys detected kelp, on ``hits`` transects and not on ``misses``; ``empty[i]`` surveys of
    ``sizes[i]`` transects detected none. For fixed detection the log-likelihood is concave in occupancy, so a
    grid search over detection finds the global maximum, and finer grids locate where its slope changes sign.
    """

    def compute_profile_likelihood(
        detection: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p_detected = 1 - (1 - detection[:, None]) ** sizes
        low = np.zeros_like(detection)
        high = np.ones_like(detection)
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            has_positive_slope = (
                occupied / mid > (p_detected / (1 - mid[:, None] * p_detected)) @ empty
            )
            low = np.where(has_positive_slope, mid, low)
            high = np.where(has_positive_slope, high, mid)
        p_empty = 1 - high[:, None] * p_detected
        log_likelihood = (
            occupied * np.log(high) + hits * np.log(detection) + np.log(p_empty) @ empty
        )
        log_likelihood += misses * np.log1p(-detection) if misses else 0
        latent_misses = (high[:, None] * (1 - p_detected) / p_empty) @ (sizes * empty)
        return high, log_likelihood, hits / (hits + misses + latent_misses) > detection

    grid = np.linspace(
        hits / (hits + misses + sizes @ empty), hits / (hits + misses), _GRID_POINTS
    )
    best_idx = compute_profile_likelihood(grid)[1].argmax()
    for _ in range(_GRID_REFINEMENTS):
        grid = np.linspace(
            grid[max(best_idx - 1, 0)],
            grid[min(best_idx + 1, _GRID_POINTS - 1)],
            _GRID_POINTS,
        )
        occupancy, _, is_increasing = compute_profile_likelihood(grid)
        best_idx = min(is_increasing.sum(), _GRID_POINTS - 1)
    return occupancy[best_idx], grid[best_idx]


def _fit_year(counts: pa.Table) -> pa.Table:
    sizes, surveys, occupied, hits = (
        counts[name].to_numpy() for name in ("transects", "surveys", "occupied", "hits")
    )
    occupancy = detection = None
    if occupied.any() and sizes.max() > 1:
        empty = surveys - occupied
        misses = occupied @ sizes - hits.sum()
        occupancy, detection = _fit_occupancy_model(
            occupied.sum(), hits.sum(), misses, sizes[empty > 0], empty[empty > 0]
        )
    return pa.table(
        {
            "survey_year": counts["survey_year"][:1],
            "surveys": [surveys.sum()],
            "surveys_with_kelp": [occupied.sum()],
            "occupancy": pa.array([occupancy], pa.float64()),
            "detection": pa.array([detection], pa.float64()),
        }
    )


def estimate_occupancy_and_detection(
    observations: DataFrame, from_year: int = ABSENCE_FROM_YEAR
) -> DataFrame:
    """Estimate occupancy and detection per year; null if no survey detected kelp or none had multiple transects."""
    return (
        aggregate_kelp_transects(observations.filter(col("survey_year") >= from_year))
        .groupBy(*SITE_YEAR_KEY, "survey_date")
        .agg(
            count("*").alias("transects"), count_if(col("holdfasts") > 0).alias("hits")
        )
        .groupBy("survey_year", "transects")
        .agg(
            count("*").alias("surveys"),
            count_if(col("hits") > 0).alias("occupied"),
            F.sum("hits").alias("hits"),
        )
        .groupBy("survey_year")
        .applyInArrow(_fit_year, _FIT_SCHEMA)
    )
