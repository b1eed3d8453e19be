"""Compute a yearly density index from the fixed-effects model ln(density) = site effect + year effect.

Demeaning by site eliminates the site effects exactly, regardless of the number of sites, and leaves one linear
equation per year. Years are entered manually, so their cardinality is also unbounded. The system is therefore
solved on DataFrames with the block conjugate gradient method (O'Leary 1980).
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    col,
    concat,
    count,
    exp,
    lit,
    log,
    sqrt,
    transform,
    when,
)

from kelpline.learning.vectors import (
    gram_matrix,
    transform_vector,
    multiply,
    orthonormalizing_transform,
    random_vector,
)
from kelpline.operators.components import connected_components
from kelpline.operators.sites import SITE_KEY
from kelpline.operators.transects import yearly_kelp_density
from kelpline.sources.scratch import materialize

# Random right-hand sides are solved alongside the real one, so each iteration searches this many dimensions.
_BLOCK_SIZE = 32

# Convergence threshold for the residual norm, relative to the norm of the right-hand side.
_TOLERANCE = 1e-11

_YEAR_KEY = ["survey_year"]

# Vector layout per year: effect, residuals, search directions and, during a step, the directions' matrix products.
_EFFECT, _RESIDUALS, _DIRECTIONS, _PRODUCTS = np.split(
    np.eye(3 * _BLOCK_SIZE + 1), np.arange(3) * _BLOCK_SIZE + 1, axis=1
)


def _find_connected_years(
    site_years_df: DataFrame, latest_year: int | None
) -> DataFrame:
    """Return the years in the connected component of ``latest_year``, where years are linked by shared sites."""
    edges_df = (
        site_years_df.selectExpr("survey_year AS a", "last_year AS b")
        .filter("a < b")
        .distinct()
    )
    components_df = connected_components(edges_df).toDF("survey_year", "component")
    latest_row = components_df.filter(col("survey_year") == lit(latest_year)).first()
    return components_df.filter(
        col("component") == lit(latest_row and latest_row.component)
    )


def _conjugate_gradient_step(gram: np.ndarray) -> np.ndarray:
    """Return the update matrix that advances each year's vector by one conjugate gradient iteration."""
    matvecs = _DIRECTIONS - _PRODUCTS
    basis = orthonormalizing_transform(
        _DIRECTIONS.T @ gram @ matvecs, least_square=1e-30
    )
    directions = _DIRECTIONS @ basis
    matvecs = matvecs @ basis
    step_sizes = directions.T @ gram @ _RESIDUALS
    residuals = _RESIDUALS - matvecs @ step_sizes
    next_directions = residuals - directions @ (matvecs.T @ gram @ residuals)
    return np.hstack(
        [_EFFECT + directions @ step_sizes[:, :1], residuals, next_directions]
    )


def _solve_year_effects(site_years_df: DataFrame, years_df: DataFrame) -> DataFrame:
    """Solve for the least-squares ``effect`` of the given years, with all other year effects fixed at zero.

    After scaling by the square root of each year's site count, the system is (I - M'M) x = d, where M has one
    entry per site-year.
    """
    scale = F.pow("sites", -0.5)
    vector = col("vector")
    rhs = array_prepend(
        random_vector("survey_year", _BLOCK_SIZE - 1), col("deviation") * scale
    )
    years_df = materialize(
        years_df.select(
            *_YEAR_KEY, "sites", concat(array(lit(0.0)), rhs, rhs).alias("vector")
        )
    )

    def compute_residual_norm() -> float:
        return years_df.agg(sqrt(F.sum(F.pow(vector[1], 2)))).first()[0] or 0.0

    threshold = max(_TOLERANCE * (residual_norm := compute_residual_norm()), 1e-13)
    while residual_norm > threshold:
        directions = transform(
            F.slice(vector, _BLOCK_SIZE + 2, _BLOCK_SIZE), lambda value: value * scale
        )
        site_vectors_df = multiply(
            site_years_df,
            years_df.withColumn("vector", directions),
            _YEAR_KEY,
            SITE_KEY,
            _BLOCK_SIZE,
        )
        products_df = multiply(
            site_years_df, site_vectors_df, SITE_KEY, _YEAR_KEY, _BLOCK_SIZE
        ).withColumnRenamed("vector", "product")
        extended_vector = concat(
            vector, transform("product", lambda value: value * scale)
        )
        years_df = materialize(
            years_df.join(products_df, _YEAR_KEY).select(
                *_YEAR_KEY, "sites", extended_vector.alias("vector")
            )
        )
        years_df = years_df.withColumn(
            "vector",
            transform_vector(
                vector, _conjugate_gradient_step(gram_matrix(years_df, len(_EFFECT)))
            ),
        )
        residual_norm = compute_residual_norm()
    return years_df.select(*_YEAR_KEY, (vector[0] * scale).alias("effect"))


def density_index(observations: DataFrame) -> DataFrame:
    """Return each year's count of sites with positive density and its density relative to the latest year."""
    site_window = Window.partitionBy(*SITE_KEY)
    log_density = log("density")
    year = col("survey_year")
    site_years_df = materialize(
        yearly_kelp_density(observations)
        .filter(col("density") > 0)
        .select(
            *SITE_KEY,
            year,
            F.max(year).over(site_window).alias("last_year"),
            (log_density - avg(log_density).over(site_window)).alias("deviation"),
            F.pow(count("*").over(site_window), -0.5).alias("value"),
        )
    )
    latest_year = site_years_df.agg(F.max(year)).first()[0]
    years_df = site_years_df.groupBy(year).agg(
        count("*").alias("sites"), F.sum("deviation").alias("deviation")
    )
    estimable_years_df = years_df.filter(year != lit(latest_year)).join(
        _find_connected_years(site_years_df, latest_year), _YEAR_KEY, "left_semi"
    )
    relative_density = when(year == lit(latest_year), 1.0).otherwise(exp("effect"))
    return years_df.join(
        _solve_year_effects(site_years_df, estimable_years_df), _YEAR_KEY, "left"
    ).select(year, "sites", relative_density.alias("density_index"))
