"""Ordinary least squares regression on a small feature set, fitted in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

# Round coefficients so that predictions do not depend on task completion order.
_DECIMAL_PLACES = 7


def fit_linear(
    df: DataFrame, feature_cols: Sequence[str], target_cols: Sequence[str]
) -> list[Column]:
    """Return a least-squares prediction column for each target, fitted on the rows where that target is not null.

    Features must not be null. Unlike MLlib's estimator, this fits multiple targets in one pass and handles
    empty input and collinear features by using the minimum-norm solution.
    """
    terms = ["1D", *feature_cols]
    upper_idx = np.triu_indices(len(terms))

    def build_moments(target: str) -> Column:
        products = [f"{terms[i]} * {terms[j]}" for i, j in zip(*upper_idx)] + [
            f"{term} * {target}" for term in terms
        ]
        sum_exprs = (
            f"coalesce(sum({product}) FILTER (WHERE {target} IS NOT NULL), 0D)"
            for product in products
        )
        return expr(f"array({', '.join(sum_exprs)})")

    def build_prediction(moments: Sequence[float]) -> Column:
        normal_matrix = np.zeros((len(terms), len(terms)))
        normal_matrix[upper_idx] = normal_matrix.T[upper_idx] = moments[: -len(terms)]
        coefficients = (
            np.linalg.lstsq(normal_matrix, moments[-len(terms) :], rcond=1e-10)[0]
            .round(_DECIMAL_PLACES)
            .tolist()
        )
        return expr(
            " + ".join(
                f"{coefficient!r}D * {term}"
                for coefficient, term in zip(coefficients, terms)
            )
        )

    return [
        build_prediction(moments)
        for moments in df.agg(*map(build_moments, target_cols)).first()
    ]


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def scale_latitude(latitude: Column) -> Column:
    """Centre and scale latitude, clamping outliers and mapping nulls to zero."""
    return coalesce((clamp(latitude, 25.0, 50.0) - 36) / 5, lit(0.0))


def scale_depth(depth_ft: Column) -> Column:
    """Centre and scale depth, clamping outliers and mapping nulls to zero."""
    return coalesce((clamp(depth_ft, 0.0, 100.0) - 35) / 20, lit(0.0))
