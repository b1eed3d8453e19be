"""Principal component analysis of species composition, using LOBPCG on DataFrames (Knyazev 2001).

Species codes are free text, so their cardinality and the covariance matrix size are unbounded. The solver keeps
one row per species: its loadings on a few components, their search directions and residuals, and the product of
each with the scatter matrix. Each iteration multiplies only the residuals, then finds the best linear combination
of all three blocks (Rayleigh-Ritz).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    col,
    concat,
    lit,
    transform,
)

from kelpline.learning.vectors import (
    dot,
    gram_matrix,
    transform_vector,
    multiply,
    orthonormalizing_transform,
    random_vector,
)
from kelpline.operators.community import hellinger_transform
from kelpline.operators.sites import SITE_KEY
from kelpline.sources.scratch import materialize

NUM_COMPONENTS = 2

# Maximum angle between a computed axis and the true one. The error in a score is at most 1.5 times this value.
TOLERANCE = 5e-6

# Iterating on many more components than are returned speeds up convergence.
_BLOCK_SIZE = 24
_VARIANCE_EPSILON = 1e-13

# Vector layout per species: loadings, search directions, residuals, their three scatter products, then the mean.
_BASIS_SIZE = 3 * _BLOCK_SIZE
_VECTOR_WIDTH = 2 * _BASIS_SIZE + 1


def _multiply_by_scatter_matrix(
    entries_df: DataFrame, species_df: DataFrame
) -> DataFrame:
    """Update each species vector with the product of the uncentred scatter matrix and the residuals."""
    residuals_df = species_df.select(
        "species", F.slice("vector", 2 * _BLOCK_SIZE + 1, _BLOCK_SIZE).alias("vector")
    )
    scores_df = multiply(entries_df, residuals_df, ["species"], SITE_KEY, _BLOCK_SIZE)
    products_df = multiply(
        entries_df, scores_df, SITE_KEY, ["species"], _BLOCK_SIZE
    ).withColumnRenamed("vector", "product")
    updated_vector = concat(
        F.slice("vector", 1, _VECTOR_WIDTH - _BLOCK_SIZE - 1),
        "product",
        F.slice("vector", _VECTOR_WIDTH, 1),
    )
    return materialize(
        species_df.join(products_df, "species").select(
            "species", updated_vector.alias("vector")
        )
    )


def _solve_rayleigh_ritz(
    gram: np.ndarray, num_sites: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the update matrix for the species vectors and each component's sum of squares (Ritz value)."""
    subspace, uncentred_products, mean = np.split(
        np.eye(_VECTOR_WIDTH), [_BASIS_SIZE, 2 * _BASIS_SIZE], axis=1
    )
    centred_products = uncentred_products - num_sites * mean @ (
        mean.T @ gram @ subspace
    )
    basis = orthonormalizing_transform(subspace.T @ gram @ subspace, least_square=1e-22)
    eigenvalues, eigenvectors = np.linalg.eigh(
        basis.T @ subspace.T @ gram @ centred_products @ basis
    )
    top_idx = np.flatnonzero(eigenvalues > _VARIANCE_EPSILON * num_sites)[::-1][
        :_BLOCK_SIZE
    ]
    loadings = np.zeros((_BASIS_SIZE, _BLOCK_SIZE))
    ritz_values = np.zeros(_BLOCK_SIZE)
    loadings[:, : len(top_idx)], ritz_values[: len(top_idx)] = (
        basis @ eigenvectors[:, top_idx],
        eigenvalues[top_idx],
    )
    directions = loadings * (np.arange(_BASIS_SIZE) >= _BLOCK_SIZE)[:, None]
    residuals = (
        centred_products @ loadings - subspace @ loadings * ritz_values
    ) / num_sites
    coefficients = np.hstack([loadings, directions])
    return (
        np.hstack(
            [
                subspace @ coefficients,
                residuals,
                uncentred_products @ coefficients,
                np.zeros_like(residuals),
                mean,
            ]
        ),
        ritz_values,
    )


def _has_converged(
    residuals: np.ndarray, gram: np.ndarray, variances: np.ndarray
) -> bool:
    """Check whether each residual norm is small relative to its eigengap, or at the limit of numerical precision."""
    residual_norms = np.sqrt(np.abs(np.diag(residuals.T @ gram @ residuals)))[
        :NUM_COMPONENTS
    ]
    gaps_to_next = -np.diff(variances[: NUM_COMPONENTS + 1])
    eigengaps = np.minimum(gaps_to_next, np.append(np.inf, gaps_to_next[:-1]))
    noise_floor = 1e-7 * (np.sqrt(np.diag(gram)) @ np.abs(residuals))[:NUM_COMPONENTS]
    return bool(
        np.all(
            residual_norms
            <= np.maximum(TOLERANCE * eigengaps, np.maximum(noise_floor, 1e-10))
        )
    )


def _compute_loadings(entries_df: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return the species loadings and the centroid's scores. Initialisation is weighted towards common species."""
    num_sites = max(1, round(entries_df.agg(F.sum(F.pow("value", 2))).first()[0] or 0))
    mean = F.sum("value") / num_sites
    initial_guess = transform(
        random_vector("species", _BLOCK_SIZE), lambda x: x * col("mean")
    )
    vector = concat(
        array_repeat(lit(0.0), 2 * _BLOCK_SIZE),
        initial_guess,
        array_repeat(lit(0.0), _BASIS_SIZE),
    )
    species_df = entries_df.groupBy("species").agg(mean.alias("mean"))
    species_df = species_df.select(
        "species", array_append(vector, col("mean")).alias("vector")
    )
    while True:
        species_df = _multiply_by_scatter_matrix(entries_df, species_df)
        gram = gram_matrix(species_df, _VECTOR_WIDTH)
        update_matrix, ritz_values = _solve_rayleigh_ritz(gram, num_sites)
        if _has_converged(
            update_matrix[:, 2 * _BLOCK_SIZE : _BASIS_SIZE],
            gram,
            ritz_values / num_sites,
        ):
            axes = update_matrix[:, :NUM_COMPONENTS]
            return (
                species_df.withColumn("vector", array(*map(dot, axes.T))),
                (gram[-1] @ axes).tolist(),
            )
        species_df = species_df.withColumn(
            "vector", transform_vector("vector", update_matrix)
        )


def compute_pca_scores(composition_df: DataFrame) -> DataFrame:
    """Return each site's scores on the first two components, signed so the largest-magnitude loading is positive."""
    entries_df = materialize(hellinger_transform(composition_df))
    (loadings_df, centroid), vector = _compute_loadings(entries_df), col("vector")
    is_flipped = loadings_df.agg(
        *(F.max(vector[axis]) < -F.min(vector[axis]) for axis in range(NUM_COMPONENTS))
    ).first()
    scores_df = multiply(entries_df, loadings_df, ["species"], SITE_KEY, NUM_COMPONENTS)
    signed_scores = (
        (vector[axis] - centroid[axis]) * (-1 if is_flipped[axis] else 1)
        for axis in range(NUM_COMPONENTS)
    )
    return scores_df.select(
        *SITE_KEY,
        *(
            F.round(score, 9).alias(f"axis_{axis}")
            for axis, score in enumerate(signed_scores, 1)
        ),
    )
