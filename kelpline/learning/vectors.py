"""Distributed linear algebra on DataFrames, with no limit on matrix dimensions.

A sparse matrix is a DataFrame of *entries* in coordinate (COO) format: a row key, a column key and a ``value``.
A *block* is a DataFrame with one short ``vector`` per key. Matrix products use joins and aggregations, and only
small square matrices are collected to the driver.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, expr, lit, split, zip_with

from kelpline.operators.joins import join_lookup


def array_literal(values: Iterable[float]) -> Column:
    """Return a constant ``array<double>`` column."""
    return split(lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def dot(weights: Iterable[float]) -> Column:
    """Return the dot product of the ``vector`` column and the constant ``weights``."""
    terms = zip_with(
        "vector", array_literal(weights), lambda value, weight: value * weight
    )
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def random_vector(key_col: str, width: int) -> Column:
    """Return a deterministic pseudorandom vector with values between -1 and 1, seeded by ``key_col``."""
    return expr(
        f"transform(sequence(0, {width - 1}), i -> xxhash64({key_col}, i) / pow(2, 63))"
    )


def multiply(
    entries_df: DataFrame,
    block_df: DataFrame,
    join_keys: Sequence[str],
    group_keys: Sequence[str],
    width: int,
) -> DataFrame:
    """Multiply a sparse matrix by a block keyed by ``join_keys``, returning a block keyed by ``group_keys``.

    Rows missing from the input block are treated as zero.
    """
    joined_df = join_lookup(
        entries_df, block_df.select(*join_keys, "vector"), join_keys, "left"
    )
    sum_exprs = ", ".join(
        f"coalesce(sum(value * vector[{i}]), 0D)" for i in range(width)
    )
    return joined_df.groupBy(*group_keys).agg(
        expr(f"array({sum_exprs})").alias("vector")
    )


def _as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def transform_vector(vector: Column | str, matrix: np.ndarray) -> Column:
    """Multiply each row's vector by a small dense matrix."""

    @arrow_udf("array<double>")
    def apply_matrix(vectors: pa.Array) -> pa.Array:
        offsets = pa.array(np.arange(len(vectors) + 1) * matrix.shape[1], pa.int32())
        return pa.ListArray.from_arrays(
            offsets, (_as_matrix(vectors, len(matrix)) @ matrix).ravel()
        )

    return apply_matrix(vector)


def gram_matrix(block_df: DataFrame, width: int) -> np.ndarray:
    """Compute a block's Gram matrix. Partial sums are combined in a shuffle, so only one matrix is collected."""

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((width, width))
        for batch in batches:
            matrix = _as_matrix(batch["vector"], width)
            partial_gram += matrix.T @ matrix
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(partial_gram),
                "total": partial_gram[partial_gram != 0],
            }
        )

    partial_sums_df = block_df.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, total double"
    )
    cell_totals = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    gram = np.zeros((width, width))
    gram.flat[cell_totals["cell"].to_numpy()] = cell_totals["total"].to_numpy()
    return gram


def orthonormalizing_transform(gram: np.ndarray, least_square: float) -> np.ndarray:
    """Return the matrix that maps columns with the given Gram matrix to an orthonormal basis.

    Columns with a squared norm below ``least_square`` are dropped as rounding noise. Linearly dependent
    directions are also dropped.
    """
    squared_norms = np.diag(gram)
    scale = np.where(squared_norms > least_square, squared_norms, np.inf) ** -0.5
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scale, scale))
    is_independent = eigenvalues > 1e-8
    return (
        scale[:, None]
        * eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )
