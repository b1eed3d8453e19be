"""DataFrame-based k-means clustering into community types, for any number of sites and species.

MLlib's k-means needs a column per species, and its initialization depends on partitioning. Here the centroids
are a table with one row per species. Several runs are initialized from all sites by k-means++, using hash-based
sampling, and iterated together. All runs share each pass over the data, and the result is deterministic.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    broadcast,
    col,
    count,
    expr,
    isnull,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    rint,
    transform,
    xxhash64,
    zip_with,
)

from kelpline.learning.vectors import array_literal, multiply
from kelpline.operators.community import hellinger_transform
from kelpline.operators.sites import SITE_KEY
from kelpline.sources.scratch import checkpoint, materialize

_NUM_INITS = 8
_MIN_IMPROVEMENT = 2e-3

# Round sums so that floating-point summation order does not affect the result.
_DECIMAL_PLACES = 10

# Sentinel squared distance for a missing centroid; real squared distances are at most 2.
_MAX_SQUARED_DISTANCE = 4.0


class _Centres(NamedTuple):
    """Centroid statistics per run and cluster: the sum of site vectors, its squared norm, and the site count."""

    sums: DataFrame
    squares: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, entries: DataFrame, assignments: DataFrame, k: int) -> "_Centres":
        """Sum site vectors by cluster. The ``vector`` of ``assignments`` has a 1 for each cluster a site belongs to."""
        num_centroids = _NUM_INITS * k
        sums = materialize(
            multiply(entries, assignments, SITE_KEY, ["species"], num_centroids)
        )
        cells = sums.select(
            isnull("species").alias("is_size"),
            posexplode("vector").alias("place", "total"),
        )
        totals = np.zeros((2, num_centroids))
        for is_size, centroid_idx, total in (
            cells.groupBy("is_size", "place").agg(F.sum(F.pow("total", 2))).collect()
        ):
            totals[int(is_size), centroid_idx] = total**0.5 if is_size else total
        return cls(sums, *totals.reshape(2, _NUM_INITS, k))

    def costs(self) -> np.ndarray:
        """Return each run's mean squared distance from sites to their centroids."""
        return (
            1
            - (self.squares / np.maximum(self.sizes, 1)).sum(axis=1)
            / self.sizes[0].sum()
        ).round(_DECIMAL_PLACES)

    def nearest(self, entries: DataFrame) -> DataFrame:
        """Return the nearest centroid's squared ``distance`` and 1-based ``type`` for each site and run."""
        k = self.sizes.shape[1]
        sizes = np.maximum(self.sizes, 1)
        norm_terms = array_literal(
            np.where(
                self.sizes > 0, 1 + self.squares / sizes**2, _MAX_SQUARED_DISTANCE
            ).flat
        )
        # Pass arrays as arguments: an array referenced inside a lambda would be re-evaluated for every element.
        cross_terms = zip_with(
            "vector",
            array_literal((2 / sizes).flat),
            lambda product, factor: factor * product,
        )
        distances = zip_with(
            norm_terms,
            cross_terms,
            lambda norm, cross: rint((norm - cross) * 10.0**_DECIMAL_PLACES),
        )
        run_slices = ", ".join(
            f"slice(distances, {run * k + 1}, {k})" for run in range(_NUM_INITS)
        )
        dot_products = multiply(
            entries.filter("species IS NOT NULL"),
            self.sums,
            ["species"],
            SITE_KEY,
            sizes.size,
        )
        return dot_products.withColumn("distances", distances).selectExpr(
            *SITE_KEY,
            f"transform(array({run_slices}), own -> array_min(own) / 1e{_DECIMAL_PLACES}) AS distance",
            f"transform(array({run_slices}), own -> array_position(own, array_min(own))) AS type",
        )


def _init_centroids(entries: DataFrame, k: int) -> _Centres:
    """Initialize each run with k-means++, weighting sites by squared distance to the nearest chosen centroid."""
    sites = entries.filter("species IS NULL").select(*SITE_KEY)
    seeds = np.zeros((_NUM_INITS, k), np.int64)
    distances = sites.withColumn(
        "distance", array_repeat(lit(_MAX_SQUARED_DISTANCE), _NUM_INITS)
    )
    site = xxhash64(*SITE_KEY)
    for cluster_idx in range(k):
        weights = distances.select(
            site.alias("site"), posexplode("distance").alias("start", "odds")
        ).filter("odds > 0")
        exp_sample = -log(
            (pmod(xxhash64("site", "start", lit(cluster_idx)), 2**52) + 1) / 2**52
        )
        for run, sampled_site in (
            weights.groupBy("start")
            .agg(min_by("site", exp_sample / col("odds")))
            .collect()
        ):
            seeds[run, cluster_idx] = sampled_site
        seed_array = expr(f"array({', '.join(f'{seed}L' for seed in seeds.flat)})")
        membership = transform(seed_array, lambda seed: (seed == site).cast("double"))
        centroids = _Centres.of(
            entries,
            sites.filter(array_contains(seed_array, site)).withColumn(
                "vector", membership
            ),
            k,
        )
        distances = centroids.nearest(entries)
    return centroids


def _run_lloyd_iterations(
    entries: DataFrame, centroids: _Centres
) -> tuple[_Centres, int]:
    """Iterate to convergence and return the centroids and best run index, excluding runs that lose a cluster."""
    k = centroids.sizes.shape[1]
    is_seeded = centroids.sizes > 0
    membership = expr(
        f"flatten(transform(type, own -> transform(sequence(1, {k}), other -> double(own = other))))"
    )
    best, best_cost = (centroids, 0), np.inf
    while is_seeded.any():
        new_centroids = _Centres.of(
            entries, centroids.nearest(entries).withColumn("vector", membership), k
        )
        costs = np.where(
            ((new_centroids.sizes > 0) == is_seeded).all(axis=1),
            np.abs(new_centroids.costs()),
            np.inf,
        )
        if not costs.min() < best_cost * (1 - _MIN_IMPROVEMENT):
            break
        best = (centroids, int(costs.argmin()))
        best_cost = costs.min()
        centroids = new_centroids
    return best


def cluster_communities(composition: DataFrame, k: int = 5) -> DataFrame:
    """Return each site's 1-based ``community_type`` and the number of sites of that type."""
    vectors = hellinger_transform(composition)
    # Add one entry per site with a null species and value 1, so that the same sums also count the sites.
    count_entries = vectors.select(*SITE_KEY, lit(1.0).alias("value")).distinct()
    entries = materialize(vectors.unionByName(count_entries, allowMissingColumns=True))
    centroids, best_run = _run_lloyd_iterations(entries, _init_centroids(entries, k))
    labels = checkpoint(
        centroids.nearest(entries).select(
            *SITE_KEY, col("type")[best_run].alias("community_type")
        )
    )
    cluster_sizes = labels.groupBy("community_type").agg(count("*").alias("type_size"))
    return labels.join(broadcast(cluster_sizes), "community_type").select(
        *SITE_KEY, "community_type", "type_size"
    )
