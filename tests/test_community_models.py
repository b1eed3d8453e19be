"""Tests for ordination, clustering, similarity search and bootstrap intervals against brute-force NumPy references."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from kelpline.learning import bootstrap, similarity
from kelpline.operators.community import compute_composition
from kelpline.plans import community
from kelpline.plans.community_sql import COMPOSITION_SQL, TRANSECT_ABUNDANCE_SQL
from kelpline.plans.models import stage_west_coast
from kelpline.sources.raw import read_observations
from tests.support import (
    assert_same_rows,
    collect_by_key,
    to_indexed_pandas,
    run_sql,
    settings,
    get_shared_data_dir,
    weed_row,
    write_tables,
)

SITE_KEY = ["state", "site_name"]


@cache
def share_matrix(data_dir: str) -> pd.DataFrame:
    shares = run_sql(COMPOSITION_SQL, data_dir).to_pandas()
    return (
        shares.pivot(index=SITE_KEY, columns="species", values="share")
        .fillna(0.0)
        .sort_index()
    )


def load_species_composition(spark, data_dir: str):
    return compute_composition(stage_west_coast(spark, data_dir))


def build_community_rows(*amounts: tuple[int, ...]) -> list[dict]:
    """Build observations for one site per tuple, where element i is the amount of species i."""
    return [
        weed_row(site=f"{site:04d}", classcode=str(species), amount=amount)
        for site, counts in enumerate(amounts)
        for species, amount in enumerate(counts)
    ]


@pytest.fixture(scope="module")
def many_codes(tmp_path_factory) -> str:
    """Write a dataset whose sites share 1,100 common species codes and form five clusters based on 1,900 rare ones."""
    rng, rows = np.random.default_rng(0), []
    for site, cluster in enumerate(np.repeat(range(5), [16, 12, 9, 7, 6])):
        rare_codes = 1_100 + 380 * cluster + rng.choice(380, 200, replace=False)
        amounts = {code: rng.integers(20, 23) for code in range(1_100)} | {
            code: 3 for code in rare_codes
        }
        rows += [
            weed_row(site=f"{site:04d}", classcode=str(code), amount=int(n))
            for code, n in amounts.items()
        ]
    return write_tables(tmp_path_factory.mktemp("many_codes"), algae_ca=rows)


def assert_principal_axes(result_df, data_dir: str) -> None:
    vectors = np.sqrt(share_matrix(data_dir))
    centred = (vectors - vectors.mean()).to_numpy()
    components = np.linalg.svd(centred, full_matrices=False)[2][:2]
    components *= np.sign(components[[0, 1], abs(components).argmax(axis=1)])[:, None]
    scores = to_indexed_pandas(result_df, *SITE_KEY)
    assert scores.index.equals(vectors.index)
    np.testing.assert_allclose(scores, centred @ components.T, atol=1e-5)


def test_ordination_matches_svd(spark, data_dir):
    assert_principal_axes(community.community_ordination(spark, data_dir), data_dir)


def test_ordination_captures_structure_in_thousands_of_rare_codes(spark, many_codes):
    assert_principal_axes(community.community_ordination(spark, many_codes), many_codes)


def test_ordination_converges_without_dominant_component(spark, tables):
    data_dir = tables(
        algae_ca=build_community_rows(
            *np.random.default_rng(1).integers(0, 9, (120, 150)).tolist()
        )
    )
    assert_principal_axes(community.community_ordination(spark, data_dir), data_dir)
    equal_variance_df = community.community_ordination(
        spark, tables(algae_ca=build_community_rows(*np.eye(40, dtype=int).tolist()))
    )
    scores = to_indexed_pandas(equal_variance_df, *SITE_KEY).to_numpy()
    np.testing.assert_allclose(scores.T @ scores, np.eye(2), atol=1e-6)


def test_zero_variance_axis_has_zero_scores(spark, tables):
    ordination_df = community.community_ordination(
        spark, tables(algae_ca=build_community_rows((1, 0), (2, 0), (9, 16)))
    )
    scores = to_indexed_pandas(ordination_df, *SITE_KEY)
    np.testing.assert_allclose(scores.axis_1, np.sqrt(0.8) * np.array([-1, -1, 2]) / 3)
    assert (scores.axis_2 == 0).all()
    assert community.community_ordination(
        spark, tables(algae_ca=build_community_rows((1, 2)))
    ).first()[2:] == (0.0, 0.0)


def compute_within_cluster_sse(vectors: pd.DataFrame, labels) -> float:
    return (
        ((vectors - vectors.groupby(np.asarray(labels)).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def run_reference_kmeans(vectors: pd.DataFrame, seed: int) -> np.ndarray:
    centroids = vectors.drop_duplicates().sample(5, random_state=seed).to_numpy()
    labels = None
    while True:
        new_labels = (
            ((vectors.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        if np.array_equal(new_labels, labels):
            return labels
        centroids = vectors.groupby(new_labels).mean().to_numpy()
        labels = new_labels


def assert_clustering_near_optimal(result_df, data_dir: str) -> None:
    vectors = np.sqrt(share_matrix(data_dir))
    assignments = to_indexed_pandas(result_df, *SITE_KEY)
    assert assignments.index.equals(vectors.index)
    assert set(assignments.community_type) == {1, 2, 3, 4, 5}
    assert (
        assignments.type_size
        == assignments.groupby("community_type").type_size.transform("size")
    ).all()
    best_sse = min(
        compute_within_cluster_sse(vectors, run_reference_kmeans(vectors, seed))
        for seed in range(10)
    )
    assert (
        compute_within_cluster_sse(vectors, assignments.community_type)
        <= 1.05 * best_sse
    )


def test_clustering_sse_is_near_best_of_ten_kmeans_runs(spark, data_dir):
    assert_clustering_near_optimal(community.community_types(spark, data_dir), data_dir)


def test_clustering_is_near_optimal_with_thousands_of_sites(spark):
    assert_clustering_near_optimal(
        community.community_types(spark, get_shared_data_dir("sf0.1")),
        get_shared_data_dir("sf0.1"),
    )


def test_clusters_and_profiles_capture_structure_in_thousands_of_rare_codes(
    spark, many_codes
):
    assert_clustering_near_optimal(
        community.community_types(spark, many_codes), many_codes
    )
    profiles_df = community.community_type_profiles(spark, many_codes).where(
        "int(species) >= 1100"
    )
    label_pairs = (
        profiles_df.selectExpr("community_type", "(int(species) - 1100) DIV 380")
        .distinct()
        .collect()
    )
    assert len(label_pairs) == len(dict(label_pairs)) == 5


def test_identical_compositions_are_assigned_to_same_cluster(spark, tables):
    data_dir = tables(algae_ca=build_community_rows((1, 2), (7, 14), (3, 6), (5, 0)))
    assignments = to_indexed_pandas(
        community.community_types(spark, data_dir), *SITE_KEY
    )
    assert list(assignments.type_size) == [3, 3, 3, 1]
    assert set(assignments.community_type) == {1, 2}


def test_profiles_are_consistent_with_cluster_assignments(spark, messy):
    shares = share_matrix(messy)
    labels = to_indexed_pandas(
        community.community_types(spark, messy), *SITE_KEY
    ).community_type
    means = shares.groupby(labels).mean()
    frequencies = (shares > 0).groupby(labels).mean()
    metrics = {
        "mean_share": means,
        "frequency": frequencies,
        "indicator_value": frequencies * means / means.sum(),
    }
    expected = pd.DataFrame(
        {name: table.stack() for name, table in metrics.items()}
    ).query("frequency > 0")
    profiles = to_indexed_pandas(
        community.community_type_profiles(spark, messy), "community_type", "species"
    )
    pd.testing.assert_frame_equal(profiles[list(metrics)], expected)


def assert_nearest_neighbour_recall(result_df, data_dir: str) -> None:
    shares = share_matrix(data_dir)
    neighbours = to_indexed_pandas(result_df, *SITE_KEY, "match_rank")
    matrix = shares.to_numpy()
    top_k = min(5, len(shares) - 1)
    exact_scores = np.array([np.minimum(site, matrix).sum(axis=1) for site in matrix])
    np.fill_diagonal(exact_scores, -1)
    assert list(neighbours.index) == [
        (*site, rank + 1) for site in shares.index for rank in range(top_k)
    ]

    neighbour_indices = shares.index.get_indexer(
        list(zip(neighbours.other_state, neighbours.other_site))
    ).reshape(-1, top_k)
    actual_scores = neighbours.similarity.to_numpy().reshape(-1, top_k)
    assert all(len(set(row)) == top_k for row in neighbour_indices)
    np.testing.assert_allclose(
        actual_scores,
        np.take_along_axis(exact_scores, neighbour_indices, axis=1),
        atol=1e-12,
    )
    assert (np.diff(actual_scores) <= 0).all()
    assert (
        actual_scores >= np.sort(exact_scores)[:, [-top_k]] - similarity.TOLERANCE
    ).mean() >= 0.9


def test_similar_sites_meets_recall_threshold(spark, data_dir):
    assert_nearest_neighbour_recall(community.similar_sites(spark, data_dir), data_dir)


def test_extra_orderings_maintain_recall_with_small_search_window(spark):
    data_dir = get_shared_data_dir("sf0.1")
    assert_nearest_neighbour_recall(
        similarity.find_similar_sites(
            load_species_composition(spark, data_dir), reach=8
        ),
        data_dir,
    )


@pytest.mark.parametrize(
    "amounts", [[(1, 0), (0, 1), (1, 1)], [(1, 2)] * 400 + [(0, 0, 5), (2, 1)]], ids=len
)
def test_similar_sites_handles_few_sites_and_many_identical_sites(
    spark, tables, amounts
):
    data_dir = tables(algae_ca=build_community_rows(*amounts))
    assert_nearest_neighbour_recall(community.similar_sites(spark, data_dir), data_dir)


def test_similar_sites_includes_species_with_tiny_shares(spark):
    site_expr = "int(id DIV 10500)"
    species_expr = "concat(int(id DIV 10500) % 4, '-', id % 10500)"
    columns = (
        "'CA' AS state",
        f"string({site_expr}) AS site_name",
        f"{species_expr} AS species",
        "1D / 10500 AS share",
    )
    neighbours = similarity.find_similar_sites(
        spark.range(40 * 10_500).selectExpr(*columns)
    ).collect()
    assert [row.similarity for row in neighbours] == pytest.approx([1] * 200)


def test_neighbours_are_scored_across_arrow_batch_boundaries(spark, messy):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_nearest_neighbour_recall(community.similar_sites(spark, messy), messy)


def test_single_site_has_no_matches(spark, tables):
    assert (
        community.similar_sites(
            spark, tables(algae_ca=build_community_rows((1, 2)))
        ).collect()
        == []
    )


def bootstrap_shannon_indices(
    transects: np.ndarray, num_resamples: int = 20_000
) -> np.ndarray:
    num_transects = len(transects)
    pooled = (
        np.random.default_rng(0).multinomial(
            num_transects, np.full(num_transects, 1 / num_transects), num_resamples
        )
        @ transects
    )
    pooled = np.where(pooled > 1e-9, pooled, np.nan)
    shares = pooled / np.nansum(pooled, axis=1, keepdims=True)
    return -np.nansum(shares * np.log(shares), axis=1)


def assert_valid_confidence_intervals(result_df, data_dir: str) -> None:
    intervals = collect_by_key(result_df, *SITE_KEY)
    within_bounds = []
    for site, abundances in (
        run_sql(TRANSECT_ABUNDANCE_SQL, data_dir).to_pandas().groupby(SITE_KEY)
    ):
        transects = abundances.pivot(
            index=["survey_date", "transect"], columns="species", values="abundance"
        ).fillna(0.0)
        bounds = (
            np.quantile(
                bootstrap_shannon_indices(transects.to_numpy()),
                [0.005, 0.05, 0.95, 0.995],
            )
            + [-1e-4, 1e-4] * 2
        )
        row = intervals[site]
        assert row.transects == len(transects)
        within_bounds.append(
            bounds[0] <= row.shannon_low <= bounds[1]
            and bounds[2] <= row.shannon_high <= bounds[3]
        )
    assert len(within_bounds) == len(intervals)
    assert np.mean(within_bounds) >= 0.99


def test_confidence_intervals_match_bootstrap_distribution(spark, data_dir):
    assert_valid_confidence_intervals(
        community.shannon_bootstrap(spark, data_dir), data_dir
    )


def test_chunked_resampling_produces_valid_confidence_intervals(spark, data_dir):
    assert_valid_confidence_intervals(
        bootstrap.bootstrap_shannon_intervals(
            read_observations(spark, data_dir), rows_per_chunk=8
        ),
        data_dir,
    )


@pytest.mark.parametrize(
    "job", [community.community_types, community.shannon_bootstrap]
)
def test_results_are_deterministic_across_partition_counts(spark, generated, job):
    baseline = job(spark, generated).toArrow()
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert_same_rows(job(spark, generated), baseline)
