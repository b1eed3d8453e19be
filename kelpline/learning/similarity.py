"""Approximate nearest neighbour search over species composition, with match quality evaluated on every run.

The similarity of two sites is the sum over species of their minimum share (histogram intersection). Each site's
weighted MinHash signature (Ioffe 2010) is computed once from all its shares; similar sites tend to have hash values
in common. An ordering sorts the sites by a subset of those hashes, and each site is scored against its neighbours
in a sliding window. The work per ordering is linear, and range partitioning spreads identical profiles across
tasks to avoid skew.

A site is no longer searched once its matches have converged. An evaluation sample of sites is also searched
exactly, and orderings are added until its matches reach the quality target. The number of candidates per site
therefore adapts to the data instead of having a fixed limit.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    every,
    expr,
    inline,
    least,
    lit,
    row_number,
    size,
    some,
    struct,
    when,
    xxhash64,
)

from kelpline.functions.logic import null_to_false
from kelpline.operators.joins import join_lookup
from kelpline.operators.sites import SITE_KEY
from kelpline.sources.scratch import checkpoint

log = logging.getLogger(__name__)

# A match is a hit if it is at most TOLERANCE below the site's exact k-th best similarity.
# TARGET_QUALITY is the required hit rate.
TOLERANCE = 0.01
TARGET_QUALITY = 0.97

# The evaluation sample is sent to every task, so it only includes profiles of bounded length. All sites are still
# searched, and compared with the sample, using their full profiles.
_EVAL_SAMPLE_SITES = 200
_EVAL_SAMPLE_LENGTH = 25_000

_ORDERINGS_PER_ROUND = 4
_NUM_HASHES = 128
_HASHES_PER_ORDERING = 32
_MIN_ROWS_PER_TASK = 5000
_MAX_ROWS_PER_TASK = 1_000_000

_OTHER_SITE_KEY = ("other_state", "other_site")
_PAIRS_SCHEMA = "state string, site_name string, other_state string, other_site string, similarity double"


def _flatten_profiles(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, species hash and share of every entry in a batch of profiles."""
    profiles = batch["profile"]
    species, shares = (field.to_numpy() for field in profiles.flatten().flatten())
    return (
        np.repeat(np.arange(len(batch)), profiles.value_lengths().to_numpy()),
        species,
        shares,
    )


def _build_inverted_index(
    batch: pa.RecordBatch,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each species hash in a batch of profiles to its row indices and shares."""
    rows, species, shares = _flatten_profiles(batch)
    sort_idx = np.argsort(species, kind="stable")
    species_hashes, starts = np.unique(species[sort_idx], return_index=True)
    groups = np.split(sort_idx, starts[1:])
    return {
        key: (rows[group], shares[group].astype(np.float32))
        for key, group in zip(species_hashes.tolist(), groups)
    }


def _hash_to_uniforms(species_hashes: np.ndarray, hash_idx: int) -> np.ndarray:
    """Return six uniform values in (0, 1) per species, seeded by its hash and ``hash_idx`` (SplitMix64)."""
    bits = (
        species_hashes.view(np.uint64)
        + np.arange(6 * hash_idx, 6 * hash_idx + 6, dtype=np.uint64)[:, None]
        * 0x9E3779B97F4A7C15
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> shift) * multiplier
    return ((bits >> 12) + 0.5) / 2**52


def _add_minhash_signatures(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append each profile's weighted MinHash signature as the ``digits`` column, with one byte per hash."""
    for batch in filter(len, batches):
        rows, species, shares = _flatten_profiles(batch)
        species_hashes, species_idx = np.unique(species, return_inverse=True)
        log_shares = np.log(shares)
        starts = np.searchsorted(rows, np.arange(len(batch)))
        minhashes = []
        for hash_idx in range(_NUM_HASHES):
            uniforms = _hash_to_uniforms(species_hashes, hash_idx)
            step, scale = (-np.log(uniforms[i] * uniforms[i + 1]) for i in (0, 2))
            step = step[species_idx]
            offset = uniforms[4, species_idx]
            species_byte = (uniforms[5] * 256).astype(np.int64)[species_idx]
            bucket = np.floor(log_shares / step + offset)
            rank = np.log(scale)[species_idx] - step * (bucket - offset + 1)
            packed_hashes = ((rank * 2**32).astype(np.int64) << 8) | (
                (species_byte + bucket.astype(np.int64)) & 255
            )
            minhashes.append(
                np.minimum.reduceat(packed_hashes, starts).astype(np.uint8)
            )
        yield batch.append_column(
            "digits", pa.array(map(bytes, np.column_stack(minhashes)), pa.binary())
        )


def _sort_key(ordering: int) -> Column:
    """Build a site's (``ordering``, ``signature``) sort key. Orderings with the same seed use disjoint hash bands."""
    seed, band = divmod(ordering, _NUM_HASHES // _HASHES_PER_ORDERING)
    positions = (
        np.random.default_rng(seed)
        .permutation(_NUM_HASHES)
        .reshape(-1, _HASHES_PER_ORDERING)[band]
    )
    hash_exprs = ", ".join(
        f"substring(digits, {position + 1}, 1)" for position in positions
    )
    return expr(f"struct({ordering} AS ordering, concat({hash_exprs}) AS signature)")


def _top_matches_in_window(batch: pa.RecordBatch, reach: int, k: int) -> pa.RecordBatch:
    """Score each active profile against the ``reach`` profiles on either side and return its top ``k`` matches."""
    is_active = batch["is_open"].to_numpy(zero_copy_only=False)
    active_rows = np.flatnonzero(is_active)
    score_idx = np.cumsum(is_active) - 1
    padded = np.full(len(batch) + 2 * reach, -np.inf, np.float32)
    windows = np.lib.stride_tricks.sliding_window_view(padded, 2 * reach + 1)
    padded[reach:-reach] = 0
    scores = windows[active_rows]
    scores[:, reach] = -np.inf
    for rows, shares in _build_inverted_index(batch).values():
        padded[rows + reach], active_mask = shares, is_active[rows]
        scores[score_idx[rows[active_mask]]] += np.minimum(
            windows[rows[active_mask]], shares[active_mask, None]
        )
        padded[rows + reach] = 0
    top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
    top_scores = np.take_along_axis(scores, top_idx, axis=1)
    rows, cols = np.nonzero(top_scores >= 0)
    site_keys = batch.select(SITE_KEY)
    query_rows = active_rows[rows]
    key_columns = [
        *site_keys.take(query_rows).columns,
        *site_keys.take(query_rows + top_idx[rows, cols] - reach).columns,
    ]
    return pa.record_batch(
        [*key_columns, top_scores[rows, cols].astype(float)],
        names=[*SITE_KEY, *_OTHER_SITE_KEY, "similarity"],
    )


def _split_by_ordering(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, starts, lengths = np.unique(
            batch["ordering"].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, lengths)


def _generate_candidates(
    profiles_df: DataFrame, num_sites: int, orderings: range, reach: int, k: int
) -> DataFrame:
    """Return the top candidate matches for each active site in each ordering."""

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(
            _split_by_ordering(batches), lambda chunk: chunk["ordering"][0].as_py()
        ):
            overlap = []
            for chunk in chunks:
                combined = pa.concat_batches([*overlap, chunk])
                yield _top_matches_in_window(combined, reach, k)
                overlap = [combined.slice(max(0, len(combined) - reach))]

    num_rows = num_sites * len(orderings)
    parallelism = profiles_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
        min(parallelism, num_rows // _MIN_ROWS_PER_TASK),
        1,
    )
    keyed_df = profiles_df.select(
        *SITE_KEY, "profile", "is_open", inline(array(*map(_sort_key, orderings)))
    )
    sort_cols = "ordering", "signature", xxhash64("ordering", *SITE_KEY)
    return (
        keyed_df.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(score_partition, _PAIRS_SCHEMA)
    )


def _select_top_matches(pairs_df: DataFrame, k: int, *tiebreak_cols: str) -> DataFrame:
    rank_window = Window.partitionBy(*SITE_KEY).orderBy(
        desc("similarity"), *tiebreak_cols
    )
    return pairs_df.withColumn("match_rank", row_number().over(rank_window)).filter(
        col("match_rank") <= k
    )


def _compute_exact_baseline(profiles_df: DataFrame, k: int) -> DataFrame:
    """Return the exact k-th best similarity for a sample of sites, using one brute-force pass over all profiles."""
    sample_df = (
        profiles_df.filter(size("profile") <= _EVAL_SAMPLE_LENGTH)
        .orderBy(xxhash64(*SITE_KEY))
        .limit(_EVAL_SAMPLE_SITES)
    )
    sample_batch = pa.RecordBatch.from_struct_array(
        sample_df.select(struct("*")).toArrow()[0].combine_chunks()
    )

    def score_against_sample(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sample_index = _build_inverted_index(sample_batch)
        for batch in filter(len, batches):
            scores = np.zeros((len(batch), len(sample_batch)), np.float32)
            for species, (rows, shares) in _build_inverted_index(batch).items():
                if species in sample_index:
                    sample_shares = np.zeros(len(sample_batch), np.float32)
                    np.put(sample_shares, *sample_index[species])
                    scores[rows] += np.minimum(shares[:, None], sample_shares)
            top_scores = np.sort(scores, axis=0)[-k - 1 :]
            site_keys = sample_batch.select(SITE_KEY).take(
                np.tile(np.arange(len(sample_batch)), len(top_scores))
            )
            yield site_keys.append_column(
                "similarity", pa.array(top_scores.ravel().astype(float))
            )

    # Keep k + 1 matches because each site's best match here is itself.
    scores_df = _select_top_matches(
        profiles_df.mapInArrow(
            score_against_sample, "state string, site_name string, similarity double"
        ),
        k + 1,
    )
    return scores_df.groupBy(*SITE_KEY).agg(F.min("similarity").alias("true_last"))


def _merged(matches_df: DataFrame | None, pairs_df: DataFrame, k: int) -> DataFrame:
    """Merge new candidate pairs into each site's top ``k`` matches and flag the sites that have converged.

    A site has converged if it has ``k`` matches, and either none is new or none can improve by more than TOLERANCE.
    """
    pairs_df = pairs_df.withColumn("is_new", lit(True))
    site_window = Window.partitionBy(*SITE_KEY)
    if matches_df is not None:
        pairs_df = pairs_df.union(
            matches_df.select(*SITE_KEY, *_OTHER_SITE_KEY, "similarity", lit(False))
        )
    unique_pairs = pairs_df.repartition(*SITE_KEY).groupBy(*SITE_KEY, *_OTHER_SITE_KEY)
    unique_pairs = unique_pairs.agg(
        F.max("similarity").alias("similarity"), every("is_new").alias("is_new")
    )
    is_stable = ~some("is_new").over(site_window) | (
        F.min("similarity").over(site_window) >= 1 - TOLERANCE
    )
    has_converged = is_stable & (count("*").over(site_window) == k)
    return checkpoint(
        _select_top_matches(unique_pairs, k, "is_new", *_OTHER_SITE_KEY).withColumn(
            "is_settled", has_converged
        )
    )


def _search_neighbours(
    profiles_df: DataFrame, num_sites: int, reach: int, k: int
) -> DataFrame:
    """Add orderings until every site has ``k`` matches and the evaluation sample, if any, meets the quality target."""
    baseline_df = broadcast(
        checkpoint(_compute_exact_baseline(profiles_df.drop("digits"), k))
    )
    is_hit = (col("similarity") >= col("true_last") - TOLERANCE).cast("int")
    has_converged = col("is_settled")
    stop_condition = (count("*") == num_sites * k) & coalesce(
        avg(is_hit) >= TARGET_QUALITY, every(has_converged)
    )
    # Skip converged sites unless the evaluation sample shows that they converged prematurely.
    skip_condition = ~null_to_false(avg(when(has_converged, is_hit)) < TARGET_QUALITY)
    matches_df = None
    orderings = range(_ORDERINGS_PER_ROUND)
    flagged_df = profiles_df.withColumn("is_open", lit(True))
    while True:
        matches_df = _merged(
            matches_df,
            _generate_candidates(flagged_df, num_sites, orderings, reach, k),
            k,
        )
        is_done, can_skip, hit_rate = (
            matches_df.join(baseline_df, list(SITE_KEY), "left")
            .agg(stop_condition, skip_condition, avg(is_hit))
            .first()
        )
        log.info(
            "after %d orderings, the share of good audited matches is %s",
            orderings.stop,
            hit_rate,
        )
        if is_done:
            return matches_df
        skipped_df = matches_df.filter(
            has_converged & lit(can_skip) & (col("match_rank") == 1)
        ).select(*SITE_KEY, "is_settled")
        flagged_df = profiles_df.join(skipped_df, list(SITE_KEY), "left").withColumn(
            "is_open", ~null_to_false(has_converged)
        )
        orderings = range(
            orderings.stop,
            orderings.stop + max(_ORDERINGS_PER_ROUND, orderings.stop // 2),
        )


def find_similar_sites(
    composition_df: DataFrame, k: int = 5, reach: int = 128
) -> DataFrame:
    """Return each site's approximate ``k`` nearest neighbours within one year, with exact similarity scores."""
    shares_df = checkpoint(composition_df.select(*SITE_KEY, "species", "share"))
    raw_profiles_df = shares_df.groupBy(*SITE_KEY).agg(
        collect_list(struct(xxhash64("species"), "share")).alias("profile")
    )
    profiles_df = checkpoint(
        raw_profiles_df.mapInArrow(
            _add_minhash_signatures, f"{raw_profiles_df.schema.toDDL()}, digits binary"
        )
    )
    num_sites = profiles_df.count()
    if num_sites > 1:
        pairs_df = _search_neighbours(
            profiles_df, num_sites, max(reach, k), min(k, num_sites - 1)
        )
    else:
        pairs_df = composition_df.sparkSession.createDataFrame([], _PAIRS_SCHEMA)

    query_shares_df = join_lookup(
        shares_df, pairs_df.select(*SITE_KEY, *_OTHER_SITE_KEY), SITE_KEY
    )
    pair_shares_df = join_lookup(
        query_shares_df,
        shares_df.toDF(*_OTHER_SITE_KEY, "species", "other_share"),
        [*_OTHER_SITE_KEY, "species"],
        "left",
    )
    min_share = least("share", coalesce("other_share", lit(0.0)))
    scored_df = pair_shares_df.groupBy(*SITE_KEY, *_OTHER_SITE_KEY).agg(
        F.sum(min_share).alias("similarity")
    )
    return _select_top_matches(scored_df, k, *_OTHER_SITE_KEY).select(
        *SITE_KEY, col("match_rank").cast("long"), *_OTHER_SITE_KEY, "similarity"
    )
