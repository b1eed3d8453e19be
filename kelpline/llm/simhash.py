"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance r if and only if their Hamming balls of radius r / 2 intersect.
Each distinct fingerprint is expanded to all variants in its ball (2,081 for r = 4) and matched on equal variants.

The shuffle assigns variants to buckets (the ``cell`` column) by XOR-folding their bits. The fold is linear, so a
ball spans few buckets, and one (cell, fingerprint) row represents all of its variants in that bucket. Variants are
only enumerated in the bucket's task, which reduces the shuffle from 2,081 rows per fingerprint to a few dozen.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from kelpline.llm.batches import find_run_starts, slice_by_size
from kelpline.llm.corpus import ROW_KEY, wrap_with_row_key, row_key
from kelpline.llm.expressions import (
    nested_literal,
    lower_ascii,
    shingles,
    extract_words,
)
from kelpline.operators.components import connected_components
from kelpline.operators.joins import join_lookup
from kelpline.sources.scratch import materialize

# Target number of variants that a task sorts at a time.
VARIANTS_PER_BUCKET = 2_000_000

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _majority_bits(hashes: pa.ListArray) -> pa.Array:
    """Return the bitwise majority of each list: a bit is set if it is set in more than half of the hashes."""
    sizes = pc.list_value_length(hashes).to_numpy()
    bin_offsets = np.repeat(np.arange(len(hashes)) * 256, sizes)
    votes = [
        np.bincount(bin_offsets + byte, minlength=len(hashes) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(votes) > sizes[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's key and the 64-bit SimHash of its ASCII-lowercased word shingles (0 if it has no words)."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(pc.list_value_length(batch["hashes"]), 1 << 17):
                yield batch[rows].select(ROW_KEY).append_column(
                    "fingerprint", _majority_bits(batch["hashes"][rows])
                )

    hashes = shingles(
        extract_words(lower_ascii("text")),
        shingle_words,
        lambda words: xxhash64(array_join(words, " ")),
    )
    hashed = docs.select(*row_key(), hashes.alias("hashes"))
    return hashed.mapInArrow(
        fingerprint_batches, "doc_id long, text_hash long, fingerprint long"
    )


def _hamming_ball_masks(radius: int, bucket_bits: int) -> dict[int, np.ndarray]:
    """Return all masks with at most ``radius`` bits set, grouped by the XOR delta they apply to a bucket id."""
    masks = defaultdict(list)
    for n_flips in range(radius + 1):
        for bits in combinations(range(64), n_flips):
            delta = reduce(int.__xor__, (1 << bit % bucket_bits for bit in bits), 0)
            masks[delta].append(sum(1 << bit for bit in bits))
    return {delta: np.array(group, np.uint64) for delta, group in masks.items()}


def _bucket_id(value: Column, bucket_bits: int) -> Column:
    parts = (shiftrightunsigned(value, shift) for shift in range(0, 64, bucket_bits))
    return reduce(lambda left, right: left.bitwiseXOR(right), parts).bitwiseAND(
        (1 << bucket_bits) - 1
    )


def _generate_variants(
    bucket: pa.Table, ball_masks: dict[int, np.ndarray], limit: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a bucket's (variants, source fingerprints). Large buckets are sharded, keeping equal variants together."""
    deltas = bucket["move"].to_numpy()
    fingerprints = bucket["fingerprint"].to_numpy().view(np.uint64)
    groups = [
        (fingerprints[deltas == delta], ball_masks[delta])
        for delta in np.unique(deltas)
    ]
    n_shards = math.ceil(
        sum(len(sources) * len(masks) for sources, masks in groups) / (2 * limit)
    )
    for shard in range(n_shards):
        parts = []
        for sources, masks in groups:
            for chunk in np.array_split(sources, n_shards):
                variants = (chunk[:, None] ^ masks).ravel()
                in_shard = (
                    variants % 2_147_483_647 % n_shards == shard
                    if n_shards > 1
                    else slice(None)
                )
                parts.append(
                    (variants[in_shard], np.repeat(chunk, len(masks))[in_shard])
                )
        yield tuple(map(np.concatenate, zip(*parts)))


def _find_colliding_pairs(
    variants: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Pair fingerprints that share a variant with the one nearest that variant, then deduplicate and check distances.

    These star graphs give the same connectivity as all pairs. For an odd distance the balls overshoot by one bit,
    but if any two of the fingerprints are within ``max_distance``, the nearest one is within that distance of both.
    """
    sorted_variants = np.sort(variants)
    shared_variants = pa.array(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    collides = pc.is_in(pa.array(variants), shared_variants).to_numpy(
        zero_copy_only=False
    )
    variants = variants[collides]
    fingerprints = fingerprints[collides]
    order = np.lexsort(
        (fingerprints, np.bitwise_count(variants ^ fingerprints), variants)
    )
    fingerprints = fingerprints[order]
    run_starts = find_run_starts(variants[order])
    nearest = np.repeat(
        fingerprints[run_starts], np.diff(run_starts, append=len(fingerprints))
    )
    pairs = (
        pa.table({"a": nearest, "b": fingerprints})
        .group_by(["a", "b"], use_threads=False)
        .aggregate([])
    )
    pairs = np.column_stack([pairs["a"], pairs["b"]])
    distance = np.bitwise_count(pairs[:, 0] ^ pairs[:, 1])
    return pairs[(distance > 0) & (distance <= max_distance)]


def _select_spanning_edges(pairs: np.ndarray, parent: dict[int, int]) -> Iterator[dict]:
    """Yield pairs that merge two sets in the union-find ``parent``, shortest first so buckets pick similar edges."""

    def find_root(node: int) -> int:
        while (parent_node := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[parent_node]
        return node

    order = np.lexsort(
        (pairs[:, 1], pairs[:, 0], np.bitwise_count(pairs[:, 0] ^ pairs[:, 1]))
    )
    for a, b in pairs[order].view(np.int64).tolist():
        if (root_a := find_root(a)) != (root_b := find_root(b)):
            parent[root_b] = root_a
            yield {"a": min(a, b), "b": max(a, b)}


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = 4,
    bucket_size: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Return edges (a, b) between ``fingerprint`` values that differ in at most ``max_distance`` bits.

    Any two fingerprints within that distance are connected, directly or transitively. Each bucket keeps only a
    spanning forest of its edges, so the edge count of a dense cluster is linear in its size.
    """
    radius = math.ceil(max_distance / 2)
    n_variants = fingerprints.count() * sum(
        math.comb(64, n_flips) for n_flips in range(radius + 1)
    )
    bucket_bits = max(4, (n_variants // bucket_size).bit_length())
    ball_masks = _hamming_ball_masks(radius, bucket_bits)
    schema = pa.schema({"a": pa.int64(), "b": pa.int64()})

    def find_edges(bucket: pa.Table) -> pa.Table:
        forest, edges = {}, []
        for shard in _generate_variants(bucket, ball_masks, bucket_size):
            edges.extend(
                _select_spanning_edges(
                    _find_colliding_pairs(*shard, max_distance), forest
                )
            )
        return pa.Table.from_pylist(edges, schema)

    # Pin the partition count of both shuffles, because the rows are small but expensive to process.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(n_partitions, F.hash("fingerprint"))
    )
    exploded = distinct.withColumn(
        "move", explode(nested_literal(list(ball_masks), "array<long>"))
    )
    bucketed = exploded.withColumn(
        "cell", _bucket_id(col("fingerprint"), bucket_bits).bitwiseXOR(col("move"))
    )
    return (
        bucketed.repartition(n_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(find_edges, "a long, b long")
        .distinct()
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``family``, its connected component's representative fingerprint."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "family")
    labelled = join_lookup(fingerprints, components, ["fingerprint"], "left")
    return materialize(labelled.withColumn("family", coalesce("family", "fingerprint")))


def simhash_components(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``fingerprint`` and ``component_id``, the smallest doc_id in its connected component.

    Null and empty texts have fingerprint 0, which is matched like any other. Long texts are not truncated.
    Duplicate rows are preserved. Null doc_ids are ignored in the minimum, so component_id is null only if all ids
    in the component are null. Other columns are ignored, and empty input returns no rows.
    """
    clustered = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_ids = clustered.groupBy("family").agg(
        F.min("doc_id").alias("component_id")
    )
    return join_lookup(clustered, component_ids, ["family"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest doc_id in each of the ``simhash_components``, preserving all columns.

    Null ids sort last, ties go to the smaller text hash, and rows with the same id and text are deduplicated.
    """
    rank = struct(isnull("doc_id").alias("has_no_id"), *ROW_KEY)
    canonical = (
        _cluster_fingerprints(docs, shingle_words, max_distance)
        .groupBy("family")
        .agg(F.min(rank).alias("first"))
    )
    # A single non-null key lets dropDuplicates and the semi join share one shuffle of the texts.
    join_key = concat_ws(":", *ROW_KEY).alias("key")
    distinct_rows = (
        wrap_with_row_key(docs).select(join_key, "row").dropDuplicates(["key"])
    )
    return distinct_rows.join(
        canonical.select("first.*").select(join_key), "key", "left_semi"
    ).select("row.*")
