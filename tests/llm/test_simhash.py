import random
from itertools import combinations

import pytest
import xxhash

from kelpline.llm.queries import near_duplicate_groups
from kelpline.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    simhash_components,
)
from tests.llm.support import (
    documents,
    lower_ascii,
    generate_random_text,
    table,
    sort_rows,
    words,
)
from tests.support import get_shared_data_dir

FINGERPRINT_MODULUS = 2**64


def compute_reference_fingerprint(text: str | None) -> int:
    tokens = words(lower_ascii(text))
    shingles = (
        [tokens[start : start + 4] for start in range(max(len(tokens) - 3, 1))]
        if tokens
        else []
    )
    bit_strings = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return set(components.values())


def find_pairs_within_hamming_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % FINGERPRINT_MODULUS).bit_count() <= max_distance
    ]


def compute_reference_components(rows) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints, component_ids = {
        fingerprint for _, fingerprint in doc_fingerprints
    }, {}
    for component in find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, 4)
    ):
        doc_ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "cell_variants"),
    [(4, 2_000_000), (4, 2_000), (3, 50_000), (1, 500), (0, 10)],
)
def test_edges_yield_same_components_as_brute_force(spark, distance, cell_variants):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(25):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint - FINGERPRINT_MODULUS // 2)
    fingerprints |= {0, *(1 << bit for bit in range(63))}

    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = [
        tuple(edge)
        for edge in build_fingerprint_edges(
            fingerprints_df, distance, cell_variants
        ).collect()
    ]
    assert all(
        ((a ^ b) % FINGERPRINT_MODULUS).bit_count() <= distance for a, b in edges
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_hamming_distance(fingerprints, distance)
    )


def test_edge_case_components_match_reference(spark):
    long_text = generate_random_text(1, 60_000)
    rows = [
        (5, None),
        (3, ""),
        (4, " \n"),
        (6, "Éa B"),
        (7, "Éa\tb"),
        (8, "éa b"),
        (9, long_text),
        (2, long_text + " more"),
    ]
    rows += [
        (10, "one two three four"),
        (10, "one two three four"),
        (10, generate_random_text(2, 30)),
        (None, "no id at all"),
    ]
    actual = simhash_components(documents(spark, rows)).collect()
    assert sort_rows(
        (doc_id, fingerprint % FINGERPRINT_MODULUS, component_id)
        for doc_id, fingerprint, component_id in actual
    ) == sort_rows(compute_reference_components(rows))
    assert {row.component_id for row in actual if row.doc_id in (9, 5, 7)} == {2, 3, 6}


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    duplicate_text = generate_random_text(1, 80)
    other_text = generate_random_text(2, 80)
    rows = [(doc_id, duplicate_text) for doc_id in (None, *range(7, 400))] + [
        (1, other_text),
        (1, other_text),
        (None, "x"),
        (3, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in deduplicated_df.collect()) == sort_rows(
        [(7, duplicate_text), (1, other_text), (None, "x"), (3, None)]
    )


def test_empty_input_returns_no_components(spark):
    assert simhash_components(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark):
    data_dir = get_shared_data_dir("sf0.001")
    rows = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in compute_reference_components(rows)
    ]
    assert sort_rows(near_duplicate_groups(spark, data_dir).collect()) == sort_rows(
        expected
    )
