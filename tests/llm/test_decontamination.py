import math
import random
import re

import pytest

from kelpline.llm import decontamination
from kelpline.llm.decontamination import (
    MISS_RATE,
    band_layout,
    drop_contaminated,
    find_contamination,
)
from kelpline.llm.queries import benchmark_contamination
from tests.llm.support import documents, generate_random_text, table, sort_rows

ITEMS_SCHEMA = "item_id long, text string"


def build_shingle_set(text: str | None) -> set[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def compute_reference_contamination(rows, items) -> list[tuple]:
    shingled_items = [
        (item_id, build_shingle_set(text))
        for item_id, text in items
        if build_shingle_set(text)
    ]
    results = []
    for doc_id, text in rows:
        doc_shingles = build_shingle_set(text)
        matches = [
            (len(doc_shingles & shingles) / len(shingles), item_id)
            for item_id, shingles in shingled_items
            if 5 * len(doc_shingles & shingles) >= 4 * len(shingles)
        ]
        item_ids = sorted({item_id for _, item_id in matches if item_id is not None})
        results.append(
            (
                doc_id,
                bool(matches),
                max((containment for containment, _ in matches), default=0.0),
                item_ids,
            )
        )
    return sort_rows(results)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_band_layout_bounds_false_negative_rate_for_each_size_partition(threshold):
    for partition in range(20):
        n_bands, rows_per_band = band_layout(partition, threshold).values()
        max_size = 2 ** (partition + 1) - 1
        assert n_bands * rows_per_band <= 2**partition
        assert (
            n_bands > max_size - math.ceil(threshold * max_size)
            or (1 - threshold**rows_per_band) ** n_bands <= MISS_RATE
        )


@pytest.mark.parametrize("broadcast_limit", [decontamination.MAX_BROADCAST_ROWS, 0])
def test_contamination_matches_brute_force_for_all_item_sizes(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", broadcast_limit)
    rng = random.Random(0)
    items = [
        (size, generate_random_text(size, size))
        for size in (5, 6, 9, 14, 19, 20, 35, 36, 70, 300, 1_500)
    ]
    rows = []
    for doc_id in range(150):
        injected_words = rng.choice(items)[1].split()
        injected_words = injected_words[
            : round(len(injected_words) * rng.uniform(0.7, 1.05))
        ]
        rows.append(
            (
                doc_id,
                f"{generate_random_text(-doc_id - 2_000, 200)} {' '.join(injected_words)} end",
            )
        )
    expected = compute_reference_contamination(rows, items)
    assert 50 < sum(row[1] for row in expected) < 130
    assert (
        sort_rows(
            find_contamination(
                documents(spark, rows), table(spark, items, ITEMS_SCHEMA)
            ).collect()
        )
        == expected
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = generate_random_text(1, 14)
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, generate_random_text(2, 20)),
        (3, None),
        (4, ""),
        (5, "yes"),
    ]
    at_threshold, below_threshold = (
        " ".join(item.split()[:n_words]) for n_words in (12, 11)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, at_threshold),
        (4, below_threshold),
        (5, item.upper().replace(" ", ",\n")),
        (None, item),
    ]
    rows += [
        (6, f"{generate_random_text(3, 50_000)} {item}"),
        (7, generate_random_text(2, 20)),
        (7, generate_random_text(2, 20)),
        (7, "clean"),
        (8, "yes or no"),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    assert sort_rows(
        find_contamination(docs_df, benchmark_df).collect()
    ) == compute_reference_contamination(rows, items)

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [1, 2, 4, 7, 8]


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            documents(spark, []),
            table(spark, [(1, generate_random_text(1, 9))], ITEMS_SCHEMA),
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "some text")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert sort_rows(result_df.collect()) == [(1, False, 0.0, [])]


def test_query_matches_brute_force(spark, generated):
    rows = (
        spark.read.parquet(f"{generated}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = compute_reference_contamination(
        rows, spark.read.parquet(f"{generated}/benchmark.parquet").collect()
    )
    assert any(row[1] for row in expected)
    assert sort_rows(benchmark_contamination(spark, generated).collect()) == expected
