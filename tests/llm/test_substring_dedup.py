import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kelpline.llm.queries import repeated_passages
from kelpline.llm.queries_sql import REPEATED_PASSAGES_SQL
from kelpline.llm.relative_lz import find_long_factors
from kelpline.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_random_text,
    sort_rows,
    words,
)


def build_sliding_windows(sequence, length: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def run_reference_dedup(rows, length: int) -> list[tuple]:
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids |= dict.fromkeys(
            build_sliding_windows(words(text), length), doc_id
        )
    results = []
    for doc_id, text in rows:
        duplicate_starts = (
            start
            for start, window in enumerate(build_sliding_windows(words(text), length))
            if doc_id and first_doc_ids[window] < doc_id
        )
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(length)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for index, word in enumerate(words(text))
                    if index not in removed_indices
                ],
                len(removed_indices),
            )
        )
    return sort_rows(results)


def run_spark_dedup(spark, rows, *args) -> list[tuple]:
    result_rows = remove_repeated_passages(documents(spark, rows), *args).collect()
    return sort_rows(
        (row.doc_id, words(row.text), row.n_removed) for row in result_rows
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.text("abc", max_size=30),
    st.lists(st.text("abc", max_size=20), max_size=3),
    st.integers(1, 6),
)
def test_factors_cover_exactly_the_windows_present_in_references(
    block, references, length
):
    reference_windows = {
        window
        for reference in references
        for window in build_sliding_windows(reference, length)
    }
    expected = {
        start + offset
        for start, window in enumerate(build_sliding_windows(block, length))
        if window in reference_windows
        for offset in range(length)
    }
    assert {
        index
        for span in find_long_factors(block, references, length)
        for index in range(*span)
    } == expected


def test_finds_match_spanning_greedy_parse_boundary():
    assert find_long_factors("abcdef", ["abc", "bcdef"], 4) == [(1, 6)]


@pytest.mark.parametrize(
    ("length", "block_windows", "alphabet"), [(7, 5, "ab"), (4, 256, "abcdefg")]
)
def test_dense_overlaps_match_brute_force(spark, length, block_windows, alphabet):
    rng = random.Random(length)
    rows = [
        (rng.randrange(1, 40), " ".join(rng.choices(alphabet, k=rng.randrange(40))))
        for _ in range(50)
    ]
    assert run_spark_dedup(spark, rows, length, block_windows) == run_reference_dedup(
        rows, length
    )


def test_edge_cases_match_brute_force(spark):
    passage = generate_random_text(1, 50)
    short_text = generate_random_text(2, 49)
    long_text = generate_random_text(3, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{passage} {passage} {short_text}"),
        (3, passage),
        (None, passage),
        (4, short_text),
    ]
    rows += [
        (5, long_text),
        (6, f"{long_text[:90_000]} changed {long_text[90_000:]}"),
        (7, "ha " * 700),
        (8, "ha " * 600),
    ]
    rows += [
        (doc_id, f"{generate_random_text(doc_id, 9)}\n{passage.upper()} {passage}\tend")
        for doc_id in (9, 9, *range(10, 200))
    ]
    assert run_spark_dedup(spark, rows) == run_reference_dedup(rows, 50)


def test_preserves_remaining_whitespace_and_input_columns(spark):
    docs_df = documents(spark, [(1, "a b c"), (2, " x\n\ny a\tb  c z\n"), (3, None)])
    result_df = remove_repeated_passages(
        docs_df.withColumn("doc_id", docs_df.doc_id.cast("int")), min_words=3
    )
    rows = {row.doc_id: row for row in result_df.collect()}
    assert [rows[doc_id].text for doc_id in (1, 2, 3)] == ["a b c", " x\n\ny z\n", None]
    assert [tuple(span) for span in rows[2].removed_spans] == [(2, 5)]
    assert sorted(result_df.columns) == sorted([*docs_df.columns, "removed_spans"])
    assert rows[2].spans == rows[2].row == "mine"


def test_empty_input_returns_no_rows(spark):
    assert run_spark_dedup(spark, []) == []


def test_query_matches_reference_sql(spark, generated):
    assert_matches_sql(
        REPEATED_PASSAGES_SQL, repeated_passages(spark, generated), generated
    )
