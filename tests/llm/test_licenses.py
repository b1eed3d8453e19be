"""All texts in this module, including the low-quality ones, are synthetic test data."""

import random
from fractions import Fraction
from itertools import pairwise

import pytest

from kelpline.llm.license_notices import TEMPLATES
from kelpline.llm.licenses import containment_join, scan_licenses
from kelpline.llm.queries import license_labels
from kelpline.llm.queries_sql import LICENSE_MENTIONS_SQL
from tests.llm.support import (
    assert_matches_sql,
    documents,
    generate_random_text,
    table,
    sort_rows,
)
from tests.support import collect_by_key


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    blocks, templates = (
        [sorted(rng.sample(range(16), rng.randint(1, 14))) for _ in range(n)]
        for n in (120, 30)
    )
    result_df = containment_join(
        table(spark, enumerate(blocks), "block int, held array<long>"),
        table(spark, enumerate(templates), "template int, wanted array<long>"),
        threshold,
    )
    containment_by_pair = {
        (block_id, template_id): Fraction(
            len(set(block_tokens) & set(template_tokens)), len(template_tokens)
        )
        for block_id, block_tokens in enumerate(blocks)
        for template_id, template_tokens in enumerate(templates)
    }
    expected = [
        (*pair, float(score))
        for pair, score in containment_by_pair.items()
        if score >= Fraction(str(threshold))
    ]
    assert sort_rows(
        result_df.select("block", "template", "containment").collect()
    ) == sort_rows(expected)


def test_reports_every_block_that_meets_the_threshold(spark):
    templates = [
        (f"label{size}", generate_random_text(size, size, 5)) for size in (3, 6, 10)
    ]
    rows = [
        (doc_id, generate_random_text(100 + doc_id, 5 * doc_id, 5))
        for doc_id in range(30)
    ]
    actual = collect_by_key(
        scan_licenses(documents(spark, rows), templates, {}), "doc_id"
    )
    for doc_id, text in rows:
        bigrams = list(pairwise(text.split()))
        expected = []
        for start in range(0, len(bigrams), 10):
            for template_id, (label, template_text) in enumerate(templates):
                template_bigrams = set(pairwise(template_text.split()))
                if (
                    containment := len(
                        template_bigrams & set(bigrams[start : start + 20])
                    )
                    / len(template_bigrams)
                ) >= 0.8:
                    expected.append((start, template_id, label, containment))
        assert list(map(tuple, actual[doc_id].matches)) == expected


def test_detects_notices_and_mentions_and_handles_edge_cases(spark):
    edited_notice = (
        dict(TEMPLATES)["bsd"]
        .replace("permitted", "allowed")
        .replace(" and ", "\n * AND ")
    )
    rows = [
        (1, f"{generate_random_text(1, 80_000)} {edited_notice}"),
        (2, "Licensed under CC BY-NC 4.0, not the MIT\nlicense or the mit_license."),
        (3, "the permit license, under a cc byline; rights are all reserved"),
        (4, None),
        (5, ""),
        (6, "All rights reserved."),
        (6, "All rights reserved."),
        (6, "nothing"),
        (None, "All rights reserved."),
    ]
    actual = scan_licenses(documents(spark, rows)).drop("matches").collect()
    assert sort_rows(actual) == sort_rows(
        [
            (1, 80_021, 0, None, None, "", "bsd", 0.9),
            (2, 15, 3, 2, 13, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
            (3, 11, 0, None, None, "", "", 0.0),
            (4, 0, 0, None, None, "", "", 0.0),
            (5, 0, 0, None, None, "", "", 0.0),
            (6, 1, 0, None, None, "", "", 0.0),
            *(
                (doc_id, 3, 0, None, None, "", "all-rights-reserved", 1.0)
                for doc_id in (6, 6, None)
            ),
        ]
    )


def test_empty_input_returns_no_labels(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, generated):
    assert_matches_sql(
        LICENSE_MENTIONS_SQL, license_labels(spark, generated), generated
    )
