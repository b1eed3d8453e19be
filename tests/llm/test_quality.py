"""All texts in this module, including the low-quality ones, are synthetic test data."""

import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from kelpline.llm.corpus import read_table
from kelpline.llm.line_crf import LineCrf, fit_crf
from kelpline.llm.quality import drop_low_quality, fit_line_model, evaluate_quality
from kelpline.llm.queries import quality_verdicts
from tests.llm.support import documents, generate_random_text, table, sort_rows, words

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_reference_counts(doc_id, text) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def model(spark, generated) -> LineCrf:
    train_labels_df = read_table(spark, generated, "labels").filter(
        col("doc_id") % 2 == 0
    )
    return fit_line_model(read_table(spark, generated, "documents"), train_labels_df)


def test_viterbi_finds_highest_scoring_label_sequence():
    rng = np.random.default_rng(0)
    for length in [1, 2, 3, 5, 8] * 20:
        crf, features = LineCrf(
            rng.normal(size=3), rng.normal(size=(2, 2))
        ), rng.normal(size=(length, 3))

        def score_labels(labels):
            return features @ crf.weights @ labels + sum(
                crf.transitions[transition] for transition in pairwise(labels)
            )

        assert tuple(crf.decode(features)) == max(
            product((0, 1), repeat=length), key=score_labels
        )


def test_crf_outperforms_independent_per_line_classification():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(4_000) < 0.05) % 2 == 1
    features = np.column_stack([np.ones(4_000), labels + rng.normal(0, 0.7, 4_000)])
    predictions = fit_crf(features[:2_000], labels[:2_000]).decode(features[2_000:])
    assert (
        np.mean(predictions == labels[2_000:])
        > 0.9
        > 0.8
        > np.mean((features[:, 1] > 0.5) == labels)
    )


def test_verdicts_match_held_out_labels(spark, generated, model):
    held_out_labels_df = read_table(spark, generated, "labels").filter(
        col("doc_id") % 2 == 1
    )
    evaluated_df = evaluate_quality(
        read_table(spark, generated, "documents"), model
    ).join(held_out_labels_df, "doc_id")
    keep_rates = dict(
        evaluated_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert keep_rates[1] > 0.98
    assert keep_rates[0] < 0.15


def test_content_ratio_determines_whether_document_is_kept(spark, model):
    def make_sentence(seed: int, n_words: int) -> str:
        return (
            generate_random_text(seed, n_words).translate(
                str.maketrans("0123456789", "aeioulnrst")
            )
            + "."
        )

    def make_menu(seed: int, n_words: int) -> str:
        return make_sentence(seed, n_words).replace(" ", " | ")

    mostly_content = "\n".join(
        [
            make_menu(1, 6),
            make_menu(2, 6),
            "",
            make_sentence(3, 60),
            make_sentence(4, 60),
            make_sentence(5, 60),
        ]
    )
    mostly_boilerplate = "\n".join(
        [make_menu(6, 30), make_menu(7, 30), make_menu(8, 30), make_sentence(9, 20)]
    )
    docs_df = documents(spark, [(1, mostly_content), (2, mostly_boilerplate)])
    rows = {row.doc_id: row for row in evaluate_quality(docs_df, model).collect()}
    assert (rows[1].boilerplate_lines, rows[1].content_share, rows[1].kept) == (
        [0, 1],
        180 / 202,
        True,
    )
    assert (rows[2].base_failed, rows[2].kept) == (False, False)
    assert (
        drop_low_quality(docs_df, model).collect()
        == docs_df.filter("doc_id = 1").collect()
    )


def test_edge_case_counts_match_reference(spark, model):
    rng = random.Random(2)
    fragments = ["a", "b", "é#", "𝄞", "<|>", " ", " ", "\n", "\r\n", "\x0b", "\xa0"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(300))))
        for doc_id in range(80)
    ]
    half_repeated = f"{generate_random_text(1, 25)} {generate_random_text(2, 50)} {generate_random_text(1, 25)}"
    rows += [
        (None, half_repeated),
        (80, None),
        (81, ""),
        (82, "\n \n"),
        (83, half_repeated),
        (83, half_repeated),
        (84, generate_random_text(3, 300_000, 90)),
    ]
    evaluated_df = evaluate_quality(documents(spark, rows), model)
    assert sort_rows(evaluated_df.select(BASE_COLUMNS).collect()) == sort_rows(
        compute_reference_counts(*row) for row in rows
    )
    assert evaluated_df.filter("base_failed AND kept").isEmpty()


@pytest.mark.parametrize("ratings", [[], [(1, None), (None, 0)], [(1, 0), (1, 1)]])
def test_falls_back_to_base_rules_without_examples_of_both_classes(spark, ratings):
    docs_df = documents(
        spark, [(1, generate_random_text(1, 60).replace(" ", "$$$ ")), (2, None)]
    )
    fallback_model = fit_line_model(
        docs_df, table(spark, ratings, "doc_id long, quality int")
    )
    assert dict(
        evaluate_quality(docs_df, fallback_model).select("doc_id", "kept").collect()
    ) == {1: True, 2: False}


def test_empty_input_returns_no_verdicts(spark, model):
    assert evaluate_quality(documents(spark, []), model).collect() == []


def test_query_counts_match_reference(spark, generated):
    rows = read_table(spark, generated, "documents").select("doc_id", "text").collect()
    actual = quality_verdicts(spark, generated).select(BASE_COLUMNS).collect()
    assert sort_rows(actual) == sort_rows(
        compute_reference_counts(*row) for row in rows
    )
