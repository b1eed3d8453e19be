import math
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kelpline.llm import language_model
from kelpline.llm.elias_fano import EliasFano
from kelpline.llm.language_model import (
    LanguageModel,
    score_chunks,
    score_documents,
    train_language_model,
)
from kelpline.llm.ngram_trie import CODEBOOK, quantise
from kelpline.llm.queries import language_model_scores
from kelpline.llm.queries_sql import UNIGRAM_SCORES_SQL
from kelpline.llm.word_ids import encode_varints, decode_varints
from tests.llm.support import (
    assert_matches_sql,
    documents,
    lower_ascii,
    generate_random_text,
    words,
)

INTEGER_LISTS = st.lists(
    st.one_of(st.integers(0, 40), st.integers(0, 2**20), st.integers(0, 2**55)),
    max_size=40,
)


class ReferenceLanguageModel:
    """Dict-based n-gram model with interpolated absolute discounting; the empty token marks text boundaries."""

    def __init__(self, texts, order: int, rounded: bool = True):
        self.order = order
        self.counts = Counter()
        self.rounded = rounded
        for text in texts:
            tokens = self.tokens(text)
            for size in range(1, order + 1):
                self.counts.update(
                    tokens[start : start + size]
                    for start in range(len(tokens) - max(size, 2) + 1)
                )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.total = sum(
            count for ngram, count in self.counts.items() if len(ngram) == 1
        )

    @staticmethod
    def tokens(text) -> tuple:
        return "", *words(lower_ascii(text)), ""

    def stored(self, value: float) -> float:
        return CODEBOOK[quantise(np.array(value))] if self.rounded else value

    def probability(self, ngram: tuple) -> float:
        count, context = self.counts[ngram], ngram[:-1]
        if not context:
            unigram_prob = (count + 0.5) / (self.total + 0.5 * (self.followers[()] + 1))
            return self.stored(unigram_prob) if count else unigram_prob
        if not self.followers[context]:
            return self.probability(ngram[1:])
        discounted_prob = (
            self.stored((count - 0.9) / self.counts[context]) if count else 0
        )
        return discounted_prob + self.stored(
            0.9 * self.followers[context] / self.counts[context]
        ) * self.probability(ngram[1:])

    def score(self, text) -> float:
        tokens = self.tokens(text)
        ngrams = (
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        )
        return sum(math.log10(self.probability(ngram)) for ngram in ngrams)


@settings(max_examples=300, deadline=None, database=None)
@given(INTEGER_LISTS, INTEGER_LISTS, st.data())
def test_elias_fano_indexing_and_search_match_sorted_list(numbers, extra_targets, data):
    values = np.array(sorted(numbers), np.int64)
    targets = np.array(numbers + extra_targets, np.int64)
    start, end = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    encoded = EliasFano.of(values)
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    indices, is_equal = encoded.successor(
        targets, np.full(len(targets), start), np.full(len(targets), end)
    )
    assert (
        indices.tolist()
        == (start + np.searchsorted(values[start:end], targets)).tolist()
    )
    assert is_equal.tolist() == np.isin(targets, values[start:end]).tolist()


@settings(deadline=None, database=None)
@given(INTEGER_LISTS)
def test_varints_round_trip_in_full_and_in_chunks(numbers):
    values = np.array(numbers, np.int64)
    midpoint = len(numbers) // 2
    assert decode_varints(encode_varints(values)).tolist() == numbers
    assert (
        decode_varints(
            encode_varints(values, np.array([0, midpoint, len(values)]))[1:]
        ).tolist()
        == numbers[midpoint:]
    )


def test_smoothed_probabilities_sum_to_one_and_quantisation_error_is_small():
    texts = [generate_random_text(seed, 30, 6) for seed in range(20)]
    exact = ReferenceLanguageModel(texts, 3, rounded=False)
    quantised = ReferenceLanguageModel(texts, 3)
    tokens = ["", "unknown", *(f"w{index}" for index in range(6))]
    for context in [("",), ("", "w1"), ("w2", "w3"), ("unknown", "w0")]:
        assert sum(
            exact.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)
    assert quantised.score(generate_random_text(99, 500, 7)) == pytest.approx(
        exact.score(generate_random_text(99, 500, 7)), rel=0.005
    )


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(2, 10**6), (3, 1_000), (5, 9_000)]
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, output, order, shard_tokens
):
    train_rows = [
        (seed, f"Hot pair {generate_random_text(seed, seed, 12)} hot pair")
        for seed in range(60)
    ]
    train_rows += [
        (60, None),
        (61, ""),
        (None, "É é\tE"),
        (62, "a b"),
        (62, "a b"),
        (63, generate_random_text(63, 20_000, 400)),
    ]
    held_out_rows = [
        (100, "hot pair never seen w1 w2"),
        (101, generate_random_text(101, 300, 15)),
        (102, None),
        (103, "new new new"),
    ]
    reference_model = ReferenceLanguageModel([text for _, text in train_rows], order)

    model, chunks_df = train_language_model(
        documents(spark, train_rows), output, order, shard_tokens=shard_tokens
    )
    Path(output, "tries", "left-by-a-lost-task.arrow").write_bytes(b"half a file")
    actual = score_chunks(model, chunks_df).collect()
    actual += score_documents(
        documents(spark, held_out_rows), LanguageModel.load(spark, output)
    ).collect()
    assert len(actual) == len(train_rows + held_out_rows)
    expected = {
        doc_id: reference_model.score(text)
        for doc_id, text in train_rows + held_out_rows
    }
    assert {row.doc_id: row.score for row in actual} == pytest.approx(
        expected, rel=1e-9
    )


def test_high_frequency_word_does_not_skew_shards(spark, output):
    rows = [
        (seed, generate_random_text(seed, 1_000, 10**6).replace(" ", " the "))
        for seed in range(20)
    ]
    train_language_model(documents(spark, rows), output, shard_tokens=4_000)
    shard_sizes = [path.stat().st_size for path in Path(output, "tries").iterdir()]
    assert len(shard_sizes) == 10
    assert max(shard_sizes) < 1.3 * min(shard_sizes)


def test_scores_match_reference_when_corpus_is_larger_than_model(
    spark, output, monkeypatch
):
    monkeypatch.setattr(language_model, "_LANE_TOKENS", 100)
    train_text = generate_random_text(0, 200, 9)
    rows = [(seed, generate_random_text(seed, 100, 12)) for seed in range(30)]
    model, _ = train_language_model(documents(spark, [(0, train_text)]), output)
    scores = dict(
        score_documents(documents(spark, rows), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {
            doc_id: ReferenceLanguageModel([train_text], 3).score(text)
            for doc_id, text in rows
        }
    )


def test_handles_empty_training_corpus(spark, output):
    model, chunks_df = train_language_model(documents(spark, []), output)
    assert score_chunks(model, chunks_df).collect() == []
    assert [
        tuple(row)
        for row in score_documents(documents(spark, [(1, "a b")]), model).collect()
    ] == [(1, 3, 0, 0, 0)]


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, generated
):
    scores_df = language_model_scores(spark, generated)
    assert_matches_sql(UNIGRAM_SCORES_SQL, scores_df, generated)
    unigram_score, ngram_score = (
        scores_df.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert unigram_score < ngram_score < 0
