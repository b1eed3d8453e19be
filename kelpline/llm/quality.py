"""Quality filtering using two fixed rules and a sequence model that classifies lines as content or boilerplate.

The model is a linear-chain conditional random field over surface features of each line, so it generalises across
languages. Documents are scored independently: a page is not boilerplate just because it has duplicates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, greatest, lit, struct, xxhash64

from kelpline.llm.batches import (
    TokenizedBatch,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    slice_by_size,
    split_words,
    slice_text_batches,
)
from kelpline.llm.line_crf import LineCrf, fit_crf

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

FEATURES = (
    "bias",
    "log_words",
    "log_word_length",
    "is_duplicate",
    "share_with_symbol",
    "share_exclaiming",
    "share_punctuated",
    "share_with_digit",
    "share_in_capitals",
    "share_echoing",
    "share_in_repeats",
)

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class LineFeatures(NamedTuple):
    """The text index, line number, counts and features of each non-blank line in a batch of texts."""

    texts: np.ndarray
    numbers: np.ndarray
    counts: dict[str, np.ndarray]
    features: np.ndarray


def _factorize_rows(*codes: np.ndarray) -> np.ndarray:
    """Assign a collision-free integer id to each distinct row of the given code columns."""
    combined = codes[0].astype(np.int64)
    for column in codes[1:]:
        combined = pd.factorize(combined * (int(column.max(initial=0)) + 1) + column)[0]
    return combined


def _mark_repeated_trigrams(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that occurs at least twice in the same text."""
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    is_covered = np.zeros(len(codes), bool)
    ngram_ids = _factorize_rows(text_indices, codes)[starts]
    for offset in (1, 2):
        ngram_ids = _factorize_rows(ngram_ids, codes[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered[starts[:, None] + np.arange(3)] = True
    return is_covered


def _count_characters(words: TokenizedBatch, characters: bytes) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each distinct word."""
    offsets, data = flatten_bytes(words.distinct)
    return np.diff(
        lengths_to_offsets(np.isin(np.arange(256), list(characters))[data])[offsets]
    )


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Split texts on newlines and compute counts and features for each line with at least one word."""
    lines_by_text = pc.split_pattern(texts.fill_null(""), "\n")
    lines = lines_by_text.flatten()
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()
    words = split_words(lines)
    nonblank_indices = np.flatnonzero(words.counts)
    n_words = words.counts[nonblank_indices]
    symbol_counts = _count_characters(words, SYMBOLS)

    def sum_by_line(per_word: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            per_word, lengths_to_offsets(n_words)[:-1], dtype=np.int64
        )

    def share_by_line(per_distinct_word) -> np.ndarray:
        return sum_by_line((np.asarray(per_distinct_word) > 0)[words.codes]) / n_words

    line_keys = _factorize_rows(
        text_indices, lines.dictionary_encode().indices.to_numpy()
    )[nonblank_indices]
    repeats_previous_word = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.texts, prepend=-1) == 0
    )
    counts = {
        "n_words": n_words,
        "word_chars": sum_by_line(
            pc.utf8_length(words.distinct).to_numpy()[words.codes]
        ),
        "n_symbols": sum_by_line(symbol_counts[words.codes]),
        "n_dup_lines": pd.Index(line_keys).duplicated(),
        "n_repeat_words": sum_by_line(
            _mark_repeated_trigrams(words.codes, text_indices[words.texts])
        ),
    }
    features = {
        "bias": np.ones(len(nonblank_indices)),
        "log_words": np.log10(n_words),
        "log_word_length": np.log10(counts["word_chars"] / n_words),
        "is_duplicate": counts["n_dup_lines"],
        "share_with_symbol": share_by_line(symbol_counts),
        "share_exclaiming": share_by_line(_count_characters(words, b"!")),
        "share_punctuated": share_by_line(_count_characters(words, b".,;?")),
        "share_with_digit": share_by_line(_count_characters(words, b"0123456789")),
        "share_in_capitals": share_by_line(pc.ascii_is_upper(words.distinct)),
        "share_echoing": sum_by_line(repeats_previous_word) / n_words,
        "share_in_repeats": counts["n_repeat_words"] / n_words,
    }
    line_numbers = nonblank_indices - np.searchsorted(
        text_indices, text_indices[nonblank_indices]
    )
    return LineFeatures(
        text_indices[nonblank_indices],
        line_numbers,
        counts,
        np.column_stack([features[name] for name in FEATURES]),
    )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 2_000,
    max_lines: int = 20_000,
) -> LineCrf:
    """Train the line classifier on documents rated good (1) or bad (0) in ``labels`` (doc_id, quality).

    A line is labelled content if it is the first occurrence of that line in a good document. Documents are
    concatenated in the training chains, so the model sees transitions between content and boilerplate. Sampling is
    hash-based and capped at ``max_documents`` documents and ``max_lines`` lines. Null ratings are ignored, and each
    document uses its lowest rating. If either class is missing, the model predicts content for every line.
    """

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            lines = extract_line_features(batch["text"])
            rows = batch.drop_columns("text").take(lines.texts)
            is_content = pc.and_not(
                rows["is_good"], pa.array(lines.counts["n_dup_lines"])
            )
            features = list_array(
                np.arange(len(rows) + 1) * len(FEATURES), lines.features.ravel()
            )
            yield pa.record_batch(
                {
                    "draw": rows["draw"],
                    "line": lines.numbers,
                    "label": is_content,
                    "x": features,
                }
            )

    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
    )
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = docs.select("doc_id", "text").join(broadcast(doc_labels), "doc_id")
    sample = sample.select(xxhash64("text", "doc_id").alias("draw"), "is_good", "text")
    examples = sample.mapInArrow(
        build_examples, "draw long, line long, label boolean, x array<double>"
    )
    examples = examples.orderBy("draw", "line").limit(max_lines).toArrow()
    return fit_crf(
        pc.list_flatten(examples["x"]).to_numpy().reshape(-1, len(FEATURES)),
        examples["label"].to_numpy(),
    )


def _compute_quality_metrics(texts: pa.Array, model: LineCrf) -> pa.StructArray:
    lines = extract_line_features(texts)
    text_offsets = np.searchsorted(lines.texts, np.arange(len(texts) + 1))
    labels = [
        label
        for features in np.split(lines.features, text_offsets[1:-1])
        for label in model.decode(features)
    ]
    is_content = np.array(labels, bool)
    counts = lines.counts | {"content_words": lines.counts["n_words"] * is_content}
    columns = {
        name: np.diff(lengths_to_offsets(values)[text_offsets])
        for name, values in counts.items()
    }
    columns["boilerplate_lines"] = list_array(
        lengths_to_offsets(~is_content)[text_offsets], lines.numbers[~is_content]
    )
    return pa.record_batch(columns).to_struct_array()


def evaluate_quality(
    docs: DataFrame, model: LineCrf, min_content_share: float = 0.5
) -> DataFrame:
    """Add quality metrics, boilerplate line numbers and a ``kept`` flag to each row.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points and their ``SYMBOLS`` characters.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in trigrams that occur at least twice.
    - ``base_failed``: the text has fewer than ``MIN_WORDS`` words, or over ``MAX_REPEAT_PERCENT`` percent repeat.
    - ``boilerplate_lines``: zero-based numbers of the lines classified as boilerplate.
    - ``content_share``: the fraction of words in content lines.
    - ``kept``: the base rules pass and the content share is at least ``min_content_share``.

    A null or empty text has zero counts and fails. Long texts are not truncated, and label ties resolve to content.
    Results depend only on the text, so null ids, duplicate rows and empty input need no special handling. Existing
    columns with the names above are replaced.
    """
    fields = ", ".join(f"{name} long" for name in (*_COUNT_COLUMNS, "content_words"))

    @arrow_udf(f"{fields}, boilerplate_lines array<long>")
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts), 1 << 20):
                yield _compute_quality_metrics(texts[row_slice], model)

    metrics = compute_metrics("text")
    n_words = metrics["n_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    content_share = metrics["content_words"] / greatest(n_words, lit(1))
    derived_cols = {
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= min_content_share),
        "content_share": content_share,
    }
    return docs.withColumns(
        {name: metrics[name] for name in (*_COUNT_COLUMNS, "boilerplate_lines")}
        | derived_cols
    )


def drop_low_quality(
    docs: DataFrame, model: LineCrf, min_content_share: float = 0.5
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    evaluated = evaluate_quality(
        docs.select("text", struct("*").alias("row")), model, min_content_share
    )
    return evaluated.where("kept").select("row.*")
