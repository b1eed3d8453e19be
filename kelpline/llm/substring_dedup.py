"""Substring deduplication: remove passages found in earlier documents, using relative Lempel-Ziv parsing.

1. Winnowing selects a minimizer (``anchor``) for each window of words, based only on that window's content. Text
   whose minimizers occur in no other document cannot be a duplicate and is skipped.
2. The remaining text is split into overlapping blocks of bounded size. Identical blocks are deduplicated.
3. Distinct blocks are indexed by their windows. A block's references are the earliest blocks containing its
   windows: at most one per window, regardless of how many documents share a passage.
4. Each block is greedily factorized against its references at word level. Long factors, plus matches found
   across factor boundaries, become the duplicate spans.

Window hashes only select which blocks to compare; a matching window hash alone never removes text.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from kelpline.functions.logic import null_to_false
from kelpline.llm.batches import (
    TokenizedBatch,
    lengths_to_offsets,
    find_run_starts,
    split_words,
    slice_text_batches,
)
from kelpline.llm.corpus import ROW_KEY, wrap_with_row_key, row_key
from kelpline.llm.expressions import WORD_PATTERN, index_range, let, extract_words
from kelpline.llm.relative_lz import find_long_factors
from kelpline.operators.joins import join_lookup
from kelpline.sources.scratch import materialize, temporary_tables

# Maximum windows per block. A full block has this many words plus the last window's overlap with the next block.
BLOCK_WINDOWS = 256

_SPANS_TYPE = "array<struct<start:int,end:int>>"
_HASH_BASE = 0x9E3779B97F4A7C15


def _rolling_hashes(words: TokenizedBatch, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of the ``window_size`` words at each position by repeated doubling."""
    vocab_hashes = map(
        xxhash.xxh3_64_intdigest,
        words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False),
    )
    word_hashes = np.fromiter(vocab_hashes, np.uint64)[words.codes]
    hashes, width = word_hashes, 1
    for bit in f"{window_size:b}"[1:]:
        hashes = (
            hashes[:-width] * np.uint64(pow(_HASH_BASE, width, 1 << 64))
            + hashes[width:]
        )
        width *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + word_hashes[width:]
            width += 1
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    width = 1
    while step := min(width, window_size - width):
        values = np.minimum(values[:-step], values[step:])
        width = width + step
    return values


def _window_starts(words: TokenizedBatch, window_size: int) -> np.ndarray:
    """Return the start positions of all windows of ``window_size`` words that fit within a single text."""
    end_text_ids = words.texts[window_size - 1 :]
    return np.flatnonzero(words.texts[: len(end_text_ids)] == end_text_ids)


def _compute_minimizers(docs: DataFrame, min_words: int) -> DataFrame:
    """Return one row per run of consecutive windows [start, end) with the same minimum n-gram hash."""
    ngram_size = max(1, min_words // 3)

    def winnow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            positions = _window_starts(words, min_words)
            minimizers = _sliding_minimum(
                _rolling_hashes(words, ngram_size), min_words - ngram_size + 1
            )[positions]
            row_indices = words.texts[positions]
            run_starts = find_run_starts(minimizers, row_indices)
            start = (
                positions[run_starts]
                - lengths_to_offsets(words.counts)[row_indices[run_starts]]
            ).astype(np.int32)
            end = start + np.diff(run_starts, append=len(positions)).astype(np.int32)
            keys = {name: batch[name].take(row_indices[run_starts]) for name in ROW_KEY}
            yield pa.record_batch(
                keys | {"anchor": minimizers[run_starts], "start": start, "end": end}
            )

    return docs.mapInArrow(
        winnow, "doc_id long, text_hash long, anchor long, start int, end int"
    )


def _merged(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping (start, end) spans within each document."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    group_start = when(~null_to_false(prev_max_end >= col("start")), col("start"))
    spans = (
        spans.select(*ROW_KEY, "start", "end")
        .distinct()
        .withColumn("opened", group_start)
    )
    spans = spans.withColumn("start", F.max("opened").over(doc_window))
    return spans.groupBy(*ROW_KEY, "start").agg(F.max("end").alias("end"))


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    return spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _join_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Use a shuffle hash join to avoid sorting the texts. Spans grow with the corpus, so they are never broadcast."""
    return join_lookup(docs, spans.hint("shuffle_hash"), ROW_KEY, how)


def _build_candidate_blocks(
    docs: DataFrame, anchors: DataFrame, min_words: int, block_windows: int
) -> DataFrame:
    """Build blocks (start, end, text, digest) covering every window whose anchor occurs in multiple documents."""
    anchor_flags = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    candidates = _merged(
        join_lookup(anchors, anchor_flags.filter("is_shared"), ["anchor"], "left_semi")
    )
    block_spans = candidates.withColumn(
        "start", explode(sequence("start", col("end") - 1, lit(block_windows)))
    )
    block_spans = block_spans.withColumn(
        "end", least("end", col("start") + block_windows) + (min_words - 1)
    )

    def extract_blocks(words: Column) -> Column:
        def add_text(span: Column) -> Column:
            text = array_join(
                F.slice(words, span["start"] + 1, span["end"] - span["start"]), " "
            )
            return span.withField("text", text)

        return transform("spans", add_text)

    docs_with_spans = _join_spans(
        docs, _collect_spans_by_document(block_spans), "inner"
    )
    blocks = docs_with_spans.select(
        *ROW_KEY, inline(let(extract_words("text"), extract_blocks))
    )
    return blocks.withColumn("digest", unhex(sha2("text", 256)))


def _deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate blocks by text, with the smallest doc_id as ``first_doc``. ``block`` ids increase in that order."""
    distinct_blocks = blocks.groupBy("digest", "text").agg(
        F.min("doc_id").alias("first_doc")
    )
    return distinct_blocks.orderBy("first_doc", "digest").withColumn(
        "block", monotonically_increasing_id()
    )


def _find_reference_blocks(distinct_blocks: DataFrame, min_words: int) -> DataFrame:
    """Pair each ``block`` with every earlier ``reference`` block that is the first to contain one of its windows."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            positions = _window_starts(words, min_words)
            block_ids = batch["block"].take(words.texts[positions])
            yield pa.record_batch(
                {
                    "window": _rolling_hashes(words, min_words)[positions],
                    "block": block_ids,
                }
            )

    windows = distinct_blocks.select("block", "text").mapInArrow(
        hash_windows, "window long, block long"
    )
    block_ranges = windows.groupBy("window").agg(
        F.min("block").alias("reference"), F.max("block").alias("latest")
    )
    earliest = block_ranges.filter("reference < latest").drop("latest")
    return (
        join_lookup(windows, earliest, ["window"])
        .filter("reference < block")
        .select("block", "reference")
        .distinct()
    )


def _factorize_blocks(
    distinct_blocks: DataFrame, references: DataFrame, min_words: int
) -> DataFrame:
    """Compute the long ``factors`` of each distinct block against reference blocks from earlier documents."""
    span_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))

    @arrow_udf(_SPANS_TYPE)
    def factorize(blocks: pa.Array, sources: pa.Array) -> pa.Array:
        pairs = (
            (block.as_py().split(), map(bytes.split, texts.as_py()))
            for block, texts in zip(blocks, sources)
        )
        return pa.array(
            [find_long_factors(words, list(refs), min_words) for words, refs in pairs],
            span_type,
        )

    sources = distinct_blocks.select(
        "block", "first_doc", col("text").cast("binary")
    ).toDF("reference", "doc_id", "text")
    sources_by_block = join_lookup(references, sources, ["reference"]).groupBy("block")
    sources_by_block = sources_by_block.agg(
        collect_list(struct("doc_id", "text")).alias("sources")
    )
    earlier_texts = F.filter(
        "sources", lambda source: source["doc_id"] < col("first_doc")
    )["text"]
    factors = factorize(col("text").cast("binary"), earlier_texts)
    return distinct_blocks.join(sources_by_block, "block").select(
        "digest", factors.alias("factors")
    )


def _find_duplicate_spans(
    docs: DataFrame, min_words: int, block_windows: int, store: Callable
) -> DataFrame:
    blocks = store(
        _build_candidate_blocks(
            docs, store(_compute_minimizers(docs, min_words)), min_words, block_windows
        )
    )
    distinct_blocks = store(_deduplicate_blocks(blocks))
    factors = _factorize_blocks(
        distinct_blocks,
        store(_find_reference_blocks(distinct_blocks, min_words)),
        min_words,
    )
    factorized = distinct_blocks.select("digest", "first_doc").join(
        factors, "digest", "left"
    )

    # An exact duplicate of a block from an earlier document is a single factor covering the whole block.
    start = col("start")
    full_span = array(struct(lit(0).alias("start"), (col("end") - start).alias("end")))
    factor = explode(
        when(col("doc_id") > col("first_doc"), full_span).otherwise(col("factors"))
    )
    matches = join_lookup(blocks.drop("text"), factorized, ["digest"]).withColumn(
        "factor", factor
    )
    doc_spans = matches.withColumns(
        {bound: start + col("factor")[bound] for bound in ("start", "end")}
    )
    return _collect_spans_by_document(_merged(doc_spans))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by ``spans`` from the text, along with their trailing whitespace."""

    def concat_gaps(words: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"], lit(0))
            end = coalesce(get(spans, index)["start"], size(words))
            return array_join(F.slice(words, start + 1, end - start), "")

        return array_join(transform(index_range(size(spans) + 1), extract_gap), "")

    return concat(
        regexp_extract(text, r"^\s*", 0),
        let(extract_words(text, WORD_PATTERN + r"\s*"), concat_gaps),
    )


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller doc_id.

    Returns each row with deduplicated ``text``, ``removed_spans`` (zero-based start and end word offsets in the
    input) and ``n_removed``. Input columns with those two names are replaced; all others are preserved. Matching
    uses the original input, and repeats within a single document are kept. Null, empty and short texts are
    unchanged, and long texts are processed in full. Rows with the same doc_id are not matched against each other.
    Rows with a null doc_id are neither modified nor used as references. Empty input returns no rows.
    """
    texts = docs.filter(col("doc_id").isNotNull()).select(*row_key(), "text")
    with temporary_tables(docs.sparkSession) as store:
        duplicate_spans = materialize(
            _find_duplicate_spans(texts, min_words, block_windows, store)
        )

    row = col("row")
    spans = coalesce("spans", array().cast(_SPANS_TYPE))
    text = when(isnull("spans"), row["text"]).otherwise(
        _remove_spans(row["text"], col("spans"))
    )
    n_removed = aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    result = _join_spans(wrap_with_row_key(docs), duplicate_spans, "left")
    result = result.select(
        "row",
        text.alias("text"),
        spans.alias("removed_spans"),
        n_removed.alias("n_removed"),
    )
    retained_cols = [
        name
        for name in docs.columns
        if name.lower() not in ("removed_spans", "n_removed")
    ]
    columns = [
        col(name) if name.lower() == "text" else row[name].alias(name)
        for name in retained_cols
    ]
    return result.select(*columns, "removed_spans", "n_removed")
