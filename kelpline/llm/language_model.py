"""Train an n-gram language model on a corpus and use it to score documents.

The model is unpruned, so it grows with the corpus. It is stored as shards, each an Elias-Fano trie that is built
by one task and later memory-mapped; the full model is never loaded in one place. N-grams are sharded by their
first word. Hot (very frequent) first words are salted by the second word to spread them over several shards.

Data is shuffled between document chunks and shards as packed rows, each containing all of one chunk's distinct
n-grams for one shard. For training, the rows include counts. For scoring, the shard returns the quantised
probabilities and backoff weights along each n-gram's trie path, which are then interpolated per chunk.
"""

import json
import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, lit, pmod, sequence

from kelpline.llm import ngram_trie
from kelpline.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    find_run_starts,
)
from kelpline.llm.ngram_trie import CODEBOOK, UNKNOWN_WORD_ID
from kelpline.llm.task_files import create_file, memory_map_file, unique_file_name
from kelpline.llm.word_ids import (
    EOS_ID,
    TokenStats,
    Vocabulary,
    count_words,
    encode_documents,
    encode_varints,
    decode_varints,
)
from kelpline.sources.files import Folder
from kelpline.sources.scratch import materialize

MAX_SHARDS = 1 << 17

# A word is hot, and salted across shards, if its count exceeds 1/8 of a shard's tokens. There are therefore fewer
# than 8 * MAX_SHARDS hot words, which bounds the size of the only table sent to every task.
_PARTS_PER_SHARD = 8

# Approximate maximum number of tokens that one lookup task handles.
_LANE_TOKENS = 2_000_000

# Number of sorted n-grams per trie lookup batch, small enough for the arrays to stay in the CPU cache.
_WALK_SIZE = 1 << 15


class ModelLayout(NamedTuple):
    """Model metadata sent to every task. The ``spread_*`` lists describe the hot words, ordered by id."""

    order: int
    discount: float
    shards: int
    totals: TokenStats
    spread_ids: list[int]
    spread_counts: list[int]
    spread_followers: list[int]

    def of_spread(self, words: np.ndarray, values: Sequence, default) -> np.ndarray:
        """Map each hot word to its entry in ``values``, and all other words to ``default``."""
        lookup = np.full(max(self.spread_ids, default=0) + 2, default)
        lookup[self.spread_ids] = values
        return lookup.take(words, mode="clip")

    def shard_of(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the shard id for each n-gram, given its first two words."""
        num_salts = np.ceil(
            np.array(self.spread_counts)
            / max(1, self.totals.tokens)
            * _PARTS_PER_SHARD
            * self.shards
        )
        salt = (
            _hash_words(second)
            * self.of_spread(first, np.minimum(num_salts, self.shards), 1)
            >> 31
        )
        shard = (_hash_words(first) * self.shards >> 31) + salt
        return np.where(shard < self.shards, shard, shard - self.shards)


class LanguageModel(NamedTuple):
    """A saved model: its folder, layout, vocabulary and a (shard, file) DataFrame listing its tries."""

    folder: str
    layout: ModelLayout
    vocabulary: Vocabulary
    shards: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model saved by ``train_language_model``."""
        model_dir = Folder(spark, folder)
        metadata = json.loads(model_dir.read_text("layout.json"))
        layout = ModelLayout(**metadata | {"totals": TokenStats(*metadata["totals"])})
        vocabulary = Vocabulary(
            spark.read.parquet(f"{model_dir.root}/words"), layout.totals
        )
        return cls(
            model_dir.root,
            layout,
            vocabulary,
            spark.read.parquet(f"{model_dir.root}/shards").select("shard", "file"),
        )


def _hash_words(words: np.ndarray) -> np.ndarray:
    """Return a 31-bit hash of each word id."""
    return (
        words.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    ).view(np.int64)


def _fast_lexsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the same result as ``np.lexsort(columns[::-1])``, several times faster.

    Each pass packs as many trailing columns as fit into the bits above the row index, then sorts those integers.
    """
    indices = np.arange(len(columns[0]))
    remaining = [
        (column, int(column.max(initial=0)).bit_length()) for column in columns
    ]
    order = None
    index_bits = len(indices).bit_length()
    if index_bits + max(bits for _, bits in remaining) > 63:
        return np.lexsort(columns[::-1])
    while remaining:
        key, used_bits = 0, index_bits
        while remaining and used_bits + remaining[-1][1] <= 63:
            column, bits = remaining.pop()
            key = key | column << used_bits
            used_bits = used_bits + bits
        permutation = np.sort((key if order is None else key.take(order)) | indices) & (
            (1 << index_bits) - 1
        )
        order = permutation if order is None else order.take(permutation)
    return order


def _distinct_rows(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct rows in ascending order, and the inverse indices mapping each input row to them."""
    order = _fast_lexsort(columns)
    sorted_columns = [column.take(order) for column in columns]
    run_starts = find_run_starts(*sorted_columns)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.repeat(
        np.arange(len(run_starts)), np.diff(run_starts, append=len(order))
    )
    return [column.take(run_starts) for column in sorted_columns], inverse


def _extract_chunk_ngrams(
    tokens: np.ndarray, layout: ModelLayout
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the distinct (shard, word, word, ...) n-grams, and the index of the one starting at each token."""
    ngrams = [
        tokens,
        np.where(
            tokens == UNKNOWN_WORD_ID,
            UNKNOWN_WORD_ID,
            np.append(tokens[1:], UNKNOWN_WORD_ID),
        ),
    ]
    while len(ngrams) < layout.order:
        next_words = np.append(ngrams[-1][1:], UNKNOWN_WORD_ID)
        ngrams.append(
            np.where(
                (ngrams[-1] == EOS_ID) | (ngrams[-1] == UNKNOWN_WORD_ID),
                UNKNOWN_WORD_ID,
                next_words,
            )
        )
    return _distinct_rows([layout.shard_of(*ngrams[:2]), *ngrams])


def _word_columns(layout: ModelLayout) -> list[str]:
    return [f"word_{i}" for i in range(layout.order)]


def _pack_shard_ngrams(
    chunks: DataFrame, layout: ModelLayout, counted: bool
) -> DataFrame:
    """Pack distinct n-grams into one row per (chunk, shard), including their counts if ``counted`` is set."""
    column_names = _word_columns(layout) + ["counts"] * counted

    def pack_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            (shards, *columns), inverse = _extract_chunk_ngrams(
                np.append(EOS_ID, decode_varints(chunk["tokens"])), layout
            )
            if counted:
                # Skip the final EOS, which starts no document; the EOS prepended to the chunk is counted instead.
                columns.append(np.bincount(inverse[:-1], minlength=len(shards)))
            offsets = np.append(find_run_starts(shards), len(shards))
            keys = {
                "chunk": pa.repeat(chunk["chunk"][0], len(offsets) - 1),
                "shard": shards[offsets[:-1]],
            }
            packed = {
                name: encode_varints(column, offsets)
                for name, column in zip(column_names, columns)
            }
            yield pa.record_batch(keys | {"size": np.diff(offsets)} | packed)

    fields = ", ".join(f"{name} binary" for name in column_names)
    return chunks.select("chunk", "tokens").mapInArrow(
        pack_ngrams, f"chunk long, shard long, size long, {fields}"
    )


def _merge_ngram_counts(parts: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    *ngrams, counts = map(np.concatenate, zip(*parts))
    ngrams, inverse = _distinct_rows(ngrams)
    return [*ngrams, np.bincount(inverse, counts).astype(np.int64)]


def _aggregate_shard_counts(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sum a shard's n-gram counts, merging whenever the buffer doubles so memory scales with distinct n-grams only."""
    parts = []
    for batch in batches:
        if sum(len(part[0]) for part in parts) > 2 * len(parts[0][0] if parts else ()):
            parts = [_merge_ngram_counts(parts)]
        parts.append([decode_varints(batch[name]) for name in (*names, "counts")])
    *ngrams, counts = _merge_ngram_counts(parts)
    return [words[counts > 0] for words in ngrams], counts[counts > 0]


def _build_shards(chunks: DataFrame, layout: ModelLayout, folder: str) -> DataFrame:
    """Write one trie per shard; return its file and each hot word's distinct successor count (``followers``) in it."""

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        unigrams, *higher_orders = ngram_trie.count_prefixes(
            *_aggregate_shard_counts(batches, _word_columns(layout))
        )
        global_counts = layout.of_spread(unigrams.words, layout.spread_counts, 0)
        unigrams = unigrams._replace(counts=np.maximum(unigrams.counts, global_counts))
        trie = ngram_trie.build_trie(
            [unigrams, *higher_orders],
            layout.totals.probability(unigrams.counts),
            layout.discount,
        )
        file_name = unique_file_name("tries", ".arrow")
        with create_file(folder, file_name) as file:
            ngram_trie.write_trie(trie, file)
        successor_counts = np.bincount(
            higher_orders[0].contexts, minlength=len(unigrams.words)
        )
        hot_words = pa.record_batch(
            {"id": unigrams.words, "followers": successor_counts}
        ).filter(global_counts > 0)
        hot_word_list = list_array([0, len(hot_words)], hot_words.to_struct_array())
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "file": [file_name], "spread": hot_word_list}
        )

    ngrams_by_shard = (
        _pack_shard_ngrams(chunks, layout, counted=True)
        .drop("chunk", "size")
        .groupBy("shard")
    )
    return ngrams_by_shard.applyInArrow(
        build_shard,
        "shard long, file string, spread array<struct<id:long,followers:long>>",
    )


def train_language_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    discount: float = 0.9,
    shard_tokens: int = 1_000_000,
) -> tuple[LanguageModel, DataFrame]:
    """Train a model on all n-grams of up to ``order`` words and save it to a new folder on shared storage.

    Smoothing uses interpolated absolute discounting; the default discount suits corpora in which most n-grams occur
    once. ``shard_tokens`` controls the shard size and does not affect scores. Returns the model and the output of
    ``encode_documents``, so the training documents can be scored without re-encoding them.

    Rows are not deduplicated, and null text is treated as empty. Empty input produces a model that treats every
    token as the unknown token, with probability 1.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 2 and the discount between 0 and 1"
        )
    model_dir = Folder(docs.sparkSession, folder)
    vocabulary = count_words(docs, f"{model_dir.root}/words")
    chunks = encode_documents(docs, vocabulary)
    num_tokens = vocabulary.totals.tokens

    num_shards = min(MAX_SHARDS, max(1, math.ceil(num_tokens / shard_tokens)))
    hot_words = vocabulary.words.filter(
        col("count") > num_tokens / (_PARTS_PER_SHARD * num_shards)
    )
    counts = dict(sorted(hot_words.select("id", "count").collect()))
    layout = ModelLayout(
        order,
        discount,
        num_shards,
        vocabulary.totals,
        list(counts),
        list(counts.values()),
        [],
    )

    shards = materialize(
        _build_shards(chunks, layout, model_dir.root), f"{model_dir.root}/shards"
    )
    successor_counts = dict(
        shards.select(inline("spread")).groupBy("id").sum("followers").collect()
    )
    layout = layout._replace(
        spread_followers=[successor_counts[word_id] for word_id in counts]
    )
    model_dir.create_text("layout.json", json.dumps(layout._asdict()))
    return (
        LanguageModel(
            model_dir.root, layout, vocabulary, shards.select("shard", "file")
        ),
        chunks,
    )


def _lookup_ngrams(chunks: DataFrame, model: LanguageModel) -> DataFrame:
    """Look up the quantised trie values along each n-gram's path, returning one row per (chunk, shard).

    The corpus may be far larger than the model, so each shard's lookups are salted with a ``lane`` column to split
    them across as many tasks as the volume requires.
    """
    folder, layout = model.folder, model.layout

    def query_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        trie = (
            ngram_trie.read_trie(memory_map_file(folder, shard["file"][0].as_py()))
            if len(shard) and len(requests)
            else []
        )
        ngrams, inverse = _distinct_rows(
            [decode_varints(requests[name]) for name in _word_columns(layout)]
        )
        batches = zip(
            *(np.array_split(words, len(words) // _WALK_SIZE + 1) for words in ngrams)
        )
        codes = np.concatenate(
            [ngram_trie.lookup_prefixes(trie, batch) for batch in batches]
        ).take(inverse, axis=0)
        values = binary_array(
            lengths_to_offsets(requests["size"].to_numpy()) * 2 * layout.order,
            codes.ravel(),
        )
        return pa.table(
            {"owner": requests["chunk"], "shard": requests["shard"], "values": values}
        )

    num_tokens = (
        chunks.select(explode("docs.n_tokens").alias("n_tokens"))
        .agg(F.sum("n_tokens"))
        .first()[0]
        or 1
    )
    num_salts = math.ceil(num_tokens / (layout.shards * _LANE_TOKENS))
    requests = _pack_shard_ngrams(chunks, layout, counted=False).withColumn(
        "lane", pmod(F.hash("chunk"), lit(num_salts))
    )
    replicated_shards = model.shards.withColumn(
        "lane", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    cogrouped = requests.groupBy("shard", "lane").cogroup(
        replicated_shards.groupBy("shard", "lane")
    )
    return cogrouped.applyInArrow(query_shard, "owner long, shard long, values binary")


def _log_probabilities(
    tokens: np.ndarray, values: np.ndarray, layout: ModelLayout
) -> np.ndarray:
    """Return the log10 probability of each token except the first.

    Interpolates the ``values`` of the n-grams that start at or before the token.
    """
    # Each shard sees only some of a hot word's successors, so take those words' values from the layout instead.
    counts = np.array(layout.spread_counts)
    unigram_codes = values[:, 0].astype(np.int16)
    global_stats = [
        layout.totals.probability(counts),
        layout.discount * np.array(layout.spread_followers) / counts,
    ]
    for field, global_values in enumerate(global_stats):
        codes = layout.of_spread(
            tokens, ngram_trie.quantise(global_values), np.int16(-1)
        )
        values[:, 0, field] = np.where(codes < 0, unigram_codes[:, field], codes)

    probabilities = CODEBOOK[values[:, 0, 0]]
    probabilities[probabilities == 0] = layout.totals.probability(0)
    for context_length in range(1, layout.order):
        probabilities[context_length:] *= CODEBOOK[
            values[:-context_length, context_length - 1, 1]
        ]
        probabilities[context_length:] += CODEBOOK[
            values[:-context_length, context_length, 0]
        ]
    return np.log10(probabilities[1:])


def score_chunks(model: LanguageModel, *encoded_dfs: DataFrame) -> DataFrame:
    """Score DataFrames encoded by ``encode_documents`` with the model's vocabulary. See ``score_documents``."""
    chunks = reduce(DataFrame.unionByName, encoded_dfs)
    layout = model.layout

    def score_chunk(chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        [doc_list] = chunk["docs"]
        tokens = np.append(EOS_ID, decode_varints(chunk["tokens"]))
        docs = pa.Table.from_struct_array(doc_list.values)
        values = flatten_bytes(
            lookup_results.sort_by("shard")["values"].combine_chunks()
        )[1].reshape(-1, layout.order, 2)
        log_probs = _log_probabilities(
            tokens,
            values.take(_extract_chunk_ngrams(tokens, layout)[1], axis=0),
            layout,
        )
        return docs.append_column(
            "score",
            [
                np.add.reduceat(
                    log_probs, lengths_to_offsets(docs["n_tokens"].to_numpy())[:-1]
                )
            ],
        )

    cogrouped = chunks.groupBy("chunk").cogroup(
        materialize(_lookup_ngrams(chunks, model)).groupBy("owner")
    )
    return cogrouped.applyInArrow(
        score_chunk,
        "doc_id long, n_tokens long, n_known long, base_score double, score double",
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``n_tokens``, ``n_known`` and two log10 probabilities for each document.

    ``score`` uses the full model, and ``base_score`` uses only unquantised unigram probabilities. Tokens are the
    ASCII-lowercased words plus one EOS token; null or empty text is just the EOS token. Long texts are not
    truncated. Duplicate rows and rows with a null id are scored normally. Other columns are ignored, and empty
    input returns no rows.
    """
    return score_chunks(model, encode_documents(docs, model.vocabulary))
