"""Build a vocabulary and encode a corpus as chunks of documents with varint-encoded word ids."""

import math
import secrets
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from kelpline.llm.batches import (
    TokenizedBatch,
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    split_words,
    slice_text_batches,
)
from kelpline.llm.ngram_trie import UNKNOWN_WORD_ID
from kelpline.operators.joins import join_lookup
from kelpline.sources.scratch import materialize, temporary_tables

# End-of-sequence (EOS) token. It ends every document, so it is also the context for each first word.
EOS_ID = 1

# Approximate size of the document text in one chunk.
CHUNK_BYTES = 8 << 20

_CHUNKS_SCHEMA = "chunk long, docs array<struct<doc_id:long,n_tokens:long,n_known:long,base_score:double>>, tokens binary"


class TokenStats(NamedTuple):
    """Total, distinct and EOS token counts of the training corpus."""

    tokens: int
    distinct: int
    ends: int

    def probability(self, counts: np.ndarray | int) -> np.ndarray:
        """Return unigram probabilities for the counts, with add-0.5 smoothing that includes one unknown token."""
        return (np.asarray(counts) + 0.5) / (self.tokens + 0.5 * (self.distinct + 1))


class Vocabulary(NamedTuple):
    """A (word, id, count) table and its token statistics. The empty string represents EOS."""

    words: DataFrame
    totals: TokenStats

    @classmethod
    def of(cls, words: DataFrame) -> "Vocabulary":
        """Build a vocabulary from a materialized word table by computing its totals."""
        totals = words.agg(
            F.sum("count"), count("*"), F.sum(when(col("id") == EOS_ID, col("count")))
        ).first()
        return cls(words, TokenStats(*(value or 0 for value in totals)))


def encode_varints(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode non-negative integers as varints, in one binary value or one per slice between ``offsets``."""
    width = max(1, math.ceil(int(values.max(initial=0)).bit_length() / 7))
    byte_matrix = np.empty((len(values), width), np.uint8)
    is_used = np.ones((len(values), width + 1), bool)
    for byte_index in range(width):
        low_bits = values.astype(np.uint8) & 127
        values = values >> 7
        is_used[:, byte_index + 1] = has_more = values > 0
        byte_matrix[:, byte_index] = low_bits | has_more.view(np.uint8) << 7
    data = byte_matrix.ravel().compress(is_used[:, :width].ravel())
    if offsets is None:
        return binary_array(np.array([0, len(data)]), data)
    return binary_array(np.append(0, np.flatnonzero(data < 128) + 1)[offsets], data)


def decode_varints(encoded: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Decode the output of ``encode_varints`` into a flat integer array, preserving order."""
    data = flatten_bytes(
        encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    )[1]
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    active_indices = np.arange(len(positions))
    while len(positions):
        previous_bytes = data[positions - 1]
        continuations = np.flatnonzero(previous_bytes >= 128)
        positions = positions[continuations] - 1
        active_indices = active_indices[continuations]
        values[active_indices] = (
            values[active_indices] << 7 | previous_bytes[continuations] & 127
        )
    return values


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedBatch]]:
    for batch in slice_text_batches(batches, CHUNK_BYTES):
        yield batch, split_words(pc.ascii_lower(batch["text"]))


def count_words(docs: DataFrame, folder: str | None = None) -> Vocabulary:
    """Count ASCII-lowercased words plus one EOS token per row, and materialize the table in a new folder.

    Words are ranked by count within hash buckets, so frequent words get small ids without a global sort.
    """

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in _tokenize_batches(batches):
            words_with_eos = pa.concat_arrays(
                [words.distinct, pa.array([""], words.distinct.type)]
            )
            yield pa.record_batch(
                {
                    "word": words_with_eos,
                    "count": np.append(np.bincount(words.codes), len(batch)),
                }
            )

    counts = docs.select("text").mapInArrow(
        count_batch_words, "word string, count long"
    )
    counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
    n_buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64("word"), lit(n_buckets))
    rank = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(desc("count"), "word"))
        .cast("long")
    )
    word_id = when(col("word") == "", EOS_ID).otherwise(
        EOS_ID + 1 + (rank - 1) * n_buckets + bucket
    )
    return Vocabulary.of(
        materialize(counts.select("word", word_id.alias("id"), "count"), folder)
    )


def _dictionary_encode_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk with its document ids, word counts, distinct words and dictionary-encoded text."""
    for batch, words in _tokenize_batches(batches):
        list_columns = {
            "doc_ids": batch["doc_id"],
            "n_words": words.counts,
            "words": words.distinct,
        }
        row = {
            name: list_array([0, len(values)], values)
            for name, values in list_columns.items()
        }
        yield pa.record_batch(
            {
                "chunk": [secrets.randbits(63)],
                **row,
                "codes": encode_varints(words.codes),
            }
        )


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Materialize documents as chunks of word ids, appending ``EOS_ID`` to each document.

    Out-of-vocabulary words map to ``UNKNOWN_WORD_ID``. Each row has a unique ``chunk`` id, its ``tokens``, and
    ``docs``: each document's doc_id, token count, known token count and sum of log10 unigram probabilities over
    all its tokens. Only a chunk's distinct words are joined with the vocabulary.
    """
    totals = vocabulary.totals

    def encode_chunk(chunk: pa.Table, known_words: pa.Table) -> pa.Table:
        codes = decode_varints(chunk["codes"])
        n_words = chunk["n_words"][0].values.to_numpy()
        eos_code = int(codes.max(initial=-1)) + 1
        ids = np.full(eos_code + 1, UNKNOWN_WORD_ID)
        counts = np.zeros(eos_code + 1, np.int64)
        ids[known_words["code"]], counts[known_words["code"]] = (
            known_words["id"],
            known_words["count"],
        )
        ids[eos_code], counts[eos_code] = EOS_ID, totals.ends
        codes = np.insert(codes, np.cumsum(n_words), eos_code)
        doc_offsets = lengths_to_offsets(n_words + 1)[:-1]
        doc_stats = {
            "doc_id": chunk["doc_ids"][0].values,
            "n_tokens": n_words + 1,
            "n_known": np.add.reduceat(
                (counts > 0)[codes], doc_offsets, dtype=np.int64
            ),
            "base_score": np.add.reduceat(
                np.log10(totals.probability(counts))[codes], doc_offsets
            ),
        }
        docs_array = list_array(
            [0, len(n_words)], pa.record_batch(doc_stats).to_struct_array()
        )
        return pa.table(
            {
                "chunk": chunk["chunk"],
                "docs": docs_array,
                "tokens": encode_varints(ids[codes]),
            }
        )

    schema = "chunk long, doc_ids array<long>, n_words array<long>, words array<string>, codes binary"
    with temporary_tables(docs.sparkSession) as store:
        chunks = store(
            docs.select(col("doc_id").cast("long"), "text").mapInArrow(
                _dictionary_encode_chunks, schema
            )
        )
        chunk_words = chunks.select(
            col("chunk").alias("owner"), posexplode("words").alias("code", "word")
        )
        known_words = join_lookup(
            chunk_words, vocabulary.words.hint("shuffle_hash"), ["word"]
        ).drop("word")
        cogrouped = (
            chunks.drop("words").groupBy("chunk").cogroup(known_words.groupBy("owner"))
        )
        return materialize(cogrouped.applyInArrow(encode_chunk, _CHUNKS_SCHEMA))
