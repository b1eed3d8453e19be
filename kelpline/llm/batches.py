"""Arrow and NumPy helpers for tasks that process text in batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words of a batch of texts: word i is ``distinct[codes[i]]``, from text ``texts[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    texts: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split texts on ASCII whitespace, treating nulls as empty strings."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    encoded = words.filter(is_nonempty).dictionary_encode()
    text_idx = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_idx,
        np.bincount(text_idx, minlength=len(texts)),
    )


def slice_by_size(sizes: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows whose sizes sum to about ``target_size``, to bound task memory usage."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(sizes)]))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that each hold about ``target_bytes`` bytes of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), target_bytes):
            yield batch[row_slice]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string such as 'id long, text string' to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row as a dict, converting the batches in small chunks."""
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def batch_rows(
    rows: Iterable[dict], schema: pa.Schema, payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into batches of bounded size, estimating row size from the length of ``payload_field``."""
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += len(row[payload_field]) + 256
        if buffer_size >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from offsets and a flat byte buffer."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array without nulls; the inverse of ``binary_array``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
