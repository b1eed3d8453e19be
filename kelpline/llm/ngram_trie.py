"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, SIGIR 2017).

Level k stores the n-grams of k + 1 words in sorted order:

- ``words``: each n-gram's last word id, offset by the previous context's last value to keep the sequence monotonic.
- ``pointers``: the start offset of each parent n-gram's children; also monotonic.
- ``probabilities`` and ``backoffs``: an n-gram's discounted probability and its backoff weight as a context, each
  quantised to one byte.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kelpline.llm.batches import find_run_starts
from kelpline.llm.elias_fano import EliasFano

# Word id for out-of-vocabulary words and for padding n-grams past the end of a text. Never stored in a trie.
UNKNOWN_WORD_ID = 0

# Maps each byte to a probability. Log-scale steps are finest near 1 and go down to 1e-16; the last entry is zero.
CODEBOOK = np.append(10 ** (-16 * np.linspace(0, 1, 255) ** 2), 0.0)
CERTAIN, IMPOSSIBLE = 0, 255


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map each positive probability to the one-byte index of its nearest ``CODEBOOK`` entry."""
    return np.rint(254 * np.sqrt(np.clip(-np.log10(probabilities) / 16, 0, 1))).astype(
        np.uint8
    )


class TrieLevel(NamedTuple):
    """A trie level holding all n-grams of one order."""

    words: EliasFano
    pointers: EliasFano
    probabilities: np.ndarray
    backoffs: np.ndarray

    def find(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word among its context's children, returning its position and whether it was found."""
        query_indices = find_run_starts(contexts, words)
        run_lengths = np.diff(query_indices, append=len(words))
        contexts = contexts[query_indices]
        context_starts = find_run_starts(contexts)
        starts, ends = (
            self.pointers[contexts[context_starts]],
            self.pointers[contexts[context_starts] + 1],
        )
        bases = np.zeros(len(context_starts), np.int64)
        bases[starts > 0] = self.words[starts[starts > 0] - 1]
        bases, starts, ends = (
            values.repeat(np.diff(context_starts, append=len(query_indices)))
            for values in (bases, starts, ends)
        )
        positions, is_found = self.words.successor(
            bases + words[query_indices], starts, ends
        )
        return positions.repeat(run_lengths), is_found.repeat(run_lengths)


def _encode_context_relative(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    deltas = np.diff(words, prepend=0)
    context_starts = find_run_starts(contexts)
    deltas[context_starts] = words[context_starts]
    return np.cumsum(deltas)


class NgramCounts(NamedTuple):
    """Unsmoothed n-grams of one order: context position in the parent level, last word id and count."""

    contexts: np.ndarray
    words: np.ndarray
    counts: np.ndarray


def count_prefixes(
    ngrams: Sequence[np.ndarray], counts: np.ndarray
) -> list[NgramCounts]:
    """Aggregate counts for every prefix of sorted, distinct n-grams, given as one array per word position."""
    counts_by_order = []
    positions = np.zeros(len(counts), np.int64)
    for words in ngrams:
        starts = find_run_starts(positions, words)
        is_known = words[starts] != UNKNOWN_WORD_ID
        counts_by_order.append(
            NgramCounts(
                positions[starts][is_known],
                words[starts][is_known],
                np.add.reduceat(counts, starts)[is_known],
            )
        )
        positions = np.repeat(
            np.cumsum(is_known) - 1, np.diff(starts, append=len(counts))
        )
    return counts_by_order


def build_trie(
    counts_by_order: Sequence[NgramCounts],
    unigram_probabilities: np.ndarray,
    discount: float,
) -> list[TrieLevel]:
    """Smooth the counts with interpolated absolute discounting, then quantise and encode each trie level."""
    levels, parent = [], None
    for current, child in zip(counts_by_order, [*counts_by_order[1:], None]):
        if parent is None:
            probabilities = unigram_probabilities
            n_contexts = 1
        else:
            probabilities = (current.counts - discount) / parent.counts[
                current.contexts
            ]
            n_contexts = len(parent.counts)
        n_children = np.bincount(
            child.contexts if child else current.contexts[:0],
            minlength=len(current.counts),
        )
        backoffs = np.where(n_children > 0, discount * n_children / current.counts, 1)
        words = EliasFano.of(_encode_context_relative(current.words, current.contexts))
        pointers = EliasFano.of(
            np.searchsorted(current.contexts, np.arange(n_contexts + 1))
        )
        levels.append(
            TrieLevel(words, pointers, quantise(probabilities), quantise(backoffs))
        )
        parent = current
    return levels


def lookup_prefixes(
    trie: Sequence[TrieLevel], ngrams: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the quantised (probability, backoff) of every n-gram prefix. Unseen prefixes decode to (0, 1)."""
    codes = np.tile(
        np.array([IMPOSSIBLE, CERTAIN], np.uint8), (len(ngrams[0]), len(ngrams), 1)
    )
    active_rows = np.arange(len(codes))
    positions = np.zeros(len(active_rows), np.int64)
    for depth, level in enumerate(trie):
        positions, is_found = level.find(positions, ngrams[depth][active_rows])
        active_rows = active_rows[is_found]
        positions = positions[is_found]
        codes[active_rows, depth, 0], codes[active_rows, depth, 1] = (
            level.probabilities[positions],
            level.backoffs[positions],
        )
    return codes


def write_trie(trie: Sequence[TrieLevel], file: pa.NativeFile) -> None:
    """Write the trie to an uncompressed Arrow file, one row per level."""

    def serialize(sequence: EliasFano) -> dict:
        return {
            "low": sequence.low.tobytes(),
            "high": sequence.high.tobytes(),
            "width": sequence.width,
        }

    rows = [
        {
            "words": serialize(words),
            "pointers": serialize(pointers),
            "probabilities": bytes(probabilities),
            "backoffs": bytes(backoffs),
        }
        for words, pointers, probabilities, backoffs in trie
    ]
    batch = pa.RecordBatch.from_pylist(rows)
    with pa.ipc.new_file(file, batch.schema) as writer:
        writer.write_batch(batch)


def read_trie(file: pa.NativeFile) -> list[TrieLevel]:
    """Read trie levels from an Arrow file. If the file is memory-mapped, the arrays are zero-copy views."""

    def view_bytes(value: pa.Scalar) -> np.ndarray:
        return np.frombuffer(value.as_buffer(), np.uint8)

    def deserialize(value: pa.Scalar) -> EliasFano:
        return EliasFano(
            view_bytes(value["low"]), view_bytes(value["high"]), value["width"].as_py()
        )

    return [
        TrieLevel(
            deserialize(row["words"]),
            deserialize(row["pointers"]),
            view_bytes(row["probabilities"]),
            view_bytes(row["backoffs"]),
        )
        for row in pa.ipc.open_file(file).get_batch(0).to_struct_array()
    ]
