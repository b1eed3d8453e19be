"""SentencePiece encoding and decoding, with N-best segmentation of whole documents.

A text is split into independent units between any two bytes that are never adjacent within a piece. Units repeat,
so each task runs the forward Viterbi pass once per distinct unit. A text's N best paths can differ from the best
path only in the N - 1 units with the smallest margins, so backward A* search over those is exact for the whole text.

Texts are not normalised, and a space is prepended to each, as in SentencePiece. If the model has byte fallback,
every segmentation decodes back to exactly the original text.
"""

from array import array
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    make_valid_utf8,
    posexplode,
    reverse,
    size,
    struct,
    transform,
)

from kelpline.llm.batches import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    slice_by_size,
)
from kelpline.llm.piece_lattice import (
    LatticeBuilder,
    PieceModel,
    find_best_path,
    iter_ranked_paths,
)

# A task clears its best-path cache once the cached units exceed this many bytes.
_CACHE_BYTES = 4 << 20

# Cache entries are packed as bytes (score, margin, then ids), which use far less memory than Python numbers.
_SCORE_BYTES = 16

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = (
    "ids array<int>, score double, "
    "alternatives array<struct<score:double,edits:array<struct<start:int,length:int,ids:array<int>>>>>"
)


def _decode_unit(unit: bytes) -> str:
    return unit.decode(errors="surrogateescape")


class _Encoder:
    """Per-task encoder that caches the best path of each distinct unit."""

    def __init__(self, model: PieceModel, n_best: int):
        self._builder = LatticeBuilder(model)
        self._n_best = n_best
        self._solved, self._solved_bytes = {}, 0
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {
            pair
            for piece_id in model.scores
            for pair in pairwise(model.surfaces[piece_id])
        }:
            self._may_cut[pair] = False

    def _units(self, texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Split texts into units; return the distinct units, dictionary codes and per-text offsets into the codes."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        offsets, data = flatten_bytes(
            pc.if_else(
                pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        unit_offsets = np.flatnonzero(is_boundary)
        units = binary_array(unit_offsets, data).dictionary_encode()
        distinct = units.dictionary.to_numpy(zero_copy_only=False).tolist()
        return (
            distinct,
            units.indices.to_numpy(),
            np.searchsorted(unit_offsets, offsets),
        )

    def _best_paths(
        self, units: list[bytes]
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each unit's best-path ids (packed as bytes), score and margin over the second-best path."""
        if self._solved_bytes > _CACHE_BYTES:
            self._solved, self._solved_bytes = {}, 0
        uncached = sorted(set(units).difference(self._solved))
        for unit, lattice in zip(
            uncached, self._builder.forward_each(map(_decode_unit, uncached))
        ):
            ids, score, margin = find_best_path(lattice)
            self._solved[unit] = (
                array("d", (score, margin)).tobytes() + array("i", ids).tobytes()
            )
        self._solved_bytes += sum(map(len, uncached))
        entries = pa.array(map(self._solved.get, units), pa.binary(), size=len(units))
        scores, margins = (
            flatten_bytes(pc.binary_slice(entries, 0, _SCORE_BYTES))[1]
            .view(float)
            .reshape(-1, 2)
            .T
        )
        return pc.binary_replace_slice(entries, 0, _SCORE_BYTES, ""), scores, margins

    def _alternatives(
        self, units: list[bytes], id_offsets: list[int], best_score: float
    ) -> list[dict]:
        """Return the next-best paths as edits to the best ids, in which the given units start at ``id_offsets``."""
        decoded_units = list(map(_decode_unit, units))
        best_ids = [
            array("i", self._solved[unit][_SCORE_BYTES:]).tolist() for unit in units
        ]
        unit_ends = list(accumulate(map(len, decoded_units)))
        alternatives = []
        for score_gap, steps in islice(
            iter_ranked_paths(self._builder.forward(decoded_units)), 1, self._n_best
        ):
            paths = [[] for _ in units]
            for node, ids in steps:
                paths[bisect_right(unit_ends, node)] += ids
            edits = [
                (start, len(old), new)
                for start, old, new in zip(id_offsets, best_ids, paths)
                if old != new
            ]
            alternatives.append({"score": best_score - score_gap, "edits": edits})
        return alternatives

    def encode(self, texts: pa.Array) -> pa.StructArray:
        units, codes, text_offsets = self._units(texts)
        paths, scores, margins = self._best_paths(units)
        byte_offsets, data = flatten_bytes(paths.take(codes))
        ids = data.view(np.int32)
        scores = scores[codes]
        margins = margins[codes]
        id_offsets = byte_offsets // ids.itemsize

        text_scores, alternatives = [], []
        for start, end in pairwise(text_offsets.tolist()):
            candidate_indices = start + np.sort(
                np.argsort(margins[start:end], kind="stable")[: self._n_best - 1]
            )
            text_scores.append(float(scores[start:end].sum()))
            candidates = [units[code] for code in codes[candidate_indices].tolist()]
            alternatives.append(
                self._alternatives(
                    candidates,
                    (id_offsets[candidate_indices] - id_offsets[start]).tolist(),
                    text_scores[-1],
                )
            )
        columns = [
            list_array(id_offsets[text_offsets], ids),
            pa.array(text_scores),
            pa.array(alternatives, _ALTERNATIVES_TYPE),
        ]
        return pa.StructArray.from_arrays(
            columns, ["ids", "score", "alternatives"], mask=texts.is_null()
        )


def encode(docs: DataFrame, model: PieceModel, n_best: int = 4) -> DataFrame:
    """Add the best segmentation of ``text`` as ``ids``, its log probability as ``score``, and ``alternatives``.

    Alternatives are the next-best segmentations, up to ``n_best`` including the best. Each has a score and the
    edits (start, length, ids) to apply to the best ids; ``explode_segmentations`` expands them to full sequences.

    A null text produces nulls, and an empty text produces no ids and a score of 0. Long texts are not truncated.
    Ties resolve to the path with the shorter last piece. Encoding depends only on the text, so null ids, duplicate
    rows and empty input need no special handling. Existing columns with the three output names are replaced.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")

    @arrow_udf(_ENCODED_SCHEMA)
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for texts in batches:
            encoder = encoder or _Encoder(model, n_best)
            for row_slice in slice_by_size(pc.binary_length(texts)):
                yield encoder.encode(texts[row_slice])

    encoded = segment("text")
    return docs.withColumns(
        {name: encoded[name] for name in ("ids", "score", "alternatives")}
    )


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Return one row (doc_id, 1-based rank, score, ids) per segmentation from ``encode``, skipping null texts."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    def expand_alternative(alternative: Column) -> Column:
        ids = aggregate(reverse(alternative["edits"]), col("ids"), apply_edit)
        return struct(alternative["score"].alias("score"), ids.alias("ids"))

    ranked = concat(
        F.array(struct("score", "ids")), transform("alternatives", expand_alternative)
    )
    exploded = encoded.select("doc_id", posexplode(ranked).alias("place", "path"))
    return exploded.select("doc_id", (col("place") + 1).alias("rank"), "path.*")


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control ids decode to an empty string, and null or out-of-range ids to the model's unknown token. Invalid UTF-8
    bytes become the Unicode replacement character.
    """
    surfaces = model.surfaces
    unknown_id = model.unknown_id

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = pa.array(surfaces, pa.binary())
        for id_lists in batches:
            for row_slice in slice_by_size(pc.list_value_length(id_lists), 1 << 20):
                chunk = id_lists[row_slice]
                piece_ids = chunk.flatten().fill_null(unknown_id).to_numpy()
                pieces = vocabulary.take(
                    np.where(
                        (piece_ids >= 0) & (piece_ids < len(vocabulary)),
                        piece_ids,
                        unknown_id,
                    )
                )
                offsets = lengths_to_offsets(
                    pc.list_value_length(chunk).fill_null(0).to_numpy()
                )
                texts = pc.binary_join(list_array(offsets, pieces), b"")
                texts = pc.if_else(
                    pc.starts_with(texts, " "),
                    pc.binary_replace_slice(texts, 0, 1, ""),
                    texts,
                )
                yield pc.if_else(chunk.is_valid(), texts, None)

    return make_valid_utf8(decode_batches(ids).cast("string"))
