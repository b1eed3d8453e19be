"""Segmentation lattices over a SentencePiece vocabulary, with a forward Viterbi pass and backward A* search."""

import heapq
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import NamedTuple

import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"

# Per-byte score penalty for an out-of-vocabulary character, relative to the rarest piece.
FALLBACK_PENALTY = 10

# Scores are rounded to multiples of this, so that sums are exact and ties do not depend on summation order.
_SCORE_STEP = 2.0**-20

# An incoming edge: (score of the best path ending with this edge, start node, piece ids).
Edge = tuple[float, int, tuple[int, ...]]


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary: the surface bytes of every id and the log probability of each matchable piece."""

    surfaces: list[bytes]
    scores: dict[int, float]
    byte_ids: dict[int, int]
    unknown_id: int

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

        A unigram model stores log probabilities. A BPE model stores integers that only define the merge order, so
        its piece probabilities are derived from their ranks using Zipf's law.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        surfaces, scores, byte_ids = [], {}, {}
        for piece_id in range(model.get_piece_size()):
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                scores[piece_id] = model.get_score(piece_id)
                surfaces.append(piece.replace("▁", " ").encode())
        if all(score.is_integer() for score in scores.values()):
            normaliser = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece_id: -math.log(rank * normaliser)
                for rank, piece_id in enumerate(scores, 1)
            }
        return cls(surfaces, scores, byte_ids, model.unk_id())


class LatticeBuilder:
    """Builds lattices by matching a model's pieces against text with a character trie."""

    def __init__(self, model: PieceModel):
        self._model, self._trie = model, {}
        self._fallback_score = math.floor(min(model.scores.values())) - FALLBACK_PENALTY
        for piece_id, score in model.scores.items():
            *prefix, last = model.surfaces[piece_id].decode()
            children = self._trie
            for character in prefix:
                children = children.setdefault(character, ({}, None, 0.0))[0]
            children[last] = (
                children.get(last, ({},))[0],
                (piece_id,),
                round(score / _SCORE_STEP) * _SCORE_STEP,
            )
        for character, (children, ids, _) in self._trie.items():
            if not ids:
                self._trie[character] = (children, *self._fallback(character))

    def _fallback(self, character: str) -> tuple[tuple[int, ...], float]:
        if not self._model.byte_ids:
            return (self._model.unknown_id,), self._fallback_score
        ids = tuple(
            self._model.byte_ids[byte]
            for byte in character.encode(errors="surrogateescape")
        )
        return ids, self._fallback_score * len(ids)

    def _extend(
        self, lattice: list[list[Edge]], partial_matches: list[list[tuple]], text: str
    ) -> None:
        """Append one node per character, recording its still-extendable trie matches in ``partial_matches``."""
        trie, active = self._trie, partial_matches[-1]
        for character in text:
            if character not in trie:
                trie[character] = ({}, *self._fallback(character))
            edges = []
            candidates = (*active, (trie, len(lattice) - 1, lattice[-1][0][0]))
            active = []
            for children, start, start_score in candidates:
                if character in children:
                    children, ids, score = children[character]
                    if ids:
                        edges.append((start_score + score, start, ids))
                    if children:
                        active.append((children, start, start_score))
            edges.sort(reverse=True)
            lattice.append(edges)
            partial_matches.append(active)

    def forward(self, units: Sequence[str]) -> list[list[Edge]]:
        """Build one lattice over consecutive units, with each node's incoming edges sorted best first.

        This is the Viterbi pass: a node's first edge has the score of the best path to it. No piece spans two units.
        """
        lattice = [[(0.0, 0, ())]]
        for unit in units:
            self._extend(lattice, [[]], unit)
        return lattice

    def forward_each(self, units: Iterable[str]) -> Iterator[list[list[Edge]]]:
        """Yield a separate lattice per unit, reusing the nodes of the prefix it shares with the previous unit."""
        lattice = self.forward([])
        partial_matches = [[]]
        prefix = ""
        for unit in units:
            while not unit.startswith(prefix):
                prefix = prefix[:-1]
            lattice = lattice[: len(prefix) + 1]
            partial_matches = partial_matches[: len(prefix) + 1]
            self._extend(lattice, partial_matches, unit[len(prefix) :])
            prefix = unit
            yield lattice


def find_best_path(lattice: Sequence[Sequence[Edge]]) -> tuple[list[int], float, float]:
    """Return the best path's ids, score and margin over the second-best path (infinite if there is none)."""
    node, ids, margin = len(lattice) - 1, [], math.inf
    while node:
        edges = lattice[node]
        score, node, edge_ids = edges[0]
        ids += edge_ids[::-1]
        if len(edges) > 1:
            margin = min(margin, score - edges[1][0])
    return ids[::-1], lattice[-1][0][0], margin


def iter_ranked_paths(
    lattice: Sequence[Sequence[Edge]],
) -> Iterator[tuple[float, list[tuple[int, tuple[int, ...]]]]]:
    """Yield all paths, best first, each as its score gap to the best path and its (start node, ids) steps.

    A* search extends paths backwards from the last node. A node's forward score is an exact heuristic for the
    remaining path, so every partial path popped from the queue is a suffix of the next result.
    """
    tiebreaker = count()
    queue = [(0.0, 0, len(lattice) - 1, None)]
    while queue:
        score_gap, _, node, suffix = heapq.heappop(queue)
        if node:
            # Ties pop in LIFO order, so tied paths are completed depth-first, one at a time.
            for score, start, ids in reversed(lattice[node]):
                heapq.heappush(
                    queue,
                    (
                        score_gap + lattice[node][0][0] - score,
                        -next(tiebreaker),
                        start,
                        (start, ids, suffix),
                    ),
                )
        else:
            steps = []
            while suffix:
                start, ids, suffix = suffix
                steps.append((start, ids))
            yield score_gap, steps
