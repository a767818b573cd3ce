"""Subword segmentation lattices for a unigram language model (Kudo, 2018)."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece

from ticketlens.llm.batches import (
    lengths_to_offsets,
    get_binary_buffers,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
)

# SentencePiece encodes the space before a word as this character.
_WORD_START = "▁"
# Out-of-vocabulary bytes get the minimum piece score minus this penalty (natural log scale).
_FALLBACK_PENALTY = 10.0
_OFFSETS_PER_BAND = 2**16


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces as bytes, with log probabilities. Piece 0 is the empty end-of-text token.

    Every single byte is a piece, so every text has a segmentation.
    """

    pieces: list[bytes]
    log_weights: np.ndarray

    @classmethod
    def of_scores(cls, scores: Mapping[str, float]) -> "Vocabulary":
        """Build a vocabulary from unigram log scores, normalising them to log probabilities."""
        piece_scores = {
            piece.replace(_WORD_START, " ").encode(): score
            for piece, score in scores.items()
        }
        min_score = min(piece_scores.values(), default=0.0)
        fallback_scores = {
            bytes([byte]): min_score - _FALLBACK_PENALTY for byte in range(256)
        }
        all_scores = {b"": min_score} | fallback_scores | piece_scores
        log_weights = np.array(list(all_scores.values()), np.float64)
        return cls(list(all_scores), log_weights - np.logaddexp.reduce(log_weights))

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a SentencePiece model file.

        Unigram model scores are used as is. BPE model scores are integer merge ranks, not
        probabilities, so BPE pieces are weighted by Zipf's law in file order.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log1p(np.arange(len(ids)))
        return cls.of_scores(dict(zip(model.id_to_piece(ids), scores)))


@dataclass(frozen=True)
class Trie:
    """Byte-level trie of vocabulary pieces.

    ``steps[i] = 256 * parent + byte`` encodes the transition to node ``i + 1``. ``piece`` holds
    each node's piece id, or -1 if no piece ends at that node.
    """

    steps: pd.Index
    piece: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> "Trie":
        """Build a trie from vocabulary pieces."""
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        piece_ids = np.full(len(transitions) + 1, -1, np.int32)
        piece_ids[terminal_nodes] = np.arange(len(pieces))
        return cls(pd.Index(list(transitions)), piece_ids)


class _Edges(NamedTuple):
    """Lattice edges sorted by start offset within the word. ``steps`` has one slice per offset."""

    word: np.ndarray
    piece: np.ndarray
    tail: np.ndarray
    head: np.ndarray
    steps: list[slice]


class Lattice:
    """Segmentation lattice for a batch of words: a vertex per byte boundary, an edge per piece.

    Each word is prefixed with a space. The empty word represents the end-of-text token. To bound
    memory use, edges of very long words are computed lazily, one band of offsets at a time.
    """

    def __init__(self, trie: Trie, words: pa.Array):
        data, offsets = get_binary_buffers(words)
        self._trie = trie
        self._ends_text = np.diff(offsets) == 0
        self._data = np.insert(data, offsets[:-1], ord(" "))
        self._bounds = offsets + np.arange(len(offsets))
        vertex_offsets = self._bounds + np.arange(len(offsets))
        self._first = vertex_offsets[:-1]
        self._last = vertex_offsets[1:] - 1
        self._band_starts = range(0, np.diff(self._bounds).max(), _OFFSETS_PER_BAND)
        self._first_band = self._edges(0)

    def log_probabilities(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalised over its segmentations."""
        return np.where(
            self._ends_text, log_weights[0], self._sweep(log_weights)[self._last]
        )

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts for the given word counts using forward-backward."""
        forward = self._sweep(log_weights)
        backward = self._sweep(log_weights, direction=-1)
        log_marginals = forward[self._last]
        nonempty_counts = np.where(self._ends_text, 0, word_counts)
        piece_counts = np.zeros(len(log_weights))
        piece_counts[0] = word_counts[self._ends_text].sum()
        for edges in self._bands(direction=1):
            log_joint = (
                forward[edges.tail] + log_weights[edges.piece] + backward[edges.head]
            )
            edge_counts = (
                np.exp(log_joint - log_marginals[edges.word])
                * nonempty_counts[edges.word]
            )
            piece_counts += np.bincount(edges.piece, edge_counts, len(piece_counts))
        return piece_counts

    def _sweep(self, log_weights: np.ndarray, direction: int = 1) -> np.ndarray:
        """Run the forward (``direction=1``) or backward (``direction=-1``) pass.

        Return the log total weight of all paths to each vertex from its word's start (forward)
        or end (backward).
        """
        log_sums = np.full(self._last[-1] + 1, -np.inf)
        log_sums[self._first if direction > 0 else self._last] = 0.0
        for edges in self._bands(direction):
            source, target = (edges.tail, edges.head)[::direction]
            edge_weights = log_weights[edges.piece]
            for step in edges.steps[::direction]:
                np.logaddexp.at(
                    log_sums, target[step], log_sums[source[step]] + edge_weights[step]
                )
        return log_sums

    def _bands(self, direction: int) -> Iterator[_Edges]:
        for offset in self._band_starts[::direction]:
            yield self._edges(offset) if offset else self._first_band

    def _edges(self, band_start: int) -> _Edges:
        """Find the edges starting within a band of offsets by traversing the trie from each byte."""
        sizes = np.clip(np.diff(self._bounds) - band_start, 0, _OFFSETS_PER_BAND)
        word_ids = get_parent_indices(lengths_to_offsets(sizes))
        starts = concat_ranges(self._bounds[:-1] + band_start, sizes)
        remaining_bytes = self._bounds[1:][word_ids] - starts
        start_indices = np.arange(len(starts))
        nodes = np.zeros(len(starts), np.int64)
        matches = []
        for length in count(1):
            next_bytes = self._data[starts[start_indices] + length - 1]
            nodes = self._trie.steps.get_indexer(256 * nodes + next_bytes) + 1
            start_indices = start_indices[nodes > 0]
            nodes = nodes[nodes > 0]
            piece_ids = self._trie.piece[nodes]
            matched = np.flatnonzero(piece_ids >= 0)
            matches.append(
                (
                    start_indices[matched],
                    piece_ids[matched],
                    np.full(len(matched), length),
                )
            )
            can_extend = remaining_bytes[start_indices] > length
            start_indices = start_indices[can_extend]
            nodes = nodes[can_extend]
            if not len(start_indices):
                break

        start_indices, piece_ids, length = map(np.concatenate, zip(*matches))
        offsets = concat_ranges(0, sizes).astype(np.uint16)[start_indices]
        order = np.argsort(offsets, kind="stable")
        steps = [
            slice(*bounds)
            for bounds in pairwise(find_run_offsets(offsets[order]).tolist())
        ]
        tails = (starts + word_ids)[start_indices[order]]
        return _Edges(
            word_ids[start_indices[order]],
            piece_ids[order],
            tails,
            tails + length[order],
            steps,
        )
