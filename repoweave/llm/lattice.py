"""Subword segmentation lattices and the forward-backward algorithm over them."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from repoweave.llm.batches import flatten_text_bytes

_DEAD, _ROOT = 0, 1


class PieceTrie:
    """Byte-level trie of vocabulary pieces, stored as a transition table. Every single byte must be a piece."""

    def __init__(self, pieces: Sequence[bytes]):
        nodes = {b"": _ROOT}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes) + 1)
        transitions = (
            (nodes[prefix[:-1]], prefix[-1], node)
            for prefix, node in nodes.items()
            if prefix
        )
        parents, last_bytes, children = zip(*transitions)
        self.next = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        self.next[parents, last_bytes] = children
        self.piece = np.full(len(nodes) + 1, -1, np.int32)
        self.piece[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))


class Lattice:
    """Segmentation lattice for a batch of words, with a node per byte boundary and an edge per matching piece."""

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = flatten_text_bytes(words)
        byte_to_word = np.repeat(np.arange(len(words)), np.diff(offsets))
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))
        self._nodes = len(data) + len(words)

        starts, stops, piece_ids = map(
            np.concatenate,
            zip(*_iter_piece_matches(data, offsets[1:][byte_to_word], trie)),
        )
        edge_to_word = byte_to_word[starts]
        # Edges with the same length and the same end offset within their words never share a node, so
        # each such run can be processed in one vectorised step. Runs are sorted by end offset.
        max_length = int((stops - starts).max())
        sort_keys = (stops - offsets[edge_to_word]) * max_length + stops - starts
        order = sort_keys.astype(np.min_scalar_type(sort_keys.max())).argsort(
            kind="stable"
        )
        self._word = edge_to_word[order]
        self._piece = piece_ids[order]
        self._from, self._to = starts[order] + self._word, stops[order] + self._word
        run_boundaries = np.flatnonzero(np.diff(sort_keys[order])) + 1
        self._runs = [
            slice(*run) for run in pairwise([0, *run_boundaries.tolist(), len(order)])
        ]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over all segmentations, per column of ``log_probs``."""
        return self._sweep(log_probs, self._first, self._from, self._to, self._runs)[
            self._last
        ]

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting every segmentation by its posterior probability."""
        forward = self._sweep(log_probs, self._first, self._from, self._to, self._runs)
        backward = self._sweep(
            log_probs, self._last, self._to, self._from, self._runs[::-1]
        )
        log_posteriors = (
            forward[self._from]
            + log_probs[self._piece]
            + backward[self._to]
            - forward[self._last][self._word]
        )
        return np.bincount(
            self._piece,
            np.exp(log_posteriors) * word_counts[self._word],
            len(log_probs),
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        runs: list[slice],
    ) -> np.ndarray:
        node_scores = np.full((self._nodes, *log_probs.shape[1:]), -np.inf)
        node_scores[start_nodes] = 0
        for run in runs:
            incoming_scores = node_scores.take(sources[run], axis=0) + log_probs.take(
                self._piece[run], axis=0
            )
            node_scores[targets[run]] = np.logaddexp(
                node_scores.take(targets[run], axis=0), incoming_scores
            )
        return node_scores


def _iter_piece_matches(
    data: np.ndarray, word_ends: np.ndarray, trie: PieceTrie
) -> Iterator[tuple[np.ndarray, ...]]:
    """Walk the trie from every byte, yielding the starts, stops and piece ids of matches by increasing length."""
    starts = np.arange(len(data))
    nodes = np.full(len(data), _ROOT)
    length = 0
    while len(starts):
        nodes = trie.next[nodes, data[starts + length]]
        length += 1
        piece_ids = trie.piece.take(nodes)
        matches = np.flatnonzero(piece_ids >= 0)
        yield starts[matches], starts[matches] + length, piece_ids[matches]
        active = np.flatnonzero(
            (nodes != _DEAD) & (starts + length < word_ends[starts])
        )
        starts, nodes = starts[active], nodes[active]
