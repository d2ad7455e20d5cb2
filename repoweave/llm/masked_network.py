"""A small NumPy neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated and passed through one hidden layer. The output is a class-factored
softmax: the first level picks one of ``classes`` token classes and the second picks a token within it. This is
exactly normalised, and its cost scales with the square root of the vocabulary size. Frequent tokens are in
small classes, so the second softmax is very cheap for most words (Mikolov et al., 2011).
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from repoweave.llm.batches import sizes_to_offsets
from repoweave.llm.exponentials import (
    Exponential,
    exp_in_place,
    select_exp_implementation,
)


class LayerParameters(NamedTuple):
    """Per-layer views into a flat parameter vector."""

    embeddings: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    members: np.ndarray


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions.

    Token ids are ordered by descending frequency, and each class is a contiguous range of ids.
    The id ``tokens`` is reserved for padding both ends of a text.
    """

    radius: int = 2
    embedding: int = 8
    hidden: int = 24
    classes: int = 64

    @property
    def tokens(self) -> int:
        """The vocabulary size, excluding the padding token."""
        return self.classes**2

    @property
    def class_starts(self) -> np.ndarray:
        """The first token id of each class, followed by ``tokens``. Class sizes grow steeply from 1 as frequency falls."""
        class_ids = np.arange(self.classes + 1)
        return class_ids + np.rint(
            (self.tokens - self.classes) * (class_ids / self.classes) ** 5
        ).astype(int)

    @property
    def size(self) -> int:
        """The number of parameters."""
        return sum(map(math.prod, self._dimensions()))

    def layers(self, flat_params: np.ndarray) -> LayerParameters:
        """Split a flat parameter vector into per-layer views."""
        parts = np.split(
            flat_params,
            sizes_to_offsets(list(map(math.prod, self._dimensions())))[1:-1],
        )
        return LayerParameters(
            *(
                part.reshape(dimensions)
                for part, dimensions in zip(parts, self._dimensions())
            )
        )

    def _dimensions(self) -> list[tuple[int, ...]]:
        return [
            (self.tokens + 1, self.embedding),
            (2 * self.radius * self.embedding, self.hidden),
            (self.hidden, self.classes),
            (self.tokens, self.hidden),
        ]


class _RaggedSoftmax(NamedTuple):
    """Flattened variable-length rows of unnormalised probabilities, with row offsets and each row's target index."""

    odds: np.ndarray
    offsets: np.ndarray
    truths: np.ndarray

    def log_probs(self) -> np.ndarray:
        starts = self.offsets[:-1]
        return np.log(
            self.odds[starts + self.truths] / np.add.reduceat(self.odds, starts)
        )

    def turn_into_errors(self) -> None:
        """Overwrite ``odds`` with the cross-entropy gradient: the probabilities minus the one-hot targets."""
        values, starts = self.odds, self.offsets[:-1]
        values *= np.repeat(1 / np.add.reduceat(values, starts), np.diff(self.offsets))
        values[starts + self.truths] -= 1


class _ForwardPass(NamedTuple):
    """Forward pass intermediates, with rows sorted by class. ``blocks`` holds per-class views of ``members.odds``."""

    order: np.ndarray
    runs: list[slice]
    neighbours: np.ndarray
    inputs: np.ndarray
    hidden: np.ndarray
    classes: np.ndarray
    class_odds: np.ndarray
    members: _RaggedSoftmax
    blocks: list[np.ndarray]


class MaskedNetwork:
    """A masked-token model with its own copy of the parameters. ``token_ids`` inputs must be padded at both ends."""

    def __init__(self, shape: NetworkShape, parameters: np.ndarray):
        self.shape = shape
        self.parameters = parameters.astype(np.float32)
        self._layers = shape.layers(self.parameters)
        self._reach = np.delete(
            np.arange(-shape.radius, shape.radius + 1), shape.radius
        )
        self._starts = shape.class_starts
        self._sizes = np.diff(shape.class_starts)
        self._class_of = np.repeat(
            np.arange(shape.classes, dtype=np.uint16), self._sizes
        )
        self._spans = [slice(*span) for span in pairwise(self._starts.tolist())]
        self._member_weights = [self._layers.members[span] for span in self._spans]
        self._ones = np.ones(shape.classes, np.float32)
        self._embedding_cells = np.arange(self._layers.embeddings.size).reshape(
            -1, shape.embedding
        )

    @classmethod
    def from_counts(
        cls, shape: NetworkShape, counts: np.ndarray, seed: int
    ) -> "MaskedNetwork":
        """Initialise a network that ignores context and predicts the unigram distribution. ``counts`` must be positive."""
        network = cls(shape, np.zeros(shape.size))
        rng = np.random.default_rng(seed)
        layers = network._layers
        class_counts = np.add.reduceat(counts, shape.class_starts[:-1])
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        layers.hidden[:] = rng.normal(
            0, len(layers.hidden) ** -0.5, layers.hidden.shape
        )
        layers.classes[0] = np.log(class_counts / counts.sum())
        layers.members[:, 0] = np.log(counts / class_counts[network._class_of])
        return network

    def log_probs(self, token_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the log-probability of the token at each position, given only its context."""
        forward = self._forward(
            token_ids, positions, select_exp_implementation(exp_in_place)
        )
        rows = np.arange(len(positions))
        result = np.zeros(len(positions))
        class_probs = forward.class_odds[rows, forward.classes] / (
            forward.class_odds @ self._ones
        )
        result[forward.order] = np.log(class_probs) + forward.members.log_probs()
        return result

    def gradient(
        self,
        token_ids: np.ndarray,
        positions: np.ndarray,
        exp: Exponential = exp_in_place,
    ) -> np.ndarray:
        """Return the gradient of the summed negative log-likelihood. Its accuracy depends on that of ``exp``."""
        forward = self._forward(token_ids, positions, exp)
        rows = np.arange(len(positions))
        layers = self._layers
        class_errors = forward.class_odds
        class_errors *= (1 / (class_errors @ self._ones))[:, None]
        class_errors[rows, forward.classes] -= 1
        forward.members.turn_into_errors()

        gradient = np.zeros_like(self.parameters)
        layer_grads = self.shape.layers(gradient)
        layer_grads.classes[:] = forward.hidden.T @ class_errors
        hidden_grad = np.empty_like(forward.hidden)
        for row_slice, errors, weights, token_slice in zip(
            forward.runs, forward.blocks, self._member_weights, self._spans
        ):
            errors.T.dot(forward.hidden[row_slice], layer_grads.members[token_slice])
            errors.dot(weights, hidden_grad[row_slice])
        hidden_grad += class_errors @ layers.classes.T
        hidden_grad *= 1 - forward.hidden**2
        layer_grads.hidden[:] = forward.inputs.T @ hidden_grad
        embedding_indexes = self._embedding_cells.take(forward.neighbours, axis=0)
        np.add.at(
            layer_grads.embeddings.reshape(-1),
            embedding_indexes.ravel(),
            (hidden_grad @ layers.hidden.T).ravel(),
        )
        return gradient

    def _forward(
        self, token_ids: np.ndarray, positions: np.ndarray, exp: Exponential
    ) -> _ForwardPass:
        layers = self._layers
        order = self._class_of[token_ids[positions]].argsort(kind="stable")
        targets = token_ids[positions[order]]
        classes = self._class_of[targets].astype(np.intp)
        row_slices = [
            slice(*bounds)
            for bounds in pairwise(sizes_to_offsets(np.bincount(classes)).tolist())
        ]
        context_ids = token_ids.take(positions[order, None] + self._reach).astype(
            np.intp
        )
        inputs = layers.embeddings.take(context_ids, axis=0).reshape(len(positions), -1)
        hidden = np.tanh(inputs @ layers.hidden)
        # Fix the first hidden unit at 1 so that it acts as the bias term for both output layers.
        hidden[:, 0] = 1
        offsets = sizes_to_offsets(self._sizes[classes])
        logits = np.empty(offsets[-1], np.float32)
        block_bounds = pairwise(
            offsets[[0, *(row_slice.stop for row_slice in row_slices)]].tolist()
        )
        blocks = [
            logits[start:stop].reshape(-1, size)
            for (start, stop), size in zip(block_bounds, self._sizes.tolist())
        ]
        for row_slice, weights, block in zip(row_slices, self._member_weights, blocks):
            hidden[row_slice].dot(weights.T, block)
        member_softmax = _RaggedSoftmax(
            exp(logits), offsets, targets - self._starts[classes]
        )
        return _ForwardPass(
            order,
            row_slices,
            context_ids,
            inputs,
            hidden,
            classes,
            exp(hidden @ layers.classes),
            member_softmax,
            blocks,
        )
