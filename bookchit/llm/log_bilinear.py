"""A hierarchical log-bilinear language model (Mnih and Hinton, 2008), trained by noise-contrastive estimation (NCE).

The embeddings of the preceding words are projected linearly to a predicted vector. Each node of the vocabulary tree has
a target embedding, and its score is the dot product of the two, plus the log of its frequency relative to its parent. A
word's probability is the product, along its path, of a softmax over each node and its siblings.

Training avoids the softmax (Mnih and Teh, 2012): at each level it discriminates the true node from siblings sampled as
noise, and updates only the embeddings involved.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bookchit.llm.word_tree import LEVELS, Tokens

NOISE_SAMPLES = 1
_SLOTS_PER_CHILD = 4
_TOKENS_PER_MATMUL = 2048
_MAX_SAFE_LOG = 80
# AdaGrad learning rates (maximum step per row) and initial accumulators for the input, mixing and target weights.
_RATES, _PRIORS = (1.0, 0.2, 0.5), (1.0, 1.0, 3.0)


class NodeStatistics:
    """Per-node statistics derived from leaf counts. Nodes are indexed in level order, excluding the root.

    ``shares`` holds a node's relative frequency within its sibling group, ``odds`` its log odds of being a true rather
    than a noise sample, and ``uses`` its expected number of occurrences as either per token.
    """

    def __init__(self, leaf_counts: np.ndarray, fan_out: int):
        self.fan_out = fan_out
        powers = fan_out ** np.arange(LEVELS)
        self._paths = (
            np.arange(len(leaf_counts))[:, None] // powers[::-1] + np.cumsum(powers) - 1
        ).astype(np.int32)
        node_counts = np.concatenate(
            [
                leaf_counts.reshape(-1, leaves_per_node).sum(axis=1)
                for leaves_per_node in powers[::-1]
            ]
        )
        sibling_counts = node_counts.reshape(-1, fan_out)
        shares = sibling_counts / np.maximum(
            sibling_counts.sum(axis=1, keepdims=True), 1
        )
        # Build a noise sampling table per sibling group: one slot per child, with the rest allocated by frequency.
        slot_counts = 1 + (shares * fan_out * (_SLOTS_PER_CHILD - 1)).astype(np.int64)
        slot_counts[
            np.arange(len(slot_counts)), shares.argmax(axis=1)
        ] += fan_out * _SLOTS_PER_CHILD - slot_counts.sum(axis=1)
        children = np.arange(fan_out, dtype=np.min_scalar_type(fan_out))
        self._slots = np.repeat(
            np.tile(children, len(slot_counts)), slot_counts.ravel()
        )
        expected_noise = NOISE_SAMPLES * slot_counts / (fan_out * _SLOTS_PER_CHILD)
        self.shares = shares.astype(np.float32).ravel()
        with np.errstate(divide="ignore"):
            self.odds = np.log(shares / expected_noise).astype(np.float32).ravel()
        usage_counts = sibling_counts + expected_noise * sibling_counts.sum(
            axis=1, keepdims=True
        )
        self.uses = (usage_counts / leaf_counts.sum()).astype(np.float32).ravel()

    def paths(self, leaves: np.ndarray) -> np.ndarray:
        """Return the nodes on the path to each leaf, with one row per tree level."""
        return np.ascontiguousarray(self._paths.take(leaves, axis=0).T)

    def contrasts(self, leaves: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the rows of :meth:`paths`, followed by ``NOISE_SAMPLES`` samples from each node's sibling group."""
        paths = self.paths(leaves)
        first_siblings = np.tile(
            paths // self.fan_out * self.fan_out, (NOISE_SAMPLES, 1)
        )
        slots = rng.integers(
            self.fan_out * _SLOTS_PER_CHILD, size=first_siblings.shape, dtype=np.uint16
        )
        return np.vstack(
            [
                paths,
                first_siblings
                + self._slots.take(first_siblings * _SLOTS_PER_CHILD + slots),
            ],
            dtype=np.intp,
        )


class LogBilinear(NamedTuple):
    """Weight matrices of equal width: input embeddings, a square block per context position, and target embeddings."""

    inputs: np.ndarray
    mixing: np.ndarray
    targets: np.ndarray

    @classmethod
    def initial(
        cls, n_inputs: int, n_nodes: int, context_size: int, embedding_dim: int
    ) -> "LogBilinear":
        """Initialise the weights so that the model is equivalent to a unigram model."""
        inputs = np.random.default_rng(0).standard_normal(
            (n_inputs, embedding_dim), np.float32
        ) * np.float32(0.1)
        mixing = np.vstack(
            [
                np.eye(embedding_dim, dtype=np.float32) / distance**0.5
                for distance in range(context_size, 0, -1)
            ]
        )
        return cls(inputs, mixing / 2, np.zeros((n_nodes, embedding_dim), np.float32))

    @property
    def context(self) -> int:
        """The context window size in tokens."""
        return len(self.mixing) // self.mixing.shape[1]

    def moved_by(self, delta: np.ndarray) -> "LogBilinear":
        """Return a new model with ``delta``, the vertically stacked updates of the three weight matrices, added."""
        updates = np.split(delta, np.cumsum([len(self.inputs), len(self.mixing)]))
        return LogBilinear(*map(np.add, self, updates))

    def log10_probabilities(
        self, tokens: Tokens, node_stats: NodeStatistics
    ) -> np.ndarray:
        """Return the normalised log10 probability of each leaf. Tokens under the same node share a matrix multiply."""
        parents = tokens.leaves // node_stats.fan_out
        log_probs = np.empty(len(tokens.leaves))
        order = np.argsort(
            parents.astype(np.min_scalar_type(parents.max())), kind="stable"
        )
        contexts = sliding_window_view(tokens.inputs, self.context)
        for indices in np.split(
            order, range(_TOKENS_PER_MATMUL, len(order), _TOKENS_PER_MATMUL)
        ):
            windows = self.inputs.take(
                contexts[tokens.places[indices] - self.context], axis=0
            ).reshape(len(indices), -1)
            log_probs[indices] = self._log_along(
                node_stats.paths(tokens.leaves[indices]),
                windows @ self.mixing,
                node_stats,
            )
        return log_probs / np.log(10)

    def slopes(
        self, tokens: Tokens, samples: np.ndarray, node_stats: NodeStatistics
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Compute the gradient of the NCE log likelihood for the true and noise nodes in ``samples``.

        Returns the affected row indices and their gradients for each weight matrix.
        """
        windows = _windows(self.inputs.take(tokens.inputs, axis=0), self.context)
        predicted = (windows @ self.mixing).take(tokens.places - self.context, axis=0)
        targets = self.targets.take(samples, axis=0)
        scores = np.einsum("ctf,tf->ct", targets, predicted) + node_stats.odds.take(
            samples
        )
        signs = np.where(np.arange(len(samples))[:, None] < LEVELS, 1, -1).astype(
            scores.dtype
        )
        errors = (signs - np.tanh(scores / 2)) / 2
        # Each position feeds the next few predictions, so backpropagate through the reversed, transposed blocks.
        predicted_grads = np.zeros(
            (len(tokens.inputs) + self.context - 1, predicted.shape[1]), predicted.dtype
        )
        predicted_grads[tokens.places - 1] = np.einsum("ct,ctf->tf", errors, targets)
        reversed_blocks = self.mixing.reshape(
            self.context, -1, predicted_grads.shape[1]
        )[::-1].transpose(0, 2, 1)
        return [
            _sum_gradients_by_row(
                tokens.inputs,
                _windows(predicted_grads, self.context)
                @ reversed_blocks.reshape(self.mixing.shape),
            ),
            (
                np.arange(len(self.mixing)),
                windows.T @ predicted_grads[self.context - 1 :][: len(windows)],
            ),
            _sum_gradients_by_row(
                samples.ravel(), np.einsum("ct,tf->ctf", errors, predicted)
            ),
        ]

    def _log_along(
        self, paths: np.ndarray, predicted: np.ndarray, node_stats: NodeStatistics
    ) -> np.ndarray:
        """Sum the log softmax probabilities along each of the sorted ``paths``."""
        fan_out = node_stats.fan_out
        true_scores = np.einsum(
            "ltf,tf->lt", self.targets.take(paths, axis=0), predicted
        )
        targets = self.targets.reshape(-1, fan_out, predicted.shape[1])
        shares = node_stats.shares.reshape(-1, fan_out)
        sums = np.empty_like(true_scores)
        with np.errstate(all="ignore"):
            for level, groups in enumerate(paths // fan_out):
                for start, end in pairwise(
                    [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(groups)]
                ):
                    scores = targets[group := groups[start]] @ predicted[start:end].T
                    sums[level, start:end] = shares[group] @ np.exp(scores, out=scores)
            log_sums = np.log(sums)
            # Overflow is rare, so fall back to the numerically stable log-sum-exp only where needed.
            for level, token in np.argwhere(~(np.abs(log_sums) < _MAX_SAFE_LOG)):
                group = paths[level, token] // fan_out
                scores = targets[group] @ predicted[token] + np.log(shares[group])
                log_sums[level, token] = np.logaddexp.reduce(scores)
        return (true_scores + np.log(node_stats.shares.take(paths)) - log_sums).sum(
            axis=0
        )


def _windows(rows: np.ndarray, window_size: int) -> np.ndarray:
    return np.ascontiguousarray(
        sliding_window_view(rows.ravel(), window_size * rows.shape[1])[:: rows.shape[1]]
    )


def _sum_gradients_by_row(
    rows: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum gradients by row index. ``np.add.at`` is fast only in 1-D, and twice as fast on pairs viewed as complex."""
    unique_rows, inverse = _factorize_rows(rows)
    pairs = gradients.reshape(len(rows), -1).view(
        np.result_type(gradients.dtype, np.complex64)
    )
    sums = np.zeros((len(unique_rows), pairs.shape[1]), pairs.dtype)
    for total, column in zip(sums.T, pairs.T, strict=True):
        np.add.at(total, inverse, column)
    return unique_rows, sums.view(gradients.dtype)


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique row indices and the inverse mapping, without sorting or hashing."""
    positions = np.arange(len(rows), dtype=np.int32)
    position_by_row = np.empty(rows.max() + 1, np.int32)
    position_by_row[rows] = positions
    unique_rows = rows.take(np.flatnonzero(position_by_row.take(rows) == positions))
    position_by_row[unique_rows] = positions[: len(unique_rows)]
    return unique_rows, position_by_row.take(rows).astype(np.intp)


class Trainer:
    """Trains a copy of a model with row-wise AdaGrad, which bounds the step size regardless of the input text."""

    def __init__(
        self, start: LogBilinear, node_stats: NodeStatistics, seed: tuple[int, ...]
    ):
        self._start = start
        self._network = LogBilinear(*(weights.copy() for weights in start))
        self._squares = [
            np.full(len(weights), prior, np.float32)
            for weights, prior in zip(start, _PRIORS, strict=True)
        ]
        self._branches = node_stats
        self._random = np.random.default_rng(seed)

    def learn(self, tokens: Tokens, lr_scale: float, batch_size: int) -> None:
        """Run one training pass over the tokens in mini-batches."""
        for offset in range(0, len(tokens.places), batch_size):
            batch = tokens.part(offset, offset + batch_size, self._network.context)
            gradients = self._network.slopes(
                batch,
                self._branches.contrasts(batch.leaves, self._random),
                self._branches,
            )
            for weights, accumulator, lr, (rows, grad) in zip(
                self._network, self._squares, _RATES, gradients, strict=True
            ):
                accumulator[rows] = sum_squares = accumulator.take(rows) + np.einsum(
                    "rf,rf->r", grad, grad
                )
                updated = weights.take(rows, axis=0) + np.einsum(
                    "rf,r->rf", grad, lr * lr_scale / np.sqrt(sum_squares)
                )
                _view_rows_as_void(weights).put(rows, _view_rows_as_void(updated))

    def change(self) -> np.ndarray:
        """Return the weight deltas from the starting model as a flat float16 array."""
        deltas = map(np.subtract, self._network, self._start)
        return np.concatenate([delta.astype(np.float16).ravel() for delta in deltas])


def _view_rows_as_void(matrix: np.ndarray) -> np.ndarray:
    return matrix.view(f"V{matrix.strides[0]}")
