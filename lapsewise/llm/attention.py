"""A single-layer causal self-attention model for next-token prediction.

It is small enough to train on, and to score, every token of a corpus on CPUs. With a single
head, the key matrix can be folded into the query matrix and the value matrix into the output
matrix without loss, so the embeddings themselves serve as keys and values.
"""

from dataclasses import dataclass
from functools import partial
from math import prod
from typing import NamedTuple

import numpy as np

from lapsewise.llm.batches import lengths_to_offsets, concat_ranges
from lapsewise.llm.tree_softmax import IdTree, as_records, bounded_exp

WINDOWS_PER_BATCH = 640
LEARNING_RATE = 0.3

_INIT_SCALE = 0.3


@dataclass(frozen=True)
class Architecture:
    """Model dimensions.

    Each window predicts ``stride`` tokens and attends to ``overlap`` more from the previous window.
    """

    width: int = 8
    stride: int = 12
    overlap: int = 4
    n_branches: int = 32

    @property
    def context(self) -> int:
        return self.overlap + self.stride

    def windows(
        self, token_ids: np.ndarray, offsets: np.ndarray, padding_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows of ``context + 1`` token ids and each text's window offsets.

        The last ``stride`` ids of a window are its targets, and every id is a target exactly once.
        Texts are padded with ``padding_id`` on both sides, so no window crosses a text boundary.
        """
        lengths = np.diff(offsets)
        left_pad = self.overlap + 1
        n_windows = -(-lengths // self.stride)
        starts = lengths_to_offsets(left_pad + n_windows * self.stride)
        padded = np.full(starts[-1], padding_id, np.int32)
        padded[concat_ranges(starts[:-1] + left_pad, lengths)] = token_ids
        rows = np.lib.stride_tricks.sliding_window_view(padded, self.context + 1)
        return rows[
            concat_ranges(starts[:-1], n_windows, self.stride)
        ], lengths_to_offsets(n_windows)


class Weights(NamedTuple):
    """Model weights. ``position`` is an attention score bias per target and window position.

    A position's hidden state is its own embedding plus the attention-weighted mean of the
    embeddings, projected by ``from_context``. The last element of the state is then set to 1, so
    the last row of each of the tree's ``output`` matrices is a bias.
    """

    embedding: np.ndarray
    output: np.ndarray
    position: np.ndarray
    query: np.ndarray
    from_context: np.ndarray


class _ForwardPass(NamedTuple):
    """Activations from the forward pass.

    ``queries`` and ``context`` have one column per target because NumPy is slow on short rows.
    ``attention`` is unnormalised; ``scale`` is the reciprocal of its row sums.
    """

    keys: np.ndarray
    own: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    scale: np.ndarray
    context: np.ndarray
    states: np.ndarray
    targets: np.ndarray


class Attention:
    """Attention layer over a tree's vocabulary. All its ``weights`` are views of ``parameters``.

    Before training, it predicts the unigram distribution given by the tree's counts.
    """

    def __init__(
        self,
        architecture: Architecture,
        tree: IdTree,
        parameters: np.ndarray | None = None,
    ):
        self.shape, self.tree = architecture, tree
        weight_shapes = Weights(
            embedding=(tree.padding + 1, architecture.width),
            output=(len(tree.log_shares), architecture.width, architecture.n_branches),
            position=(architecture.stride, architecture.context),
            query=(architecture.width, architecture.width),
            from_context=(architecture.width, architecture.width),
        )
        *split_points, n_parameters = np.cumsum(
            [prod(shape) for shape in weight_shapes]
        )
        needs_init = parameters is None
        if needs_init:
            samples = np.random.default_rng(0).standard_normal(n_parameters, np.float32)
            parameters = _INIT_SCALE * samples
        self.parameters = parameters
        self.weights = Weights(
            *map(np.reshape, np.split(parameters, split_points), weight_shapes)
        )
        if needs_init:
            self.weights.output[:] = 0
            self.weights.output[:, -1] = tree.log_shares
        self._is_visible = np.tri(
            architecture.stride,
            architecture.context,
            architecture.overlap,
            parameters.dtype,
        )
        self._ones = np.ones(architecture.context, parameters.dtype)

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each window's targets, or 0 for padding."""
        log_probs = []
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            forward = self._forward(windows[start : start + WINDOWS_PER_BATCH])
            log_probs.append(
                self.tree.log_probabilities(
                    self.weights.output, forward.states, forward.targets
                )
            )
        return np.concatenate(log_probs).reshape(len(windows), -1)

    def learn(self, windows: np.ndarray, squared_grad_sums: np.ndarray) -> None:
        """Train on the windows with Adagrad, updating the weights and accumulators in place."""
        accumulators = Attention(self.shape, self.tree, squared_grad_sums).weights
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            sparse_rows, gradients = self.gradients(
                windows[start : start + WINDOWS_PER_BATCH]
            )
            for rows, *tables, gradient in zip(
                sparse_rows, self.weights, accumulators, gradients
            ):
                gathered = [table.take(rows, axis=0) for table in tables]
                _adagrad_step(*gathered, gradient)
                for table, updated in zip(tables, gathered):
                    as_records(table)[rows] = as_records(updated)
            for dense_args in list(zip(self.weights, accumulators, gradients))[
                len(sparse_rows) :
            ]:
                _adagrad_step(*dense_args)

    def gradients(
        self, windows: np.ndarray
    ) -> tuple[tuple[np.ndarray, np.ndarray], Weights]:
        """Return the token ids and tree nodes used by the windows, and the loss gradients.

        The ``embedding`` and ``output`` gradients are sparse: they only have rows for these ids
        and nodes.
        """
        weights = self.weights
        shape = self.shape
        forward = self._forward(windows)
        grad_state, nodes, grad_node = self.tree.gradients(
            weights.output, forward.states, forward.targets
        )
        grad_state = grad_state.T.copy()
        grad_state[-1] = 0

        by_window = partial(_reshape_by_window, n_windows=len(windows))
        grad_context = weights.from_context @ grad_state * forward.scale
        grad_score = by_window(grad_context).mT @ forward.keys.mT
        grad_score -= (
            (grad_context * forward.context).sum(axis=0).reshape(len(windows), -1, 1)
        )
        grad_score *= forward.attention
        grad_query = np.empty_like(forward.queries)
        np.matmul(forward.keys.mT, grad_score.mT, out=by_window(grad_query))
        grad_key, grad_value = np.empty(
            (2, shape.width, windows[:, 1:].size), forward.own.dtype
        )
        np.matmul(by_window(forward.queries), grad_score, out=by_window(grad_key))
        np.matmul(by_window(grad_context), forward.attention, out=by_window(grad_value))
        grad_input = grad_key + grad_value
        grad_residual = weights.query.T @ grad_query + grad_state
        by_window(grad_input)[..., shape.overlap :] += by_window(grad_residual)

        input_ids = windows[:, :-1].astype(np.intp).ravel()
        is_used = np.zeros(len(weights.embedding), bool)
        is_used[input_ids] = True
        used_ids = np.flatnonzero(is_used)
        id_to_row = np.empty(len(is_used), np.intp)
        id_to_row[used_ids] = np.arange(len(used_ids))
        rows = id_to_row.take(input_ids)
        grad_embedding = np.array(
            [np.bincount(rows, component) for component in grad_input]
        )
        return (used_ids, nodes), Weights(
            embedding=grad_embedding.T.astype(grad_input.dtype, order="C"),
            output=grad_node,
            position=grad_score.sum(axis=0),
            query=grad_query @ forward.own,
            from_context=forward.context @ grad_state.T,
        )

    def _forward(self, windows: np.ndarray) -> _ForwardPass:
        weights, shape = self.weights, self.shape
        keys = weights.embedding.take(windows[:, :-1], axis=0)
        residual = keys[:, shape.overlap :].reshape(-1, shape.width)
        queries = weights.query @ residual.T

        attention = bounded_exp(_reshape_by_window(queries, len(windows)).mT @ keys.mT)
        attention *= bounded_exp(weights.position.copy()) * self._is_visible
        scale = 1 / (attention.reshape(-1, shape.context) @ self._ones)
        context = np.empty_like(queries)
        np.matmul(keys.mT, attention.mT, out=_reshape_by_window(context, len(windows)))
        context *= scale

        states = context.T @ weights.from_context
        states += residual
        states[:, -1] = 1
        targets = windows[:, -shape.stride :].astype(np.intp).ravel()
        return _ForwardPass(
            keys, residual, queries, attention, scale, context, states, targets
        )


def _reshape_by_window(columns: np.ndarray, n_windows: int) -> np.ndarray:
    """View a matrix with one column per position as a stack of per-window matrices."""
    return columns.reshape(len(columns), n_windows, -1).swapaxes(0, 1)


def _adagrad_step(
    weights: np.ndarray, squared_grad_sums: np.ndarray, gradients: np.ndarray
) -> None:
    squared_grad_sums += gradients * gradients
    weights -= LEARNING_RATE * gradients / np.sqrt(1 + squared_grad_sums)
