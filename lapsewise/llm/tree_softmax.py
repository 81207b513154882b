"""Hierarchical softmax over all token ids, used as the language model's output layer.

A flat softmax would cost a thousand times as much as the rest of the model. Instead, the token ids
are the leaves of a Huffman tree, and each internal node has a learned weight matrix that maps the
hidden state to logits for its branches. A token's probability is the product of the branch
probabilities along its path, which is about two steps long on average.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

SMOOTHING = 0.1

# Exponents are clipped to this magnitude so that every softmax weight stays finite and positive.
EXPONENT_LIMIT = 30.0

# Branch decisions per block, chosen so that a block's logits fit in the CPU cache.
BLOCK_CHOICES = 3072


def bounded_exp(exponents: np.ndarray) -> np.ndarray:
    """Clip and exponentiate in place. Checking min and max first is faster than always clipping."""
    if exponents.min() < -EXPONENT_LIMIT or exponents.max() > EXPONENT_LIMIT:
        exponents.clip(-EXPONENT_LIMIT, EXPONENT_LIMIT, out=exponents)
    return np.exp(exponents, out=exponents)


class _ChoiceBlock(NamedTuple):
    """A slice (``choices``) of branch decisions, each with one row in ``states`` and ``odds``.

    ``odds`` holds the exponentiated logits and ``totals`` their row sums. ``runs`` pairs each node
    with the slice of rows evaluated at that node. ``chosen`` is the index of each row's target
    branch in the flattened ``odds``.
    """

    choices: slice
    runs: list[tuple[int, slice]]
    states: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    chosen: np.ndarray


@dataclass(frozen=True, eq=False)
class IdTree:
    """A Huffman tree over token ids.

    ``paths[level, id]`` is ``node * n_branches + branch``, or -1 past the id's leaf. One extra id
    is reserved for padding and has no path. ``log_shares`` holds the log of each branch's fraction
    of its node's count.
    """

    paths: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray, n_branches: int) -> "IdTree":
        """Build the tree from token counts. Spare branches in one node lead to dummy leaves."""
        n_leaves = len(counts) + (1 - len(counts)) % (n_branches - 1)
        weights = np.pad(counts + SMOOTHING, (0, n_leaves - len(counts))).tolist()
        heap = sorted(zip(weights, range(n_leaves)))
        children = []
        while len(heap) > 1:
            children.append([heapq.heappop(heap)[1] for _ in range(n_branches)])
            weights.append(sum(weights[child] for child in children[-1]))
            heapq.heappush(heap, (weights[-1], len(weights) - 1))

        node_paths = {len(weights) - 1: ()}
        for node in reversed(range(len(children))):
            for branch, child in enumerate(children[node]):
                node_paths[child] = (
                    *node_paths[n_leaves + node],
                    node * n_branches + branch,
                )
        paths = np.full(
            (max(map(len, node_paths.values())), len(counts) + 1), -1, np.int32
        )
        for leaf in range(len(counts)):
            paths[: len(node_paths[leaf]), leaf] = node_paths[leaf]
        branch_priors = (
            np.take(weights, children) / np.array(weights[n_leaves:])[:, None]
        )
        return cls(paths, np.log(np.maximum(branch_priors, np.exp(-EXPONENT_LIMIT))))

    @property
    def padding(self) -> int:
        return self.paths.shape[1] - 1

    def log_probabilities(
        self, node_weights: np.ndarray, states: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return each token's natural log probability given its hidden state, or 0 for padding."""
        rows_by_level, steps = self._choices(token_ids)
        row_indices = np.concatenate(rows_by_level)
        blocks = _blocks(node_weights, states, row_indices, steps)
        branch_probs = np.concatenate(
            [block.odds.take(block.chosen) / block.totals for block in blocks]
        )
        return np.bincount(row_indices, np.log(branch_probs), len(token_ids))

    def gradients(
        self, node_weights: np.ndarray, states: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the loss gradient w.r.t. states, the visited nodes, and their weight gradients."""
        rows_by_level, steps = self._choices(token_ids)
        step_grads = np.empty((len(steps), states.shape[1]), states.dtype)
        node_grads = {}
        for block in _blocks(
            node_weights, states, np.concatenate(rows_by_level), steps
        ):
            logit_grads = block.odds
            block_state_grads = step_grads[block.choices]
            logit_grads.ravel()[block.chosen] -= block.totals
            logit_grads *= (1 / block.totals)[:, None]
            for node, run in block.runs:
                logit_grads[run].dot(
                    node_weights[node].T.copy(), block_state_grads[run]
                )
                weight_grad = block.states[run].T.dot(logit_grads[run])
                node_grads[node] = (
                    node_grads[node] + weight_grad
                    if node in node_grads
                    else weight_grad
                )

        state_grads = np.zeros_like(states)
        for row_indices in rows_by_level:
            level_grads = step_grads[: len(row_indices)]
            step_grads = step_grads[len(row_indices) :]
            level_grads += state_grads.take(row_indices, axis=0)
            as_records(state_grads)[row_indices] = as_records(level_grads)
        return state_grads, np.array([*node_grads]), np.array([*node_grads.values()])

    @cached_property
    def _leaf_ranks(self) -> np.ndarray:
        """Each token id's rank in depth-first order, which keeps every subtree contiguous."""
        return np.argsort(np.lexsort(self.paths[::-1])).astype(
            np.min_scalar_type(self.padding)
        )

    def _choices(self, token_ids: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the rows that reach each level, grouped by node, and their concatenated steps."""
        row_indices = np.argsort(self._leaf_ranks.take(token_ids), kind="stable")
        token_ids = token_ids.take(row_indices)
        rows_by_level = []
        steps = []
        for steps_by_id in self.paths:
            level_steps = steps_by_id.take(token_ids)
            is_active = level_steps >= 0
            row_indices = row_indices[is_active]
            token_ids = token_ids[is_active]
            if not len(token_ids):
                break
            rows_by_level.append(row_indices)
            steps.append(level_steps[is_active])
        return rows_by_level, np.concatenate(steps)


def _blocks(
    node_weights: np.ndarray,
    states: np.ndarray,
    row_indices: np.ndarray,
    steps: np.ndarray,
) -> Iterator[_ChoiceBlock]:
    """Yield the steps' exponentiated logits in blocks. Each overwrites the previous ``odds``."""
    n_branches = node_weights.shape[2]
    buffer = np.empty((BLOCK_CHOICES, n_branches), states.dtype)
    ones = np.ones(n_branches, states.dtype)
    row_starts = np.arange(0, buffer.size, n_branches)
    all_nodes = steps // n_branches
    branches = steps - all_nodes * n_branches
    for block_start in range(0, len(steps), BLOCK_CHOICES):
        block_slice = slice(block_start, block_start + BLOCK_CHOICES)
        nodes, block_states = all_nodes[block_slice], states.take(
            row_indices[block_slice], axis=0
        )
        run_offsets = [
            0,
            *((nodes[1:] != nodes[:-1]).nonzero()[0] + 1).tolist(),
            len(nodes),
        ]
        runs = [
            (nodes.item(start), slice(start, end))
            for start, end in pairwise(run_offsets)
        ]
        logits = buffer[: len(nodes)]
        target_indices = row_starts[: len(nodes)] + branches[block_slice]
        for node, run in runs:
            block_states[run].dot(node_weights[node], logits[run])
        yield _ChoiceBlock(
            block_slice,
            runs,
            block_states,
            logits,
            bounded_exp(logits).dot(ones),
            target_indices,
        )


def as_records(array: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, which NumPy scatters much faster than short rows."""
    return array.reshape(len(array), -1).view(f"V{array[0].nbytes}").ravel()
