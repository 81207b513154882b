"""NumPy routines that boosting tasks run on blocks of binned rows and their histograms.

A block is a tuple of bin indices (shape ``(n_features, n_rows)``), labels and current scores.
Deduplicated blocks have a fourth array with the number of original rows each row represents.
A tree is a ``NODE_DTYPE`` array in level order, with each right child directly after its sibling.
A histogram cell is a complex number holding the target sum (real part) and row count (imaginary
part), so that both accumulate in one pass.
"""

import gc
import math
import sys
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = tuple[np.ndarray, ...]

# Relative tolerance for treating gains as equal, since summation order affects rounding.
GAIN_TOLERANCE = 1e-9
# A joint histogram with more cells than this no longer fits in the CPU cache.
MAX_JOINT_CELLS = 2**16 - 1
# Deduplication is only worth the weighting overhead if at most this fraction of rows remains.
MAX_MERGED_SHARE = 0.9
# A worker's imported modules hold several times this many objects; a task creates far fewer.
MAX_COLLECTED_OBJECTS = 10_000

NODE_DTYPE = np.dtype(
    [
        ("left", "i4"),
        ("feature", "i4"),
        ("cut", "i4"),
        ("gain", "f8"),
        ("value", "f8"),
        ("n_rows", "i8"),
    ]
)


def freeze_imports() -> None:
    """Exclude a worker's imported modules from the garbage collection that runs after each task.

    Scanning them takes as long as a short task, and a fit runs thousands of short tasks.
    """
    if len(gc.get_objects()) > MAX_COLLECTED_OBJECTS:
        gc.collect()
        gc.freeze()


def make_leaf(cell: complex) -> tuple:
    """Build a leaf node from a histogram cell's target sum and row count."""
    return -1, -1, -1, -1.0, cell.real / cell.imag, int(cell.imag)


def build_block(
    values: np.ndarray, labels: np.ndarray, edges: Sequence[np.ndarray]
) -> Block:
    """Bin feature values into a block with zero scores. A value on an edge goes in the lower bin."""
    bins = [
        np.searchsorted(feature_edges, column)
        for feature_edges, column in zip(edges, values.T)
    ]
    if np.isin(labels, (-1, 0, 1)).all():
        labels = labels.astype(np.int8)
    return (
        np.array(bins, np.min_scalar_type(max(map(len, edges)))),
        labels,
        np.zeros(len(labels)),
    )


def merge_duplicate_rows(blocks: Sequence[Block]) -> Sequence[Block]:
    """Deduplicate rows of unscored blocks by bins and label, recording each row's count.

    No split can separate such rows. Blocks with too few duplicates are returned unchanged.
    """
    bins, labels = (np.hstack([block[i] for block in blocks]) for i in (0, 1))
    order = np.lexsort([labels, *bins])
    bins = bins.take(order, axis=1)
    labels = labels.take(order)
    differs_from_prev = (bins[:, 1:] != bins[:, :-1]).any(axis=0) | (
        labels[1:] != labels[:-1]
    )
    unique_idx = np.flatnonzero(np.append(True, differs_from_prev))
    if len(unique_idx) > MAX_MERGED_SHARE * len(labels):
        return blocks
    row_counts = np.diff(unique_idx, append=len(labels))
    n_blocks = math.ceil(len(blocks) * len(unique_idx) / len(labels))
    merged = []
    for row_idx, counts in zip(
        np.array_split(unique_idx, n_blocks), np.array_split(row_counts, n_blocks)
    ):
        counts = counts.astype(np.min_scalar_type(counts.max()))
        merged.append(
            (
                bins.take(row_idx, axis=1),
                labels.take(row_idx),
                np.zeros(len(row_idx)),
                counts,
            )
        )
    return merged


def lookup_leaf_values(
    tree: np.ndarray, node_values: np.ndarray, bins: np.ndarray, node_id: int = 0
) -> np.ndarray:
    """Route each row from ``node_id`` to a leaf and return that leaf's ``node_values`` entry."""
    left, feature, split_bin, *_ = tree.item(node_id)
    if left < 0:
        return node_values[node_id]
    left_values, right_values = (
        lookup_leaf_values(tree, node_values, bins, child) for child in (left, left + 1)
    )
    # A branchless XOR select is many times faster than ``np.where``.
    selected = np.multiply(
        (bins[feature] > split_bin).view(np.uint8),
        left_values ^ right_values,
        dtype=node_values.dtype,
    )
    selected ^= left_values
    return selected


def add_tree(tree: np.ndarray, weight: float, block: Block) -> Block:
    bins, labels, scores, *counts = block
    leaf_ids = lookup_leaf_values(
        tree, np.arange(len(tree), dtype=np.min_scalar_type(len(tree))), bins
    )
    return bins, labels, scores + (tree["value"] * weight).take(leaf_ids), *counts


def targets(loss: str | None, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Return the next tree's targets: the negative gradient, or the labels if ``loss`` is None."""
    if loss == "logistic":
        return 4.0 * labels / (1.0 + np.exp(2.0 * labels * scores))
    return 2.0 * (labels - scores) if loss == "squared" else labels


def add_trees(
    trees: Sequence[np.ndarray], weights: Sequence[float], loss: str, block: Block
) -> tuple[Block, np.ndarray]:
    """Apply the trees and return the updated block and its total loss after each tree."""
    total_losses = []
    for tree, weight in zip(trees, weights):
        _, labels, scores = block = add_tree(tree, weight, block)
        if loss == "logistic":
            total_losses.append(2.0 * np.logaddexp(0.0, -2.0 * labels * scores).sum())
        else:
            total_losses.append(np.square(labels - scores).sum())
    return block, np.array(total_losses)


def select_smaller_siblings(tree: np.ndarray, left_ids: np.ndarray) -> np.ndarray:
    """Return the ID of the node with fewer rows in each sibling pair."""
    return left_ids + (tree["n_rows"][left_ids + 1] < tree["n_rows"][left_ids])


def group_features(n_bins: Sequence[int], max_cells: int) -> list[list[int]]:
    """Group features so that each group has at most ``max_cells`` bin combinations.

    A feature that exceeds the limit by itself gets its own group.
    """
    remaining = sorted(range(len(n_bins)), key=n_bins.__getitem__)
    groups = []
    while remaining:
        group = [remaining.pop()]
        while (
            remaining
            and math.prod(n_bins[i] for i in (*group, remaining[0])) <= max_cells
        ):
            group.append(remaining.pop(0))
        groups.append(group)
    return groups


def encode_joint_bins(
    bins: np.ndarray, group: Sequence[int], n_bins: Sequence[int]
) -> np.ndarray:
    """Encode each row's bins for a feature group as a single joint bin index."""
    joint_bins = bins[group[0]].astype(
        np.min_scalar_type(math.prod(n_bins[i] for i in group))
    )
    for feature in group[1:]:
        joint_bins *= n_bins[feature]
        joint_bins += bins[feature]
    return joint_bins


def level_histograms(
    tree: np.ndarray,
    n_open: int,
    n_bins: Sequence[int],
    loss: str | None,
    blocks: Iterable[Block],
) -> list[np.ndarray]:
    """Build per-feature histograms for the tree's last ``n_open`` nodes.

    Below the root, only the smaller sibling of each pair gets a histogram slot, which skips at
    least half of the rows. ``last_level`` recovers the larger siblings by subtraction. Rows are
    accumulated into one joint histogram per feature group, which is then marginalized per feature.
    """
    is_root = len(tree) == 1
    node_ids = (
        [0]
        if is_root
        else select_smaller_siblings(tree, np.arange(len(tree) - n_open, len(tree), 2))
    )
    n_slots = len(node_ids)
    slot_by_node = np.full(len(tree), n_slots, np.min_scalar_type(n_slots))
    slot_by_node[node_ids] = np.arange(n_slots)
    groups = group_features(n_bins, MAX_JOINT_CELLS // n_slots)
    joint_sizes = [math.prod(n_bins[feature] for feature in group) for group in groups]
    joint_hists = [np.zeros(n_slots * size, complex) for size in joint_sizes]
    for bins, labels, scores, *counts in blocks:
        if not is_root:
            slots = lookup_leaf_values(tree, slot_by_node, bins)
            row_idx = np.flatnonzero(slots < n_slots)
            slots = slots.take(row_idx).astype(
                np.min_scalar_type(n_slots * max(joint_sizes))
            )
            labels, scores, *counts = (
                array.take(row_idx) for array in (labels, scores, *counts)
            )
        row_stats = np.empty(len(labels), complex)
        row_targets = targets(loss, labels, scores)
        row_stats.real, row_stats.imag = (
            (row_targets * counts[0], counts[0]) if counts else (row_targets, 1)
        )
        for group, size, joint_hist in zip(groups, joint_sizes, joint_hists):
            cell_idx = encode_joint_bins(bins, group, n_bins)
            cell_idx = cell_idx if is_root else slots * size + cell_idx.take(row_idx)
            np.add.at(joint_hist, cell_idx.astype(np.intp), row_stats)

    marginals = {}
    for group, joint_hist in zip(groups, joint_hists):
        for feature in group:
            joint_hist = joint_hist.reshape(n_slots, n_bins[feature], -1)
            marginals[feature], joint_hist = joint_hist.sum(axis=2), joint_hist.sum(
                axis=1
            )
    return [marginals[feature] for feature in range(len(n_bins))]


def last_level(tree: np.ndarray, levels: Sequence[np.ndarray]) -> np.ndarray:
    """Reconstruct one feature's histogram for every node in the tree's last level.

    ``levels`` holds that feature's ``level_histograms`` output for each level so far. Uses
    histogram subtraction: the larger sibling equals the parent minus the smaller sibling.
    """
    level_hist, level_start = levels[0], 0
    for smaller_hist in levels[1:]:
        left_ids = tree["left"][level_start : level_start + len(level_hist)]
        larger_hist = level_hist[left_ids >= 0] - smaller_hist
        # Zero out empty bins so that rounding error cannot break ties between equivalent splits.
        larger_hist[larger_hist.imag == 0] = 0
        level_start += len(level_hist)
        smaller_idx = (
            select_smaller_siblings(tree, left_ids[left_ids >= 0]) - level_start
        )
        level_hist = np.empty((2 * len(smaller_hist), smaller_hist.shape[1]), complex)
        level_hist[smaller_idx], level_hist[smaller_idx ^ 1] = smaller_hist, larger_hist
    return level_hist


def argmax_with_tolerance(gains: np.ndarray) -> np.ndarray:
    """Return the first index along the last axis within ``GAIN_TOLERANCE`` of the maximum gain."""
    return (gains >= gains.max(axis=-1, keepdims=True) * (1 - GAIN_TOLERANCE)).argmax(
        axis=-1
    )


def best_cuts(histogram: np.ndarray, min_leaf_rows: int) -> list[tuple]:
    """Return each node's best split as ``(gain, split bin, left cell, right cell)``.

    Gain is the variance reduction. Ties go to the lowest bin.
    """
    left = histogram.cumsum(axis=1)
    total = left[:, -1:]
    right = total - left
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_diff = left.real / left.imag - right.real / right.imag
        gains = left.imag * right.imag * (mean_diff / total.imag) ** 2
    gains[np.minimum(left.imag, right.imag) < min_leaf_rows] = 0.0
    split_bins = argmax_with_tolerance(gains)
    best_idx = np.arange(len(split_bins)), split_bins
    return list(
        zip(
            gains[best_idx].tolist(),
            split_bins.tolist(),
            left[best_idx].tolist(),
            right[best_idx].tolist(),
        )
    )
