"""Set similarity self-join within one block, using a signature tree.

Each leaf represents a set by its token bitmap and size. An internal node stores the bitwise OR of
its descendants' bitmaps and the range of their sizes. Any two nodes give an upper bound on the
overlap between their sets; if that bound is too low, all of those pairs are pruned at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

BITS_PER_TOKEN = 8


@dataclass(slots=True)
class _Node:
    """A tree node. ``hidden`` is the maximum number of bit collisions in any one of its sets.

    ``group`` is the group ID of all sets in the subtree, once they are known to share a group.
    """

    bits: int
    hidden: int
    smallest: int
    largest: int
    n_sets: int = 1
    group: int | None = None
    tokens: np.ndarray | None = None
    children: tuple["_Node", ...] = ()


def merge_similar_groups(
    token_sets: Sequence[np.ndarray],
    sizes: Sequence[int],
    groups: Sequence[int],
    threshold: Fraction,
) -> dict[int, int]:
    """Merge the groups of any two sets whose Jaccard similarity meets the threshold.

    A token set may omit tokens that are unique to it; ``sizes`` are the full set sizes. Returns a
    mapping from each group ID to the smallest ID in its connected component, where they differ.
    """
    if len(set(groups)) < 2:
        return {}
    traversal = _MergeTraversal(threshold, groups)
    traversal.within(_build_tree(_build_leaves(token_sets, sizes, groups)))
    return {
        group: root for group in set(groups) if (root := traversal.root(group)) != group
    }


def similar_set_pairs(
    token_sets: Sequence[np.ndarray],
    sizes: Sequence[int],
    set_ids: Sequence[int],
    threshold: Fraction,
) -> list[tuple[int, int, float]]:
    """Return (smaller ID, larger ID, similarity) for every pair of sets that meets the threshold.

    Sets are passed as for ``merge_similar_groups``, but each must have a unique ID.
    """
    collector = _PairCollector(threshold, set_ids)
    collector.within(_build_tree(_build_leaves(token_sets, sizes, set_ids)))
    return collector.pairs


def _build_leaves(
    token_sets: Sequence[np.ndarray], sizes: Sequence[int], groups: Sequence[int]
) -> list[_Node]:
    """Build leaves ordered by size, keeping each group contiguous. Only shared tokens get bits."""
    _, inverse, token_counts = np.unique(
        np.concatenate(token_sets), return_inverse=True, return_counts=True
    )
    token_ids = np.where(token_counts > 1, np.cumsum(token_counts > 1), 0)[inverse]
    lengths = [len(tokens) for tokens in token_sets]
    width = max(1, min(token_ids.max(), BITS_PER_TOKEN * max(lengths)))
    leaves, size_by_group = [], {}
    for ids, size, group in zip(
        np.split(token_ids, np.cumsum(lengths)[:-1]), sizes, groups
    ):
        tokens = ids[ids > 0]
        bitmap = np.zeros(width, bool)
        bitmap[tokens % width] = True
        bits = int.from_bytes(np.packbits(bitmap).tobytes())
        n_collisions = len(tokens) - bits.bit_count()
        leaves.append(_Node(bits, n_collisions, size, size, group=group, tokens=tokens))
        size_by_group.setdefault(group, size)
    return sorted(
        leaves, key=lambda leaf: (size_by_group[leaf.group], leaf.group, leaf.smallest)
    )


def _build_tree(leaves: list[_Node]) -> _Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_tree(leaves[: len(leaves) // 2])
    right = _build_tree(leaves[len(leaves) // 2 :])
    return _Node(
        left.bits | right.bits,
        max(left.hidden, right.hidden),
        min(left.smallest, right.smallest),
        max(left.largest, right.largest),
        len(leaves),
        children=(left, right),
    )


class _MergeTraversal:
    """Union-find traversal that skips pairs in the same group, so near-duplicates take linear time."""

    def __init__(self, threshold: Fraction, groups: Sequence[int]):
        self._numerator, self._denominator = threshold.as_integer_ratio()
        self._parent = {group: group for group in groups}

    def root(self, group: int) -> int:
        while (parent := self._parent[group]) != group:
            self._parent[group] = self._parent[parent]
            group = parent
        return group

    def within(self, node: _Node) -> None:
        if node.children:
            for child in node.children:
                self.within(child)
            self._between(*node.children)
            self._settle(node)

    def _between(self, left: _Node, right: _Node) -> None:
        if self._are_joined(left, right):
            return
        overlap_bound = (left.bits & right.bits).bit_count() + min(
            left.hidden, right.hidden
        )
        if not self._suffices(
            min(overlap_bound, left.largest, right.largest), left, right
        ):
            return
        if (left.group is None, left.n_sets) < (right.group is None, right.n_sets):
            left, right = right, left
        if left.children:
            for child in left.children:
                self._between(child, right)
            self._settle(left)
            return
        overlap = len(np.intersect1d(left.tokens, right.tokens, True))
        if self._suffices(overlap, left, right):
            self._link(left, right, overlap)

    def _link(self, left: _Node, right: _Node, overlap: int) -> None:
        min_root, max_root = sorted([self.root(left.group), self.root(right.group)])
        self._parent[max_root] = min_root

    def _suffices(self, overlap: int, left: _Node, right: _Node) -> bool:
        min_union_size = (
            max(left.smallest, overlap) + max(right.smallest, overlap) - overlap
        )
        return overlap * self._denominator >= min_union_size * self._numerator

    def _are_joined(self, left: _Node, right: _Node) -> bool:
        if left.group is None or right.group is None:
            return False
        return self.root(left.group) == self.root(right.group)

    def _settle(self, node: _Node) -> None:
        if node.group is None and self._are_joined(*node.children):
            node.group = node.children[0].group


class _PairCollector(_MergeTraversal):
    """Records matching pairs instead of merging them, so no pair is skipped as already merged."""

    def __init__(self, threshold: Fraction, set_ids: Sequence[int]):
        super().__init__(threshold, set_ids)
        self.pairs: list[tuple[int, int, float]] = []

    def _link(self, left: _Node, right: _Node, overlap: int) -> None:
        similarity = overlap / (left.smallest + right.smallest - overlap)
        self.pairs.append((*sorted([left.group, right.group]), similarity))
