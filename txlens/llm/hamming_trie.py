"""Hamming-distance self-join of 64-bit fingerprints using binary tries, vectorised over many small buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from txlens.llm.arrays import sizes_to_offsets, expand_ranges

_PAIR_BATCH_SIZE = 1 << 16


class BucketTries:
    """One path-compressed binary trie per bucket of sorted, distinct fingerprints.

    Each node covers a range of fingerprints and stores masks of the bits that are one in all of them and
    zero in all of them. The masks cover the common prefix and any lower bits that the fingerprints share.
    """

    def __init__(self, fingerprints: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        levels, n_nodes = [], 0
        while len(starts):
            members = fingerprints[expand_ranges(starts, sizes)]
            offsets = sizes_to_offsets(sizes)[:-1]
            ones = np.bitwise_and.reduceat(members, offsets)
            zeros = ~np.bitwise_or.reduceat(members, offsets)
            # A range's min and max first differ at its branching bit, so the smaller XOR gives each member's side.
            lowest = np.repeat(members[offsets], sizes)
            highest = np.repeat(members[offsets + sizes - 1], sizes)
            is_internal = sizes > 1
            left_sizes = np.add.reduceat(members ^ lowest < members ^ highest, offsets)[
                is_internal
            ]
            n_nodes += len(starts)
            levels.append(
                (starts, sizes, ones, zeros, n_nodes + 2 * (np.cumsum(is_internal) - 1))
            )
            starts = np.column_stack(
                [starts[is_internal], starts[is_internal] + left_sizes]
            ).ravel()
            sizes = np.column_stack(
                [left_sizes, sizes[is_internal] - left_sizes]
            ).ravel()
        self._size = len(fingerprints)
        self._start, self._members, self._ones, self._zeros, self._child = map(
            np.concatenate, zip(*levels)
        )

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, in batches, the indices of all same-bucket pairs within Hamming distance ``max_distance``.

        Traverses pairs of nodes, starting from the two children of each internal node. The lower bound on a
        pair's distance never decreases with depth, so a pair over the limit is pruned with all its descendants.
        """
        left_children = self._child[self._members > 1]
        stack = [(left_children, left_children + 1)]
        while stack:
            left, right = stack.pop()
            differing_bits = (
                self._ones[left] & self._zeros[right]
                | self._zeros[left] & self._ones[right]
            )
            within_distance = np.bitwise_count(differing_bits) <= max_distance
            left = left[within_distance]
            right = right[within_distance]
            larger = np.where(self._members[left] >= self._members[right], left, right)
            smaller = left + right - larger
            is_leaf_pair = self._members[larger] == 1
            if is_leaf_pair.any():
                yield self._start[left[is_leaf_pair]], self._start[right[is_leaf_pair]]
            child = self._child[larger[~is_leaf_pair]]
            smaller = smaller[~is_leaf_pair]
            for batch_start in range(0, len(child), _PAIR_BATCH_SIZE):
                batch = slice(batch_start, batch_start + _PAIR_BATCH_SIZE)
                stack.append(
                    (
                        np.concatenate([child[batch], child[batch] + 1]),
                        np.tile(smaller[batch], 2),
                    )
                )

    def first_reachable(self, max_distance: int) -> np.ndarray:
        """Return the smallest index in each fingerprint's connected component, without storing the close pairs."""
        roots = np.arange(self._size)
        for left, right in self.close_pairs(max_distance):
            while (needs_union := roots[left] != roots[right]).any():
                left = roots[left[needs_union]]
                right = roots[right[needs_union]]
                np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
                while not np.array_equal(grandparents := roots[roots], roots):
                    roots = grandparents
        return roots
