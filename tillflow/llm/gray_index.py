"""Hierarchical Hamming-distance index over Gray-ordered 64-bit fingerprints (Tang et al., 2015).

Neighbours in Gray order share most of their leading bits. Each internal node stores the bits common
to all fingerprints in its subtree as a mask and a pattern. If two nodes' patterns differ in too
many bits covered by both masks, the pair and all its descendant pairs are pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_PAIRS_PER_STEP = 2**16


@dataclass(frozen=True)
class _Nodes:
    """One level of the index. The children of node ``i`` are ``2i`` and ``2i + 1``."""

    mask: np.ndarray
    pattern: np.ndarray
    first_group: np.ndarray
    last_group: np.ndarray

    def __len__(self) -> int:
        return len(self.mask)

    def parents(self) -> "_Nodes":
        left = np.arange(0, len(self), 2)
        right = np.minimum(left + 1, len(self) - 1)
        shared_mask = (
            self.mask[left]
            & self.mask[right]
            & ~(self.pattern[left] ^ self.pattern[right])
        )
        pattern = self.pattern[left] & shared_mask
        return _Nodes(
            shared_mask, pattern, self.first_group[left], self.last_group[right]
        )

    def may_link(
        self, low: np.ndarray, high: np.ndarray, max_distance: int
    ) -> np.ndarray:
        differing_bits = (
            (self.pattern[low] ^ self.pattern[high]) & self.mask[low] & self.mask[high]
        )
        groups_overlap = self.last_group[low] >= self.first_group[high]
        return (np.bitwise_count(differing_bits) <= max_distance) & groups_overlap


class GrayIndex:
    """Index over fingerprints, which must be sorted by ascending group and then by Gray rank."""

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray):
        patterns = fingerprints.view(np.uint64)
        self._levels = [_Nodes(~np.zeros_like(patterns), patterns, groups, groups)]
        while len(self._levels[-1]) > 1:
            self._levels.append(self._levels[-1].parents())

    def links(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield index pairs of same-group fingerprints within ``max_distance``, in bounded batches.

        Every pair descends from exactly one pair of sibling nodes, where its search starts.
        """
        right_siblings = (np.arange(1, len(nodes), 2) for nodes in self._levels)
        stack = [
            (level, right - 1, right) for level, right in enumerate(right_siblings)
        ][::-1]
        while stack:
            level, low, high = stack.pop()
            if len(low) > _PAIRS_PER_STEP:
                stack.append((level, low[_PAIRS_PER_STEP:], high[_PAIRS_PER_STEP:]))
                low = low[:_PAIRS_PER_STEP]
                high = high[:_PAIRS_PER_STEP]
            is_candidate = self._levels[level].may_link(low, high, max_distance)
            low, high = low[is_candidate], high[is_candidate]
            if not level:
                yield low, high
            elif len(low):
                low = (2 * low[:, None] + [0, 0, 1, 1]).ravel()
                high = (2 * high[:, None] + [0, 1, 0, 1]).ravel()
                in_bounds = high < len(self._levels[level - 1])
                stack.append((level - 1, low[in_bounds], high[in_bounds]))

    def components(self, max_distance: int) -> np.ndarray:
        """Label each fingerprint with the smallest index in its connected component."""
        root = np.arange(len(self._levels[0]))
        for low, high in self.links(max_distance):
            while (roots_differ := root[low] != root[high]).any():
                low = root[low[roots_differ]]
                high = root[high[roots_differ]]
                np.minimum.at(root, np.maximum(low, high), np.minimum(low, high))
                while (root != (grandparent := root[root])).any():
                    root = grandparent
        return root
