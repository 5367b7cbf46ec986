"""Multiway number partitioning by largest differencing (Karmarkar and Karp, 1982)."""

import heapq
from collections.abc import Sequence


def balanced_partition(
    sizes: Sequence[int], max_subsets: int
) -> list[tuple[int, list[int]]]:
    """Split items into at most ``max_subsets`` balanced subsets, as (sum, item indices) pairs.

    Each item starts as its own partial partition. The two with the largest spread are merged,
    pairing the largest subset of one with the smallest of the other so that their imbalances
    cancel. A partial partition stores only its non-empty subsets, in ascending order of sum.
    """
    heap = [(-size, index, [(size, [index])]) for index, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, left = heapq.heappop(heap)
        _, _, right = heapq.heappop(heap)
        # Only the smallest subsets are combined. The rest pair with an empty one and are unchanged.
        num_pairs = max(len(left) + len(right) - max_subsets, 0)
        pairs = zip(left[:num_pairs], reversed(right[:num_pairs]))
        subsets = [(a + b, a_items + b_items) for (a, a_items), (b, b_items) in pairs]
        subsets = sorted(left[num_pairs:] + right[num_pairs:] + subsets)
        min_sum = subsets[0][0] if len(subsets) == max_subsets else 0
        heapq.heappush(heap, (min_sum - subsets[-1][0], tiebreaker, subsets))
    return heap[0][2] if heap else []


def fill_windows(
    sizes: Sequence[int], capacity: int, max_windows: int
) -> list[list[int]]:
    """Pack items into evenly filled windows and return the item indices of each window.

    Starts with the fewest windows that could hold the items and, while any exceeds ``capacity``,
    adds enough windows for the overflow. Windows can only overflow once ``max_windows`` is reached.
    """
    num_windows = -(-sum(sizes) // capacity)
    while True:
        subsets = balanced_partition(sizes, num_windows)
        overflow = sum(max(total - capacity, 0) for total, _ in subsets)
        if not overflow or num_windows >= max_windows:
            return [sorted(items) for _, items in subsets]
        num_windows = min(num_windows - (-overflow // capacity), max_windows)
