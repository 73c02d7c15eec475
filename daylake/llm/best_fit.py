"""Best-fit-decreasing bin packing within a single task."""

from collections import defaultdict

import numpy as np


class CapacityTree:
    """A segment tree that indexes open bins by remaining capacity for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        # Leaf r represents bins with remaining capacity r. Each node stores its subtree's maximum.
        self._most_room = [0] * (2 * self._leaves)
        self._bins: defaultdict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, remaining: int) -> None:
        """Add a bin with the given remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._update(remaining, remaining)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``size``, if any, and return its id and remaining capacity."""
        if self._most_room[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most_room[2 * node] < size)
        remaining = node - self._leaves
        if len(self._bins[remaining]) == 1:
            self._update(remaining, 0)
        return self._bins[remaining].pop(), remaining

    def _update(self, leaf: int, remaining: int) -> None:
        node = self._leaves + leaf
        while node and self._most_room[node] != remaining:
            self._most_room[node] = remaining
            remaining = max(remaining, self._most_room[node ^ 1])
            node //= 2


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and its offset within that bin.

    Sizes must be between 1 and ``capacity``. Items of equal size are placed in input order.
    """
    tree, n_bins = CapacityTree(capacity), 0
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    largest_first = np.argsort(-sizes, kind="stable")
    for item, size in zip(largest_first.tolist(), sizes[largest_first].tolist()):
        bin_id, remaining = tree.take(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - remaining
        if remaining > size:
            tree.add(bin_id, remaining - size)
    return bins, offsets
