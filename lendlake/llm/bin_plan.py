"""Bin packing by large-item matching, planned on the histogram of item sizes.

Bins that hold the same sizes are grouped into one range, so the plan's size depends on the capacity rather than the
number of items. The resulting plan is the same as if the items were packed individually.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``count`` equal-sized items, ``per_bin`` per bin at ``offset``, to bins starting at ``first_bin``."""

    size: int
    count: int
    first_bin: int
    per_bin: int
    offset: int


class _BinRange(NamedTuple):
    """Consecutive bins with the same remaining capacity (``gap``)."""

    gap: int
    first_bin: int
    bins: int


class _BinPlanner:
    def __init__(self, capacity: int):
        self._capacity = capacity
        self._bins = 0
        self._open: list[_BinRange] = []
        self.placements: list[Placement] = []

    def _new_run(self, num_bins: int) -> _BinRange:
        self._bins += num_bins
        return _BinRange(self._capacity, self._bins - num_bins, num_bins)

    def _place(self, bin_range: _BinRange, size: int, per_bin: int = 1) -> _BinRange:
        self.placements.append(
            Placement(
                size,
                bin_range.bins * per_bin,
                bin_range.first_bin,
                per_bin,
                self._capacity - bin_range.gap,
            )
        )
        return bin_range._replace(gap=bin_range.gap - size * per_bin)

    def _keep_open(self, bin_range: _BinRange) -> None:
        if bin_range.gap and bin_range.bins:
            insort(self._open, bin_range)

    def match(self, counts: dict[int, int]) -> None:
        """Repeatedly pair the largest remaining item with the largest item that fits in the same bin."""
        sizes = sorted(counts)
        while sizes:
            size = sizes[-1]
            candidate_sizes = sizes[: bisect_left(sizes, self._capacity - size + 1)][
                -2:
            ]
            partner_sizes = [
                candidate
                for candidate in candidate_sizes
                if candidate != size or counts[size] > 1
            ]
            bin_contents = [size, *partner_sizes[-1:]]
            bin_range = self._new_run(
                min(
                    counts[item_size] // bin_contents.count(item_size)
                    for item_size in bin_contents
                )
            )
            for item_size in bin_contents:
                bin_range = self._place(bin_range, item_size)
                counts[item_size] -= bin_range.bins
                if not counts[item_size]:
                    del sizes[bisect_left(sizes, item_size)]
            self._keep_open(bin_range)

    def best_fit(self, size: int, count: int) -> None:
        """Place each item in the fullest bin it fits in. That bin remains the best fit until it runs out of space."""
        while count:
            best_index = bisect_left(self._open, (size,))
            if best_index < len(self._open):
                bin_range = self._open.pop(best_index)
            else:
                bin_range = self._new_run(max(count // (self._capacity // size), 1))
            per_bin = min(bin_range.gap // size, count)
            used_bins = min(bin_range.bins, count // per_bin)
            self._keep_open(
                self._place(bin_range._replace(bins=used_bins), size, per_bin)
            )
            self._keep_open(
                _BinRange(
                    bin_range.gap,
                    bin_range.first_bin + used_bins,
                    bin_range.bins - used_bins,
                )
            )
            count -= used_bins * per_bin


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Return the bin placements for a histogram of item sizes, with bins numbered from 0.

    A bin holds at most two items larger than a third of the capacity, so those are matched in pairs. The remaining
    items are placed by best-fit decreasing.
    """
    if any(not 0 < size <= capacity for size in histogram):
        raise ValueError(f"Every size must be from 1 to {capacity}.")
    planner = _BinPlanner(capacity)
    planner.match(
        {
            size: count
            for size, count in histogram.items()
            if 3 * size > capacity and count
        }
    )
    for size in sorted(
        (size for size in histogram if 3 * size <= capacity), reverse=True
    ):
        planner.best_fit(size, histogram[size])
    return planner.placements
