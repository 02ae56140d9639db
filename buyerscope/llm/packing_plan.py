"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

1. Large lengths are sorted, split into groups of equal cardinality and rounded up to their group's
   maximum, which leaves few distinct sizes.
2. A linear program chooses how often to use each *configuration*, a multiset of sizes that fits in
   one sequence. It is solved by column generation with knapsack pricing (Gilmore and Gomory, 1961).
3. Actual lengths are substituted for the rounded ones.
4. Small items, and large ones left over after rounding the LP solution down, are packed with
   best-fit decreasing.

Sequences with the same content are stored as one ``Layout`` with a count. Time and memory therefore
depend on the capacity and the number of groups, not on the number of items.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict, deque
from collections.abc import Iterator, Mapping
from operator import attrgetter
from typing import NamedTuple

import numpy as np

GROUPS = 512
LARGE_SHARE = 0.25

_PIVOTS_PER_SIZE = 8
_TOLERANCE = 1e-7


class Layout(NamedTuple):
    """``repeats`` identical sequences, with their (length, copies) pairs and free space ``room``."""

    repeats: int
    room: int
    content: tuple[tuple[int, int], ...] = ()

    def adding(self, length: int, copies: int, repeats: int) -> "Layout":
        return Layout(
            repeats, self.room - length * copies, (*self.content, (length, copies))
        )


def plan_layouts(
    histogram: Mapping[int, int],
    capacity: int,
    groups: int = GROUPS,
    large_share: float = LARGE_SHARE,
) -> list[Layout]:
    """Return layouts with exactly one slot for every item in a length-to-count histogram.

    A length is large if it exceeds ``large_share`` of the capacity.
    """
    if groups < 1 or not 0 <= large_share <= 1:
        raise ValueError(
            "There must be at least one group, and large_share must be from 0 to 1."
        )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    remaining = dict(histogram)
    large = {
        n: count
        for n, count in histogram.items()
        if large_share * capacity < n < capacity
    }
    members = round_up_in_groups(large, groups)
    demand = {
        size: sum(count for _, count in actual) for size, actual in members.items()
    }
    layouts = [
        layout
        for sizes, repeats in choose_configurations(demand, capacity)
        for layout in _assign_actual_lengths(
            Layout(repeats, capacity), [members[size] for size in sizes]
        )
    ]
    for layout in layouts:
        for length, copies in layout.content:
            remaining[length] -= copies * layout.repeats
    return _best_fit_decreasing(layouts, remaining, capacity)


def round_up_in_groups(histogram: Mapping[int, int], groups: int) -> dict[int, deque]:
    """Map each rounded size to the (length, count) pairs it represents, longest first."""
    cardinality = -(-sum(histogram.values()) // groups)
    members = defaultdict(deque)
    free_slots = 0
    size = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                free_slots, size = cardinality, length
            assigned = min(count, free_slots)
            members[size].append((length, assigned))
            count = count - assigned
            free_slots = free_slots - assigned
    return dict(members)


def choose_configurations(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Solve the configuration LP and return (sizes, repeats), rounded down to whole sequences."""
    sizes = np.array(sorted(demand, reverse=True), np.int64)
    remaining = np.array([demand[size] for size in sizes], np.int64)
    basis = _greedy_solution(sizes, remaining, capacity)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        prices = basis.prices()
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        if entering @ prices <= 1 + _TOLERANCE:
            break
        basis.admit(entering)
    selected = []
    for copies, usage in zip(basis.configurations, basis.shares, strict=True):
        used = copies > 0
        # Cap by the remaining integer demand so floating-point error never over-allocates a size.
        repeats = min(
            math.floor(usage + _TOLERANCE), int((remaining[used] // copies[used]).min())
        )
        if repeats > 0:
            remaining = remaining - repeats * copies
            selected.append((np.repeat(sizes, copies).tolist(), repeats))
    return selected


class _SimplexBasis:
    """A simplex basis: one configuration per size, with fractional counts that meet demand exactly."""

    def __init__(self, demand: np.ndarray) -> None:
        self.configurations = np.eye(len(demand), dtype=np.int64)
        self.shares = demand.astype(float)
        self._inverse = np.eye(len(demand))

    def prices(self) -> np.ndarray:
        """Return the dual prices: the marginal cost, in sequences, of one item of each size."""
        return self._inverse.sum(axis=0)

    def admit(self, copies: np.ndarray) -> int:
        """Pivot a configuration into the basis and return the index of the one that leaves."""
        direction = (self._inverse[:, copies > 0] * copies[copies > 0]).sum(axis=1)
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(self.shares[candidates] / direction[candidates])]
        changed = np.flatnonzero(direction)
        for values in (self._inverse, self.shares):
            pivot_row = values[leaving] / direction[leaving]
            values[changed] -= np.multiply.outer(direction[changed], pivot_row)
            values[leaving] = pivot_row
        self.configurations[leaving] = copies
        return leaving


def _greedy_solution(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> _SimplexBasis:
    """Build an initial basis: fill configurations longest first, using each until a size runs out."""
    basis = _SimplexBasis(demand)
    available = dict(enumerate(sizes.tolist()))
    while available:
        copies = np.zeros(len(sizes), np.int64)
        free_space = capacity
        for index, size in available.items():
            copies[index], free_space = divmod(free_space, size)
        del available[basis.admit(copies)]
    return basis


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack for the copies of each size that maximize the total price."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in reversed(range(len(sizes))):
        size = int(sizes[index])
        if prices[index] <= best_value[size]:
            continue
        for start in range(size, capacity + 1, size):
            block = slice(start, min(start + size, capacity + 1))
            candidate = best_value[start - size : block.stop - size] + prices[index]
            last_item[block][candidate > best_value[block]] = index
            np.maximum(best_value[block], candidate, out=best_value[block])
    copies = np.zeros(len(sizes), np.int64)
    free_space = capacity
    while last_item[free_space] >= 0:
        copies[last_item[free_space]] += 1
        free_space -= sizes[last_item[free_space]]
    return copies


def _assign_actual_lengths(empty_layout: Layout, queues: list[deque]) -> list[Layout]:
    """Assign one actual length from each queue to every sequence in the layout."""
    layouts = [empty_layout]
    for queue in queues:
        layouts = [
            filled for layout in layouts for filled in _fill_from_queue(layout, queue)
        ]
    return layouts


def _fill_from_queue(layout: Layout, queue: deque) -> Iterator[Layout]:
    remaining = layout.repeats
    while remaining:
        length, count = queue.popleft()
        if count > remaining:
            queue.appendleft((length, count - remaining))
        assigned = min(count, remaining)
        yield layout.adding(length, 1, assigned)
        remaining -= assigned


def _best_fit_decreasing(
    layouts: list[Layout], histogram: Mapping[int, int], capacity: int
) -> list[Layout]:
    """Pack the histogram's items with best-fit decreasing, adding sequences as needed.

    Equal lengths are placed in bulk, since the best-fit sequence stays the best until no more fit.
    """
    by_free_space = attrgetter("room")
    layouts = sorted(layouts, key=by_free_space)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(layouts, length, key=by_free_space)
            is_new = index == len(layouts)
            best = Layout(count, capacity) if is_new else layouts.pop(index)
            copies = min(best.room // length, count)
            repeats = min(best.repeats, count // copies)
            insort(layouts, best.adding(length, copies, repeats), key=by_free_space)
            if repeats < best.repeats and not is_new:
                insort(
                    layouts,
                    best._replace(repeats=best.repeats - repeats),
                    key=by_free_space,
                )
            count -= copies * repeats
    return layouts
