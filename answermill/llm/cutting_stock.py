"""Solve the cutting-stock problem for a histogram of lengths using column generation.

This follows Gilmore and Gomory (1961). A pattern specifies how many items of each size are packed
into one sequence. A linear program (LP) chooses how often to use each pattern, and a knapsack over
its dual prices finds improving patterns. The cost depends only on the number of distinct sizes.
"""

from __future__ import annotations

import numpy as np

# The LP is considered solved once it is within this relative gap of its lower bound.
OPTIMALITY_GAP = 5e-4

# An item's initial price is its fraction of the capacity raised to this power. Among equally full
# patterns, this favours those with long items, which are the hardest to pack.
START_EXPONENT = 1.002

_EPSILON = 1e-9


def solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, count) pairs that exactly meet the demand for each size.

    `sizes` must be in ascending order. The LP solution is rounded down, which leaves less than one
    use of each pattern regardless of corpus size. The remaining items are packed largest first.
    """
    remaining, plan = np.array(demands, np.int64), []

    def add_to_plan(pattern: np.ndarray, count: float) -> None:
        count = int(min(count, (remaining[pattern > 0] // pattern[pattern > 0]).min()))
        if count:
            plan.append((pattern, count))
            remaining[:] -= count * pattern

    if remaining.any():
        for pattern, uses in zip(*solve_relaxation(sizes, remaining, capacity)):
            add_to_plan(pattern, uses + 1e-3)
    while remaining.any():
        add_to_plan(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation with the revised simplex method.

    Return the patterns, one per row, and their fractional usage counts.
    """
    basis = _build_initial_basis(sizes, demands, capacity)
    lower_bound = sizes @ demands / capacity
    while True:
        prices = basis.inverse.sum(axis=0)
        candidates = find_best_patterns(sizes, prices, capacity)
        values = np.einsum("ij,j", candidates, prices)
        lower_bound = max(lower_bound, basis.uses.sum() / values.max())
        while values.max() > 1 + OPTIMALITY_GAP / 2:
            pivot_row = basis.enter(candidates[values.argmax()])
            values -= (values.max() - 1) * np.einsum("ij,j", candidates, pivot_row)
        if basis.uses.sum() <= lower_bound * (1 + OPTIMALITY_GAP) + 0.5:
            return basis.patterns, basis.uses


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using one unbounded-knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.argsort(sizes):
        size, price = sizes[item], prices[item]
        if price <= best_value[size] + _EPSILON:
            continue
        while size <= capacity:
            candidate_value = best_value[:-size] + price
            is_better = candidate_value > best_value[size:] + _EPSILON
            np.copyto(best_value[size:], candidate_value, where=is_better)
            np.copyto(last_item[size:], item, where=is_better)
            size, price = 2 * size, 2 * price
    patterns = np.eye(len(sizes))
    free_capacity = capacity - sizes
    while len(unfilled := np.flatnonzero(last_item[free_capacity] >= 0)):
        items = last_item[free_capacity[unfilled]]
        patterns[unfilled, items] += 1
        free_capacity[unfilled] -= sizes[items]
    return patterns


class _Basis:
    """A simplex basis: one pattern per size, their usage counts, and the inverse basis matrix.

    The initial basis consists of singleton patterns, each with a single item.
    """

    def __init__(self, demands: np.ndarray):
        self.patterns = np.eye(len(demands), dtype=np.int64)
        self.inverse = np.eye(len(demands))
        # Perturb the demands slightly to prevent cycling on degenerate pivots.
        self.uses = demands + np.random.default_rng(0).uniform(1e-5, 1e-4, len(demands))

    def enter(self, pattern: np.ndarray) -> np.ndarray:
        """Pivot a pattern into the basis and return its new row of the inverse."""
        items = np.flatnonzero(pattern)
        direction = np.einsum("ij,j", self.inverse[:, items], pattern[items])
        decreasing = np.flatnonzero(direction > 1e-6)
        leaving = decreasing[np.argmin(self.uses[decreasing] / direction[decreasing])]
        row, step = (
            array[leaving] / direction[leaving] for array in (self.inverse, self.uses)
        )
        changed_rows = np.flatnonzero(np.abs(direction) > 1e-13)
        self.inverse[changed_rows] -= np.outer(direction[changed_rows], row)
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.patterns[leaving], self.inverse[leaving], self.uses[leaving] = (
            pattern,
            row,
            step,
        )
        return row


def _build_initial_basis(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> _Basis:
    """Generate columns at stabilised prices until every initial singleton pattern is replaced.

    The dual prices of a singleton basis oscillate for thousands of iterations. Those of a
    zero-waste plan are known in advance (size / capacity), so the knapsack uses them instead.
    """
    basis = _Basis(demands)
    is_singleton = np.ones(len(sizes), bool)
    while len(singletons := np.flatnonzero(is_singleton)):
        prices = (sizes[singletons] / capacity) ** START_EXPONENT
        candidates = np.zeros((len(singletons), len(sizes)))
        candidates[:, singletons] = find_best_patterns(
            sizes[singletons], prices, capacity
        )
        for item, pattern in zip(singletons[::-1], candidates[::-1]):
            items = np.flatnonzero(pattern)
            if is_singleton[items].all():
                is_singleton[items[np.argmin(basis.uses[items] / pattern[items])]] = (
                    False
                )
                basis.enter(pattern)
    return basis


def _build_greedy_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    while len(feasible := np.flatnonzero((sizes <= capacity) & (pattern < remaining))):
        item = feasible[-1]
        pattern[item] = min(remaining[item], capacity // sizes[item])
        capacity -= pattern[item] * sizes[item]
    return pattern
