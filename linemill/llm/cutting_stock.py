"""Cutting-stock solver: pack pieces of given lengths into as few sequences as possible.

A *pattern* specifies how many pieces of each width one sequence holds. The linear program (LP) that
minimises the number of sequences subject to demand has too many columns to enumerate. It is solved
by column generation: start with a few columns and find improving ones by solving a knapsack problem
over the dual prices (Gilmore and Gomory, 1961). The problem size depends only on the sequence
length, not on the number of pieces.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

MAX_WIDTHS = 256

# Relative and absolute (in sequences) optimality gaps at which column generation stops.
_GAP, _SLACK = 1e-3, 0.01
_SMOOTHING = 0.8
_EPSILON = 1e-9
# Iteration limits guard against cycling. Every basis is feasible, so stopping early can only
# increase padding.
_MAX_PRICING_ROUNDS = 500
_PIVOTS_PER_WIDTH = 4


@dataclass(frozen=True)
class CuttingPlan:
    """A packing where ``uses[p]`` sequences each have ``patterns[p, w]`` slots of ``widths[w]``.

    Each piece is assigned to the smallest slot width that fits it. There is one slot per piece.
    """

    widths: np.ndarray
    patterns: np.ndarray
    uses: np.ndarray


def plan_cutting(
    histogram: np.ndarray, capacity: int, max_widths: int = MAX_WIDTHS
) -> CuttingPlan:
    """Plan how to pack ``histogram[n]`` pieces of each length ``n > 0`` into fixed-size sequences."""
    widths, demand = _bucket_widths(histogram, max_widths)
    if not len(widths):
        return CuttingPlan(widths, np.zeros((0, 0), np.int64), demand)
    patterns, fractional_uses = solve_relaxation(widths, demand, capacity)
    uses, residual_demand = _round_solution(patterns, fractional_uses, demand)
    extra_patterns = _best_fit_decreasing(widths, residual_demand, capacity)
    uses = np.concatenate([uses, np.ones(len(extra_patterns), np.int64)])
    return CuttingPlan(
        widths, np.vstack([patterns, *extra_patterns])[uses > 0], uses[uses > 0]
    )


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by revised simplex, returning basis patterns and fractional uses.

    Dual prices oscillate between bases, so the pricing step smooths them towards the prices that
    gave the best lower bound so far (Wentges, 1997).
    """
    basis = np.diag(capacity // widths).astype(float)
    basis_inverse = np.diag(1 / basis.diagonal())
    # These prices are dual feasible (no pattern's value exceeds 1), so they give a lower bound.
    best_prices = widths / capacity
    smoothing = _SMOOTHING
    for _ in range(_MAX_PRICING_ROUNDS):
        duals = basis_inverse.sum(axis=0)
        if duals @ demand <= best_prices @ demand * (1 + _GAP) + _SLACK:
            break
        prices = smoothing * best_prices + (1 - smoothing) * duals
        columns = find_best_patterns(widths, prices, capacity).astype(float)
        feasible_prices = prices.clip(0) / _matvec(columns, prices.clip(0)).max()
        best_prices = max(best_prices, feasible_prices, key=demand.dot)
        has_improving_column = _matvec(columns, duals).max() > 1 + _EPSILON
        smoothing = _SMOOTHING if has_improving_column else smoothing / 2
        _pivot_in(columns, basis, basis_inverse, demand)
    return basis.astype(np.int64), _matvec(basis_inverse, demand).clip(0)


def find_best_patterns(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value patterns containing each width, with up to 2, 3 or unlimited pieces.

    The unlimited patterns prove optimality. The others are far more diverse, which saves most of
    the pricing rounds.
    """
    bounded_choices = _solve_cardinality_knapsack(widths, prices, capacity, pieces=2)
    choice_sequences = (
        bounded_choices[:1],
        bounded_choices[::-1],
        repeat(_solve_knapsack(widths, prices, capacity)),
    )
    return np.vstack(
        [
            _reconstruct_patterns(widths, capacity, choices)
            for choices in choice_sequences
        ]
    )


def _solve_knapsack(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack. Return the last item chosen at each capacity, or -1 if none."""
    best_value = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    for item in np.flatnonzero(prices > _EPSILON):
        width = widths[item]
        for start in range(width, capacity + 1, width):
            stop = min(start + width, capacity + 1)
            candidates = best_value[start - width : stop - width] + prices[item]
            choice[start:stop][candidates > best_value[start:stop]] = item
            np.maximum(best_value[start:stop], candidates, out=best_value[start:stop])
    return choice


def _solve_cardinality_knapsack(
    widths: np.ndarray, prices: np.ndarray, capacity: int, pieces: int
) -> list[np.ndarray]:
    """Return a knapsack choice table for each cardinality limit from 1 to ``pieces``."""
    best_value, choices = np.zeros(capacity + 1), []
    for _ in range(pieces):
        padded = np.append(np.full(capacity, -np.inf), best_value)
        candidates = (
            sliding_window_view(padded, capacity + 1)[capacity - widths]
            + prices[:, None]
        )
        best_value = candidates.max(axis=0).clip(0)
        choices.append(np.where(best_value > _EPSILON, candidates.argmax(axis=0), -1))
    return choices


def _reconstruct_patterns(
    widths: np.ndarray, capacity: int, choices: Iterable[np.ndarray]
) -> np.ndarray:
    """Build a pattern per width by starting with one such piece and backtracking ``choices``."""
    patterns = np.eye(len(widths), dtype=np.int64)
    remaining_capacity = capacity - widths
    for choice in choices:
        active_rows = np.flatnonzero(choice[remaining_capacity] >= 0)
        if not len(active_rows):
            break
        items = choice[remaining_capacity[active_rows]]
        patterns[active_rows, items] += 1
        remaining_capacity[active_rows] -= widths[items]
    return patterns


def _pivot_in(
    columns: np.ndarray,
    basis: np.ndarray,
    basis_inverse: np.ndarray,
    demand: np.ndarray,
) -> None:
    """Pivot ``columns`` into ``basis`` in place while any has a negative reduced cost."""
    for _ in range(_PIVOTS_PER_WIDTH * len(basis)):
        gains = _matvec(columns, basis_inverse.sum(axis=0)) - 1
        if gains.max() <= _EPSILON:
            return
        entering = columns[gains.argmax()]
        direction = _matvec(basis_inverse, entering)
        fractional_uses = _matvec(basis_inverse, demand).clip(0)
        eligible_rows = np.flatnonzero(direction > 1e-7)
        # Break ties between unused (degenerate) patterns by largest pivot, for numerical stability.
        leaving = eligible_rows[
            (
                (fractional_uses[eligible_rows] + _EPSILON) / direction[eligible_rows]
            ).argmin()
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], basis[leaving] = pivot_row, entering


def _matvec(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ vector`` on one thread, since threading overhead dominates at this size."""
    return np.einsum("ij,j->i", matrix, vector)


def _bucket_widths(
    histogram: np.ndarray, max_widths: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most ``max_widths`` widths and their demands.

    While there are too many, the width that adds the least padding is merged into the next larger.
    """
    widths = np.flatnonzero(histogram[1:]) + 1
    demand = histogram[widths].astype(np.int64)
    while len(widths) > max_widths:
        merge_index = (demand[:-1] * np.diff(widths)).argmin()
        demand[merge_index + 1] += demand[merge_index]
        widths = np.delete(widths, merge_index)
        demand = np.delete(demand, merge_index)
    return widths, demand


def _round_solution(
    patterns: np.ndarray, fractional_uses: np.ndarray, demand: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Round uses down, then up where demand allows. Return integer uses and residual demand."""
    uses = np.zeros(len(patterns), np.int64)
    residual_demand = demand.copy()
    for target_uses in (
        np.floor(fractional_uses + _EPSILON),
        np.ceil(fractional_uses - _EPSILON),
    ):
        for p in np.argsort(-(fractional_uses % 1), kind="stable"):
            in_pattern = patterns[p] > 0
            increment = min(
                int(target_uses[p]) - uses[p],
                (residual_demand[in_pattern] // patterns[p, in_pattern]).min(),
            )
            uses[p] += increment
            residual_demand -= increment * patterns[p]
    return uses, residual_demand


def _best_fit_decreasing(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Pack the few pieces left after rounding, longest first, each into the tightest fit."""
    patterns = []
    remaining_capacity = np.zeros(0, np.int64)
    for item in np.repeat(np.arange(len(widths)), demand)[::-1]:
        if not (remaining_capacity >= widths[item]).any():
            patterns.append(np.zeros(len(widths), np.int64))
            remaining_capacity = np.append(remaining_capacity, capacity)
        best_fit = np.where(
            remaining_capacity >= widths[item], remaining_capacity, capacity + 1
        ).argmin()
        patterns[best_fit][item] += 1
        remaining_capacity[best_fit] -= widths[item]
    return patterns
