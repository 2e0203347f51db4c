"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981), planned on a histogram of lengths.

Sequences with the same layout are handled as one run, so planning time and plan size depend on the
capacity and the number of groups, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import deque
from typing import NamedTuple

import numpy as np

# Convergence tolerance, as a fraction of the total number of sequences.
_TOLERANCE = 2e-5
_ROUNDING_TOLERANCE = 0.05
_EPSILON = 1e-7


class Placement(NamedTuple):
    """An assignment of the pieces of one `length` with rank in [`first_rank`, `end_rank`) to a run of sequences.

    Each sequence from `first_sequence` on holds `per_sequence` of them, placed contiguously from `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    free: int
    first: int
    sequences: int


def plan_packing(
    histogram: np.ndarray, num_groups: int, small_threshold: float
) -> list[Placement]:
    """Place `histogram[n]` pieces of each length n into sequences that hold `len(histogram) - 1` tokens.

    1. Split the pieces longer than `small_threshold` times the capacity into `num_groups` groups of equal
       cardinality, and round each length up to its group's maximum.
    2. Solve a linear program for how often to use each configuration of the rounded sizes.
    3. Substitute the actual pieces for the rounded ones.
    4. Pack the small pieces, and any left over from fractional configurations, with best-fit decreasing.
    """
    capacity = len(histogram) - 1
    packer = _Packer(histogram)
    if groups := build_linear_groups(
        histogram, int(small_threshold * capacity) + 1, num_groups
    ):
        sizes = np.array([group[0][0] for group in groups])
        demands = np.array([sum(count for _, count in group) for group in groups])
        for configuration, num_sequences in zip(
            *solve_configuration_lp(sizes, demands, capacity)
        ):
            packer.substitute(
                [groups[i] for i in np.repeat(np.arange(len(sizes)), configuration)],
                num_sequences,
            )
    for length in range(capacity, 0, -1):
        packer.best_fit(length)
    return packer.placements


def sequences_used(plan: list[Placement]) -> int:
    """Return the number of sequences a plan uses."""
    ends = (
        placement.first_sequence
        + (placement.end_rank - placement.first_rank) // placement.per_sequence
        for placement in plan
    )
    return max(ends, default=0)


def build_linear_groups(
    histogram: np.ndarray, min_length: int, num_groups: int
) -> list[deque[tuple[int, int]]]:
    """Split the pieces of at least `min_length` into groups of (length, count) pairs, longest first.

    Pieces that fill a whole sequence are excluded. Only the last group may be smaller than the others.
    """
    cardinality = -(-int(histogram[min_length:-1].sum()) // num_groups)
    groups, free_slots = [], 0
    for length in range(len(histogram) - 2, min_length - 1, -1):
        remaining = int(histogram[length])
        while remaining:
            if not free_slots:
                groups.append(deque())
                free_slots = cardinality
            count = min(remaining, free_slots)
            groups[-1].append((length, count))
            remaining = remaining - count
            free_slots = free_slots - count
    return groups


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, list[int]]:
    """Return the configurations, as counts by size, and how often to use each, rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Late iterations gain very little,
    so it stops early when a sweep (one iteration per size) improves the objective by less than the tolerance.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands slightly: equal demands cause degenerate pivots, which stall the simplex method.
    solution, prev_objective = (
        demands + np.sqrt(np.arange(2, len(sizes) + 2)) * 1e-3
    ) / (capacity // sizes), np.inf
    while solution.sum() < prev_objective * (1 - _TOLERANCE):
        prev_objective = solution.sum()
        for _ in sizes:
            prices = basis_inverse.sum(axis=0)
            entering = _solve_pricing_knapsack(sizes, prices, capacity)
            if prices @ entering <= 1 + _TOLERANCE:
                break
            direction = basis_inverse[:, entering > 0] @ entering[entering > 0]
            ratios = np.where(
                direction > _EPSILON, solution / np.maximum(direction, _EPSILON), np.inf
            )
            leaving = ratios.argmin()
            pivot_row = basis_inverse[leaving] / direction[leaving]
            basis_inverse -= np.outer(direction, pivot_row)
            solution = np.maximum(solution - direction * ratios[leaving], 0)
            basis[leaving], basis_inverse[leaving], solution[leaving] = (
                entering,
                pivot_row,
                ratios[leaving],
            )
    return basis, [int(value + _ROUNDING_TOLERANCE) for value in solution]


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack for descending `sizes`. A size is dominated unless priced above all smaller ones."""
    max_smaller_price = np.append(np.maximum.accumulate(prices[:0:-1])[::-1], -np.inf)
    candidates = np.flatnonzero(prices > max_smaller_price)
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for start in range(sizes[-1], capacity + 1, sizes[-1]):
        capacities = np.arange(start, min(start + sizes[-1], capacity + 1))
        residuals = capacities[:, None] - sizes[candidates]
        values = np.where(residuals >= 0, best_value[residuals] + prices[candidates], 0)
        best_value[capacities] = values.max(axis=1, initial=0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidates[values.argmax(axis=1)], -1
        )
    configuration = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while last_item[remaining] >= 0:
        configuration[last_item[remaining]] += 1
        remaining -= sizes[last_item[remaining]]
    return configuration


class _Packer:
    """Packing state: the placements so far and the open sequence runs, sorted by ascending free capacity."""

    def __init__(self, histogram: np.ndarray):
        self._counts = histogram.tolist()
        self._placed = [0] * len(histogram)
        self._capacity = len(histogram) - 1
        self._opened = 0
        self._runs: list[_SequenceRun] = []
        self.placements: list[Placement] = []

    def substitute(
        self, slots: list[deque[tuple[int, int]]], num_sequences: int
    ) -> None:
        """Open `num_sequences` sequences and fill each slot with the longest remaining pieces of its group."""
        runs = [self._open(num_sequences)] if num_sequences else []
        for group in slots:
            pending, runs = deque(runs), []
            while pending and group:
                run, (length, count) = pending.popleft(), group.popleft()
                filled_run, remaining_run = self._put(
                    run, min(run.sequences, count), length, 1
                )
                runs.append(filled_run)
                if remaining_run.sequences:
                    pending.appendleft(remaining_run)
                if count > filled_run.sequences:
                    group.appendleft((length, count - filled_run.sequences))
            runs += pending
        self._keep(*runs)

    def best_fit(self, length: int) -> None:
        """Place each remaining piece of this length where it leaves the least free capacity."""
        while remaining := self._counts[length] - self._placed[length]:
            index = bisect_left(self._runs, (length,))
            if index < len(self._runs):
                run = self._runs.pop(index)
            else:
                run = self._open(-(-remaining // (self._capacity // length)))
            per_sequence = min(run.free // length, remaining)
            self._keep(
                *self._put(
                    run,
                    min(run.sequences, remaining // per_sequence),
                    length,
                    per_sequence,
                )
            )

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._opened += num_sequences
        return _SequenceRun(self._capacity, self._opened - num_sequences, num_sequences)

    def _put(
        self, run: _SequenceRun, num_sequences: int, length: int, per_sequence: int
    ) -> tuple[_SequenceRun, _SequenceRun]:
        """Add `per_sequence` pieces to each of a run's first `num_sequences`; return the updated and remaining runs."""
        first_rank = self._placed[length]
        self._placed[length] += num_sequences * per_sequence
        offset = self._capacity - run.free
        self.placements.append(
            Placement(
                length,
                first_rank,
                self._placed[length],
                run.first,
                per_sequence,
                offset,
            )
        )
        remaining_run = _SequenceRun(
            run.free, run.first + num_sequences, run.sequences - num_sequences
        )
        return (
            _SequenceRun(run.free - per_sequence * length, run.first, num_sequences),
            remaining_run,
        )

    def _keep(self, *runs: _SequenceRun) -> None:
        for run in runs:
            if run.free and run.sequences:
                insort(self._runs, run)
