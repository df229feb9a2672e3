"""Plan the assignment of pieces to sequences using the linear grouping scheme for bin packing.

The scheme (Fernandez de la Vega and Lueker, 1981) needs only a histogram of piece lengths. The planner
operates on runs of identical sequences, so its cost depends on the sequence length rather than the
corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from typing import NamedTuple

import numpy as np

# Configurations are optimised on a grid of at most this many steps per sequence.
_GRID_SIZE = 1024
# Stop once the sequence count is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-4
_EPSILON = 1e-9


class SlotRange(NamedTuple):
    """Slots for `per_sequence` pieces of one length, starting at `offset` in each of consecutive sequences."""

    length: int
    first_sequence: int
    n_sequences: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with the same remaining capacity (`room`)."""

    room: int
    first_sequence: int
    n_sequences: int


def plan_slots(
    counts: dict[int, int], capacity: int, n_groups: int, small_fraction: float
) -> list[SlotRange]:
    """Allocate a slot for every piece, given the piece count for each length.

    Pieces longer than `small_fraction` of the capacity are sorted into `n_groups` equal-count groups
    and rounded up to their group's maximum length. The cutting stock problem is solved for those few
    sizes, and the actual lengths are substituted for the rounded ones. Best-fit decreasing then places
    the small pieces and the few large ones left over from rounding the solution down to integers.
    """
    large_counts = {
        length: n
        for length, n in counts.items()
        if small_fraction * capacity < length < capacity
    }
    groups = _split_into_equal_groups(large_counts, n_groups)
    grid_step = -(-capacity // _GRID_SIZE)
    by_size: dict[int, deque] = {}
    for group in groups:
        by_size.setdefault(
            min(-(-group[0][0] // grid_step), capacity // grid_step), deque()
        ).extend(group)
    queues = list(by_size.values())
    demands = np.array([sum(n for _, n in queue) for queue in queues])

    layout = _PackingLayout(capacity)
    for configuration, n in _solve_cutting_stock(
        np.array(list(by_size)), demands, capacity // grid_step
    ):
        runs = [layout.open(n)]
        for size_idx in np.arange(len(queues)).repeat(configuration):
            runs = [
                filled
                for run in runs
                for filled in layout.substitute(run, queues[size_idx])
            ]
        layout.release(runs)

    unassigned = Counter(
        {length: n for length, n in counts.items() if length not in large_counts}
    )
    for length, n in (entry for queue in queues for entry in queue):
        unassigned[length] += n
    for length in sorted(unassigned, reverse=True):
        layout.best_fit(length, unassigned[length])
    return layout.slots


def _split_into_equal_groups(
    counts: dict[int, int], n_groups: int
) -> list[list[tuple[int, int]]]:
    """Split pieces into equal-count groups of `(length, count)` pairs, in descending order of length."""
    group_size = -(-sum(counts.values()) // n_groups)
    remaining = 0
    groups = []
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            if not remaining:
                groups.append([])
                remaining = group_size
            groups[-1].append((length, n_taken := min(n, remaining)))
            n, remaining = n - n_taken, remaining - n_taken
    return groups


def _solve_cutting_stock(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Solve the LP relaxation and return each configuration (counts per size) with its usage, rounded down.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961).
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.linalg.inv(basis)
    # Perturb the demands slightly to break pivot ties and prevent cycling.
    solution = inverse @ (
        demands + np.random.default_rng(0).uniform(1e-5, 2e-5, len(sizes))
    )
    lower_bound = sizes @ demands / capacity
    while True:
        prices = inverse.sum(axis=0)
        entering = _solve_pricing_knapsack(sizes, prices, capacity)
        entering_value = prices @ entering
        lower_bound = max(lower_bound, solution.sum() / entering_value)
        if solution.sum() <= (1 + _OPTIMALITY_GAP) * lower_bound:
            return [(basis[:, i], int(n)) for i, n in enumerate(solution) if n >= 1]
        direction = inverse @ entering
        ratios = np.divide(
            solution,
            direction,
            out=np.full(len(solution), np.inf),
            where=direction > _EPSILON,
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        solution -= direction * ratios[leaving]
        basis[:, leaving], inverse[leaving], solution[leaving] = (
            entering,
            pivot_row,
            ratios[leaving],
        )


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the counts per size that fit in one sequence and maximise the total price (unbounded knapsack)."""
    # best_value[capacity + c] is the best total price for capacity c; negative c is infeasible.
    best_value = np.append(np.full(capacity, -np.inf), np.zeros(capacity + 1))
    for start in range(sizes.min(), capacity + 1, sizes.min()):
        capacities = np.arange(start, min(start + sizes.min(), capacity + 1))
        fits = sizes <= capacities[-1]
        previous = np.lib.stride_tricks.sliding_window_view(
            best_value, len(capacities)
        )[capacity + start - sizes[fits]]
        best_value[capacity + capacities] = (previous + prices[fits, None]).max(
            axis=0, initial=0
        )
    configuration = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while best_value[capacity + remaining] > 0:
        size_idx = (best_value[capacity + remaining - sizes] + prices).argmax()
        configuration[size_idx] += 1
        remaining -= sizes[size_idx]
    return configuration


class _PackingLayout:
    """Tracks the allocated slots and the sequence runs still available for best-fit placement."""

    def __init__(self, capacity: int):
        self.slots: list[SlotRange] = []
        self._capacity = capacity
        self._n_sequences = 0
        self._by_room = []

    def open(self, n_sequences: int) -> _SequenceRun:
        self._n_sequences += n_sequences
        return _SequenceRun(
            self._capacity, self._n_sequences - n_sequences, n_sequences
        )

    def release(self, runs: list[_SequenceRun]) -> None:
        for run in runs:
            if run.room and run.n_sequences:
                insort(self._by_room, run)

    def substitute(self, run: _SequenceRun, queue: deque) -> list[_SequenceRun]:
        """Assign the next queued piece to each sequence in the run and return the resulting runs."""
        filled_runs = []
        while run.n_sequences and queue:
            length, n = queue.popleft()
            if n > run.n_sequences:
                queue.appendleft((length, n - run.n_sequences))
            filled, run = self._fill(run, length, min(n, run.n_sequences), 1)
            filled_runs.append(filled)
        return [*filled_runs, run] if run.n_sequences else filled_runs

    def best_fit(self, length: int, n: int) -> None:
        """Assign each of `n` pieces to the fullest sequence that can hold it."""
        while n:
            idx = bisect_left(self._by_room, (length,))
            if idx < len(self._by_room):
                run = self._by_room.pop(idx)
            else:
                run = self.open(-(-n // (self._capacity // length)))
            per_sequence = min(run.room // length, n)
            n_sequences = min(run.n_sequences, n // per_sequence)
            self.release(self._fill(run, length, n_sequences, per_sequence))
            n -= n_sequences * per_sequence

    def _fill(
        self, run: _SequenceRun, length: int, n_sequences: int, per_sequence: int
    ) -> list[_SequenceRun]:
        """Allocate slots in the run's first `n_sequences` sequences; return the filled run and the remainder."""
        free_space, first_id, n_total = run
        self.slots.append(
            SlotRange(
                length, first_id, n_sequences, per_sequence, self._capacity - free_space
            )
        )
        filled = _SequenceRun(free_space - length * per_sequence, first_id, n_sequences)
        return [
            filled,
            _SequenceRun(free_space, first_id + n_sequences, n_total - n_sequences),
        ]
