"""An in-memory k-d tree with batched queries, used within each task of the neighbour search."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Squared distances are rounded to this many decimals, so floating-point error cannot break a tie.
DECIMALS = 8


class _Split(NamedTuple):
    axis: int
    cut: float
    low: float
    high: float
    left: int
    right: int


class SplitTree:
    """A k-d tree whose axis-aligned cuts partition the whole space into cells of about `cell_size` points."""

    def __init__(self, points: np.ndarray, cell_size: int):
        self.points = points
        self.cell_size = cell_size
        self.splits: dict[int, _Split] = {}
        self.cells: dict[int, np.ndarray] = {}
        self._boxes: dict[int, dict] = {0: {}}
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            best_cut = _choose_cut(points[rows]) if len(rows) > cell_size else None
            if best_cut is None:
                self.cells[node] = rows
                continue
            left_mask = points[rows, best_cut[0]] <= best_cut[1]
            stack += zip(
                self.divide(node, *best_cut), (rows[left_mask], rows[~left_mask])
            )

    @classmethod
    def from_cuts(cls, cuts: Iterable[tuple[int, int, float]]) -> "SplitTree":
        """Rebuild a tree's structure from its `cuts`, without any points."""
        tree = cls(np.empty((0, 0)), 1)
        for cut in cuts:
            tree.divide(*cut)
        return tree

    def cuts(self) -> list[tuple[int, int, float]]:
        return [
            (node, split.axis, float(split.cut)) for node, split in self.splits.items()
        ]

    def divide(self, cell: int, axis: int, cut: float) -> tuple[int, int]:
        """Split a cell in two, and return the node ids of the left (lower) and right (upper) children."""
        box = self._boxes.pop(cell)
        left = 2 * len(self.splits) + 1
        low, high = box.get(axis, (-np.inf, np.inf))
        self.splits[cell] = _Split(axis, cut, low, high, left, left + 1)
        self._boxes |= {
            left: {**box, axis: (low, cut)},
            left + 1: {**box, axis: (cut, high)},
        }
        return left, left + 1

    def home_cells(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell with the row indices of the `queries` it contains."""
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, rows = stack.pop()
            if len(rows) and node not in self.splits:
                yield node, rows
            elif len(rows):
                split = self.splits[node]
                left_mask = queries[rows, split.axis] <= split.cut
                stack += [
                    (split.left, rows[left_mask]),
                    (split.right, rows[~left_mask]),
                ]

    def cells_within(
        self, queries: np.ndarray, sq_radius: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each cell with the row indices of the queries within squared distance `sq_radius` of it.

        NaN coordinates are ignored. The caller may reduce `sq_radius` in place during iteration.
        """
        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, rows, sq_distance = stack.pop()
            in_radius = _is_within_radius(sq_distance, sq_radius[rows])
            rows = rows[in_radius]
            sq_distance = sq_distance[in_radius]
            if len(rows) and node not in self.splits:
                yield node, rows
            elif len(rows):
                axis, cut, low, high, left, right = self.splits[node]
                x = queries[rows, axis]
                far_sq_distance = (
                    sq_distance + (x - cut) ** 2 - (x - x.clip(low, high)) ** 2
                )
                stack.append(
                    (left, rows, np.where(x > cut, far_sq_distance, sq_distance))
                )
                stack.append(
                    (right, rows, np.where(x <= cut, far_sq_distance, sq_distance))
                )

    def nearest(
        self,
        queries: np.ndarray,
        max_sq_distances: np.ndarray,
        k: int,
        shrink_factor: float,
    ) -> tuple:
        """Return the squared distances and row indices of the k nearest points; ties go to the lower index.

        Points beyond a query's entry in `max_sq_distances` may be missed, and incomplete results are
        padded with index -1. A `shrink_factor` below 1 reduces the radius within which further cells
        are searched, which makes the search approximate.
        """
        unique_queries, inverse = np.unique(
            np.c_[queries, max_sq_distances], axis=0, return_inverse=True
        )
        queries, sq_radius = unique_queries[:, :-1], unique_queries[:, -1].copy()
        sq_distances = np.full((len(queries), k), np.inf)
        neighbor_rows = np.full((len(queries), k), -1)
        home_cell_ids = np.zeros(len(queries), int)

        def search_cell(cell: int, rows: np.ndarray) -> None:
            # A cell exceeds `cell_size` only if its points are identical, so the first k are enough.
            point_rows = self.cells[cell]
            point_rows = (
                point_rows[:k] if len(point_rows) > self.cell_size else point_rows
            )
            points = self.points[point_rows]
            # Prune by the points' bounding box, which is often much smaller than the cell.
            box_offsets = queries[rows] - queries[rows].clip(
                points.min(axis=0), points.max(axis=0)
            )
            rows = rows[
                _is_within_radius(
                    np.einsum("ij,ij->i", box_offsets, box_offsets), sq_radius[rows]
                )
            ]
            batch_size = max(1, 2**18 // max(points.size, 1))
            for batch in (
                rows[i : i + batch_size] for i in range(0, len(rows), batch_size)
            ):
                diffs = queries[batch, None, :] - points
                new_sq_distances = np.einsum("ijk,ijk->ij", diffs, diffs).round(
                    DECIMALS
                )
                has_candidate = new_sq_distances.min(axis=1) <= sq_distances[batch, -1]
                batch = batch[has_candidate]
                new_sq_distances = new_sq_distances[has_candidate]
                merged_sq_distances = np.hstack([sq_distances[batch], new_sq_distances])
                merged_rows = np.hstack(
                    [
                        neighbor_rows[batch],
                        np.broadcast_to(point_rows, new_sq_distances.shape),
                    ]
                )
                top_k = (
                    np.arange(len(batch))[:, None],
                    np.lexsort((merged_rows, merged_sq_distances))[:, :k],
                )
                sq_distances[batch], neighbor_rows[batch] = (
                    merged_sq_distances[top_k],
                    merged_rows[top_k],
                )
                sq_radius[batch] = np.minimum(
                    sq_radius[batch], sq_distances[batch, -1] * shrink_factor
                )

        for cell, rows in self.home_cells(queries):
            home_cell_ids[rows] = cell
            search_cell(cell, rows)
        for cell, rows in self.cells_within(queries, sq_radius):
            search_cell(cell, rows[home_cell_ids[rows] != cell])
        return sq_distances[inverse.ravel()], neighbor_rows[inverse.ravel()]


def _is_within_radius(sq_distance: np.ndarray, sq_radius: np.ndarray) -> np.ndarray:
    """Check whether `sq_distance` is within `sq_radius`, allowing for ties after rounding."""
    return sq_distance * (1 - 1e-9) <= sq_radius + 10.0**-DECIMALS


def _choose_cut(points: np.ndarray) -> tuple[int, float] | None:
    """Return the highest-variance axis and a cut near its median, or None if all points are identical."""
    variances = (points - points[0]).var(axis=0)
    if not variances.any():
        return None
    axis = int(variances.argmax())
    values, counts = np.unique(points[:, axis], return_counts=True)
    split_index = np.abs(counts.cumsum()[:-1] - len(points) / 2).argmin()
    midpoint = (values[split_index] + values[split_index + 1]) / 2
    return axis, midpoint if midpoint < values[split_index + 1] else values[split_index]
