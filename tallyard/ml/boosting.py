"""Gradient-boosted trees for binary classification, using node histograms aggregated over binned blocks.

The loss, split selection and tree weights match MLlib, whose trainer shuffles once per level of every tree.
Consecutive trees share most of their nodes, so this implementation prefetches histograms for recently used
nodes in the first pass of each round. Additional passes are only needed for nodes that were not prefetched.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, exp, unwrap_udt

from tallyard.functions.arrays import iter_dense_blocks
from tallyard.ml.base import TrainingSet, FittedModel
from tallyard.ml.bins import BINS, binned_blocks, feature_quantiles, unpacked
from tallyard.ml.blocks import sum_over_blocks

# (feature index, highest bin assigned to the left child)
Split = tuple[int, int]
# Path from the root: one (feature index, split bin, side) per split, where side is 0 for left and 1 for right.
Node = tuple[tuple[int, int, int], ...]

N_QUANTILES = 10_000
_MAX_DEPTH = 5
_MAX_FEATURES = 256
_NO_SPLIT = (0, BINS - 1)
_LOOKAHEAD_TREES = 3


def can_use_block_boosting(training_set: TrainingSet, max_depth: int) -> bool:
    """Return whether histograms are small and the data is large enough that MLlib would also approximate splits."""
    return (
        training_set.count > N_QUANTILES
        and training_set.width <= _MAX_FEATURES
        and 0 < max_depth <= _MAX_DEPTH
    )


def fit_block_boosting(
    training_set: TrainingSet, n_rounds: int, max_depth: int, learning_rate: float
) -> "BoostedTrees":
    """Fit the first tree to the -1/+1 labels and each later tree to the negative gradient of the log loss."""
    quantiles = feature_quantiles(
        training_set.rows, np.linspace(0, 1, N_QUANTILES).tolist(), N_QUANTILES
    )
    thresholds = [
        _compute_candidate_thresholds(column_quantiles)
        for column_quantiles in quantiles
    ]
    blocks = binned_blocks(training_set.rows, thresholds)
    n_leaf_parents = 2 ** (max_depth - 1)
    # Merge trees with identical splits by summing their leaf values, so each row traverses them only once.
    merged_trees = {}
    trees = []
    split_cache = {}
    recent_nodes = []

    def aggregate_histograms(nodes: Sequence[Node]) -> np.ndarray:
        return sum_over_blocks(
            blocks,
            partial(
                _compute_histograms,
                training_set.width,
                list(merged_trees.items()),
                nodes,
            ),
        )

    for _ in range(n_rounds):
        splits, leaf_parents = _grow_tree(
            aggregate_histograms, max_depth, split_cache, recent_nodes
        )
        recent_nodes = list(dict.fromkeys([*leaf_parents, *recent_nodes]))[
            : _LOOKAHEAD_TREES * n_leaf_parents
        ]
        leaf_means = np.concatenate(
            list(
                map(
                    _compute_child_means,
                    leaf_parents.values(),
                    splits[-n_leaf_parents:],
                )
            )
        )
        leaf_values = leaf_means * (learning_rate if trees else 1.0)
        merged_trees[splits] = merged_trees.get(splits, 0) + leaf_values
        threshold_splits = [
            (f, thresholds[f][b] if b < len(thresholds[f]) else sys.float_info.max)
            for f, b in splits
        ]
        trees.append((threshold_splits, leaf_values.tolist()))
    return BoostedTrees(trees=trees, width=training_set.width)


def _compute_candidate_thresholds(quantiles: Sequence[float]) -> list[float]:
    """Return midpoints between adjacent distinct values, reduced to equal-frequency bins if there are too many."""
    values, counts = np.unique(quantiles, return_counts=True)
    cdf = counts.cumsum() / len(quantiles)
    thresholds = []
    for midpoint, fraction, next_fraction in zip(
        (values[:-1] + values[1:]) / 2, cdf, cdf[1:]
    ):
        target_fraction = (len(thresholds) + 1) / BINS
        if len(values) <= BINS or abs(fraction - target_fraction) < abs(
            next_fraction - target_fraction
        ):
            thresholds.append(float(midpoint))
    return thresholds


def _grow_tree(
    histogram_fn: Callable,
    depth: int,
    split_cache: dict[Node, Split],
    prefetch_nodes: Sequence[Node],
) -> tuple[tuple[Split, ...], dict[Node, np.ndarray]]:
    """Grow one tree and return its splits in level order and the histograms of its deepest internal nodes.

    `split_cache` holds each node's most recent split, used as a guess until the node's histogram is available.
    """
    histograms = {}
    while True:
        level, splits = [()], []
        for _ in range(depth):
            split_cache.update(
                {
                    node: _find_best_split(histograms[node])
                    for node in level
                    if node in histograms
                }
            )
            splits += [split_cache.setdefault(node, _NO_SPLIT) for node in level]
            leaf_parents, level = level, [
                (*node, (*split_cache[node], side)) for node in level for side in (0, 1)
            ]
        missing_nodes = [
            node
            for node in dict.fromkeys([*leaf_parents, *prefetch_nodes])
            if node not in histograms
        ]
        if not missing_nodes:
            return tuple(splits), {node: histograms[node] for node in leaf_parents}
        histograms.update(zip(missing_nodes, histogram_fn(missing_nodes)))
        # Derive each parent's histogram by summing those of its children.
        for node_depth in range(depth - 1, 0, -1):
            for node in [node for node in histograms if len(node) == node_depth]:
                feature, split_bin, side = node[-1]
                if (
                    sibling := (*node[:-1], (feature, split_bin, 1 - side))
                ) in histograms:
                    histograms.setdefault(
                        node[:-1], histograms[node] + histograms[sibling]
                    )


def _find_best_split(histogram: np.ndarray) -> Split:
    """Return the split that most reduces squared error, taking the first if gains tie within rounding error."""
    cumulative = histogram.cumsum(axis=2)
    (n_left, sum_left), (n_right, sum_right) = (
        cumulative,
        cumulative[..., -1:] - cumulative,
    )
    gains = (
        n_left
        * n_right
        * ((sum_left / np.maximum(n_left, 1) - sum_right / np.maximum(n_right, 1)) ** 2)
    )
    if gains.max() <= 1e-20 * n_left[0, -1] ** 2:
        return _NO_SPLIT
    return divmod(int((gains >= gains.max() * (1 - 1e-10)).argmax()), BINS)


def _compute_child_means(histogram: np.ndarray, split: Split) -> list[float]:
    feature, split_bin = split
    return [
        sums.sum() / max(counts.sum(), 1)
        for counts, sums in np.split(histogram[:, feature], [split_bin + 1], axis=1)
    ]


def _compute_histograms(
    width: int, trees: Sequence[tuple], nodes: Sequence[Node], blocks: Iterator[Row]
) -> np.ndarray:
    """Compute each node's row counts and target sums by feature and bin, within a single task."""
    histograms = np.zeros((len(nodes), 2, width * BINS))
    for bins, labels in map(unpacked, blocks):
        columns = bins.T.copy()
        flat_bins = bins + np.arange(width, dtype=np.int32) * BINS
        targets = (
            4 * labels / (1 + np.exp(2 * labels * _predict_margins(trees, columns)))
            if trees
            else labels
        )
        for node, (counts, target_sums) in zip(nodes, histograms):
            in_node = np.ones(len(labels), bool)
            for feature, split_bin, side in node:
                in_node &= (columns[feature] > split_bin) == bool(side)
            row_indices = np.flatnonzero(in_node)
            node_bins = flat_bins.take(row_indices, axis=0).ravel().astype(np.intp)
            counts += np.bincount(node_bins, minlength=len(counts))
            target_sums += np.bincount(
                node_bins, targets[row_indices].repeat(width), len(target_sums)
            )
    return histograms.reshape(len(nodes), 2, width, BINS)


def _predict_margins(trees: Iterable[tuple], columns: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values over perfect binary trees, where node n has children 2n + 1 and 2n + 2."""
    margins = np.zeros(columns.shape[1])
    for splits, leaf_values in trees:
        current_node = np.zeros(len(margins), np.uint8)
        for node, (feature, threshold) in enumerate(splits):
            current_node += (current_node == node) * (
                (columns[feature] > threshold) + np.uint8(node + 1)
            )
        margins += np.take(leaf_values, current_node - len(splits))
    return margins


class BoostedTrees(FittedModel):
    """Adds `score`, the positive-class probability. Its log odds are twice the sum of the row's leaf values."""

    def _transform(self, df: DataFrame) -> DataFrame:
        trees, width = self["trees"], self["width"]

        @arrow_udf("double")
        def margin_udf(vectors: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        _predict_margins(trees, block.T.copy())
                        for block in iter_dense_blocks(vectors, width)
                    ]
                )
            )

        return df.withColumn(
            "score", 1 / (1 + exp(-2 * margin_udf(unwrap_udt("vector"))))
        )
