"""Distributed gradient descent for the neural networks that MLlib lacks: an MLP regressor and an LSTM.

Training is synchronous and data-parallel. At each step, every task sums the gradients of its rows using
the same weights, and Spark aggregates the partial sums. The result is therefore independent of
partitioning, and a failed task can safely be retried.
"""

import base64
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    lit,
    pmod,
    spark_partition_id,
    unwrap_udt,
    xxhash64,
)

from tallyard.functions.arrays import from_matrix, to_matrix
from tallyard.ml.base import SEED, TrainingSet, FittedModel, supports_truncation
from tallyard.ml.layers import DenseNetwork, Network, RecurrentNetwork

ARCHITECTURES = {"dense": DenseNetwork, "recurrent": RecurrentNetwork}
# Maximum number of partial gradient sums combined by one task or by the driver.
FAN_IN = 32
_ROWS_PER_BATCH = 256


class TrainingSchedule(NamedTuple):
    """Adam settings. Each of the `passes` epochs splits the rows into `steps_per_pass` mini-batches by id hash."""

    passes: int
    steps_per_pass: int = 1
    learning_rate: float = 0.01
    weight_decay: float = 0.0


def _build_network(layout: Mapping) -> Network:
    params = dict(layout)
    return ARCHITECTURES[params.pop("shape")](**params)


def _input_column(layout: Mapping) -> Column:
    return unwrap_udt("vector") if layout["shape"] == "dense" else col("word_ids")


def train_network(
    df: DataFrame, layout: Mapping, schedule: TrainingSchedule
) -> Iterator["NetworkModel"]:
    """Train a network to predict `label`, yielding the model after each epoch.

    `layout` holds a `shape` (a key of `ARCHITECTURES`) and its parameters. A dense network reads `vector`
    and a recurrent one reads `word_ids`. A network with one output is a regressor with squared loss; one
    with two is a classifier with log loss. `df` must also have a `row_id`, and should be materialized.
    """
    network = _build_network(layout)
    n_tasks = df.rdd.getNumPartitions()
    weights = network.initial_weights(SEED).astype(float)
    n_updates = 0
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for epoch in range(schedule.passes):
        batch_id = pmod(xxhash64("row_id", lit(epoch)), schedule.steps_per_pass)
        for step in range(schedule.steps_per_pass):
            batch_df = df.filter(batch_id == step).select(
                _input_column(layout).alias("inputs"), "label"
            )
            sums = sum_over_tasks(
                batch_df, _make_gradient_sum_fn(network, weights), n_tasks
            )
            gradient = sums[1:] / max(sums[0], 1) + schedule.weight_decay * weights
            n_updates = n_updates + 1
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            step_size = (
                schedule.learning_rate
                * (1 - 0.999**n_updates) ** 0.5
                / (1 - 0.9**n_updates)
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        yield NetworkModel(
            layout=layout, weights=base64.b64encode(weights.astype("<f4")).decode()
        )


def _make_gradient_sum_fn(network: Network, weights: np.ndarray) -> Callable:
    """Build a `mapInArrow` function that yields a partition's row count followed by its summed gradients."""
    weights = weights.astype(np.float32)

    def sum_gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + len(weights))
        for batch in batches:
            for chunk in (
                batch.slice(i, _ROWS_PER_BATCH)
                for i in range(0, len(batch), _ROWS_PER_BATCH)
            ):
                outputs, backward = network.forward(weights, chunk["inputs"])
                sums += np.append(
                    len(chunk),
                    backward(_loss_gradient(outputs, chunk["label"].to_numpy())),
                )
        yield pa.record_batch({"sums": from_matrix(sums[None])})

    return sum_gradients


def _loss_gradient(outputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    error = (_outputs_to_predictions(outputs) - labels).astype(outputs.dtype)[:, None]
    return error if outputs.shape[1] == 1 else np.hstack([-error, error])


def _outputs_to_predictions(outputs: np.ndarray) -> np.ndarray:
    """Return a regressor's output, or a binary classifier's softmax probability of label 1."""
    if outputs.shape[1] == 1:
        return outputs[:, 0]
    return (1 + np.tanh((outputs[:, 1] - outputs[:, 0]) / 2)) / 2


def sum_over_tasks(df: DataFrame, partition_fn: Callable, n_tasks: int) -> np.ndarray:
    """Apply `partition_fn` to each of the `n_tasks` partitions and add the `sums` arrays element-wise."""
    return _tree_sum_arrays(df.mapInArrow(partition_fn, "sums array<double>"), n_tasks)


def _tree_sum_arrays(sums_df: DataFrame, n_tasks: int) -> np.ndarray:
    """Sum one array per task by tree aggregation, combining at most `FAN_IN` arrays at a time."""

    def sum_group(group: pa.Table) -> pa.Table:
        total = from_matrix(to_matrix(group["sums"]).sum(axis=0)[None])
        return pa.table({"sums": total, "part": group["part"][:1]})

    sums_df = sums_df.withColumn("part", spark_partition_id().cast("long"))
    while n_tasks > FAN_IN:
        grouped = sums_df.withColumn("part", floor(col("part") / FAN_IN)).groupBy(
            "part"
        )
        sums_df = grouped.applyInArrow(sum_group, "sums array<double>, part long")
        n_tasks = math.ceil(n_tasks / FAN_IN)
    return to_matrix(sums_df.toArrow()["sums"]).sum(axis=0)


class NetworkModel(FittedModel):
    """Adds a regressor's `prediction`, or a classifier's probability of label 1 as `score`."""

    # Model snapshots for each epoch up to this one, if training retained them. They are not saved.
    by_pass: Sequence["NetworkModel"] = ()

    def _transform(self, df: DataFrame) -> DataFrame:
        network = _build_network(self["layout"])
        weights = np.frombuffer(base64.b64decode(self["weights"]), "<f4")

        @arrow_udf("double")
        def predict_udf(inputs: pa.Array) -> pa.Array:
            # Double precision and rounding make a row's result independent of its position in the batch.
            weights_f64 = weights.astype(float)
            chunks = (
                inputs[i : i + _ROWS_PER_BATCH]
                for i in range(0, len(inputs), _ROWS_PER_BATCH)
            )
            outputs = np.vstack(
                [network.forward(weights_f64, chunk)[0] for chunk in chunks]
            )
            return pa.array(_outputs_to_predictions(outputs).round(10))

        output_col = "prediction" if network.shapes[-1] == (1,) else "score"
        return df.withColumn(output_col, predict_udf(_input_column(self["layout"])))


@supports_truncation("passes", lambda model, passes: model.by_pass[passes - 1])
def fit_perceptron_regressor(
    examples: TrainingSet, hidden_units: int | Sequence[int] = 32, passes: int = 90
) -> NetworkModel:
    """Fit an MLP regressor with squared loss and one hidden layer, or one per entry of `hidden_units`."""
    layout = {
        "shape": "dense",
        "sizes": [examples.width, *np.atleast_1d(hidden_units).tolist(), 1],
    }
    # Weight decay acts like a prior, so its strength decreases as the row count grows.
    models = list(
        train_network(
            examples.rows,
            layout,
            TrainingSchedule(passes, weight_decay=10 / examples.count),
        )
    )
    models[-1].by_pass = models
    return models[-1]
