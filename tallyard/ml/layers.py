"""Forward and backward passes for two network architectures that MLlib lacks, run on a batch within a task.

Networks are stateless: weights are passed in as one flat array, identical across tasks. `forward` returns
the outputs and a backward function that maps the loss gradient with respect to the outputs to the gradient
with respect to the weights.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from tallyard.functions.arrays import iter_dense_blocks


class Network:
    shapes: list[tuple[int, ...]]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return Glorot-initialized weight matrices and zero biases as one flat array."""
        rng = np.random.default_rng(seed)
        params = [
            rng.normal(0, (len(s) > 1) * (2 / sum(s)) ** 0.5, s) for s in self.shapes
        ]
        return _flatten(params)

    def unpack(self, weights: np.ndarray) -> list[np.ndarray]:
        offsets = np.cumsum([np.prod(shape) for shape in self.shapes])[:-1]
        return [
            param.reshape(shape)
            for param, shape in zip(np.split(weights, offsets), self.shapes)
        ]

    def forward(
        self, weights: np.ndarray, inputs: pa.Array
    ) -> tuple[np.ndarray, Callable]:
        raise NotImplementedError


def _flatten(arrays: Sequence[np.ndarray]) -> np.ndarray:
    return np.concatenate([array.ravel() for array in arrays], dtype=np.float32)


class DenseNetwork(Network):
    """Fully connected layers with ReLU activations between them. Each input is an unwrapped MLlib vector."""

    def __init__(self, sizes: Sequence[int]):
        self.shapes = [
            shape for pair in zip(sizes, sizes[1:]) for shape in (pair, pair[1:])
        ]

    def forward(
        self, weights: np.ndarray, inputs: pa.Array
    ) -> tuple[np.ndarray, Callable]:
        x = np.vstack(list(iter_dense_blocks(inputs, self.shapes[0][0])))
        params, layer_inputs = self.unpack(weights), []
        for weight, bias in zip(params[::2], params[1::2]):
            layer_inputs.append(np.maximum(x, 0) if layer_inputs else x)
            x = layer_inputs[-1] @ weight + bias

        def backward(d_output: np.ndarray) -> np.ndarray:
            gradients = []
            for layer in reversed(range(len(layer_inputs))):
                gradients[:0] = layer_inputs[layer].T @ d_output, d_output.sum(axis=0)
                if layer:
                    d_output = (d_output @ params[2 * layer].T) * (
                        layer_inputs[layer] > 0
                    )
            return _flatten(gradients)

        return x, backward


class RecurrentNetwork(Network):
    """An embedding layer, a single LSTM layer and a linear output layer on the mean-pooled hidden states.

    Each input is a list of token ids; the padding id 0 is skipped. Sequences are packed longest first
    and leave the batch as they end, so no computation is spent on padding.
    """

    def __init__(self, n_ids: int, embedding: int, units: int, outputs: int):
        self.units = units
        gate_shapes = [(embedding, 4 * units), (units, 4 * units), (4 * units,)]
        self.shapes = [(n_ids, embedding), *gate_shapes, (units, outputs), (outputs,)]

    def forward(
        self, weights: np.ndarray, inputs: pa.Array
    ) -> tuple[np.ndarray, Callable]:
        embeddings, w_input, w_hidden, gate_bias, w_output, output_bias = self.unpack(
            weights
        )
        token_ids, order, lengths, steps = _to_time_major(inputs)
        # A token's input projection is independent of its position, so compute it once per distinct token.
        unique_ids, inverse_indices = np.unique(token_ids, return_inverse=True)
        token_vectors = embeddings[unique_ids]
        n = self.units

        # Cache per token: the input, forget and output gates, the candidate, and the previous hidden and cell states.
        gates = (token_vectors @ w_input + gate_bias)[inverse_indices]
        prev_hidden, prev_cell, cell_tanh = (
            np.zeros((len(token_ids), n), weights.dtype) for _ in range(3)
        )
        hidden, cell, pooled = (
            np.zeros((len(inputs), n), weights.dtype) for _ in range(3)
        )
        for step in steps:
            g, n_active = gates[step], step.stop - step.start
            prev_hidden[step], prev_cell[step] = hidden[:n_active], cell[:n_active]
            g += hidden[:n_active] @ w_hidden
            g[:, : 3 * n], g[:, 3 * n :] = (
                1 + np.tanh(g[:, : 3 * n] / 2)
            ) / 2, np.tanh(g[:, 3 * n :])
            input_gate, forget_gate, output_gate, candidate = np.hsplit(g, 4)
            cell = forget_gate * cell[:n_active] + input_gate * candidate
            cell_tanh[step] = np.tanh(cell)
            hidden = output_gate * cell_tanh[step]
            pooled[:n_active] += hidden / lengths[:n_active, None]

        def backward(d_output: np.ndarray) -> np.ndarray:
            d_output = d_output[order]
            d_pooled_per_step = d_output @ w_output.T / np.maximum(lengths, 1)[:, None]
            d_gates = np.empty_like(gates)
            d_hidden_next = 0 * pooled
            d_cell_next = 0 * pooled
            for step in reversed(steps):
                g, n_active = gates[step], step.stop - step.start
                input_gate, forget_gate, output_gate, candidate = np.hsplit(g, 4)
                d_hidden = d_hidden_next[:n_active] + d_pooled_per_step[:n_active]
                d_cell = d_cell_next[:n_active] + d_hidden * output_gate * (
                    1 - cell_tanh[step] ** 2
                )
                d_sigmoid_gates = [
                    d_cell * candidate,
                    d_cell * prev_cell[step],
                    d_hidden * cell_tanh[step],
                ]
                d_gates[step, : 3 * n] = (
                    np.hstack(d_sigmoid_gates) * g[:, : 3 * n] * (1 - g[:, : 3 * n])
                )
                d_gates[step, 3 * n :] = d_cell * input_gate * (1 - candidate**2)
                d_hidden_next[:n_active], d_cell_next[:n_active] = (
                    d_gates[step] @ w_hidden.T,
                    d_cell * forget_gate,
                )
            d_projections = _sums_by_group(d_gates, inverse_indices)
            d_embeddings = np.zeros_like(embeddings)
            d_embeddings[unique_ids] = d_projections @ w_input.T
            lstm_gradients = [
                token_vectors.T @ d_projections,
                prev_hidden.T @ d_gates,
                d_projections.sum(axis=0),
            ]
            return _flatten(
                [
                    d_embeddings,
                    *lstm_gradients,
                    pooled.T @ d_output,
                    d_output.sum(axis=0),
                ]
            )

        return (pooled @ w_output + output_bias)[order.argsort()], backward


def _sums_by_group(rows: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Sum the rows by zero-based group id."""
    offsets = np.bincount(group_ids).cumsum()
    sums = np.empty((len(offsets), rows.shape[1]), rows.dtype)
    for group_sum, row_indices in zip(
        sums, np.split(group_ids.argsort(kind="stable"), offsets)
    ):
        rows[row_indices].sum(axis=0, out=group_sum)
    return sums


def _to_time_major(
    inputs: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[slice]]:
    """Return time-major token ids, the longest-first sequence order, sorted lengths and a slice per time step."""
    token_ids = inputs.flatten().to_numpy()
    sequence_ids = inputs.value_parent_indices().to_numpy()
    token_ids, sequence_ids = token_ids[token_ids > 0], sequence_ids[token_ids > 0]
    lengths = np.bincount(sequence_ids, minlength=len(inputs))
    order = np.argsort(-lengths, kind="stable")
    positions = np.arange(len(token_ids)) - (lengths.cumsum() - lengths)[sequence_ids]
    offsets = np.append(0, np.bincount(positions).cumsum())
    steps = [slice(start, stop) for start, stop in zip(offsets, offsets[1:])]
    time_major_order = np.lexsort((order.argsort()[sequence_ids], positions))
    return token_ids[time_major_order], order, lengths[order].astype(np.float32), steps
