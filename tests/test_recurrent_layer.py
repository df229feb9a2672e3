"""Test how the LSTM handles repeated tokens and empty sequences."""

import numpy as np
import pyarrow as pa

from tallyard.ml.layers import RecurrentNetwork


def test_each_distinct_token_is_projected_once():
    projected_row_counts = []

    class MatmulSpy(np.ndarray):
        def __matmul__(self, other):
            if other.shape == (3, 16):
                projected_row_counts.append(len(self))
            return super().__matmul__(other)

    network = RecurrentNetwork(n_ids=6, embedding=3, units=4, outputs=2)
    network.forward(
        network.initial_weights(0).view(MatmulSpy), pa.array([[1, 2] * 20, [2, 5, 2]])
    )
    assert projected_row_counts == [3]


def test_empty_sequences_produce_gradient_only_for_output_bias():
    network = RecurrentNetwork(n_ids=6, embedding=3, units=4, outputs=2)
    outputs, backward = network.forward(network.initial_weights(0), pa.array([[], [0]]))
    gradient = backward(np.ones_like(outputs))
    assert not gradient[:-2].any() and gradient[-2:].tolist() == [2, 2]
