"""NumPy implementation of the forecaster, run on executors: a dense network with ReLU hidden layers and one output."""

from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tickertone.schemas import NET_WEIGHTS
from tickertone.sources.files import Location
from tickertone.sources.tables import read_table
from tickertone.workspace import collect_bounded

MAX_TENSORS = 64
HUBER_DELTA = 1.0

# Adam hyperparameters: the first and second moment decay rates, and the epsilon that prevents division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.999
EPSILON = 1e-8

_PREDICT_BATCH_SIZE = 256


class Network(NamedTuple):
    """Layer sizes, starting with the input layer, and a flat vector of all weights and biases."""

    sizes: tuple[int, ...]
    parameters: np.ndarray


def get_layers(network: Network) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each layer's ``[outputs, inputs]`` weight matrix and bias as views of the parameter vector."""
    layers, remaining = [], network.parameters
    for fan_in, fan_out in pairwise(network.sizes):
        weights = remaining[: fan_out * fan_in]
        remaining = remaining[fan_out * fan_in :]
        bias = remaining[:fan_out]
        remaining = remaining[fan_out:]
        layers.append((weights.reshape(fan_out, fan_in), bias))
    return layers


def init_network(sizes: Sequence[int], seed: int) -> Network:
    """Initialize each layer's parameters uniformly between ``-1 / sqrt(fan_in)`` and ``1 / sqrt(fan_in)``."""
    rng = np.random.default_rng(seed % 2**64)
    layer_params = [
        rng.uniform(-1, 1, fan_out * (fan_in + 1)) / fan_in**0.5
        for fan_in, fan_out in pairwise(sizes)
    ]
    return Network(tuple(sizes), np.concatenate(layer_params).astype(np.float32))


def flat_windows(rows: np.ndarray, window: int) -> np.ndarray:
    """Return a zero-copy view of all sliding windows of ``window`` rows, each flattened oldest row first."""
    return np.lib.stride_tricks.sliding_window_view(
        rows.ravel(), window * rows.shape[1]
    )[:: rows.shape[1]]


@lru_cache(maxsize=32)
def _constant_array(
    value: float, kind: np.dtype, shape: tuple[int, ...] = ()
) -> np.ndarray:
    """Return a cached constant array. On one batch, converting a Python scalar costs as much as the arithmetic."""
    constant = np.full(shape, value, kind)
    constant.flags.writeable = False
    return constant


def _forward_pass(layers: list, inputs: np.ndarray) -> list[np.ndarray]:
    # dot and matmul are equivalent for 2-D inputs, and dot has less call overhead.
    activations = [inputs]
    matmul = np.ndarray.dot if inputs.ndim == 2 else np.matmul
    for weights, bias in layers[:-1]:
        hidden = matmul(activations[-1], weights.T)
        hidden += bias
        activations.append(
            np.maximum(
                hidden, _constant_array(0, hidden.dtype, hidden.shape), out=hidden
            )
        )
    weights, bias = layers[-1]
    return [*activations, matmul(activations[-1], weights.T) + bias]


def predict(network: Network, inputs: np.ndarray) -> np.ndarray:
    """Return one prediction per row of ``inputs``, computed in the input dtype."""
    layers = get_layers(
        Network(network.sizes, network.parameters.astype(inputs.dtype, copy=False))
    )
    batches = np.split(
        inputs, range(_PREDICT_BATCH_SIZE, len(inputs), _PREDICT_BATCH_SIZE)
    )
    return np.concatenate(
        [
            _forward_pass(layers, np.ascontiguousarray(batch))[-1][:, 0]
            for batch in batches
        ]
    )


def total_huber_loss(errors: np.ndarray) -> float:
    clipped = np.minimum(np.abs(errors), HUBER_DELTA)
    return float(clipped @ (np.abs(errors) - clipped / 2))


def backpropagate(
    layers: list, gradients: list, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Write the gradient of the batch's mean Huber loss into ``gradients`` and return the prediction errors."""
    *activations, outputs = _forward_pass(layers, inputs)
    errors = outputs[:, 0] - targets
    dtype = outputs.dtype
    delta = np.minimum(
        np.maximum(errors, _constant_array(-HUBER_DELTA, dtype)),
        _constant_array(HUBER_DELTA, dtype),
    )[:, None]
    delta /= _constant_array(len(errors), dtype)
    for layer_idx in reversed(range(len(layers))):
        np.add.reduce(delta, out=gradients[layer_idx][1])
        delta.T.dot(activations[layer_idx], out=gradients[layer_idx][0])
        if layer_idx:
            delta = delta.dot(layers[layer_idx][0])
            delta *= activations[layer_idx] > _constant_array(0, dtype)
    return errors


def adam_step(
    state: Sequence[np.ndarray], gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    """Apply Adam update number ``step`` in place (Kingma and Ba, 2015), overwriting ``gradient`` as scratch space.

    ``state`` holds the parameters and the unnormalized first and second moments, i.e. the exponentially decayed sums
    of the gradients and of the squared gradients.
    """
    (parameters, first_moments, second_moments), dtype = state, gradient.dtype
    first_moments *= _constant_array(MEAN_DECAY, dtype)
    first_moments += gradient
    second_moments *= _constant_array(SQUARE_DECAY, dtype)
    second_moments += np.square(gradient, out=gradient)
    mean_correction = (1 - MEAN_DECAY) / (1 - MEAN_DECAY**step)
    rms_correction = ((1 - SQUARE_DECAY) / (1 - SQUARE_DECAY**step)) ** 0.5
    np.sqrt(second_moments, out=gradient)
    gradient += np.array(EPSILON / rms_correction, dtype)
    np.divide(first_moments, gradient, out=gradient)
    gradient *= np.array(learning_rate * mean_correction / rms_correction, dtype)
    parameters -= gradient
    _flush_tiny_to_zero(first_moments, step)
    _flush_tiny_to_zero(second_moments, step)


def decay_second_moments(second_moments: np.ndarray, steps: range) -> None:
    """Decay the second moments over ``steps``; equivalent to :func:`adam_step` with zero gradient and momentum."""
    for step in steps:
        second_moments *= SQUARE_DECAY
        _flush_tiny_to_zero(second_moments, step)


def _flush_tiny_to_zero(moments: np.ndarray, step: int) -> None:
    if step % 128 == 0:
        # The moments of inactive units decay towards subnormal floats, which CPUs process many times slower.
        moments *= np.abs(moments) > 1e-25


def save_network(spark: SparkSession, network: Network, folder: str) -> None:
    """Write the tensors ``w1``, ``b1``, ``w2``, etc. to a table, each flattened in row-major order."""
    tensors = [
        {
            "tensor": f"{prefix}{layer_num}",
            "shape": tensor.shape,
            "weights": tensor.ravel(),
        }
        for layer_num, layer in enumerate(get_layers(network), 1)
        for prefix, tensor in zip("wb", layer)
    ]
    schema = pa.schema(
        zip(NET_WEIGHTS, [pa.string(), pa.list_(pa.int32()), pa.list_(pa.float32())])
    )
    Location(spark, f"{folder}/tensors.parquet").write_arrow(
        pa.Table.from_pylist(tensors, schema)
    )


def load_network(spark: SparkSession, path: str) -> Network:
    """Load a network from a tensor table, validating that the layer shapes are compatible and end in one output."""
    rows = collect_bounded(read_table(spark, path, NET_WEIGHTS), MAX_TENSORS, "tensors")
    tensors = {row.tensor: row for row in rows}
    expected_names = [
        f"{prefix}{layer_idx + 1}"
        for layer_idx in range(max(len(rows) // 2, 1))
        for prefix in "wb"
    ]
    if sorted(row.tensor for row in rows) != sorted(expected_names):
        raise ValueError(
            f"Expected the tensors {expected_names}, found {sorted(tensors)}."
        )
    shapes = [tensors[name].shape for name in expected_names]
    sizes = (*(width for shape in shapes[::2] for width in shape[1:]), 1)
    expected_shapes = [
        shape
        for fan_in, fan_out in pairwise(sizes)
        for shape in ([fan_out, fan_in], [fan_out])
    ]
    if shapes != expected_shapes or any(
        np.prod(row.shape) != len(row.weights) for row in rows
    ):
        raise ValueError(
            f"The tensors' shapes {shapes} don't fit each other or their numbers of weights."
        )
    return Network(
        sizes,
        np.concatenate(
            [np.array(tensors[name].weights, np.float32) for name in expected_names]
        ),
    )
