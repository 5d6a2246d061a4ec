import numpy as np
import pytest

from tests.support import make_df
from tickertone.models import network
from tickertone.models.forecaster import Forecaster
from tickertone.models.network import Network, init_network, get_layers, predict
from tickertone.models.scaler import Scaler
from tickertone.schemas import NET_WEIGHTS

LAYER_SIZES = (6, 5, 4, 1)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = init_network(LAYER_SIZES, 0).parameters.astype(float)
    inputs = rng.normal(size=(9, 6))
    targets = rng.normal(size=9) * 2
    gradient = np.empty_like(parameters)
    layers = get_layers(Network(LAYER_SIZES, parameters))
    layer_gradients = get_layers(Network(LAYER_SIZES, gradient))
    total_loss = network.total_huber_loss(
        network.backpropagate(layers, layer_gradients, inputs, targets)
    )

    def mean_loss(params):
        errors = abs(predict(Network(LAYER_SIZES, params), inputs) - targets)
        return np.where(errors <= 1, errors**2 / 2, errors - 0.5).mean()

    perturbations = np.eye(len(parameters)) * 1e-6
    assert total_loss / 9 == pytest.approx(mean_loss(parameters))
    numerical_gradient = [
        (mean_loss(parameters + delta) - mean_loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-8)


@pytest.mark.parametrize("shape", [(1, 600), (7, 600), (64, 600), (5, 1, 600)])
def test_predictions_match_reference_forward_pass_exactly(shape):
    model = init_network((600, 64, 64, 1), 0)
    inputs = np.random.default_rng(0).random(shape, np.float32)
    (w1, b1), (w2, b2), (w3, b3) = get_layers(model)
    expected = np.maximum(np.maximum(inputs @ w1.T + b1, 0) @ w2.T + b2, 0) @ w3.T + b3
    assert np.array_equal(predict(model, inputs), expected[:, 0])


def test_adam_step_matches_reference_implementation():
    state, (parameters, first_moment, second_moment) = np.zeros((3, 4)), np.zeros(
        (3, 4)
    )
    for step, gradient in enumerate(
        np.random.default_rng(0).normal(size=(300, 4)) * [1, 1e-4, 1e-8, 0], 1
    ):
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        parameters = parameters - 0.01 * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        )
        network.adam_step(state, gradient.copy(), step, 0.01)
    np.testing.assert_allclose(state[0], parameters, rtol=1e-9)


def test_windows_are_flattened_oldest_row_first():
    assert network.flat_windows(np.arange(8).reshape(4, 2), 3).tolist() == [
        [0, 1, 2, 3, 4, 5],
        [2, 3, 4, 5, 6, 7],
    ]


def test_network_save_load_round_trip(spark, tmp_path):
    saved = init_network(LAYER_SIZES, 1)
    network.save_network(spark, init_network((3, 1), 0), str(tmp_path))
    network.save_network(spark, saved, str(tmp_path))
    loaded = network.load_network(spark, str(tmp_path))
    assert loaded.sizes == LAYER_SIZES and np.array_equal(
        loaded.parameters, saved.parameters
    )


@pytest.mark.parametrize(
    "tensors",
    [
        [],
        [("w1", [1, 2], [0, 0])],
        [("w1", [1, 2], [0]), ("b1", [1], [0])],
        [("w1", [2, 1], [0, 0]), ("b1", [2], [0, 0])],
        [
            ("w1", [2, 1], [0, 0]),
            ("b1", [2], [0, 0]),
            ("w2", [1, 3], [0, 0, 0]),
            ("b2", [1], [0]),
        ],
    ],
)
def test_load_network_rejects_missing_or_mismatched_tensors(spark, tmp_path, tensors):
    make_df(spark, NET_WEIGHTS, tensors).write.parquet(str(tmp_path / "weights"))
    with pytest.raises(ValueError, match="tensors"):
        network.load_network(spark, str(tmp_path / "weights"))


def test_forecaster_rejects_scaler_with_mismatched_input_size():
    with pytest.raises(ValueError, match="6 inputs"):
        Forecaster(Scaler({"close": (0.0, 1.0)}), init_network(LAYER_SIZES, 0))
