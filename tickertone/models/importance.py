"""Feature importance by ablation: score the full history with groups of features masked.

The first layer is linear, so each feature's contribution is computed once per sample and then excluded for each group
that masks it. Any number of groups therefore needs only a single pass, and samples are never materialized or shuffled.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, map_from_arrays

from tickertone.models.forecaster import Forecaster
from tickertone.models.network import Network, get_layers, predict
from tickertone.operators.metrics import error_sizes
from tickertone.operators.sequences import TARGET
from tickertone.operators.series import scan_series

BASELINE_GROUP = "(none)"
_SAMPLE_BATCH_SIZE = 256


def feature_importance(
    forecaster: Forecaster, df: DataFrame, groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return ``n`` and, in price units, ``rmse``, ``mae`` and ``mean_shift`` for each masked feature group.

    ``df`` must contain only complete rows. The ``hidden`` column names the masked group, with ``(none)`` for the
    unmasked baseline. A feature is masked by replacing it with its per-ticker mean throughout a sample's window.
    ``mean_shift`` is the mean absolute change from the baseline prediction. The result is empty if there are no
    samples.
    """
    groups = {BASELINE_GROUP: (), **groups}
    scaler = forecaster.scaler
    window = forecaster.window
    features = forecaster.scaler.features
    (offsets, widths), (sizes, parameters) = (
        scaler.offsets_and_widths(),
        forecaster.network,
    )
    weights, bias = (
        param.astype(np.float64) for param in get_layers(forecaster.network)[0]
    )
    remaining_layers = Network(sizes[1:], parameters[weights.size + bias.size :])
    feature_weights = weights.reshape(len(bias), window, len(features)).T.copy()
    keep_mask = np.array(
        [[name not in masked for name in features] for masked in groups.values()],
        np.float64,
    )

    def score_batch(
        values: np.ndarray, history: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, means = np.hsplit(values, 2)
        deviations = ((rows - means) / widths).T
        if history is not None:
            deviations = np.hstack([history, deviations])
        all_masked = bias + (means[0] - offsets) / widths @ feature_weights.sum(axis=1)
        predictions = np.full((deviations.shape[1], len(groups)), np.nan)
        for start in range(window, len(predictions), _SAMPLE_BATCH_SIZE):
            chunk = predictions[start : start + _SAMPLE_BATCH_SIZE]
            windows = sliding_window_view(
                deviations[:, start - window : start + len(chunk) - 1], window, axis=1
            )
            preacts = all_masked + np.tensordot(
                keep_mask, np.ascontiguousarray(windows) @ feature_weights, 1
            )
            outputs = (
                predict(remaining_layers, preacts.clip(0).reshape(-1, len(bias)))
                if len(sizes) > 2
                else preacts
            )
            chunk[:] = outputs.reshape(len(groups), -1).T
        return predictions[-len(values) :], deviations[:, -window:]

    mean_cols = {
        f"mean_{name}": expr(f"avg({name}) OVER (PARTITION BY ticker)")
        for name in features
    }
    output_cols = [f"scaled_{i}" for i in range(len(groups))]
    scored = scan_series(
        df.withColumns(mean_cols),
        [*features, *mean_cols],
        score_batch,
        output_cols,
        keep=[TARGET],
    )
    closes = [scaler.unscaled(col(name), TARGET) for name in output_cols]
    ablations = explode(map_from_arrays(lit(list(groups)), array(*closes))).alias(
        "hidden", "predicted"
    )
    compared = scored.filter("scaled_0 IS NOT NULL").select(
        TARGET, closes[0].alias("unhidden"), ablations
    )
    mean_shift = expr("avg(abs(predicted - unhidden)) AS mean_shift")
    return compared.groupBy("hidden").agg(
        expr("count(*) AS n"), *error_sizes(f"predicted - {TARGET}"), mean_shift
    )
