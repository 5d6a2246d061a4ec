"""Batch inference on DataFrames with a fitted scaler and network."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
)

from tickertone.models.network import Network, flat_windows, load_network, predict
from tickertone.models.scaler import Scaler
from tickertone.operators.sequences import (
    TARGET,
    WINDOW_ROWS,
    filter_full_windows,
    latest_rows,
)
from tickertone.operators.series import scan_series
from tickertone.schemas import FORECASTS

# Features set to the predicted close when a forecast is fed back as the next day's input.
_AUTOREGRESSIVE_FEATURES = ("open", "high", "low", "close")


@dataclass(frozen=True)
class Forecaster:
    """Predicts a ticker's next close from its last ``window`` complete rows."""

    scaler: Scaler
    network: Network
    window: int = WINDOW_ROWS

    def __post_init__(self) -> None:
        features = self.scaler.features
        inputs = self.network.sizes[0]
        if TARGET not in features:
            raise ValueError(f"The scaler has no range for {TARGET}.")
        if inputs != self.window * len(features):
            raise ValueError(
                f"{self.window} rows of {len(features)} features don't fit a network of {inputs} inputs."
            )

    @classmethod
    def load(
        cls, spark: SparkSession, scaler_path: str, weights_path: str
    ) -> "Forecaster":
        """Load a saved model, inferring the window length from the network's input size."""
        scaler = Scaler.load(spark, scaler_path)
        network = load_network(spark, weights_path)
        return cls(scaler, network, network.sizes[0] // max(len(scaler.features), 1))

    def score(
        self,
        complete_df: DataFrame,
        in_order: bool = False,
        condition: Column | None = None,
    ) -> DataFrame:
        """Predict every row preceded by a full window, in both scaled and price units.

        Feature columns other than the close are dropped, and all other columns pass through. Set ``in_order`` to skip
        a shuffle if each ticker's rows are already contiguous and sorted by date. If ``condition`` is given, only
        matching rows are predicted; the other rows are still used as window history.
        """
        return self._in_both_units(
            self._scan(
                complete_df, {"predicted_scaled": self.network}, in_order, condition
            )
        )

    def score_each(
        self, complete_df: DataFrame, networks: Mapping[str, Network]
    ) -> DataFrame:
        """Run :meth:`score` for each of ``networks`` in a single shuffle, with the network's name in ``model``."""
        outputs = {
            f"predicted_{i}": network for i, network in enumerate(networks.values())
        }
        by_model = map_from_arrays(lit(list(networks)), array(*outputs))
        stacked = self._scan(complete_df, outputs).select(
            "*", explode(by_model).alias("model", "predicted_scaled")
        )
        return self._in_both_units(stacked.drop(*outputs))

    def _scan(
        self,
        df: DataFrame,
        outputs: Mapping[str, Network],
        in_order: bool = False,
        condition: Column | None = None,
    ) -> DataFrame:
        """Add one column of scaled predictions per network, null for rows that are not scored."""
        features = self.scaler.features
        window = self.window
        networks = [
            replace(self, network=network)._in_doubles() for network in outputs.values()
        ]
        offsets, widths = self.scaler.offsets_and_widths()

        def score_batch(
            values: np.ndarray, history: np.ndarray | None
        ) -> tuple[np.ndarray, np.ndarray]:
            rows = (values[:, : len(features)] - offsets) / widths
            if history is not None:
                rows = np.concatenate([history, rows])
            predictions = np.full((len(rows), len(networks)), np.nan)
            if len(rows) > window:
                selected = (
                    values[window - len(rows) :, -1] == 1
                    if values.shape[1] > len(features)
                    else slice(None)
                )
                windows = flat_windows(rows[:-1], window)[selected]
                predictions[window:][selected] = np.column_stack(
                    [predict(network, windows) for network in networks]
                )
            return predictions[-len(values) :], rows[-window:]

        passthrough_cols = [
            name for name in df.columns if name == TARGET or name not in features
        ]
        flags = {} if condition is None else {"is_wanted": condition.cast("int")}
        df, input_cols = df.withColumns(flags), [*features, *flags]
        return scan_series(
            df,
            input_cols,
            score_batch,
            list(outputs),
            keep=passthrough_cols,
            in_order=in_order,
        )

    def _in_both_units(self, scored: DataFrame) -> DataFrame:
        converted_cols = {
            "predicted_close": self.scaler.unscaled(col("predicted_scaled"), TARGET),
            "actual_scaled": self.scaler.scaled(TARGET),
        }
        return scored.filter("predicted_scaled IS NOT NULL").withColumns(converted_cols)

    def latest_rows(self, panel: DataFrame) -> DataFrame:
        """Return the input rows for a forecast; see :func:`tickertone.operators.sequences.latest_rows`."""
        return latest_rows(panel, self.scaler.features, self.window)

    def next_day(self, latest: DataFrame) -> DataFrame:
        """Forecast ``next_day_close`` for every ticker with a full window of :meth:`latest_rows`."""
        return (
            self.days_ahead(latest, 1)
            .withColumnRenamed("forecast_close", "next_day_close")
            .select(*FORECASTS)
        )

    def days_ahead(self, latest: DataFrame, days: int) -> DataFrame:
        """Return ``forecast_close`` for each ``horizon`` from 1 to ``days``, given :meth:`latest_rows`.

        Forecasting is recursive: each prediction is appended as the OHLC prices of a new row, and the other features
        are carried forward.
        """
        features = self.scaler.features
        window = self.window
        network, (offsets, widths) = (
            self._in_doubles(),
            self.scaler.offsets_and_widths(),
        )
        target_idx = features.index(TARGET)
        ohlc_mask = np.isin(features, _AUTOREGRESSIVE_FEATURES)

        @arrow_udf("array<double>")
        def forecast(windows: pa.Array) -> pa.Array:
            rows = (
                windows.flatten()
                .to_numpy()
                .reshape(len(windows), window, len(features))
            )
            closes = np.empty((len(rows), days))
            for day in range(days):
                # Use one matrix product per ticker so floating-point rounding doesn't depend on batch composition.
                inputs = ((rows - offsets) / widths).reshape(len(rows), 1, -1)
                closes[:, day] = (
                    predict(network, inputs)[:, 0] * widths[target_idx]
                    + offsets[target_idx]
                )
                rows = np.concatenate(
                    [
                        rows[:, 1:],
                        np.where(ohlc_mask, closes[:, day, None, None], rows[:, -1:]),
                    ],
                    1,
                )
            return pa.ListArray.from_arrays(
                np.arange(0, closes.size + 1, days), closes.ravel()
            )

        windows = (
            filter_full_windows(latest)
            .withColumn("values", array(*features).cast("array<double>"))
            .groupBy("ticker")
            .agg(
                expr("max(date) AS last_date"),
                expr(
                    "flatten(sort_array(collect_list(struct(step, values))).values) AS inputs"
                ),
            )
        )
        steps = windows.select(
            "ticker",
            "last_date",
            posexplode(forecast("inputs")).alias("day", "forecast_close"),
        )
        return steps.selectExpr(
            "ticker", "day + 1 AS horizon", "last_date", "forecast_close"
        )

    def _in_doubles(self) -> Network:
        return Network(self.network.sizes, self.network.parameters.astype(np.float64))
