"""Min-max scaling of model features, with one range per feature shared across all tickers."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct, year

from tickertone.schemas import FEATURES, SCALER_RANGES, quoted
from tickertone.sources.files import Location
from tickertone.sources.tables import read_table
from tickertone.workspace import collect_bounded

MAX_FEATURES = 10_000

# Scaled values within this tolerance of [0, 1] still count as inside the fitted range.
RANGE_TOLERANCE = 1e-9


def min_max_sql(expr: str) -> str:
    """Return a SQL aggregate that computes the minimum and maximum of ``expr`` as an array."""
    return f"array(double(min({expr})), double(max({expr})))"


@dataclass(frozen=True)
class Scaler:
    """Min-max scaler holding each feature's ``(min, max)`` in input order. Both are None if fitted on no rows."""

    ranges: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> "Scaler":
        min_max_row = df.selectExpr(*(min_max_sql(name) for name in features)).first()
        return cls({name: tuple(bounds) for name, bounds in zip(features, min_max_row)})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        rows = collect_bounded(
            read_table(spark, path, SCALER_RANGES), MAX_FEATURES, "feature ranges"
        )
        rows.sort(key=lambda row: row.feature_pos)
        return cls({row.feature: (row.min_value, row.max_value) for row in rows})

    def save(self, spark: SparkSession, folder: str) -> DataFrame:
        """Write the ranges to a table and return a DataFrame that reads it back."""
        min_values, max_values = (
            pa.array(values, pa.float64()) for values in zip(*self.ranges.values())
        )
        positions = pa.array(range(len(self.ranges)), pa.int32())
        table = pa.table(
            [self.features, positions, min_values, max_values], list(SCALER_RANGES)
        )
        Location(spark, f"{folder}/ranges.parquet").write_arrow(table)
        return read_table(spark, folder, SCALER_RANGES)

    @property
    def features(self) -> list[str]:
        return list(self.ranges)

    def restricted_to(self, features: Sequence[str]) -> "Scaler":
        return Scaler({name: self.ranges[name] for name in features})

    def offset_and_width(self, feature: str) -> tuple[float, float]:
        """Return the feature's minimum and range width. A zero width becomes 1, so a constant feature scales to 0."""
        min_value, max_value = self.ranges[feature]
        return (
            (0.0, 1.0)
            if min_value is None
            else (min_value, (max_value - min_value) or 1.0)
        )

    def offsets_and_widths(self) -> np.ndarray:
        """Return :meth:`offset_and_width` for all features as a two-row array, for scaling on executors."""
        return np.array([self.offset_and_width(name) for name in self.features]).T

    def scaled(self, feature: str) -> Column:
        """Scale the feature so that its fitted range maps to [0, 1]. Out-of-range values are not clipped."""
        offset, width = self.offset_and_width(feature)
        return F.expr(f"({quoted(feature)} - {offset!r}D) / {width!r}D")

    def unscaled(self, value: Column, feature: str) -> Column:
        """Convert a scaled value back to the feature's original units."""
        offset, width = self.offset_and_width(feature)
        return value * width + offset

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.scaled(name) for name in self.features})

    def drift(self, features_df: DataFrame) -> DataFrame:
        """Return the counts below and above the fitted range, and the scaled min and max, per feature and year."""
        feature_stats = (
            struct(
                lit(name).alias("feature"),
                F.expr(
                    f"""struct(count_if({quoted(name)} < -{RANGE_TOLERANCE}D) AS below,
                               count_if({quoted(name)} > 1 + {RANGE_TOLERANCE}D) AS above,
                               min({quoted(name)}) AS min_scaled,
                               max({quoted(name)}) AS max_scaled) AS reach"""
                ),
            )
            for name in self.features
        )
        return (
            self.transform(features_df)
            .groupBy(year("date").alias("year"))
            .agg(F.expr("count(*) AS n"), array(*feature_stats).alias("reports"))
            .select("year", "n", inline("reports"))
            .select("feature", "year", "n", "reach.*")
        )
