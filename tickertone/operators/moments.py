"""Counts, minima, maxima and central moments for every pair of columns, computed in a single scan.

Null counts, means, standard deviations, correlations and trend lines are all derived from these. As SQL aggregates,
25 columns would need over a thousand running sums per row. Instead, one matrix product per Arrow batch computes them
all, and each task emits a single partial aggregate for Spark to merge.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import DateType, NumericType, StructField

from tickertone.operators.series import as_matrix
from tickertone.schemas import quoted

_UNIVARIATE_STATS = ("mean", "spread", "low", "high")
_UNIVARIATE_COLUMNS = [f"{stat}_{side}" for stat in _UNIVARIATE_STATS for side in "xy"]
_MOMENTS_SCHEMA = "pair bigint, n_rows bigint, n bigint, joint double, " + ", ".join(
    f"{name} double" for name in _UNIVARIATE_COLUMNS
)


class _PairMoments:
    """Running central moments. Entry ``[i, j]`` describes column ``i`` over the rows where ``j`` is also non-null."""

    def __init__(self, num_columns: int):
        self.rows = 0
        self.n = np.zeros((num_columns, num_columns), np.int64)
        self.mean, self.spread, self.joint = np.zeros((3, num_columns, num_columns))
        self.low = np.full((num_columns, num_columns), np.inf)
        self.high = np.full((num_columns, num_columns), -np.inf)

    def add(self, values: np.ndarray) -> None:
        self.rows += len(values)
        null_masks = np.packbits(np.isnan(values), axis=1)
        order = np.lexsort(null_masks.T)
        for group in np.split(
            values[order],
            np.flatnonzero(np.diff(null_masks[order], axis=0).any(axis=1)) + 1,
        ):
            self._add_rows_with_equal_gaps(group)

    def _add_rows_with_equal_gaps(self, values: np.ndarray) -> None:
        """Merge rows that share a null mask, using the Chan-Golub-LeVeque update to avoid catastrophic cancellation."""
        non_null = ~np.isnan(values[0])
        values = values[:, non_null]
        pairs = np.ix_(non_null, non_null)
        mean = values.mean(axis=0)
        centred = values - mean
        cross_products = centred.T @ centred
        delta = mean[:, None] - self.mean[pairs]
        weight = len(values) / (self.n[pairs] + len(values))
        self.joint[pairs] += cross_products + delta * delta.T * self.n[pairs] * weight
        self.spread[pairs] += (
            np.diag(cross_products)[:, None] + delta * delta * self.n[pairs] * weight
        )
        self.mean[pairs] += delta * weight
        self.n[pairs] += len(values)
        self.low[pairs] = np.minimum(self.low[pairs], values.min(axis=0)[:, None])
        self.high[pairs] = np.maximum(self.high[pairs], values.max(axis=0)[:, None])

    def as_rows(self) -> pa.RecordBatch:
        """Return one row per unordered column pair."""
        stat_matrices = [
            matrix
            for stat in (self.mean, self.spread, self.low, self.high)
            for matrix in (stat, stat.T)
        ]
        pairs = np.flatnonzero(np.triu(np.ones_like(self.n)))
        columns = (
            matrix.take(pairs)
            for matrix in (
                np.full_like(self.n, self.rows),
                self.n,
                self.joint,
                *stat_matrices,
            )
        )
        return pa.RecordBatch.from_arrays(
            [pairs, *columns], ["pair", "n_rows", "n", "joint", *_UNIVARIATE_COLUMNS]
        )


def cast_to_doubles(df: DataFrame) -> DataFrame:
    """Cast every column to double. Dates become days since 1970; other non-numeric values become 0, keeping nulls."""

    def get_numeric_template(field: StructField) -> str:
        if isinstance(field.dataType, NumericType):
            return "{0}"
        return (
            "unix_date({0})"
            if isinstance(field.dataType, DateType)
            else "IF({0} IS NULL, NULL, 0)"
        )

    return df.selectExpr(
        *(
            f"double({get_numeric_template(field)}) AS {{0}}".format(quoted(field.name))
            for field in df.schema
        )
    )


def pair_moments(df: DataFrame) -> DataFrame:
    """Return the moments of each ordered pair ``(column_x, column_y)``, over the ``n`` of ``n_rows`` with both non-null.

    Each side has a ``mean``, ``low``, ``high`` and ``spread`` (the sum of squared deviations); ``joint`` is the sum
    of the products of the deviations. A column paired with itself gives its univariate statistics.
    """
    column_names = df.columns

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = _PairMoments(len(column_names))
        for batch in batches:
            moments.add(as_matrix(batch, column_names))
        yield moments.as_rows()

    overall_mean = "try_divide(sum(n * mean_{0}) OVER (PARTITION BY pair), sum(n) OVER (PARTITION BY pair))"
    # Detect constant columns by min and max, since rounding error can leave the spread slightly above 0.
    merge_templates = (
        "IF(min(low_{0}) = max(high_{0}), min(low_{0}), try_divide(sum(n * mean_{0}), sum(n))) AS mean_{0}",
        "IF(min(low_{0}) < max(high_{0}), sum(spread_{0} + n * shift_{0} * shift_{0}), 0) AS spread_{0}",
        "min(IF(n > 0, low_{0}, NULL)) AS low_{0}",
        "max(IF(n > 0, high_{0}, NULL)) AS high_{0}",
    )
    merged = (
        cast_to_doubles(df)
        .mapInArrow(aggregate_partition, _MOMENTS_SCHEMA)
        .selectExpr(
            "*",
            *(
                f"mean_{side} - {overall_mean.format(side)} AS shift_{side}"
                for side in "xy"
            ),
        )
        .groupBy("pair")
        .agg(
            *(F.sum(count_col).alias(count_col) for count_col in ("n_rows", "n")),
            expr("sum(joint + n * shift_x * shift_y) AS joint"),
            *(
                expr(template.format(side))
                for template in merge_templates
                for side in "xy"
            ),
        )
    )
    # (x, y) and (y, x) read the same entry, so every result is exactly symmetric.
    cells = [
        {
            "column_x": x,
            "column_y": y,
            "pair": min(row, col) * len(column_names) + max(row, col),
            "mirrored": row > col,
        }
        for row, x in enumerate(column_names)
        for col, y in enumerate(column_names)
    ]
    stat_exprs = (
        f"IF(mirrored, {m}_{b}, {m}_{a}) AS {m}_{a}"
        for m in _UNIVARIATE_STATS
        for a, b in ("xy", "yx")
    )
    matrix = df.sparkSession.createDataFrame(pa.Table.from_pylist(cells)).join(
        merged, "pair", "left"
    )
    return matrix.fillna(0, ["n_rows", "n"]).selectExpr(
        "column_x", "column_y", "n_rows", "n", "joint", *stat_exprs
    )
