"""Percentile bootstrap confidence bands. Tasks reduce resamples to sums, so rows are never replicated per resample."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    expr,
    lit,
    percentile,
    sort_array,
    struct,
    xxhash64,
)

from tickertone.functions.statistics import least_squares, mean
from tickertone.operators.series import as_matrix
from tickertone.schemas import to_ddl
from tickertone.workspace import materialize

NUM_RESAMPLES = 1000
CONFIDENCE_LEVEL = 0.95
GRID_POINTS = 100
STRATUM_ROWS = 1 << 18

_DRAW_BATCH_SIZE = 1 << 16
_REGRESSION_SUMS = ("weight", "x", "y", "xx", "xy")


def daily_mean_band(
    bars_df: DataFrame,
    value_col: str = "close",
    seed: int = 0,
    stratum_rows: int = STRATUM_ROWS,
) -> DataFrame:
    """Compute ``n``, the mean of ``value_col`` across tickers, and its confidence band (if ``n >= 2``) per date."""
    bands_df = mean_bands(
        bars_df.withColumn("value", col(value_col)),
        ["date"],
        seed,
        stratum_rows=stratum_rows,
    )
    return bands_df.withColumnRenamed("mean_value", f"mean_{value_col}")


def mean_bands(
    values_df: DataFrame,
    keys: Sequence[str],
    seed: int = 0,
    num_resamples: int = NUM_RESAMPLES,
    confidence: float = CONFIDENCE_LEVEL,
    stratum_rows: int = STRATUM_ROWS,
) -> DataFrame:
    """Compute ``n``, the ``mean_value`` of ``value`` across tickers, and its confidence band (if ``n >= 2``) per group.

    ``keys`` are the date and optionally a series name, so the number of groups is bounded by the date range. Each
    group is hash-partitioned into strata of about ``stratum_rows`` rows, which are resampled in parallel. One
    multinomial draw per resample sets how many values come from each stratum, so this is equivalent to the standard
    bootstrap for any number of strata.
    """
    non_null_df = materialize(
        values_df.selectExpr(*keys, "ticker", "double(value) AS value").dropna(
            subset="value"
        ),
        "values",
    )
    group_stats_df = non_null_df.groupBy(*keys).agg(
        expr("count(*) AS n"),
        mean("value").alias("mean_value"),
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
    )
    non_constant_df = non_null_df.join(
        broadcast(group_stats_df.filter("lowest < highest")), list(keys)
    )
    stratified_df = non_constant_df.withColumn(
        "stratum", expr(f"pmod(xxhash64({seed}L, ticker), ceil(n / {stratum_rows}))")
    )
    sorted_strata = expr("sort_array(collect_list(struct(stratum, count))) AS strata")
    sizes_df = (
        stratified_df.groupBy(*keys, "stratum")
        .count()
        .groupBy(*keys)
        .agg(sorted_strata)
    )

    @arrow_udf("array<double>")
    def resample_sums_udf(
        value_lists: pa.Array, seeds: pa.Array, size_lists: pa.Array, indices: pa.Array
    ) -> pa.Array:
        strata = zip(
            value_lists, seeds.to_pylist(), size_lists.to_pylist(), indices.to_pylist()
        )
        sums = [
            _resample_stratum(value_list.values.to_numpy(), *args, num_resamples)
            for value_list, *args in strata
        ]
        return pa.array(sums, pa.list_(pa.float64()))

    # Set the partition count explicitly, because the compute cost per byte is far higher than AQE assumes.
    num_partitions = max(
        values_df.sparkSession.sparkContext.defaultParallelism,
        len(non_null_df.inputFiles()),
    )
    group_seed = xxhash64(lit(seed), *keys)
    stratum_idx = expr("array_position(strata.stratum, stratum) - 1")
    elementwise_sum_sql = "reduce(slice(parts, 2, size(parts)), parts[0], (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    totals_df = (
        stratified_df.repartition(num_partitions, *keys, "stratum")
        .groupBy(*keys, "stratum")
        .agg(expr("sort_array(collect_list(value)) AS members"))
        .join(broadcast(sizes_df), list(keys))
        .withColumn(
            "sums",
            resample_sums_udf("members", group_seed, "strata.count", stratum_idx),
        )
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(stratum, sums))).sums AS parts"))
        .select(*keys, sort_array(expr(elementwise_sum_sql)).alias("total"))
    )

    def percentile_sql(quantile: float) -> str:
        idx, weight = divmod(quantile * (num_resamples - 1), 1)
        return f"(total[{idx:.0f}] * {1 - weight}D + total[{min(idx + 1, num_resamples - 1):.0f}] * {weight}D) / n"

    # Constant groups are not resampled, so both bounds fall back to the mean.
    return group_stats_df.join(totals_df, list(keys), "left").selectExpr(
        *keys,
        "n",
        "mean_value",
        f"IF(n > 1, greatest(lowest, least(mean_value, {percentile_sql((1 - confidence) / 2)})), NULL) AS band_low",
        f"IF(n > 1, least(highest, greatest(mean_value, {percentile_sql((1 + confidence) / 2)})), NULL) AS band_high",
    )


def _resample_stratum(
    values: np.ndarray,
    seed: int,
    sizes: list[int],
    stratum_idx: int,
    num_resamples: int,
) -> np.ndarray:
    """Return one stratum's partial sum for each resample. All strata in a group draw the same multinomial counts."""
    probabilities = np.divide(sizes, sum(sizes))
    counts = np.random.default_rng(seed % 2**64).multinomial(
        sum(sizes), probabilities, num_resamples
    )[:, stratum_idx]
    rng = np.random.default_rng([seed % 2**64, stratum_idx + 1])
    sums = []
    chunk_size = max(1, _DRAW_BATCH_SIZE // len(values))
    for chunk_counts in np.split(counts, range(chunk_size, num_resamples, chunk_size)):
        samples = np.append(
            values.take(rng.integers(len(values), size=chunk_counts.sum())), 0
        )
        sums.append(
            np.add.reduceat(samples, np.cumsum(chunk_counts) - chunk_counts)
            * (chunk_counts > 0)
        )
    return np.concatenate(sums)


def trend_band(
    panel_df: DataFrame,
    measures: Sequence[str],
    seed: int = 0,
    num_resamples: int = NUM_RESAMPLES,
    confidence: float = CONFIDENCE_LEVEL,
    num_points: int = GRID_POINTS,
) -> DataFrame:
    """Regress close on each non-constant measure and evaluate the line and its confidence band on a uniform grid.

    Uses the Poisson bootstrap: each row gets a Poisson(1) weight in each resample, which needs no coordination
    between tasks. The weights are derived from a hash of the row key, so they don't depend on partitioning.
    """
    pairs_df = materialize(
        panel_df.selectExpr(
            f"xxhash64({seed}L, ticker, date) AS row_key", "close", *measures
        ),
        "pairs",
    )
    fits = (
        pairs_df.select(
            array(*(_line_fit_struct(name) for name in measures)).alias("fits")
        )
        .selectExpr("inline(fits)")
        .toArrow()
    )
    fits_df = broadcast(
        panel_df.sparkSession.createDataFrame(fits).filter("slope IS NOT NULL")
    )
    return (
        _fit_resampled_lines(
            pairs_df, measures, as_matrix(fits, ["mean_x", "mean_y"]), num_resamples
        )
        .join(fits_df, "measure")
        .withColumn("grid_pos", expr(f"explode(sequence(0, {num_points - 1}))"))
        .withColumn(
            "x", expr(f"low_x + (high_x - low_x) * (grid_pos / {num_points - 1})")
        )
        .withColumn(
            "refitted", expr("mean_y + shift_y + new_slope * (x - mean_x - shift_x)")
        )
        .groupBy(
            "measure", "grid_pos", "x", expr("intercept + slope * x").alias("fitted")
        )
        .agg(
            percentile("refitted", [(1 - confidence) / 2, (1 + confidence) / 2]).alias(
                "band"
            )
        )
        .selectExpr(
            "measure",
            "grid_pos",
            "x",
            "fitted",
            "band[0] AS band_low",
            "band[1] AS band_high",
        )
    )


def _fit_resampled_lines(
    pairs_df: DataFrame, measures: Sequence[str], means: np.ndarray, num_resamples: int
) -> DataFrame:
    """Return the slope and the shift from ``means`` per measure and resample, skipping those with no variance."""

    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        poisson_lookup = _poisson_table()
        sums = np.zeros((num_resamples, len(measures) * len(_REGRESSION_SUMS)))
        chunk_size = max(1, _DRAW_BATCH_SIZE // num_resamples)
        for batch in batches:
            x = as_matrix(batch, measures) - means[:, 0]
            y = as_matrix(batch, ["close"]) - means[:, 1]
            terms = np.stack([np.ones_like(x), x, y, x * x, x * y], axis=2)
            terms[np.isnan(x + y)] = 0
            keys = batch["row_key"].to_numpy().view(np.uint64)
            terms = terms.reshape(len(batch), -1)
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                sums += (
                    poisson_lookup.take(_random_words(keys[chunk], num_resamples)).T
                    @ terms[chunk]
                )
        key_arrays = [
            pa.array(list(measures) * num_resamples),
            np.repeat(np.arange(num_resamples), len(measures)),
        ]
        sum_arrays = sums.reshape(-1, len(_REGRESSION_SUMS)).T
        yield pa.RecordBatch.from_arrays(
            [*key_arrays, *sum_arrays], ["measure", "resample", *_REGRESSION_SUMS]
        )

    schema = to_ddl(
        {
            "measure": "string",
            "resample": "bigint",
            **dict.fromkeys(_REGRESSION_SUMS, "double"),
        }
    )
    return (
        pairs_df.mapInArrow(compute_weighted_sums, schema)
        .groupBy("measure", "resample")
        .agg(
            *(
                expr(f"try_divide(sum({name}), sum(weight)) AS {name}")
                for name in _REGRESSION_SUMS[1:]
            )
        )
        .filter("xx - x * x > 1e-12 * xx")
        .selectExpr(
            "measure",
            "x AS shift_x",
            "y AS shift_y",
            "(xy - x * y) / (xx - x * x) AS new_slope",
        )
    )


def _line_fit_struct(measure: str) -> Column:
    paired_x_sql = f"IF(close IS NULL, NULL, double({measure}))"
    return struct(
        lit(measure).alias("measure"),
        *least_squares(measure, "close"),
        expr(f"regr_avgx(close, {measure}) AS mean_x"),
        expr(f"regr_avgy(close, {measure}) AS mean_y"),
        expr(f"min({paired_x_sql}) AS low_x"),
        expr(f"max({paired_x_sql}) AS high_x"),
    )


def _poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps each 16-bit random word to a Poisson(1) count."""
    cdf = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
    return np.searchsorted(cdf, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(
        np.float64
    )


def _random_words(keys: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 16-bit words per key using SplitMix64 (Steele, Lea and Flood, 2014)."""
    words = keys[:, None] + np.arange(
        1, -(-count // 4) + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        words ^= words >> np.uint64(shift)
        words *= np.uint64(multiplier)
    words ^= words >> np.uint64(31)
    return words.view(np.uint16)[:, :count]
