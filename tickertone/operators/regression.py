"""Per-group comparison of nested least-squares models, from a single aggregation of cross products."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, expr, least, lit, try_divide, when

# A term is treated as collinear if the earlier terms leave less than this fraction of its sum of squares unexplained.
RANK_TOLERANCE = 1e-10


def residual_sums_of_squares(
    df: DataFrame, by: Sequence[str], target: str, models: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return, per group, ``n`` and one column per model with its residual sum of squares for predicting ``target``.

    Each model adds its terms (SQL expressions) to those of the previous model; ``1`` is the intercept. All models are
    fitted to the same ``n`` rows, those without nulls. A rank-deficient model gives null, and an exact fit gives 0.
    Only sums are shuffled, so groups can be of any size.
    """
    terms = [*(term for added_terms in models.values() for term in added_terms), target]
    size, indices = len(terms), range(len(terms))
    term_values = df.selectExpr(
        *by, *(f"double({term}) AS term_{i}" for i, term in enumerate(terms))
    )
    is_complete = " AND ".join(f"term_{i} IS NOT NULL" for i in indices)
    sums = (
        term_values.withColumn("complete", expr(is_complete))
        .groupBy(*by)
        .agg(
            count_if("complete").alias("n"),
            *(
                expr(f"sum(IF(complete, term_{a} * term_{b}, 0)) AS sum_{a}_{b}")
                for a, b in combinations_with_replacement(indices, 2)
            ),
        )
    )
    gram_matrix = array(
        *(f"sum_{min(a, b)}_{max(a, b)}" for a, b in product(indices, indices))
    )
    # Gaussian elimination of a term leaves the cross products of the residuals; the last entry is the target's RSS.
    pivot = f"IF(m[k * {size + 1}] > {RANK_TOLERANCE}D * cells[k * {size + 1}], m[k * {size + 1}], NULL)"
    elimination_step = f"transform(m, (value, at) -> value - m[at - at % {size} + k] * m[k * {size} + at % {size}] / {pivot})"
    last_index = size * size - 1
    rss = f"IF(m[{last_index}] <= {RANK_TOLERANCE}D * cells[{last_index}], 0D, m[{last_index}])"
    rss_exprs, num_terms = [], 0
    for name, added_terms in models.items():
        num_terms += len(added_terms)
        rss_exprs.append(
            f"aggregate(sequence(0, {num_terms - 1}), cells, (m, k) -> {elimination_step}, m -> {rss}) AS {name}"
        )
    return sums.select(*by, "n", gram_matrix.alias("cells")).selectExpr(
        *by, "n", *rss_exprs
    )


def f_test(
    restricted_rss: Column, full_rss: Column, num_added_terms: int, residual_dof: Column
) -> list[Column]:
    """Return the ``f_statistic`` and ``p_value`` for added terms that reduce ``restricted_rss`` to ``full_rss``.

    ``residual_dof`` is the row count minus the number of terms in the full model. ``num_added_terms`` must be even, so
    that the tail of the F distribution is a finite sum. An exact fit has a p-value of 0 and a null statistic.
    """
    if num_added_terms < 2 or num_added_terms % 2:
        raise ValueError("The number of added terms must be even and positive.")
    rss_ratio = when(
        (residual_dof > 0) & (restricted_rss > 0) & full_rss.isNotNull(),
        least(full_rss / restricted_rss, lit(1.0)),
    )
    series = lit(1.0)
    for k in range(num_added_terms // 2 - 1, 0, -1):
        series = 1 + series * (residual_dof / 2 + k - 1) / k * (1 - rss_ratio)
    statistic = try_divide(1 - rss_ratio, rss_ratio) * residual_dof / num_added_terms
    return [
        statistic.alias("f_statistic"),
        (F.pow(rss_ratio, residual_dof / 2) * series).alias("p_value"),
    ]
