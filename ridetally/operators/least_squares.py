"""Fit a linear regression per group with a single aggregation.

Spark reduces each group, regardless of size, to its means and covariances. The resulting normal
equations are solved within the group's row using the sweep operator (Goodnight, 1979).
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    covar_pop,
    expr,
    lit,
    sequence,
    transform,
    try_divide,
    var_pop,
    when,
)

# A feature is collinear if earlier ones leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def fit_least_squares(
    df: DataFrame,
    by: Sequence[str],
    target_col: str,
    feature_cols: Sequence[str],
    penalties: Mapping[str, float] | None = None,
) -> DataFrame:
    """Regress `target_col` on an intercept and `feature_cols` per group, ignoring rows with nulls.

    Returns `n`, `intercept`, the `slopes` array, their row-major `covariance` matrix, and `r2`. All
    but `n` are null if the solution is not unique. `penalties` maps features to ridge penalties.
    """
    col_names = [*feature_cols, target_col]
    n_features = len(feature_cols)
    is_complete = expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))
    values_df = df.select(
        *by, *(when(is_complete, col(c).cast("double")).alias(c) for c in col_names)
    )
    moments_df = values_df.groupBy(*by).agg(
        count(target_col).alias("n"),
        array(
            *(try_divide(F.sum(name), count(target_col)) for name in col_names)
        ).alias("means"),
        _scatter_matrix(col_names, penalties or {}).alias("scatter"),
    )

    def get_entry(matrix_col: str, row: int, column: int) -> Column:
        return col(matrix_col)[row * (n_features + 1) + column]

    has_enough_rows = col("n") > n_features - len(penalties or {})
    slopes = F.slice("swept", n_features * (n_features + 1) + 1, n_features)
    explained_mean = sum(
        get_entry("swept", n_features, i) * col("means")[i] for i in range(n_features)
    )
    rss = F.abs(get_entry("swept", n_features, n_features))
    residual_variance = when(
        col("n") > n_features + 1, rss / (col("n") - n_features - 1)
    )
    neg_inverse = F.filter(
        F.slice("swept", 1, n_features * (n_features + 1)),
        lambda _, i: i % (n_features + 1) < n_features,
    )
    return moments_df.withColumn(
        "swept", when(has_enough_rows, _sweep(col("scatter"), n_features))
    ).select(
        *by,
        "n",
        (col("means")[n_features] - explained_mean).alias("intercept"),
        slopes.alias("slopes"),
        transform(neg_inverse, lambda entry: -entry * residual_variance).alias(
            "covariance"
        ),
        (1 - try_divide(rss, get_entry("scatter", n_features, n_features))).alias("r2"),
    )


def _scatter_matrix(col_names: Sequence[str], penalties: Mapping[str, float]) -> Column:
    """Build the row-major scatter matrix. Constant columns get exactly zero variance."""
    n = count(col_names[-1])
    entries = {}
    for name in col_names:
        variance = when(F.min(name) < F.max(name), var_pop(name)).otherwise(0.0)
        entries[name, name] = n * variance + penalties.get(name, 0.0)
    for col_a, col_b in combinations(col_names, 2):
        entries[col_a, col_b] = entries[col_b, col_a] = n * covar_pop(col_a, col_b)
    return array(*(entries[row, column] for row in col_names for column in col_names))


def _sweep(scatter: Column, n_features: int) -> Column:
    """Sweep the first `n_features` pivots of a square matrix of order `n_features + 1`.

    Returns null if a pivot is numerically zero.
    """
    width = n_features + 1

    def sweep_pivot(matrix: Column, pivot: Column) -> Column:
        diagonal_index = pivot * (width + 1)
        pivot_value = matrix[diagonal_index]

        def sweep_entry(entry: Column, index: Column) -> Column:
            row = (index / width).cast("int")
            column = index % width
            pivot_product = matrix[row * width + pivot] * matrix[pivot * width + column]
            return (
                when(index == diagonal_index, -1 / pivot_value)
                .when((row == pivot) | (column == pivot), entry / pivot_value)
                .otherwise(entry - pivot_product / pivot_value)
            )

        return when(
            pivot_value > scatter[diagonal_index] * _COLLINEARITY_TOLERANCE,
            transform(matrix, sweep_entry),
        )

    return aggregate(sequence(lit(0), lit(n_features - 1)), scatter, sweep_pivot)
