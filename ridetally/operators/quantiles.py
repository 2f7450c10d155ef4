"""Exact quantiles for groups too large for a single task.

Spark's `percentile` holds every distinct value of a group in one buffer. That works for a station,
whose row count is bounded by the date range, but not for a city, which may hold a third of the
feed. This module counts values first, then ranks them in narrow buckets across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    log1p,
    signum,
    sqrt,
    try_divide,
    when,
)

from ridetally.operators.ranking import with_running_total
from ridetally.operators.reshape import explode_records

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Buckets have equal width on a log scale: about 0.1% of their values, regardless of unit.
_BUCKETS_PER_LOG_UNIT = 1024


def count_values(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the `occurrences` of each distinct `value` per group.

    Nulls get a count of 0, so all-null groups are preserved.
    """
    return values_df.groupBy(*by, "value").agg(count("value").alias("occurrences"))


def rank_values(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the `preceding` value count and the group's `n` and `sum` to `count_values` output."""
    value = col("value").cast("double")
    occurrences = col("occurrences")
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    group_sums = {"n": occurrences, "sum": value * occurrences}
    return with_running_total(counts_df, by, bucket, ["value"], occurrences, group_sums)


def quantile(q: float) -> Column:
    """Return an aggregate over `rank_values` output that interpolates at position `q * (n - 1)`."""
    position = (col("n") - 1) * q

    def value_at(index: Column) -> Column:
        return F.max(when(col("preceding") <= index, col("value").cast("double")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def describe(rows: DataFrame, by: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per group and measure."""
    # Avoid `unpivot`: Spark would recompute the value counts for each use instead of reusing them.
    values_df = rows.select(
        *by,
        explode_records(
            {"measure": name, "value": col(name).cast("double")} for name in measures
        ),
    )
    group_cols = [*by, "measure"]
    n = F.max("n")
    min_value = F.min("value")
    max_value = F.max("value")
    mean = try_divide("sum", "n")
    sum_of_squares = F.sum(col("occurrences") * (col("value") - mean) ** 2)
    variance = try_divide(
        when(min_value == max_value, 0.0).otherwise(sum_of_squares), n - 1
    )
    return (
        rank_values(count_values(values_df, group_cols), group_cols)
        .groupBy(*group_cols)
        .agg(
            n.alias("n"),
            F.max(mean).alias("mean"),
            sqrt(variance).alias("std"),
            min_value.alias("min"),
            *(quantile(q).alias(name) for name, q in QUARTILES.items()),
            max_value.alias("max"),
        )
    )
