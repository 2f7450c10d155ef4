"""Rankings and running totals within groups, from a few rows to billions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    first,
    isnull,
    lit,
    row_number,
)

SortOrder = Sequence[Column | str]


def with_position(df: DataFrame, by: Sequence[str], order: SortOrder) -> DataFrame:
    """Add a 1-based `position` per group. Each group is sorted in one task, so keep it small."""
    return df.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )


def rank_by_measure(
    df: DataFrame, by: Sequence[str], measure: str, tiebreaker: str
) -> DataFrame:
    """Add `position` by descending `measure`, with nulls last and ties ordered by `tiebreaker`."""
    return with_position(df, by, [desc_nulls_last(measure), tiebreaker])


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `position`.

    Groups may be of any size: Spark applies the limit in every task before the shuffle.
    """
    return with_position(df, by, order).filter(col("position") <= limit)


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    bucket: Column,
    order: SortOrder,
    weight: Column,
    group_sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add `preceding`, the running total of `weight` per group, excluding the current row.

    Rows are ordered by `bucket`, then by `order`. To avoid sorting a whole group in one task, each
    bucket is sorted independently and only the bucket totals are shuffled to a single partition.
    `group_sums` maps additional output columns to expressions summed over the whole group.
    """
    sum_exprs = group_sums or {}
    bucketed_df = df.withColumns({"_block": bucket, "_weight": weight})
    group_window = Window.partitionBy(*by)

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("_weight").over(_running_frame(window)) - col("_weight")

    # Prepend an offset row to each bucket, holding the total weight of all earlier buckets.
    offsets_df = (
        bucketed_df.groupBy(*by, "_block")
        .agg(
            F.sum("_weight").alias("_weight"),
            *(F.sum(v).alias(k) for k, v in sum_exprs.items())
        )
        .withColumns(
            {
                "_opens": lit(True),
                "_weight": sum_preceding(group_window.orderBy("_block")),
                **{name: F.sum(name).over(group_window) for name in sum_exprs},
            }
        )
    )
    bucket_window = Window.partitionBy(*by, "_block").orderBy(
        asc_nulls_last("_opens"), *order
    )
    group_totals = {
        name: first(name).over(_running_frame(bucket_window)) for name in sum_exprs
    }
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns({"preceding": sum_preceding(bucket_window), **group_totals})
        .filter(isnull("_opens"))
        .drop("_block", "_weight", "_opens")
    )


def _running_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
