"""Null-safe joins for nullable keys, such as the date and hour of a raw row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, collect_list, struct


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join on the named columns, keeping the left join keys."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def null_safe_anti_join(
    df: DataFrame, keys_df: DataFrame, period: Column, broadcast: bool = False
) -> DataFrame:
    """Return rows with no match in `keys_df`, using all its columns as a null-safe join key.

    Keys are collected into arrays by their first column and `period`, which must be derived from
    the key. This keeps a broadcast small, and a shuffle leaves each station month co-located and
    in order.
    """
    first_key, *other_keys = keys_df.columns
    key_struct = struct(*other_keys or [first_key])
    grouped_df = keys_df.groupBy(
        col(first_key).alias("_owner"), period.alias("_period")
    ).agg(collect_list(key_struct).alias("_listed"))
    conditions = [
        col(first_key).eqNullSafe(col("_owner")),
        period == col("_period"),
        array_contains("_listed", key_struct),
    ]
    return df.join(
        F.broadcast(grouped_df) if broadcast else grouped_df, conditions, "left_anti"
    )
