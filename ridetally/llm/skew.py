"""Salted joins between rows and per-group aggregates when the join key is skewed."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    log2,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ridetally.llm.runtime import get_shuffle_partitions

SALT_COL = "_llm_salt"
MAX_SKEWED_KEYS = 20_000
ROWS_PER_SALT = 128


def salt_counts(groups: DataFrame, key_col: str, size_col: str) -> Column:
    """Build an expression that maps `key_col` to its number of salt buckets.

    `groups` has one row per key, with its row count in `size_col`. Only the `MAX_SKEWED_KEYS`
    largest groups are salted. This bounds the expression size, and any other group holds less than
    1 / `MAX_SKEWED_KEYS` of the rows. Counts are rounded up to powers of two, so each row needs
    only a few set lookups.
    """
    max_salts = 4 * get_shuffle_partitions(groups.sparkSession)
    large_groups = groups.filter(col(size_col) > ROWS_PER_SALT).orderBy(
        desc(size_col), key_col
    )
    n_salts = least(F.pow(2, ceil(log2(col(size_col) / ROWS_PER_SALT))), lit(max_salts))
    skewed_keys = (
        large_groups.limit(MAX_SKEWED_KEYS)
        .select(key_col, n_salts.cast("int"))
        .collect()
    )
    cases = (
        when(col(key_col).isin([key for key, _ in key_rows]), count)
        for count, key_rows in groupby(skewed_keys, key=lambda row: row[1])
    )
    return coalesce(*cases, lit(1)).cast("long")


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    key_col: str,
    size_col: str,
    spread_by: Column | str,
) -> DataFrame:
    """Inner-join `df` to `groups` (one row per key), salting skewed keys by a hash of `spread_by`.

    The result is partitioned by `key_col` and `SALT_COL`. Columns in `groups` replace columns of
    the same name in `df`.
    """
    n_salts = salt_counts(groups, key_col, size_col)
    value_cols = groups.drop(key_col).columns
    salted_df = df.drop(*value_cols).withColumn(
        SALT_COL, pmod(xxhash64(spread_by), n_salts)
    )
    replicated_groups = groups.withColumn(
        SALT_COL, explode(sequence(lit(0).cast("long"), n_salts - 1))
    )
    return salted_df.join(replicated_groups, [key_col, SALT_COL])
