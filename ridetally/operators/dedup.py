"""Deduplicate rows by key deterministically, using an explicit sort order.

Duplicates are reduced before the shuffle, so a heavily duplicated station hour does not overload
its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, xxhash64

from ridetally.operators.ranking import SortOrder, top_n_per_group
from ridetally.schemas import HOUR_KEY

# The sampling rate (1 in N rows), and the sampled row count that marks an hour as a hot key.
_PROBED_ONE_IN, _FLOOD_PROBES = 1024, 16


def keep_first(rows: DataFrame, key: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key in the given order. Null key values compare as equal."""
    return top_n_per_group(rows, key, order, 1).drop("position")


def deduplicate_feed(
    feed_df: DataFrame, together: Sequence[str] = (), num_partitions: int | None = None
) -> DataFrame:
    """Keep the row with the lowest `row_no` per station hour, even if its duplicates differ.

    `row_no` is unique, so each column can be aggregated independently. This avoids a sort and
    lets Spark push column pruning down to the scan.

    However, it shuffles `row_no` once per column and spreads the hours across partitions. Jobs
    that keep many columns should pass their next step's partition columns as `together`; these
    must be determined by the station hour. Both steps then share a single shuffle of whole rows,
    into `num_partitions` partitions if given.
    """
    if together:
        filtered_df = _prefilter_hot_keys(feed_df)
        partitioned_df = (
            filtered_df.repartition(num_partitions, *together)
            if num_partitions
            else filtered_df.repartition(*together)
        )
        return keep_first(
            partitioned_df, list(dict.fromkeys([*together, *HOUR_KEY])), ["row_no"]
        )
    agg_exprs = [
        expr(f"min_by(`{name}`, row_no) AS `{name}`")
        for name in feed_df.columns
        if name not in (*HOUR_KEY, "row_no")
    ]
    deduped_df = feed_df.groupBy(*HOUR_KEY).agg(
        F.min("row_no").alias("row_no"), *agg_exprs
    )
    return deduped_df.selectExpr(*(f"`{name}`" for name in feed_df.columns))


def _prefilter_hot_keys(feed_df: DataFrame) -> DataFrame:
    """Drop hot-key rows that follow the key's earliest sampled row, as they cannot be first."""
    hot_keys_df = (
        feed_df.filter(xxhash64("row_no") % _PROBED_ONE_IN == 0)
        .groupBy(*(col(name).alias(f"_flood_{name}") for name in HOUR_KEY))
        .agg(F.min("row_no").alias("_earliest"), count("*").alias("_probes"))
        .filter(col("_probes") >= _FLOOD_PROBES)
    )
    key_conditions = [col(name).eqNullSafe(col(f"_flood_{name}")) for name in HOUR_KEY]
    is_later = col("row_no") > col("_earliest")
    return feed_df.join(
        broadcast(hot_keys_df), [*key_conditions, is_later], "left_anti"
    )
