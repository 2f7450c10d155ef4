"""Loaders that deduplicate and enrich the raw feed to one row per station hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ridetally.operators.dedup import deduplicate_feed
from ridetally.operators.features import enrich
from ridetally.sources.inputs import RENTALS
from ridetally.sources.periods import PERIOD_COLUMN, SALT_COLUMN, month_of, with_salt


def load_hourly(
    spark: SparkSession,
    data_dir: str,
    together: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Load the first row per station hour with all derived columns. Invalid rows are kept.

    The result is lazy: unused columns are pruned, and filters on station, date and hour are
    pushed down to the scan. `together` and `num_partitions` are passed to `deduplicate_feed`.
    """
    return enrich(
        deduplicate_feed(RENTALS.read(spark, data_dir), together, num_partitions)
    )


def load_hourly_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same rows as `load_hourly`, distributed for writing to monthly partitions."""
    return enrich(deduplicate_by_month(RENTALS.read(spark, data_dir)))


def deduplicate_by_month(feed_df: DataFrame) -> DataFrame:
    """Return the first row per station hour with `period`, partitioned and sorted for writing."""
    salted_df = with_salt(feed_df.withColumn(PERIOD_COLUMN, month_of()), "station_id")
    return deduplicate_feed(salted_df, together=(PERIOD_COLUMN, SALT_COLUMN)).drop(
        SALT_COLUMN
    )
