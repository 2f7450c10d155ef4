"""Task sizing based on input size, so that sorts and aggregations fit in memory.

An hourly row is about fifteen times larger in memory than in Parquet. With Spark's default split
size and a fixed number of shuffle partitions, a larger feed would just spill more to disk.
"""

import re
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from ridetally.execution import (
    INITIAL_PARTITIONS_CONF,
    configured,
    get_initial_shuffle_partitions,
)
from ridetally.sources import storage
from ridetally.sources.inputs import RENTALS

# On-disk input bytes per shuffle partition.
PARTITION_BYTES = 4 << 20
# Maximum bytes a task reads from files or from a shuffle. Row groups cannot be split.
TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "parquet.block.size": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
}
# Estimated cost of opening a file, used to pack files into tasks. Spark's default is 4 MB.
SMALL_FILE_BYTES = {"spark.sql.files.openCostInBytes": 16 << 10}


def estimate_shuffle_partitions(spark: SparkSession, pattern: str) -> int:
    """Estimate shuffle partitions from the size of matching files, never below the session's count."""
    total_bytes = sum(
        storage.size_in_bytes(spark, path) for path in storage.find(spark, pattern)
    )
    return max(get_initial_shuffle_partitions(spark), total_bytes // PARTITION_BYTES)


def limit_task_size(spark: SparkSession, pattern: str) -> AbstractContextManager[None]:
    """Temporarily cap task size and scale the number of tasks with the input size."""
    conf = {key: cap_byte_setting(spark, key, size) for key, size in TASK_BYTES.items()}
    return configured(
        spark,
        {
            **conf,
            INITIAL_PARTITIONS_CONF: str(estimate_shuffle_partitions(spark, pattern)),
        },
    )


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily pack up to about a thousand small files into each task instead of a few."""
    limits = TASK_BYTES | SMALL_FILE_BYTES
    return configured(
        spark, {key: cap_byte_setting(spark, key, size) for key, size in limits.items()}
    )


def sized_to_feed(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run its actions with tasks sized for the feed in its data directory."""

    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        with limit_task_size(spark, RENTALS.path(data_dir)):
            return job(spark, data_dir, *args, **kwargs)

    return wrapper


def cap_byte_setting(spark: SparkSession, conf_key: str, max_bytes: int) -> str:
    """Return `max_bytes` as a config string, or the session's value in bytes if that is lower."""
    size_match = re.fullmatch(
        r"(\d+)([kmgt]?)b?", (spark.conf.get(conf_key, None) or "").lower()
    )
    if size_match:
        max_bytes = min(
            max_bytes, int(size_match[1]) << 10 * ["", *"kmgt"].index(size_match[2])
        )
    return str(max_bytes)
