"""Table compaction: merge small files and drop superseded or deleted rows."""

import math
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from ridetally.execution import run_concurrently
from ridetally.sources import storage
from ridetally.sources.amendments import AmendableTable

TARGET_FILE_BYTES = 256 << 20


class CompactionError(RuntimeError):
    """The compacted rows do not match the table, so their partitions were left unchanged."""


class FileStats(NamedTuple):
    """Data file count and total size."""

    n_files: int
    n_bytes: int


def get_file_stats(table: AmendableTable, period: int | None = None) -> FileStats:
    """Return file statistics for a table and its amendments, optionally for a single period."""
    partition_dirs = [
        source_table.folder_of(stored_period)
        for source_table in (table, table.amendments)
        for stored_period in source_table.periods()
        if period in (None, stored_period)
    ]
    return FileStats(
        sum(storage.count(table.spark, f"{path}/*.parquet") for path in partition_dirs),
        sum(storage.size_in_bytes(table.spark, path) for path in partition_dirs),
    )


def compact_files(
    table: AmendableTable, file_bytes: int = TARGET_FILE_BYTES
) -> set[int]:
    """Apply amendments, merge files up to about `file_bytes` and return the rewritten periods.

    Large files are not split, so a partition's file count never grows. A partition is skipped if
    it has neither amendments nor excess files, or is unchanged since it was compacted to this size.
    New rows are staged and verified against the table before any files are replaced, and
    `table.read()` returns the same rows at every step, even after a crash.
    """
    if file_bytes < 1:
        raise ValueError("the file size must be positive")
    table.recover()
    amended_periods = table.amendments.periods()
    file_counts = {}
    for period in table.periods() | amended_periods:
        stats = get_file_stats(table, period)
        target_count = max(1, min(stats.n_files, math.ceil(stats.n_bytes / file_bytes)))
        is_compacted = storage.exists(
            table.spark, _compaction_marker(table, period, stats, file_bytes)
        )
        if period in amended_periods or (
            target_count < stats.n_files and not is_compacted
        ):
            file_counts[period] = target_count
    if not file_counts:
        return set()
    for batch in table.in_portions(file_counts):
        batch_df = table.read(batch)
        batch_file_counts = {period: file_counts[period] for period in batch}
        table.rewrite(
            set(batch),
            batch_df,
            batch_file_counts,
            check=partial(_verify_checksums, current=batch_df),
        )
    if amended_periods:
        table.amendments.clear()
    for period in file_counts:
        # Merging shrinks the data, so write a marker to keep that from triggering another merge.
        if (
            file_counts[period] > 1
            and (stats := get_file_stats(table, period)).n_files > 1
        ):
            storage.write_text(
                table.spark, _compaction_marker(table, period, stats, file_bytes)
            )
    return set(file_counts)


def _compaction_marker(
    table: AmendableTable, period: int, stats: FileStats, file_bytes: int
) -> str:
    """Return the path of the marker that flags a partition's current files as compacted."""
    return f"{table.folder_of(period)}/_COMPACTED-{file_bytes}-{stats.n_files}-{stats.n_bytes}"


def _verify_checksums(staged: DataFrame, current: DataFrame) -> None:
    actual, expected = run_concurrently(
        staged.sparkSession,
        lambda: _checksum(staged),
        lambda: _checksum(current.select(*staged.columns)),
    )
    if actual != expected:
        raise CompactionError(
            f"the compacted copy has {actual}, but the table has {expected}"
        )


def _checksum(df: DataFrame) -> Row:
    """Return the row count and hash sum. `xxhash64` skips nulls, so null flags are hashed too."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns)).cast("decimal(20,0)")
    return df.agg(count("*").alias("n_rows"), F.sum(row_hash).alias("checksum")).first()
