"""Output tables stored as plain, snappy-compressed Parquet that any tool can read."""

import json
import secrets
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ridetally.execution import configured
from ridetally.sources import storage
from ridetally.sources.periods import (
    NO_PERIOD,
    PERIOD_COLUMN,
    rebalance_by_period,
    repartition_by_file_count,
    no_period,
    parse_periods,
)

# A task that writes a single period needs no sort, but Spark only skips it with this setting.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def parquet_writer(rows: DataFrame, mode: str = "overwrite") -> DataFrameWriter:
    """Return a writer with snappy compression and static overwrite, regardless of session config."""
    return rows.write.mode(mode).options(
        compression="snappy", partitionOverwriteMode="static"
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path`, overwriting any existing table, and read them back.

    Reading back truncates the lineage, so downstream plans survive executor loss.
    """
    parquet_writer(rows).parquet(path)
    return read_table(rows.sparkSession, rows.schema, path)


def read_table(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read `paths` with an explicit schema, or return an empty DataFrame if none are given."""
    if not paths:
        return spark.range(1).drop("id").to(schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


@dataclass(frozen=True)
class TableSpec:
    """A table's directory name, schema, key columns and partition expression.

    Writers may omit `optional` columns. `derive` adds the `derived` columns as the last step of
    every write, so they are never shuffled and never stale.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    period: Callable[[], Column] = no_period
    optional: tuple[str, ...] = ()
    derived: tuple[str, ...] = ()
    derive: Callable[[DataFrame], DataFrame] | None = None


class PartitionedTable:
    """A table partitioned by period, so that updates rewrite only the affected partitions.

    Concurrent writers are not supported. Input that already has a `period` column is assumed to
    be correctly distributed and is written without a shuffle.
    """

    def __init__(self, spark: SparkSession, base_dir: str, spec: TableSpec):
        self.spark = spark
        self.layout = spec
        self.path = f"{base_dir}/{spec.name}"
        self._staging = f"{self.path}/_staging"

    def periods(self) -> set[int]:
        """Return the periods that have a partition directory."""
        return parse_periods(storage.list_names(self.spark, self.path))

    def folder_of(self, period: int) -> str:
        """Return the partition directory for a period."""
        return f"{self.path}/{PERIOD_COLUMN}={period}"

    def read(self, periods: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table, or only `periods` without listing files in other partitions.

        Partitions with an in-progress or interrupted publish are read from the staged copy.
        """
        schema = self.layout.schema
        pending_rewrites = self._unpublished()
        if periods is None and not pending_rewrites:
            return read_table(self.spark, schema, self.path).drop(PERIOD_COLUMN)
        published = self.periods().difference(*pending_rewrites.values())
        requested = (
            published.union(*pending_rewrites.values())
            if periods is None
            else set(periods)
        )
        df = read_table(
            self.spark, schema, *map(self.folder_of, sorted(published & requested))
        )
        for staging_dir in pending_rewrites:
            staged_df = read_table(self.spark, schema, staging_dir).filter(
                self.layout.period().isin(*requested)
            )
            df = df.unionByName(
                self.layout.derive(staged_df) if self.layout.derive else staged_df
            )
        return df

    def stored_columns(self) -> list[str]:
        """Return the column names stored in the Parquet files."""
        return self.spark.read.parquet(self.path).drop(PERIOD_COLUMN).columns

    def size_in_bytes(self) -> int:
        """Return the total size of the table's partitions."""
        return sum(
            storage.size_in_bytes(self.spark, self.folder_of(p)) for p in self.periods()
        )

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back.

        Existing data stays readable until all new files are written, so a failed job leaves it
        unchanged.
        """
        self.recover()
        if existing_periods := self.periods():
            self.replace(existing_periods, rows)
        else:
            parquet_writer(self._arranged(rows)).parquet(
                self.path, partitionBy=PERIOD_COLUMN
            )
            self._keep_schema_on_file()
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        writer = parquet_writer(self._arranged(rows), "append")
        # With the default attempt ID, the commit would also publish output left by a killed job.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbelow(2**30) + 1
        )
        writer.parquet(self.path, partitionBy=PERIOD_COLUMN)

    def replace(
        self,
        periods: set[int],
        rows: DataFrame,
        file_counts: Mapping[int, int] | None = None,
    ) -> None:
        """Overwrite `periods` with `rows`. If given, `file_counts` caps the files per partition.

        A crash during the directory swap can leave a partition missing. Use `rewrite` if the rows
        come from this table and cannot be recomputed.
        """
        old_files = {
            period: f"{self.folder_of(period)}/{name}"
            for period in periods
            for name in storage.list_names(self.spark, self.folder_of(period), limit=1)
        }
        writer = parquet_writer(self._arranged(rows, file_counts))
        writer.option("partitionOverwriteMode", "dynamic")
        with configured(self.spark, _UNSORTED_WRITE_CONF if file_counts else {}):
            writer.parquet(self.path, partitionBy=PERIOD_COLUMN)
        # Dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
        for period, old_file in old_files.items():
            if storage.exists(self.spark, old_file):
                self._replace_with_nothing(period)
        self._keep_schema_on_file()

    def clear(self) -> None:
        """Remove all partitions."""
        empty_df = self._arranged(read_table(self.spark, self.layout.schema))
        parquet_writer(empty_df).parquet(self.path, partitionBy=PERIOD_COLUMN)

    def rewrite(
        self,
        periods: set[int],
        rows: DataFrame,
        file_counts: Mapping[int, int] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite `periods` with `rows` derived from this table, using a staged copy.

        The new data is fully staged before any of it is published, and `check` can reject it by
        raising. If the process crashes during the directory swap, `recover` completes the rewrite
        from the staged copy.
        """
        with storage.scratch_folder(
            self.spark, "rewrite", self._staging
        ) as staging_dir:
            staged_df = write_table(self._given(rows), staging_dir)
            if check:
                check(staged_df)
            storage.write_text(
                self.spark, f"{staging_dir}/_PERIODS", json.dumps(sorted(periods))
            )
            self._publish_staged(staging_dir, periods, file_counts)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before a read-modify-write operation."""
        for staging_dir, periods in self._unpublished().items():
            self._publish_staged(staging_dir, periods)

    def _unpublished(self) -> dict[str, set[int]]:
        """Map each complete but not fully published staging directory to its periods."""
        names = storage.list_names(self.spark, self._staging)
        return {
            staging_dir: set(
                json.loads(storage.read_text(self.spark, f"{staging_dir}/_PERIODS"))
            )
            for staging_dir in (f"{self._staging}/{name}" for name in names)
            if storage.exists(self.spark, f"{staging_dir}/_PERIODS")
            and not storage.exists(self.spark, f"{staging_dir}/_PUBLISHED")
        }

    def _publish_staged(
        self,
        staging_dir: str,
        periods: set[int],
        file_counts: Mapping[int, int] | None = None,
    ) -> None:
        self.replace(
            periods,
            read_table(self.spark, self.layout.schema, staging_dir),
            file_counts,
        )
        storage.write_text(self.spark, f"{staging_dir}/_PUBLISHED")

    def _replace_with_nothing(self, period: int) -> None:
        self.spark.sql(
            f"INSERT OVERWRITE {{table}} PARTITION ({PERIOD_COLUMN} = {period}) SELECT * FROM {{nothing}}",
            table=read_table(self.spark, self.layout.schema, self.path),
            nothing=read_table(self.spark, self.layout.schema),
        )

    def _keep_schema_on_file(self) -> None:
        """Write a schema-only file for an empty table, so that other tools can still open it."""
        if not self.periods():
            empty_df = read_table(self.spark, self.layout.schema)
            parquet_writer(empty_df, "append").parquet(self.folder_of(NO_PERIOD))

    def _given(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        """Select non-derived columns and `extra_cols`, filling missing optional columns with null."""
        schema = self.layout.schema
        missing_cols = set(self.layout.optional) - set(rows.columns)
        filled_df = rows.withColumns(
            {n: lit(None).cast(schema[n].dataType) for n in missing_cols}
        )
        return filled_df.selectExpr(
            *(n for n in schema.names if n not in self.layout.derived), *extra_cols
        )

    def _arranged(
        self, rows: DataFrame, file_counts: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Return rows with the full schema and `period`, partitioned and ordered for writing."""
        if PERIOD_COLUMN in rows.columns and not file_counts:
            rows = self._given(rows, PERIOD_COLUMN)
        else:
            rows = self._given(rows).withColumn(PERIOD_COLUMN, self.layout.period())
            hash_col = self.layout.key[0]
            rows = (
                repartition_by_file_count(rows, file_counts, hash_col)
                if file_counts
                else rebalance_by_period(rows, hash_col)
            )
        if self.layout.derive:
            rows = self.layout.derive(
                rows if file_counts else rows.sortWithinPartitions(PERIOD_COLUMN)
            )
        return rows.selectExpr(*self.layout.schema.names, PERIOD_COLUMN)
