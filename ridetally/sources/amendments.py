"""Merge-on-read upserts and deletes, with a write cost proportional to the rows changed.

Parquet files are immutable, and late rows and corrections affect nearly every partition. Upserts
and deletes are therefore appended to a small amendments table and merged in at read time.
"""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from ridetally.operators.dedup import keep_first
from ridetally.operators.joins import null_safe_anti_join
from ridetally.schemas import BOOLEAN, LONG, fields, build_schema
from ridetally.sources import storage
from ridetally.sources.tables import TableSpec, PartitionedTable

# Amendments may exceed the base table's size by this much before a stream compacts them.
TOLERATED_BYTES = 64 << 20
# For amendments up to this size, broadcast their keys to avoid shuffling the base table.
BROADCAST_BYTES = 64 << 20


class AmendableTable(PartitionedTable):
    """A merge-on-read table with one row per key and pending changes in `NAME_amendments`.

    Tools that read the table directory directly see those changes only after `compact`.
    """

    def __init__(self, spark: SparkSession, base_dir: str, spec: TableSpec):
        super().__init__(spark, base_dir, spec)
        amendments_spec = replace(
            spec,
            name=f"{spec.name}_amendments",
            schema=build_schema(
                spec.schema, fields(LONG, "version"), fields(BOOLEAN, "removed")
            ),
            optional=tuple(spec.schema.names),
        )
        self.amendments = PartitionedTable(spark, base_dir, amendments_spec)

    def read(self, periods: Collection[int] | None = None) -> DataFrame:
        """Read the table with amendments applied, optionally limited to `periods`."""
        base_df = super().read(periods)
        amended_periods = self.amendments.periods()
        if periods is not None:
            amended_periods.intersection_update(periods)
        if not amended_periods:
            return base_df
        key_cols = self.layout.key
        changes_df = self.amendments.read(amended_periods)
        use_broadcast = (
            sum(map(self._amended_bytes, amended_periods)) <= BROADCAST_BYTES
        )
        unchanged_df = null_safe_anti_join(
            base_df, changes_df.select(*key_cols), self.layout.period(), use_broadcast
        )
        latest_df = keep_first(changes_df, key_cols, [desc("version")]).filter(
            "NOT removed"
        )
        return unchanged_df.unionByName(latest_df.drop("version", "removed"))

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table, clear its amendments and read it back."""
        written_df = super().overwrite(rows)
        if not self.is_amended():
            return written_df
        self.amendments.clear()
        return self.read()

    def is_amended(self) -> bool:
        """Return whether changes are pending. If so, only never-used keys are safe to `append`."""
        return bool(self.amendments.periods())

    def amend(self, rows: DataFrame, outdated: DataFrame | None = None) -> None:
        """Upsert `rows` by key and delete the keys that appear only in `outdated`.

        Existing files are not modified, and the call is safe to retry after a partial failure.
        """
        self.recover()
        key_cols = self.layout.key
        changes_df = self._given(rows).withColumn("removed", lit(False))
        if outdated is not None:
            tombstones_df = outdated.select(*key_cols, lit(True).alias("removed"))
            combined_df = changes_df.unionByName(
                tombstones_df, allowMissingColumns=True
            )
            changes_df = keep_first(combined_df, key_cols, ["removed"])
        version = lit(self._last_version() + 1).cast(LONG)
        self.amendments.append(changes_df.withColumn("version", version))

    def compact(self) -> None:
        """Merge amendments into the base table, rewriting only the affected partitions."""
        self.recover()
        if amended_periods := self.amendments.periods():
            self.rewrite(amended_periods, self.read(amended_periods))
            self.amendments.clear()

    def compact_if_overgrown(self) -> None:
        """Compact once the amendments are large enough to amortize the cost of the rewrite."""
        excess_bytes = self.amendments.size_in_bytes() - TOLERATED_BYTES
        if excess_bytes > 0 and excess_bytes > self.size_in_bytes():
            self.compact()

    def in_portions(self, periods: Collection[int]) -> list[list[int]]:
        """Split periods into batches whose amendments are small enough to broadcast."""
        batches, remaining_bytes = [], -1
        amended_periods = self.amendments.periods()
        for period in sorted(periods):
            period_bytes = (
                self._amended_bytes(period) if period in amended_periods else 0
            )
            if period_bytes > remaining_bytes:
                batches.append([])
                remaining_bytes = BROADCAST_BYTES
            batches[-1].append(period)
            remaining_bytes -= period_bytes
        return batches

    def _amended_bytes(self, period: int) -> int:
        return storage.size_in_bytes(self.spark, self.amendments.folder_of(period))

    def _last_version(self) -> int:
        if not self.is_amended():
            return 0
        return self.amendments.read().agg(F.max("version")).first()[0] or 0
