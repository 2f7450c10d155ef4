"""Manage the hourly, daily and weekly tables in one output folder and keep them in sync."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from ridetally import schemas
from ridetally.execution import run_concurrently
from ridetally.functions.aggregates import sum_or_zero
from ridetally.functions.dates import week_key
from ridetally.operators.features import enrich
from ridetally.operators.summaries import (
    filter_dated_rows,
    summarise_days,
    summarise_weeks,
)
from ridetally.sources.amendments import AmendableTable
from ridetally.sources.periods import month_of, with_adjacent_months, year_of
from ridetally.sources.storage import scratch_folder
from ridetally.sources.tables import TableSpec, write_table

HOURLY = TableSpec(
    "hourly",
    schemas.HOURLY,
    schemas.HOUR_KEY,
    month_of,
    derived=tuple(schemas.DERIVED.names),
    derive=enrich,
)
UPLOADED_HOURLY = replace(HOURLY, schema=schemas.UPLOADED_HOURLY)
# Reads tables written with either spec above, preserving lineage columns when rewriting a month.
AMENDED_HOURLY = replace(
    HOURLY, schema=schemas.AMENDED_HOURLY, optional=schemas.LINEAGE_COLUMNS
)
DAILY = TableSpec(
    "daily", schemas.DAILY, ("station_id", "date"), partial(month_of, "date")
)
WEEKLY = TableSpec("weekly", schemas.WEEKLY, ("station_id", "year", "week"), year_of)


class Warehouse:
    """The three stored tables. Both summaries are always computed from the stored hourly rows."""

    def __init__(
        self, spark: SparkSession, folder: str, hourly_spec: TableSpec = HOURLY
    ):
        self.spark = spark
        self.folder = folder
        self.hourly = AmendableTable(spark, folder, hourly_spec)
        self.daily = AmendableTable(spark, folder, DAILY)
        self.weekly = AmendableTable(spark, folder, WEEKLY)
        self.tables = {
            "hourly": self.hourly,
            "daily": self.daily,
            "weekly": self.weekly,
        }

    def load(self, hourly: DataFrame) -> None:
        """Overwrite all three tables from `hourly`, which must have one row per station hour."""
        self.hourly.overwrite(hourly)
        run_concurrently(self.spark, self.rebuild_daily, self.rebuild_weekly)

    def rebuild_daily(self) -> None:
        """Rebuild the daily table from the hourly table."""
        self.daily.overwrite(summarise_days(self.hourly.read()))

    def rebuild_weekly(self) -> None:
        """Rebuild the weekly table from the hourly table."""
        self.weekly.overwrite(summarise_weeks(self.hourly.read()))

    def refresh_summaries(
        self,
        changes: DataFrame,
        months: set[int],
        apply_pending: Callable[[DataFrame], DataFrame] = lambda hourly: hourly,
    ) -> None:
        """Recompute the days and weeks affected by the (`station_id`, `dteday`) keys in `changes`.

        `months` must cover those dates. `apply_pending` applies changes not yet written to the
        hourly table. Days and weeks with no remaining hourly rows are deleted.
        """
        with scratch_folder(self.spark, "changed-days") as temp_dir:
            day_keys = write_table(
                changes.select("station_id", "dteday").dropna().distinct(), temp_dir
            )
            week_keys = day_keys.withColumns(week_key("dteday")).drop("dteday")

            def merge_summary(
                table: AmendableTable, summary: DataFrame, keys: DataFrame
            ) -> None:
                # Spark pushes the semi join below the aggregation if it can broadcast the keys.
                # Otherwise the aggregates are much cheaper to shuffle than the hourly rows.
                table.amend(summary.join(keys, keys.columns, "left_semi"), keys)

            daily_input = apply_pending(self.hourly.read(months))
            weekly_input = apply_pending(self.hourly.read(with_adjacent_months(months)))
            run_concurrently(
                self.spark,
                lambda: merge_summary(
                    self.daily, summarise_days(daily_input), filter_dated_rows(day_keys)
                ),
                lambda: merge_summary(
                    self.weekly, summarise_weeks(weekly_input), week_keys
                ),
            )

    def remove_stations(self, stations: DataFrame) -> None:
        """Delete every row for the given stations from all three tables."""

        def delete_rows(table: AmendableTable) -> None:
            station_rows = table.read().join(stations, "station_id", "left_semi")
            table.amend(station_rows.limit(0), outdated=station_rows)

        self.for_each_table(delete_rows)

    def recover(self) -> None:
        """Complete any compaction that was interrupted in an earlier process."""
        for table in self.tables.values():
            table.recover()

    def for_each_table(self, action: Callable[[AmendableTable], None]) -> None:
        """Run `action` on all three tables concurrently."""
        run_concurrently(
            self.spark, *(partial(action, table) for table in self.tables.values())
        )

    def manifest(self) -> DataFrame:
        """Return one row per table with its row count, station count, total rentals and size."""

        def describe_table(name: str, rentals_column: str) -> DataFrame:
            table = self.tables[name]
            size_bytes = table.size_in_bytes() + table.amendments.size_in_bytes()
            return table.read().agg(
                lit(name).alias("dataset"),
                count("*").alias("n_rows"),
                count_distinct("station_id").alias("n_stations"),
                sum_or_zero(rentals_column).alias("total_rentals"),
                lit(size_bytes / 1024).alias("size_kb"),
            )

        return (
            describe_table("hourly", "cnt")
            .unionByName(describe_table("daily", "total_rentals"))
            .unionByName(describe_table("weekly", "total_rentals"))
        )

    def reconciliation(self) -> DataFrame:
        """Return each station's row count and total rentals in each table.

        The tables reconcile if both summary totals equal `hourly_rentals` minus `undated_rentals`.
        """
        hourly = self.hourly.read().select(
            "station_id",
            col("cnt").alias("total_rentals"),
            isnull("dteday").alias("undated"),
        )
        datasets = {
            "hourly": hourly,
            "daily": self.daily.read(),
            "weekly": self.weekly.read(),
        }
        combined = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True),
            (df.withColumn("dataset", lit(name)) for name, df in datasets.items()),
        )
        in_dataset = {name: col("dataset") == name for name in datasets}
        return combined.groupBy("station_id").agg(
            *(count_if(in_dataset[name]).alias(f"{name}_rows") for name in datasets),
            sum_or_zero("total_rentals", in_dataset["hourly"]).alias("hourly_rentals"),
            sum_or_zero("total_rentals", col("undated")).alias("undated_rentals"),
            sum_or_zero("total_rentals", in_dataset["daily"]).alias("daily_rentals"),
            sum_or_zero("total_rentals", in_dataset["weekly"]).alias("weekly_rentals"),
        )
