"""Streaming corrections to the hourly table, tolerating out-of-order and duplicate delivery."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from ridetally.execution import run_concurrently
from ridetally.functions.aggregates import sum_or_zero
from ridetally.operators.corrections import (
    PRECEDENCE_COLUMNS,
    has_hour_key,
    get_invalid_corrections,
)
from ridetally.operators.summaries import filter_dated_rows
from ridetally.plans.corrections import merge_corrections
from ridetally.plans.warehouse import AMENDED_HOURLY, DAILY
from ridetally.schemas import DATE, LONG, fields, build_schema
from ridetally.sources.amendments import AmendableTable
from ridetally.sources.feed import load_hourly_by_month
from ridetally.sources.inputs import CORRECTIONS
from ridetally.sources.sizing import sized_to_feed
from ridetally.sources.tables import TableSpec
from ridetally.streaming.winners import Changes, WinnerStream

DAILY_TOTALS = TableSpec(
    "daily_totals",
    build_schema(
        fields(LONG, "station_id"),
        fields(DATE, "date"),
        fields(LONG, "n_rows", "corrected_rows", "total_rentals"),
    ),
    DAILY.key,
    DAILY.period,
)


@sized_to_feed
def stream_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Bootstrap the hourly table from the feed, stream in corrections and return daily totals."""
    job = CorrectionStream(spark, out_dir, progress_dir)
    if not job.has_started():
        job.hourly.overwrite(load_hourly_by_month(spark, data_dir))
    return job.run(data_dir)


@dataclass
class CorrectionStream(WinnerStream):
    """Applies corrections to the existing `hourly` table in `out_dir` and maintains `daily_totals`.

    The state holds the latest correction per station hour, including deletes, so an older
    correction that arrives late cannot overwrite or restore the row.
    """

    source = CORRECTIONS
    order = PRECEDENCE_COLUMNS
    highest_wins = True

    def __post_init__(self) -> None:
        super().__post_init__()
        self.hourly = AmendableTable(self.spark, self.out_dir, AMENDED_HOURLY)
        self.totals = AmendableTable(self.spark, self.out_dir, DAILY_TOTALS)

    def contest(self) -> list[Column | str]:
        # Add `correction_id` to the deduplication key for corrections without an hour key.
        return [
            *super().contest(),
            when(~has_hour_key(), col("correction_id")).alias("stray"),
        ]

    def apply(self, changes: Changes) -> None:
        invalid_df = get_invalid_corrections(changes.rows.drop("revises"))
        keyed_changes = replace(changes, rows=changes.rows.filter(has_hour_key()))
        run_concurrently(
            self.spark,
            lambda: merge_corrections(self.hourly, keyed_changes.rows),
            lambda: self.record("quarantined_corrections", invalid_df, changes.number),
        )
        if changes.number == 0:
            self.totals.overwrite(_aggregate_daily_totals(self.hourly.read()))
        else:
            day_keys_df = keyed_changes.rows.select("station_id", "dteday")
            hourly_df = self.hourly.read(keyed_changes.months).join(
                day_keys_df, day_keys_df.columns, "left_semi"
            )
            self.totals.amend(
                _aggregate_daily_totals(hourly_df),
                outdated=filter_dated_rows(day_keys_df),
            )
        self.hourly.compact_if_overgrown()
        self.totals.compact_if_overgrown()

    def result(self) -> DataFrame:
        return self.totals.read()


def _aggregate_daily_totals(hourly_df: DataFrame) -> DataFrame:
    return (
        filter_dated_rows(hourly_df)
        .groupBy("station_id", "date")
        .agg(
            count("*").alias("n_rows"),
            count("correction_id").alias("corrected_rows"),
            sum_or_zero("cnt").alias("total_rentals"),
        )
    )
