"""Standalone refresh stages, each of which reads the feed and writes its own table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by

from ridetally.execution import run_concurrently
from ridetally.functions.aggregates import sum_or_zero
from ridetally.functions.codes import has_null_code
from ridetally.operators.dedup import deduplicate_feed
from ridetally.operators.features import with_physical_units
from ridetally.operators.summaries import (
    summarise_city_hours,
    summarise_days,
    summarise_weeks,
)
from ridetally.plans.warehouse import Warehouse
from ridetally.schemas import HOUR_KEY, MEASURES, STATION_KEY
from ridetally.sources.feed import load_hourly, load_hourly_by_month
from ridetally.sources.inputs import RENTALS
from ridetally.sources.sizing import sized_to_feed
from ridetally.sources.storage import new_temp_path
from ridetally.sources.tables import write_table

log = logging.getLogger(__name__)

EXTRACT_COLUMNS = ("row_no", *HOUR_KEY, *MEASURES, "cnt")


@sized_to_feed
def clean_and_denormalize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the first row per station hour in physical units, excluding stations with a null code.

    Dates are not validated here. `cleaning_report` holds the duplicate count per station, and
    `failed_stations` lists the excluded stations.
    """
    out_dir = out_dir or new_temp_path(spark, "cleaning")
    feed = RENTALS.read(spark, data_dir).drop("received_at")
    report = write_table(_cleaning_report(feed), f"{out_dir}/cleaning_report")
    failures = report.filter("null_code").select(
        "station_id", lit("null_code").alias("reason")
    )
    failed_stations = write_table(failures, f"{out_dir}/failed_stations")
    deduplicated = deduplicate_feed(feed, together=STATION_KEY)
    valid_rows = deduplicated.join(failed_stations, "station_id", "left_anti").select(
        *feed.columns
    )
    cleaned, (duplicate_count,) = run_concurrently(
        spark,
        lambda: write_table(with_physical_units(valid_rows), f"{out_dir}/cleaned"),
        report.agg(sum_or_zero("duplicates_removed")).first,
    )
    level = logging.WARNING if duplicate_count else logging.INFO
    log.log(level, "%d duplicate rows removed", duplicate_count)
    return cleaned


@sized_to_feed
def hourly_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the hourly table: each hour's first row with units, flags, labels, year and week."""
    warehouse = Warehouse(spark, out_dir or new_temp_path(spark, "hourly-features"))
    return warehouse.hourly.overwrite(load_hourly_by_month(spark, data_dir))


def daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily table: rentals and weather per station and day."""
    warehouse = Warehouse(spark, out_dir or new_temp_path(spark, "daily-summary"))
    # Deduplication spreads a day's few rows across partitions, so partial aggregation would not
    # reduce this shuffle.
    repartitioned = load_hourly(spark, data_dir).repartition("station_id", "dteday")
    return warehouse.daily.overwrite(summarise_days(repartitioned))


def weekly_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the weekly table: rentals and weather per station, calendar year and ISO week."""
    warehouse = Warehouse(spark, out_dir or new_temp_path(spark, "weekly-summary"))
    return warehouse.weekly.overwrite(summarise_weeks(load_hourly(spark, data_dir)))


def city_hourly_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an hourly time series of rentals and weather per city, aggregated over its stations."""
    out_dir = out_dir or new_temp_path(spark, "city-hourly-series")
    return write_table(
        summarise_city_hours(load_hourly(spark, data_dir)), f"{out_dir}/city_hourly"
    )


def filter_by_flag(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    is_peak_hour: bool = True,
    is_weekend: bool = False,
) -> DataFrame:
    """Write the hourly table and return rows matching the flags (weekday peak hours by default)."""
    hourly = hourly_features(spark, data_dir, out_dir)
    return extract_flagged(hourly, is_peak_hour=is_peak_hour, is_weekend=is_weekend)


def extract_flagged(
    hourly: DataFrame, columns: Sequence[str] = EXTRACT_COLUMNS, **flags: bool
) -> DataFrame:
    """Select `columns` from the rows that match all the given flag values."""
    for flag, value in flags.items():
        hourly = hourly.filter(col(flag) == value)
    return hourly.select(*columns)


def _cleaning_report(feed: DataFrame) -> DataFrame:
    hourly_stats = feed.groupBy(*HOUR_KEY).agg(
        (count("*") - 1).alias("repeats"),
        min_by(has_null_code(), "row_no").alias("null_code"),
    )
    return hourly_stats.groupBy("station_id").agg(
        F.sum("repeats").alias("duplicates_removed"),
        F.max("null_code").alias("null_code"),
    )
