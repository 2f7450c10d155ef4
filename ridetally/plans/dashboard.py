"""Aggregate tables for the demand dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    trunc,
    try_divide,
    when,
)

from ridetally.functions.aggregates import sum_or_zero
from ridetally.functions.codes import SEASON_NAMES, WEATHER_NAMES, label
from ridetally.functions.dates import month_label
from ridetally.operators.reshape import explode_records
from ridetally.schemas import CITY_KEY
from ridetally.sources.feed import load_hourly
from ridetally.sources.storage import new_temp_path
from ridetally.sources.tables import write_table

UNFILTERED = "all"
UNKNOWN = "unknown"


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each city's rentals and mean temperature, overall and by hour, season and day type."""
    out_dir = out_dir or new_temp_path(spark, "dashboard")
    return write_table(
        build_panels(load_hourly(spark, data_dir)), f"{out_dir}/dashboard"
    )


def dashboard_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write dashboard metrics for every combination of city, month, weather and season filters."""
    out_dir = out_dir or new_temp_path(spark, "dashboard-cube")
    return write_table(
        build_cube(load_hourly(spark, data_dir)), f"{out_dir}/dashboard_cube"
    )


def build_panels(hourly: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Aggregate by group, `panel` and `label`. Each panel excludes rows with a null label."""
    labels = {
        "kpi": UNFILTERED,
        "hour": col("hr").cast("string"),
        "season": label("season", SEASON_NAMES),
        "day_type": when(col("is_weekend"), "weekend").otherwise("weekday"),
    }
    return (
        hourly.groupBy(*by, "hr", "season", "is_weekend")
        .agg(*_partial_aggregates())
        .select(
            "*",
            explode_records(
                {"panel": panel, "label": value} for panel, value in labels.items()
            ),
        )
        .filter(isnotnull("label"))
        .groupBy(*by, "panel", "label")
        .agg(*_final_aggregates())
    )


def build_cube(hourly: DataFrame) -> DataFrame:
    """Aggregate all 16 combinations of the four filters. An unset filter is `all` (null for city).

    Rows are pre-aggregated by station and filter values, so the cube expands a table hundreds of
    times smaller than the hourly one while keeping distinct station counts exact.
    """
    dimensions = {
        "month": month_label("month"),
        "weather_desc": label("weathersit", WEATHER_NAMES),
        "season_name": label("season", SEASON_NAMES),
    }
    month = trunc("dteday", "month").alias("month")
    return (
        hourly.groupBy("station_id", "city_id", month, "weathersit", "season")
        .agg(count("*").alias("n_rows"), *_partial_aggregates())
        .withColumns(
            {name: coalesce(value, lit(UNKNOWN)) for name, value in dimensions.items()}
        )
        .cube("city_id", *dimensions)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("station_id").alias("n_stations"),
            *_final_aggregates(),
        )
        .fillna(UNFILTERED, list(dimensions))
    )


def _partial_aggregates() -> list[Column]:
    return [
        F.sum("cnt").alias("cnt"),
        F.sum("temp_celsius").alias("temp_sum"),
        count("temp_celsius").alias("temp_count"),
    ]


def _final_aggregates() -> list[Column]:
    return [
        sum_or_zero("cnt").alias("total_rentals"),
        try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("avg_temp_celsius"),
    ]
