"""Network-wide dashboard KPIs, aggregated across all cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from ridetally.functions.aggregates import sum_or_zero
from ridetally.reports.rankings import hour_totals
from ridetally.sources.feed import load_hourly


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total rentals and mean temperature across all stations and hours."""
    return load_hourly(spark, data_dir).agg(
        sum_or_zero("cnt").alias("total_rentals"),
        avg("temp_celsius").alias("avg_temp_celsius"),
    )


def rentals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide rental totals by hour of day."""
    return hour_totals(load_hourly(spark, data_dir), by=())


def rentals_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide rental totals for weekends and for all other days."""
    hourly = load_hourly(spark, data_dir)
    return hourly.groupBy("is_weekend").agg(sum_or_zero("cnt").alias("total_rentals"))
