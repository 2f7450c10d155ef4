"""Exact descriptive statistics. Quartiles are interpolated between the two nearest values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, percentile, stddev_samp

from ridetally.operators.quantiles import QUARTILES, describe
from ridetally.operators.reshape import aggregate_to_rows, to_aliased_columns
from ridetally.operators.summaries import daily_totals, weekly_totals
from ridetally.schemas import CITY_KEY, MEASURES, STATION_KEY
from ridetally.sources.feed import load_hourly

HOURLY_MEASURES = (*MEASURES, "cnt")


def describe_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for weather measures and hourly rentals per city."""
    return describe(load_hourly(spark, data_dir), CITY_KEY, HOURLY_MEASURES)


def describe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for daily rentals per station, over reported days only."""
    return describe_totals(daily_totals(load_hourly(spark, data_dir)))


def describe_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for weekly rentals per station, including partial weeks as is."""
    return describe_totals(weekly_totals(daily_totals(load_hourly(spark, data_dir))))


def describe_totals(summary: DataFrame, by: Sequence[str] = STATION_KEY) -> DataFrame:
    """Compute summary statistics for `total_rentals`. Expects one row per group and day or week."""
    return summary.groupBy(*by).agg(
        *to_aliased_columns(_small_group_statistics("total_rentals"))
    )


def describe_station_hours(hourly: DataFrame) -> DataFrame:
    """Compute summary statistics for weather measures and hourly rentals per station."""
    measure_stats = (
        {"measure": name, **_small_group_statistics(name)} for name in HOURLY_MEASURES
    )
    return aggregate_to_rows(hourly, STATION_KEY, measure_stats)


def _small_group_statistics(measure: str) -> dict[str, Column]:
    """Build the summary statistic expressions for `measure`.

    Exact percentiles hold a group's distinct values in memory, so use this only for groups whose
    size is bounded by the date range.
    """
    value = col(measure).cast("double")
    quartiles = percentile(value, list(QUARTILES.values()))
    return {
        "n": count(value),
        "mean": avg(value),
        "std": stddev_samp(value),
        "min": F.min(value),
        **{name: quartiles[index] for index, name in enumerate(QUARTILES)},
        "max": F.max(value),
    }
