"""Demand breakdowns by user type, peak hours, day type and season."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnotnull, when

from ridetally.functions.aggregates import percent, percent_change, sum_or_zero
from ridetally.operators.ranking import rank_by_measure
from ridetally.operators.summaries import daily_totals
from ridetally.schemas import CITY_KEY
from ridetally.sources.feed import load_hourly


def user_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return casual and registered users' shares of each city's rentals."""
    return split_by_user_type(load_hourly(spark, data_dir))


def peak_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each city's rentals that falls in peak commuting hours."""
    return split_by_peak(load_hourly(spark, data_dir))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's mean daily rentals on weekends and on all other days."""
    return compare_day_types(load_hourly(spark, data_dir))


def season_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank seasons by rentals in each city, with their share of the city's total."""
    return split_by_season(load_hourly(spark, data_dir))


def split_by_user_type(hourly: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Compute each user type's share of the reported total. Shares may not sum to 100."""
    return hourly.groupBy(*by).agg(
        sum_or_zero("casual").alias("casual_users"),
        sum_or_zero("registered").alias("registered_users"),
        sum_or_zero("cnt").alias("total_rentals"),
        percent(sum_or_zero("casual"), sum_or_zero("cnt")).alias("casual_pct"),
        percent(sum_or_zero("registered"), sum_or_zero("cnt")).alias("registered_pct"),
    )


def split_by_peak(hourly: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Sum peak and off-peak rentals. Peak hours apply on every day of the week."""
    is_peak = col("is_peak_hour")
    return hourly.groupBy(*by).agg(
        sum_or_zero("cnt", is_peak).alias("peak_rentals"),
        sum_or_zero("cnt", ~is_peak).alias("off_peak_rentals"),
        percent(sum_or_zero("cnt", is_peak), sum_or_zero("cnt")).alias("peak_pct"),
    )


def compare_day_types(hourly: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Compute mean daily rentals by day type and the percentage by which weekdays exceed weekends.

    Holidays count as weekdays. A date with conflicting `is_weekend` values counts as both types.
    """
    is_weekend = col("is_weekend")
    weekend_avg = avg(when(is_weekend, col("total_rentals")))
    weekday_avg = avg(when(~is_weekend, col("total_rentals")))
    return (
        daily_totals(hourly, [*by, "is_weekend"])
        .groupBy(*by)
        .agg(
            count_if(is_weekend).alias("weekend_days"),
            count_if(~is_weekend).alias("weekday_days"),
            weekend_avg.alias("weekend_avg"),
            weekday_avg.alias("weekday_avg"),
            percent_change(weekend_avg, weekday_avg).alias("difference_pct"),
        )
    )


def split_by_season(hourly: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Rank seasons by rentals. Unknown seasons are omitted but count towards the group total."""
    group_total = F.sum("total_rentals").over(Window.partitionBy(*by))
    season_totals = (
        hourly.groupBy(*by, "season_name")
        .agg(sum_or_zero("cnt").alias("total_rentals"))
        .withColumn("share_pct", percent("total_rentals", group_total))
        .filter(isnotnull("season_name"))
    )
    return rank_by_measure(season_totals, by, "total_rentals", "season_name")
