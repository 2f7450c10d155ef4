"""Aggregate hourly rows by day, by week and across the stations of a city.

Means are always computed from hourly rows, never from the means of shorter periods. Rows with a
null date are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, isnotnull, try_divide

from ridetally.functions.aggregates import most_common, sum_or_zero
from ridetally.functions.codes import is_valid_code
from ridetally.functions.dates import week_key
from ridetally.schemas import STATION_KEY

# Metrics shared by all summaries, mapped to their hourly source columns.
SUM_COLUMNS = {
    "total_rentals": "cnt",
    "casual_users": "casual",
    "registered_users": "registered",
}
MEAN_COLUMNS = {
    "avg_temp_celsius": "temp_celsius",
    "avg_humidity_pct": "humidity_pct",
    "avg_windspeed_kmh": "windspeed_kmh",
}


def filter_dated_rows(hourly_df: DataFrame) -> DataFrame:
    """Drop rows with a null `dteday` and rename the column to `date`."""
    return hourly_df.filter(isnotnull("dteday")).withColumnRenamed("dteday", "date")


def summarise_days(hourly_df: DataFrame) -> DataFrame:
    """Aggregate rentals, weather means, most common weather and flags per station and day."""
    return _summarise_with_weather(
        filter_dated_rows(hourly_df),
        ["station_id", "date"],
        partial=[
            count_if("is_peak_hour").alias("peak"),
            F.max("is_weekend").alias("weekend"),
        ],
        final=[
            F.sum("peak").alias("peak_hours_count"),
            F.max("weekend").alias("is_weekend"),
        ],
    )


def summarise_weeks(
    hourly_df: DataFrame, week_cols: Sequence[str] = ("year", "week")
) -> DataFrame:
    """Aggregate rentals, weather means and the observed date range per station and week."""
    return (
        filter_dated_rows(hourly_df)
        .groupBy("station_id", *week_cols)
        .agg(
            *(
                sum_or_zero(count_col).alias(name)
                for name, count_col in SUM_COLUMNS.items()
            ),
            *(avg(measure).alias(name) for name, measure in MEAN_COLUMNS.items()),
            *_week_bounds_aggregates(),
        )
    )


def summarise_city_hours(hourly_df: DataFrame) -> DataFrame:
    """Aggregate to one row per city and hour, weighting all reporting stations equally."""
    group_cols = ["city_id", "date", "hr"]
    return _summarise_with_weather(
        filter_dated_rows(hourly_df).filter(is_valid_code("hr")),
        group_cols,
        final=[F.sum("n_rows").alias("n_stations")],
    ).select(
        *group_cols, "n_stations", *SUM_COLUMNS, *MEAN_COLUMNS, "most_common_weather"
    )


def daily_totals(hourly_df: DataFrame, by: Sequence[str] = STATION_KEY) -> DataFrame:
    """Compute `total_rentals` per group and `date`."""
    return (
        filter_dated_rows(hourly_df)
        .groupBy(*by, "date")
        .agg(sum_or_zero("cnt").alias("total_rentals"))
    )


def non_null_daily_totals(hourly_df: DataFrame) -> DataFrame:
    """Compute daily totals per station, omitting all-null days rather than reporting zero."""
    return daily_totals(hourly_df.filter(isnotnull("cnt")))


def weekly_totals(daily_df: DataFrame, by: Sequence[str] = STATION_KEY) -> DataFrame:
    """Sum daily totals per group, calendar year and ISO week number."""
    return (
        daily_df.withColumns(week_key("date"))
        .groupBy(*by, "year", "week")
        .agg(*_week_bounds_aggregates(), F.sum("total_rentals").alias("total_rentals"))
    )


def network_daily_totals(daily_df: DataFrame) -> DataFrame:
    """Compute network-wide `total_rentals` per day from the daily station summary."""
    return daily_df.groupBy("date").agg(
        sum_or_zero("total_rentals").alias("total_rentals")
    )


def network_weekly_totals(weekly_df: DataFrame) -> DataFrame:
    """Compute network-wide `total_rentals` per week from the weekly station summary."""
    return weekly_df.groupBy("year", "week").agg(
        F.min("week_start").alias("week_start"),
        F.max("week_end").alias("week_end"),
        sum_or_zero("total_rentals").alias("total_rentals"),
    )


def _week_bounds_aggregates() -> list[Column]:
    return [F.min("date").alias("week_start"), F.max("date").alias("week_end")]


def _summarise_with_weather(
    hourly_df: DataFrame,
    group_cols: Sequence[str],
    partial: Sequence[Column] = (),
    final: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate in two stages, by weather code first, so the weather mode is a simple maximum."""
    per_weather_df = hourly_df.groupBy(*group_cols, "weathersit").agg(
        count("*").alias("n_rows"),
        *(
            F.sum(name).alias(name)
            for name in (*SUM_COLUMNS.values(), *MEAN_COLUMNS.values())
        ),
        *(count(measure).alias(f"n_{measure}") for measure in MEAN_COLUMNS.values()),
        *partial,
    )
    return per_weather_df.groupBy(*group_cols).agg(
        *(
            sum_or_zero(count_col).alias(name)
            for name, count_col in SUM_COLUMNS.items()
        ),
        *(
            try_divide(F.sum(m), F.sum(f"n_{m}")).alias(name)
            for name, m in MEAN_COLUMNS.items()
        ),
        most_common("weathersit", "n_rows").alias("most_common_weather"),
        *final,
    )
