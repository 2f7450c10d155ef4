"""Demand and frequency rankings. Every ranking has a tie-breaker, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnotnull, min_by, struct, trunc

from ridetally.functions.aggregates import Grain, percent, sum_or_zero
from ridetally.operators.ranking import top_n_per_group, rank_by_measure
from ridetally.operators.summaries import daily_totals, filter_dated_rows, weekly_totals
from ridetally.schemas import CITY_KEY
from ridetally.sources.feed import load_hourly
from ridetally.sources.inputs import CITIES, STATIONS


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's hourly rows by season and by weather condition, ranked by frequency."""
    return count_labels(load_hourly(spark, data_dir))


def mean_by_day_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the days of the week by mean hourly rentals in each city."""
    return rank_day_names(load_hourly(spark, data_dir))


def top_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hours of the day with the most rentals in each city."""
    return rank_hours(load_hourly(spark, data_dir))


def busiest_and_quietest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with the most and the fewest rentals in each city."""
    return find_extreme_days(daily_totals(load_hourly(spark, data_dir), CITY_KEY))


def busiest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week with the most rentals in each city."""
    return find_busiest_week(
        weekly_totals(daily_totals(load_hourly(spark, data_dir), CITY_KEY), CITY_KEY)
    )


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three stations per city and month, with their share of the city's rentals."""
    return rank_stations(
        load_hourly(spark, data_dir),
        STATIONS.read(spark, data_dir),
        CITIES.read(spark, data_dir),
    )


def count_labels(
    hourly: DataFrame,
    by: Sequence[str] = CITY_KEY,
    attributes: Sequence[str] = ("season_name", "weather_desc"),
    grain: Grain = Grain(),
) -> DataFrame:
    """Count and rank labels per group and attribute. Nulls are excluded per attribute."""
    counts = (
        hourly.withColumn("n_rows", expr(grain.rows))
        .unpivot([*by, "n_rows"], list(attributes), "attribute", "label")
        .groupBy(*by, "attribute", "label")
        .agg(sum_or_zero("n_rows").alias("n_rows"))
        .filter(isnotnull("label"))
    )
    return rank_by_measure(counts, [*by, "attribute"], "n_rows", "label")


def rank_day_names(
    hourly: DataFrame, by: Sequence[str] = CITY_KEY, grain: Grain = Grain()
) -> DataFrame:
    """Rank non-null day names by mean rentals per hourly row (not per day)."""
    means = hourly.groupBy(*by, "day_name").agg(
        grain.mean_rentals().alias("avg_rentals")
    )
    return rank_by_measure(
        means.filter(isnotnull("day_name")), by, "avg_rentals", "day_name"
    )


def hour_totals(hourly: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Sum rentals per group and hour of day. Out-of-range hours such as 24 are kept as is."""
    non_null_hours = hourly.filter(isnotnull("hr"))
    return non_null_hours.groupBy(*by, "hr").agg(
        sum_or_zero("cnt").alias("total_rentals")
    )


def rank_hours(
    hourly: DataFrame, by: Sequence[str] = CITY_KEY, limit: int = 5
) -> DataFrame:
    """Return each group's busiest hours of the day, breaking ties by earliest hour."""
    ranked = top_n_per_group(
        hour_totals(hourly, by), by, [desc("total_rentals"), "hr"], limit
    )
    return ranked.select(*by, "position", "hr", "total_rentals")


def find_extreme_days(daily: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Find each group's highest and lowest daily totals, breaking ties by earliest date."""
    rentals = col("total_rentals")
    return daily.groupBy(*by).agg(
        min_by("date", struct(-rentals, "date")).alias("busiest_date"),
        F.max(rentals).alias("busiest_total"),
        min_by("date", struct(rentals, "date")).alias("quietest_date"),
        F.min(rentals).alias("quietest_total"),
    )


def find_busiest_week(weekly: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Find each group's highest weekly total, breaking ties by lowest year, then week."""
    top_week = top_n_per_group(weekly, by, [desc("total_rentals"), "year", "week"], 1)
    return top_week.select(
        *by, "year", "week", "week_start", "week_end", "total_rentals"
    )


def rank_stations(
    hourly: DataFrame, stations: DataFrame, cities: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the busiest stations per city and month, with null names for unregistered IDs.

    City totals are aggregated separately to avoid shuffling all of a city's stations to one task.
    """
    group_keys = ["city_id", "month"]
    monthly = (
        filter_dated_rows(hourly)
        .withColumn("month", trunc("date", "month"))
        .groupBy(*group_keys, "station_id")
        .agg(sum_or_zero("cnt").alias("total_rentals"))
    )
    ranked = top_n_per_group(
        monthly, group_keys, [desc("total_rentals"), "station_id"], limit
    )
    city_totals = monthly.groupBy(*group_keys).agg(
        F.sum("total_rentals").alias("city_rentals")
    )
    return (
        ranked.join(city_totals, group_keys)
        .join(cities, "city_id", "left")
        .join(stations.select("station_id", "station_name"), "station_id", "left")
        .select(
            *group_keys,
            "position",
            "area_name",
            "city_name",
            "station_id",
            "station_name",
            "total_rentals",
            percent("total_rentals", "city_rentals").alias("share_pct"),
        )
    )
