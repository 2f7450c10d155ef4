"""Gap filling for missing hours and imputation of missing weather readings."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from ridetally.functions.codes import is_valid_code
from ridetally.functions.dates import to_epoch_hour
from ridetally.operators.reshape import explode_records
from ridetally.schemas import MEASURES
from ridetally.sources.feed import load_hourly
from ridetally.sources.inputs import RENTALS
from ridetally.sources.sizing import estimate_shuffle_partitions

# Each station's time series is gap-filled in buckets of this many days, so no task holds all of it.
_BUCKET_DAYS = 64
_CITY_HOUR_KEY = ("city_id", "dteday", "hr")


def hourly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each reported station day to 24 hours with zero rentals and interpolated temperature."""
    return fill_missing_hours(load_hourly(spark, data_dir))


def fill_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an imputed value for each missing weather reading, from the city's other stations."""
    num_partitions = estimate_shuffle_partitions(spark, RENTALS.path(data_dir))
    return compute_median_imputations(
        load_hourly(spark, data_dir, ("dteday", "hr"), num_partitions)
    )


def fill_missing_hours(hourly: DataFrame, max_span_hours: int = 12) -> DataFrame:
    """Add the missing hours of each reported day. Stations omit hours with no rentals.

    A missing temperature is linearly interpolated between the nearest non-null readings, even
    across midnight, if they are at most `max_span_hours` apart.
    """
    if not 0 < max_span_hours <= 24:
        raise ValueError("max_span_hours must lie between 1 and 24")

    def get_bucket(day_offset: int) -> Column:
        return floor((unix_date("dteday") + day_offset) / _BUCKET_DAYS)

    def get_nearest_reading(window_function: str) -> Column:
        window_spec = "PARTITION BY station_id, stretch ORDER BY hour"
        return expr(f"{window_function}(known) IGNORE NULLS OVER ({window_spec})")

    # Copy each bucket's first and last day to the adjacent bucket to interpolate across boundaries.
    station_days = (
        hourly.filter(isnotnull("dteday") & is_valid_code("hr"))
        .withColumn("stretch", explode(sequence(get_bucket(-1), get_bucket(1))))
        .repartition("station_id", "stretch")
        .groupBy("station_id", "stretch", "dteday")
        .agg(collect_list(struct("hr", struct("cnt", "temp_celsius"))).alias("sent"))
        .withColumn("sent", map_from_entries("sent"))
    )
    hour = col("hour")
    temp = col("sent.temp_celsius")
    span_hours = col("after.hour") - col("before.hour")
    temp_delta = col("after.temp") - col("before.temp")
    interpolated = (
        col("before.temp") + temp_delta * (hour - col("before.hour")) / span_hours
    )
    return (
        station_days.withColumn("hr", explode(sequence(lit(0), lit(23))))
        .withColumns(
            {"sent": try_element_at("sent", col("hr")), "hour": to_epoch_hour()}
        )
        .withColumn("known", when(temp.isNotNull(), struct(hour, temp.alias("temp"))))
        .withColumns(
            {"before": get_nearest_reading("lag"), "after": get_nearest_reading("lead")}
        )
        .filter(col("stretch") == get_bucket(0))
        .select(
            "station_id",
            "dteday",
            "hr",
            isnull("sent").alias("is_added"),
            when(isnull("sent"), 0).otherwise(col("sent.cnt")).alias("cnt"),
            coalesce(temp, when(span_hours <= max_span_hours, interpolated)).alias(
                "temp_celsius"
            ),
        )
    )


def compute_median_imputations(hourly: DataFrame) -> DataFrame:
    """For each missing reading, return the exact median of readings for the same city and hour.

    Each city hour has at most one row per station, so a window partition fits in one task.
    """
    city_hour_window = Window.partitionBy(*_CITY_HOUR_KEY)
    has_date_and_hour = isnotnull("dteday") & isnotnull("hr")
    donor_stats = {
        f"{stat}_{measure}": agg_func(when(has_date_and_hour, col(measure))).over(
            city_hour_window
        )
        for measure in MEASURES
        for stat, agg_func in (("n", count), ("median", median))
    }
    imputations = explode_records(
        {
            "measure": measure,
            "missing": isnull(measure),
            "n_donors": col(f"n_{measure}"),
            "filled_value": col(f"median_{measure}"),
        }
        for measure in MEASURES
    )
    return (
        hourly.withColumns(donor_stats)
        .filter(reduce(or_, map(isnull, MEASURES)))
        .select("row_no", "station_id", imputations)
        .filter("missing")
        .select("row_no", "measure", "station_id", "n_donors", "filled_value")
    )
