"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from ridetally.functions.codes import is_valid_code
from ridetally.functions.dates import SERVICE_YEARS, YearRange, in_years, month_label
from ridetally.operators.quantiles import QUARTILES
from ridetally.operators.reshape import aggregate_to_rows
from ridetally.reports.statistics import HOURLY_MEASURES
from ridetally.schemas import CITY_KEY, HOUR_KEY
from ridetally.sources.feed import load_hourly
from ridetally.sources.inputs import RENTALS

DEMAND_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
KLL_K = 2048
# HyperLogLog sketches with 2**n registers: standard errors of 0.4% and 1.1%.
HOUR_SKETCH_BITS = 16
STATION_SKETCH_BITS = 13


def approx_describe_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise weather and hourly rentals with approximate quartiles, per city and overall."""
    return sketch_measures(load_hourly(spark, data_dir))


def approx_demand_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate upper percentiles of station demand by city and hour, per month and overall."""
    return sketch_demand(load_hourly(spark, data_dir))


def approx_distinct_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct station hours in the raw feed, per city and overall."""
    return estimate_distinct_hours(RENTALS.read(spark, data_dir))


def approx_active_stations(
    spark: SparkSession, data_dir: str, years: YearRange = SERVICE_YEARS
) -> DataFrame:
    """Estimate the number of reporting stations in the 28-day window ending on each day."""
    return estimate_active_stations(
        RENTALS.read(spark, data_dir).filter(in_years("dteday", years))
    )


def sketch_measures(hourly: DataFrame) -> DataFrame:
    """Compute exact count, mean, min and max with approximate quartiles; a null city means all."""
    measure_columns = {
        measure: col(measure).cast("double") for measure in HOURLY_MEASURES
    }
    aggregates = (
        {
            "measure": measure,
            "n": count(column),
            "sum": F.sum(column),
            "min": F.min(column),
            "max": F.max(column),
            "sketch": kll_sketch_agg_double(column, KLL_K),
        }
        for measure, column in measure_columns.items()
    )
    city_sketches = aggregate_to_rows(hourly, CITY_KEY, aggregates)
    return (
        _add_all_cities_group(city_sketches)
        .groupBy("city_id", "measure")
        .agg(
            F.sum("n").alias("n"),
            try_divide(F.sum("sum"), F.sum("n")).alias("mean"),
            F.min("min").alias("min"),
            *_merged_quantiles(QUARTILES),
            F.max("max").alias("max"),
        )
    )


def sketch_demand(hourly: DataFrame) -> DataFrame:
    """Estimate `cnt` percentiles per city, hour and month, merging monthly sketches for `all`."""
    monthly_sketches = (
        hourly.filter(isnotnull("dteday") & is_valid_code("hr") & isnotnull("cnt"))
        .groupBy("city_id", "hr", trunc("dteday", "month").alias("month"))
        .agg(
            count("*").alias("n"),
            kll_sketch_agg_double(col("cnt").cast("double"), KLL_K).alias("sketch"),
        )
    )
    return (
        monthly_sketches.withColumn(
            "month", explode(array(month_label("month"), lit("all")))
        )
        .groupBy("city_id", "hr", "month")
        .agg(F.sum("n").alias("n"), *_merged_quantiles(DEMAND_PERCENTILES))
    )


def estimate_distinct_hours(feed: DataFrame) -> DataFrame:
    """Count raw rows and estimate distinct station hours, avoiding a deduplication shuffle."""
    # Hashing skips nulls, so the flag distinguishes a null date from a null hour.
    key_hash = xxhash64(*HOUR_KEY, isnull("dteday"))
    city_sketches = feed.groupBy("city_id").agg(
        count("*").alias("n"),
        hll_sketch_agg(key_hash, HOUR_SKETCH_BITS).alias("sketch"),
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        _add_all_cities_group(city_sketches)
        .groupBy("city_id")
        .agg(
            F.sum("n").alias("raw_rows"),
            least(estimate, F.sum("n")).alias("distinct_hours"),
        )
    )


def estimate_active_stations(feed: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct stations over a trailing window, using one sketch per city and day."""
    daily_sketches = feed.groupBy("city_id", col("dteday").alias("date")).agg(
        hll_sketch_agg("station_id", STATION_SKETCH_BITS).alias("sketch")
    )
    trailing_window = (
        Window.partitionBy("city_id")
        .orderBy(unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window))
    return (
        _add_all_cities_group(daily_sketches)
        .groupBy("city_id", "date")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .select("city_id", "date", estimate.alias("active_stations"))
    )


def _add_all_cities_group(sketches: DataFrame) -> DataFrame:
    """Add a copy of each row with a null `city_id` for the all-cities rollup."""
    return sketches.withColumn("city_id", explode(array("city_id", lit(None))))


def _merged_quantiles(probabilities: Mapping[str, float]) -> list[Column]:
    merged = kll_merge_agg_double("sketch", KLL_K)
    quantiles = kll_sketch_get_quantile_double(
        merged, lit(list(probabilities.values()))
    )
    return [
        when(F.sum("n") > 0, quantiles[index]).alias(name)
        for index, name in enumerate(probabilities)
    ]
