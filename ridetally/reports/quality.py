"""Data quality reports: invalid rows, duplicates, gaps, late arrivals and faulty stations."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lag,
    max_by,
    min_by,
    month,
    unix_date,
    when,
    year,
    zeroifnull,
)

from ridetally.functions.codes import has_null_code, is_valid_code
from ridetally.functions.dates import (
    SERVICE_YEARS,
    YearRange,
    to_epoch_hour,
    from_epoch_hour,
    hours_between,
    in_years,
    weekday_code,
)
from ridetally.functions.units import nan_to_null
from ridetally.operators.dedup import deduplicate_feed
from ridetally.operators.reshape import aggregate_to_rows
from ridetally.operators.summaries import filter_dated_rows
from ridetally.schemas import (
    CITY_KEY,
    CODES,
    COUNTS,
    HOUR_KEY,
    MEASURES,
    READINGS,
    SOURCE,
)
from ridetally.sources.feed import load_hourly
from ridetally.sources.inputs import RENTALS, STATIONS


def row_quality_audit(
    spark: SparkSession, data_dir: str, years: YearRange = SERVICE_YEARS
) -> DataFrame:
    """Count the raw rows that violate each data quality rule, per city."""
    return audit_rows(RENTALS.read(spark, data_dir), years=years)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's raw rows that duplicate an already reported hour."""
    return count_duplicates(RENTALS.read(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours with conflicting duplicates, where keeping the first row loses information."""
    return find_conflicts(RENTALS.read(spark, data_dir))


def reporting_gaps(
    spark: SparkSession, data_dir: str, years: YearRange = SERVICE_YEARS
) -> DataFrame:
    """Return gaps of six hours or more in each station's time series."""
    return find_gaps(RENTALS.read(spark, data_dir), years=years)


def arrival_delays(
    spark: SparkSession, data_dir: str, years: YearRange = SERVICE_YEARS
) -> DataFrame:
    """Summarise first-arrival delays per city, to show how long a daily run must wait for data."""
    return compute_delay_statistics(
        deduplicate_feed(RENTALS.read(spark, data_dir)), years=years
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which one of a station's weather readings stayed constant."""
    return find_stuck_readings(load_hourly(spark, data_dir))


def register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station and city mismatches between the feed and the stations table."""
    return reconcile_stations(
        RENTALS.read(spark, data_dir), STATIONS.read(spark, data_dir)
    )


def quality_rules(years: YearRange = SERVICE_YEARS) -> dict[str, Column]:
    """Map each rule name to its violation condition. A comparison with null is not a violation."""
    readings = [nan_to_null(reading) for reading in READINGS]
    return {
        "bad_date": isnull("dteday") | ~in_years("dteday", years),
        "null_code": has_null_code(),
        "unknown_code": _any(~is_valid_code(code) for code in CODES),
        "missing_reading": _any(reading.isNull() for reading in readings),
        "reading_range": _any(~reading.between(0, 1) for reading in readings),
        "bad_count": _any(
            isnull(count_col) | (col(count_col) < 0) for count_col in COUNTS
        ),
        "count_mismatch": col("cnt") != col("casual") + col("registered"),
        "calendar_mismatch": (col("yr") != year("dteday") - years.first)
        | (col("mnth") != month("dteday"))
        | (col("weekday") != weekday_code("dteday")),
    }


def audit_rows(
    feed: DataFrame, by: Sequence[str] = CITY_KEY, years: YearRange = SERVICE_YEARS
) -> DataFrame:
    """Count violations of all rules in a single pass. A row may violate multiple rules."""
    counts = (
        {"rule": rule, "n_rows": count("*"), "n_broken": count_if(is_violated)}
        for rule, is_violated in quality_rules(years).items()
    )
    return aggregate_to_rows(feed, by, counts)


def count_duplicates(feed: DataFrame) -> DataFrame:
    """Count each station's raw rows, rows deduplication would drop, and maximum rows per hour."""
    hourly_counts = feed.groupBy(*HOUR_KEY).agg(count("*").alias("n_rows"))
    return hourly_counts.groupBy("station_id").agg(
        F.sum("n_rows").alias("raw_records"),
        F.sum(col("n_rows") - 1).alias("duplicates"),
        F.max("n_rows").alias("most_copies"),
    )


def find_conflicts(feed: DataFrame) -> DataFrame:
    """Find hours whose duplicates differ in any source column except the `instant` counter."""
    compare_cols = [name for name in SOURCE.names if name != "instant"]
    versions = (
        feed.withColumns({reading: nan_to_null(reading) for reading in READINGS})
        .groupBy("station_id", *compare_cols)
        .agg(
            count("*").alias("n_rows"),
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
        )
    )
    return (
        versions.groupBy(*HOUR_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("first_row_no").alias("kept_row_no"),
            min_by("cnt", "first_row_no").alias("kept_cnt"),
            max_by("cnt", "last_row_no").alias("last_cnt"),
        )
        .filter(col("n_versions") > 1)
    )


def find_gaps(
    feed: DataFrame, min_hours: int = 6, years: YearRange = SERVICE_YEARS
) -> DataFrame:
    """Find gaps of at least `min_hours` missing hours between two reported hours.

    Such a gap cannot fit inside a bucket of `min_hours + 1` hours, so only the first and last
    reported hour of each bucket are shuffled and sorted.
    """
    buckets = (
        _filter_valid_hours(feed, years)
        .withColumn("hour", to_epoch_hour())
        .groupBy("station_id", floor(col("hour") / (min_hours + 1)))
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    )
    previous_hour = lag("last").over(Window.partitionBy("station_id").orderBy("first"))
    return (
        buckets.withColumn("previous", previous_hour)
        .select(
            "station_id",
            from_epoch_hour(col("previous") + 1).alias("gap_start"),
            from_epoch_hour(col("first") - 1).alias("gap_end"),
            (col("first") - col("previous") - 1).alias("missing_hours"),
        )
        .filter(col("missing_hours") >= min_hours)
    )


def compute_delay_statistics(
    feed: DataFrame, by: Sequence[str] = CITY_KEY, years: YearRange = SERVICE_YEARS
) -> DataFrame:
    """Summarise the delay from the end of each hour to `received_at`. Delays may be negative."""
    delay = hours_between(from_epoch_hour(to_epoch_hour() + 1), col("received_at"))
    return (
        _filter_valid_hours(feed, years)
        .withColumn("delay", delay)
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("delay") > 24).alias("over_1_day"),
            count_if(col("delay") > 7 * 24).alias("over_7_days"),
            avg("delay").alias("avg_delay_hours"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def find_stuck_readings(hourly: DataFrame, min_readings: int = 12) -> DataFrame:
    """Find consecutive days with a constant measure and at least `min_readings` readings per day.

    Stuck values are non-null and in range, so row-level checks cannot detect them.
    """
    measure_stats = (
        {
            "measure": m,
            "n": count(m),
            "stuck_value": when(F.min(m) == F.max(m), F.min(m)),
        }
        for m in MEASURES
    )
    group_keys = ["station_id", "measure", "stuck_value"]
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy("date"))
    return (
        aggregate_to_rows(
            filter_dated_rows(hourly), ["station_id", "date"], measure_stats
        )
        .filter(isnotnull("stuck_value") & (col("n") >= min_readings))
        .withColumn("run", unix_date("date") - row_number)
        .groupBy(*group_keys, "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("n").alias("n_readings"),
        )
        .drop("run")
    )


def reconcile_stations(feed: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one `finding` per station with no feed rows and per unregistered station-city pair."""
    reported = feed.groupBy(
        "station_id", col("city_id").alias("reported_city_id")
    ).count()
    registered = stations.select(
        "station_id", col("city_id").alias("registered_city_id")
    )
    finding = (
        when(isnull("reported_city_id"), "never_reported")
        .when(isnull("registered_city_id"), "unregistered")
        .when(col("reported_city_id") != col("registered_city_id"), "other_city")
    )
    return (
        registered.join(reported, "station_id", "full")
        .withColumns({"finding": finding, "n_rows": zeroifnull("count")})
        .filter(isnotnull("finding"))
        .drop("count")
    )


def _filter_valid_hours(df: DataFrame, years: YearRange) -> DataFrame:
    return df.filter(in_years("dteday", years) & is_valid_code("hr"))


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
