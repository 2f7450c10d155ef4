"""Station operations reports: peaks, maintenance, capacity, fleet allocation and anomalies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    median,
    nullifzero,
    percentile,
    sequence,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    width_bucket,
    year,
    zeroifnull,
)

from ridetally.functions.aggregates import sum_or_zero
from ridetally.functions.codes import PEAK_HOURS, is_valid_code
from ridetally.operators.ranking import top_n_per_group, with_running_total
from ridetally.operators.reshape import explode_records
from ridetally.operators.summaries import non_null_daily_totals
from ridetally.sources.feed import load_hourly
from ridetally.sources.inputs import STATIONS

# Maps each half of the day to (start hour, standard peak start hour).
HALF_DAY_RANGES = {"am": (0, 7), "pm": (12, 17)}
PEAK_WINDOW_HOURS = 3

_ID_RANGES_PER_CITY = 1024


def station_peak_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's busiest three-hour AM and PM windows with the standard peaks."""
    return find_peak_windows(load_hourly(spark, data_dir))


def maintenance_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven consecutive days with the fewest rentals per station and year."""
    return find_lowest_demand_windows(
        non_null_daily_totals(load_hourly(spark, data_dir))
    )


def capacity_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered station's peak-hour demand with its dock capacity."""
    return compute_dock_utilisation(
        load_hourly(spark, data_dir), STATIONS.read(spark, data_dir)
    )


def fleet_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each city's bikes to its stations in proportion to peak-hour demand."""
    return allocate_bikes(load_hourly(spark, data_dir), STATIONS.read(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly rows whose rentals are outliers for their station, hour and day type."""
    return find_anomalies(load_hourly(spark, data_dir))


def find_peak_windows(hourly: DataFrame) -> DataFrame:
    """Find the busiest window per station, day type and half-day, taking the earliest on ties."""
    group_keys = ["station_id", "is_weekend"]
    by_hour = array(*(sum_or_zero("cnt", col("hr") == hr) for hr in range(24)))
    half_days = explode_records(
        {"half": half, "first_hr": lit(first_hr), "standard_hr": lit(standard_hr)}
        for half, (first_hr, standard_hr) in HALF_DAY_RANGES.items()
    )

    def sum_window_rentals(start_hr: Column) -> Column:
        return sum(
            get("by_hour", start_hr + offset) for offset in range(PEAK_WINDOW_HOURS)
        )

    start_hours = sequence("first_hr", col("first_hr") + (12 - PEAK_WINDOW_HOURS))
    max_rentals = array_max("runs")
    return (
        hourly.filter(is_valid_code("hr"))
        .groupBy(*group_keys)
        .agg(by_hour.alias("by_hour"))
        .select("*", half_days)
        .withColumn("runs", transform(start_hours, sum_window_rentals))
        .select(
            *group_keys,
            "half",
            (col("first_hr") + array_position("runs", max_rentals) - 1)
            .cast("int")
            .alias("start_hr"),
            max_rentals.alias("window_rentals"),
            sum_window_rentals(col("standard_hr")).alias("standard_rentals"),
        )
    )


def find_lowest_demand_windows(daily: DataFrame, days: int = 7) -> DataFrame:
    """Find the `days` consecutive days with the fewest rentals per station and calendar year.

    A missing day means unknown demand rather than zero, so incomplete windows are excluded.
    """
    group_keys = ["station_id", "year"]
    window = Window.partitionBy(*group_keys).orderBy("day").rangeBetween(0, days - 1)
    window_totals = daily.withColumns(
        {"year": year("date"), "day": unix_date("date")}
    ).select(
        *group_keys,
        col("date").alias("start_date"),
        date_add("date", days - 1).alias("end_date"),
        F.sum("total_rentals").over(window).alias("total_rentals"),
        count("*").over(window).alias("reported"),
    )
    complete_windows = window_totals.filter(col("reported") == days)
    lowest_demand = top_n_per_group(
        complete_windows, group_keys, ["total_rentals", "start_date"], 1
    )
    return lowest_demand.drop("reported", "position")


def compute_dock_utilisation(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute p95 peak-hour rentals per dock and the number of peak hours over dock capacity."""
    counts = (
        _filter_peak_hours_with_counts(hourly)
        .groupBy("station_id", "cnt")
        .agg(count("*").alias("n"))
    )
    has_docks = col("docks") > 0
    p95 = percentile("cnt", 0.95, zeroifnull("n"))
    return (
        stations.join(counts, "station_id", "left")
        .groupBy("station_id", "city_id", "docks")
        .agg(
            sum_or_zero("n").alias("peak_rows"),
            p95.alias("p95_rentals"),
            when(has_docks, sum_or_zero("n", col("cnt") > col("docks"))).alias(
                "hours_over"
            ),
            when(has_docks, try_divide(p95, "docks")).alias("pressure"),
        )
    )


def allocate_bikes(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Allocate each city's bikes by the largest-remainder method, using exact integer arithmetic.

    Demand is a station's mean peak-hour rentals, rounded up. A city with no demand keeps its
    current allocation.
    """
    peak_means = (
        _filter_peak_hours_with_counts(hourly)
        .groupBy("station_id")
        .agg(avg("cnt").alias("mean"))
    )
    station_demand = stations.join(peak_means, "station_id", "left").select(
        "station_id",
        "city_id",
        greatest(ceil("mean"), lit(0)).alias("demand"),
        greatest("bikes", lit(0)).cast("long").alias("current_bikes"),
    )
    city_totals = station_demand.groupBy("city_id").agg(
        F.sum("current_bikes").cast("decimal(19, 0)").alias("fleet"),
        nullifzero(F.sum("demand")).alias("city_demand"),
        F.min("station_id").alias("lowest_id"),
        F.max("station_id").alias("highest_id"),
    )
    quotas = station_demand.join(city_totals, "city_id").withColumns(
        {
            "whole": expr("fleet * demand DIV city_demand"),
            "remainder": expr("fleet * demand % city_demand").cast("long"),
        }
    )
    # Many stations share a remainder, so also bucket by station ID to avoid skew when ranking.
    id_bucket = width_bucket(
        "station_id", "lowest_id", "highest_id", _ID_RANGES_PER_CITY
    )
    bucket_key = struct((-col("remainder")).alias("claim"), id_bucket.alias("ids"))
    ranked = with_running_total(
        quotas,
        ["city_id"],
        bucket_key,
        ["station_id"],
        lit(1),
        {"assigned": col("whole")},
    )
    gets_extra_bike = col("preceding") < col("fleet") - col("assigned")
    target_bikes = coalesce(
        col("whole") + gets_extra_bike.cast("long"), "current_bikes"
    )
    return ranked.select(*station_demand.columns, target_bikes.alias("target_bikes"))


def find_anomalies(
    hourly: DataFrame, threshold: float = 6.0, min_rows: int = 10
) -> DataFrame:
    """Find rows more than `threshold` median absolute deviations (MAD) from their group's median.

    Rows are grouped by station, hour and day type, so each group has at most one row per date.
    The MAD has a lower bound of one rental. Groups with fewer than `min_rows` rows are skipped.
    """
    window = Window.partitionBy("station_id", "hr", "is_weekend")
    deviation = col("cnt") - col("typical")
    return (
        hourly.filter(isnotnull("dteday") & is_valid_code("hr") & isnotnull("cnt"))
        .withColumns(
            {"typical": median("cnt").over(window), "n": count("*").over(window)}
        )
        .filter(col("n") >= min_rows)
        .withColumn("spread", greatest(median(F.abs(deviation)).over(window), lit(1.0)))
        .filter(F.abs(deviation) > threshold * col("spread"))
        .withColumn("score", deviation / col("spread"))
        .select(
            "row_no", "station_id", "dteday", "hr", "cnt", "typical", "spread", "score"
        )
    )


def _filter_peak_hours_with_counts(hourly: DataFrame) -> DataFrame:
    """Keep peak hours with a count. Uses `hr`, not the derived flag, for predicate pushdown."""
    return hourly.filter(col("hr").isin(*PEAK_HOURS) & isnotnull("cnt"))
