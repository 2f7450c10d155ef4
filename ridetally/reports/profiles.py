"""Data profiling reports: row counts, value ranges and previews."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if, isnull, lit

from ridetally.functions.aggregates import Grain, percent, sum_or_zero
from ridetally.functions.dates import SERVICE_YEARS, YearRange, in_years
from ridetally.operators.ranking import top_n_per_group
from ridetally.operators.reshape import aggregate_to_rows
from ridetally.operators.summaries import daily_totals, weekly_totals
from ridetally.schemas import CITY_KEY, MEASURES, STATION_KEY
from ridetally.sources.feed import load_hourly
from ridetally.sources.inputs import RENTALS

FLAGS = ("is_peak_hour", "is_weekend")
PREVIEW_ROWS = {"hourly": 5, "daily": 10, "weekly": 10}


def extract_profile(
    spark: SparkSession, data_dir: str, years: YearRange = SERVICE_YEARS
) -> DataFrame:
    """Profile each station's raw rows, including duplicates, and validate their date range."""
    return profile_rows(RENTALS.read(spark, data_dir), years=years)


def measure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max of each weather measure per station, to help detect faulty sensors."""
    return compute_ranges(load_hourly(spark, data_dir))


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the peak-hour rows and the weekend rows in each city's hourly data."""
    return count_flags(load_hourly(spark, data_dir))


def rollup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's day and week counts, with total and mean rentals at each grain."""
    daily = daily_totals(load_hourly(spark, data_dir))
    return profile_periods(daily, "daily").unionByName(
        profile_periods(weekly_totals(daily), "weekly")
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's first five hours (in feed order), ten days and ten weeks."""
    hourly = load_hourly(spark, data_dir)
    daily = daily_totals(hourly)
    weekly = weekly_totals(daily)
    null_hour = lit(None).cast("int")
    datasets = {
        "hourly": (hourly, ["row_no"], ["dteday", "hr", "cnt"]),
        "daily": (daily, ["date"], ["date", null_hour, "total_rentals"]),
        "weekly": (
            weekly,
            ["year", "week"],
            ["week_start", null_hour, "total_rentals"],
        ),
    }
    previews = (
        top_n_per_group(df, STATION_KEY, order_cols, PREVIEW_ROWS[dataset])
        .select("station_id", lit(dataset), "position", *output_cols)
        .toDF("station_id", "dataset", "position", "date", "hr", "rentals")
        for dataset, (df, order_cols, output_cols) in datasets.items()
    )
    return reduce(DataFrame.unionByName, previews)


def profile_rows(
    df: DataFrame,
    by: Sequence[str] = STATION_KEY,
    years: YearRange = SERVICE_YEARS,
    grain: Grain = Grain(),
) -> DataFrame:
    """Compute row count, date range and rentals per group. The range check ignores null dates."""
    out_of_range_count = grain.n_rows(~in_years("dteday", years))
    return df.groupBy(*by).agg(
        grain.n_rows().alias("records"),
        grain.n_rows(isnull("dteday")).alias("undated_rows"),
        out_of_range_count.alias("rows_out_of_range"),
        F.min("dteday").alias("first_date"),
        F.max("dteday").alias("last_date"),
        ((count("dteday") > 0) & (out_of_range_count == 0)).alias("date_range_ok"),
        sum_or_zero("cnt").alias("total_rentals"),
        grain.mean_rentals().alias("avg_rentals"),
    )


def compute_ranges(
    hourly: DataFrame,
    by: Sequence[str] = STATION_KEY,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute the min and max of each measure per group; null if all its values are null."""
    return aggregate_to_rows(
        hourly,
        by,
        (
            {"measure": m, "min_value": F.min(m), "max_value": F.max(m)}
            for m in measures
        ),
    )


def count_flags(
    hourly: DataFrame, by: Sequence[str] = CITY_KEY, flags: Sequence[str] = FLAGS
) -> DataFrame:
    """Compute the count and percentage of rows where each flag is true, per group."""
    counts = (
        {
            "flag": flag,
            "n_rows": count("*"),
            "n_flagged": count_if(flag),
            "flagged_pct": percent(count_if(flag), count("*")),
        }
        for flag in flags
    )
    return aggregate_to_rows(hourly, by, counts)


def profile_periods(
    summary: DataFrame, grain: str, by: Sequence[str] = STATION_KEY
) -> DataFrame:
    """Compute the period count, total rentals and mean rentals per group of a summary table."""
    return summary.groupBy(*by).agg(
        lit(grain).alias("grain"),
        count("*").alias("n_periods"),
        F.sum("total_rentals").alias("total_rentals"),
        avg("total_rentals").alias("avg_rentals"),
    )
