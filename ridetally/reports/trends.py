"""Demand trend reports: daily, weekly, by hour of week and year over year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    dayofmonth,
    explode,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_date,
    weekday,
    when,
    year,
    zeroifnull,
)

from ridetally.functions.aggregates import percent_change, sum_or_zero
from ridetally.functions.codes import is_valid_code
from ridetally.functions.dates import SERVICE_YEARS, YearRange, in_years, iso_year
from ridetally.operators.summaries import daily_totals, summarise_weeks
from ridetally.schemas import CITY_KEY
from ridetally.sources.feed import load_hourly


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rentals per city with a 7-day rolling mean, year-to-date total and 7-day lag."""
    return with_trend(daily_totals(load_hourly(spark, data_dir), CITY_KEY))


def iso_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each station's ISO weeks (Monday to Sunday), with week-over-week change."""
    return summarise_iso_weeks(load_hourly(spark, data_dir))


def hour_weekday_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rentals for all 168 hours of the week."""
    return build_heatmap(load_hourly(spark, data_dir))


def yearly_growth(
    spark: SparkSession, data_dir: str, years: YearRange = SERVICE_YEARS
) -> DataFrame:
    """Return overall and like-for-like growth between two years, by city and month."""
    return compare_years(load_hourly(spark, data_dir), years)


def with_trend(daily: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Add trend columns using calendar-day windows. Missing days are not treated as zero."""
    day_window = Window.partitionBy(*by).orderBy("day")
    ytd_window = Window.partitionBy(*by, year("date")).orderBy("day")
    return (
        daily.withColumn("day", unix_date("date"))
        .withColumns(
            {
                "avg_7d": avg("total_rentals").over(day_window.rangeBetween(-6, 0)),
                "year_to_date": F.sum("total_rentals").over(ytd_window),
                "week_before": F.max("total_rentals").over(
                    day_window.rangeBetween(-7, -7)
                ),
            }
        )
        .drop("day")
    )


def summarise_iso_weeks(hourly: DataFrame) -> DataFrame:
    """Summarise by ISO year and week. `change_pct` is null if the previous week is missing."""
    monday = unix_date("week_start") - weekday("week_start")
    previous_week_window = (
        Window.partitionBy("station_id").orderBy(monday).rangeBetween(-7, -7)
    )
    previous_total = F.max("total_rentals").over(previous_week_window)
    weekly = summarise_weeks(
        hourly.withColumn("iso_year", iso_year("dteday")), ("iso_year", "week")
    )
    return weekly.withColumn(
        "change_pct", percent_change(previous_total, "total_rentals")
    )


def build_heatmap(hourly: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Build a dense weekday-by-hour grid per group, excluding rows with invalid codes."""
    cell_index = when(
        is_valid_code("weekday") & is_valid_code("hr"), col("weekday") * 24 + col("hr")
    )
    metrics = struct(
        count("*").alias("n"), sum_or_zero("cnt").alias("sum"), avg("cnt").alias("avg")
    )
    cell_metrics = try_element_at("cells", col("cell"))
    return (
        hourly.groupBy(*by, cell_index.otherwise(-1).alias("cell"))
        .agg(metrics.alias("figures"))
        .groupBy(*by)
        .agg(map_from_entries(collect_list(struct("cell", "figures"))).alias("cells"))
        .withColumn("cell", explode(sequence(lit(0), lit(7 * 24 - 1))))
        .select(
            *by,
            (col("cell") / 24).cast("int").alias("weekday"),
            (col("cell") % 24).alias("hr"),
            zeroifnull(cell_metrics["n"]).alias("n_rows"),
            zeroifnull(cell_metrics["sum"]).alias("total_rentals"),
            cell_metrics["avg"].alias("avg_rentals"),
        )
    )


def compare_years(hourly: DataFrame, years: YearRange = SERVICE_YEARS) -> DataFrame:
    """Compare rentals in the first and last year of `years`, per city and calendar month.

    Like-for-like growth uses only station hours with a count on the same month and day in both
    years, so it is unaffected by stations opening or closing.
    """
    month = F.month("dteday").alias("month")
    day = dayofmonth("dteday").alias("day")
    comparisons = (
        hourly.filter(
            in_years("dteday", years) & col("year").isin(*years) & isnotnull("cnt")
        )
        .groupBy("city_id", "station_id", month, day, "hr")
        .agg(
            F.sum(when(col("year") == years.first, col("cnt"))).alias("before"),
            F.sum(when(col("year") == years.last, col("cnt"))).alias("after"),
        )
    )
    is_matched = isnotnull("before") & isnotnull("after") & isnotnull("hr")
    like_for_like = percent_change(
        sum_or_zero("before", is_matched), sum_or_zero("after", is_matched)
    )
    return comparisons.groupBy("city_id", "month").agg(
        F.sum("before").alias(f"total_{years.first}"),
        F.sum("after").alias(f"total_{years.last}"),
        percent_change(F.sum("before"), F.sum("after")).alias("growth_pct"),
        count_if(is_matched).alias("matched_hours"),
        like_for_like.alias("like_for_like_pct"),
    )
