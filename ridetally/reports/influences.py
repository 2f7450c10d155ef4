"""Reports on the effect of weather and holidays on demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    isnotnull,
    least,
    lit,
    stddev_pop,
    trunc,
    try_divide,
    when,
)

from ridetally.functions.aggregates import sum_or_zero
from ridetally.functions.codes import is_valid_code
from ridetally.operators.joins import null_safe_join
from ridetally.operators.quantiles import QUARTILES, count_values, quantile, rank_values
from ridetally.operators.reshape import aggregate_to_rows, explode_records
from ridetally.schemas import CITY_KEY, COUNTS, MEASURES
from ridetally.sources.feed import load_hourly

# Distance from the quartiles to the outlier bounds of a box plot, in interquartile ranges.
IQR_MULTIPLIER = 1.5
CLEAR_WEATHER_CODE = 1


def weather_box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for hourly rentals by city and weather condition."""
    hourly = load_hourly(spark, data_dir).filter(is_valid_code("weathersit"))
    return box_plot(hourly, ["city_id", "weather_desc"], "cnt")


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each weather measure and rental count per city."""
    return correlate(load_hourly(spark, data_dir))


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's demand on weekday holidays with a non-holiday weekday baseline."""
    return compare_holidays(load_hourly(spark, data_dir))


def bad_weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's demand in mist, rain and snow with a clear-weather baseline."""
    return compare_weather(load_hourly(spark, data_dir))


def box_plot(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts. Values on a bound are not outliers."""
    values = df.select(*by, col(measure).alias("value")).filter(isnotnull("value"))
    counts = count_values(values, by)
    quartiles = (
        rank_values(counts, by)
        .groupBy(*by)
        .agg(
            *(
                quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            )
        )
    )
    iqr_margin = IQR_MULTIPLIER * (col("p75") - col("p25"))
    in_bounds = col("value").between(col("p25") - iqr_margin, col("p75") + iqr_margin)
    return (
        null_safe_join(counts, quartiles, by)
        .groupBy(*by)
        .agg(
            F.sum("occurrences").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(when(in_bounds, col("value"))).alias("whisker_low"),
            F.max(when(in_bounds, col("value"))).alias("whisker_high"),
            sum_or_zero("occurrences", ~in_bounds).alias("n_outliers"),
        )
    )


def correlate(
    hourly: DataFrame,
    by: Sequence[str] = CITY_KEY,
    measures: Sequence[str] = MEASURES,
    targets: Sequence[str] = COUNTS,
) -> DataFrame:
    """Compute Pearson correlations over non-null pairs; null if either column is constant."""

    def build_correlation_record(target: str) -> dict[str, Column | str]:
        x = when(isnotnull(target), col("value"))
        y = when(isnotnull("value"), col(target))
        # Detect constants with min/max; floating-point error can make their variance non-zero.
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
        clamped = greatest(lit(-1.0), least(lit(1.0), correlation))
        return {
            "target": target,
            "n": count(x),
            "correlation": when(both_vary, clamped),
        }

    readings = hourly.unpivot([*by, *targets], list(measures), "measure", "value")
    return aggregate_to_rows(
        readings, [*by, "measure"], map(build_correlation_record, targets)
    )


def compare_holidays(hourly: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Compare weekday holiday rentals with the non-holiday mean per station, hour and month."""
    weekdays = _valid_hours_with_month(hourly).filter(
        col("weekday").between(1, 5) & is_valid_code("holiday")
    )
    is_workday = col("holiday") == 0
    comparisons = (
        weekdays.withColumns(
            {
                f"usual_{count_col}": _baseline_mean(count_col, is_workday)
                for count_col in COUNTS
            }
        )
        .filter(~is_workday)
        .select(
            *by,
            explode_records(
                {
                    "target": count_col,
                    "actual": col(count_col),
                    "expected": col(f"usual_{count_col}"),
                }
                for count_col in COUNTS
            ),
        )
    )
    return _demand_ratio(comparisons, [*by, "target"]).withColumnRenamed(
        "n_rows", "holiday_rows"
    )


def compare_weather(hourly: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Compare bad-weather rentals with clear hours matched on station, hour, month and day type."""
    is_clear = col("weathersit") == CLEAR_WEATHER_CODE
    comparisons = (
        _valid_hours_with_month(hourly)
        .filter(is_valid_code("weathersit"))
        .withColumns(
            {
                "actual": col("cnt"),
                "expected": _baseline_mean("cnt", is_clear, "is_weekend"),
            }
        )
        .filter(~is_clear)
    )
    return _demand_ratio(comparisons, [*by, "weathersit"])


def _valid_hours_with_month(hourly: DataFrame) -> DataFrame:
    valid_hours = hourly.filter(isnotnull("dteday") & is_valid_code("hr"))
    return valid_hours.withColumn("month", trunc("dteday", "month"))


def _baseline_mean(count_col: str, is_baseline: Column, *extra_keys: str) -> Column:
    """Average the baseline rows per station, hour and month (at most 31 rows per window)."""
    window = Window.partitionBy("station_id", "month", "hr", *extra_keys)
    return avg(when(is_baseline, col(count_col))).over(window)


def _demand_ratio(comparisons: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        comparisons.dropna(subset=["actual", "expected"])
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            F.sum("actual").alias("actual"),
            F.sum("expected").alias("expected"),
        )
        .withColumn("demand_ratio", try_divide("actual", "expected"))
    )
