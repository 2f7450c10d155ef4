"""Daily rental forecasts based on each station's own history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    min_by,
    row_number,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from ridetally.functions.dates import SERVICE_YEARS, YearRange, in_years
from ridetally.models.evaluation import report_error
from ridetally.operators.summaries import non_null_daily_totals
from ridetally.sources.feed import load_hourly
from ridetally.sources.storage import new_temp_path
from ridetally.sources.tables import write_table

# Half-life, in reported days, of the exponentially weighted demand level.
HALF_LIFE = 14
# Prior weight, in days, that shrinks the weekend and weekday means towards the station mean.
PRIOR_DAYS = 1.0


def daily_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: YearRange = SERVICE_YEARS,
) -> DataFrame:
    """Forecast each station's last seven reported days and report the mean absolute error."""
    out_dir = out_dir or new_temp_path(spark, "daily-forecast")
    daily = non_null_daily_totals(
        load_hourly(spark, data_dir).filter(in_years("dteday", years))
    )
    forecasts = write_table(backtest(daily), f"{out_dir}/forecasts")
    errors = (
        F.abs(col(name) - col("total_rentals")) for name in ("forecast", "baseline")
    )
    report_error(forecasts, "mean_absolute_error", *errors, out_dir)
    return forecasts.drop("baseline")


def backtest(daily: DataFrame, horizon: int = 7, min_history: int = 14) -> DataFrame:
    """Return each station's last `horizon` days with a `forecast` based on the preceding days.

    The forecast is the exponentially weighted demand level times the station's weekend or weekday
    seasonality. The seasonal naive `baseline` uses the latest total for the same day of the week,
    falling back to the latest total for any day.
    """
    by_station = Window.partitionBy("station_id")
    by_day_type = Window.partitionBy("station_id", weekday("date") >= 5)
    by_weekday = Window.partitionBy("station_id", weekday("date"))
    age, observed = col("age"), col("known")
    smoothed_sum = zeroifnull(F.sum(observed).over(by_day_type)) + PRIOR_DAYS * avg(
        observed
    ).over(by_station)
    seasonality = smoothed_sum / (count(observed).over(by_day_type) + PRIOR_DAYS)
    weight = when(age >= 0, 0.5 ** (age / HALF_LIFE))
    level = try_divide(
        F.sum(weight * observed).over(by_station),
        F.sum(weight * col("pattern")).over(by_station),
    )
    latest = min_by(observed, when(age >= 0, age))
    return (
        daily.withColumn(
            "age", row_number().over(by_station.orderBy(desc("date"))) - horizon - 1
        )
        .withColumn("known", when(age >= 0, col("total_rentals")))
        .withColumn("pattern", seasonality)
        .withColumns(
            {
                "forecast": greatest(level * col("pattern"), lit(0.0)),
                "baseline": coalesce(latest.over(by_weekday), latest.over(by_station)),
                "history": count(observed).over(by_station),
            }
        )
        .filter((age < 0) & (col("history") >= min_history))
        .select("station_id", "date", "total_rentals", "forecast", "baseline")
    )
