"""City-level growth trends, adjusted for seasonality, weather and station network changes.

Log daily rentals are modelled as a station fixed effect plus city-wide effects. The fixed effects
are removed by demeaning within each station. Daily shocks are shared by all stations in a city,
so the regression uses one row per city and day rather than per station.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    cos,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    sin,
    sqrt,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
    zip_with,
)

from ridetally.functions.aggregates import sum_or_zero
from ridetally.functions.codes import is_valid_code
from ridetally.functions.dates import SERVICE_YEARS, YearRange, in_years
from ridetally.operators.least_squares import fit_least_squares
from ridetally.operators.reshape import to_aliased_columns
from ridetally.operators.summaries import filter_dated_rows
from ridetally.sources.feed import load_hourly
from ridetally.sources.storage import new_temp_path
from ridetally.sources.tables import write_table

# The features that make up each component.
COMPONENTS = {
    "growth": ("years",),
    "season": ("season_sin", "season_cos"),
    "weather": ("warmth", "warmth_squared", "mist_share", "rain_share"),
    "weekend": ("is_weekend",),
}
INPUTS = tuple(name for names in COMPONENTS.values() for name in names)

# Weak L2 regularization. When a few weeks of data cannot separate growth from seasonality, it
# yields moderate estimates with wide confidence intervals instead of extreme ones.
RIDGE_PENALTY = 0.1
# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96
MILD_CELSIUS = 20.0
# A missing hour counts as an outage, rather than zero rentals, only if at least this many were
# expected given that day's demand. Such an hour has about a 1 in 1,000 chance of a true zero.
OUTAGE_RENTALS = 7.0
HOURS = range(24)


def adjusted_growth_trend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: YearRange = SERVICE_YEARS,
) -> DataFrame:
    """Decompose each city's daily rentals into multiplicative factors.

    `total_rentals` is the product of `baseline`, `network_effect` (reporting stations and their
    outages), the growth, season, weather and weekend effects, and the residual `unexplained`.
    Effects equal 1 on the city's average day, and estimated effects have 95% confidence intervals.
    `growth_pct_per_year` and its interval are constant within a city. Every non-null date gets a
    row. Dates outside `years` are invalid and excluded from the fit, so their effects are 1.
    """
    out_dir = out_dir or new_temp_path(spark, "growth")
    daily = write_table(
        station_days(load_hourly(spark, data_dir), years), f"{out_dir}/station_days"
    )
    fits = write_table(fit_city_models(daily), f"{out_dir}/growth_fits")
    return write_table(decompose(daily, fits), f"{out_dir}/growth_trend")


def station_days(
    hourly: DataFrame, service_years: YearRange = SERVICE_YEARS
) -> DataFrame:
    """Build features per station and day, with per-station means in the `usual_*` columns."""
    by_station = Window.partitionBy("city_id", "station_id")
    temp = coalesce("temp", avg("temp").over(by_station), lit(MILD_CELSIUS))
    scaled_temp = (temp - MILD_CELSIUS) / 10
    years = unix_date("date") / 365.25

    def weather_share(*codes: int) -> Column:
        indicator = col("weathersit").isin(*codes).cast("double")
        return zeroifnull(avg(when(is_valid_code("weathersit"), indicator)))

    features = {
        "years": years,
        "season_sin": sin(math.tau * years),
        "season_cos": cos(math.tau * years),
        "warmth": scaled_temp,
        "warmth_squared": scaled_temp * scaled_temp,
        "is_weekend": (weekday("date") >= 5).cast("double"),
        **_columns(("mist_share", "rain_share")),
    }
    # Adding 0.5 makes the log of a small count nearly unbiased and avoids log(0).
    log_rentals = log((greatest("rentals", lit(0)) + 0.5) / col("exposure"))
    model_cols = {
        name: when(in_years("date", service_years), value)
        for name, value in {**features, "log_rentals": log_rentals}.items()
    }
    station_means = {f"usual_{name}": avg(name).over(by_station) for name in model_cols}
    station_means["usual_log_rentals"] = coalesce(
        station_means["usual_log_rentals"], log_rentals
    )
    hourly_counts = (
        F.max(when(col("hr") == hr, greatest("cnt", lit(0)))) for hr in HOURS
    )
    hourly_means = (avg(zeroifnull(col("hours")[hr])).over(by_station) for hr in HOURS)
    return (
        filter_dated_rows(hourly)
        .groupBy("city_id", "station_id", "date")
        .agg(
            array(*hourly_counts).alias("hours"),
            sum_or_zero("cnt").alias("rentals"),
            avg(when(col("temp").between(-1, 2), col("temp_celsius"))).alias("temp"),
            weather_share(2).alias("mist_share"),
            weather_share(3, 4).alias("rain_share"),
        )
        .withColumn("usual_hours", array(*hourly_means))
        .withColumn("pace", _observed_demand_ratio())
        .withColumn("exposure", _exposure())
        .withColumns(model_cols)
        .withColumns(station_means)
        .drop("hours", "usual_hours")
    )


def fit_city_models(daily: DataFrame) -> DataFrame:
    """Fit a ridge regression per city, returning `slopes` for `INPUTS` and their `covariance`."""
    deviations = (
        avg(col(name) - col(f"usual_{name}")).alias(name)
        for name in (*INPUTS, "log_rentals")
    )
    city_days = (
        daily.filter(isnotnull("years")).groupBy("city_id", "date").agg(*deviations)
    )
    penalties = dict.fromkeys(INPUTS, RIDGE_PENALTY)
    fits = fit_least_squares(city_days, ["city_id"], "log_rentals", INPUTS, penalties)
    return fits.select("city_id", "slopes", "covariance")


def decompose(daily: DataFrame, fits: DataFrame) -> DataFrame:
    """Decompose rentals into multiplicative factors, with one row per city and day."""
    by_city = Window.partitionBy("city_id")
    deviations = {name: zeroifnull(col(name) - col(f"usual_{name}")) for name in INPUTS}
    fitted = col("exposure") * exp(col("usual_log_rentals") + _effect(deviations))
    city_days = (
        daily.join(fits, "city_id", "left")
        .groupBy("city_id", "date")
        .agg(
            count("*").alias("n_stations"),
            F.sum("rentals").alias("total_rentals"),
            F.sum(fitted).alias("fitted"),
            *(avg(name).alias(name) for name in INPUTS),
        )
        .join(fits, "city_id", "left")
        .withColumns({n: zeroifnull(col(n) - avg(n).over(by_city)) for n in INPUTS})
    )
    network_level = col("fitted") / exp(_effect(_columns(INPUTS)))
    baseline = avg(network_level).over(by_city)
    factors = {"baseline": baseline, "network_effect": network_level / baseline}
    for component, names in COMPONENTS.items():
        aliases = (f"{component}_{suffix}" for suffix in ("effect", "low", "high"))
        factors.update(
            zip(aliases, _factor_with_confidence_interval(_columns(names)), strict=True)
        )
    factors["unexplained"] = col("total_rentals") / col("fitted")
    growth_pct = (
        100 * (factor - 1)
        for factor in _factor_with_confidence_interval({"years": lit(1.0)})
    )
    aliases = ("growth_pct_per_year", "growth_pct_low", "growth_pct_high")
    factors.update(zip(aliases, growth_pct, strict=True))
    return city_days.select(
        "city_id", "date", "n_stations", "total_rentals", *to_aliased_columns(factors)
    )


def _expected_rentals(predicate: Callable[[Column, Column], Column]) -> Column:
    """Sum the station's mean hourly rentals over hours where `predicate(observed, mean)` holds."""
    selected = zip_with(
        "hours",
        "usual_hours",
        lambda observed, mean: when(predicate(observed, mean), mean),
    )
    return aggregate(selected, lit(0.0), lambda acc, mean: acc + zeroifnull(mean))


def _observed_demand_ratio() -> Column:
    """Return the ratio of observed to expected rentals in the day's reported hours, capped at 1."""
    expected = _expected_rentals(lambda observed, _: observed.isNotNull())
    return least(zeroifnull(try_divide("rentals", expected)), lit(1.0))


def _exposure() -> Column:
    """Return the fraction of the station's expected daily demand outside outage hours."""
    lost_rentals = _expected_rentals(
        lambda observed, mean: observed.isNull()
        & (mean * col("pace") >= OUTAGE_RENTALS)
    )
    return 1 - zeroifnull(
        try_divide(lost_rentals, _expected_rentals(lambda *_: lit(True)))
    )


def _columns(names: Sequence[str]) -> dict[str, Column]:
    return {name: col(name) for name in names}


def _effect(features: dict[str, Column]) -> Column:
    terms = (
        col("slopes")[INPUTS.index(name)] * value for name, value in features.items()
    )
    return zeroifnull(sum(terms))


def _factor_with_confidence_interval(features: dict[str, Column]) -> list[Column]:
    """Return the multiplier for `features`, followed by its lower and upper confidence bounds."""
    variance = sum(
        col("covariance")[INPUTS.index(x_name) * len(INPUTS) + INPUTS.index(y_name)]
        * x
        * y
        for x_name, x in features.items()
        for y_name, y in features.items()
    )
    effect = _effect(features)
    margin = CONFIDENCE_Z_SCORE * sqrt(F.abs(variance))
    return [exp(effect), exp(effect - margin), exp(effect + margin)]
