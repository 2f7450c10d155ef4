"""Interpretable effect sizes: rentals per degree, per point of humidity and per peak hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridetally.operators.least_squares import fit_least_squares
from ridetally.schemas import CITY_KEY
from ridetally.sources.feed import load_hourly

# Maps each coefficient name to its feature column in the hourly table.
EFFECTS = {
    "b_temp": "temp_celsius",
    "b_humidity": "humidity_pct",
    "b_wind": "windspeed_kmh",
    "b_peak": "is_peak_hour",
    "b_weekend": "is_weekend",
}


def weather_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each city's hourly rentals on weather, peak hours and weekends by least squares."""
    return fit_effects(load_hourly(spark, data_dir))


def fit_effects(hourly_df: DataFrame, by: Sequence[str] = CITY_KEY) -> DataFrame:
    """Fit one regression per group. Coefficients are null if they are not identifiable."""
    slopes = (col("slopes")[index].alias(name) for index, name in enumerate(EFFECTS))
    fits_df = fit_least_squares(hourly_df, by, "cnt", list(EFFECTS.values()))
    return fits_df.select(*by, "n", "intercept", *slopes, "r2")
