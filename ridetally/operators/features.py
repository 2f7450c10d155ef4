"""Derived columns for the hourly table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ridetally.functions import codes
from ridetally.functions.dates import week_key
from ridetally.functions.units import nan_to_null, to_physical_units
from ridetally.schemas import CODES, MEASURES, READINGS


def cast_codes(rows: DataFrame) -> DataFrame:
    """Cast the code columns to int, for sources that store them in a wider type."""
    return rows.withColumns({code: col(code).cast("int") for code in CODES})


def with_physical_units(rows: DataFrame) -> DataFrame:
    """Add the four weather measures in physical units, and replace NaN readings with null."""
    return rows.withColumns(
        {reading: nan_to_null(reading) for reading in READINGS}
        | {measure: to_physical_units(measure) for measure in MEASURES}
    )


def with_features(rows: DataFrame) -> DataFrame:
    """Add the peak and weekend flags, the code labels, and the year and week."""
    return rows.withColumns(
        {
            "is_peak_hour": codes.is_peak_hour(),
            "is_weekend": codes.is_weekend(),
            "season_name": codes.label("season", codes.SEASON_NAMES),
            "weather_desc": codes.label("weathersit", codes.WEATHER_NAMES),
            "day_name": codes.label("weekday", codes.DAY_NAMES),
            "month_name": codes.label("mnth", codes.MONTH_NAMES),
            **week_key("dteday"),
        }
    )


def enrich(rows: DataFrame) -> DataFrame:
    """Add all derived columns of the hourly table. The input must contain the source columns."""
    return with_features(with_physical_units(rows))
