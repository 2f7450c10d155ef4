"""Conversion of normalised (0-1) station weather readings to physical units."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps each measure to its source column and scale factor.
SCALES = {
    "temp_celsius": ("temp", 41),
    "atemp_celsius": ("atemp", 50),
    "humidity_pct": ("hum", 100),
    "windspeed_kmh": ("windspeed", 67),
}


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null so that aggregates and comparisons skip it."""
    return expr(f"nanvl(`{col_name}`, NULL)")


def to_physical_units(measure: str) -> Column:
    """Compute a `SCALES` measure from its source column, with no offset, clipping or rounding."""
    source_col, scale = SCALES[measure]
    return nan_to_null(source_col) * scale
