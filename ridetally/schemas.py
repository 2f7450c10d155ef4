"""Schemas for the input tables and the hourly, daily and weekly tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Create a nullable field of the given type for each name."""
    return [StructField(name, data_type) for name in names]


def build_schema(*parts: StructType | list[StructField]) -> StructType:
    """Concatenate field lists and schemas into one schema, preserving order."""
    return StructType([field for part in parts for field in part])


CITY_KEY = ("city_id",)
STATION_KEY = ("station_id",)
HOUR_KEY = ("station_id", "dteday", "hr")

# The 17 source columns that a station sends for each hour, in the required order.
CODES = ("season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "weathersit")
READINGS = ("temp", "atemp", "hum", "windspeed")
COUNTS = ("casual", "registered", "cnt")
SOURCE = build_schema(
    fields(LONG, "instant"),
    fields(DATE, "dteday"),
    fields(INT, *CODES),
    fields(DOUBLE, *READINGS),
    fields(LONG, *COUNTS),
)

STATION_ID_FIELDS = fields(LONG, "city_id", "station_id")

RENTALS = build_schema(
    fields(LONG, "row_no"), STATION_ID_FIELDS, fields(TIMESTAMP, "received_at"), SOURCE
)

UPLOADS = build_schema(
    fields(LONG, "file_id"),
    STATION_ID_FIELDS,
    fields(TIMESTAMP, "received_at"),
    fields(STRING, "file_name", "csv_text"),
)

CORRECTIONS = build_schema(
    fields(LONG, "correction_id"),
    STATION_ID_FIELDS,
    fields(TIMESTAMP, "issued_at"),
    fields(BOOLEAN, "withdrawn"),
    SOURCE,
)

STATIONS = build_schema(
    fields(LONG, "station_id", "city_id"),
    fields(STRING, "station_name"),
    fields(INT, "docks", "bikes"),
    fields(STRING, "notes"),
)

CITIES = build_schema(fields(LONG, "city_id"), fields(STRING, "city_name", "area_name"))

MEASURES = ("temp_celsius", "atemp_celsius", "humidity_pct", "windspeed_kmh")

DERIVED = build_schema(
    fields(DOUBLE, *MEASURES),
    fields(BOOLEAN, "is_peak_hour", "is_weekend"),
    fields(STRING, "season_name", "weather_desc", "day_name", "month_name"),
    fields(INT, "year", "week"),
)

# Lineage columns identify each hourly row's source: the feed, an uploaded line or a correction.
HOURLY = build_schema(fields(LONG, "row_no"), STATION_ID_FIELDS, SOURCE, DERIVED)
UPLOADED_HOURLY = build_schema(
    fields(LONG, "file_id", "line_no"), STATION_ID_FIELDS, SOURCE, DERIVED
)
AMENDED_HOURLY = build_schema(
    HOURLY, fields(LONG, "file_id", "line_no", "correction_id")
)
LINEAGE_COLUMNS = ("row_no", "file_id", "line_no", "correction_id")

HISTORY = build_schema(
    HOURLY,
    fields(INT, "version"),
    fields(LONG, "correction_id"),
    fields(BOOLEAN, "withdrawn"),
    fields(TIMESTAMP, "valid_from", "valid_to"),
    fields(LONG, "cnt_change"),
)

_PERIOD_METRICS = build_schema(
    fields(LONG, "total_rentals", "casual_users", "registered_users"),
    fields(DOUBLE, "avg_temp_celsius", "avg_humidity_pct", "avg_windspeed_kmh"),
)

DAILY = build_schema(
    fields(LONG, "station_id"),
    fields(DATE, "date"),
    _PERIOD_METRICS,
    fields(INT, "most_common_weather"),
    fields(LONG, "peak_hours_count"),
    fields(BOOLEAN, "is_weekend"),
)

WEEKLY = build_schema(
    fields(LONG, "station_id"),
    fields(INT, "year", "week"),
    _PERIOD_METRICS,
    fields(DATE, "week_start", "week_end"),
)
