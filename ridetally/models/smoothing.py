"""Estimate each station's underlying daily demand with exponential smoothing."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridetally.operators.summaries import non_null_daily_totals
from ridetally.schemas import DOUBLE, fields, build_schema
from ridetally.sources.feed import load_hourly


def smoothed_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rentals per station with the forecast (`expected`) and updated `level`."""
    return exponential_smoothing(non_null_daily_totals(load_hourly(spark, data_dir)))


def exponential_smoothing(
    daily_df: DataFrame, level_gain: float = 0.3, weekday_gain: float = 0.1
) -> DataFrame:
    """Apply additive exponential smoothing with a level and day-of-week offsets.

    Each component is updated by its gain times the forecast error; missing days are skipped. The
    recurrence is sequential, so rows are partitioned by station and processed in date order. The
    only state is the current station's level and seven offsets.
    """

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_station, level, offsets = None, 0.0, []
        for batch in batches:
            forecasts, levels = [], []
            columns = batch.select(["station_id", "day", "total_rentals"]).columns
            column_values = (column.to_numpy().tolist() for column in columns)
            for station, weekday, rentals in zip(*column_values, strict=True):
                if station == current_station:
                    forecast = level + offsets[weekday]
                    level += level_gain * (rentals - forecast)
                    offsets[weekday] += weekday_gain * (rentals - forecast)
                else:
                    current_station = station
                    forecast = None
                    level = float(rentals)
                    offsets = [0.0] * 7
                forecasts.append(forecast)
                levels.append(level)
            batch = batch.append_column("expected", pa.array(forecasts, pa.float64()))
            yield batch.append_column("level", pa.array(levels, pa.float64()))

    sorted_df = (
        daily_df.select(
            "station_id", "date", "total_rentals", F.weekday("date").alias("day")
        )
        .repartition("station_id")
        .sortWithinPartitions("station_id", "date")
    )
    schema = build_schema(sorted_df.schema, fields(DOUBLE, "expected", "level"))
    return sorted_df.mapInArrow(smooth_partition, schema).drop("day")
