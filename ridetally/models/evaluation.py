"""Time-based holdout splits per station and prediction error reporting."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    dense_rank,
    desc,
    floor,
    lit,
    try_divide,
)

from ridetally.sources.tables import write_table

log = logging.getLogger(__name__)

HOLDOUT_DIVISOR = 5


def hold_out_latest(hourly: DataFrame) -> DataFrame:
    """Mark the latest fifth of each station's dates as `held_out`.

    Also adds `age`, which for a training row is the number of later training dates at its station.
    The input must have one row per station, date and hour, so that the date range bounds the size
    of each station's window partition.
    """
    by_station = Window.partitionBy("station_id")
    n_held_out = floor(F.max("recency").over(by_station) / HOLDOUT_DIVISOR)
    return (
        hourly.withColumn(
            "recency", dense_rank().over(by_station.orderBy(desc("dteday")))
        )
        .withColumn("age", col("recency") - n_held_out - 1)
        .withColumn("held_out", col("age") < 0)
        .drop("recency")
    )


def report_error(
    scored: DataFrame,
    metric: str,
    model_loss: Column,
    baseline_loss: Column,
    out_dir: str,
) -> None:
    """Write the mean model and baseline losses to `held_out_error` and log them."""
    errors = scored.agg(
        lit(metric).alias("metric"),
        count("*").alias("n_rows"),
        avg(model_loss).alias("model"),
        avg(baseline_loss).alias("baseline"),
        try_divide(avg(model_loss), avg(baseline_loss)).alias("ratio"),
    )
    stored = write_table(errors, f"{out_dir}/held_out_error")
    log.info("held-out error: %s", stored.first().asDict())
