"""Hourly version history (SCD Type 2) for auditing corrections and point-in-time queries."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    when,
    zeroifnull,
)

from ridetally import schemas
from ridetally.execution import run_concurrently
from ridetally.operators.corrections import (
    PRECEDENCE_COLUMNS,
    has_hour_key,
    get_invalid_corrections,
)
from ridetally.plans.warehouse import HOURLY
from ridetally.schemas import HOUR_KEY, SOURCE
from ridetally.sources.feed import deduplicate_by_month
from ridetally.sources.inputs import CORRECTIONS, RENTALS
from ridetally.sources.periods import PERIOD_COLUMN, SALT_COLUMN, month_of, with_salt
from ridetally.sources.sizing import sized_to_feed
from ridetally.sources.storage import new_temp_path
from ridetally.sources.tables import PartitionedTable, write_table

HISTORY = replace(
    HOURLY, name="hourly_history", schema=schemas.HISTORY, key=(*HOUR_KEY, "version")
)


@sized_to_feed
def hourly_version_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each hour's versions with their validity intervals and return the main columns.

    Overwrites any existing history. Corrections with no hour key go to `quarantined_corrections`.
    """
    out_dir = out_dir or new_temp_path(spark, "history")
    corrections = CORRECTIONS.read(spark, data_dir)
    versions = build_version_history(
        deduplicate_by_month(RENTALS.read(spark, data_dir)), corrections
    )
    invalid_corrections = get_invalid_corrections(corrections)
    history, _ = run_concurrently(
        spark,
        lambda: PartitionedTable(spark, out_dir, HISTORY).overwrite(versions),
        lambda: write_table(invalid_corrections, f"{out_dir}/quarantined_corrections"),
    )
    audit_columns = ("correction_id", "withdrawn", "valid_from", "valid_to")
    return history.select(
        *HISTORY.key, *audit_columns, "cnt", "temp_celsius", "cnt_change"
    )


def build_version_history(hourly: DataFrame, corrections: DataFrame) -> DataFrame:
    """Version each hour's original row and its corrections in the order they took effect.

    A version is valid over [`valid_from`, `valid_to`); a null bound is open-ended. A withdrawal is
    a tombstone with null value columns. Corrections are deduplicated before the shuffle, and rows
    with no hour key are dropped. The result includes the `period` column, ready to write.
    """
    value_columns = [name for name in SOURCE.names if name not in HOUR_KEY]
    updates = corrections.distinct().withColumns(
        {name: when(~col("withdrawn"), col(name)) for name in value_columns}
    )
    hour_window = Window.partitionBy(PERIOD_COLUMN, SALT_COLUMN, *HOUR_KEY)
    version_window = hour_window.orderBy(*map(asc_nulls_first, PRECEDENCE_COLUMNS))
    originals = hourly.withColumn("withdrawn", lit(False))
    return (
        with_salt(
            originals.unionByName(updates, allowMissingColumns=True), "station_id"
        )
        .filter(has_hour_key())
        .withColumn(PERIOD_COLUMN, month_of())
        .repartition(PERIOD_COLUMN, SALT_COLUMN)
        .withColumns(
            {
                "version": row_number().over(version_window),
                "valid_from": col("issued_at"),
                "valid_to": lead("issued_at").over(version_window),
                "cnt_change": zeroifnull("cnt")
                - zeroifnull(lag("cnt").over(version_window)),
            }
        )
    )


def hours_as_of(spark: SparkSession, history_dir: str, as_of: datetime) -> DataFrame:
    """Return a snapshot of the hourly history, with corrections issued at or before `as_of`."""
    as_of_ts = lit(as_of.isoformat()).cast(schemas.TIMESTAMP)
    has_started = isnull("valid_from") | (col("valid_from") <= as_of_ts)
    not_expired = isnull("valid_to") | (col("valid_to") > as_of_ts)
    history = PartitionedTable(spark, history_dir, HISTORY).read()
    snapshot = history.filter(has_started & not_expired & ~col("withdrawn"))
    return snapshot.select(*schemas.HOURLY.names, "correction_id")
