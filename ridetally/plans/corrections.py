"""Apply corrections to the stored tables without a full reload.

Only the corrected rows are written. Each call resolves an hour using only the corrections passed
to it, so pass all known corrections. Use `ridetally.streaming.corrections` for corrections that
arrive incrementally and out of order.
"""

from pyspark.sql import DataFrame, SparkSession

from ridetally.execution import run_concurrently
from ridetally.operators.corrections import (
    corrected,
    get_latest_corrections,
    restated_days,
    get_invalid_corrections,
)
from ridetally.plans.warehouse import AMENDED_HOURLY, Warehouse
from ridetally.schemas import HOUR_KEY
from ridetally.sources.amendments import AmendableTable
from ridetally.sources.feed import load_hourly_by_month
from ridetally.sources.inputs import CORRECTIONS
from ridetally.sources.periods import collect_months
from ridetally.sources.sizing import sized_to_feed
from ridetally.sources.storage import new_temp_path
from ridetally.sources.tables import write_table


@sized_to_feed
def apply_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the hourly table from the feed, correct it in place and return its main columns."""
    warehouse = Warehouse(
        spark, out_dir or new_temp_path(spark, "corrections"), AMENDED_HOURLY
    )
    warehouse.hourly.overwrite(load_hourly_by_month(spark, data_dir))
    apply_hourly_corrections(warehouse, CORRECTIONS.read(spark, data_dir))
    return warehouse.hourly.read().select(
        *HOUR_KEY,
        "city_id",
        "weathersit",
        "temp_celsius",
        "casual",
        "registered",
        "cnt",
        "correction_id",
    )


@sized_to_feed
def summary_restatement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all three tables from the feed, apply corrections and return the restated days."""
    warehouse = Warehouse(
        spark, out_dir or new_temp_path(spark, "restatement"), AMENDED_HOURLY
    )
    warehouse.load(load_hourly_by_month(spark, data_dir))
    return restate_tables(warehouse, CORRECTIONS.read(spark, data_dir))


def apply_hourly_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Apply upserts and deletes to the hourly table only. This operation is idempotent."""
    merge_corrections(
        warehouse.hourly, _validate_and_store_corrections(warehouse, corrections)
    )


def restate_tables(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Apply corrections to both summaries and the hourly table, and return the restated days.

    The hourly table is updated last, so retrying an interrupted run returns the same days.
    """
    warehouse.recover()
    latest = _validate_and_store_corrections(warehouse, corrections)
    months = collect_months(latest)
    changes = restated_days(warehouse.hourly.read(months), latest)
    stored_changes, _ = run_concurrently(
        warehouse.spark,
        lambda: write_table(changes, f"{warehouse.folder}/restated_days"),
        lambda: warehouse.refresh_summaries(
            latest, months, lambda hourly: corrected(hourly, latest)
        ),
    )
    merge_corrections(warehouse.hourly, latest)
    return stored_changes


def merge_corrections(hourly: AmendableTable, latest: DataFrame) -> None:
    """Merge one correction per hour into the table, recomputing derived columns."""
    hourly.amend(latest.filter("NOT withdrawn"), outdated=latest.filter("withdrawn"))


def _validate_and_store_corrections(
    warehouse: Warehouse, corrections: DataFrame
) -> DataFrame:
    """Quarantine invalid corrections; write and return the latest valid one for each hour."""
    folder = warehouse.folder
    latest, _ = run_concurrently(
        warehouse.spark,
        lambda: write_table(
            get_latest_corrections(corrections), f"{folder}/applied_corrections"
        ),
        lambda: write_table(
            get_invalid_corrections(corrections), f"{folder}/quarantined_corrections"
        ),
    )
    return latest
