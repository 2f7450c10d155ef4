"""Streaming ingestion of uploaded CSV files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, struct

from ridetally.execution import run_concurrently
from ridetally.functions.aggregates import sum_or_zero
from ridetally.functions.dates import SERVICE_YEARS, YearRange
from ridetally.operators.joins import null_safe_join
from ridetally.operators.uploads import LINE_ORDER, first_lines
from ridetally.operators.validation import is_accepted
from ridetally.plans.uploads import checked_delivery
from ridetally.plans.warehouse import UPLOADED_HOURLY
from ridetally.schemas import HOUR_KEY
from ridetally.sources.amendments import AmendableTable
from ridetally.sources.inputs import UPLOADS
from ridetally.sources.periods import collect_months
from ridetally.sources.storage import scratch_folder
from ridetally.sources.tables import write_table
from ridetally.streaming.job import Batch, StreamJob

LEDGER = "file_ledger"


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    progress_dir: str | None = None,
    years: YearRange = SERVICE_YEARS,
) -> DataFrame:
    """Stream the uploads into the hourly table and return ingestion statistics per station."""
    return FileIngest(spark, out_dir, progress_dir, years).run(data_dir)


@dataclass
class FileIngest(StreamJob):
    """Writes file validation results to `file_ledger` and each hour's earliest line to `hourly`."""

    source = UPLOADS
    columns = ("file_id", "city_id", "station_id", "csv_text")

    years: YearRange = SERVICE_YEARS

    def __post_init__(self) -> None:
        super().__post_init__()
        self.hourly = AmendableTable(self.spark, self.out_dir, UPLOADED_HOURLY)

    def update(self, batch: Batch) -> None:
        with checked_delivery(self.spark, batch.rows, self.years) as validated:
            run_concurrently(
                self.spark,
                lambda: self._merge(validated.accepted_lines, batch),
                lambda: self._enter_in_ledger(validated.verdicts, batch),
            )

    def ledger(self) -> DataFrame:
        """Return each file's validation result and metrics, with the `batch` it arrived in."""
        return self.spark.read.parquet(f"{self.out_dir}/{LEDGER}")

    def result(self) -> DataFrame:
        files_df = self.ledger().select("station_id", "status", "records")
        hourly_df = self.hourly.read().select("station_id", "line_no", "cnt")
        return (
            files_df.unionByName(hourly_df, allowMissingColumns=True)
            .groupBy("station_id")
            .agg(
                count_if(is_accepted()).alias("files_accepted"),
                count_if(~is_accepted()).alias("files_rejected"),
                sum_or_zero("records").alias("lines_read"),
                count("line_no").alias("rows_stored"),
                sum_or_zero("cnt").alias("total_rentals"),
            )
        )

    def _merge(self, lines_df: DataFrame, batch: Batch) -> None:
        """Upsert into the hourly table (the job's state), keeping the earliest line per key."""
        if batch.number == 0:
            self.hourly.overwrite(first_lines(lines_df))
            return
        self.hourly.recover()
        line_order = struct(*LINE_ORDER)
        stored_order = col("held")
        stored_df = self.hourly.read(collect_months(lines_df)).select(
            *HOUR_KEY, line_order.alias("held")
        )
        joined_df = null_safe_join(first_lines(lines_df), stored_df, HOUR_KEY, "left")
        with scratch_folder(self.spark, "winning-lines") as staging_dir:
            upserts_df = write_table(
                joined_df.filter(stored_order.isNull() | (line_order < stored_order)),
                staging_dir,
            )
            self.hourly.append(upserts_df.filter(stored_order.isNull()))
            self.hourly.amend(upserts_df.filter(stored_order.isNotNull()))
        self.hourly.compact_if_overgrown()

    def _enter_in_ledger(self, validation_df: DataFrame, batch: Batch) -> None:
        if batch.number > 0:
            processed_df = self.ledger().filter(col("batch") < batch.number)
            validation_df = validation_df.join(processed_df, "file_id", "left_anti")
        self.record(LEDGER, validation_df, batch.number)
