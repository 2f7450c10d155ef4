"""Repair and reprocess uploads that failed header validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, when

from ridetally.execution import run_concurrently
from ridetally.functions.dates import SERVICE_YEARS, YearRange
from ridetally.functions.units import to_physical_units
from ridetally.operators.headers import (
    describe_repairs,
    match_headers,
    parse_rearranged,
)
from ridetally.operators.validation import is_accepted
from ridetally.plans.uploads import checked_lines
from ridetally.sources.inputs import UPLOADS
from ridetally.sources.storage import new_temp_path
from ridetally.sources.tables import write_table


def recover_rejected_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: YearRange = SERVICE_YEARS,
) -> DataFrame:
    """Remap the columns of uploads with invalid headers, revalidate and return each file's status.

    Handles reordered, extra, padded, differently cased or semicolon-delimited columns, and missing
    weather readings. Files that now pass are marked `recovered`: their lines are written to
    `recovered_lines` and the applied fixes to `repairs`. The rest are listed in `rejected_files`.
    """
    out_dir = out_dir or new_temp_path(spark, "recovery")
    matched = match_headers(UPLOADS.read(spark, data_dir))
    with checked_lines(spark, parse_rearranged(matched), years) as batch:
        recovered = batch.verdicts.filter(is_accepted())
        repairs = describe_repairs(matched).join(recovered, "file_id", "left_semi")
        lines, *_ = run_concurrently(
            spark,
            lambda: write_table(batch.accepted_lines, f"{out_dir}/recovered_lines"),
            lambda: write_table(repairs, f"{out_dir}/repairs"),
            lambda: batch.record_rejections(out_dir),
        )
        avg_temp = avg(to_physical_units("temp_celsius")).alias("avg_temp_celsius")
        avg_temp_by_file = lines.groupBy("file_id").agg(avg_temp)
        file_results = batch.verdicts.join(avg_temp_by_file, "file_id", "left").select(
            "file_id",
            "station_id",
            when(is_accepted(), "recovered").otherwise(col("status")).alias("status"),
            "records",
            "total_rentals",
            "avg_temp_celsius",
        )
        return write_table(file_results, f"{out_dir}/file_verdicts")
