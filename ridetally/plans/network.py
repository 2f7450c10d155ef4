"""Network-wide report, with its findings in a single long-format table of labelled metrics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, isnotnull, lit

from ridetally.plans.exploration import write_report_parts
from ridetally.plans.warehouse import Warehouse
from ridetally.sources.feed import load_hourly_by_month
from ridetally.sources.sizing import sized_to_feed
from ridetally.sources.storage import new_temp_path
from ridetally.sources.tables import write_table


@sized_to_feed
def network_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all three tables, write the network-wide report and return its findings."""
    out_dir = out_dir or new_temp_path(spark, "network-report")
    Warehouse(spark, out_dir).load(load_hourly_by_month(spark, data_dir))
    return write_network_report(spark, out_dir)


def write_network_report(
    spark: SparkSession, tables_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Overwrite the network report for the tables in `tables_dir` and return its `findings`.

    The report has the same parts that `explore` writes. `report_dir` defaults to
    `<tables_dir>/network_report`. Means over no values and shares of zero total rentals are null.
    """
    report_dir = report_dir or f"{tables_dir}/network_report"
    parts = write_report_parts(spark, tables_dir, report_dir, by=())
    return write_table(_build_findings(parts), f"{report_dir}/findings")


def _build_findings(parts: Mapping[str, DataFrame]) -> DataFrame:
    def select_metric(
        section: str, part: str, label: Column, value_column: str
    ) -> DataFrame:
        return parts[part].select(
            lit(section).alias("section"),
            label.cast("string").alias("label"),
            col(value_column).cast("double").alias("value"),
        )

    week_label = format_string("%04d-W%02d", "year", "week")
    sections = [
        select_metric(
            "busiest_day", "daily/extremes", col("busiest_date"), "busiest_total"
        ),
        select_metric(
            "quietest_day", "daily/extremes", col("quietest_date"), "quietest_total"
        ),
        select_metric("busiest_week", "weekly/extremes", week_label, "total_rentals"),
        select_metric("top_hours", "hourly/top_hours", col("hr"), "total_rentals"),
        select_metric("weather", "hourly/weather_counts", col("label"), "n_rows"),
        select_metric(
            "day_name_mean", "hourly/day_means", col("day_name"), "avg_rentals"
        ),
        select_metric("share_pct", "insights/seasons", col("season_name"), "share_pct"),
        select_metric("share_pct", "insights/peak", lit("peak"), "peak_pct"),
        select_metric("share_pct", "insights/user_types", lit("casual"), "casual_pct"),
        select_metric(
            "share_pct", "insights/user_types", lit("registered"), "registered_pct"
        ),
        select_metric("daily_mean", "insights/weekend", lit("weekend"), "weekend_avg"),
        select_metric("daily_mean", "insights/weekend", lit("weekday"), "weekday_avg"),
    ]
    return reduce(DataFrame.unionByName, sections).filter(isnotnull("label"))
