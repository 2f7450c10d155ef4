"""Exploration report that profiles the three stored tables by station, by city or overall."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, grouping, lit, posexplode

from ridetally.execution import run_concurrently
from ridetally.functions.aggregates import Grain
from ridetally.operators.quantiles import describe
from ridetally.operators.ranking import top_n_per_group
from ridetally.operators.summaries import (
    daily_totals,
    network_daily_totals,
    network_weekly_totals,
    weekly_totals,
)
from ridetally.plans.warehouse import AMENDED_HOURLY, Warehouse
from ridetally.reports import profiles, rankings, shares, statistics
from ridetally.schemas import COUNTS, LINEAGE_COLUMNS, STATION_KEY
from ridetally.sources.feed import load_hourly_by_month
from ridetally.sources.sizing import sized_to_feed
from ridetally.sources.storage import new_temp_path, scratch_folder
from ridetally.sources.tables import PartitionedTable, write_table

# Grouping sets used by the report, all aggregated in a single pass over the hourly rows.
_GROUPING_SETS = {
    "dates": ("dteday", "is_weekend"),
    "hours": ("hr", "is_peak_hour"),
    "labels": ("day_name", "season_name", "weather_desc"),
}
_AGGREGATED_GRAIN = Grain("n_rows", "n_counts")


@sized_to_feed
def table_shape(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all three tables and return their row counts, column counts and column names."""
    warehouse = Warehouse(spark, out_dir or new_temp_path(spark, "table-shape"))
    warehouse.load(load_hourly_by_month(spark, data_dir))
    return reduce(DataFrame.unionByName, map(shape_of, warehouse.tables.values()))


@sized_to_feed
def exploration_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all three tables, write the full report and return summary metrics per station."""
    out_dir = out_dir or new_temp_path(spark, "exploration")
    Warehouse(spark, out_dir).load(load_hourly_by_month(spark, data_dir))
    return explore(spark, out_dir)


def explore(
    spark: SparkSession,
    tables_dir: str,
    report_dir: str | None = None,
    by: Sequence[str] = STATION_KEY,
) -> DataFrame:
    """Write every report section for the tables in `tables_dir` and return the summary metrics.

    `by` lists the hourly columns to group by; leave it empty for a network-wide report. Each part
    of a section is written as a Parquet table, such as `daily/extremes`, under `report_dir`, which
    defaults to `<tables_dir>/report`.
    """
    report_dir = report_dir or f"{tables_dir}/report"
    metrics = _build_summary_metrics(
        write_report_parts(spark, tables_dir, report_dir, by), by
    )
    return write_table(metrics, f"{report_dir}/insights/headlines")


def write_report_parts(
    spark: SparkSession, tables_dir: str, report_dir: str, by: Sequence[str]
) -> dict[str, DataFrame]:
    """Overwrite each report part and return the written tables, keyed by name."""
    warehouse = Warehouse(spark, tables_dir, AMENDED_HOURLY)
    with scratch_folder(spark, "report-cells") as temp_dir:
        aggregates = write_table(
            _aggregate_grouping_sets(warehouse.hourly.read(), by), temp_dir
        )
        builders = _report_parts(warehouse, aggregates, tuple(by))

        def write_part(name: str) -> DataFrame:
            return write_table(builders[name](), f"{report_dir}/{name}")

        written = run_concurrently(
            spark, *(partial(write_part, name) for name in builders)
        )
    return dict(zip(builders, written, strict=True))


def shape_of(table: PartitionedTable) -> DataFrame:
    """Return one row per stored column, each with the table's row and column counts."""
    column_names = table.stored_columns()
    return (
        table.read()
        .agg(count("*").alias("n_rows"))
        .select(
            lit(table.layout.name).alias("dataset"),
            posexplode(lit(column_names)).alias("position", "column_name"),
            "n_rows",
            lit(len(column_names)).alias("n_columns"),
        )
        .withColumn("position", col("position") + 1)
    )


def _aggregate_grouping_sets(hourly: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows and sum rentals per group for each of `_GROUPING_SETS`, with a flag per set."""
    grouping_sets = [[*by, *columns] for columns in _GROUPING_SETS.values()]
    return hourly.groupingSets(
        grouping_sets,
        *dict.fromkeys(name for columns in grouping_sets for name in columns),
    ).agg(
        *(
            (grouping(columns[0]) == 0).alias(f"by_{set_name}")
            for set_name, columns in _GROUPING_SETS.items()
        ),
        count("*").alias("n_rows"),
        count("cnt").alias("n_counts"),
        *(F.sum(column).alias(column) for column in COUNTS),
    )


def _report_parts(
    warehouse: Warehouse, aggregates: DataFrame, by: tuple[str, ...]
) -> dict[str, Callable[[], DataFrame]]:
    hourly, daily, weekly = (table.read() for table in warehouse.tables.values())
    by_date, by_hour, by_label = (
        aggregates.filter(f"by_{set_name}") for set_name in _GROUPING_SETS
    )
    describe_hours = statistics.describe_station_hours
    if by != STATION_KEY:
        # The stored summaries are per station, and only station-level hourly data fits in one task.
        daily = daily_totals(by_date, by) if by else network_daily_totals(daily)
        weekly = weekly_totals(daily, by) if by else network_weekly_totals(weekly)
        describe_hours = partial(describe, by=by, measures=statistics.HOURLY_MEASURES)
    arrival_order = [asc_nulls_last(column) for column in LINEAGE_COLUMNS]
    preview_limits = profiles.PREVIEW_ROWS
    weather_columns = ["weather_desc"]
    return {
        "hourly/shape": lambda: shape_of(warehouse.hourly),
        "hourly/profile": lambda: profiles.profile_rows(
            by_date, by, grain=_AGGREGATED_GRAIN
        ),
        "hourly/preview": lambda: top_n_per_group(
            hourly, by, arrival_order, preview_limits["hourly"]
        ),
        "hourly/statistics": lambda: describe_hours(hourly),
        "hourly/weather_counts": lambda: rankings.count_labels(
            by_label, by, weather_columns, _AGGREGATED_GRAIN
        ),
        "hourly/day_means": lambda: rankings.rank_day_names(
            by_label, by, _AGGREGATED_GRAIN
        ),
        "hourly/top_hours": lambda: rankings.rank_hours(by_hour, by),
        "daily/shape": lambda: shape_of(warehouse.daily),
        "daily/preview": lambda: top_n_per_group(
            daily, by, ["date"], preview_limits["daily"]
        ),
        "daily/statistics": lambda: statistics.describe_totals(daily, by),
        "daily/extremes": lambda: rankings.find_extreme_days(daily, by),
        "weekly/shape": lambda: shape_of(warehouse.weekly),
        "weekly/preview": lambda: top_n_per_group(
            weekly, by, ["year", "week"], preview_limits["weekly"]
        ),
        "weekly/statistics": lambda: statistics.describe_totals(weekly, by),
        "weekly/extremes": lambda: rankings.find_busiest_week(weekly, by),
        "insights/user_types": lambda: shares.split_by_user_type(by_hour, by),
        "insights/peak": lambda: shares.split_by_peak(by_hour, by),
        "insights/weekend": lambda: shares.compare_day_types(by_date, by),
        "insights/seasons": lambda: shares.split_by_season(by_label, by),
    }


# Maps each summary metric to its source report part and column.
_SUMMARY_METRICS = {
    "n_rows": ("hourly/profile", "records"),
    "total_rentals": ("hourly/profile", "total_rentals"),
    "n_days": ("daily/statistics", "n"),
    "n_weeks": ("weekly/statistics", "n"),
    "busiest_date": ("daily/extremes", "busiest_date"),
    "quietest_date": ("daily/extremes", "quietest_date"),
    "busiest_year": ("weekly/extremes", "year"),
    "busiest_week": ("weekly/extremes", "week"),
    "top_hour": ("hourly/top_hours", "hr"),
    "casual_pct": ("insights/user_types", "casual_pct"),
    "peak_pct": ("insights/peak", "peak_pct"),
}


def _build_summary_metrics(parts: dict[str, DataFrame], by: Sequence[str]) -> DataFrame:
    """Combine the written report parts into one row of metrics per group with a single shuffle."""
    parts = {
        **parts,
        "hourly/top_hours": parts["hourly/top_hours"].filter("position = 1"),
    }
    columns_by_part: dict[str, list] = {}
    for metric, (part, column) in _SUMMARY_METRICS.items():
        columns_by_part.setdefault(part, []).append(col(column).alias(metric))
    metric_rows = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            parts[part].select(*by, *columns)
            for part, columns in columns_by_part.items()
        ),
    )
    return (
        metric_rows.groupBy(*by)
        .agg(*(F.max(metric).alias(metric) for metric in _SUMMARY_METRICS))
        .fillna(0, ["n_days", "n_weeks"])
    )
