"""Streaming city-level metrics: live KPIs, daily close and sliding 24-hour demand."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    make_dt_interval,
    try_divide,
    when,
    window,
    zeroifnull,
)

from ridetally.execution import run_concurrently
from ridetally.functions.aggregates import percent
from ridetally.functions.codes import is_valid_code, is_peak_hour
from ridetally.functions.dates import (
    SERVICE_YEARS,
    YearRange,
    to_epoch_hour,
    from_epoch_hour,
    in_years,
)
from ridetally.functions.units import to_physical_units
from ridetally.schemas import (
    CITY_KEY,
    DATE,
    DOUBLE,
    HOUR_KEY,
    LONG,
    TIMESTAMP,
    fields,
    build_schema,
)
from ridetally.sources.amendments import AmendableTable
from ridetally.sources.periods import month_of
from ridetally.sources.tables import TableSpec, PartitionedTable
from ridetally.streaming.tallies import Tally
from ridetally.streaming.winners import Changes, WinnerStream

_DEMAND_SCHEMA = build_schema(
    fields(LONG, "n_rows", "total_rentals"), fields(DOUBLE, "avg_temp_celsius")
)
CITY_KPIS = TableSpec(
    "city_kpis",
    build_schema(
        fields(LONG, "city_id"),
        _DEMAND_SCHEMA,
        fields(DOUBLE, "casual_pct", "peak_pct"),
        fields(TIMESTAMP, "last_received_at"),
    ),
    CITY_KEY,
)
CLOSED_DAYS = TableSpec(
    "closed_days",
    build_schema(
        fields(LONG, "city_id"),
        fields(DATE, "date"),
        fields(LONG, "on_time_rows", "on_time_rentals", "late_rows", "late_rentals"),
    ),
    ("date", "city_id"),
)
SLIDING_DEMAND = TableSpec(
    "sliding_demand",
    build_schema(
        fields(LONG, "city_id"), fields(TIMESTAMP, "window_start"), _DEMAND_SCHEMA
    ),
    ("window_start", "city_id"),
)


def stream_live_kpis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Aggregate the rental stream into dashboard KPIs for each city."""
    return LiveKpis(spark, out_dir, progress_dir).run(data_dir)


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Aggregate the rental stream by city and day, closing any open days at the end of input."""
    job = DailyClose(spark, out_dir, progress_dir)
    job.run(data_dir)
    return job.close_all()


def stream_sliding_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    progress_dir: str | None = None,
    years: YearRange = SERVICE_YEARS,
) -> DataFrame:
    """Aggregate the rental stream by city over 24-hour windows that slide every six hours."""
    return SlidingDemand(spark, out_dir, progress_dir, years).run(data_dir)


@dataclass
class LiveKpis(WinnerStream):
    """Publishes `city_kpis`, one row per city, after every batch."""

    columns = ("row_no", "city_id", *HOUR_KEY, "received_at", "temp", "casual", "cnt")

    def __post_init__(self) -> None:
        super().__post_init__()
        self.published = PartitionedTable(self.spark, self.out_dir, CITY_KPIS)
        aggregates = {
            **_demand_aggregates(),
            "casual": (zeroifnull("casual"), F.sum),
            "peak": (_rentals_if(is_peak_hour()), F.sum),
            "last_received_at": (col("received_at"), F.max),
        }
        self.tally = Tally(self, CITY_KEY, aggregates)

    def apply(self, changes: Changes) -> None:
        kpis_df = self.tally.update(changes).select(
            "city_id",
            *_demand_columns(),
            percent("casual", "total_rentals").alias("casual_pct"),
            percent("peak", "total_rentals").alias("peak_pct"),
            "last_received_at",
        )
        self.published.overwrite(kpis_df)

    def result(self) -> DataFrame:
        return self.published.read()


@dataclass
class DailyClose(WinnerStream):
    """Publishes daily city totals to `closed_days` once max `received_at` reaches their deadline.

    The deadline is `grace_hours` after the end of the day. A row received at or after it is late,
    regardless of its batch: it is counted separately and copied to `late_rows`.
    """

    columns = ("row_no", "city_id", *HOUR_KEY, "received_at", "cnt")

    grace_hours: int = 48

    def __post_init__(self) -> None:
        super().__post_init__()
        self.published = PartitionedTable(self.spark, self.out_dir, CLOSED_DAYS)
        self.late_rows = AmendableTable(
            self.spark,
            self.out_dir,
            TableSpec("late_rows", self.schema, HOUR_KEY, month_of),
        )
        is_late = self._is_late()
        aggregates = {
            "on_time_rows": ((~is_late).cast("long"), F.sum),
            "on_time_rentals": (_rentals_if(~is_late), F.sum),
            "late_rows": (is_late.cast("long"), F.sum),
            "late_rentals": (_rentals_if(is_late), F.sum),
            "last_received_at": (col("received_at"), F.max),
        }
        self.tally = Tally(self, ["city_id", "dteday"], aggregates)

    def apply(self, changes: Changes) -> None:
        def close_due_days() -> None:
            daily_df = self.tally.update(changes)
            max_received_at = daily_df.agg(F.max("last_received_at")).scalar()
            self._publish(daily_df.filter(self._deadline() <= max_received_at))

        run_concurrently(
            self.spark,
            close_due_days,
            lambda: changes.apply_to(
                self.late_rows, lambda df: df.filter(self._is_late())
            ),
        )

    def close_all(self) -> DataFrame:
        """Close any open days and return all closed days. Call this once the feed has ended."""
        return self._publish(self.tally.totals().filter(isnotnull("dteday")))

    def result(self) -> DataFrame:
        return self.published.read()

    def _publish(self, daily_df: DataFrame) -> DataFrame:
        return self.published.overwrite(daily_df.withColumnRenamed("dteday", "date"))

    def _deadline(self) -> Column:
        offset = make_dt_interval(days=lit(1), hours=lit(self.grace_hours))
        return col("dteday").cast(TIMESTAMP) + offset

    def _is_late(self) -> Column:
        return col("received_at") >= self._deadline()


@dataclass
class SlidingDemand(WinnerStream):
    """Publishes `sliding_demand` after every batch. A late row still updates its four windows."""

    columns = ("row_no", "city_id", *HOUR_KEY, "temp", "cnt")

    years: YearRange = SERVICE_YEARS

    def __post_init__(self) -> None:
        super().__post_init__()
        self.published = PartitionedTable(self.spark, self.out_dir, SLIDING_DEMAND)
        group_keys = ["city_id", "window_start"]
        self.tally = Tally(self, group_keys, _demand_aggregates(), self._in_windows)

    def apply(self, changes: Changes) -> None:
        windows_df = self.tally.update(changes)
        self.published.overwrite(
            windows_df.select("city_id", "window_start", *_demand_columns())
        )

    def result(self) -> DataFrame:
        return self.published.read()

    def _in_windows(self, df: DataFrame) -> DataFrame:
        return (
            df.filter(in_years("dteday", self.years) & is_valid_code("hr"))
            .withColumn("time", from_epoch_hour(to_epoch_hour()))
            .withColumn("window_start", window("time", "24 hours", "6 hours")["start"])
        )


def _demand_aggregates() -> dict:
    temp_celsius = to_physical_units("temp_celsius")
    return {
        "n_rows": (lit(1).cast("long"), F.sum),
        "total_rentals": (zeroifnull("cnt"), F.sum),
        "temp_sum": (temp_celsius, F.sum),
        "temp_count": (temp_celsius.isNotNull().cast("long"), F.sum),
    }


def _demand_columns() -> list[Column | str]:
    mean_temp = try_divide("temp_sum", "temp_count").alias("avg_temp_celsius")
    return ["n_rows", "total_rentals", mean_temp]


def _rentals_if(condition: Column) -> Column:
    return zeroifnull(when(condition, col("cnt")))
