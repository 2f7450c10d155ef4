"""Operational alerts for silent stations and hours when rentals exceed dock capacity."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    collect_list,
    count_if,
    inline,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    window,
)
from pyspark.sql.types import ArrayType

from ridetally.execution import run_concurrently
from ridetally.functions.dates import hours_between
from ridetally.schemas import (
    DATE,
    DOUBLE,
    HOUR_KEY,
    INT,
    LONG,
    STATION_KEY,
    STRING,
    TIMESTAMP,
    fields,
    build_schema,
)
from ridetally.sources.amendments import AmendableTable
from ridetally.sources.inputs import CITIES, STATIONS
from ridetally.sources.periods import month_of
from ridetally.sources.storage import scratch_folder
from ridetally.sources.tables import TableSpec, PartitionedTable, write_table
from ridetally.streaming.job import Batch, StreamJob
from ridetally.streaming.winners import Changes, WinnerStream

CAPACITY_ALERTS = TableSpec(
    "capacity_alerts",
    build_schema(
        fields(LONG, "row_no", "station_id"),
        fields(STRING, "station_name", "city_name"),
        fields(DATE, "dteday"),
        fields(INT, "hr"),
        fields(LONG, "cnt"),
        fields(INT, "docks"),
    ),
    HOUR_KEY,
    month_of,
)
CLOSED_SILENCES = TableSpec(
    "closed_silences",
    build_schema(
        fields(LONG, "station_id"),
        fields(TIMESTAMP, "last_heard", "resumed_at"),
        fields(DOUBLE, "silent_hours"),
    ),
    ("station_id", "last_heard"),
)
OPEN_SILENCES = replace(CLOSED_SILENCES, name="open_silences")
_SESSION_SCHEMA = build_schema(fields(TIMESTAMP, "first_heard", "last_heard"))
ACTIVITY = TableSpec(
    "activity",
    build_schema(
        fields(LONG, "station_id"), fields(ArrayType(_SESSION_SCHEMA), "spells")
    ),
    STATION_KEY,
)


def stream_silent_stations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Stream the feed and return each station's reporting gaps longer than two days."""
    return SilentStations(spark, out_dir, progress_dir).run(data_dir)


def stream_capacity_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    progress_dir: str | None = None,
) -> DataFrame:
    """Stream the feed and return the hours when rentals exceed the station's dock count."""
    stations_df = STATIONS.read(spark, data_dir)
    cities_df = CITIES.read(spark, data_dir)
    job = CapacityAlerts(
        spark, out_dir, progress_dir, stations=stations_df, cities=cities_df
    )
    return job.run(data_dir)


@dataclass
class SilentStations(StreamJob):
    """Tracks ongoing reporting gaps in `open_silences` and resolved ones in `closed_silences`.

    The state holds each station's activity sessions. All rows, including duplicates, are merged
    into sessions, so arrival order does not matter. The feed's latest `received_at` is used as
    the current time.
    """

    columns = ("row_no", "station_id", "received_at")

    max_silent_hours: int = 48

    def __post_init__(self) -> None:
        super().__post_init__()
        self.activity = AmendableTable(self.spark, self.progress_dir, ACTIVITY)
        self.closed = AmendableTable(self.spark, self.out_dir, CLOSED_SILENCES)
        self.open = PartitionedTable(self.spark, self.out_dir, OPEN_SILENCES)

    def update(self, batch: Batch) -> None:
        # A window of `max_silent_hours` cannot contain a longer gap, so its min and max suffice.
        received_at = col("received_at")
        time_window = window(received_at, f"{self.max_silent_hours} hours")
        intervals_df = (
            batch.rows.groupBy("station_id", time_window)
            .agg(
                F.min(received_at).alias("first_heard"),
                F.max(received_at).alias("last_heard"),
            )
            .drop("window")
        )
        if batch.number == 0:
            self.closed.overwrite(
                _find_closed_silences(
                    self.activity.overwrite(self._joined(intervals_df))
                )
            )
        else:
            self._extend(intervals_df, batch.rows.select("station_id").distinct())
        last_seen_df = self.activity.read().select(
            "station_id", array_max("spells.last_heard").alias("last_heard")
        )
        gap_hours = hours_between(
            col("last_heard"), last_seen_df.agg(F.max("last_heard")).scalar()
        )
        open_gap_cols = {
            "resumed_at": lit(None).cast(TIMESTAMP),
            "silent_hours": gap_hours,
        }
        self.open.overwrite(
            last_seen_df.filter(gap_hours > self.max_silent_hours).withColumns(
                open_gap_cols
            )
        )

    def result(self) -> DataFrame:
        return self.closed.read().unionByName(self.open.read())

    def _extend(self, intervals_df: DataFrame, stations_df: DataFrame) -> None:
        """Update sessions for the batch's stations and write only the alerts that changed."""
        self.activity.recover()
        self.closed.recover()
        state_df = self.activity.read().join(stations_df, "station_id", "left_semi")
        combined_df = state_df.select("station_id", inline("spells")).unionByName(
            intervals_df
        )
        with scratch_folder(self.spark, "activity") as scratch_dir:
            activity_df = write_table(self._joined(combined_df), scratch_dir)
            existing_df = self.closed.read().join(
                activity_df, "station_id", "left_semi"
            )
            closed_df = _find_closed_silences(activity_df)
            run_concurrently(
                self.spark,
                lambda: self.activity.amend(activity_df),
                lambda: self.closed.amend(
                    closed_df.subtract(existing_df),
                    outdated=existing_df.subtract(closed_df),
                ),
            )
        self.activity.compact_if_overgrown()
        self.closed.compact_if_overgrown()

    def _joined(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals into sessions if they overlap or are at most `max_silent_hours` apart."""
        station_window = Window.partitionBy("station_id").orderBy(
            "first_heard", "last_heard"
        )
        previous_end = F.max("last_heard").over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_hours = hours_between(previous_end, col("first_heard"))
        return (
            intervals_df.withColumn("resumes", gap_hours > self.max_silent_hours)
            .withColumn("spell", count_if("resumes").over(station_window))
            .groupBy("station_id", "spell")
            .agg(
                F.min("first_heard").alias("first_heard"),
                F.max("last_heard").alias("last_heard"),
            )
            .groupBy("station_id")
            .agg(
                sort_array(collect_list(struct(*_SESSION_SCHEMA.names))).alias("spells")
            )
        )


def _find_closed_silences(activity_df: DataFrame) -> DataFrame:
    """Return the gaps between each station's consecutive sessions."""
    next_starts = F.slice("spells.first_heard", 2, size("spells")).alias("resumed_at")
    gaps = arrays_zip(col("spells.last_heard").alias("last_heard"), next_starts)
    return (
        activity_df.select("station_id", inline(gaps))
        .filter(isnotnull("resumed_at"))
        .withColumn("silent_hours", hours_between(col("last_heard"), col("resumed_at")))
    )


@dataclass
class CapacityAlerts(WinnerStream):
    """Tracks over-capacity station hours in `capacity_alerts`, using only each hour's first row."""

    columns = ("row_no", "city_id", *HOUR_KEY, "cnt")

    stations: DataFrame = field(kw_only=True)
    cities: DataFrame = field(kw_only=True)

    def __post_init__(self) -> None:
        super().__post_init__()
        self.alerts = AmendableTable(self.spark, self.out_dir, CAPACITY_ALERTS)

    def apply(self, changes: Changes) -> None:
        changes.apply_to(self.alerts, self._overloaded)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _overloaded(self, hourly_df: DataFrame) -> DataFrame:
        capacity_df = self.stations.select(
            "station_id", "station_name", "docks"
        ).filter("docks > 0")
        return (
            hourly_df.join(capacity_df, "station_id")
            .filter(col("cnt") > col("docks"))
            .join(self.cities, "city_id", "left")
        )
