import shutil
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import xxhash64

from ridetally.catalog import discover_jobs
from ridetally.sources import storage
from ridetally.sources.feed import load_hourly
from ridetally.sources.inputs import CITIES, CORRECTIONS, RENTALS, STATIONS, UPLOADS
from ridetally.streaming.alerts import CapacityAlerts, SilentStations
from ridetally.streaming.corrections import CorrectionStream
from ridetally.streaming.figures import DailyClose, LiveKpis, stream_live_kpis
from ridetally.streaming.job import StreamJob
from ridetally.streaming.uploads import FileIngest, stream_file_ingest
from tests.support import (
    as_arrow,
    assert_same_rows,
    correction,
    csv_text,
    run_reference_query,
    feed,
    hour,
    upload,
    values,
    write_inputs,
)

STREAMING_JOBS = [
    name for name, job in discover_jobs().items() if ".streaming." in job.__module__
]


def fail_before_commit(job: StreamJob):
    """Patch the job to fail after a batch is fully written but before it is committed."""
    original_update = job.update

    def update_and_fail(batch):
        original_update(batch)
        raise OSError("power cut")

    return patch.object(job, "update", update_and_fail)


def run_out_of_order_with_retry(job: StreamJob, data_dir: str) -> None:
    """Run the job on two out-of-order batches and check that retrying the second is idempotent."""
    source_df = job.source.read(job.spark, data_dir)
    input_dir = f"{job.progress_dir}/inbox"
    in_first_batch = xxhash64(source_df.columns[0]) > 0
    source_df.filter(in_first_batch).write.parquet(input_dir)
    job.catch_up(input_dir)
    source_df.filter(~in_first_batch).write.parquet(input_dir, mode="append")
    with fail_before_commit(job), pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        job.catch_up(input_dir)
    before_retry = job.result().toArrow()
    job.catch_up(input_dir)
    assert_same_rows(job.result(), before_retry)


def ingest_rows(job: StreamJob, *rows: dict) -> None:
    input_dir = f"{job.out_dir}/inbox"
    pq.write_to_dataset(as_arrow(list(rows), job.source.schema), input_dir)
    job.catch_up(input_dir)


def test_capacity_alerts_are_raised_once(spark, awkward_dir):
    stations_df = STATIONS.read(spark, awkward_dir)
    cities_df = CITIES.read(spark, awkward_dir)
    job = CapacityAlerts(spark, stations=stations_df, cities=cities_df)
    run_out_of_order_with_retry(job, awkward_dir)
    assert_same_rows(
        job.result(), run_reference_query(awkward_dir, "stream_capacity_alerts")
    )


def test_corrections_may_arrive_in_any_order(spark, awkward_dir):
    job = CorrectionStream(spark)
    job.hourly.overwrite(load_hourly(spark, awkward_dir))
    run_out_of_order_with_retry(job, awkward_dir)
    assert_same_rows(
        job.result(), run_reference_query(awkward_dir, "stream_corrections")
    )


def test_late_rows_are_counted_and_copied_once(spark, awkward_dir):
    job = DailyClose(spark)
    run_out_of_order_with_retry(job, awkward_dir)

    expected = run_reference_query(awkward_dir, "stream_daily_close")
    assert_same_rows(job.close_all(), expected)
    assert job.late_rows.read().count() == sum(expected["late_rows"].to_pylist()) > 0


def test_day_closes_when_watermark_reaches_its_deadline(spark, out_dir):
    job = DailyClose(spark, out_dir)
    ingest_rows(job, hour(hr=1, row_no=1, received_at=datetime(2011, 6, 3, 23, 59, 59)))
    assert values(job.result()) == []
    ingest_rows(job, hour(hr=2, row_no=2, received_at=datetime(2011, 6, 4), cnt=3))
    assert values(job.result()) == [(1, date(2011, 6, 1), 1, 10, 1, 3)]


def test_silent_station_alert_is_raised_then_resolved(spark, out_dir):
    job = SilentStations(spark, out_dir)
    first, second, third = feed(
        hour(), hour("2011-06-03", 9, station_id=2), hour("2011-06-05", 9)
    )
    ingest_rows(job, first, second)
    assert values(job.result()) == [(1, first["received_at"], None, 49.0)]
    ingest_rows(job, third)
    assert values(job.result()) == [
        (1, first["received_at"], third["received_at"], 97.0)
    ]
    ingest_rows(job, hour("2011-06-03", 8, row_no=4))
    assert values(job.result(), "silent_hours") == [(49.0,)]


def test_stopped_stream_resumes_from_checkpoint(spark, tmp_path, out_dir):
    input_dir = RENTALS.path(str(tmp_path))
    rows = feed(
        hour(hr=1, cnt=1), hour(hr=2, cnt=20), hour(hr=1, cnt=300), hour(hr=3, cnt=4000)
    )
    job = LiveKpis(spark, out_dir)
    pq.write_to_dataset(as_arrow(rows[:1]), input_dir)
    job.catch_up(input_dir)
    pq.write_to_dataset(as_arrow(rows[1:3]), input_dir)
    with fail_before_commit(job), pytest.raises(StreamingQueryException):
        job.catch_up(input_dir)
    pq.write_to_dataset(as_arrow(rows[3:]), input_dir)

    resumed_df = stream_live_kpis(spark, str(tmp_path), out_dir)

    assert values(resumed_df, "n_rows", "total_rentals") == [(3, 4021)]
    assert sorted(path.name for path in Path(job.checkpoint).glob("commits/?")) == [
        "0",
        "1",
        "2",
    ]


def test_directory_listing_cost_is_constant_across_batches(spark, tmp_path, out_dir):
    for row in feed(*(hour(hr=hr) for hr in range(6))):
        pq.write_to_dataset(as_arrow([row]), tmp_path / "inbox")
    job = LiveKpis(spark, out_dir)
    listing_counts = []
    original_list_names = storage.list_names
    original_update = job.update

    def update_spy(batch):
        listing_counts.append(0)
        original_update(batch)

    def list_names_spy(*args, **kwargs):
        names = original_list_names(*args, **kwargs)
        listing_counts[-1] += 1 + len(names)
        return names

    job.update = update_spy
    with patch.object(storage, "list_names", list_names_spy):
        job.catch_up(str(tmp_path / "inbox"), batch_bytes=1)

    assert values(job.result(), "n_rows") == [(6,)]
    assert listing_counts[1:] == [listing_counts[1]] * 5


def test_duplicate_invalid_corrections_are_quarantined_once(spark, empty_dir, out_dir):
    job = CorrectionStream(spark, out_dir)
    invalid_correction = correction(1, hour(None))
    job.hourly.overwrite(load_hourly(spark, empty_dir))
    ingest_rows(job, invalid_correction, invalid_correction)
    ingest_rows(
        job, invalid_correction, correction(2, hour(None)), correction(3, hour())
    )

    quarantined_df = spark.read.parquet(f"{out_dir}/quarantined_corrections")
    assert values(quarantined_df, "correction_id", "batch") == [(1, 0), (2, 1)]
    assert values(job.result()) == [(1, date(2011, 6, 1), 1, 1, 10)]


def test_redelivered_file_is_counted_once(spark, tmp_path, out_dir):
    first = upload(1, csv_text(hour()))
    second = upload(2, csv_text(hour(), hour(hr=9)))
    job = FileIngest(spark, out_dir)
    ingest_rows(job, first)
    assert values(job.result()) == [(1, 1, 0, 1, 1, 10)]
    ingest_rows(job, first, second)
    assert values(job.result()) == [(1, 2, 0, 3, 2, 20)]

    data_dir = write_inputs(tmp_path / "data", uploads=[first])
    fresh_run_df = stream_file_ingest(
        spark, data_dir, out_dir, str(tmp_path / "afresh")
    )
    assert values(fresh_run_df) == [(1, 1, 0, 1, 1, 10)]
