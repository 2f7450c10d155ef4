from datetime import date
from unittest.mock import patch

import pytest

from ridetally import schemas
from ridetally.plans.corrections import apply_hourly_corrections, restate_tables
from ridetally.plans.warehouse import AMENDED_HOURLY, Warehouse
from ridetally.sources.feed import load_hourly
from ridetally.sources.inputs import CORRECTIONS as CORRECTIONS_TABLE
from tests.support import (
    assert_summaries_match_hourly,
    correction,
    data_files,
    feed,
    make_df,
    hour,
    values,
)

STORED_ROWS = feed(
    hour("2011-01-01"), hour("2011-03-01"), hour("2011-12-31"), hour(None)
)
CORRECTIONS = [
    correction(1, hour("2011-12-31", cnt=1, temp=1.0, weathersit=2), issued_day=2),
    correction(2, hour("2011-12-31", cnt=2), issued_day=1),
    correction(3, hour("2011-03-01", cnt=3)),
    correction(4, hour("2011-03-01"), withdrawn=True),
    correction(5, hour("2012-05-05", cnt=None)),
    correction(5, hour("2012-05-05", cnt=None)),
    correction(6, hour("2012-09-09"), withdrawn=True),
    correction(7, hour(None), withdrawn=True),
    correction(8, hour("2011-01-01", None)),
]


def test_corrections_update_all_three_tables_idempotently(spark, out_dir):
    Warehouse(spark, out_dir).load(make_df(spark, STORED_ROWS))
    warehouse = Warehouse(spark, out_dir, AMENDED_HOURLY)
    corrections_df = make_df(spark, CORRECTIONS, schemas.CORRECTIONS)

    assert values(restate_tables(warehouse, corrections_df)) == [
        (1, date(2011, 3, 1), "removed", 1, 0, 10, None),
        (1, date(2011, 12, 31), "changed", 1, 1, 10, 1),
        (1, date(2012, 5, 5), "added", 0, 1, None, 0),
    ]
    assert values(restate_tables(warehouse, corrections_df)) == []

    columns = ("row_no", "correction_id", "cnt", "temp_celsius", "weather_desc")
    assert values(warehouse.hourly.read(), *columns) == [
        (None, 1, 1, 41.0, "Mist/Cloudy"),
        (None, 5, None, 20.5, "Clear/Partly Cloudy"),
        (1, None, 10, 20.5, "Clear/Partly Cloudy"),
        (4, None, 10, 20.5, "Clear/Partly Cloudy"),
    ]
    assert_summaries_match_hourly(warehouse)
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantined_corrections")
    assert values(quarantined_df, "correction_id", "reason") == [
        (7, "no_date"),
        (8, "no_hour"),
    ]


@pytest.mark.parametrize("table", ["weekly", "hourly"])
def test_restatement_retry_after_write_failure_reports_same_days(spark, out_dir, table):
    warehouse = Warehouse(spark, out_dir, AMENDED_HOURLY)
    warehouse.load(make_df(spark, feed(hour())))
    corrections_df = make_df(spark, [correction(1, hour(cnt=99))], schemas.CORRECTIONS)
    write_failure_patch = patch.object(
        warehouse.tables[table], "amend", side_effect=OSError
    )
    with write_failure_patch, pytest.raises(OSError):
        restate_tables(warehouse, corrections_df)

    assert values(
        restate_tables(warehouse, corrections_df), "old_total", "new_total"
    ) == [(10, 99)]
    assert_summaries_match_hourly(warehouse)


def test_writes_one_row_per_correction_without_rewriting_base_files(
    spark, sample_dir, out_dir
):
    warehouse = Warehouse(spark, out_dir, AMENDED_HOURLY)
    warehouse.hourly.overwrite(load_hourly(spark, sample_dir))
    files_before = data_files(warehouse.hourly.path)

    apply_hourly_corrections(warehouse, CORRECTIONS_TABLE.read(spark, sample_dir))

    n_applied = spark.read.parquet(f"{out_dir}/applied_corrections").count()
    assert warehouse.hourly.amendments.read().count() == n_applied > 0
    assert data_files(warehouse.hourly.path) == files_before
