import pyarrow.parquet as pq
import pytest
from ridetally.plans.stages import clean_and_denormalize
from ridetally.sources.inputs import RENTALS
from tests.support import (
    feed,
    hour,
    values,
    write_inputs,
)

MIXED_FEED = feed(
    hour(station_id=1),
    hour(station_id=1, season=None),
    hour(None, station_id=1, weathersit=9),
    hour(None, station_id=2),
    hour("2013-01-01", station_id=3, season=None),
    hour(station_id=4, workingday=None),
    hour(station_id=4),
)


@pytest.fixture
def mixed_dir(tmp_path):
    return write_inputs(tmp_path / "mixed", rentals=MIXED_FEED)


def test_cleaning_records_stations_that_fail_validation(
    spark, mixed_dir, out_dir, caplog
):
    assert values(clean_and_denormalize(spark, mixed_dir, out_dir), "row_no") == [
        (1,),
        (3,),
        (4,),
    ]
    assert values(spark.read.parquet(f"{out_dir}/failed_stations"), "station_id") == [
        (3,),
        (4,),
    ]
    assert "2 duplicate rows removed" in caplog.text
