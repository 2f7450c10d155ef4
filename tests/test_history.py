from datetime import datetime

from ridetally.cli import main
from ridetally.plans.history import hourly_version_history, hours_as_of
from tests.support import correction, feed, hour, values, write_inputs

FIRST = datetime(2013, 1, 1)
SECOND = datetime(2013, 1, 2)


def test_versions_are_contiguous_and_support_point_in_time_reads(
    spark, tmp_path, out_dir
):
    corrections = [
        correction(7, hour(cnt=15)),
        correction(7, hour(cnt=15)),
        correction(5, hour(cnt=None)),
        correction(1, hour(cnt=99), issued_day=2, withdrawn=True),
        correction(2, hour(hr=10, cnt=4), issued_day=2),
        correction(3, hour(hr=None)),
    ]
    rentals = feed(hour(), hour(cnt=77), hour(hr=9, cnt=3), hour(None))
    data_dir = write_inputs(tmp_path / "data", rentals=rentals, corrections=corrections)

    history_df = hourly_version_history(spark, data_dir, out_dir)

    columns = (
        "hr",
        "version",
        "correction_id",
        "valid_from",
        "valid_to",
        "cnt",
        "cnt_change",
    )
    assert values(history_df, *columns) == [
        (8, 1, None, None, FIRST, 10, 10),
        (8, 2, 5, FIRST, FIRST, None, -10),
        (8, 3, 7, FIRST, SECOND, 15, 15),
        (8, 4, 1, SECOND, None, None, -15),
        (9, 1, None, None, None, 3, 3),
        (10, 1, 2, SECOND, None, 4, 4),
    ]
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantined_corrections")
    assert values(quarantined_df, "correction_id", "reason") == [(3, "no_hour")]
    for as_of, expected in (
        (datetime(2012, 1, 1), [(8, 10), (9, 3)]),
        (FIRST, [(8, 15), (9, 3)]),
    ):
        assert values(hours_as_of(spark, out_dir, as_of), "hr", "cnt") == expected
    assert main(["as-of", out_dir, "2013-01-02", "--out-dir", out_dir]) == 0
    assert values(spark.read.parquet(f"{out_dir}/hours_as_of"), "hr", "cnt") == [
        (9, 3),
        (10, 4),
    ]
