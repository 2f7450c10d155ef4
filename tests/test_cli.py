from pathlib import Path

from ridetally.cli import main
from tests.support import csv_text, hour, values


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert "full_refresh                Rebuild the hourly" in capsys.readouterr().out


def test_csv_import_to_report_end_to_end(spark, tmp_path, out_dir):
    csv_path = tmp_path / "rentals.csv"
    data_dir = str(tmp_path / "data")
    rows = (hour("2020-05-01"), hour("2020-05-01"), hour("2020-05-02", 9, cnt=30))
    csv_path.write_text(csv_text(*rows))

    assert main(["import-csv", str(csv_path), data_dir, "--station-id", "7"]) == 0
    assert main(["refresh", data_dir, out_dir, "--strict"]) == 1
    assert (
        main(["refresh", data_dir, out_dir, "--strict", "--years", "2020", "2020"]) == 0
    )
    assert main(["explore", out_dir]) == 0

    report_dir = Path(out_dir, "report")
    sections = {
        section.name: {table.name for table in section.iterdir()}
        for section in report_dir.iterdir()
    }
    common_tables = {"shape", "preview", "statistics"}
    assert sections == {
        "hourly": common_tables
        | {"profile", "weather_counts", "day_means", "top_hours"},
        "daily": common_tables | {"extremes"},
        "weekly": common_tables | {"extremes"},
        "insights": {"user_types", "peak", "weekend", "seasons", "headlines"},
    }
    top_hours_df = spark.read.parquet(f"{report_dir}/hourly/top_hours")
    assert values(top_hours_df) == [(7, 1, 9, 30), (7, 2, 8, 10)]


def test_csv_refresh_can_be_rerun(spark, tmp_path, out_dir):
    csv_path = tmp_path / "rentals.csv"
    for rows, total in (
        ([hour(), hour(hr=9)], 20),
        ([hour("2012-03-01", cnt=7)], 7),
        ([], 7),
    ):
        csv_path.write_text(csv_text(*rows))
        assert main(["refresh", str(csv_path), out_dir, "--csv", "--strict"]) == (
            0 if rows else 1
        )
        for table in ("daily", "weekly"):
            assert values(
                spark.read.parquet(f"{out_dir}/{table}"), "total_rentals"
            ) == [(total,)]
    assert main(["compact", out_dir]) == 0


def test_run_writes_report(spark, awkward_dir, out_dir):
    assert main(["run", "rentals_by_day_type", awkward_dir, "--out-dir", out_dir]) == 0
    assert spark.read.parquet(f"{out_dir}/rentals_by_day_type").count() == 2


def test_refresh_validates_each_file_and_fails_if_none_are_valid(
    spark, tmp_path, out_dir
):
    def read_rejection_reasons(table):
        rows = values(spark.read.parquet(f"{out_dir}/{table}"), "path", "reason")
        return {path.rpartition("/")[2]: reason for path, reason in rows}

    def read_daily_rentals():
        return values(spark.read.parquet(f"{out_dir}/daily"), "total_rentals")

    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    refresh_args = ["refresh", str(input_dir), out_dir, "--files"]
    (input_dir / "june.csv").write_text(csv_text(hour(), hour(hr=9)))
    (input_dir / "future.csv").write_text(csv_text(hour("2030-01-01")))
    (input_dir / "blank.csv").touch()
    expected_reasons = {"future.csv": "out_of_range", "blank.csv": "bad_header"}

    assert main(refresh_args) == 0
    assert (read_daily_rentals(), read_rejection_reasons("rejected_files")) == (
        [(20,)],
        expected_reasons,
    )

    (input_dir / "june.csv").write_text(csv_text())
    assert main(refresh_args) == 1
    assert (read_daily_rentals(), read_rejection_reasons("rejected_files")) == (
        [(20,)],
        expected_reasons,
    )
    assert read_rejection_reasons("refused_files") == expected_reasons | {
        "june.csv": "no_dates"
    }

    (input_dir / "june.csv").write_text(csv_text(hour("2012-03-01", cnt=7)))
    assert main(["refresh", str(input_dir / "june.csv"), out_dir, "--files"]) == 0
    assert (read_daily_rentals(), read_rejection_reasons("rejected_files")) == (
        [(7,)],
        {},
    )
