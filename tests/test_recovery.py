from ridetally.plans.recovery import recover_rejected_files
from ridetally.schemas import SOURCE
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_line,
    csv_text,
    run_reference_query,
    hour,
    upload,
    values,
    write_inputs,
)


def csv_with_columns(columns: list[str]) -> str:
    return ",".join(columns) + "\n" + ",".join(str(hour()[name]) for name in columns)


def test_recovers_repairable_files_and_rejects_the_rest(spark, tmp_path, out_dir):
    valid_line = csv_line(hour())
    semicolon_csv = csv_text(hour()).replace(",", ";")
    # These files are deliberately corrupted for the test.
    cases = [
        (csv_with_columns(SOURCE.names[::-1]), "recovered"),
        (semicolon_csv.replace("hr;", '" HR ";'), "recovered"),
        (f'note,{HEADER}\n"wet, ""cold""",{valid_line}', "recovered"),
        (
            csv_with_columns([name for name in SOURCE.names if name != "temp"]),
            "recovered",
        ),
        (csv_with_columns(SOURCE.names[:-1]), "bad_header"),
        (f"{HEADER},Hum\n{valid_line},0.5", "bad_header"),
        (csv_text(hour()).replace("weekday", "wee\N{KELVIN SIGN}day"), "bad_header"),
        (None, "bad_header"),
        (semicolon_csv.replace("0.25", "0,25"), "bad_line"),
        (f"{HEADER},note\n{valid_line}", "bad_line"),
        (HEADER.upper(), "no_dates"),
        (csv_text(hour("2013-01-01")).upper(), "out_of_range"),
        (csv_text(hour(season=None), hour()).upper(), "null_code"),
    ]
    uploads = [upload(n, text) for n, (text, _) in enumerate(cases)]
    data_dir = write_inputs(
        tmp_path / "data", uploads=[*uploads, upload(99, csv_text(hour()))]
    )

    status_df = recover_rejected_files(spark, data_dir, out_dir)

    assert values(status_df, "file_id", "status") == [
        (n, case[1]) for n, case in enumerate(cases)
    ]
    assert_same_rows(status_df, run_reference_query(data_dir, "recover_rejected_files"))
    assert values(spark.read.parquet(f"{out_dir}/repairs").drop("station_id")) == [
        (0, ",", True, [], [], []),
        (1, ";", False, [" HR "], [], []),
        (2, ",", False, [], ["note"], []),
        (3, ",", False, [], [], ["temp"]),
    ]
    recovered_df = spark.read.parquet(f"{out_dir}/recovered_lines")
    assert values(recovered_df, "file_id", "line_no", "hr", "temp", "cnt") == [
        *((n, 1, 8, 0.5, 10) for n in range(3)),
        (3, 1, 8, None, 10),
    ]
    assert spark.read.parquet(f"{out_dir}/rejected_files").count() == 9
