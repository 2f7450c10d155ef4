"""Check reports against hand-computed results for small inputs with ties, boundaries and nulls."""

from datetime import date, timedelta

import pytest
from pytest import approx

from ridetally.catalog import discover_jobs
from ridetally.functions.codes import is_peak_hour, label
from ridetally.operators.features import cast_codes
from ridetally.schemas import CODES
from tests.support import feed, hour, values, write_inputs


@pytest.fixture
def report(spark, tmp_path):
    def run(name: str, *rows: dict, **tables: list[dict]) -> list[tuple]:
        return values(
            discover_jobs()[name](
                spark, write_inputs(tmp_path, rentals=feed(*rows), **tables)
            )
        )

    return run


def june(day: int) -> date:
    """Return the given day in June 2011. June 1 is a Wednesday."""
    return date(2011, 6, day)


def test_fleet_allocation_breaks_remainder_ties_by_lowest_station_id(report):
    station_rows = [(1, 1, 4), (2, 1, None), (3, 1, 1), (4, 2, 7), (5, 2, -1)]
    stations = [
        dict(zip(("station_id", "city_id", "bikes"), row)) for row in station_rows
    ]
    rows = (
        hour(hr=7, cnt=1),
        hour(hr=9, cnt=2),
        hour(hr=10, cnt=99),
        hour(station_id=2, cnt=2),
    )
    assert report(
        "fleet_allocation", *rows, hour(station_id=3, cnt=None), stations=stations
    ) == [
        (1, 1, 2, 4, 3),
        (2, 1, 2, 0, 2),
        (3, 1, 0, 1, 0),
        (4, 2, 0, 7, 7),
        (5, 2, 0, 0, 0),
    ]


def test_temperatures_are_interpolated_over_twelve_hours_but_not_thirteen(report):
    rows = hour(hr=1, temp=0.0), hour(hr=4, temp=None, cnt=None), hour(hr=13, temp=1.0)
    filled = report("hourly_gap_fill", *rows, hour(june(2), 2), hour(june(3), 24))
    assert len(filled) == 48
    assert [filled[hr][2:] for hr in (0, 1, 4, 7, 14)] == [
        (0, True, 0, None),
        (1, False, 10, 0.0),
        (4, False, None, 10.25),
        (7, True, 0, 20.5),
        (14, True, 0, None),
    ]


def test_missing_reading_is_imputed_with_median_of_other_stations_in_city(report):
    readings = [float("nan"), 0.25, 0.5, 0.75, 0.75]
    rows = [hour(station_id=n, hum=hum) for n, hum in enumerate(readings, start=1)]
    other_rows = (
        hour(None, hum=None),
        hour(None, station_id=2),
        hour(station_id=6, city_id=2, hum=0.0),
    )
    assert report("fill_missing_readings", *rows, *other_rows) == [
        (1, "humidity_pct", 1, 4, 62.5),
        (6, "humidity_pct", 1, 0, None),
    ]


def test_like_for_like_growth_uses_only_hours_counted_in_both_years(report):
    assert report(
        "yearly_growth",
        *(hour("2011-01-01", cnt=10), hour("2012-01-01", cnt=15)),
        *(hour("2011-01-02", cnt=None), hour("2012-01-02", cnt=5)),
        *(hour("2011-12-31", cnt=0), hour("2012-12-31", cnt=3)),
        *(hour("2012-02-29", cnt=4), hour("2013-01-01")),
    ) == [
        (1, 1, 10, 20, 100.0, 1, 50.0),
        (1, 2, None, 4, None, 0, None),
        (1, 12, 0, 3, None, 1, None),
    ]


def test_maintenance_window_is_earliest_complete_week_with_lowest_demand(report):
    counts = [9, *[2] * 8, None, *[0] * 6]
    rows = [hour(june(day), cnt=cnt) for day, cnt in enumerate(counts, start=1)]
    rows += [hour(date(2011, 12, 28) + timedelta(days), cnt=0) for days in range(7)]
    assert report("maintenance_window", *rows) == [(1, 2011, june(2), june(8), 14)]


def test_peak_windows_do_not_cross_noon_or_midnight(report):
    rows = (
        hour(hr=11, cnt=5),
        hour(None, 7, cnt=4),
        hour(hr=12, cnt=None),
        hour(hr=18, cnt=6),
    )
    assert report("station_peak_windows", *rows, hour(hr=24, cnt=99)) == [
        (1, False, "am", 9, 5, 4),
        (1, False, "pm", 16, 6, 6),
    ]


def test_holiday_is_compared_with_weekdays_in_same_month(report):
    weekdays = hour(june(1), cnt=10, casual=0), hour(june(30), cnt=30, casual=0)
    saturday = hour(june(4), cnt=99)
    holidays = hour(june(2), holiday=1, cnt=5, registered=None), hour(
        "2011-07-01", holiday=1
    )
    assert report("holiday_effect", *weekdays, saturday, *holidays) == [
        (1, "casual", 1, 2, 0.0, None),
        (1, "cnt", 1, 5, 20.0, 0.25),
    ]


def test_rainy_hours_are_compared_with_matching_clear_hours(report):
    clear_rows = (
        hour(june(1), cnt=10),
        hour(june(2), cnt=20, weekday=None),
        hour(june(3), cnt=None),
    )
    rainy_rows = [hour(june(day), weathersit=3, cnt=3) for day in (5, 6, 7)]
    assert report(
        "bad_weather_effect", *clear_rows, *rainy_rows, hour(hr=9, weathersit=2)
    ) == [(1, 3, 2, 6, 30.0, 0.2)]


def test_anomaly_requires_absolute_score_above_six_and_ten_observations(report):
    counts_by_station = {1: [*[10] * 8, 16, 3], 2: [*[10] * 8, None, 99]}
    rows = (
        hour(june(day), station_id=station_id, cnt=cnt, weekday=1)
        for station_id, counts in counts_by_station.items()
        for day, cnt in enumerate(counts, start=1)
    )
    assert report("demand_anomalies", *rows) == [
        (10, 1, june(10), 8, 3, 10.0, 1.0, -7.0)
    ]


def test_smoothing_skips_missing_days_and_applies_weekday_seasonality(report):
    counts = {1: 10, 2: 20, 3: None, 9: 4}
    assert report(
        "smoothed_daily_demand", *(hour(june(d), cnt=n) for d, n in counts.items())
    ) == [
        (1, june(1), 10, None, 10.0),
        (1, june(2), 20, 10.0, approx(13)),
        (1, june(9), 4, approx(14), approx(10)),
    ]


def test_sensor_is_stuck_on_days_with_twelve_identical_readings(report):
    def make_row(day: int, hr: int) -> dict:
        varying_readings = dict.fromkeys(("temp", "atemp", "windspeed"), hr / 24)
        return hour(
            june(day), hr, hum=None if (day, hr) == (3, 0) else 0.0, **varying_readings
        )

    rows = (make_row(day, hr) for day in (1, 2, 3, 4) for hr in range(12))
    assert report("stuck_sensors", *rows) == [
        (1, "humidity_pct", 0.0, june(1), june(2), 24),
        (1, "humidity_pct", 0.0, june(4), june(4), 12),
    ]


def test_station_register_is_reconciled_with_feed(report):
    stations = [{"station_id": n, "city_id": 1} for n in (1, 2)]
    rows = hour(), hour(city_id=5), hour(None, city_id=5), hour(station_id=3)
    assert report("register_audit", *rows, stations=stations) == [
        (1, 1, 5, "other_city", 2),
        (2, 1, None, "never_reported", 0),
        (3, None, 1, "unregistered", 1),
    ]


def test_codes_cast_to_int_and_allow_arbitrary_labels_and_empty_peak_hours(spark):
    bigint_df = spark.range(1, 3).selectExpr(*(f"id AS {code}" for code in CODES))
    assert cast_codes(bigint_df).dtypes == [(code, "int") for code in CODES]
    columns = label("season", {1: "l'été\\"}).alias("name"), is_peak_hour(
        hours=[]
    ).alias("peak")
    assert values(bigint_df.select(*columns)) == [(None, False), ("l'été\\", False)]
