"""Tests for physical plan properties that only affect performance at scale."""

import re

import pytest

from ridetally.catalog import discover_jobs
from ridetally.plans.stages import filter_by_flag

REPORTS = {
    name: job for name, job in discover_jobs().items() if ".reports." in job.__module__
}
BRANCHING_REPORTS = [
    "describe_hourly",
    "fill_missing_readings",
    "fleet_allocation",
    "rollup_profile",
    "top_stations",
    "weather_box_plot",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(spark, awkward_dir, plan_of, name):
    plan = plan_of(REPORTS[name](spark, awkward_dir))
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)


def test_deduplication_prunes_columns_and_partially_aggregates_before_shuffle(
    spark, awkward_dir, plan_of
):
    plan = plan_of(REPORTS["peak_share"](spark, awkward_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "row_no",
        "city_id",
        "station_id",
        "dteday",
        "hr",
        "cnt",
    ]
    assert plan.index("partial_min_by") < plan.index("hashpartitioning(station_id")


def test_hour_filters_are_pushed_down_to_scan(spark, awkward_dir, plan_of):
    assert "In(hr, [17,18,19,7,8,9])" in plan_of(
        REPORTS["capacity_pressure"](spark, awkward_dir)
    )


def test_flag_filters_are_pushed_down_to_stored_table(spark, awkward_dir, plan_of):
    plan = plan_of(
        filter_by_flag(spark, awkward_dir, is_peak_hour=False, is_weekend=True)
    )
    assert (
        "Not(EqualTo(is_peak_hour,true))" in plan and "EqualTo(is_weekend,true)" in plan
    )
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", BRANCHING_REPORTS)
def test_reports_with_several_branches_scan_the_feed_once(
    spark, awkward_dir, plan_of, name
):
    report_df = REPORTS[name](spark, awkward_dir)
    report_df.collect()
    final_plan = plan_of(report_df, "simple").partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan parquet [row_no") == 1
