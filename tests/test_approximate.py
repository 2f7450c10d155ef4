"""Compare approximate aggregates with exact results computed by brute force."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from ridetally.operators.quantiles import QUARTILES
from ridetally.reports import approximate
from ridetally.reports.statistics import HOURLY_MEASURES
from tests.support import run_reference_query, run_sql


def by_city_and_overall(pdf: pd.DataFrame) -> dict:
    return {None: pdf, **dict(list(pdf.groupby("city_id")))}


def assert_ranks_within(
    row, quantiles: dict, sample: pd.Series, rank_error: float
) -> None:
    sorted_values, n = np.sort(sample), len(sample)
    estimates = [row[name] for name in quantiles]
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles.values(), strict=True):
        lower_bound = sorted_values[max(math.floor((quantile - rank_error) * n), 1) - 1]
        upper_bound = sorted_values[min(math.ceil((quantile + rank_error) * n), n) - 1]
        assert lower_bound <= estimate <= upper_bound


def test_quartiles(spark, data_dir):
    rows_by_city = by_city_and_overall(
        run_reference_query(data_dir, "hourly_features").to_pandas()
    )
    rows = approximate.approx_describe_hourly(spark, data_dir).collect()

    assert len({(row.city_id, row.measure) for row in rows}) == len(rows_by_city) * len(
        HOURLY_MEASURES
    )
    for row in rows:
        sample = rows_by_city[row.city_id][row.measure].dropna()
        assert row.n == len(sample)
        if sample.empty:
            assert set(row[3:]) == {None}
        else:
            exact = (sample.mean(), sample.min(), sample.max())
            assert (row["mean"], row["min"], row["max"]) == pytest.approx(exact)
            assert_ranks_within(row, QUARTILES, sample, 0.01)


def test_demand_percentiles(spark, data_dir):
    hourly_pdf = (
        run_reference_query(data_dir, "kept_rows")
        .to_pandas()
        .dropna(subset=["dteday", "cnt"])
    )
    hourly_pdf = hourly_pdf[hourly_pdf.hr.between(0, 23)]
    months = [day.strftime("%Y-%m") for day in hourly_pdf.dteday]
    combined_pdf = pd.concat(
        [hourly_pdf.assign(month=months), hourly_pdf.assign(month="all")]
    )
    samples = dict(list(combined_pdf.groupby(["city_id", "hr", "month"]).cnt))

    rows = approximate.approx_demand_percentiles(spark, data_dir).collect()

    assert {row[:3]: row.n for row in rows} == {
        key: len(sample) for key, sample in samples.items()
    }
    for row in rows:
        assert_ranks_within(
            row, approximate.DEMAND_PERCENTILES, samples[row[:3]], 0.005
        )


def test_sketches_stay_accurate_when_input_far_exceeds_sketch_size(spark):
    n = 1_000_000
    hourly_df = spark.range(n).select(
        lit(1).alias("city_id"),
        col("id").alias("station_id"),
        lit(date(2011, 6, 1)).alias("dteday"),
        lit(8).alias("hr"),
        col("id").alias("cnt"),
    )
    for row in approximate.sketch_demand(hourly_df).collect():
        assert_ranks_within(
            row, approximate.DEMAND_PERCENTILES, pd.Series(range(n)), 0.005
        )
    for row in approximate.estimate_distinct_hours(hourly_df).collect():
        assert row.distinct_hours == pytest.approx(n, rel=0.02)


def test_distinct_hours(spark, data_dir):
    rows_by_city = by_city_and_overall(
        run_sql(data_dir, "FROM hourly_rentals").to_pandas()
    )
    rows = approximate.approx_distinct_hours(spark, data_dir).collect()

    assert {row.city_id: row.raw_rows for row in rows} == {
        c: len(r) for c, r in rows_by_city.items()
    }
    for row in rows:
        exact = len(
            rows_by_city[row.city_id].drop_duplicates(["station_id", "dteday", "hr"])
        )
        assert row.distinct_hours == pytest.approx(exact, rel=0.02, abs=2)
        assert 1 <= row.distinct_hours <= row.raw_rows


def test_active_stations(spark, data_dir):
    query = """
        SELECT DISTINCT city_id, station_id, dteday
        FROM hourly_rentals WHERE year(dteday) IN (2011, 2012)
    """
    exact = {
        (city_id, day): pdf.station_id[
            pdf.dteday.between(day - timedelta(27), day)
        ].nunique()
        for city_id, pdf in by_city_and_overall(
            run_sql(data_dir, query).to_pandas()
        ).items()
        for day in set(pdf.dteday)
    }
    rows = approximate.approx_active_stations(spark, data_dir).collect()
    assert {row[:2]: row.active_stations for row in rows} == pytest.approx(
        exact, rel=0.05
    )
