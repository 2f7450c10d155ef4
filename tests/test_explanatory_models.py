"""Check explanatory demand models by brute force or against synthetic data with known effects."""

import math
from datetime import date, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from ridetally.models.clusters import refine_clusters, station_profile_clusters
from ridetally.models.factors import FACTORS, demand_factors
from ridetally.models.growth import COMPONENTS, adjusted_growth_trend
from ridetally.models.regression import EFFECTS, weather_demand_regression
from tests.support import run_reference_query, feed, hour, values, write_inputs


def hourly_rows(data_dir: str) -> pd.DataFrame:
    return run_reference_query(data_dir, "hourly_features").to_pandas()


def assert_least_squares(spark, data_dir: str) -> None:
    fits = {
        row.city_id: row for row in weather_demand_regression(spark, data_dir).collect()
    }
    cities = hourly_rows(data_dir).groupby("city_id")
    assert len(fits) == len(cities)
    for city_id, city_df in cities:
        complete_cases = city_df[[*EFFECTS.values(), "cnt"]].dropna().to_numpy(float)
        design_matrix = np.c_[np.ones(len(complete_cases)), complete_cases[:, :-1]]
        rentals = complete_cases[:, -1]
        expected = [np.nan] * 7
        if len(complete_cases) and np.linalg.matrix_rank(design_matrix) == 6:
            coefficients = np.linalg.lstsq(design_matrix, rentals)[0]
            variance = np.var(rentals) or np.nan
            expected = [
                *coefficients,
                1 - np.var(rentals - design_matrix @ coefficients) / variance,
            ]
        _, n, *actual = fits[city_id]
        assert n == len(complete_cases)
        assert [value is None for value in actual] == list(np.isnan(expected))
        np.testing.assert_allclose(np.array(actual, dtype=float), expected, 1e-7, 1e-9)


def test_regression(spark, data_dir):
    assert_least_squares(spark, data_dir)


def test_regression_with_collinear_features_or_constant_demand(spark, tmp_path):
    rng = np.random.default_rng(3)

    def make_city_rows(
        city_id: int, n_rows: int, get_overrides=lambda row: {}
    ) -> list[dict]:
        rows = []
        for n in range(n_rows):
            readings = dict(
                zip(("temp", "hum", "windspeed"), rng.random(3), strict=True)
            )
            day = date(2011, 6, 1) + timedelta(n)
            row = hour(day, (n + 6) % 24, city_id, cnt=n * n, **readings)
            rows.append({**row, "city_id": city_id, **get_overrides(row)})
        return rows

    rentals = feed(
        *make_city_rows(1, 40, lambda row: {"hum": 1 - 0.3 * row["temp"]}),
        *make_city_rows(2, 40, lambda row: {"windspeed": 0.1}),
        *make_city_rows(3, 40, lambda row: {"cnt": 7}),
        *make_city_rows(4, 5),
        *make_city_rows(5, 6),
    )
    assert_least_squares(spark, write_inputs(tmp_path, rentals=rentals))


def assert_factors_reproduce_every_total(spark, data_dir: str) -> None:
    df = hourly_rows(data_dir).query("cnt >= 0")
    for factor, levels in FACTORS.items():
        df = df[df[factor].isin(levels)]
    result = demand_factors(spark, data_dir).toArrow().to_pandas()
    factors = dict(list(result.set_index("level").sort_index().groupby("factor")))
    assert set(factors) == {"station_id", *FACTORS}
    fitted = math.prod(
        df[name].map(levels.multiplier) for name, levels in factors.items()
    )
    for name, levels in factors.items():
        groups = df.assign(fitted=fitted).groupby(name)
        assert levels.n_rows.to_dict() == groups.size().to_dict()
        assert levels.total_rentals.to_dict() == groups.cnt.sum().to_dict()
        assert list(groups.fitted.sum()) == pytest.approx(
            list(levels.total_rentals), rel=1e-6
        )
        assert list(levels.multiplier > 0) == list(levels.total_rentals > 0)
        if name in FACTORS and df.cnt.any():
            assert levels.multiplier.mean() == pytest.approx(1)


def test_factors(spark, data_dir):
    assert_factors_reproduce_every_total(spark, data_dir)


@pytest.mark.parametrize(
    "station_hours",
    [
        pytest.param([(1, 1, 0), (2, 2, 0)], id="no rentals"),
        pytest.param(
            [(1, 1, 5), (1, 2, 1), (2, 3, 90_000), (2, 4, 0)], id="nothing in common"
        ),
        pytest.param(
            [(1, 1, 5), (1, 2, 0), (2, 2, 7)], id="solution only in the limit"
        ),
    ],
)
def test_factors_of_degenerate_feeds(spark, tmp_path, station_hours):
    rows = feed(
        *(
            hour(hr=hr, station_id=station, cnt=cnt)
            for station, hr, cnt in station_hours
        )
    )
    assert_factors_reproduce_every_total(spark, write_inputs(tmp_path, rentals=rows))


def test_clusters_converge_with_low_inertia(spark, data_dir, out_dir):
    df = hourly_rows(data_dir).query("0 <= hr <= 23 and cnt > 0")
    counts = df.pivot_table("cnt", "station_id", "hr", "sum", fill_value=0)
    profiles = counts.div(counts.sum(axis=1), axis=0)

    result = station_profile_clusters(spark, data_dir, out_dir).toArrow().to_pandas()

    result = result.set_index("station_id").sort_index()
    assert result.total_rentals.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result.cluster) == {0, 1, 2, 3}
    centroids = profiles.groupby(result.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(result.cluster) == list(distances.argmin(axis=1))
    assert list(result.distance) == pytest.approx(distances.min(axis=1))
    assert (result.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    stored = values(
        spark.read.parquet(f"{out_dir}/cluster_centres"), "cluster", "centre"
    )
    np.testing.assert_allclose([centroid for _, centroid in stored], centroids)


@pytest.mark.parametrize("n_distinct, n_used", [(2, 2), (5, 4)])
def test_empty_clusters_are_reseeded_while_distinct_profiles_remain(
    spark, n_distinct, n_used
):
    vectors = np.eye(24)[:n_distinct].tolist()
    profiles_df = spark.createDataFrame(
        [(vector,) for vector in vectors * 3], "profile array<double>"
    )
    assignments_df = refine_clusters(profiles_df, [vectors[0]] * 4, n_clusters=4)
    assert set(values(assignments_df, "cluster")) == {
        (cluster,) for cluster in range(n_used)
    }


def test_growth_is_recovered_despite_outages_and_a_large_new_station(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = []
    for n in range(730):
        is_rainy = rng.random() < 0.2
        seasonality = math.exp(-0.4 * math.cos(math.tau * n / 365.25))
        demand = (
            1.2 ** (n / 365.25)
            * seasonality
            * (0.5 if is_rainy else 1)
            * rng.lognormal(0, 0.05)
        )
        station_sizes = {1: 100, 2: 1000} if n >= 400 else {1: 100}
        day = date(2011, 1, 1) + timedelta(n)
        weather = 3 if is_rainy else 1
        hours = [8] if n >= 700 else [8, 12, 17]
        for (station_id, size), hr in product(station_sizes.items(), hours):
            rows.append(
                hour(day, hr, station_id, cnt=int(size * demand), weathersit=weather)
            )

    data_dir = write_inputs(tmp_path, rentals=feed(*rows))
    trend = (
        adjusted_growth_trend(spark, data_dir).toArrow().to_pandas().sort_values("date")
    )

    first, last = trend.iloc[0], trend.iloc[699]
    assert 17 < first.growth_pct_low < 20 < first.growth_pct_high < 23
    assert last.network_effect / first.network_effect == pytest.approx(11, rel=0.05)
    assert trend.weather_effect.min() / trend.weather_effect.max() == pytest.approx(
        0.5, rel=0.05
    )
    assert trend.season_effect.max() == pytest.approx(math.exp(0.4), rel=0.05)


def test_zero_demand_hours_at_small_stations_are_not_treated_as_outages(
    spark, tmp_path
):
    rng = np.random.default_rng(8)
    is_rainy, rows = rng.random(365) < 0.25, []
    for n, station_id, hr in product(range(365), (1, 2, 3), range(6, 22)):
        if rentals := int(rng.poisson(1.2 * (0.3 if is_rainy[n] else 1))):
            day = date(2011, 1, 1) + timedelta(n)
            weather = 3 if is_rainy[n] else 1
            rows.append(hour(day, hr, station_id, cnt=rentals, weathersit=weather))

    data_dir = write_inputs(tmp_path, rentals=feed(*rows))
    trend = (
        adjusted_growth_trend(spark, data_dir).toArrow().to_pandas().sort_values("date")
    )

    effects = trend[["weather_effect", "network_effect"]]
    rainy_to_dry_ratio = effects[is_rainy].mean() / effects[~is_rainy].mean()
    assert rainy_to_dry_ratio.weather_effect == pytest.approx(0.3, abs=0.03)
    assert rainy_to_dry_ratio.network_effect == pytest.approx(1, abs=0.03)


def test_product_of_growth_factors_equals_total_rentals(spark, awkward_dir):
    trend = adjusted_growth_trend(spark, awkward_dir).toArrow().to_pandas()
    total_cols = ["city_id", "date", "total_rentals"]
    daily = run_reference_query(awkward_dir, "daily_trend").to_pandas()
    assert sorted(trend[total_cols].values.tolist()) == sorted(
        daily[total_cols].values.tolist()
    )
    factor_cols = [
        "baseline",
        "network_effect",
        *(f"{c}_effect" for c in COMPONENTS),
        "unexplained",
    ]
    np.testing.assert_allclose(
        trend[factor_cols].prod(axis=1, skipna=False), trend.total_rentals
    )
    with_intervals = trend.dropna()
    assert len(with_intervals) > 0
    for name in COMPONENTS:
        assert (
            with_intervals[f"{name}_effect"]
            .between(with_intervals[f"{name}_low"], with_intervals[f"{name}_high"])
            .all()
        )
