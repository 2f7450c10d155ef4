"""Predictions must beat simple baselines on held-out days, without data leakage."""

import numpy as np
import pandas as pd
import pytest

from ridetally.models.forecast import daily_demand_forecast
from ridetally.models.high_demand import HighDemandClassifier, high_demand_classifier
from ridetally.models.hourly_demand import hourly_demand_model, with_model_inputs
from ridetally.schemas import COUNTS
from ridetally.sources.feed import load_hourly
from tests.awkward_data import make_edge_case_tables
from tests.support import assert_same_rows, run_reference_query, values, write_inputs


def split_hours(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return (train, test) hourly rows, holding out the latest 20% of each station's dates."""
    df = (
        run_reference_query(data_dir, "kept_rows")
        .to_pandas()
        .set_index("row_no")
        .sort_index()
    )
    df = df.dropna(subset="dteday").query("0 <= hr <= 23 and cnt >= 0")
    dates = pd.to_datetime(df.dteday).groupby(df.station_id)
    is_test = dates.rank("dense", ascending=False) <= dates.transform("nunique") // 5
    return df[~is_test], df[is_test]


def split_days(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return (train, test) daily totals for stations with 21+ days, holding out the last seven."""
    df = run_reference_query(data_dir, "hourly_features").to_pandas()
    df = df.dropna(subset="cnt").query("2011 <= year <= 2012")
    daily_df = df.groupby(["station_id", "dteday"], as_index=False).cnt.sum()
    daily_df = daily_df.assign(weekday=[day.weekday() for day in daily_df.dteday])
    daily_df = daily_df[daily_df.groupby("station_id").cnt.transform("size") >= 21]
    is_test = daily_df.groupby("station_id").cumcount(ascending=False) < 7
    return daily_df[~is_test], daily_df[is_test]


def reported_errors(spark, out_dir: str) -> tuple:
    return values(spark.read.parquet(f"{out_dir}/held_out_error"), "model", "baseline")[
        0
    ]


def test_hourly_model_beats_the_hourly_mean(spark, sample_dir, out_dir):
    train_df, test_df = split_hours(sample_dir)
    hourly_means = train_df.groupby(["station_id", "hr"]).cnt.mean().rename("guess")
    baseline = test_df.join(hourly_means, on=["station_id", "hr"]).guess
    baseline = baseline.fillna(
        test_df.station_id.map(train_df.groupby("station_id").cnt.mean())
    )

    result = hourly_demand_model(spark, sample_dir, out_dir).toArrow().to_pandas()

    assert dict(zip(result.row_no, result.cnt, strict=True)) == test_df.cnt.to_dict()
    model_mae = abs(result.predicted - result.cnt).mean()
    baseline_mae = abs(baseline - test_df.cnt).mean()
    assert model_mae <= 0.9 * baseline_mae
    assert reported_errors(spark, out_dir) == pytest.approx((model_mae, baseline_mae))


def test_classifier_beats_the_base_rate(spark, sample_dir, out_dir):
    train_df, test_df = split_hours(sample_dir)
    threshold = 2 * train_df.groupby("station_id").cnt.mean()
    base_rate = (train_df.cnt > train_df.station_id.map(threshold)).mean()
    is_high = test_df.cnt > test_df.station_id.map(threshold)

    result = high_demand_classifier(spark, sample_dir, out_dir).toArrow().to_pandas()

    assert dict(zip(result.row_no, result.is_high, strict=True)) == is_high.to_dict()
    assert result.probability.between(0, 1).all()
    model_brier = ((result.probability - result.is_high) ** 2).mean()
    baseline_brier = ((base_rate - is_high) ** 2).mean()
    assert model_brier <= 0.7 * baseline_brier
    assert reported_errors(spark, out_dir) == pytest.approx(
        (model_brier, baseline_brier)
    )

    # The saved model must give the same predictions when the rental counts are not yet known.
    unlabeled_df = with_model_inputs(load_hourly(spark, sample_dir).drop(*COUNTS))
    scored_df = HighDemandClassifier.load(spark, f"{out_dir}/model").predict(
        unlabeled_df
    )
    reloaded_probabilities = dict(values(scored_df, "row_no", "probability"))
    np.testing.assert_allclose(
        result.row_no.map(reloaded_probabilities), result.probability
    )


def test_forecast_beats_the_seasonal_naive_baseline(spark, sample_dir, out_dir):
    train_df, test_df = split_days(sample_dir)
    last_by_weekday = (
        train_df.groupby(["station_id", "weekday"]).cnt.last().rename("guess")
    )
    baseline = test_df.join(last_by_weekday, on=["station_id", "weekday"]).guess
    baseline = baseline.fillna(
        test_df.station_id.map(train_df.groupby("station_id").cnt.last())
    )

    result = values(daily_demand_forecast(spark, sample_dir, out_dir))

    assert [row[:3] for row in result] == [
        row[:3] for row in test_df.itertuples(index=False)
    ]
    model_mae = np.mean([abs(forecast - rentals) for _, _, rentals, forecast in result])
    baseline_mae = abs(baseline - test_df.cnt).mean()
    assert model_mae <= 0.95 * baseline_mae
    assert reported_errors(spark, out_dir) == pytest.approx((model_mae, baseline_mae))


@pytest.mark.parametrize(
    "model, split, outcome",
    [
        (hourly_demand_model, split_hours, "cnt"),
        (high_demand_classifier, split_hours, "is_high"),
        (daily_demand_forecast, split_days, "total_rentals"),
    ],
)
def test_edge_case_rows_get_valid_predictions_without_target_leakage(
    spark, awkward_dir, tmp_path, model, split, outcome
):
    _, test_df = split(awkward_dir)
    test_keys = set(zip(test_df.station_id, test_df.dteday, strict=True))
    rentals = make_edge_case_tables()["rentals"]
    for row in rentals:
        if (row["station_id"], row["dteday"]) in test_keys and (row["cnt"] or 0) > 0:
            row.update(casual=500, registered=500, cnt=1000)

    original = model(spark, awkward_dir).drop(outcome).toArrow()
    altered_df = model(spark, write_inputs(tmp_path, rentals=rentals)).drop(outcome)

    assert_same_rows(altered_df, original)
    predictions = original.columns[-1].to_numpy()
    assert len(predictions) == len(test_df)
    assert np.isfinite(predictions).all() and (predictions >= 0).all()
