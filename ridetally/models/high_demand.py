"""Predict the probability that hourly demand exceeds twice a station's mean.

The demand model predicts the rental count. A logistic regression converts the margin between
that prediction and the station's threshold into a probability.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    floor,
    lit,
    log,
    log1p,
    rint,
)

from ridetally.models.evaluation import report_error
from ridetally.models.hourly_demand import DemandModel, build_examples, linear_predictor
from ridetally.operators.reshape import to_aliased_columns
from ridetally.schemas import STATION_KEY
from ridetally.sources.feed import load_hourly
from ridetally.sources.sizing import sized_to_feed
from ridetally.sources.storage import new_temp_path, scratch_folder
from ridetally.sources.tables import write_table

# An hour is labelled high-demand if its rentals exceed this multiple of the station's mean.
HIGH_DEMAND_MULTIPLIER = 2
# Training rows are aggregated into bins of these widths to keep the regression input small.
BIN_WIDTHS = {"margin": 0.05, "size": 0.25}


@sized_to_feed
def high_demand_classifier(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on each station's earlier days, save the classifier and score the latest 20%."""
    out_dir = out_dir or new_temp_path(spark, "high-demand")
    with scratch_folder(spark, "examples") as temp_dir:
        hourly_df = load_hourly(spark, data_dir, together=STATION_KEY)
        examples_df = write_table(build_examples(hourly_df), temp_dir)
        labelled_df = examples_df.withColumn(
            "is_high", col("cnt") > HIGH_DEMAND_MULTIPLIER * col("station_mean")
        )
        train_df = labelled_df.filter("NOT held_out")
        classifier = HighDemandClassifier.train(train_df, f"{out_dir}/model")
        scored_df = classifier.predict(labelled_df.filter("held_out"))
        predictions_df = write_table(
            scored_df.select("row_no", "station_id", "is_high", "probability"),
            f"{out_dir}/predictions",
        )
        label = col("is_high").cast("double")
        base_rate = train_df.agg(avg(label)).first()[0]
        losses = ((prob - label) ** 2 for prob in (col("probability"), lit(base_rate)))
        report_error(predictions_df, "brier_score", *losses, out_dir)
    return predictions_df


@dataclass(frozen=True)
class HighDemandClassifier:
    """A demand model and a logistic regression that converts its predictions to probabilities."""

    demand: DemandModel
    odds: GeneralizedLinearRegressionModel

    @classmethod
    def train(cls, examples_df: DataFrame, model_dir: str) -> Self:
        """Fit both models to examples labelled `is_high`, then save and reload the classifier."""
        spark = examples_df.sparkSession
        DemandModel.train(examples_df).save(f"{model_dir}/demand")
        demand_model = DemandModel.load(spark, f"{model_dir}/demand")
        _fit_probability_model(
            demand_model.predict(examples_df)
        ).write().overwrite().save(f"{model_dir}/odds")
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a classifier saved by `train`."""
        odds_model = GeneralizedLinearRegressionModel.load(f"{model_dir}/odds")
        return cls(DemandModel.load(spark, f"{model_dir}/demand"), odds_model)

    def predict(self, inputs_df: DataFrame) -> DataFrame:
        """Add `probability` to the output of `with_model_inputs`."""
        log_odds = linear_predictor(self.odds, _features())
        scored_df = _with_margin(self.demand.predict(inputs_df))
        return scored_df.withColumn("probability", 1 / (1 + exp(-log_odds))).drop(
            "margin", "size"
        )


def _with_margin(predictions_df: DataFrame) -> DataFrame:
    """Add the threshold (`size`) and the prediction's `margin` over it, both on a log scale."""
    log_threshold = log1p(floor(HIGH_DEMAND_MULTIPLIER * col("usual_rentals")))
    return predictions_df.withColumns(
        {"margin": log(col("predicted") + 0.5) - log_threshold, "size": log_threshold}
    )


def _features() -> list[Column]:
    """Return `margin`, `size` and their interaction term.

    Busier stations have lower relative variance, so the same margin is a stronger signal there.
    """
    return [col("margin"), col("size"), col("margin") * col("size")]


def _fit_probability_model(
    predictions_df: DataFrame,
) -> GeneralizedLinearRegressionModel:
    """Fit the high-demand rate per (margin, size) bin, weighted by row count."""
    binned_df = (
        _with_margin(predictions_df)
        .withColumns(
            {
                name: rint(col(name) / width) * width
                for name, width in BIN_WIDTHS.items()
            }
        )
        .groupBy(*BIN_WIDTHS)
        .agg(
            avg(col("is_high").cast("double")).alias("label"), count("*").alias("rows")
        )
    )
    # A pseudo-observation with label 0.5 keeps the fit defined when there are no positive examples.
    pseudo_row = {"margin": 0.0, "size": 1.0, "label": 0.5, "rows": 1}
    train_df = binned_df.unionByName(
        predictions_df.sparkSession.range(1).select(*to_aliased_columns(pseudo_row))
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="rows", regParam=1e-4, tol=1e-3
    )
    features = array_to_vector(array(*_features()))
    return regression.fit(train_df.withColumn("features", features))
