"""Predict a station's hourly rentals from its demand profile and the weather.

A prediction is the station's baseline level for that hour of a working or non-working day, times a
weather factor shared by all stations. Levels are stored in a table with one row per station, so
the model scales with the network and never has to fit on a single machine.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    map_from_entries,
    map_values,
    rint,
    struct,
    transform_values,
    try_divide,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from ridetally.execution import run_concurrently
from ridetally.functions.codes import is_valid_code
from ridetally.models.evaluation import hold_out_latest, report_error
from ridetally.operators.reshape import to_aliased_columns
from ridetally.schemas import HOUR_KEY, STATION_KEY
from ridetally.sources.feed import load_hourly
from ridetally.sources.sizing import sized_to_feed
from ridetally.sources.storage import new_temp_path, scratch_folder
from ridetally.sources.tables import write_table

# Half-life, in reported days, of the decay weights used to estimate a station's recent level.
HALF_LIFE = 14
# Readings are binned to this width to bound the number of distinct weather conditions.
READING_BIN_WIDTH = 0.05
# Defaults used to impute missing or out-of-range readings.
TYPICAL_READINGS = {"temp": 0.5, "hum": 0.6, "windspeed": 0.2}
WEATHER_COLUMNS = ("weathersit", *TYPICAL_READINGS)


@sized_to_feed
def hourly_demand_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on each station's earlier days, save the model and score the latest 20%."""
    out_dir = out_dir or new_temp_path(spark, "hourly-model")
    with scratch_folder(spark, "examples") as temp_dir:
        hourly_df = load_hourly(spark, data_dir, together=STATION_KEY)
        examples_df = write_table(build_examples(hourly_df), temp_dir)
        DemandModel.train(examples_df.filter("NOT held_out")).save(f"{out_dir}/model")
        model = DemandModel.load(spark, f"{out_dir}/model")
        scored_df = model.predict(examples_df.filter("held_out"))
        predictions_df = write_table(
            scored_df.select("row_no", *HOUR_KEY, "cnt", "predicted", "hour_mean"),
            f"{out_dir}/predictions",
        )
    errors = (F.abs(col(name) - col("cnt")) for name in ("predicted", "hour_mean"))
    report_error(predictions_df, "mean_absolute_error", *errors, out_dir)
    return predictions_df.drop("hour_mean")


def with_model_inputs(hourly_df: DataFrame) -> DataFrame:
    """Add `slot`, impute invalid `WEATHER_COLUMNS` values and bin the readings.

    `slot` is the hour of a working (0-23) or non-working (24-47) day.
    """
    is_weekend_or_holiday = (weekday("dteday") >= 5) | col("holiday").eqNullSafe(1)
    is_non_working = when(
        is_valid_code("workingday"), col("workingday") == 0
    ).otherwise(is_weekend_or_holiday)

    def impute_and_bin(name: str, default: float) -> Column:
        reading = when(col(name).between(-0.5, 1.2), col(name)).otherwise(default)
        return rint(reading / READING_BIN_WIDTH) * READING_BIN_WIDTH

    return hourly_df.withColumns(
        {
            "slot": col("hr") + 24 * is_non_working.cast("int"),
            "weathersit": when(
                is_valid_code("weathersit"), col("weathersit")
            ).otherwise(0),
            **{
                name: impute_and_bin(name, default)
                for name, default in TYPICAL_READINGS.items()
            },
        }
    )


def build_examples(hourly_df: DataFrame) -> DataFrame:
    """Return valid hourly rows with model inputs, the `held_out` flag and mean training counts.

    `station_mean` is computed per station, `hour_mean` per station and hour of day, and
    `slot_mean` per station, hour of day and day type.
    """
    valid_df = hourly_df.filter(
        isnotnull("dteday") & is_valid_code("hr") & (col("cnt") >= 0)
    )
    inputs_df = with_model_inputs(valid_df).select(
        "row_no", *HOUR_KEY, "slot", *WEATHER_COLUMNS, "cnt"
    )

    def training_mean(*partition_cols: str) -> Column:
        train_rentals = when(~col("held_out"), col("cnt"))
        return avg(train_rentals).over(
            Window.partitionBy("station_id", *partition_cols)
        )

    return (
        hold_out_latest(inputs_df)
        .withColumn("station_mean", training_mean())
        .withColumn("slot_mean", training_mean("hr", "slot"))
        .withColumn("hour_mean", coalesce(training_mean("hr"), "station_mean"))
    )


def linear_predictor(
    model: GeneralizedLinearRegressionModel, features: list[Column]
) -> Column:
    """Return a fitted model's linear predictor as a column expression, avoiding per-row vectors."""
    weights = model.coefficients.toArray().tolist()
    return model.intercept + sum(w * x for w, x in zip(weights, features, strict=True))


@dataclass(frozen=True)
class DemandModel:
    """A Poisson weather regression, plus each station's per-slot `levels` and mean rentals."""

    weather: GeneralizedLinearRegressionModel
    stations: DataFrame

    @classmethod
    def train(cls, examples_df: DataFrame) -> Self:
        """Fit the model to the training rows of `build_examples`."""
        weather_model = _fit_weather_model(examples_df)
        return cls(
            weather_model, _fit_levels(examples_df, _weather_factor(weather_model))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by `save`."""
        weather_model = GeneralizedLinearRegressionModel.load(f"{model_dir}/weather")
        return cls(weather_model, spark.read.parquet(f"{model_dir}/stations"))

    def save(self, model_dir: str) -> None:
        """Save the model, overwriting any existing one."""
        run_concurrently(
            self.stations.sparkSession,
            lambda: self.weather.write().overwrite().save(f"{model_dir}/weather"),
            lambda: write_table(self.stations, f"{model_dir}/stations"),
        )

    def predict(self, inputs_df: DataFrame) -> DataFrame:
        """Add `predicted` and `usual_rentals` to the output of `with_model_inputs`.

        Both are 0 for unseen stations. A slot without history falls back to the same hour of the
        other day type, then to the station's lowest level, because stations omit low-demand hours.
        """
        level = coalesce(
            try_element_at("levels", col("slot")),
            try_element_at("levels", (col("slot") + 24) % 48),
            array_min(map_values("levels")),
            lit(0.0),
        )
        return (
            inputs_df.join(self.stations, "station_id", "left")
            .withColumn("predicted", level * _weather_factor(self.weather))
            .withColumn("usual_rentals", zeroifnull("usual_rentals"))
            .drop("levels")
        )


def _weather_features() -> list[Column]:
    temp, hum, wind = map(col, TYPICAL_READINGS)
    one_hot_cols = [(col("weathersit") == code).cast("double") for code in (0, 2, 3, 4)]
    return [*one_hot_cols, temp, temp**2, temp**3, hum, (hum == 0).cast("double"), wind]


def _weather_factor(weather_model: GeneralizedLinearRegressionModel) -> Column:
    """Return the weather multiplier, clipped to [e**-5, e**5] to limit extrapolation."""
    log_factor = linear_predictor(weather_model, _weather_features())
    return exp(greatest(lit(-5.0), least(lit(5.0), log_factor)))


def _fit_weather_model(examples_df: DataFrame) -> GeneralizedLinearRegressionModel:
    """Fit a Poisson regression of rentals on weather, relative to the slot mean.

    The fit only needs sums per weather condition, so the input is pre-aggregated.
    """
    conditions_df = (
        examples_df.filter(col("slot_mean") > 0)
        .groupBy(*WEATHER_COLUMNS)
        .agg(F.sum("cnt").alias("label"), F.sum("slot_mean").alias("usual"))
    )
    # A neutral pseudo-observation keeps the fit defined when the feed has no rentals.
    pseudo_row = {"weathersit": 1, **TYPICAL_READINGS, "label": 1, "usual": 1.0}
    train_df = conditions_df.unionByName(
        examples_df.sparkSession.range(1).select(*to_aliased_columns(pseudo_row))
    )
    features = array_to_vector(array(*_weather_features()))
    regression = GeneralizedLinearRegression(
        family="poisson", offsetCol="offset", regParam=1e-4, tol=1e-3
    )
    input_cols = {"features": features, "offset": log("usual")}
    return regression.fit(train_df.withColumns(input_cols))


def _fit_levels(examples_df: DataFrame, weather_factor: Column) -> DataFrame:
    """Estimate weather-adjusted rentals per slot, scaled to each station's recent demand."""
    weight = 0.5 ** (col("age") / HALF_LIFE)
    slots_df = (
        examples_df.withColumn("weather", weather_factor)
        .groupBy("station_id", "slot")
        .agg(
            count("*").alias("n_rows"),
            F.sum("cnt").alias("rentals"),
            (F.sum("cnt") / F.sum("weather")).alias("level"),
            F.sum(weight * col("cnt")).alias("recent_rentals"),
            F.sum(weight * col("weather")).alias("recent_weather"),
        )
    )
    trend = try_divide(
        F.sum("recent_rentals"), F.sum(col("recent_weather") * col("level"))
    )
    return (
        slots_df.groupBy("station_id")
        .agg(
            map_from_entries(collect_list(struct("slot", "level"))).alias("levels"),
            coalesce(trend, lit(1.0)).alias("trend"),
            (F.sum("rentals") / F.sum("n_rows")).alias("usual_rentals"),
        )
        .withColumn(
            "levels", transform_values("levels", lambda _, level: level * col("trend"))
        )
        .drop("trend")
    )
