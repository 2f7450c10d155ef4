"""Multiplicative demand model with station, hour, weekday and weather factors.

This is a Poisson model, so fitted totals match observed totals at every level of every factor. The
number of stations is unbounded, but given the 35 shared multipliers, each station's multiplier
depends only on its own rows. Station multipliers are therefore solved on the executors, and
Newton's method is needed only for the shared ones. Each iteration scans a table with one row per
station and collects fewer than 2,000 values.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from ridetally.functions.codes import CODE_RANGES, is_valid_code
from ridetally.operators.reshape import explode_records
from ridetally.sources.feed import load_hourly
from ridetally.sources.storage import new_temp_path, scratch_folder
from ridetally.sources.tables import write_table

FACTORS = {
    name: range(CODE_RANGES[name][0], CODE_RANGES[name][1] + 1)
    for name in ("hr", "weekday", "weathersit")
}
LEVELS = [(name, level) for name, levels in FACTORS.items() for level in levels]
# One-hot design matrix with one row per cell (a combination of hour, weekday and weather).
CELL_LEVELS = np.array(
    [
        [cell[list(FACTORS).index(name)] == level for name, level in LEVELS]
        for cell in product(*FACTORS.values())
    ],
    dtype=float,
)

TOLERANCE = 1e-7
MAX_PASSES = 100
# Maximum change in any log multiplier per Newton step.
MAX_STEP = 2.0


class FitStatistics(NamedTuple):
    """Statistics aggregated in one pass over the data for a given set of multipliers."""

    fitted_by_cell: np.ndarray
    absorbed_by_stations: np.ndarray
    log_exposure: float


def demand_factors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and write the multiplier for every station, hour, weekday and weather condition.

    Each multiplier controls for the others. Those of each shared factor are normalized to a mean
    of 1, and the station multipliers absorb the overall scale.
    """
    out_dir = out_dir or new_temp_path(spark, "demand-factors")
    with scratch_folder(spark, "station-cells") as scratch_dir:
        stations = write_table(station_cells(load_hourly(spark, data_dir)), scratch_dir)
        return write_table(fit_factors(stations), f"{out_dir}/demand_factors")


def station_cells(hourly: DataFrame) -> DataFrame:
    """Aggregate to one row per station, with row counts and rental totals for up to 672 `cells`."""
    is_valid, cell_idx = col("cnt") >= 0, lit(0)
    for name, levels in FACTORS.items():
        is_valid &= is_valid_code(name)
        cell_idx = cell_idx * len(levels) + (col(name) - levels.start)
    cell_struct = struct(cell_idx.alias("cell"), *FACTORS, "n_rows", "total_rentals")
    return (
        hourly.filter(is_valid)
        .groupBy("station_id", *FACTORS)
        .agg(count("*").alias("n_rows"), F.sum("cnt").alias("total_rentals"))
        .groupBy("station_id")
        .agg(collect_list(cell_struct).alias("cells"), *_sums())
    )


def fit_factors(stations: DataFrame) -> DataFrame:
    """Fit the model on a materialized `station_cells` table, returning a row per factor level."""
    levels = (
        stations.select(inline("cells"))
        .select(
            "*",
            explode_records(
                {"factor": f, "level": col(f).cast("long")} for f in FACTORS
            ),
        )
        .groupBy("factor", "level")
        .agg(*_sums())
    )
    totals = {
        (row.factor, row.level): (row.n_rows, row.total_rentals)
        for row in levels.collect()
    }
    n_rows, rentals = np.array(
        [totals.get(level, (0, 0)) for level in LEVELS], dtype=float
    ).T
    solution = (
        _solve_multipliers(stations, n_rows, rentals) if rentals.any() else rentals
    )
    multipliers = lit(_normalize_to_unit_mean(solution, n_rows > 0).tolist())

    def get_multiplier(name: str, level: Column) -> Column:
        first = FACTORS[name].start
        return get(
            multipliers, (level - first + LEVELS.index((name, first))).cast("int")
        )

    def add_cell_exposure(acc: Column, cell: Column) -> Column:
        hour, weekday, weather = (get_multiplier(name, cell[name]) for name in FACTORS)
        return acc + cell["n_rows"] * hour * weekday * weather

    factor_cases = (
        when(col("factor") == name, get_multiplier(name, col("level")))
        for name in FACTORS
    )
    scale = try_divide("total_rentals", aggregate("cells", lit(0.0), add_cell_exposure))
    return levels.withColumn("multiplier", coalesce(*factor_cases)).union(
        stations.select(
            lit("station_id"),
            "station_id",
            "n_rows",
            "total_rentals",
            zeroifnull(scale),
        )
    )


def _solve_multipliers(
    stations: DataFrame, n_rows: np.ndarray, rentals: np.ndarray
) -> np.ndarray:
    """Fit the shared multipliers by Newton's method, halving steps that lower the likelihood."""
    active = rentals > 0
    design = CELL_LEVELS[:, active]
    observed = rentals[active]
    active_cells = design.sum(axis=1) == len(FACTORS)
    coefs = np.log(observed / n_rows[active] * n_rows.sum() / rentals.sum())
    step = np.zeros_like(coefs)
    best_log_likelihood = -np.inf
    for _ in range(MAX_PASSES):
        stats = _compute_fit_statistics(
            stations, np.exp(design @ (coefs + step)) * active_cells
        )
        log_likelihood = observed @ (coefs + step) - stats.log_exposure
        if log_likelihood < best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            step /= 2
            continue
        coefs = coefs + step
        best_log_likelihood = log_likelihood
        gradient = observed - stats.fitted_by_cell @ design
        if np.max(np.abs(gradient) / observed) <= TOLERANCE:
            solution = np.zeros(len(LEVELS))
            solution[active] = np.exp(coefs)
            return solution
        neg_hessian = (design.T * stats.fitted_by_cell) @ design
        neg_hessian -= stats.absorbed_by_stations[np.ix_(active, active)]
        # The scale of each factor is not identifiable; slight damping keeps the system nonsingular.
        step = np.linalg.solve(neg_hessian + 1e-10 * np.diag(observed), gradient)
        step *= min(1.0, MAX_STEP / np.abs(step).max())
    raise RuntimeError(f"the demand factors did not converge in {MAX_PASSES} passes")


def _compute_fit_statistics(
    stations: DataFrame, cell_multipliers: np.ndarray
) -> FitStatistics:
    """Scale each station's fit to its observed total and aggregate statistics for a Newton step."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rentals = batch["total_rentals"].to_numpy()
            cells = batch["cell"].flatten().to_numpy()
            row_idx = batch["cell"].value_parent_indices().to_numpy()
            fitted = np.zeros((len(batch), len(CELL_LEVELS)))
            fitted[row_idx, cells] = (
                batch["n_rows"].flatten().to_numpy() * cell_multipliers[cells]
            )
            exposure = fitted.sum(axis=1)
            fitted *= (rentals / exposure)[:, None]
            by_level = fitted @ CELL_LEVELS
            absorbed = (by_level.T / rentals) @ by_level
            sums = np.hstack(
                [fitted.sum(axis=0), absorbed.ravel(), rentals @ np.log(exposure)]
            )
            yield pa.record_batch({"index": np.arange(len(sums)), "value": sums})

    totals = dict(
        stations.filter(col("total_rentals") > 0)
        .select("total_rentals", "cells.cell", "cells.n_rows")
        .mapInArrow(compute_partial_sums, "index long, value double")
        .groupBy("index")
        .sum("value")
        .collect()
    )
    sums = np.array([totals[index] for index in range(len(totals))])
    by_cell, absorbed, (log_exposure,) = np.split(sums, [len(CELL_LEVELS), -1])
    return FitStatistics(
        by_cell, absorbed.reshape(len(LEVELS), len(LEVELS)), log_exposure
    )


def _normalize_to_unit_mean(
    multipliers: np.ndarray, is_observed: np.ndarray
) -> np.ndarray:
    scaled = multipliers.copy()
    for factor in FACTORS:
        factor_mask = is_observed & [name == factor for name, _ in LEVELS]
        if scaled[factor_mask].any():
            scaled[factor_mask] /= scaled[factor_mask].mean()
    return scaled


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("n_rows", "total_rentals")]
