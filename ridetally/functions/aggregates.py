"""Aggregates and ratios. With no data, sums return 0 and everything else returns null."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, max_by, try_divide, when


class Grain(NamedTuple):
    """SQL expressions for the number of hourly rows and non-null `cnt` values per input row."""

    rows: str = "1"
    counts: str = "int(cnt IS NOT NULL)"

    def n_rows(self, condition: Column | None = None) -> Column:
        """Count hourly rows, optionally filtered by `condition`."""
        weight = expr(self.rows)
        return coalesce(
            F.sum(weight if condition is None else when(condition, weight)), lit(0)
        )

    def mean_rentals(self) -> Column:
        """Return the mean `cnt` per hourly row."""
        return try_divide(F.sum("cnt"), F.sum(expr(self.counts)))


def sum_or_zero(count_col: str, condition: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `condition`. Return 0 if there are no values."""
    values = col(count_col) if condition is None else when(condition, col(count_col))
    return coalesce(F.sum(values), lit(0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return try_divide(_to_column(part) * 100.0, total)


def percent_change(before: Column | str, after: Column | str) -> Column:
    """Return the percentage change, or null if either value is null or `before` is 0."""
    return percent(_to_column(after) - _to_column(before), before)


def most_common(code_col: str, frequency_col: str) -> Column:
    """Return the most frequent non-null code (the smallest on ties). Expects one row per code.

    Frequency and code are packed into one numeric sort key to keep the aggregate in codegen.
    """
    return max_by(code_col, col(frequency_col) * 2**32 - col(code_col))


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
