"""Date and time expressions. All are independent of the session time zone."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_format,
    dayofweek,
    expr,
    extract,
    lit,
    unix_date,
    weekofyear,
    year,
)


class YearRange(NamedTuple):
    """An inclusive range of calendar years."""

    first: int
    last: int


# The default year range that a feed is expected to cover. Jobs can override it.
SERVICE_YEARS = YearRange(2011, 2012)
DATE_FORMAT = "yyyy-MM-dd"


def in_years(date_col: str, years: YearRange = SERVICE_YEARS) -> Column:
    """Return whether a date falls within `years`. Supports Parquet predicate pushdown."""
    return col(date_col).between(date(years.first, 1, 1), date(years.last, 12, 31))


def week_key(date_col: str) -> dict[str, Column]:
    """Return the weekly table's key columns: calendar `year` and ISO `week` number.

    Around New Year this puts days almost a year apart in one group: 1 January and
    31 December 2011 are both in (2011, 52). Use `iso_year` for true Monday-to-Sunday weeks.
    """
    return {"year": year(date_col), "week": weekofyear(date_col)}


def iso_year(date_col: str) -> Column:
    """Return the ISO week-numbering year of a date."""
    return extract(lit("YEAROFWEEK"), date_col)


def weekday_code(date_col: str) -> Column:
    """Return the expected weekday code for a date: 0 for Sunday to 6 for Saturday."""
    return dayofweek(date_col) - 1


def month_label(date_col: str) -> Column:
    """Format a date as year and month, such as `2011-07`."""
    return date_format(date_col, "yyyy-MM")


def date_range_label(start_col: str, end_col: str) -> Column:
    """Format a date range, such as `2011-01-01 to 2012-12-31`; null if either date is null."""
    return concat(
        date_format(start_col, DATE_FORMAT),
        lit(" to "),
        date_format(end_col, DATE_FORMAT),
    )


def to_epoch_hour(date_col: str = "dteday", hour_col: str = "hr") -> Column:
    """Convert a date and hour to hours since the Unix epoch, for hour arithmetic."""
    return unix_date(date_col).cast("long") * 24 + col(hour_col)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a `to_epoch_hour` value to the timestamp at the start of that hour."""
    return (
        expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + expr("INTERVAL 1 HOUR") * epoch_hour
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the time from `start` to `end` in fractional hours."""
    return (end - start).cast("decimal(18, 6)").cast("double") / 3600
