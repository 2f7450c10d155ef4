"""Labels and flags derived from an hourly row's integer codes, never from its date."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    map_from_arrays,
    try_element_at,
)

from ridetally.schemas import CODES

# Morning and evening commuting hours, and the weekday codes of Sunday and Saturday.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
WEEKEND_DAYS = (0, 6)

# The published label of each season, weather, weekday and month code.
SEASON_NAMES = {1: "Spring", 2: "Summer", 3: "Fall", 4: "Winter"}
WEATHER_NAMES = {
    1: "Clear/Partly Cloudy",
    2: "Mist/Cloudy",
    3: "Light Rain/Snow",
    4: "Heavy Rain/Snow",
}
DAY_NAMES = dict(
    enumerate("Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split())
)
MONTH_NAMES = dict(
    enumerate(
        "January February March April May June "
        "July August September October November December".split(),
        start=1,
    )
)

# The valid range (inclusive) of each code column.
CODE_RANGES = {
    "season": (1, 4),
    "yr": (0, 1),
    "mnth": (1, 12),
    "hr": (0, 23),
    "holiday": (0, 1),
    "weekday": (0, 6),
    "workingday": (0, 1),
    "weathersit": (1, 4),
}


def label(code_col: str, labels: Mapping[int, str]) -> Column:
    """Return the label for a code, or null if the code is null or unmapped."""
    label_map = map_from_arrays(lit(list(labels)), lit(list(labels.values())))
    return try_element_at(label_map.cast("map<long, string>"), col(code_col))


def is_peak_hour(hour_col: str = "hr", hours: Sequence[int] = PEAK_HOURS) -> Column:
    """Return whether the hour is a peak commuting hour; false if it is null."""
    return _is_one_of(hour_col, hours)


def is_weekend(
    weekday_col: str = "weekday", days: Sequence[int] = WEEKEND_DAYS
) -> Column:
    """Return whether the weekday code is a weekend day; false if it is null."""
    return _is_one_of(weekday_col, days)


def is_valid_code(code_col: str) -> Column:
    """Return whether a code is within its valid range; null if the code is null."""
    return col(code_col).between(*CODE_RANGES[code_col])


def has_null_code() -> Column:
    """Return whether any of the eight code columns is null."""
    return reduce(or_, (isnull(code_col) for code_col in CODES))


def _is_one_of(code_col: str, values: Sequence[int]) -> Column:
    return coalesce(col(code_col).isin(list(values)), lit(False))
