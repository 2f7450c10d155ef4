"""Time-based partitioning of stored tables.

A period is a month (201107) or a year (2011). Rows without a plausible date go to period 0, which
caps a table at 1,321 partitions regardless of bad dates and keeps lists of periods small.
"""

from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit, pmod, when, xxhash64

from ridetally.execution import get_initial_shuffle_partitions
from ridetally.functions.dates import YearRange, in_years

PERIOD_COLUMN = "period"
# Salt that assigns a row to one of its period's output files.
SALT_COLUMN = "_share"
NO_PERIOD = 0
PLAUSIBLE_YEARS = YearRange(1990, 2099)

# Approximate number of periods expected per table.
_TYPICAL_PERIOD_COUNT = 32


def month_of(day: str = "dteday") -> Column:
    """Return the monthly period (yyyyMM) for a date column."""
    month = F.year(day) * 100 + F.month(day)
    return when(in_years(day, PLAUSIBLE_YEARS), month).otherwise(NO_PERIOD)


def no_period() -> Column:
    """Return the constant period for tables that are not partitioned by time."""
    return lit(NO_PERIOD)


def year_of(year: str = "year") -> Column:
    """Return the yearly period for a calendar year column."""
    return when(col(year).between(*PLAUSIBLE_YEARS), col(year)).otherwise(NO_PERIOD)


def collect_months(df: DataFrame) -> set[int]:
    """Collect the distinct monthly periods of `dteday`."""
    return {month for (month,) in df.select(month_of()).distinct().collect()}


def with_adjacent_months(months: Iterable[int]) -> set[int]:
    """Return `months` plus their adjacent months, wrapping around within the same year.

    January and December of one year count as adjacent because they share week numbers.
    """
    expanded = set(months)
    for year, month in [divmod(period, 100) for period in expanded - {NO_PERIOD}]:
        expanded |= {year * 100 + (month - 1 + offset) % 12 + 1 for offset in (-1, 1)}
    return expanded


def parse_periods(dir_names: Iterable[str]) -> set[int]:
    """Parse periods from partition directory names, ignoring other entries."""
    prefix = f"{PERIOD_COLUMN}="
    return {
        int(name.removeprefix(prefix)) for name in dir_names if name.startswith(prefix)
    }


def rebalance_by_period(df: DataFrame, hash_col: str) -> DataFrame:
    """Rebalance rows so that a write partitioned by `period` produces few, evenly sized files.

    Spark splits shuffle partitions that are still too large after salting and coalesces small ones.
    """
    return (
        with_salt(df, hash_col)
        .hint("rebalance", PERIOD_COLUMN, SALT_COLUMN)
        .drop(SALT_COLUMN)
    )


def with_salt(df: DataFrame, hash_col: str) -> DataFrame:
    """Add `SALT_COLUMN` by hashing `hash_col`. The bucket count scales with shuffle partitions."""
    num_buckets = max(
        1, get_initial_shuffle_partitions(df.sparkSession) // _TYPICAL_PERIOD_COUNT
    )
    return df.withColumn(SALT_COLUMN, pmod(xxhash64(hash_col), lit(num_buckets)))


def repartition_by_file_count(
    df: DataFrame, file_counts: Mapping[int, int], hash_col: str
) -> DataFrame:
    """Repartition to one task per output file, given the maximum file count for each period."""

    def lookup_by_period(values: Iterable[int]) -> Column:
        pairs = zip(file_counts, values, strict=False)
        return create_map(*(lit(value) for pair in pairs for value in pair))[
            col(PERIOD_COLUMN)
        ]

    offset = lookup_by_period(accumulate(file_counts.values(), initial=0))
    partition_id = offset + pmod(
        xxhash64(hash_col), lookup_by_period(file_counts.values())
    )
    return df.repartitionById(sum(file_counts.values()), partition_id.cast("int"))
