"""Unpivot aggregates computed in a single pass from wide to long format."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def to_aliased_columns(columns: Mapping[str, Column | str]) -> list[Column]:
    """Return the mapping's values as columns aliased by key. Strings are treated as literals."""
    return [lit(value).alias(name) for name, value in columns.items()]


def explode_records(records: Iterable[Mapping[str, Column | str]]) -> Column:
    """Return a generator column emitting one row per record. Records must have the same keys."""
    return inline(_to_struct_array(records))


def aggregate_to_rows(
    df: DataFrame, by: Sequence[str], records: Iterable[Mapping[str, Column | str]]
) -> DataFrame:
    """Compute all records' aggregates in one pass, and return a row per group and record."""
    return (
        df.groupBy(*by)
        .agg(_to_struct_array(records).alias("_all"))
        .select(*by, inline("_all"))
    )


def _to_struct_array(records: Iterable[Mapping[str, Column | str]]) -> Column:
    return array(*(struct(*to_aliased_columns(record)) for record in records))
