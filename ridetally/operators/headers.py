"""Map uploads with non-standard headers to the source schema."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    col,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

from ridetally.functions import csv_text
from ridetally.operators.uploads import FILE_COLUMNS, header_of, in_runs, parse_lines
from ridetally.schemas import READINGS, SOURCE


def match_headers(uploads_df: DataFrame) -> DataFrame:
    """Return uploads whose header differs from the source schema, with their column mapping.

    A header without a comma is split on semicolons. `written` holds the original column names and
    `names` their trimmed, ASCII-lowercased form. `places` holds each source column's 1-based
    position, or null if missing. `header_ok` is true if no source column is duplicated and all
    are present, apart from the optional weather readings.
    """
    expected_cols = lit(SOURCE.names)
    header_cols = col("names")
    header = get(csv_text.lines_of(csv_text.opening_of("csv_text")), 0)
    matched_cols = F.filter(
        header_cols, lambda name: array_contains(expected_cols, name)
    )
    required_cols = lit([name for name in SOURCE.names if name not in READINGS])
    has_required = size(array_except(required_cols, header_cols)) == 0
    positions = transform(
        expected_cols, lambda name: array_position(header_cols, name).cast("int")
    )
    return (
        uploads_df.filter(header_of("csv_text") != expected_cols)
        .withColumn("separator", when(header.contains(","), ",").otherwise(";"))
        .withColumn("written", transform(_split_fields(header), csv_text.unquoted))
        .withColumn("names", transform("written", _plain))
        .withColumn("places", transform(positions, lambda pos: when(pos > 0, pos)))
        .withColumn(
            "header_ok", has_required & (matched_cols == array_distinct(matched_cols))
        )
    )


def parse_rearranged(matched_df: DataFrame) -> DataFrame:
    """Parse files from `match_headers` into typed rows with the same schema as `parse_uploads`.

    A line must have as many fields as its header; values in dropped columns are not validated.
    """
    data_lines = when(col("header_ok"), F.slice("lines", 2, size("lines")))
    lines_df = (
        matched_df.withColumn("lines", csv_text.lines_of("csv_text"))
        .select(
            *FILE_COLUMNS,
            "header_ok",
            "separator",
            "places",
            size("names").alias("width"),
            posexplode_outer(data_lines).alias("line_no", "sent"),
        )
        .withColumn("line_no", col("line_no").cast("long") + 1)
    )
    source_fields = transform("places", lambda pos: try_element_at("fields", pos))
    reordered_df = (
        in_runs(lines_df)
        .withColumn("fields", _split_fields(col("sent")))
        .withColumn("text", array_join(source_fields, ",", null_replacement=""))
    )
    is_malformed = isnotnull("malformed_text") | (size("fields") != col("width"))
    return (
        parse_lines(reordered_df)
        .withColumn("malformed_text", when(is_malformed, col("sent")))
        .drop("separator", "places", "width", "sent", "fields")
    )


def describe_repairs(matched_df: DataFrame) -> DataFrame:
    """Report how each file from `match_headers` differs from the source schema."""
    expected_cols = lit(SOURCE.names)

    def is_source_column(raw_name: Column) -> Column:
        return array_contains(expected_cols, _plain(raw_name))

    actual_order = array_intersect("names", expected_cols)
    return matched_df.select(
        "file_id",
        "station_id",
        "separator",
        (actual_order != array_intersect(expected_cols, "names")).alias("reordered"),
        F.filter(
            "written", lambda name: is_source_column(name) & (name != _plain(name))
        ).alias("renamed"),
        F.filter("written", lambda name: ~is_source_column(name)).alias("dropped"),
        array_except(expected_cols, "names").alias("left_empty"),
    )


def _split_fields(line: Column) -> Column:
    comma_fields = when(col("separator") == ",", csv_text.fields_of(line))
    return comma_fields.otherwise(csv_text.fields_of(line, ";"))


def _plain(name: Column) -> Column:
    return translate(trim(name), ascii_uppercase, ascii_lowercase)
