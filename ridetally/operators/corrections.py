"""Apply corrections: messages that upsert or delete the full row for a station hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    trunc,
    when,
)

from ridetally.functions.aggregates import sum_or_zero
from ridetally.operators.dedup import keep_first
from ridetally.operators.features import enrich
from ridetally.operators.joins import null_safe_anti_join
from ridetally.operators.summaries import filter_dated_rows
from ridetally.schemas import HOUR_KEY

# When an hour has multiple corrections, the one that sorts highest on these columns is applied.
PRECEDENCE_COLUMNS = ("issued_at", "correction_id")


def has_hour_key() -> Column:
    """Check that a correction has a non-null date and hour."""
    return isnotnull("dteday") & isnotnull("hr")


def get_invalid_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the distinct corrections missing a date or hour, with a `reason` column."""
    reason = when(isnull("dteday"), "no_date").otherwise("no_hour")
    return (
        corrections_df.filter(~has_hour_key()).distinct().withColumn("reason", reason)
    )


def get_latest_corrections(corrections_df: DataFrame) -> DataFrame:
    """Return the latest correction for each station hour."""
    latest_first = [desc(name) for name in PRECEDENCE_COLUMNS]
    return keep_first(corrections_df.filter(has_hour_key()), HOUR_KEY, latest_first)


def corrected(hourly_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Apply the corrections in `latest_df` to the hourly rows."""
    keys_df = latest_df.filter(isnotnull("station_id") & has_hour_key()).select(
        *HOUR_KEY
    )
    unchanged_df = null_safe_anti_join(hourly_df, keys_df, trunc("dteday", "month"))
    upserts_df = enrich(latest_df.filter("NOT withdrawn"))
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True).select(
        *hourly_df.columns
    )


def restated_days(hourly_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return the station days whose row count or total would change by applying `latest_df`."""
    day_key = ["station_id", "dteday"]
    existing_df = hourly_df.join(
        latest_df.select(*day_key), day_key, "left_semi"
    ).select(*HOUR_KEY, col("cnt").alias("old_cnt"), lit(True).alias("stored"))
    joined_df = existing_df.join(
        latest_df.select(*HOUR_KEY, "withdrawn", "cnt"), list(HOUR_KEY), "full"
    )
    is_unchanged = isnull("withdrawn")
    exists_before = isnotnull("stored")
    exists_after = is_unchanged | ~col("withdrawn")
    daily_df = (
        filter_dated_rows(joined_df)
        .withColumn("new_cnt", when(is_unchanged, col("old_cnt")).otherwise(col("cnt")))
        .groupBy("station_id", "date")
        .agg(
            count_if(exists_before).alias("old_rows"),
            count_if(exists_after).alias("new_rows"),
            when(F.max(exists_before), sum_or_zero("old_cnt")).alias("old_total"),
            when(F.max(exists_after), sum_or_zero("new_cnt", exists_after)).alias(
                "new_total"
            ),
        )
    )
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    change_type = (
        when(old_rows == 0, "added").when(new_rows == 0, "removed").otherwise("changed")
    )
    has_changed = (old_rows != new_rows) | (col("old_total") != col("new_total"))
    return daily_df.filter(has_changed).select(
        "station_id",
        "date",
        change_type.alias("change"),
        old_rows,
        new_rows,
        "old_total",
        "new_total",
    )
