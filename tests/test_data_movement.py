"""Tests for how often jobs shuffle the feed, which determines their cost at scale."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from ridetally.catalog import discover_jobs
from ridetally.execution import configured, get_initial_shuffle_partitions
from ridetally.models.hourly_demand import build_examples
from ridetally.operators.dedup import deduplicate_feed, keep_first
from ridetally.operators.joins import null_safe_anti_join
from ridetally.plans.warehouse import HOURLY
from ridetally.schemas import HOUR_KEY, STATION_KEY
from ridetally.sources.amendments import AmendableTable
from ridetally.sources.compaction import compact_files
from ridetally.sources.feed import load_hourly, load_hourly_by_month
from ridetally.sources.periods import PERIOD_COLUMN, month_of
from ridetally.sources.sizing import PARTITION_BYTES, limit_task_size
from tests.support import (
    assert_same_rows,
    feed,
    make_df,
    hour,
    values,
)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitioning_by_month_preserves_hourly_rows(spark, awkward_dir):
    partitioned_df = load_hourly_by_month(spark, awkward_dir).filter(
        col(PERIOD_COLUMN) == month_of()
    )
    assert_same_rows(
        partitioned_df.drop(PERIOD_COLUMN), load_hourly(spark, awkward_dir)
    )


def test_skewed_key_is_reduced_before_shuffle(spark):
    row_numbers_df = spark.range(5, 100_000).toDF("row_no")
    skewed_df = row_numbers_df.crossJoin(make_df(spark, [hour(None)]).drop("row_no"))
    with patch(
        "ridetally.operators.dedup.keep_first", wraps=keep_first
    ) as keep_first_spy:
        assert values(deduplicate_feed(skewed_df, together=STATION_KEY), "row_no") == [
            (5,)
        ]
    assert keep_first_spy.call_args.args[0].count() < 10_000


def test_limit_task_size_scales_partitions_and_keeps_smaller_split_size(
    spark, tmp_path
):
    default_partitions = get_initial_shuffle_partitions(spark)
    split_key = "spark.sql.files.maxPartitionBytes"
    with open(tmp_path / "feed", "wb") as file:
        file.truncate(3 * default_partitions * PARTITION_BYTES)
    with configured(spark, {split_key: "1m"}), limit_task_size(spark, str(tmp_path)):
        assert (get_initial_shuffle_partitions(spark), spark.conf.get(split_key)) == (
            3 * default_partitions,
            str(1 << 20),
        )
    assert get_initial_shuffle_partitions(spark) == default_partitions


@pytest.mark.parametrize("broadcast", [False, True])
def test_null_safe_anti_join_removes_only_matching_rows(spark, broadcast):
    df = make_df(
        spark, feed(hour(), hour(None), hour(hr=None), hour(None, None), hour(hr=9))
    )
    keys_df = df.filter("row_no IN (1, 4)").select(*HOUR_KEY)
    assert values(
        null_safe_anti_join(df, keys_df, month_of(), broadcast), "row_no"
    ) == [(2,), (3,), (5,)]


def test_large_amendments_are_compacted_in_broadcastable_batches(spark, out_dir):
    table = AmendableTable(spark, out_dir, HOURLY)
    rows = feed(hour(), hour("2011-07-01"))
    table.overwrite(make_df(spark, rows))
    table.amend(make_df(spark, [{**row, "cnt": 11} for row in rows]))
    with (
        patch(
            "ridetally.sources.amendments.BROADCAST_BYTES",
            table.amendments.size_in_bytes() - 1,
        ),
        patch.object(table, "rewrite", wraps=table.rewrite) as rewrite_spy,
        configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        assert "BroadcastHashJoin" not in executed_plan(table.read())
        assert compact_files(table) == {201106, 201107}
        plans = [executed_plan(call.args[1]) for call in rewrite_spy.call_args_list]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, True]
    assert values(table.read(), "row_no", "cnt") == [(1, 11), (2, 11)]


class StepReached(BaseException):
    """Aborts a job at the step under test. Extends BaseException to bypass retries."""


def shuffle_keys(df) -> list[str]:
    """Return the first partition key of each shuffle, excluding the skew detection shuffle."""
    plan = re.sub(
        r"min\(row_no#\d+L\), count\(1\).*\n.*Exchange.*", "", executed_plan(df)
    )
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def shuffle_keys_before_first_monthly_write(
    job_name: str, spark, data_dir: str
) -> list[str]:
    def stop_at_monthly_write(df, mode="overwrite"):
        if PERIOD_COLUMN in df.columns:
            raise StepReached(shuffle_keys(df))
        return df.write.mode(mode)

    with patch("ridetally.sources.tables.parquet_writer", stop_at_monthly_write):
        with pytest.raises(StepReached) as exc_info:
            discover_jobs()[job_name](spark, data_dir)
    return exc_info.value.args[0]


@pytest.mark.parametrize(
    "name",
    [
        "exploration_report",
        "summary_restatement",
        "table_shape",
        "apply_corrections",
        "hourly_features",
        "filter_by_flag",
        "network_report",
        "stream_corrections",
    ],
)
def test_feed_is_shuffled_once_before_hourly_table_write(spark, awkward_dir, name):
    assert shuffle_keys_before_first_monthly_write(name, spark, awkward_dir) == [
        PERIOD_COLUMN
    ]


def test_version_numbering_and_write_share_partitioning(spark, awkward_dir):
    shuffles = shuffle_keys_before_first_monthly_write(
        "hourly_version_history", spark, awkward_dir
    )
    assert shuffles[:2] == [PERIOD_COLUMN, PERIOD_COLUMN] and len(shuffles) == 3


def capture_step_args(step: str, job_name: str, spark, data_dir: str) -> tuple:
    with (
        patch(f"ridetally.{step}", side_effect=StepReached) as mock_step,
        pytest.raises(StepReached),
    ):
        discover_jobs()[job_name](spark, data_dir)
    return mock_step.call_args.args


def test_cleaning_does_not_shuffle_a_row_number_for_every_column(spark, awkward_dir):
    step = "plans.stages.with_physical_units"
    (valid_df,) = capture_step_args(step, "clean_and_denormalize", spark, awkward_dir)
    assert "min_by" not in executed_plan(valid_df) and shuffle_keys(valid_df) == [
        "station_id"
    ]


def test_deduplication_and_training_examples_share_one_shuffle(spark, awkward_dir):
    step = "models.high_demand.build_examples"
    (hourly_df,) = capture_step_args(step, "high_demand_classifier", spark, awkward_dir)
    assert shuffle_keys(build_examples(hourly_df)) == ["station_id"]


def test_deduplication_and_medians_share_one_shuffle(spark, awkward_dir):
    assert shuffle_keys(
        discover_jobs()["fill_missing_readings"](spark, awkward_dir)
    ) == ["dteday"]
