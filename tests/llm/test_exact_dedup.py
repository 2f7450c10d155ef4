from hashlib import sha256

from pyspark.sql.functions import col, count, count_distinct

from ridetally.llm.exact_dedup import DigestIndex
from ridetally.llm.skew import SALT_COL, salted_join
from tests.llm.support import (
    assert_no_python_udfs_or_cross_joins,
    physical_plan,
    table,
    with_conflicting_columns,
)
from tests.support import values

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_handles_edge_case_rows(spark, out_dir, capsys):
    long_text = "é" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (4, "A"),
        (4, "a "),
        (None, "b"),
    ]
    docs_df = table(spark, [*rows, (5, long_text), (6, long_text + "!")])
    result_df = DigestIndex(spark, out_dir).add(
        with_conflicting_columns(docs_df, "kept", "keep_id", "batch"), "one"
    )

    actual = values(result_df, *RESULT_COLUMNS, "batch", "text", "text_sha256")
    assert [row[:4] for row in actual] == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 3, False),
        (3, 3, 3, True),
        *((doc_id, doc_id, 1, True) for doc_id in (4, 4, 5, 6)),
    ]
    for *_, batch, text, digest in actual:
        assert (batch, digest) == ("mine", sha256((text or "").encode()).hexdigest())
    assert_no_python_udfs_or_cross_joins(result_df, capsys)


def test_reopened_index_deduplicates_across_batches_and_is_idempotent(spark, out_dir):
    index = DigestIndex(spark, out_dir, buckets=3)
    index.add(table(spark, [(1, "old")]), "monday")
    spark.sql(f"DROP TABLE {index.table}")

    reopened = DigestIndex(spark, out_dir)
    batch_df = table(spark, [(1, "old"), (7, "old"), (8, "new"), (9, "new")])
    expected = [(1, 1, 2, False), (7, 1, 2, False), (8, 9, 2, False), (9, 9, 2, True)]
    for _ in range(2):
        assert values(reopened.add(batch_df, "tuesday"), *RESULT_COLUMNS) == expected
    assert values(reopened.entries(), "keep_id", "batch") == [
        (1, "monday"),
        (9, "tuesday"),
    ]
    assert reopened.buckets == 3


def test_shuffles_only_new_digests(spark, out_dir, capsys):
    digests_df = spark.range(5).selectExpr("sha2(string(id), 256) AS text_sha256")
    plan = physical_plan(
        DigestIndex(spark, out_dir, buckets=3).unseen(digests_df), capsys
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_handles_empty_input(spark, out_dir):
    assert (
        values(
            DigestIndex(spark, out_dir).add(table(spark, []), "none"), *RESULT_COLUMNS
        )
        == []
    )


def test_salted_join_salts_only_skewed_keys(spark):
    df = spark.range(3010).withColumn("key", col("id") < 3000)
    joined_df = salted_join(
        df, df.groupBy("key").count(), "key", "count", spread_by="id"
    )
    counts_df = joined_df.groupBy("key").agg(
        count("*").alias("rows"), count_distinct(SALT_COL).alias("n")
    )
    assert values(counts_df) == [(False, 10, 1), (True, 3000, 32)]
