"""Exact deduplication against a persistent index of SHA-256 digests."""

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, sha2

from ridetally.llm.columns import text_or_empty
from ridetally.llm.runtime import get_shuffle_partitions, store
from ridetally.llm.skew import SALT_COL, salted_join
from ridetally.sources import storage

DIGEST_COL = "text_sha256"


class DigestIndex:
    """A Parquet table with one row per distinct text, bucketed and sorted by digest.

    The index is never shuffled: each new batch is repartitioned to match its buckets and sort-merge
    joined. Later sessions can reopen the same path, but only one may write at a time. The bucket
    count is fixed at creation and defaults to the session's number of shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        bucket_count_path = f"{path}/_buckets"
        if not storage.exists(spark, bucket_count_path):
            storage.write_text(
                spark, bucket_count_path, str(buckets or get_shuffle_partitions(spark))
            )
        self.buckets = int(storage.read_text(spark, bucket_count_path))
        (location,) = storage.find(spark, path)
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table}
            ({DIGEST_COL} STRING, keep_id LONG, batch STRING)
            USING parquet CLUSTERED BY ({DIGEST_COL}) SORTED BY ({DIGEST_COL}) INTO {self.buckets} BUCKETS
            LOCATION {{location}}""",
            location=location,
        )

    def entries(self) -> DataFrame:
        """Return each digest with its retained document (`keep_id`) and the `batch` that added it."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows whose digest is not in the index, using a sort-merge anti-join."""
        return self._merge(digests_df, "left_anti")

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Append a batch's new digests to the index and return its rows with deduplication flags.

        Only identical texts are duplicates; null is treated as empty. If an earlier batch indexed
        the text, that batch's document is retained. Otherwise the largest `doc_id` is retained,
        with null ids ranked lowest. If several rows share that text and id, exactly one is kept.
        The call is idempotent for the same rows and batch name, so it is safe to retry after a
        failure.

        Adds `text_sha256`, `keep_id`, `group_size` (the batch's row count for that text) and `kept`,
        replacing columns of those names. Long texts are hashed in full; an empty batch adds nothing.
        """
        hashed_df = docs.withColumn(DIGEST_COL, sha2(text_or_empty(), 256))
        group_stats_df = hashed_df.groupBy(DIGEST_COL).agg(
            F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        groups_df = store(group_stats_df, "digests")
        new_digests_df = self.unseen(groups_df).select(
            DIGEST_COL, "keep_id", lit(batch)
        )
        new_digests_df.write.insertInto(self.table)

        is_new = (col("batch") == batch).alias("kept")
        lookup_df = self._merge(groups_df.drop("keep_id"), "inner")
        lookup_df = store(
            lookup_df.select(DIGEST_COL, "keep_id", "group_size", is_new), "verdicts"
        )
        row_num = row_number().over(
            Window.partitionBy(DIGEST_COL, SALT_COL, "doc_id").orderBy(SALT_COL)
        )
        should_keep = (
            col("kept") & col("doc_id").eqNullSafe(col("keep_id")) & (row_num == 1)
        )
        joined_df = salted_join(
            hashed_df, lookup_df, DIGEST_COL, "group_size", spread_by="doc_id"
        )
        return joined_df.withColumn("kept", should_keep).drop(SALT_COL)

    def _merge(self, digests_df: DataFrame, how: str) -> DataFrame:
        repartitioned_df = digests_df.repartition(self.buckets, DIGEST_COL)
        return repartitioned_df.join(self.entries().hint("merge"), DIGEST_COL, how)
