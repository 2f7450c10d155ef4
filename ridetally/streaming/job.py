"""Base class for streaming jobs that read a Parquet file source and resume from a checkpoint."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridetally.execution import configured
from ridetally.sources import storage
from ridetally.sources.inputs import RENTALS, InputTable
from ridetally.sources.sizing import limit_task_size
from ridetally.sources.tables import parquet_writer

# Maximum input size per micro-batch, unless a single file is larger.
MAX_BATCH_BYTES = 32 << 30
# State grows with history, so keep it on disk in RocksDB and checkpoint only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Batch:
    """One micro-batch. If `is_retry` is set, an earlier attempt may have written partial output."""

    rows: DataFrame
    number: int
    is_retry: bool


@dataclass
class StreamJob(ABC):
    """A streaming job that watches an input path and incrementally updates results in `out_dir`.

    `progress_dir` holds Spark's checkpoint and the job's own state. Rerunning with the same
    directory resumes the job; a new directory starts from scratch and overwrites earlier results.
    """

    source: ClassVar[InputTable] = RENTALS
    # The columns of `source` that the job reads; all of them if empty.
    columns: ClassVar[tuple[str, ...]] = ()

    spark: SparkSession
    out_dir: str | None = None
    progress_dir: str | None = None

    def __post_init__(self) -> None:
        job_name = type(self).__name__.lower()
        self.out_dir = self.out_dir or storage.new_temp_path(self.spark, job_name)
        self.progress_dir = self.progress_dir or f"{self.out_dir}/progress/{job_name}"
        self.checkpoint = f"{self.progress_dir}/checkpoint"
        self._markers = f"{self.progress_dir}/batches"

    @property
    def schema(self) -> StructType:
        """The declared schema of the stream."""
        source_schema = self.source.schema
        return StructType(
            [source_schema[name] for name in self.columns or source_schema.names]
        )

    @abstractmethod
    def update(self, batch: Batch) -> None:
        """Apply a micro-batch to the results. Must be idempotent, as failed batches are retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main result from storage."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to `update`."""
        return stream_df

    def start(
        self,
        input_path: str,
        batch_bytes: int = MAX_BATCH_BYTES,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` if given or with `availableNow` if not."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(reader.parquet(input_path)).writeStream.foreachBatch(
            self._process
        )
        with configured(self.spark, STATE_STORE_CONF):
            return writer.trigger(**trigger).start(
                outputMode="update", checkpointLocation=self.checkpoint
            )

    def catch_up(self, input_path: str, batch_bytes: int = MAX_BATCH_BYTES) -> None:
        """Process the files added to `input_path` since the last run, blocking until done."""
        with limit_task_size(self.spark, input_path):
            self.start(input_path, batch_bytes).awaitTermination()

    def run(self, data_dir: str) -> DataFrame:
        """Process new files from the source table in `data_dir` and return the result."""
        # A glob pattern lets the name match either a single file or a directory.
        self.catch_up(f"{data_dir}/{{{self.source.name}}}.parquet")
        return self.result()

    def record(self, table_name: str, df: DataFrame, batch_id: int) -> None:
        """Write `df` to the table's partition for this batch, so retries cannot duplicate rows."""
        path = f"{self.out_dir}/{table_name}"
        if batch_id == 0 and storage.exists(self.spark, path):
            empty_df = df.limit(0).withColumn("batch", lit(0))
            parquet_writer(empty_df).parquet(path, partitionBy="batch")
        parquet_writer(df).parquet(f"{path}/batch={batch_id}")

    def has_started(self) -> bool:
        """Return whether any batch has been started with this `progress_dir`."""
        return storage.exists(self.spark, self._markers)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. On restart, Spark replays an unfinished batch with the same ID."""
        marker_path = f"{self._markers}/{batch_id}.started"
        is_retry = storage.exists(self.spark, marker_path)
        if not is_retry:
            storage.write_text(self.spark, marker_path)
        self.update(Batch(batch_df, batch_id, is_retry))
