"""Helpers to run NumPy code on executors and materialise tables that survive executor loss."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

import ridetally
from ridetally.execution import configured
from ridetally.llm.arrays import text_slices
from ridetally.sources.storage import new_temp_path, write_bytes

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
# Parquet options for narrow numeric arrays, which compress too poorly to justify the CPU time.
UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_contexts_with_package = WeakSet()


def store(
    rows: DataFrame, purpose: str, parent: str | None = None, **options: str
) -> DataFrame:
    """Write `rows` to a new table in the shared temp directory, or under `parent`, and read it back.

    This truncates the lineage, so upstream shuffle files are released immediately.
    `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, purpose, parent)
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def collect_as_arrow(rows: DataFrame) -> pa.Table:
    """Collect a small result as an Arrow table and release its shuffle files immediately."""
    with configured(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return rows.select("*").toArrow()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce to the default parallelism (no shuffle), for steps with high per-task overhead."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply a function from this package to the Arrow batches of each partition."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def add_text_columns(
    rows: DataFrame,
    text: Column,
    func: Callable[[pa.Array], list[pa.Array]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to `text`, without a shuffle.

    `func` receives about `slice_bytes` of complete texts per call, with nulls converted to empty
    strings and invalid UTF-8 bytes replaced.
    """
    ship_package(rows.sparkSession)
    result_type = StructType.fromDDL(schema)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[row_slice]) for row_slice in text_slices(texts, slice_bytes)
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(cols, result_type.names) for cols in results]
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    text_udf = arrow_udf(apply_in_slices, result_type).asNondeterministic()
    valid_text = make_valid_utf8(coalesce(text, lit("")))
    result_df = rows.withColumn("_llm_result", text_udf(valid_text))
    output_cols = {name: col("_llm_result")[name] for name in result_type.names}
    return result_df.withColumns(output_cols).drop("_llm_result")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors. If run from an archive, Spark already has it."""
    sc = spark.sparkContext
    package_dir = Path(ridetally.__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{new_temp_path(spark, 'library')}.zip"
    write_bytes(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)
