"""Per-file column names, read from a table's Parquet footers.

Spark infers the schema from a single footer, and schema merging hides missing or reordered columns.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, when


def read_column_lists(
    spark: SparkSession, path: str
) -> Iterator[tuple[str, list[str]]]:
    """Yield a sample file path and the column names for each column list in a table's files.

    Footers are read on the executors. Files that Arrow cannot open fall back to one Spark read each.
    """

    def read_column_names(file_path: str) -> list[str] | None:
        try:
            return pq.read_schema(file_path).names
        except (OSError, pa.ArrowException):
            return None

    def read_footers(file_paths: pa.Array) -> pa.Array:
        return pa.array(
            map(read_column_names, file_paths.to_pylist()), pa.list_(pa.string())
        )

    column_names = arrow_udf(read_footers, "array<string>")("_metadata.file_path")
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", column_names.alias("names"))
    )
    schema_groups = files_df.groupBy("names", when(isnull("names"), col("path")))
    for row in schema_groups.agg(F.min("path").alias("file")).toLocalIterator():
        yield row.file, row.names or spark.read.parquet(row.file).columns
