"""Helpers for directories and small marker files on the cluster's shared file system."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by `spark.checkpoint.dir`.

    Only local sessions may omit the setting. They fall back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="ridetally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, purpose: str, parent: str | None = None) -> str:
    """Return a unique path under `parent`, which defaults to the shared directory."""
    return f"{parent or get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a directory path for intermediate tables, deleted on success and kept on failure."""
    folder = new_temp_path(spark, purpose, parent)
    yield folder
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_names(spark: SparkSession, folder: str, limit: int | None = None) -> list[str]:
    """List up to `limit` entry names in no particular order, or none if `folder` is missing."""
    fs, path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(path) if fs.exists(path) else []
    return [entries[index].getPath().getName() for index in range(len(entries))[:limit]]


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [entry.getPath().toString() for entry in fs.globStatus(path) or []]


def count(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a Hadoop glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(path) or [])


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The parent directory of `target` must exist."""
    fs, path = _resolve_hadoop_path(spark, source)
    if not fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a directory."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def write_text(spark: SparkSession, location: str, text: str = "") -> None:
    """Atomically create a small text file."""
    write_bytes(spark, location, text.encode())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Atomically create a small file by writing to a temporary path and renaming it."""
    folder, _, name = location.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    fs, path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(path)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, location)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop `FileSystem` and `Path` for a location. PySpark has no public API for them."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
