"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can read."""

import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return a file's contents as text, or None if the file does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def find_last_file_number(spark: SparkSession, get_path: Callable[[int], str]) -> int:
    """Find the highest file number using binary search instead of a directory listing.

    Files must be numbered consecutively from 1.
    """
    fs, _ = get_filesystem_and_path(spark, get_path(1))

    def exists(number: int) -> bool:
        return fs.exists(spark._jvm.org.apache.hadoop.fs.Path(get_path(number)))

    low, high = 0, 1
    while exists(high):
        low, high = high, 2 * high
    return low + bisect_left(range(low + 1, high), True, key=lambda n: not exists(n))


def make_temp_path(path: str) -> str:
    """Return a unique sibling path that Spark's batch and streaming readers ignore."""
    parent, _, _ = path.rstrip("/").rpartition("/")
    return f"{parent}/_draft-{uuid.uuid4().hex}"


def commit_temp_file(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a fully written temporary file to `path`, which must not already exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} exists already")


def create_file_atomically(
    spark: SparkSession, path: str, content: str | bytes
) -> None:
    """Atomically create a file at `path`, which must not already exist."""
    fs, temp_path = get_filesystem_and_path(spark, make_temp_path(path))
    stream = fs.create(temp_path, False)
    try:
        stream.write(content.encode() if isinstance(content, str) else content)
    finally:
        stream.close()
    commit_temp_file(spark, temp_path.toString(), path)
