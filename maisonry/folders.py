"""File and directory helpers built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import os
import re
import uuid

from pyspark.sql import SparkSession


class ScratchFolder:
    """A uniquely named temporary directory under ``parent``. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.spark = spark
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def discard(self) -> None:
        """Delete the directory recursively."""
        path, fs = _get_path_and_filesystem(self.spark, self.path)
        fs.delete(path, True)


def literal(path: str) -> str:
    """Escape glob metacharacters so the path matches only itself. Spark's readers also treat paths as globs."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Map each path matching a glob pattern to its size in bytes."""
    return {
        status.getPath().toString(): status.getLen()
        for status in _glob_status(spark, pattern)
    }


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists at this exact path, without a directory listing."""
    path, fs = _get_path_and_filesystem(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    path, fs = _get_path_and_filesystem(spark, directory)
    fs.mkdirs(path)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    path, fs = _get_path_and_filesystem(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def atomic_create_if_absent(
    spark: SparkSession, location: str, text: str, temp_path: str
) -> bool:
    """Atomically create a file unless it already exists, and return whether it was created.

    The text is first written to ``temp_path``, which must not exist. Only one of several concurrent writers succeeds.
    """
    (source, fs), (target, _) = _get_path_and_filesystem(
        spark, temp_path
    ), _get_path_and_filesystem(spark, location)
    stream = fs.create(source, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    fs.mkdirs(target.getParent())
    if fs.getUri().getScheme() != "file":
        return not fs.exists(target) and fs.rename(source, target)
    # On a local filesystem, rename would overwrite a concurrent writer's file; a hard link fails instead.
    try:
        os.link(
            *(fs.makeQualified(path).toUri().getPath() for path in (source, target))
        )
    except FileExistsError:
        return False
    return True


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Convert a path to an absolute URI, including its scheme."""
    path, fs = _get_path_and_filesystem(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def _glob_status(spark: SparkSession, pattern: str):
    path, fs = _get_path_and_filesystem(spark, pattern)
    return fs.globStatus(path) or ()


def _get_path_and_filesystem(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
