"""Hadoop FileSystem helpers that work on HDFS, object stores and local disk."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def literal(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same everywhere."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder and its parents if they do not exist, and return its path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")
    return path


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder, failing if the destination already exists."""
    fs, destination_path = _get_filesystem_and_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    write_bytes(spark, path, json.dumps(value, indent=1).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_bytes(spark, path))


class FolderManager:
    """Creates uniquely named folders and deletes only the folders it created."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def make(self, parent: str, prefix: str) -> str:
        """Create an empty folder in ``parent`` and return its path."""
        path = make_folder(self._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._made.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a folder created by this manager. Other paths are ignored."""
        if path in self._made:
            self._made.remove(path)
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def pending_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging folder hidden from Spark's readers and delete it on exit."""
    manager = FolderManager(spark)
    path = manager.make(parent, "_pending")
    try:
        yield path
    finally:
        manager.discard(path)


@contextmanager
def new_folder(spark: SparkSession, path: str, marker: str) -> Iterator[str]:
    """Create a folder, failing if it exists, and delete it on exit if ``marker`` is missing."""
    if exists(spark, path):
        raise FileExistsError(path)
    make_folder(spark, path)
    try:
        yield path
    finally:
        if not exists(spark, f"{path}/{marker}"):
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)


def make_application_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a temporary folder that is deleted when the Spark application exits."""
    path = make_folder(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
