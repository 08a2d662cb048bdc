"""File operations that Spark has no API for, supported on any Hadoop-compatible file system."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob, or None if there is no match."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


class TemporaryDirectory:
    """A randomly named directory under `parent`, deleted on `close()` or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/skyledger-scratch-{uuid4().hex}"
        self._files, self._made = _resolve_hadoop_path(spark, self.path)
        self._files.mkdirs(self._made)
        self._files.deleteOnExit(self._made)

    def close(self) -> None:
        """Delete the temporary directory and its contents."""
        self._files.delete(self._made, True)
        self._files.cancelDeleteOnExit(self._made)
