"""Hadoop file system helpers for directory operations that DataFrame readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted basenames of paths matching a glob, excluding hidden entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    names = (status.getPath().getName() for status in fs.globStatus(hadoop_path) or ())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_staging_path(parent: str) -> str:
    """Return a unique staging path under `parent` that Spark readers ignore."""
    return f"{parent}/_staging/{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging_path: str, path: str) -> None:
    """Atomically publish a fully written staging directory by renaming it to `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not rename {staging_path} to {path}")


class TemporaryFolder:
    """A temporary directory, created on initialization and deleted on `discard` or application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._spark = spark
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its path."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, f"{self.path}/{name}")
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)
        return fs.makeQualified(hadoop_path).toString()

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
