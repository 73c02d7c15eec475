"""Utilities for directories and small control files, built on Spark's Hadoop file systems."""

import re
import uuid
from statistics import fmean

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob characters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """List a small directory's entries (e.g. partitions) sorted by name, or ``[]`` if missing."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern. Intended for a small number of matches."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def count_files(spark: SparkSession, pattern: str) -> int:
    """Count the files matching a glob, or a directory's non-hidden files. Includes empty files."""
    return len(_list_visible_files(spark, pattern))


def estimate_mean_file_bytes(spark: SparkSession, pattern: str) -> float:
    """Estimate the mean file size from a sample of the files counted by :func:`count_files`."""
    statuses = _list_visible_files(spark, pattern)
    return fmean(
        statuses[i].getLen() for i in range(0, len(statuses), 1 + len(statuses) // 16)
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config or a manifest."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"there is no file at {path}")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create(spark: SparkSession, path: str) -> str:
    """Create a directory and return its fully qualified path (see :func:`qualify_path`)."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raise ``FileExistsError`` if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid.uuid4().hex}.tmp"
    )
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


class TempFolder:
    """A uniquely named temporary directory that is removed only by its creator."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._file_system, self._folder = _resolve(spark, self.path)
        self._file_system.mkdirs(self._folder)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._folder, True)


def _list_visible_files(spark: SparkSession, pattern: str):
    file_system, hadoop_path = _resolve(spark, pattern)
    statuses = file_system.globStatus(hadoop_path) or []
    if statuses and statuses[0].isDirectory():
        return file_system.globStatus(hadoop_path.suffix("/[!_.]*")) or []
    return statuses


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
