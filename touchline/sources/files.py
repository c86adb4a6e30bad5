"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from touchline.errors import SourceError


def hadoop_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_local_path(location: str) -> Path:
    """Convert a plain path or `file:` URI to an absolute local path. Raise `SourceError` for any other scheme."""
    if re.match(r"(?!file:)[A-Za-z][A-Za-z0-9+.-]+:/", location):
        raise SourceError(
            f"{location} is not on a mounted file system, which this job needs"
        )
    return Path(re.sub("^file:/+", "/", location)).absolute()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = hadoop_path(spark, location)
    return file_system.isDirectory(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    file_system, path = hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Join the paths in the JVM: one Py4J call per entry takes seconds once a stream has written thousands of versions.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    return [entry.rpartition("/")[2] for entry in listing.splitlines()]


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    file_system, path = hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = hadoop_path(spark, location)
    file_system.createNewFile(path)
