"""File system helpers built on the Hadoop API, so they work on any file system Spark can write to."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the file names matching a glob in descending order, fetching each lazily from the JVM."""
    fs, hadoop_path = resolve_path(spark, pattern)
    for status in reversed(fs.globStatus(hadoop_path) or []):
        yield status.getPath().getName()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it does not exist, and return whether this call created it."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.createNewFile(hadoop_path)


def safe_folder_name(text: str) -> str:
    """Return a short, path-safe slug. A hash suffix distinguishes inputs, even those differing only in case."""
    slug = "-".join(re.findall(r"[a-z0-9]+", text.lower()))[:40]
    return f"{slug}-{hashlib.sha256(text.encode()).hexdigest()[:12]}"
