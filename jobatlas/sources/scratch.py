"""Store intermediate results in the cluster's shared checkpoint folder, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobatlas.session import is_local
from jobatlas.sources import files

# Folders created in this thread's innermost active ``scratch_scope``, if any.
_scoped_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is optional only for local sessions, which fall back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="jobatlas-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder on shared storage that is deleted when its scope or the application exits."""
    path = f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _scoped_folders.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit, so they do not accumulate in long-running jobs."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in created_folders:
            _delete_folder(spark, path)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``df`` once, write it to shared storage and truncate its lineage.

    Unlike ``DataFrame.checkpoint``, a Parquet table allows downstream column pruning and gives the
    optimizer accurate size statistics. Inherited estimates would compound with every loop iteration.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    df.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


class IterationTable:
    """A scratch table that loop iterations replace or append to. Superseded files are deleted."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = create_scratch_folder(spark, "loop")
        self._parts: list[str] = []
        self._schema: StructType | None = None

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return its rows, read back from storage."""
        part_path = f"{self._folder}/{uuid.uuid4().hex}"
        df.write.parquet(part_path)
        self._parts, self._schema = [*self._parts, part_path], df.schema
        return self._spark.read.schema(self._schema).parquet(part_path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from it, and return the written rows.

        Invalidates all DataFrames previously returned by this table.
        """
        written_df = self.append(df)
        for part_path in self._parts[:-1]:
            _delete_folder(self._spark, part_path)
        self._parts = self._parts[-1:]
        return written_df

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*self._parts)


def _delete_folder(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = files.resolve_path(spark, scratch_path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
