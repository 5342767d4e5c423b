"""Crash-safe, versioned outputs.

Every write goes to a new numbered folder and is committed by creating a marker file. Nothing is
overwritten or deleted, so readers always see the last committed state. A write may have a tag,
such as its run or micro-batch ID. Each tag is written only once, which makes replays idempotent.
Each output supports a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import dropwhile, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobatlas.sources import files
from jobatlas.sources.tables import empty_table

FULL, PART = "full", "part"

# A keyed table is compacted once this many change sets have accumulated.
MAX_CHANGE_SETS = 24


class Version(NamedTuple):
    number: int
    kind: str
    tag: str
    path: str


class VersionedFolder:
    """A folder holding the committed versions of one output."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def versions(self, tag: str = "*") -> Iterator[Version]:
        """Yield the committed versions matching ``tag``, newest first."""
        for name in files.list_names_descending(
            self.spark, f"{self.path}/_complete/*_{tag}"
        ):
            number, _attempt_id, kind, version_tag = name.split("_", 3)
            yield Version(int(number), kind, version_tag, f"{self.path}/{name}")

    def current(self, before: Version | None = None) -> list[Version]:
        """Return the latest full snapshot and the parts written since, newest first.

        If ``before`` is given, only earlier versions are considered.
        """
        active_versions = []
        for version in dropwhile(
            lambda version: before and version.number >= before.number, self.versions()
        ):
            active_versions.append(version)
            if version.kind == FULL:
                break
        return active_versions

    def latest(self) -> str | None:
        """Return the path of the latest version, if any."""
        return self.find("*")

    def find(self, tag: str) -> str | None:
        """Return the path of the version with this tag, if any."""
        return next((version.path for version in self.versions(tag)), None)

    @contextmanager
    def new_version(
        self, tag: str = "", kind: str = FULL, keep: Callable[[str], bool] | None = None
    ) -> Iterator[str]:
        """Yield a new version path and commit it on exit, unless the block raises or ``keep`` returns False."""
        previous_version = next(self.versions(), None)
        last_claimed = int(
            next(files.list_names_descending(self.spark, f"{self.path}/_claimed/*"), -1)
        )
        number = f"{max(last_claimed, previous_version.number if previous_version else -1) + 1:09d}"
        name = f"{number}_{uuid.uuid4().hex[:8]}_{kind}_{tag}"
        yield f"{self.path}/{name}"
        if keep is None or keep(f"{self.path}/{name}"):
            # Concurrent writers may both pass the first check, but only one can claim the version number.
            if next(
                self.versions(), None
            ) != previous_version or not files.create_if_absent(
                self.spark, f"{self.path}/_claimed/{number}"
            ):
                raise RuntimeError(f"Another job wrote to {self.path} in the meantime.")
            files.touch(self.spark, f"{self.path}/_complete/{name}")


class Table(VersionedFolder):
    """A Parquet table made up of its latest full snapshot and the parts appended since.

    Writes return the written rows. Columns outside the schema are retained in the files as an
    audit trail of why each row was written, but are not part of the table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = schema

    def read(self) -> DataFrame:
        return self._scan(self.current())

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        return self._write(df, tag, FULL)

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        return self._write(df, tag, PART)

    def _write(self, df: DataFrame, tag: str, kind: str) -> DataFrame:
        if not re.fullmatch(r"[A-Za-z0-9.-]*", tag):
            raise ValueError(
                f"A tag is made of letters, digits, dots and hyphens, unlike {tag!r}."
            )
        read_parquet = self.spark.read.schema(df.schema).parquet

        def should_commit(version_path: str) -> bool:
            # Committing an empty, untagged part would only trigger the next compaction sooner.
            return kind == FULL or tag != "" or not read_parquet(version_path).isEmpty()

        path = self.find(tag) if tag else None
        if path is None:
            with self.new_version(tag, kind, keep=should_commit) as path:
                df.write.parquet(path)
        return read_parquet(path)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key. Updates write only the changed rows.

    Full snapshot files are sorted by the ``sorted_by`` columns, so filters on them can skip most of each file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        sorted_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)
        self.sorted_by = list(sorted_by)
        self._initial: DataFrame | None = None

    def start_from(self, df: DataFrame) -> None:
        """Use ``df`` as the table's contents while it has no versions. The rows are copied only on the first change."""
        empty_df = empty_table(self.spark, self.schema)
        self._initial = empty_df.unionByName(df, allowMissingColumns=True).select(
            empty_df.columns
        )

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        return super().replace(
            df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df, tag
        )

    def upsert(self, changes_df: DataFrame, tag: str = "") -> DataFrame:
        """Insert or replace whole rows. Keys in ``changes_df`` must be unique."""
        if self._is_untouched():
            self.replace(self._initial)
        written_df = self.append(changes_df, tag)
        if len(self.current()) > MAX_CHANGE_SETS:
            self.compact()
        return written_df

    def compact(self) -> None:
        """Write a full snapshot, so that ``latest()`` points to a plain Parquet copy of the table."""
        self.replace(self.read())

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the latest row for each key. ``key_filter`` can filter by key before any shuffle."""
        if self._is_untouched():
            return key_filter(self._initial)
        active_versions = self.current()
        base_df = key_filter(
            self._scan([version for version in active_versions if version.kind == FULL])
        )
        parts = [version for version in active_versions if version.kind == PART]
        if not parts:
            return base_df
        # Folder names start with the version number, so sorting paths in descending order puts the latest first.
        changes_df = key_filter(
            self._scan(parts).withColumn("_file", F.col("_metadata.file_path"))
        )
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_file"))
        )
        latest_changes_df = (
            changes_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", "_file")
        )
        return latest_changes_df.unionByName(
            base_df.join(changes_df, self.key, "left_anti")
        )

    def read_with_history(self, before: Version | None = None) -> DataFrame:
        """Return the latest snapshot and later changes without deduplicating, which avoids a shuffle.

        The result includes superseded rows. If ``before`` is given, only earlier versions are considered.
        """
        return (
            self._initial if self._is_untouched() else self._scan(self.current(before))
        )

    def upserted_after(self, version_path: str | None) -> DataFrame:
        """Return all rows upserted since ``latest()`` returned ``version_path``, including superseded rows."""
        newer_versions = takewhile(
            lambda version: version.path != version_path, self.versions()
        )
        return self._scan(
            [version for version in newer_versions if version.kind == PART]
        )

    def _is_untouched(self) -> bool:
        return self._initial is not None and self.latest() is None
