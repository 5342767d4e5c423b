"""The directory where jobs store their tables, reports, models and streaming checkpoints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobatlas.sources import schemas
from jobatlas.sources.scratch import create_scratch_folder
from jobatlas.sources.versions import KeyedTable, Table, VersionedFolder


class Workspace:
    """State that persists across jobs. Reopening the same ``root`` resumes where the last job stopped."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

        self.postings = self._keyed(
            "postings",
            schemas.STORED_POSTINGS,
            "jobkey",
            sorted_by=["finished_processing"],
        )
        self.url_labels = self._table("url_labels", schemas.URL_LABELS)
        self.parsed_responses = self._table("parsed_responses", schemas.SEARCH_PAGES)
        self.streamed_pages = self._table("streamed_pages", schemas.SEARCH_PAGES)
        self.imported_pages = self._table("imported_pages", schemas.IMPORTED_PAGES)

        self.quarantine = self._table("quarantine/search_pages", schemas.REJECTS)
        self.malformed_responses = self._table(
            "quarantine/raw_responses", schemas.RAW_RESPONSES
        )
        self.rejected_lines = self._table(
            "quarantine/gazetteer_lines", schemas.REJECTED_LINES
        )

        self.new_per_location = self._table(
            "new_per_location", schemas.NEW_PER_LOCATION
        )
        self.announcements = self._table("announcements", schemas.ANNOUNCEMENTS)
        self.degree_demand = self._table("degree_demand", schemas.DEGREE_DEMAND)
        self.search_health = self._keyed(
            "search_health", schemas.SEARCH_HEALTH, "title", "hour_start"
        )
        self.page_waits = self._keyed("page_waits", schemas.PAGE_WAITS, "url")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Workspace:
        """Create a workspace in the shared checkpoint directory that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark, "workspace"))

    def start_from(self, postings: DataFrame | None) -> Workspace:
        """Seed the postings table with ``postings``, if provided, unless the table already exists."""
        if postings is not None:
            self.postings.start_from(postings)
        return self

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}")

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def _table(self, name: str, schema: str) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema)

    def _keyed(
        self, name: str, schema: str, *key_columns: str, sorted_by: Sequence[str] = ()
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{name}", schema, key_columns, sorted_by
        )
