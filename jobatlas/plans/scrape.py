"""The scrape task: merge the planned searches' pages one run at a time, then label pending postings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.functions.dates import STANDARD_DATES, DateFormats
from jobatlas.operators import searches
from jobatlas.plans.enrich import enrich
from jobatlas.plans.ingest import ingest_runs, find_pending_runs
from jobatlas.plans.locations import load_default_locations
from jobatlas.plans.workspace import Workspace
from jobatlas.sources import schemas, tables
from jobatlas.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class LandedTables:
    """Input tables landed by the crawler. The gazetteer is only required until its locations are cached."""

    search_pages: DataFrame
    posting_pages: DataFrame
    gazetteer_lines: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> LandedTables:
        return cls(
            tables.read_table(spark, data_dir, "search_pages"),
            tables.read_posting_pages(spark, data_dir),
            tables.read_if_present(spark, data_dir, "gazetteer_lines"),
        )


def scrape(
    workspace: Workspace,
    landed: LandedTables,
    title: str,
    locations: Sequence[str] = (),
    strict: bool = False,
    dates: DateFormats = STANDARD_DATES,
) -> None:
    """Merge the landed runs for ``title`` in ``locations`` (all default locations if empty), then label pending postings."""
    runs = (
        landed.search_pages.filter(F.col("title") == title)
        .select("run_id", "title")
        .distinct()
        .withColumn("given_locations", F.lit(list(locations)).cast("array<string>"))
    )
    _merge_runs(workspace, landed, runs, strict, dates)
    enrich(workspace, landed.posting_pages)


def apply_runs(
    workspace: Workspace,
    landed: LandedTables,
    runs: DataFrame,
    strict: bool = False,
    dates: DateFormats = STANDARD_DATES,
) -> None:
    """Merge the runs in ``scrape_runs`` in order, then label pending postings for all titles.

    A run is skipped unless new pages have landed for it since its last merge. Merging does not depend on
    labels, so a single pass over the posting pages covers all runs. This is a no-op if ``runs`` is empty.
    """
    if not runs.isEmpty():
        _merge_runs(workspace, landed, runs, strict, dates)
        enrich(workspace, landed.posting_pages)


def resolve_default_locations(
    workspace: Workspace, landed: LandedTables, runs: DataFrame
) -> DataFrame:
    """Return the default locations, or an empty DataFrame if every run specifies its own."""
    if runs.filter(searches.uses_default_locations()).isEmpty():
        return tables.empty_table(workspace.spark, schemas.LOCATIONS)
    return load_default_locations(workspace, landed.gazetteer_lines)


def _merge_runs(
    workspace: Workspace,
    landed: LandedTables,
    runs: DataFrame,
    strict: bool,
    dates: DateFormats,
) -> None:
    request_hash = F.left(
        F.md5(F.to_json(F.struct("title", "given_locations"))), F.lit(12)
    )
    if run_tags := find_pending_runs(
        workspace,
        landed.search_pages,
        runs.select("run_id", request_hash.alias("request")),
    ):
        with scratch_scope(workspace.spark):
            runs = runs.filter(F.col("run_id").isin(*run_tags))
            plan = materialize(
                searches.build_search_plan(
                    runs, resolve_default_locations(workspace, landed, runs)
                )
            )
            ingest_runs(workspace, landed.search_pages, run_tags, plan, strict, dates)
