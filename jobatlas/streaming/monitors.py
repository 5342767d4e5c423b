"""Streams that monitor searches and fetches. Late data is never dropped."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from jobatlas.operators import hits, searches
from jobatlas.plans.workspace import Workspace
from jobatlas.sources.versions import KeyedTable
from jobatlas.streaming.runner import start_stream


def start_announcements(
    workspace: Workspace, search_pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each posting not already stored to ``announcements`` once, when it first appears in a response."""

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        stored_df = workspace.postings.read_with_history()
        announced_df = workspace.announcements.read()
        known_keys_df = stored_df.select("jobkey").union(announced_df.select("jobkey"))
        workspace.announcements.append(
            hits.get_first_unseen_hits(batch_df, known_keys_df), tag
        )

    # Prune fields here, because foreachBatch cannot push column pruning down to the source scan.
    pruned_df = hits.prune_hit_fields(search_pages, "jobkey", "jobtitle", "url")
    return start_stream(workspace, "announcements", pruned_df, write_batch, every)


def start_search_health(
    workspace: Workspace, search_pages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the hourly counts in ``search_health``. Each micro-batch upserts only the affected hours."""
    hourly_health_df = searches.aggregate_hourly_health(search_pages)
    return start_stream(
        workspace,
        "search-health",
        hourly_health_df,
        _make_upsert_writer(workspace.search_health),
        every,
    )


def start_page_waits(
    workspace: Workspace,
    search_pages: DataFrame,
    posting_pages: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``page_waits``. Pages whose URL has not yet appeared in a search are held in the state store."""
    waits_df = searches.page_waits(search_pages, posting_pages)
    return start_stream(
        workspace,
        "page-waits",
        waits_df,
        _make_upsert_writer(workspace.page_waits),
        every,
    )


def _make_upsert_writer(table: KeyedTable) -> Callable[[DataFrame, str], DataFrame]:
    # Ignore the tag: a replayed batch must be recomputed to rebuild the streaming state.
    # Its rows are totals rather than increments, so the upsert is idempotent.
    return lambda totals_df, _tag: table.upsert(totals_df)
