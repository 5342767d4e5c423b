"""Start a stream by name, reading its input tables from a data folder."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from jobatlas.plans.workspace import Workspace
from jobatlas.sources import tables
from jobatlas.streaming import monitors, postings

# Maps each stream name to its start function and input tables.
STREAMS = {
    "ingest": (postings.start_ingest, "postings", "search_pages"),
    "enrich": (postings.start_enrich, "postings", "posting_pages"),
    "scrape": (postings.start_scrape, "postings", "search_pages", "posting_pages"),
    "degree-demand": (
        postings.start_degree_demand,
        "postings",
        "posting_pages",
        "metros",
    ),
    "announcements": (monitors.start_announcements, "postings", "search_pages"),
    "search-health": (monitors.start_search_health, "search_pages"),
    "page-waits": (monitors.start_page_waits, "search_pages", "posting_pages"),
}

# These streams evaluate all pages of a search together, so each micro-batch reads all available search pages.
MERGE_STREAMS = ("ingest", "scrape")


def start_by_name(
    workspace: Workspace,
    data_dir: str,
    name: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    **options,
) -> StreamingQuery:
    """Start one of ``STREAMS``, forwarding stream-specific ``options`` such as ``dates`` for a merge stream.

    A new workspace is initialized from the data folder's postings, if present.
    """
    start_fn, *input_tables = STREAMS[name]
    input_dfs = []
    for table in input_tables:
        if table == "postings":
            workspace.start_from(
                tables.read_if_present(workspace.spark, data_dir, table)
            )
        elif table == "metros":
            input_dfs.append(tables.read_metros(workspace.spark, data_dir))
        elif table == "search_pages" and name in MERGE_STREAMS:
            input_dfs.append(tables.stream_table(workspace.spark, data_dir, table))
        else:
            input_dfs.append(
                tables.stream_table(workspace.spark, data_dir, table, files_per_batch)
            )
    return start_fn(workspace, *input_dfs, every=every, **options)
