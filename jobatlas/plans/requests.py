"""Publish the outstanding search page and posting page requests for the fetcher."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobatlas.operators import enrichment, merge, paging, requests, searches, skew
from jobatlas.operators.hits import get_accepted_hits
from jobatlas.plans.scrape import LandedTables, resolve_default_locations
from jobatlas.plans.workspace import Workspace
from jobatlas.sources import schemas
from jobatlas.sources.responses import parse_responses
from jobatlas.sources.scratch import materialize, scratch_scope


def publish_requests(
    workspace: Workspace,
    landed: LandedTables,
    runs: DataFrame,
    raw_responses: DataFrame | None,
) -> str:
    """Write the outstanding requests for ``runs``, replacing the previous version, and return the output path.

    Posting page requests are computed as if all landed responses had been merged, but the postings table is not modified.
    """
    with scratch_scope(workspace.spark), workspace.folder(
        "requests"
    ).new_version() as path:
        parsed = (
            []
            if raw_responses is None
            else [materialize(parse_responses(raw_responses))]
        )
        search_pages = requests.union_search_pages(*parsed, landed.search_pages)
        postings = workspace.postings.read()
        headers = materialize(paging.extract_page_headers(search_pages))
        fresh_headers = materialize(paging.filter_fresh_headers(headers, postings))

        plan = searches.build_search_plan(
            runs, resolve_default_locations(workspace, landed, runs)
        )
        requests.build_search_requests(
            plan, paging.get_search_outcomes(headers, fresh_headers), search_pages
        ).write.parquet(f"{path}/search")

        hits = materialize(
            get_accepted_hits(
                search_pages, fresh_headers, ["jobkey", "post_date", "url"]
            ).select(*merge.HIT_PLACE, "url")
        )
        new_hits = merge.deduplicate_hits(hits).join(
            skew.prefilter_if_large(postings, hits, "jobkey"), "jobkey", "left_anti"
        )
        pending_urls = materialize(
            enrichment.filter_pending(postings)
            .select("url")
            .union(new_hits.select("url"))
        )
        requests.build_page_requests(pending_urls, landed.posting_pages).write.parquet(
            f"{path}/page"
        )
    return path


def read_requests(workspace: Workspace) -> dict[str, DataFrame]:
    """Read the latest published requests, keyed by kind: 'search' and 'page'."""
    path = workspace.folder("requests").latest()
    if path is None:
        raise FileNotFoundError("There are no requests. Run the requests task first.")
    reader = workspace.spark.read
    return {
        kind: reader.schema(schema).parquet(f"{path}/{kind}")
        for kind, schema in schemas.REQUESTS.items()
    }
