"""Ingest landed search responses into the postings table.

A job given a ``tag`` is idempotent: it skips the steps already committed under that tag, so it can
be restarted after a failure at any point.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.dates import STANDARD_DATES, DateFormats
from jobatlas.operators import merge, paging, searches, skew
from jobatlas.operators.hits import get_accepted_hits
from jobatlas.operators.strict_order import fresh_pages_in_strict_order
from jobatlas.plans.workspace import Workspace
from jobatlas.sources.responses import parse_responses
from jobatlas.sources.scratch import materialize, scratch_scope
from jobatlas.sources.versions import Table, Version

log = logging.getLogger(__name__)

# Number of runs that share one scan of the pages and postings. Also bounds each run's lookback.
RUNS_PER_PASS = 16


def ingest(
    workspace: Workspace,
    pages: DataFrame,
    tag: str = "",
    strict: bool = False,
    one_by_one: bool = False,
    dates: DateFormats = STANDARD_DATES,
) -> DataFrame:
    """Merge search pages into the postings as one batch, and return the rows that changed.

    Failed responses and invalid hits are quarantined. In ``strict`` mode a failed response
    raises ``SearchFailedError`` instead, before anything is written.

    All watermarks are read at the start. With ``one_by_one``, each search sees what earlier searches
    stored, which may end its pagination sooner and takes a few more passes over the hits.
    """
    _quarantine_rejects(workspace, pages, strict, dates)
    select_fresh_pages = (
        fresh_pages_in_strict_order if one_by_one else paging.fresh_pages
    )
    hits = get_accepted_hits(
        pages,
        select_fresh_pages(pages, _read_postings_for_marks(workspace), dates),
        dates=dates,
    )
    return _store(
        workspace,
        merge.build_posting_upserts(
            hits, _read_stored_postings(workspace, _extract_job_keys(pages))
        ),
        tag,
    )


def find_pending_runs(
    workspace: Workspace, pages: DataFrame, requests: DataFrame
) -> dict[int, str]:
    """Map each run with unmerged responses to the tag to merge it under, ordered by run ID.

    ``requests`` holds the ``request`` made for each ``run_id``. A tag identifies that request and the
    run's set of responses, so a redelivered run is skipped, whereas a late page or a different
    request makes it pending again.
    """
    digest = F.format_string("%016x", F.bit_xor(F.xxhash64("response_id")))
    run_digests = (
        pages.select("run_id", "response_id")
        .distinct()
        .groupBy("run_id")
        .agg(digest.alias("responses"))
    )
    tag = F.concat_ws("-", F.lit("run"), "run_id", "request", "responses")
    completed_tags = {
        version.tag for version in workspace.new_per_location.versions("run-*")
    }
    run_tags = run_digests.join(requests, "run_id").select("run_id", tag).collect()
    return {
        run_id: tag for run_id, tag in sorted(run_tags) if tag not in completed_tags
    }


def has_merged_pages(workspace: Workspace, run_id: int) -> bool:
    """Check whether any pages of a run have been merged."""
    return workspace.postings.find(f"run-{run_id}-*") is not None


def ingest_runs(
    workspace: Workspace,
    pages: DataFrame,
    tags: Mapping[int, str],
    plan: DataFrame | None = None,
    strict: bool = False,
    dates: DateFormats = STANDARD_DATES,
) -> None:
    """Merge the runs from ``find_pending_runs`` in order, like ``ingest``, using the watermarks left by earlier runs.

    If a ``plan`` is given, pages of unplanned searches are ignored. A run with late-arriving pages is
    reprocessed with its original watermarks, which adds only the missing hits.
    """
    if not tags:
        return
    _quarantine_rejects(
        workspace, pages.filter(F.col("run_id").isin(*tags)), strict, dates, plan
    )

    def materialize_hits(run_ids: tuple[int, ...], postings: DataFrame) -> DataFrame:
        run_pages = pages.filter(F.col("run_id").isin(*run_ids))
        hits = get_accepted_hits(
            run_pages,
            searches.planned(
                paging.fresh_pages(run_pages, postings, dates), plan, run_pages
            ),
            dates=dates,
        )
        return materialize(hits.drop("response_id", "fetched_at"), "run_id")

    previous_merges = {
        run_id: _find_previous_merges(workspace, tag) for run_id, tag in tags.items()
    }
    for run_id in filter(previous_merges.get, tags):
        with scratch_scope(workspace.spark):
            hits = materialize_hits(
                (run_id,),
                _read_postings_for_marks(workspace, before=previous_merges[run_id][-1]),
            )
            upserts = merge.build_posting_upserts(
                hits, _read_stored_postings(workspace, hits)
            )
            # An earlier merge is not rewritten, but it may have been interrupted before writing its report.
            for tag in [
                *(version.tag for version in previous_merges[run_id]),
                tags[run_id],
            ]:
                _store(workspace, upserts, tag)
    for run_ids in batched(
        (run_id for run_id in tags if not previous_merges[run_id]), RUNS_PER_PASS
    ):
        with scratch_scope(workspace.spark):
            hits = materialize_hits(run_ids, _read_postings_for_marks(workspace))
            _merge_runs_in_order(
                workspace, hits, {run_id: tags[run_id] for run_id in run_ids}
            )


def insert_new_postings(workspace: Workspace, pages: DataFrame) -> DataFrame:
    """Insert and return new postings, leaving existing ones unchanged. Skip the write if none are new."""
    hits = get_accepted_hits(
        pages, paging.fresh_pages(pages, _read_postings_for_marks(workspace))
    )
    new_postings = materialize(
        merge.build_new_postings(
            hits, _read_stored_postings(workspace, _extract_job_keys(pages))
        )
    )
    return (
        new_postings
        if new_postings.isEmpty()
        else workspace.postings.upsert(new_postings)
    )


def land_responses(
    workspace: Workspace,
    raw_responses: DataFrame,
    tag: str = "",
    whole_hits: bool = False,
) -> DataFrame:
    """Parse raw responses into search pages, store them and return them, each with its ``outcome``.

    Malformed bodies are also quarantined unmodified, with their request. With ``whole_hits``, the
    unknown fields of a hit are preserved, and ``ingest`` stores them with a new posting.
    """
    deduplicated = raw_responses.dropDuplicates(["response_id"])
    pages = workspace.parsed_responses.append(
        parse_responses(deduplicated, whole_hits), tag
    )
    _append_new_rejects(
        workspace.malformed_responses,
        pages.filter("outcome = 'malformed'").select(raw_responses.columns),
    )
    return pages.drop("body_json")


def _merge_runs_in_order(
    workspace: Workspace, hits: DataFrame, tags: Mapping[int, str]
) -> None:
    """Merge the ``hits`` accepted under the current watermarks, one run at a time.

    Watermarks never decrease, so a run needs only its own hits, their stored postings, and the upserts
    from earlier runs that affect its keys or watermarks.
    """
    base_version = workspace.postings.latest()
    run_keys = hits.select("jobkey", "run_id").distinct()
    existing = materialize(
        _read_stored_postings(workspace, hits).join(run_keys, "jobkey"), "run_id"
    )
    for run_id, tag in tags.items():
        run_hits, run_postings = (
            df.filter(F.col("run_id") == run_id) for df in (hits, existing)
        )
        upserted = workspace.postings.upserted_after(base_version)
        fresh_hits = paging.with_watermarks(run_hits, upserted, run_hits).filter(
            paging.is_fresh()
        )
        current = merge.last_merged(
            run_postings.drop("run_id").unionByName(
                skew.bloom_prefilter(upserted, run_hits, "jobkey")
            )
        )
        _store(workspace, merge.build_posting_upserts(fresh_hits, current), tag)
        log.info("Run %d is merged.", run_id)


def _find_previous_merges(workspace: Workspace, tag: str) -> list[Version]:
    """Return the versions written for the same run and request, newest first, regardless of response digest."""
    return list(workspace.postings.versions(f"{tag.rpartition('-')[0]}-*"))


def _quarantine_rejects(
    workspace: Workspace,
    pages: DataFrame,
    strict: bool,
    dates: DateFormats,
    plan: DataFrame | None = None,
) -> None:
    if strict:
        searches.fail_on_errors(searches.planned(searches.failed(pages), plan, pages))
    _append_new_rejects(
        workspace.quarantine,
        searches.planned(searches.get_rejected_records(pages, dates), plan, pages),
    )


def _append_new_rejects(quarantine: Table, rejects: DataFrame) -> None:
    """Append rejected records, skipping responses that an earlier load already quarantined."""
    quarantine.append(rejects.join(quarantine.read(), "response_id", "left_anti"))


def _read_postings_for_marks(
    workspace: Workspace, before: Version | None = None
) -> DataFrame:
    """Read the postings used to compute watermarks.

    Superseded rows are safe to include because dates are immutable and provenance arrays are append-only.
    """
    return workspace.postings.read_with_history(before)


def _extract_job_keys(pages: DataFrame) -> DataFrame:
    return pages.select(F.explode("results.jobkey").alias("jobkey"))


def _read_stored_postings(workspace: Workspace, job_keys: DataFrame) -> DataFrame:
    """Read postings prefiltered by ``job_keys`` to reduce the shuffle for small batches. May include other postings."""
    return workspace.postings.read(
        lambda postings: skew.prefilter_if_large(postings, job_keys, "jobkey")
    )


def _store(workspace: Workspace, upserts: DataFrame, tag: str) -> DataFrame:
    written = workspace.postings.upsert(upserts, tag)
    workspace.new_per_location.append(merge.count_by_source_search(written), tag)
    return written
