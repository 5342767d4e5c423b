"""Label the postings in a workspace. The label and the finished flag are always stored in a single write."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from jobatlas.functions.degrees import STANDARD_KEYWORDS, Keywords
from jobatlas.operators import enrichment, skew
from jobatlas.operators.pages import url_labels
from jobatlas.plans.workspace import Workspace
from jobatlas.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)


def enrich(
    workspace: Workspace,
    pages: DataFrame,
    tag: str = "",
    keywords: Keywords = STANDARD_KEYWORDS,
) -> DataFrame:
    """Label, upsert and return the pending postings that have a page. Finished postings are never relabelled."""
    with scratch_scope(workspace.spark):
        pending = materialize(enrichment.filter_pending(workspace.postings.read()))
        log.info("%d postings are pending.", pending.count())
        return _upsert_finished_postings(
            workspace, pending, url_labels(pages, pending, keywords), tag
        )


def enrich_batch(workspace: Workspace, pages: DataFrame, tag: str) -> DataFrame:
    """Like ``enrich``, but for a small batch: prefilter pending postings by page URL before materializing them."""
    pending = _read_pending_postings(workspace, pages)
    return _upsert_finished_postings(
        workspace, pending, url_labels(pages, pending), tag
    )


def enrich_from_labels(
    workspace: Workspace, labels: DataFrame, urls: DataFrame, tag: str
) -> DataFrame:
    """Enrich the pending postings that match ``urls`` using precomputed labels, one per URL."""
    pending = _read_pending_postings(workspace, urls)
    return _upsert_finished_postings(
        workspace, pending, skew.prefilter_if_large(labels, pending, "url"), tag
    )


def apply_reviews(workspace: Workspace, reviews: DataFrame, tag: str = "") -> DataFrame:
    """Overwrite labels with the latest manual reviews and return the affected postings."""
    reviewed = workspace.postings.read(
        lambda postings: skew.prefilter_if_large(postings, reviews, "jobkey")
    )
    return workspace.postings.upsert(
        enrichment.build_corrections(reviewed, reviews), tag
    )


def _read_pending_postings(workspace: Workspace, urls: DataFrame) -> DataFrame:
    # A posting's URL is immutable, so it is as safe to prefilter on as the primary key.
    return materialize(
        enrichment.filter_pending(
            workspace.postings.read(lambda df: skew.prefilter_if_large(df, urls, "url"))
        )
    )


def _upsert_finished_postings(
    workspace: Workspace, pending: DataFrame, labels: DataFrame, tag: str
) -> DataFrame:
    return workspace.postings.upsert(enrichment.label_pending(pending, labels), tag)
