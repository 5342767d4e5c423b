"""Import postings and their embedded pages from a document store export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.degrees import STANDARD_KEYWORDS, Keywords
from jobatlas.operators import pages, skew
from jobatlas.plans.workspace import Workspace
from jobatlas.sources import tables
from jobatlas.sources.scratch import materialize, scratch_scope


def import_export(workspace: Workspace, path: str) -> DataFrame:
    """Insert and return the new postings from the export at ``path``. Existing keys are left unchanged.

    Pages are copied to ``imported_pages`` byte for byte, keyed by posting rather than by URL, since postings
    that share a URL were fetched at different times. Pages are written first, so an interrupted import never
    leaves a posting without its page.
    """
    with scratch_scope(workspace.spark):
        documents = skew.deduplicate_by_key(
            materialize(tables.read_document_export(workspace.spark, path)), "jobkey"
        )
        posting_keys = workspace.postings.read_with_history().select("jobkey")
        existing_keys = posting_keys.union(
            workspace.imported_pages.read().select("jobkey")
        )
        embedded_pages = pages.landed(documents).select("jobkey", "url", "html")
        workspace.imported_pages.append(
            skew.anti_join(embedded_pages, existing_keys, "jobkey")
        )
        return workspace.postings.upsert(
            documents.drop("html").join(posting_keys, "jobkey", "left_anti")
        )


def with_imported_page(
    workspace: Workspace, keywords: Keywords = STANDARD_KEYWORDS
) -> DataFrame:
    """Return every posting with the ``n_bytes``, ``page_sha256`` and ``page_label`` of its imported page, if any."""
    imported_pages = tables.repartition_small_scan(
        workspace.imported_pages.read().drop("url")
    )
    with_metadata = imported_pages.withColumns(
        {"n_bytes": F.octet_length("html"), "page_sha256": F.sha2("html", 256)}
    )
    labelled_pages = pages.with_label(with_metadata, keywords).withColumnRenamed(
        "degree_classification", "page_label"
    )
    return workspace.postings.read().join(labelled_pages, "jobkey", "left")
