"""Incremental ingestion queries: high-water marks, accepted pages and the resulting postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas import defaults
from jobatlas.functions.dates import EXTENDED_DATES
from jobatlas.operators import audit, hits, merge, paging, strict_order
from jobatlas.operators.paging import SEARCH
from jobatlas.plans import ingest, tasks
from jobatlas.plans.requests import read_requests
from jobatlas.plans.workspace import Workspace
from jobatlas.sources.tables import read_table, read_tables


def read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored postings with array columns formatted as strings."""
    return merge.with_lists_as_text(read_table(spark, data_dir, "postings"))


def postings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality issues found in the stored postings."""
    return audit.audit_postings(read_table(spark, data_dir, "postings"))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored posting per title and location, which is the cutoff for the next search."""
    return paging.high_water_marks(read_table(spark, data_dir, "postings"))


def newest_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored posting for the default title."""
    latest = paging.get_latest_posting(
        read_table(spark, data_dir, "postings"), defaults.TITLE
    )
    return latest.select("jobkey", "jobtitle", "post_date")


def attach_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed search with its high-water mark, which is null if it has no stored postings."""
    pages, postings = read_tables(spark, data_dir, "search_pages", "postings")
    return paging.with_watermarks(
        pages.select(*SEARCH).distinct(), postings, pages
    ).select(*SEARCH, "mark")


def fresh_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that each search reads before reaching its high-water mark."""
    return paging.fresh_pages(
        *read_tables(spark, data_dir, "search_pages", "postings")
    ).drop("cutoff")


def fresh_pages_strict_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that are read when each search sees the postings stored by all earlier searches."""
    pages, postings = read_tables(spark, data_dir, "search_pages", "postings")
    return strict_order.fresh_pages_in_strict_order(pages, postings).drop(
        "n_hits", "cutoff"
    )


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's pagination progress and stop reason, so incomplete searches can be retried."""
    return paging.summarize_search_outcomes(
        *read_tables(spark, data_dir, "search_pages", "postings")
    )


def missed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that landed but are never stored because they arrived late or followed a failed page."""
    pages, postings = read_tables(spark, data_dir, "search_pages", "postings")
    return hits.missed_postings(pages, paging.fresh_pages(pages, postings), postings)


def last_hit_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hits within each search, keeping the last accepted hit per posting."""
    accepted_hits, _ = _load_hits_and_postings(
        spark, data_dir, "jobkey", "post_date", "jobtitle"
    )
    return merge.deduplicate_hits(
        accepted_hits.select(*merge.HIT_PLACE, "jobtitle"), per=SEARCH
    )


def new_postings_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new postings per run and location."""
    return merge.count_new_postings_per_location(
        *_load_hits_and_postings(spark, data_dir, "jobkey", "post_date")
    )


def merge_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored postings that match incoming hits, with any new titles and locations merged in."""
    matched_postings = merge.merge_provenance(
        *_load_hits_and_postings(spark, data_dir, "jobkey", "post_date")
    )
    return merge.with_lists_as_text(matched_postings)


def append_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings appended by an insert-only ingest, each with its source hit."""
    pages, postings = read_tables(spark, data_dir, "search_pages", "postings")
    return merge.with_lists_as_text(
        ingest.insert_new_postings(
            Workspace.temporary(spark).start_from(postings), pages
        )
    )


def ingest_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings table after merging all search pages as a single batch."""
    pages, postings = read_tables(spark, data_dir, "search_pages", "postings")
    workspace = Workspace.temporary(spark).start_from(postings)
    ingest.ingest(workspace, pages)
    return flatten_postings(workspace)


def ingest_strict_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings table as if the searches had been merged sequentially."""
    workspace = Workspace.temporary(spark)
    tasks.run_task("ingest", workspace, data_dir, one_by_one=True)
    return flatten_postings(workspace)


def ingest_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings table after parsing the raw responses and merging them as a single batch."""
    responses, postings = read_tables(spark, data_dir, "raw_responses", "postings")
    workspace = Workspace.temporary(spark).start_from(postings)
    ingest.ingest(workspace, ingest.land_responses(workspace, responses))
    return flatten_postings(workspace)


def ingest_whole_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``ingest_raw_responses``, but parse extended date formats and keep new postings' unrecognised JSON fields."""
    workspace = Workspace.temporary(spark)
    tasks.run_task("ingest", workspace, data_dir, whole_hits=True, dates=EXTENDED_DATES)
    promoted = F.from_json("extra_json", "promoted boolean")["promoted"]
    return merge.with_lists_as_text(
        workspace.postings.read().drop("fetch_id")
    ).withColumn("promoted", promoted)


def outstanding_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding search page and posting page requests, distinguished by ``kind``."""
    workspace = Workspace.temporary(spark)
    tasks.run_task("requests", workspace, data_dir)
    search_requests, page_requests = (
        df.withColumn("kind", F.lit(kind))
        for kind, df in read_requests(workspace).items()
    )
    all_requests = search_requests.unionByName(page_requests, allowMissingColumns=True)
    return all_requests.select(
        "kind", *SEARCH, "result_start", "url", "n_postings", "attempts"
    )


def scrape_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings table after merging all scrape runs in order and labelling pending postings."""
    workspace = Workspace.temporary(spark)
    tasks.run_task("scrape", workspace, data_dir)
    return flatten_postings(workspace)


def flatten_postings(workspace: Workspace) -> DataFrame:
    """Return a workspace's postings with only the input table's columns and arrays formatted as strings."""
    return merge.with_lists_as_text(
        workspace.postings.read().drop("fetch_id", "extra_json")
    )


def _load_hits_and_postings(
    spark: SparkSession, data_dir: str, *fields: str
) -> tuple[DataFrame, DataFrame]:
    pages, postings = read_tables(spark, data_dir, "search_pages", "postings")
    return (
        hits.get_accepted_hits(pages, paging.fresh_pages(pages, postings), fields),
        postings,
    )
