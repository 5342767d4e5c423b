"""Queries that run a stream over all landed files and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobatlas.plans.workspace import Workspace
from jobatlas.queries.ingest import flatten_postings
from jobatlas.queries.pages import LABEL_COLUMNS
from jobatlas.streaming.catalog import start_by_name


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings table after incrementally merging each run's search pages."""
    return flatten_postings(_run_stream(spark, data_dir, "ingest"))


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's status after labelling from the page stream."""
    return _run_stream(spark, data_dir, "enrich").postings.read().select(*LABEL_COLUMNS)


def stream_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings table after running ingestion and labelling together."""
    return flatten_postings(_run_stream(spark, data_dir, "scrape"))


def stream_degree_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return degree-by-metro counts for each title, updated as pages arrive."""
    return _run_stream(spark, data_dir, "degree-demand").degree_demand.read()


def stream_new_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one event per new posting so that its page can be fetched."""
    return _run_stream(spark, data_dir, "announcements").announcements.read()


def stream_search_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, errors and empty pages per title and hour."""
    return _run_stream(spark, data_dir, "search-health").search_health.read()


def stream_page_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency between each URL's first search hit and its first fetched page."""
    return _run_stream(spark, data_dir, "page-waits").page_waits.read()


def _run_stream(spark: SparkSession, data_dir: str, name: str) -> Workspace:
    workspace = Workspace.temporary(spark)
    start_by_name(workspace, data_dir, name).awaitTermination()
    return workspace
