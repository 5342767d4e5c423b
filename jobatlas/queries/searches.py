"""Queries on planned searches, their responses and their hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.operators import hits, merge, searches
from jobatlas.plans import ingest, locations
from jobatlas.plans.workspace import Workspace
from jobatlas.sources.gazetteer import get_country_locations, parse_gazetteer
from jobatlas.sources.tables import read_table, read_tables


def read_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse gazetteer lines into city, country and region, with a rejection reason for invalid lines."""
    return parse_gazetteer(read_table(spark, data_dir, "gazetteer_lines")).drop(
        "csv_line"
    )


def default_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default search locations, read back from the cache."""
    return locations.load_default_locations(
        Workspace.temporary(spark), read_table(spark, data_dir, "gazetteer_lines")
    )


def search_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned searches for each run."""
    runs_df, gazetteer_lines_df = read_tables(
        spark, data_dir, "scrape_runs", "gazetteer_lines"
    )
    return searches.build_search_plan(
        runs_df, get_country_locations(parse_gazetteer(gazetteer_lines_df))
    )


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the search plan with landed responses to flag missing and unplanned searches."""
    landed_dfs = read_tables(spark, data_dir, "search_pages", "raw_responses")
    return searches.search_coverage(search_plan(spark, data_dir), *landed_dfs)


def read_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and store raw responses, returning each with its outcome: ok, error or malformed."""
    pages_df = ingest.land_responses(
        Workspace.temporary(spark), read_table(spark, data_dir, "raw_responses")
    )
    return pages_df.select(
        "response_id",
        "run_id",
        "loc",
        "result_start",
        "outcome",
        F.when(F.col("outcome") == "error", F.col("error_message")).alias(
            "error_message"
        ),
        "total_results",
        F.array_size("results.jobkey").alias("n_results"),
        F.get("results.jobkey", 0).alias("first_jobkey"),
    )


def search_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed responses and whether each request succeeded on retry."""
    return searches.search_errors(read_table(spark, data_dir, "search_pages"))


def search_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that ingestion would quarantine: failed responses and hits missing a key or a parseable date."""
    return searches.get_rejected_records(read_table(spark, data_dir, "search_pages"))


def flatten_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten responses to one row per hit, with its search rank."""
    return hits.flatten_results(read_table(spark, data_dir, "search_pages")).select(
        "response_id",
        "pos",
        "search_rank",
        "run_id",
        "title",
        "loc",
        "jobkey",
        *merge.HIT_FIELDS,
    )


def posting_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert hit date strings to epoch seconds, keeping unparseable strings in the output."""
    return hits.summarize_date_strings(read_table(spark, data_dir, "search_pages"))


def sighting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's first and last seen times, hit counts and best search rank."""
    return hits.sighting_history(
        *read_tables(spark, data_dir, "search_pages", "postings")
    )


def stale_posting_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored postings with a stale job title or coordinates. Ingestion never updates these fields."""
    return hits.find_stale_postings(
        *read_tables(spark, data_dir, "search_pages", "postings")
    )


def approx_search_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct posting counts per title and per (title, location) pair."""
    return hits.approx_reach(read_table(spark, data_dir, "search_pages"))


def approx_discovery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age of new postings at their first hit, to help tune search frequency."""
    return hits.approx_discovery_delay(
        *read_tables(spark, data_dir, "search_pages", "postings")
    )
