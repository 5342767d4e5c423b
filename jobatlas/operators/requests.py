"""Build the fetcher's outstanding requests from the search plan and the landed data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.operators import skew
from jobatlas.operators.paging import SEARCH

REQUEST_KEY = (*SEARCH, "result_start")


def union_search_pages(*tables: DataFrame) -> DataFrame:
    """Union search page tables. ``response_id`` becomes a (``number``, ``table``) struct, so later tables win ties."""

    def with_composite_id(index: int, pages: DataFrame) -> DataFrame:
        response_id = F.struct(
            F.col("response_id").alias("number"), F.lit(index).alias("table")
        ).alias("response_id")
        return pages.select(
            response_id,
            *REQUEST_KEY,
            "fetched_at",
            "total_results",
            "error_message",
            "results",
        )

    return reduce(
        DataFrame.union,
        (with_composite_id(*indexed_table) for indexed_table in enumerate(tables)),
    )


def build_search_requests(
    plan: DataFrame, outcomes: DataFrame, all_pages: DataFrame
) -> DataFrame:
    """Return the next page of each planned search that never landed or stopped at a missing or failed page.

    ``attempts`` counts the responses for that page in ``all_pages``, the output of ``union_search_pages``.
    """
    attempts = all_pages.groupBy(*REQUEST_KEY).agg(
        F.count_distinct("response_id.number").alias("attempts")
    )
    return (
        plan.join(outcomes, list(SEARCH), "left")
        .filter("stop_reason is null or stop_reason in ('missing', 'error')")
        .select(*SEARCH, F.coalesce("stop_start", F.lit(0)).alias("result_start"))
        .join(attempts, list(REQUEST_KEY), "left")
        .fillna({"attempts": 0})
    )


def build_page_requests(pending_postings: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the URLs of pending postings that have no fetched body yet, with their ``attempts`` so far."""
    pending_urls = (
        pending_postings.filter(F.col("url") != "")
        .groupBy("url")
        .agg(F.count("*").alias("n_postings"))
    )
    fetch_counts = (
        skew.bloom_prefilter(pages, pending_urls, "url")
        .groupBy("url")
        .agg(
            F.count_distinct("fetch_id").alias("attempts"),
            F.count("html").alias("n_bodies"),
        )
    )
    return (
        pending_urls.join(fetch_counts, "url", "left")
        .fillna(0)
        .filter("n_bodies = 0")
        .drop("n_bodies")
    )
