"""Determine where pagination stops for each search.

Results are sorted newest first, so a search is read until a page starts with a posting no newer than
the search's watermark, the date of its latest stored posting. Pages are accepted or rejected in full.
Pagination also stops at a missing or failed page, or at the total reported by the first page.

A page's dependency on earlier pages is captured in its ``cutoff``, the lowest watermark that excludes
it. Accepting pages is then a simple filter, regardless of how often watermarks change.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.defaults import PAGE_SIZE
from jobatlas.functions.dates import STANDARD_DATES, DateFormats, epoch_seconds
from jobatlas.functions.text import distinct_values
from jobatlas.operators import skew
from jobatlas.sources.scratch import materialize

# The composite key of a search. Sorting by these columns gives the order in which searches ran.
SEARCH = ("run_id", "loc_ord", "title", "loc")

# Searches are partitioned into blocks of this many pages to distribute long searches across tasks.
PAGES_PER_BLOCK = 1024

_IS_VISITED = f"result_start >= 0 and result_start % {PAGE_SIZE} = 0"


def explode_title_locations(postings: DataFrame) -> DataFrame:
    """Explode each posting into one row per ``title`` and ``loc`` combination. The two lists are independent."""
    return postings.withColumn(
        "title", F.explode(distinct_values("search_title"))
    ).withColumn("loc", F.explode(distinct_values("search_location")))


def high_water_marks(postings: DataFrame) -> DataFrame:
    """Return the latest posting, its date as the watermark (``mark``) and the posting count per title and location."""
    return (
        explode_title_locations(postings)
        .groupBy("title", "loc")
        .agg(
            F.max("post_date").alias("mark"),
            F.min(F.struct(-F.col("post_date"), "jobkey"))["jobkey"].alias(
                "newest_jobkey"
            ),
            F.count("*").alias("n_postings"),
        )
    )


def get_latest_posting(
    postings: DataFrame, title: str, loc: str | None = None
) -> DataFrame:
    """Return the latest posting for a search title, optionally restricted to the location ``loc``."""
    matches = postings.filter(F.array_contains("search_title", title))
    if loc is not None:
        matches = matches.filter(F.array_contains("search_location", loc))
    return matches.orderBy(F.desc("post_date"), "jobkey").limit(1)


def with_watermarks(
    df: DataFrame, postings: DataFrame, searches: DataFrame
) -> DataFrame:
    """Add the watermark (``mark``) for each row's title and location, or null if no posting lists both.

    ``searches`` must have the same titles and locations as ``df`` and be cheap to scan.
    """
    candidate_postings = skew.prefilter_if_large(
        explode_title_locations(postings), searches, "title", "loc"
    )
    watermarks = candidate_postings.groupBy("title", "loc").agg(
        F.max("post_date").alias("mark")
    )
    return skew.salted_join(
        df, watermarks, ["title", "loc"], df.columns, "left", counted_on=searches
    )


def is_fresh() -> Column:
    """Return a predicate that is true when the search's ``mark`` is null or below the page's ``cutoff``."""
    return F.expr("mark is null or mark < cutoff")


def extract_page_headers(
    pages: DataFrame, dates: DateFormats = STANDARD_DATES
) -> DataFrame:
    """Return one metadata row per page, taken from its latest response and excluding the hits."""
    date_strings = F.col("results.post_date")
    header = F.struct(
        "response_id",
        "total_results",
        F.col("error_message").isNotNull().alias("failed"),
        epoch_seconds(F.get(date_strings, 0), dates).alias("first_date"),
        F.coalesce(F.array_size(date_strings), F.lit(0)).alias("n_hits"),
    )
    page_keys = [*SEARCH, "result_start"]
    latest_headers = (
        pages.withColumn("header", header)
        .groupBy(*page_keys)
        .agg(F.max("header").alias("header"))
    )
    return latest_headers.select(*page_keys, "header.*").withColumn(
        "claimed_total",
        F.expr("case when result_start = 0 and not failed then total_results end"),
    )


def filter_readable_pages(headers: DataFrame) -> DataFrame:
    """Return the pages that a search with no watermark would accept, each with its ``cutoff``."""
    valid_pages = headers.filter(f"{_IS_VISITED} and not failed").withColumns(
        {
            "block": F.floor(F.col("result_start") / (PAGE_SIZE * PAGES_PER_BLOCK)),
            "n_pages": F.lit(1),
            "cutoff": F.coalesce("first_date", F.lit(-math.inf)),
        }
    )
    aggs = {
        "n_pages": F.sum("n_pages"),
        "cutoff": F.min("cutoff"),
        "claimed_total": F.max("claimed_total"),
    }

    def with_running_aggs(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return df.withColumns({name: agg.over(window) for name, agg in aggs.items()})

    window_input = valid_pages
    if not headers.filter(
        F.col("result_start") >= PAGE_SIZE * PAGES_PER_BLOCK
    ).isEmpty():
        # Only a block with no gaps carries its aggregates into the next, as one row that sorts before that block's pages.
        blocks = valid_pages.groupBy(*SEARCH, "block").agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        carry_over = with_running_aggs(
            blocks.filter(f"n_pages = {PAGES_PER_BLOCK}"), [*SEARCH], "block"
        )
        window_input = valid_pages.unionByName(
            carry_over.withColumn("block", F.col("block") + 1), allowMissingColumns=True
        )
    return (
        with_running_aggs(window_input, [*SEARCH, "block"], "result_start")
        .filter(
            f"result_start = (n_pages - 1) * {PAGE_SIZE} and result_start < claimed_total"
        )
        .select(*SEARCH, "result_start", "response_id", "n_hits", "cutoff")
    )


def fresh_pages(
    pages: DataFrame, postings: DataFrame, dates: DateFormats = STANDARD_DATES
) -> DataFrame:
    """Return the pages accepted under the watermarks derived from ``postings``. Scans ``pages`` only once."""
    return filter_fresh_headers(
        materialize(extract_page_headers(pages, dates)), postings
    )


def filter_fresh_headers(headers: DataFrame, postings: DataFrame) -> DataFrame:
    watermarked = with_watermarks(filter_readable_pages(headers), postings, headers)
    return watermarked.filter(is_fresh()).select(
        *SEARCH, "result_start", "response_id", "mark", "n_hits", "cutoff"
    )


def summarize_search_outcomes(pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Return each search's fetched and accepted page counts and the reason pagination stopped."""
    headers = materialize(extract_page_headers(pages))
    return get_search_outcomes(headers, filter_fresh_headers(headers, postings))


def get_search_outcomes(headers: DataFrame, fresh_headers: DataFrame) -> DataFrame:
    """Compute the ``summarize_search_outcomes`` result from all page headers and the accepted subset."""
    accepted = fresh_headers.selectExpr("response_id", "true as accepted")
    unread_page = F.when(
        F.expr(f"{_IS_VISITED} and accepted is null"),
        F.struct("result_start", "failed", "first_date"),
    )
    searches = (
        headers.join(accepted, "response_id", "left")
        .groupBy(*SEARCH)
        .agg(
            F.count("*").cast("int").alias("pages_landed"),
            F.count("accepted").cast("int").alias("pages_accepted"),
            F.max("claimed_total").alias("total"),
            F.min(unread_page).alias("next"),
        )
        .withColumn("stop_start", F.col("pages_accepted") * PAGE_SIZE)
    )
    stop_reason = (
        F.when(F.col("total") <= F.col("stop_start"), "complete")
        .when(~F.col("next.result_start").eqNullSafe(F.col("stop_start")), "missing")
        .when(F.col("next.failed"), "error")
        .when(F.col("total").isNull(), "no_total")
        .when(F.col("next.first_date").isNull(), "no_date")
        .otherwise("cutoff")
    )
    return searches.select(
        *SEARCH,
        "pages_landed",
        "pages_accepted",
        "stop_start",
        stop_reason.alias("stop_reason"),
    )
