"""Accept pages as if searches were merged sequentially, using fixed-point iteration.

In strict order, a search's watermark depends on what all earlier searches stored. The first iteration
computes every watermark assuming all pages are accepted, then re-evaluates the pages. Each later iteration
updates only the postings on pages whose acceptance changed, and the watermarks they affect. A search depends
only on earlier ones, so this converges to exactly the sequential result. The iteration count grows with the
longest chain of searches that affect each other's pages, not with the number of searches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.dates import STANDARD_DATES, DateFormats
from jobatlas.functions.text import distinct_values
from jobatlas.operators import merge, paging, skew
from jobatlas.operators.hits import get_accepted_hits
from jobatlas.operators.paging import SEARCH
from jobatlas.sources.scratch import IterationTable, materialize, scratch_scope

MARKED = ("title", "loc")


def fresh_pages_in_strict_order(
    pages: DataFrame, postings: DataFrame, dates: DateFormats = STANDARD_DATES
) -> DataFrame:
    """Return accepted pages like ``paging.fresh_pages``, with each search's sequential watermark in ``mark``."""
    spark = pages.sparkSession
    # Watermarks never decrease, so no page outside these candidates can be accepted.
    candidates = materialize(paging.fresh_pages(pages, postings, dates))
    hits = materialize(
        get_accepted_hits(pages, candidates, ["jobkey", "post_date"], dates).drop(
            "fetched_at", "cutoff"
        )
    )
    job_keys = hits.select("jobkey").distinct()
    existing = materialize(
        postings.select("jobkey", "post_date", *merge.LISTS).join(
            job_keys, "jobkey", "left_semi"
        )
    )

    status_table = IterationTable(spark)
    listings_table = IterationTable(spark)
    page_status = candidates.selectExpr("*", "mark as stored_mark", "true as accepted")
    deltas = listings_table.append(_listings(hits, existing, F.lit(1)))
    while not deltas.isEmpty():
        with scratch_scope(spark):
            page_status = status_table.replace(
                _reevaluate_pages(page_status, listings_table.read(), deltas)
            )
        if page_status.filter("revised").isEmpty():
            break
        deltas = listings_table.append(
            _compute_listing_deltas(page_status, hits, existing)
        )
    return page_status.filter("accepted").select(candidates.columns)


def _listings(hits: DataFrame, existing: DataFrame, sign: Column) -> DataFrame:
    """Count the postings (``n``) per ``date`` that each ``search`` is the first to list under a title and location.

    Hits are merged separately per ``sign``, and the counts for -1 are subtracted from those for 1.
    """

    def explode_provenance(array_col: str, field: str, searches: Column) -> Column:
        """Explode a provenance array, pairing each value with its source search (null for stored values)."""
        stored_values = F.coalesce(distinct_values(array_col), F.array())
        return F.inline(
            F.arrays_zip(F.concat(searches[field], stored_values), searches)
        ).alias(field, f"{field}_search")

    # A posting has few titles, so looking up the first search for each is worth the cost.
    first_search_per_title = F.transform(
        F.array_distinct("searches.title"),
        lambda title: F.element_at(
            "searches", F.array_position("searches.title", title).cast("int")
        ),
    )
    search = F.greatest("title_search", "loc_search")
    date = F.coalesce("post_date", "hit.post_date")
    signed_hits = hits.withColumn("sign", sign).withColumn(
        "jobkey", F.struct("jobkey", "sign")
    )
    return (
        merge.aggregate_hits_by_posting(signed_hits, ["post_date"])
        .select("jobkey.*", "hit", "searches")
        .join(existing, "jobkey", "left")
        .select(
            "*", explode_provenance("search_title", "title", first_search_per_title)
        )
        .select("*", explode_provenance("search_location", "loc", F.col("searches")))
        .groupBy(*MARKED, search.alias("search"), date.alias("date"))
        .agg(F.sum("sign").alias("n"))
        .filter("search is not null and n != 0")
    )


def _compute_listing_deltas(
    page_status: DataFrame, hits: DataFrame, existing: DataFrame
) -> DataFrame:
    """Compute listing count deltas for pages whose acceptance changed, skipping most unaffected postings."""
    revised_hits = skew.bloom_prefilter(
        hits, page_status.filter("revised"), "response_id"
    )
    affected_hits = skew.bloom_prefilter(hits, revised_hits, "jobkey")
    statuses = skew.prefilter_if_large(
        page_status, affected_hits, "response_id"
    ).select("response_id", "accepted", "revised")
    is_accepted = F.col("accepted")
    was_accepted = F.col("accepted") != F.col("revised")
    sign = F.explode(
        F.array_compact(F.array(F.when(is_accepted, 1), F.when(was_accepted, -1)))
    )
    return _listings(
        affected_hits.join(statuses, "response_id"),
        skew.prefilter_if_large(existing, revised_hits, "jobkey"),
        sign,
    )


def _sum_listing_deltas(listings: DataFrame) -> DataFrame:
    return (
        listings.groupBy(*MARKED, "search", "date")
        .agg(F.sum("n").alias("n"))
        .filter("n != 0")
    )


def _reevaluate_pages(
    page_status: DataFrame, listings: DataFrame, deltas: DataFrame
) -> DataFrame:
    """Recompute the watermarks affected by ``deltas`` and flag pages whose acceptance changes as ``revised``."""
    affected_pages = skew.bloom_prefilter(page_status, deltas, *MARKED).withColumn(
        "search", F.struct(*SEARCH)
    )
    timeline = affected_pages.unionByName(
        _sum_listing_deltas(skew.bloom_prefilter(listings, deltas, *MARKED)),
        allowMissingColumns=True,
    )
    # Nulls sort first, so a search's pages precede its own listings.
    return (
        skew.with_preceding_aggregate(
            timeline,
            "raised",
            F.max,
            F.col("date"),
            MARKED,
            ["search", "date", "result_start"],
        )
        .filter("response_id is not null")
        .withColumn("mark", F.greatest("stored_mark", "raised"))
        .select(page_status.columns)
        .withColumns(
            {
                "accepted": paging.is_fresh(),
                "revised": paging.is_fresh() != F.col("accepted"),
            }
        )
        .unionByName(
            skew.bloom_prefilter(
                page_status, deltas, *MARKED, how="left_anti"
            ).withColumn("revised", F.lit(False))
        )
    )
