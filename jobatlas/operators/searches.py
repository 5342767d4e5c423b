"""Build the search plan and report on search coverage, errors and health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.dates import STANDARD_DATES, DateFormats, hour_start
from jobatlas.operators import hits, skew
from jobatlas.operators.paging import SEARCH

# Default locations are hashed into this many buckets, and each run is replicated to every bucket.
NUM_PLAN_BUCKETS = 64


class SearchFailedError(RuntimeError):
    """Raised in strict mode when a search response contains an error."""


def build_search_plan(runs: DataFrame, default_locations: DataFrame) -> DataFrame:
    """Expand each run into one search per given location, or per default location if none are given."""
    explicit_searches = runs.select(
        "run_id", "title", F.posexplode("given_locations").alias("loc_ord", "loc")
    ).dropna()
    # Joining on the bucket distributes the work without broadcasting either side.
    replicated_runs = runs.filter(uses_default_locations()).select(
        "run_id",
        "title",
        F.explode(F.sequence(F.lit(0), F.lit(NUM_PLAN_BUCKETS - 1))).alias("share"),
    )
    bucketed_locations = default_locations.withColumn(
        "share", F.pmod(F.hash("loc_ord"), F.lit(NUM_PLAN_BUCKETS))
    )
    return (
        bucketed_locations.join(replicated_runs, "share")
        .select(*SEARCH)
        .unionByName(explicit_searches)
    )


def uses_default_locations() -> Column:
    return F.coalesce(F.array_size("given_locations"), F.lit(0)) == 0


def planned(df: DataFrame, plan: DataFrame | None, pages: DataFrame) -> DataFrame:
    """Keep the rows whose run, title and location are in ``plan``, or all rows if it is None.

    ``df`` is derived from ``pages``, which is used to detect hot keys.
    """
    if plan is None:
        return df
    keys = ["run_id", "title", "loc"]
    return skew.salted_join(
        df,
        plan.select(*keys).distinct(),
        keys,
        ["response_id"],
        "left_semi",
        counted_on=pages,
    )


def search_coverage(plan: DataFrame, *response_tables: DataFrame) -> DataFrame:
    """Reconcile the plan with landed responses, labelling each search 'landed', 'not_landed' or 'unplanned'."""
    search_keys = ["run_id", "title", "loc"]
    events = plan.select(*search_keys, F.lit(True).alias("planned"))
    for responses in response_tables:
        distinct_responses = responses.select(*search_keys, "response_id").distinct()
        events = events.unionByName(
            distinct_responses.select(*search_keys, F.lit(False).alias("planned"))
        )
    counts = events.groupBy(*search_keys).agg(
        F.count_if("planned").alias("n_planned"),
        F.count_if(~F.col("planned")).alias("n_responses"),
    )
    coverage = F.when(F.col("n_planned") == 0, "unplanned").when(
        F.col("n_responses") == 0, "not_landed"
    )
    return counts.withColumn("coverage", coverage.otherwise("landed"))


def failed(pages: DataFrame) -> DataFrame:
    """Return the responses with an error. An empty message also counts as an error."""
    return pages.filter(F.col("error_message").isNotNull())


def search_errors(pages: DataFrame, strict: bool = False) -> DataFrame:
    """Return each failed response with its request's number of ``attempts`` and whether the last one succeeded.

    In strict mode, raise ``SearchFailedError`` if an error was not recovered by a retry.
    """
    request_keys = [*SEARCH, "result_start"]
    responses = pages.select("response_id", *request_keys, "error_message").distinct()
    request_stats = responses.groupBy(*request_keys).agg(
        F.count("*").alias("attempts"),
        F.max_by(F.col("error_message").isNull(), "response_id").alias("recovered"),
    )
    errors = skew.salted_join(
        failed(responses),
        request_stats,
        request_keys,
        ["response_id"],
        counted_on=failed(pages),
    )
    if strict:
        fail_on_errors(errors.filter("not recovered"))
    return errors.select(
        "response_id",
        "run_id",
        "title",
        "loc",
        "result_start",
        "error_message",
        "attempts",
        "recovered",
    )


def fail_on_errors(pages: DataFrame) -> None:
    """Raise ``SearchFailedError`` with the message of the first failed response, if there is one."""
    error = (
        failed(pages)
        .select("response_id", "title", "loc", "error_message")
        .orderBy("response_id")
        .first()
    )
    if error:
        raise SearchFailedError(
            f"The search for {error.title!r} in {error.loc!r} failed: {error.error_message}"
        )


def get_rejected_records(
    pages: DataFrame, dates: DateFormats = STANDARD_DATES
) -> DataFrame:
    """Return failed responses and invalid hits, each with a ``reason`` and the offending value in ``detail``."""
    request_cols = ["response_id", *SEARCH, "result_start"]
    invalid_hits = hits.filter_invalid_hits(
        hits.explode_hits(hits.prune_hit_fields(pages, "jobkey", "post_date")), dates
    ).select(
        *request_cols, "pos", "jobkey", "reason", F.col("post_date").alias("detail")
    )
    failed_pages = failed(pages).select(
        *request_cols,
        F.lit("error_response").alias("reason"),
        F.col("error_message").alias("detail"),
    )
    return invalid_hits.unionByName(failed_pages, allowMissingColumns=True).distinct()


def aggregate_hourly_health(pages: DataFrame) -> DataFrame:
    """Count responses, errors, empty pages and hits per title and UTC hour, for batch or streaming input.

    No watermark is set, so each response is counted once in its event-time hour, however late it arrives.
    """
    responses = pages.select(
        "response_id",
        "title",
        hour_start(F.col("fetched_at")).alias("hour_start"),
        F.col("error_message").isNotNull().alias("failed"),
        # Take the array size from one small nested field so that the other hit fields can be pruned.
        F.coalesce(F.array_size("results.latitude"), F.lit(0)).alias("size"),
    ).dropDuplicates(["response_id"])
    return responses.groupBy("title", "hour_start").agg(
        F.count("*").alias("n_responses"),
        F.count_if("failed").alias("n_errors"),
        F.count_if(~F.col("failed") & (F.col("size") == 0)).alias("n_empty"),
        F.sum("size").alias("n_hits"),
    )


def page_waits(search_pages: DataFrame, posting_pages: DataFrame) -> DataFrame:
    """Compute the latency from each URL's first search hit to its first fetched body, for batch or streaming input.

    Aggregating the union of both inputs keeps only two timestamps per URL, whereas a join would
    buffer and pair every hit and every fetch.
    """
    seen = search_pages.select(
        F.explode("results.url").alias("url"), F.col("fetched_at").alias("seen")
    ).dropna()
    fetched = posting_pages.filter(F.col("html").isNotNull()).select(
        "url", F.col("fetched_at").alias("fetched")
    )
    return (
        seen.unionByName(fetched, allowMissingColumns=True)
        .groupBy("url")
        .agg(F.min("seen").alias("first_seen"), F.min("fetched").alias("first_page"))
        .filter(F.col("first_seen").isNotNull())
        .withColumn(
            "wait_seconds", F.unix_seconds("first_page") - F.unix_seconds("first_seen")
        )
    )
