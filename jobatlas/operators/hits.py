"""Extract hits (the individual results on search pages) and derive posting statistics from them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.dates import STANDARD_DATES, DateFormats, epoch_seconds
from jobatlas.functions.geo import nan_to_null
from jobatlas.operators import skew
from jobatlas.operators.paging import SEARCH
from jobatlas.sources.scratch import materialize

# Distinct counts use HyperLogLog sketches of 2^14 registers, for a standard error below 1%.
SKETCH_PRECISION = 14

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def explode_hits(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``results`` into one row per hit, with its 0-based ``pos``, request columns and ``extra_cols``.

    Duplicate pages produce duplicate hits.
    """
    request_cols = ["response_id", *SEARCH, "result_start", "fetched_at", *extra_cols]
    return pages.select(
        *request_cols, F.posexplode("results").alias("pos", "hit")
    ).select(*request_cols, "pos", "hit.*")


def deduplicate_responses(pages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by ``response_id``. If ``fields`` is given, other hit fields are pruned from the scan and shuffle."""
    return (prune_hit_fields(pages, *fields) if fields else pages).dropDuplicates(
        ["response_id"]
    )


def flatten_results(pages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return the hits of each distinct response, with their 1-based ``search_rank``."""
    hits = explode_hits(deduplicate_responses(pages, fields))
    return hits.withColumn("search_rank", F.try_add("result_start", F.col("pos") + 1))


def prune_hit_fields(pages: DataFrame, *fields: str) -> DataFrame:
    """Keep only the given hit fields, since Spark does not prune them automatically across an explode."""
    return pages.withColumn(
        "results",
        F.arrays_zip(*(F.col("results")[name].alias(name) for name in fields)),
    )


def has_key() -> Column:
    return F.col("jobkey") != ""


def filter_valid_hits(
    hits: DataFrame, dates: DateFormats = STANDARD_DATES
) -> DataFrame:
    """Keep hits with a job key and a parseable date, converting ``post_date`` to epoch seconds."""
    # Exploding parses each date once, whereas a filter on a computed column would parse it again.
    parsed_date = F.explode(F.array(epoch_seconds(F.col("post_date"), dates)))
    return (
        hits.filter(has_key())
        .withColumn("post_date", parsed_date)
        .filter(F.col("post_date").isNotNull())
    )


def filter_invalid_hits(
    hits: DataFrame, dates: DateFormats = STANDARD_DATES
) -> DataFrame:
    """Return the hits that cannot be ingested, with the rejection ``reason``."""
    reason = F.when(
        has_key(),
        F.when(epoch_seconds(F.col("post_date"), dates).isNull(), "unreadable_date"),
    )
    return hits.withColumn("reason", reason.otherwise("no_jobkey")).filter(
        F.col("reason").isNotNull()
    )


def get_accepted_hits(
    pages: DataFrame,
    accepted: DataFrame,
    fields: Sequence[str] = (),
    dates: DateFormats = STANDARD_DATES,
) -> DataFrame:
    """Return the valid hits of ``accepted`` responses with their page's ``cutoff``. Prefiltering limits the shuffle."""
    accepted = materialize(accepted.select("response_id", "cutoff"))
    accepted_pages = deduplicate_responses(
        skew.prefilter_if_large(pages, accepted, "response_id"), fields
    ).join(accepted, "response_id")
    return filter_valid_hits(explode_hits(accepted_pages, "cutoff"), dates)


def summarize_date_strings(pages: DataFrame) -> DataFrame:
    """Return each distinct date string with its epoch seconds (null if unparseable) and hit count."""
    date_strings = (
        flatten_results(pages, ["post_date"])
        .select(F.col("post_date").alias("date_text"))
        .dropna()
    )
    return date_strings.groupBy("date_text").agg(
        epoch_seconds(F.col("date_text")).alias("epoch_seconds"),
        F.count("*").alias("n_hits"),
    )


def missed_postings(
    pages: DataFrame, accepted: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return the postings that have a valid hit but are neither stored nor on an accepted page."""
    responses = deduplicate_responses(pages, ["jobkey", "post_date"])
    flagged = responses.join(
        accepted.select("response_id", F.lit(True).alias("read")), "response_id", "left"
    )
    return (
        filter_valid_hits(flagged.select("response_id", "read", F.inline("results")))
        .groupBy("jobkey")
        .agg(
            F.count("*").alias("n_hits"),
            F.min("response_id").alias("first_response_id"),
            F.max("post_date").alias("post_date"),
            F.count("read").alias("n_read"),
        )
        .filter("n_read = 0")
        .drop("n_read")
        .join(postings, "jobkey", "left_anti")
    )


def sighting_history(pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Summarize the hits of each posting: first and last seen, counts, best rank and whether it is stored."""
    history = (
        flatten_results(pages, ["jobkey"])
        .filter(has_key())
        .groupBy("jobkey")
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("n_hits"),
            F.count_distinct("run_id").alias("n_runs"),
            F.count_distinct("loc").alias("n_locations"),
            F.min("search_rank").alias("best_rank"),
        )
    )
    stored = postings.select("jobkey", F.lit(True).alias("is_stored"))
    return history.join(stored, "jobkey", "left").fillna({"is_stored": False})


def find_stale_postings(pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the stored postings whose job title or coordinates differ from those of their latest hit."""
    compared_cols = ["jobtitle", "latitude", "longitude"]
    latest_hits = (
        explode_hits(prune_hit_fields(pages, "jobkey", *compared_cols))
        .groupBy("jobkey")
        .agg(
            F.max(F.struct("fetched_at", "response_id", "pos", *compared_cols)).alias(
                "latest"
            )
        )
    )

    def is_unchanged(name: str) -> Column:
        return nan_to_null(name).eqNullSafe(nan_to_null(f"latest.{name}"))

    return (
        postings.join(latest_hits, "jobkey")
        .select(
            "jobkey",
            "latest.response_id",
            F.col("jobtitle").alias("stored_jobtitle"),
            F.col("latest.jobtitle").alias("latest_jobtitle"),
            (~F.col("jobtitle").eqNullSafe(F.col("latest.jobtitle"))).alias(
                "title_changed"
            ),
            (~(is_unchanged("latitude") & is_unchanged("longitude"))).alias("moved"),
        )
        .filter("title_changed or moved")
    )


def get_first_unseen_hits(pages: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Return the first hit, in arrival order, for each job key that is not in ``known_keys``."""
    hits = explode_hits(prune_hit_fields(pages, "jobkey", "jobtitle", "url")).filter(
        has_key()
    )
    first_hit = F.min(
        F.struct("response_id", "pos", "title", "loc", "fetched_at", "jobtitle", "url")
    )
    return (
        hits.groupBy("jobkey")
        .agg(first_hit.alias("first"))
        .join(
            skew.prefilter_if_large(known_keys, hits, "jobkey"), "jobkey", "left_anti"
        )
        .select("jobkey", "first.*")
        .drop("pos")
    )


def approx_reach(pages: DataFrame) -> DataFrame:
    """Estimate distinct postings per title and location, and per title by merging the HyperLogLog sketches."""
    sketches = (
        explode_hits(prune_hit_fields(pages, "jobkey"))
        .filter(has_key())
        .groupBy("title", "loc")
        .agg(F.hll_sketch_agg("jobkey", SKETCH_PRECISION).alias("sketch"))
    )
    estimates = sketches.groupingSets(
        [("title", "loc"), ("title",)], "title", "loc"
    ).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_postings"))
    scope = F.when(F.col("loc").isNull(), "title").otherwise("location")
    return estimates.select(
        scope.alias("scope"), "title", "loc", "approx_postings"
    ).fillna({"loc": "(all)"})


def approx_discovery_delay(pages: DataFrame, postings: DataFrame) -> DataFrame:
    """Estimate per-title quantiles of the seconds from post date to first fetch, for postings not yet stored."""
    delays = (
        filter_valid_hits(explode_hits(prune_hit_fields(pages, "jobkey", "post_date")))
        .groupBy("title", "jobkey")
        .agg(
            (
                F.unix_seconds(F.min("fetched_at")) - F.min("post_date").cast("bigint")
            ).alias("delay")
        )
        .join(postings, "jobkey", "left_anti")
    )
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay", [percent / 100 for percent in percentiles], QUANTILE_ACCURACY
    )
    return delays.groupBy("title").agg(
        F.count("*").alias("n_postings"),
        *(quantiles[i].alias(f"p{percent}") for i, percent in enumerate(percentiles)),
    )
