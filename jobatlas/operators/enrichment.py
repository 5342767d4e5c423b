"""Enrich postings with degree labels from their fetched pages or from manual reviews.

One agency may post a large share of all jobs under a single URL, which skews the join key. Pages are
therefore reduced to one row per URL before being joined to postings, and joins on the URL are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.functions.degrees import STANDARD_KEYWORDS, Keywords
from jobatlas.functions.markup import page_text
from jobatlas.operators import skew
from jobatlas.operators.pages import classify_pages, landed, url_labels


def filter_pending(postings: DataFrame) -> DataFrame:
    return postings.filter(~F.col("finished_processing"))


def count_pending(postings: DataFrame) -> DataFrame:
    """Return a single row with the number of pending postings as ``backlog``."""
    return filter_pending(postings).agg(F.count("*").alias("backlog"))


def backlog(postings: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each pending posting with its page state: 'no_url', 'not_fetched', 'failed' or 'ready'."""
    fetches = pages.groupBy("url").agg(
        F.count_distinct("fetch_id").alias("n_fetches"),
        F.min(F.when(F.col("html").isNotNull(), F.col("fetch_id"))).alias("fetch_id"),
    )
    state = (
        F.when(F.col("url").isNull(), "no_url")
        .when(F.col("n_fetches").isNull(), "not_fetched")
        .when(F.col("fetch_id").isNull(), "failed")
        .otherwise("ready")
    )
    return _join_on_url(filter_pending(postings), fetches, "left").select(
        "jobkey",
        "url",
        F.coalesce("n_fetches", F.lit(0)).alias("n_fetches"),
        "fetch_id",
        state.alias("page_state"),
        count_pending(postings).scalar().alias("backlog"),
    )


def with_first_page(postings: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the ``fetch_id`` and ``page_text`` of the first successful fetch, dropping postings without one."""
    first_fetch = F.min_by(F.struct("fetch_id", "html"), "fetch_id").alias("first")
    first_pages = (
        landed(skew.bloom_prefilter(pages, postings, "url"))
        .groupBy("url")
        .agg(first_fetch)
    )
    page_texts = first_pages.select(
        "url", "first.fetch_id", page_text(F.col("first.html")).alias("page_text")
    )
    return _join_on_url(postings, page_texts)


def label_pending(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the pending postings whose URL is in ``labels``, labelled and marked as finished."""
    unlabelled = filter_pending(postings).drop("degree_classification")
    return _join_on_url(unlabelled, labels).withColumn(
        "finished_processing", F.lit(True)
    )


def relabel(postings: DataFrame, pages: DataFrame, keywords: Keywords) -> DataFrame:
    """Compare the stored label of each finished posting that has a page with the label derived from ``keywords``."""
    finished = postings.filter("finished_processing").withColumnRenamed(
        "degree_classification", "stored_label"
    )
    return _join_on_url(finished, url_labels(pages, finished, keywords)).select(
        "jobkey",
        "stored_label",
        F.col("degree_classification").alias("new_label"),
        (~F.col("stored_label").eqNullSafe(F.col("degree_classification"))).alias(
            "changed"
        ),
    )


def get_latest_reviews(reviews: DataFrame, key: str) -> DataFrame:
    """Return the latest review with a non-null degree for each ``key``."""
    latest = F.max(F.struct("reviewed_at", "review_id", "reviewed_degree")).alias(
        "latest"
    )
    labelled_reviews = reviews.filter(F.col("reviewed_degree").isNotNull())
    return (
        labelled_reviews.groupBy(key)
        .agg(latest)
        .select(key, "latest.review_id", "latest.reviewed_degree")
    )


def build_corrections(postings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return reviewed postings, marked as finished, with their reviewed label, ``review_id`` and ``changed`` flag."""
    is_unchanged = F.col("finished_processing") & F.col(
        "degree_classification"
    ).eqNullSafe(F.col("reviewed_degree"))
    return (
        postings.join(get_latest_reviews(reviews, "jobkey"), "jobkey")
        .withColumn("changed", ~is_unchanged)
        .withColumns(
            {
                "degree_classification": F.col("reviewed_degree"),
                "finished_processing": F.lit(True),
            }
        )
        .drop("reviewed_degree")
    )


def build_confusion_matrix(
    reviews: DataFrame, pages: DataFrame, keywords: Keywords = STANDARD_KEYWORDS
) -> DataFrame:
    """Count reviewed pages by reviewed and keyword label. On the diagonal, the shares are recall and precision."""
    labels = classify_pages(skew.bloom_prefilter(pages, reviews, "fetch_id"), keywords)
    counts = (
        labels.join(get_latest_reviews(reviews, "fetch_id"), "fetch_id")
        .groupBy("reviewed_degree", F.col("degree_classification").alias("rule_label"))
        .agg(F.count("*").alias("n_pages"))
    )
    partition_keys = {
        "share_of_reviewed": "reviewed_degree",
        "share_of_rule": "rule_label",
    }
    return counts.withColumns(
        {
            name: F.col("n_pages") / F.sum("n_pages").over(Window.partitionBy(key))
            for name, key in partition_keys.items()
        }
    )


def _join_on_url(
    postings: DataFrame, url_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    return skew.salted_join(
        postings.drop("fetch_id"), url_lookup, ["url"], ["jobkey"], how
    )
