"""Extract text, evidence and degree labels from posting pages.

Page bodies account for most of the data volume. Unless the text itself is the output, pages are parsed
in the scan stage so that only the small result is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.functions import degrees, markup
from jobatlas.functions.degrees import STANDARD_KEYWORDS, Keywords
from jobatlas.functions.text import normalize_text
from jobatlas.operators import skew
from jobatlas.sources.scratch import materialize


def landed(pages: DataFrame) -> DataFrame:
    """Return fetches with a non-null body, including empty bodies and error pages, regardless of status."""
    return pages.filter(F.col("html").isNotNull())


def decode_pages(pages: DataFrame) -> DataFrame:
    """Return the decoded text of each fetch, with its detected charset and size."""
    body = F.col("html")
    return (
        landed(skew.deduplicate_by_key(pages, "fetch_id"))
        .select(
            "fetch_id",
            markup.detect_charset(body).alias("charset"),
            markup.page_text(body).alias("page_text"),
            F.octet_length(body).alias("n_bytes"),
        )
        .withColumn("n_chars", F.length("page_text"))
    )


def extract_text_nodes(pages: DataFrame) -> DataFrame:
    """Return one row per text node of each fetch, numbered in document order."""
    nodes = F.posexplode(markup.text_nodes(markup.page_text(F.col("html"))))
    return landed(skew.deduplicate_by_key(pages, "fetch_id")).select(
        "fetch_id", nodes.alias("node_no", "node_text")
    )


def degree_evidence(
    pages: DataFrame, keywords: Keywords = STANDARD_KEYWORDS
) -> DataFrame:
    """Return one row per text node and degree type that it mentions."""
    return (
        _extract_mentions(pages, keywords)
        .select("fetch_id", "node_no", "kind", "node_text")
        .distinct()
    )


def top_evidence_texts(
    pages: DataFrame, k: int = 50, keywords: Keywords = STANDARD_KEYWORDS
) -> DataFrame:
    """Return the top ``k`` phrases mentioning each degree type, by URL count. Boilerplate tends to rank highest."""
    phrase_counts = (
        _extract_mentions(pages, keywords)
        .groupBy("kind", normalize_text(F.col("node_text")).alias("phrase"), "url")
        .agg(F.count_distinct("fetch_id").alias("n_pages"))
        .groupBy("kind", "phrase")
        .agg(F.count("*").alias("n_urls"), F.sum("n_pages").alias("n_pages"))
    )
    top_phrases = skew.top_k_per_group(
        phrase_counts, ["kind"], [F.desc("n_urls"), "phrase"], k
    )
    return top_phrases.select("kind", "place", "phrase", "n_urls", "n_pages")


def with_label(pages: DataFrame, keywords: Keywords = STANDARD_KEYWORDS) -> DataFrame:
    """Return every row that has a body, including duplicates, with ``html`` replaced by ``degree_classification``."""
    return (
        landed(pages)
        .withColumn(
            "evidence",
            degrees.extract_evidence_text(markup.page_text(F.col("html")), keywords),
        )
        .withColumn(
            "degree_classification", degrees.degree_label(F.col("evidence"), keywords)
        )
        .drop("html", "evidence")
    )


def classify_pages(
    pages: DataFrame, keywords: Keywords = STANDARD_KEYWORDS
) -> DataFrame:
    """Return the degree label of each fetch."""
    return (
        with_label(pages, keywords)
        .select("fetch_id", "url", "degree_classification")
        .distinct()
    )


def get_first_fetch_per_url(labelled: DataFrame) -> DataFrame:
    """Return each URL's first labelled fetch by ``fetch_id``, which remains the canonical fetch for that URL."""
    first_fetch = F.min(F.struct("fetch_id", "degree_classification")).alias("first")
    return labelled.groupBy("url").agg(first_fetch).select("url", "first.*")


def url_labels(
    pages: DataFrame, target_urls: DataFrame, keywords: Keywords = STANDARD_KEYWORDS
) -> DataFrame:
    """Return the first fetch and its label for each URL in ``target_urls``. Ignore any rows returned for other URLs.

    Scanning is much cheaper than parsing, so an initial pass finds the first fetches and few others are parsed.
    """
    first_fetches = (
        landed(skew.bloom_prefilter(pages, target_urls, "url"))
        .groupBy("url")
        .agg(F.min("fetch_id").alias("fetch_id"))
    )
    return get_first_fetch_per_url(
        with_label(skew.bloom_prefilter(pages, first_fetches, "fetch_id"), keywords)
    )


def detect_label_changes(
    pages: DataFrame, keywords: Keywords = STANDARD_KEYWORDS
) -> DataFrame:
    """Return fetches whose label differs from the previous fetch of the same URL, ordered by fetch time."""
    order_cols = ["fetched_at", "fetch_id"]
    labels = with_label(pages, keywords).select(
        "url", *order_cols, F.col("degree_classification").alias("label")
    )
    # The max over all preceding fetches is the previous fetch, so this is equivalent to lag().
    lagged = skew.with_preceding_aggregate(
        materialize(labels.distinct()),
        "previous",
        F.max,
        F.struct(*order_cols, "label"),
        ["url"],
        order_cols,
    )
    return lagged.filter(F.col("label") != F.col("previous.label")).select(
        "fetch_id",
        "url",
        "fetched_at",
        F.col("label").alias("new_label"),
        F.col("previous.fetch_id").alias("previous_fetch_id"),
        F.col("previous.label").alias("previous_label"),
    )


def _extract_mentions(pages: DataFrame, keywords: Keywords) -> DataFrame:
    """Extract degree mentions. Raw nodes are numbered first, so only those that may contain a keyword are decoded."""
    nodes = F.posexplode(markup.non_blank_nodes(markup.page_text(F.col("html"))))
    return (
        landed(pages)
        .select("fetch_id", "url", nodes.alias("node_no", "node"))
        .filter(degrees.may_contain_keyword(F.col("node"), keywords))
        .withColumn("node_text", markup.node_text(F.col("node")))
        .withColumn(
            "kind",
            F.explode(degrees.extract_degree_types(F.col("node_text"), keywords)),
        )
    )
