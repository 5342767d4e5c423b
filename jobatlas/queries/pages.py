"""Queries on posting pages and the posting labels derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobatlas.functions.degrees import EXTENDED_KEYWORDS
from jobatlas.operators import enrichment, pages
from jobatlas.plans import enrich
from jobatlas.plans.workspace import Workspace
from jobatlas.sources.tables import read_posting_pages, read_table, read_tables

LABEL_COLUMNS = ("jobkey", "finished_processing", "degree_classification", "fetch_id")


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each fetched page to text, regardless of its encoding."""
    return pages.decode_pages(read_table(spark, data_dir, "posting_pages"))


def page_text_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's text nodes in document order, excluding scripts and styles."""
    return pages.extract_text_nodes(read_posting_pages(spark, data_dir))


def degree_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text nodes that mention a degree, as evidence for each page's label."""
    return pages.degree_evidence(read_posting_pages(spark, data_dir))


def top_evidence_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequently matched texts per keyword category, to help find false positives."""
    return pages.top_evidence_texts(read_posting_pages(spark, data_dir))


def classify_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree label for each fetched page."""
    return pages.classify_pages(read_posting_pages(spark, data_dir))


def page_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches where a URL's label changed."""
    return pages.detect_label_changes(read_posting_pages(spark, data_dir))


def pending_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that have not been labelled yet, with the URL to fetch."""
    return enrichment.filter_pending(read_table(spark, data_dir, "postings")).select(
        "jobkey", "jobtitle", "url", "post_date"
    )


def pending_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings that have not been labelled yet."""
    return enrichment.count_pending(read_table(spark, data_dir, "postings"))


def enrichment_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pending postings are ready to label and which still need their page fetched."""
    return enrichment.backlog(
        *read_tables(spark, data_dir, "postings", "posting_pages")
    )


def attach_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each pending posting to the page text that will be used to label it."""
    postings, posting_pages = read_tables(spark, data_dir, "postings", "posting_pages")
    return enrichment.with_first_page(
        enrichment.filter_pending(postings), posting_pages
    ).select("jobkey", "url", "fetch_id", "page_text")


def enrich_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every posting after one labelling pass."""
    workspace = Workspace.temporary(spark).start_from(
        read_table(spark, data_dir, "postings")
    )
    enrich.enrich(workspace, read_posting_pages(spark, data_dir))
    return workspace.postings.read().select(*LABEL_COLUMNS)


def update_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every posting after manual corrections, with the ID of any review applied."""
    workspace = Workspace.temporary(spark).start_from(
        read_table(spark, data_dir, "postings")
    )
    corrected = enrich.apply_reviews(
        workspace, read_table(spark, data_dir, "degree_reviews")
    )
    return (
        workspace.postings.read()
        .select("jobkey", "degree_classification", "finished_processing")
        .join(corrected.select("jobkey", "review_id", "changed"), "jobkey", "left")
        .fillna({"changed": False})
    )


def relabel_with_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stored labels would change with the extended keyword list."""
    postings = read_table(spark, data_dir, "postings")
    return enrichment.relabel(
        postings, read_posting_pages(spark, data_dir), EXTENDED_KEYWORDS
    )


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the keyword rule against manual reviews, with recall and precision."""
    return enrichment.build_confusion_matrix(
        read_table(spark, data_dir, "degree_reviews"),
        read_posting_pages(spark, data_dir),
    )
