"""Machine learning queries based on labelled data and job title text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobatlas.operators import job_titles, learned
from jobatlas.plans import models
from jobatlas.plans.workspace import Workspace
from jobatlas.sources.tables import read_posting_pages, read_table, read_tables


def title_relevance_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of a job title's relevance to a search title, and score the held-out examples."""
    labels = read_table(spark, data_dir, "title_labels")
    model = models.train_relevance_model(Workspace.temporary(spark), labels)
    held_out = learned.filter_labelled(labels).filter("held_out")
    return learned.with_relevance(held_out, model).select(
        "label_id", "title", "relevant", "score", "predicted"
    )


def relevant_postings_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each processed posting's relevance to every search title that returned it."""
    labels, postings = read_tables(spark, data_dir, "title_labels", "postings")
    return learned.score_postings(
        postings,
        models.load_or_train_relevance_model(Workspace.temporary(spark), labels),
    )


def degree_text_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on reviewed pages and predict the required degree for all pages."""
    reviews, pages = read_tables(spark, data_dir, "degree_reviews", "posting_pages")
    model = models.train_page_model(Workspace.temporary(spark), reviews, pages)
    return learned.predict_pages(read_posting_pages(spark, data_dir), model)


def unknown_degree_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the degree for postings labelled 'unknown', and for held-out postings as a comparison."""
    postings = read_table(spark, data_dir, "postings")
    return learned.estimate_degrees(
        postings, models.train_posting_model(Workspace.temporary(spark), postings)
    )


def occupation_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on manual labels and predict a broad occupation for each job title variant."""
    labels, postings = read_tables(spark, data_dir, "occupation_labels", "postings")
    return learned.estimate_occupations(
        postings, models.train_occupation_model(Workspace.temporary(spark), labels)
    )


def approx_frequent_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent job titles per degree label, with approximate counts."""
    return job_titles.frequent_job_titles(read_table(spark, data_dir, "postings"))


def job_title_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job title variant with its occupation and its family of similar roles."""
    return job_titles.job_title_families(read_table(spark, data_dir, "postings"))


def degree_demand_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degree requirements for each job title family."""
    return job_titles.demand_by_family(read_table(spark, data_dir, "postings"))
