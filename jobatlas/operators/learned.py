"""Training examples, features and predictions for the machine learning jobs.

Examples have ``tokens``, a string ``label``, a ``weight`` and a ``held_out`` flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas import defaults
from jobatlas.functions import markup
from jobatlas.functions.dates import SECONDS_PER_DAY
from jobatlas.functions.degrees import degree_label
from jobatlas.functions.text import ascii_lower, distinct_values, bigrams, words
from jobatlas.operators import selection, skew
from jobatlas.operators.classifier import Model, TrainingConfig, with_predictions
from jobatlas.operators.pages import landed

RELEVANCE_TRAINING = TrainingConfig(penalty=0.5)
OCCUPATION_TRAINING = TrainingConfig(penalty=1.0)

# Only a few phrases among hundreds of words determine a page's degree, so the weights should be sparse.
PAGE_TRAINING = TrainingConfig(penalty=1.0, sparsity=0.8, min_evidence=20.0)

# Posting fields are weak predictors of the degree, so strong regularization shrinks rare companies towards the mean.
POSTING_TRAINING = TrainingConfig(penalty=20.0, min_evidence=10.0)

HELD_OUT_DAYS = 14


def filter_labelled(title_labels: DataFrame) -> DataFrame:
    return title_labels.dropna(subset=["jobtitle", "relevant"])


def build_relevance_examples(title_labels: DataFrame) -> DataFrame:
    """Build examples from labelled titles. Conflicting labels are kept; duplicates become one weighted row."""
    return _with_relevance_tokens(
        filter_labelled(title_labels)
        .groupBy(
            "title",
            "jobtitle",
            F.col("relevant").cast("string").alias("label"),
            "held_out",
        )
        .agg(F.count("*").alias("weight"))
    )


def with_relevance(pairs: DataFrame, model: Model | None) -> DataFrame:
    """Add the relevance ``score`` of ``jobtitle`` to ``title``, and a ``predicted`` flag for scores of 0.5 or more.

    A null job title scores 0. Without a model, all other rows score 0.5.
    """
    probability = F.coalesce(
        F.col("chances")["true"], F.lit(0.5 if model is None else 0.0)
    )
    score = F.when(F.col("jobtitle").isNull(), 0.0).otherwise(probability)
    scored = with_predictions(_with_relevance_tokens(pairs), model).select(
        *pairs.columns, score.alias("score")
    )
    return scored.withColumn("predicted", F.col("score") >= 0.5)


def score_postings(postings: DataFrame, model: Model | None) -> DataFrame:
    """Score the relevance of each finished posting to each search title that found it."""
    title = F.explode(distinct_values("search_title")).alias("title")
    return with_relevance(
        selection.filter_finished(postings).select(title, "jobkey", "jobtitle"), model
    )


def filter_relevant(candidates: DataFrame, model: Model | None) -> DataFrame:
    """Return the distinct rows whose ``jobtitle`` is predicted to be relevant to their ``title``."""
    return (
        with_relevance(candidates, model).filter("predicted").select(candidates.columns)
    )


def build_occupation_examples(occupation_labels: DataFrame) -> DataFrame:
    """Build examples from job titles labelled with an occupation. Duplicates become one weighted row."""
    grouped_labels = occupation_labels.dropna().groupBy(
        "jobtitle", F.col("occupation").alias("label"), "held_out"
    )
    return _with_tokens(grouped_labels.agg(F.count("*").alias("weight")), "jobtitle")


def estimate_occupations(postings: DataFrame, model: Model | None) -> DataFrame:
    """Return each distinct ``jobtitle`` with its posting count, predicted ``occupation`` and ``confidence``."""
    title_counts = (
        postings.dropna(subset="jobtitle")
        .groupBy("jobtitle")
        .agg(F.count("*").alias("n_postings"))
    )
    return with_predictions(_with_tokens(title_counts, "jobtitle"), model).select(
        "jobtitle", "n_postings", F.col("predicted").alias("occupation"), "confidence"
    )


def build_page_examples(reviews: DataFrame, pages: DataFrame) -> DataFrame:
    """Build examples from completed reviews of fetched pages, with the keyword rule's label as ``baseline``."""
    review_labels = (
        reviews.filter(F.col("reviewed_degree").isNotNull())
        .groupBy("fetch_id", F.col("reviewed_degree").alias("label"), "held_out")
        .agg(F.count("*").alias("weight"))
    )
    reviewed_pages = landed(
        skew.bloom_prefilter(pages, reviews, "fetch_id")
    ).dropDuplicates(["fetch_id"])
    texts = _with_text(reviewed_pages.join(review_labels, "fetch_id"))
    return _with_tokens(
        texts.withColumn("baseline", degree_label(F.col("text"))), "text"
    )


def predict_pages(pages: DataFrame, model: Model | None) -> DataFrame:
    """Return the ``predicted_degree`` and ``confidence`` for each fetch."""
    tokens = _with_tokens(_with_text(landed(pages)), "text").select(
        "fetch_id", "tokens"
    )
    return with_predictions(tokens, model).select(
        "fetch_id", F.col("predicted").alias("predicted_degree"), "confidence"
    )


def build_posting_examples(postings: DataFrame) -> DataFrame:
    """Build examples from postings with a known degree. The newest are held out, as the model will score new ones."""
    labelled = _with_held_out(postings).filter(
        F.col("label").isin(*defaults.KNOWN_DEGREES)
    )
    return _with_posting_tokens(labelled).withColumn("weight", F.lit(1))


def estimate_degrees(postings: DataFrame, model: Model | None) -> DataFrame:
    """Predict the degree of postings labelled 'unknown' and, for comparison, of held-out postings."""
    label = F.col("label")
    to_score = _with_held_out(postings).filter(
        (label == "unknown") | (F.col("held_out") & label.isin(*defaults.KNOWN_DEGREES))
    )
    return with_predictions(
        _with_posting_tokens(to_score).select("jobkey", "label", "tokens"), model
    ).select(
        "jobkey",
        label.alias("stored_label"),
        F.col("predicted").alias("predicted_degree"),
        "confidence",
    )


def _with_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``tokens``: the distinct unigrams and bigrams, plus a bias token that is present even for empty text."""
    tokens = F.concat(F.array(F.lit("*")), "words", bigrams(F.col("words")))
    return (
        df.withColumn("words", words(F.col(text_col)))
        .withColumn("tokens", F.array_distinct(tokens))
        .drop("words")
    )


def _with_relevance_tokens(pairs: DataFrame) -> DataFrame:
    # Cross each token with the search title, since a word's relevance depends on the query.
    return _with_tokens(pairs, "jobtitle").withColumn(
        "tokens", _prefix_tokens(ascii_lower(F.col("title")), F.col("tokens"))
    )


def _with_posting_tokens(postings: DataFrame) -> DataFrame:
    company_tokens = _prefix_tokens(F.lit("company"), F.array("company"))
    search_tokens = _prefix_tokens(F.lit("search"), distinct_values("search_title"))
    return _with_tokens(postings, "jobtitle").withColumn(
        "tokens", F.concat("tokens", company_tokens, search_tokens)
    )


def _prefix_tokens(prefix: Column, tokens: Column) -> Column:
    return F.transform(tokens, lambda token: F.concat_ws("|", prefix, token))


def _with_text(pages: DataFrame) -> DataFrame:
    return pages.withColumn(
        "text", markup.join_node_text(markup.raw_nodes(markup.page_text(F.col("html"))))
    )


def _with_held_out(postings: DataFrame) -> DataFrame:
    age = postings.agg(F.max("post_date")).scalar() - F.col("post_date")
    return selection.filter_finished(postings).withColumns(
        {
            "label": F.col("degree_classification"),
            "held_out": age < HELD_OUT_DAYS * SECONDS_PER_DAY,
        }
    )
