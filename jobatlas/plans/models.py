"""Train models, evaluate them on held-out examples and persist them in a workspace."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from jobatlas.operators import classifier, learned
from jobatlas.operators.classifier import Model, TrainingConfig
from jobatlas.plans.workspace import Workspace
from jobatlas.sources.scratch import materialize

log = logging.getLogger(__name__)

RELEVANCE = "title_relevance"
PAGE_DEGREE = "page_degree"
POSTING_DEGREE = "posting_degree"
OCCUPATION = "occupation"

_SCORES_SCHEMA = "n_held_out bigint, accuracy double, baseline_accuracy double"


def train_relevance_model(
    workspace: Workspace, title_labels: DataFrame
) -> Model | None:
    """Train a classifier that predicts whether a job title is relevant to a search title."""
    return _train(
        workspace,
        RELEVANCE,
        learned.build_relevance_examples(title_labels),
        learned.RELEVANCE_TRAINING,
    )


def load_or_train_relevance_model(
    workspace: Workspace, title_labels: DataFrame
) -> Model | None:
    """Load the saved relevance model, or train one if none exists."""
    return load_model(workspace, RELEVANCE) or train_relevance_model(
        workspace, title_labels
    )


def train_page_model(
    workspace: Workspace, reviews: DataFrame, pages: DataFrame
) -> Model | None:
    """Train a classifier that predicts the required degree from page text. The keyword rule is the baseline."""
    return _train(
        workspace,
        PAGE_DEGREE,
        learned.build_page_examples(reviews, pages),
        learned.PAGE_TRAINING,
    )


def train_posting_model(workspace: Workspace, postings: DataFrame) -> Model | None:
    """Train a classifier that predicts a posting's degree from its job title, company and search titles."""
    return _train(
        workspace,
        POSTING_DEGREE,
        learned.build_posting_examples(postings),
        learned.POSTING_TRAINING,
    )


def train_occupation_model(
    workspace: Workspace, occupation_labels: DataFrame
) -> Model | None:
    """Train a classifier that predicts the broad occupation category from a job title."""
    return _train(
        workspace,
        OCCUPATION,
        learned.build_occupation_examples(occupation_labels),
        learned.OCCUPATION_TRAINING,
    )


class ModelSpec(NamedTuple):
    """A model's training and inference functions, with the input tables for each."""

    train: Callable[..., Model | None]
    trained_on: tuple[str, ...]
    apply: Callable[[DataFrame, Model | None], DataFrame]
    applied_to: str


MODEL_SPECS = {
    RELEVANCE: ModelSpec(
        train_relevance_model, ("title_labels",), learned.score_postings, "postings"
    ),
    PAGE_DEGREE: ModelSpec(
        train_page_model,
        ("degree_reviews", "posting_pages"),
        learned.predict_pages,
        "posting_pages",
    ),
    POSTING_DEGREE: ModelSpec(
        train_posting_model, ("postings",), learned.estimate_degrees, "postings"
    ),
    OCCUPATION: ModelSpec(
        train_occupation_model,
        ("occupation_labels",),
        learned.estimate_occupations,
        "postings",
    ),
}


def load_model(workspace: Workspace, name: str) -> Model | None:
    path = workspace.folder(f"models/{name}").latest()
    return Model.load(workspace.spark, f"{path}/model") if path else None


def read_held_out_scores(workspace: Workspace, name: str) -> Row | None:
    """Return the saved model's ``accuracy`` on ``n_held_out`` examples, and ``baseline_accuracy`` if available."""
    path = workspace.folder(f"models/{name}").latest()
    return (
        workspace.spark.read.schema(_SCORES_SCHEMA).json(f"{path}/scores").first()
        if path
        else None
    )


def _train(
    workspace: Workspace, name: str, examples: DataFrame, config: TrainingConfig
) -> Model | None:
    baseline = (
        F.col("baseline")
        if "baseline" in examples.columns
        else F.lit(None).cast("string")
    )
    projected = examples.select(
        "tokens", "label", "weight", "held_out", baseline.alias("baseline")
    )
    examples = materialize(
        projected.withColumn("example_id", F.monotonically_increasing_id())
    )
    model = classifier.fit(examples.filter("not held_out"), config)
    if model is None:
        log.warning("There is no example to train the %s model on.", name)
        return None

    def weighted_accuracy(prediction_col: str) -> Column:
        return F.sum(
            (F.col(prediction_col) == F.col("label")).cast("int") * F.col("weight")
        ) / F.sum("weight")

    scores = classifier.with_predictions(examples.filter("held_out"), model).agg(
        F.coalesce(F.sum("weight"), F.lit(0)).alias("n_held_out"),
        weighted_accuracy("predicted").alias("accuracy"),
        weighted_accuracy("baseline").alias("baseline_accuracy"),
    )
    with workspace.folder(f"models/{name}").new_version() as path:
        model.save(f"{path}/model")
        scores.write.json(f"{path}/scores")
    log.info(
        "Trained the %s model: %s", name, read_held_out_scores(workspace, name).asDict()
    )
    return model
