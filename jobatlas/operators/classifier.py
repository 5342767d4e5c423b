"""A bag-of-tokens logistic regression classifier shared by all ML jobs.

Feature hashing bounds the model size regardless of the number or length of tokens. Most features are
uninformative, so a single aggregation selects those associated with the label. After feature selection,
many examples are identical and can be merged, so MLlib iterates over far fewer and shorter rows.
The model is a small table of weights, so inference is a join and a sum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.functions.constants import collection_literal
from jobatlas.sources.scratch import materialize

# These limit the model size, and therefore all data that is broadcast or aggregated on a single node.
N_FEATURES = 1 << 18
MAX_LABELS = 50

# Every iteration runs a job over all partitions, so each should be large enough to justify the task overhead.
EXAMPLES_PER_TASK = 25_000

# Constant feature added to every row. Its weights are the intercepts.
BIAS = -1

# Weights are quantized to this step so that sums are exact and predictions are deterministic.
_WEIGHT_STEP = 2.0**-20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. ``sparsity`` is the L1 ratio of ``penalty``; ``min_evidence`` is a feature's minimum G statistic."""

    penalty: float
    sparsity: float = 0.0
    min_evidence: float = 0.0
    max_iterations: int = 50
    tolerance: float = 1e-4
    n_features: int = N_FEATURES


@dataclass(frozen=True)
class Model:
    """A fitted classifier. ``table`` has one row per ``feature``, with ``weights`` holding one coefficient per label."""

    labels: list[str]
    n_features: int
    table: DataFrame

    def save(self, path: str) -> None:
        metadata = {
            "labels": collection_literal(self.labels, "array<string>"),
            "n_features": F.lit(self.n_features),
        }
        self.table.withColumns(metadata).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        schema = "labels array<string>, n_features int, feature bigint, weights array<double>"
        saved = spark.read.schema(schema).parquet(path)
        return cls(*saved.first()[:2], saved.select("feature", "weights"))


def fit(examples: DataFrame, config: TrainingConfig) -> Model | None:
    """Train a model to predict the string ``label`` from an array of distinct ``tokens``. Return None for empty input.

    Each row has a unique ``example_id`` and a ``weight`` giving the number of examples it represents.
    """
    label_totals = dict(
        sorted(examples.groupBy("label").agg(F.sum("weight")).head(MAX_LABELS + 1))
    )
    if not label_totals:
        return None
    if len(label_totals) > MAX_LABELS:
        raise ValueError(f"The examples have more than {MAX_LABELS} different labels.")
    labels = list(label_totals)
    label_index = (
        F.array_position(collection_literal(labels, "array<string>"), F.col("label"))
        - 1
    )
    features = _explode_features(
        examples.withColumn("label", label_index), config.n_features
    )
    selected_features = _select_informative_features(
        features, list(label_totals.values()), config.min_evidence
    )
    merged_examples = materialize(
        features.join(F.broadcast(selected_features), "feature", "left_semi")
        .groupBy("example_id", "label", "weight")
        .agg(
            F.sort_array(F.collect_list("feature")).cast("array<string>").alias("used")
        )
        .groupBy("used", "label")
        .agg(F.sum("weight").alias("weight"))
    )
    return Model(
        labels,
        config.n_features,
        _fit_regression(merged_examples, config, sum(label_totals.values())),
    )


def with_predictions(df: DataFrame, model: Model | None) -> DataFrame:
    """Replace ``tokens`` with the ``predicted`` label, its ``confidence`` and a map of class probabilities (``chances``).

    Rows that match on all other columns must be exact duplicates, and are collapsed into one row. If ``model``
    is None, the three new columns are null.
    """
    key_cols = [name for name in df.columns if name != "tokens"]
    if model is None:
        scored = (
            df.select(key_cols)
            .distinct()
            .withColumn("chances", F.lit(None).cast("array<double>"))
        )
    else:
        n_copies = F.count_if(F.col("feature") == BIAS)
        margins = F.array(
            *(F.sum(F.col("weights")[i]) / n_copies for i in range(len(model.labels)))
        )
        weighted = _explode_features(df, model.n_features).join(
            F.broadcast(model.table), "feature"
        )
        softmax = "transform(margins, own -> 1 / aggregate(margins, 0D, (total, other) -> total + exp(other - own)))"
        scored = (
            weighted.groupBy(key_cols)
            .agg(margins.alias("margins"))
            .withColumn("chances", F.expr(softmax))
        )
    labels = collection_literal(model.labels if model else [], "array<string>")
    max_prob = F.array_max("chances")
    return scored.select(
        *key_cols,
        F.get(labels, F.array_position("chances", max_prob).cast("int") - 1).alias(
            "predicted"
        ),
        max_prob.alias("confidence"),
        F.map_from_arrays(labels, "chances").alias("chances"),
    )


def _explode_features(df: DataFrame, n_features: int) -> DataFrame:
    """Explode ``tokens`` into one row per token with its hashed ``feature``, plus one ``BIAS`` row per input row."""
    token = F.col("tokens")
    feature = F.when(token.isNull(), BIAS).otherwise(
        F.pmod(F.xxhash64(token), F.lit(n_features))
    )
    return df.withColumn(
        "tokens", F.explode_outer(F.array_append(token, None))
    ).withColumn("feature", feature)


def _select_informative_features(
    features: DataFrame, label_totals: list[int], min_g_statistic: float
) -> DataFrame:
    """Select ``BIAS`` and the features whose label distribution differs from the overall one, using a G-test."""

    def compute_g_term(label_index: int, total: int) -> Column:
        observed = F.sum(F.when(F.col("label") == label_index, F.col("weight")))
        expected = F.sum("weight") * (total / sum(label_totals))
        return F.coalesce(2 * observed * F.log(observed / expected), F.lit(0.0))

    g_statistic = sum(
        compute_g_term(*indexed_total) for indexed_total in enumerate(label_totals)
    )
    feature_scores = features.groupBy("feature").agg(
        F.abs(g_statistic).alias("evidence")
    )
    return feature_scores.filter(
        (F.col("evidence") >= min_g_statistic) | (F.col("feature") == BIAS)
    )


def _fit_regression(
    examples: DataFrame, config: TrainingConfig, total_weight: int
) -> DataFrame:
    """Fit the regression and return its ``Model.table``."""
    # Index only the features in use to keep MLlib's vectors short. vocabSize is large enough to retain them all.
    vectorizer = CountVectorizer(
        inputCol="used", outputCol="features", vocabSize=config.n_features + 1
    ).fit(examples)
    regression = LogisticRegression(
        weightCol="weight",
        family="multinomial",
        standardization=False,
        regParam=config.penalty / total_weight,
        elasticNetParam=config.sparsity,
        maxIter=config.max_iterations,
        tol=config.tolerance,
    )
    # Repartition and sort so floating-point sums do not depend on the input row order.
    n_partitions = examples.count() // EXAMPLES_PER_TASK + 1
    sorted_examples = examples.repartition(n_partitions, "used").sortWithinPartitions(
        "used", "label"
    )
    fitted = regression.fit(vectorizer.transform(sorted_examples))

    feature_ids = list(map(int, vectorizer.vocabulary))
    weights = fitted.coefficientMatrix.toArray().T.copy()
    weights[feature_ids.index(BIAS)] += fitted.interceptVector.toArray()
    # With a single label, MLlib returns an infinite intercept; any finite value gives the same prediction.
    weights = np.round(np.nan_to_num(weights, posinf=0.0) / _WEIGHT_STEP) * _WEIGHT_STEP
    return examples.sparkSession.createDataFrame(
        pa.table({"feature": feature_ids, "weights": weights.tolist()})
    )
