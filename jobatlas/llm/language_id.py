"""Hierarchical language identification: predict the family first, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs). The classifier for two
related languages is trained on only those two, so its weights focus on the features that distinguish them.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.constants import collection_literal
from jobatlas.llm.batches import arrow_map
from jobatlas.llm.frames import with_struct_fields
from jobatlas.operators import skew
from jobatlas.sources.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "uralic": "et fi hu",
    "turkic": "az kk tr uz",
    "semitic": "am ar he mt",
    "indo-aryan": "bn hi mr ne ur",
    "austronesian": "id ms tl",
}

FEATURE_BITS = 15
MAX_NGRAM_LENGTH = 4

# Caps the model size at 256 MB, since every executor holds a copy.
MAX_CLASSIFIERS = 2048

# Slope of the sigmoid that converts a margin to a score. A margin of 1 scores 0.95.
MARGIN_SLOPE = 3.0

PREDICTION_TYPE = pa.struct(
    {"family_pred": pa.string(), "lang_pred": pa.string(), "score": pa.float64()}
)


class OneVsOneClassifier(NamedTuple):
    """One-vs-one SVMs with a row of ``weights`` per pair of ``classes``. A positive margin favours the first class."""

    classes: list[str]
    weights: np.ndarray

    def winner(self, features: tuple[np.ndarray, np.ndarray]) -> tuple[str, float]:
        """Return the most-voted class, scored by its minimum margin. Break ties by total margin, then class order."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        indices, values = features
        margins = np.zeros((len(self.classes),) * 2)
        margins[np.triu_indices(len(self.classes), 1)] = (
            self.weights[:, indices] @ values
        )
        margins -= margins.T
        best_idx = np.lexsort((-margins.sum(axis=1), -(margins > 0).sum(axis=1)))[0]
        return self.classes[best_idx], 1 / (
            1 + np.exp(-MARGIN_SLOPE * np.delete(margins[best_idx], best_idx).min())
        )


class LanguageModel(NamedTuple):
    families: OneVsOneClassifier
    languages: dict[str, OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str, str, float]:
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0
        features = extract_ngram_features(text)
        family, family_score = self.families.winner(features)
        language, language_score = self.languages[family].winner(features)
        return family, language, family_score * language_score


def train_language_model(
    labelled_df: DataFrame,
    texts_per_class: int = 1000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, fitting each pairwise classifier in its own task.

    Each language and family contributes up to about ``texts_per_class`` distinct texts, selected by
    smallest hash, so the sample is bounded and independent of row order. Rows with a null language or
    no letters are ignored; if no rows remain, the model predicts 'und'.
    """
    valid_df = labelled_df.select(
        "lang", F.make_valid_utf8("text").alias("text")
    ).dropna()
    valid_df = valid_df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "hash", F.xxhash64("text")
    )
    hashes = materialize(valid_df.drop("text"))
    text_counts = dict(
        hashes.groupBy("lang")
        .agg(F.approx_count_distinct("hash"))
        .limit(MAX_CLASSIFIERS + 2)
        .collect()
    )

    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages.split()
    }
    languages_by_family: dict[str, list[str]] = {}
    for language in sorted(text_counts):
        languages_by_family.setdefault(
            family_by_language.get(language, language), []
        ).append(language)
    class_maps = [
        languages_by_family,
        *(
            {language: [language] for language in languages}
            for languages in languages_by_family.values()
        ),
    ]
    if (
        sum(len(class_map) * (len(class_map) - 1) // 2 for class_map in class_maps)
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"These languages need over {MAX_CLASSIFIERS} machines; sort them into more even families."
        )

    class_pairs = [
        pair
        for class_map in class_maps
        for pair in itertools.combinations(class_map.values(), 2)
    ]
    sampled_hashes = materialize(
        _select_smallest_hashes(hashes, text_counts, texts_per_class)
    )
    sample_df = valid_df.join(
        F.broadcast(sampled_hashes), ["lang", "hash"]
    ).dropDuplicates(["lang", "hash"])
    weights = iter(_train_classifiers(sample_df, class_pairs, texts_per_class))
    family_classifier, *language_classifiers = [
        OneVsOneClassifier(
            list(class_map),
            np.array([next(weights) for _ in itertools.combinations(class_map, 2)]),
        )
        for class_map in class_maps
    ]
    return LanguageModel(
        family_classifier, dict(zip(languages_by_family, language_classifiers))
    )


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``family_pred``, ``lang_pred`` and a ``score`` from 0 to 1, predicted from the full ``text`` alone.

    Text that is null or has no letters gets 'und' and a score of 0. Ties go to the class that sorts first.
    No shuffle is required. All rows are preserved, including duplicates, and empty input gives an empty
    result. Existing columns are preserved unless an output column has the same name.
    """
    return with_struct_fields(
        documents, arrow_map(model.predict, PREDICTION_TYPE)(F.make_valid_utf8("text"))
    )


def extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed byte n-grams as a sparse unit vector: indices and square roots of relative frequencies."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    ngrams = data
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        counts += np.bincount(
            (ngrams * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS),
            minlength=len(counts),
        )
        ngrams = (ngrams[:-1] << 8) | data[length:]
    indices = np.flatnonzero(counts > 0)
    nonzero_counts = counts[indices]
    return indices.astype(np.int32), np.sqrt(
        nonzero_counts / nonzero_counts.sum()
    ).astype(np.float32)


def fit_svm(
    examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], cost: float = 4.0
) -> np.ndarray:
    """Fit a linear SVM with hinge loss and return its weights. Examples must have unit norm.

    See Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (2008).
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    max_step = cost
    while max_step > 0.05:
        max_step = 0.0
        for index in rng.permutation(len(examples)):
            (indices, values), label = examples[index], labels[index]
            neg_gradient = 1 - label * float(weights[indices] @ values)
            if step := min(max(duals[index] + neg_gradient, 0.0), cost) - duals[index]:
                duals[index] += step
                weights[indices] += step * label * values
                max_step = max(max_step, abs(step))
    return weights


def _select_smallest_hashes(
    hashes: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` smallest distinct hashes per language, with their rank in ``place``.

    Hashes are uniform, so a cutoff based on each language's count leaves only about twice that many to rank.
    """
    fractions = collection_literal(
        {language: (2 * sample_size + 20) / n for language, n in text_counts.items()},
        "map<string, double>",
    )
    candidates = hashes.filter(
        F.col("hash") / 2.0**64 + 0.5 <= fractions[F.col("lang")]
    )
    return skew.top_k_per_group(candidates.distinct(), ["lang"], ["hash"], sample_size)


def _train_classifiers(
    sample_df: DataFrame, class_pairs: list[tuple], texts_per_class: int
) -> list[np.ndarray]:
    """Return SVM weights for each class pair. A class is a list of languages that split its text quota equally."""
    if not class_pairs:
        return []
    assignments = [
        {
            "machine": classifier_id,
            "lang": language,
            "sign": label,
            "quota": -(-texts_per_class // len(languages)),
        }
        for classifier_id, class_pair in enumerate(class_pairs)
        for label, languages in zip((1, -1), class_pair)
        for language in languages
    ]
    weights_df = (
        sample_df.join(
            F.broadcast(
                sample_df.sparkSession.createDataFrame(
                    pa.Table.from_pylist(assignments)
                )
            ),
            "lang",
        )
        .filter("place <= quota")
        .repartition(len(class_pairs), "machine")
        .groupBy("machine")
        .applyInArrow(_train_classifier, "machine long, weights binary")
    )
    return [
        np.frombuffer(weights, np.float32)
        for _, weights in sorted(weights_df.collect())
    ]


def _train_classifier(rows: pa.Table) -> pa.Table:
    """Train one SVM on the full texts plus a snippet from the middle of each, as short texts are harder to classify."""
    rows = rows.sort_by([("hash", "ascending"), ("lang", "ascending")])
    texts = rows["text"].to_pylist()
    snippets = [
        " ".join(words[len(words) // 2 :][:6]) for words in map(str.split, texts)
    ]
    weights = fit_svm(
        [extract_ngram_features(text) for text in texts + snippets],
        rows["sign"].to_pylist() * 2,
    )
    return pa.table({"machine": rows["machine"][:1], "weights": [weights.tobytes()]})
