"""Test the held-out accuracy of language identification. The toy languages are synthetic."""

import random
import zlib
from statistics import mean

import numpy as np

from jobatlas.llm import language_id, queries
from jobatlas.llm.language_id import train_language_model, with_language
from tests.compare import load
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, documents

# The first three languages differ by only one syllable.
SYLLABLES = {
    "es": "la ro mi ta ción",
    "pt": "la ro mi ta ção",
    "it": "la ro mi ta zione",
    "de": "sch ung ber kei tz",
    "xx": "ку ша ни до ям",
}


def generate_text(lang, n_words, seed):
    rng = random.Random(f"{lang} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


def test_held_out_accuracy_on_sample_documents(spark, dirty_dir):
    docs_by_id = {row["doc_id"]: row for row in load(dirty_dir, "documents")}
    predictions = queries.document_languages(spark, dirty_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(docs_by_id)
    for row in predictions:
        assert (
            row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
            and 0 <= row.score <= 1
        )
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, docs_by_id[row.doc_id]["text"] or ""))
        )
    eval_rows = [
        row
        for row in predictions
        if row.held_out and row.lang_pred != "und" and docs_by_id[row.doc_id]["lang"]
    ]
    assert (
        mean(row.lang_pred == docs_by_id[row.doc_id]["lang"] for row in eval_rows)
        > 0.98
    )


def test_distinguishes_similar_languages_within_family(spark, hot_keys):
    rows = [
        document(None, generate_text(lang, 20, i), lang)
        for lang in SYLLABLES
        for i in range(60)
    ]
    rows += [
        document(1, "123", "digits"),
        document(2, None, "nothing"),
        document(3, "words", None),
    ]
    model = train_language_model(documents(spark, rows), texts_per_class=30)
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {
        "germanic": ["de"],
        "romance": ["es", "it", "pt"],
        "xx": ["xx"],
    }
    assert len(model.families.weights) == len(model.languages["romance"].weights) == 3
    assert all(
        model.predict(generate_text(lang, 20, -i))[1] == lang
        for lang in SYLLABLES
        for i in range(1, 30)
    )
    assert model.predict(
        f"{generate_text('de', 3000, 0)} {generate_text('pt', 100_000, 0)}"
    )[:2] == ("romance", "pt")

    retrained_model = train_language_model(
        documents(spark, rows[::-1] * 2), texts_per_class=30
    )
    assert np.array_equal(retrained_model.families.weights, model.families.weights)

    predictions = with_language(documents(spark, EDGE_CASE_DOCUMENTS), model).collect()
    assert [row.lang_pred == "und" for row in predictions] == [True] * 3 + [False] * (
        len(EDGE_CASE_DOCUMENTS) - 3
    )
    assert all(0 <= row.score <= 1 and row.row == "extra" for row in predictions)


def test_handles_single_language_and_empty_training_sets(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [document(1, "Hello", "en")])
    assert train_language_model(single_doc_df).predict("Hola") == (
        "germanic",
        "en",
        1.0,
    )
    empty_model = train_language_model(empty_df)
    assert with_language(single_doc_df, empty_model).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]
    assert with_language(empty_df, empty_model).isEmpty()


def test_svm_maximizes_margin():
    def make_unit_vector(*values):
        return np.arange(len(values)), np.float32(values) / np.linalg.norm(values)

    weights = language_id.fit_svm(
        [make_unit_vector(1, 0), make_unit_vector(0, 1), make_unit_vector(1, -1)],
        [1, -1, 1],
        cost=100,
    )
    assert np.allclose(weights[:2], [1, -1], atol=0.1)


def test_tie_resolves_to_first_class():
    classifier = language_id.OneVsOneClassifier(
        ["a", "b", "c"], np.zeros((3, 1 << language_id.FEATURE_BITS))
    )
    assert classifier.winner(language_id.extract_ngram_features("text")) == ("a", 0.5)
