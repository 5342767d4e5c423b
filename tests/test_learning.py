"""Tests for held-out model accuracy, behaviour without training data, and job title families."""

from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from jobatlas.defaults import KNOWN_DEGREES
from jobatlas.operators import job_titles, learned
from jobatlas.plans import models
from jobatlas.queries import learning
from jobatlas.sources.tables import read_table, read_tables
from tests.builders import fetch, posting, table
from tests.compare import load


def majority_class_share(labels) -> float:
    counts = Counter(labels)
    return max(counts.values()) / counts.total()


def verdicts(spark, *rows):
    columns = ("title", "jobtitle", "relevant", "held_out")
    return table(
        spark,
        "title_labels",
        [{"label_id": i, **dict(zip(columns, row))} for i, row in enumerate(rows)],
    )


def scores(spark, model, *jobtitles, title="cook"):
    pairs = table(
        spark,
        "title string, jobtitle string",
        [{"title": title, "jobtitle": text} for text in jobtitles],
    )
    by_jobtitle = {
        row.jobtitle: row.score
        for row in learned.with_relevance(pairs, model).collect()
    }
    return [by_jobtitle[text] for text in jobtitles]


@pytest.mark.parametrize("size, wanted", [("sf0.01", 0.7), ("sf0.1", 0.9)])
def test_relevance_accuracy(spark, data_root, size, wanted):
    rows = learning.title_relevance_model(spark, str(data_root / size)).collect()
    labels = [
        row
        for row in load(data_root / size, "title_labels")
        if None not in row.values()
    ]
    assert sorted(row.label_id for row in rows) == sorted(
        row["label_id"] for row in labels if row["held_out"]
    )
    accuracy = mean(row.predicted == row.relevant for row in rows)
    assert accuracy > max(wanted, majority_class_share(row.relevant for row in rows))


def test_learned_filter_matches_held_out_labels(spark, large_dir):
    rows = learning.relevant_postings_learned(spark, large_dir).collect()
    finished = [
        row for row in load(large_dir, "postings") if row["finished_processing"]
    ]
    assert len(rows) == sum(len(set(row["search_title"])) for row in finished)
    predicted = {(row.title, row.jobtitle): row.predicted for row in rows}
    held_out = [
        row
        for row in load(large_dir, "title_labels")
        if row["held_out"] and None not in row.values()
    ]
    pairs = [
        (predicted.get((row["title"], row["jobtitle"])), row["relevant"])
        for row in held_out
    ]
    assert (
        mean(
            prediction == label for prediction, label in pairs if prediction is not None
        )
        > 0.9
    )


def test_relevance_depends_on_search_title_and_ignores_held_out_rows(spark, workspace):
    training = [
        ("cook", "Chef", True, False),
        ("cook", "Pilot", False, False),
        ("fly", "Chef", False, False),
    ] * 3
    model = models.train_relevance_model(workspace, verdicts(spark, *training))
    chef, uppercase, pilot, unseen, missing = scores(
        spark, model, "Chef", " CHEF ", "Pilot", "Zookeeper", None
    )
    assert chef == uppercase > 0.5 > pilot and 0 < unseen < 1 and missing == 0
    assert scores(spark, model, "Chef", title="fly")[0] < 0.5

    retrained = models.train_relevance_model(
        workspace, verdicts(spark, *training, *[("cook", "Chef", False, True)] * 50)
    )
    assert scores(spark, retrained, "Chef") == pytest.approx([chef])
    assert models.read_held_out_scores(workspace, models.RELEVANCE)[:2] == (50, 0.0)

    saved = models.load_or_train_relevance_model(workspace, verdicts(spark))
    assert scores(spark, saved, "Chef") == pytest.approx([chef])


def test_relevance_model_handles_long_search_title(spark, workspace):
    title = "very long " * 30
    labels = verdicts(
        spark, *[(title, "Chef", True, False), (title, "Pilot", False, False)] * 20
    )
    chef, pilot = scores(
        spark,
        models.train_relevance_model(workspace, labels),
        "Chef",
        "Pilot",
        title=title,
    )
    assert chef > 0.9 and pilot < 0.1


@pytest.mark.parametrize(
    "answers, score", [((), 0.5), ((True,), 1.0), ((False, False), 0.0)]
)
def test_relevance_with_empty_or_single_class_training_data(
    spark, workspace, answers, score
):
    labels = verdicts(spark, *(("cook", "", relevant, False) for relevant in answers))
    assert scores(spark, models.train_relevance_model(workspace, labels), "Chef") == [
        score
    ]


@pytest.mark.parametrize("size, wanted", [("sf0.01", 0.65), ("sf0.1", 0.9)])
def test_page_model_beats_keyword_baseline(spark, data_root, workspace, size, wanted):
    reviews, pages = read_tables(
        spark, str(data_root / size), "degree_reviews", "posting_pages"
    )
    predictions = learned.predict_pages(
        pages, models.train_page_model(workspace, reviews, pages)
    ).collect()
    landed_ids = {
        row["fetch_id"]
        for row in load(data_root / size, "posting_pages")
        if row["html"] is not None
    }
    assert sorted(row.fetch_id for row in predictions) == sorted(landed_ids)
    assert all(0 < row.confidence <= 1 for row in predictions)

    predicted = {row.fetch_id: row.predicted_degree for row in predictions}
    held_out = reviews.filter("held_out and reviewed_degree is not null").collect()
    accuracy = mean(
        predicted[row.fetch_id] == row.reviewed_degree
        for row in held_out
        if row.fetch_id in landed_ids
    )
    reported = models.read_held_out_scores(workspace, models.PAGE_DEGREE)
    assert accuracy == pytest.approx(reported.accuracy)
    assert accuracy > max(wanted, reported.baseline_accuracy)


def test_pages_with_same_text_get_same_prediction(spark, workspace):
    examples = [("Doctorate needed", "phd"), ("No school needed", "unknown")] * 30
    reviews = [
        {"fetch_id": i, "reviewed_degree": label, "held_out": False}
        for i, (_, label) in enumerate(examples)
    ]
    markup_page = fetch(
        100, "a", '<p title="no school">DOCTORATE&#32;needed<script>no school</script>'
    )
    rows = [
        *(fetch(i, i, text) for i, (text, _) in enumerate(examples)),
        *[markup_page] * 7,
        fetch(101, "b", ""),
    ]
    pages = table(spark, "posting_pages", rows)
    model = models.train_page_model(
        workspace, table(spark, "degree_reviews", reviews), pages
    )
    predictions = {
        row.fetch_id: row[1:] for row in learned.predict_pages(pages, model).collect()
    }
    assert (
        predictions[100] == predictions[0]
        and predictions[0][0] == "phd"
        and predictions[1][0] == "unknown"
    )
    assert predictions[0][1] > 0.9 > predictions[101][1]


def test_predictions_are_null_without_training_data(spark, workspace):
    pages = table(
        spark,
        "posting_pages",
        [fetch(1, "a", ""), fetch(1, "a", ""), fetch(2, "a", None)],
    )
    model = models.train_page_model(
        workspace, table(spark, "degree_reviews", []), pages
    )
    assert learned.predict_pages(pages, model).collect() == [(1, None, None)]

    postings = table(
        spark,
        "postings",
        [posting("a", label="unknown"), posting("b", label="ms"), posting("c")],
    )
    estimates = learned.estimate_degrees(
        postings, models.train_posting_model(workspace, postings)
    )
    assert sorted(estimates.collect()) == [
        ("a", "unknown", None, None),
        ("b", "ms", None, None),
    ]


@pytest.mark.parametrize("size, margin", [("sf0.01", 0.0), ("sf0.1", 0.05)])
def test_posting_model_beats_majority_class_baseline(spark, data_root, size, margin):
    rows = learning.unknown_degree_estimate(spark, str(data_root / size)).collect()
    assert {row.predicted_degree for row in rows} <= set(KNOWN_DEGREES)
    held_out = [row for row in rows if row.stored_label != "unknown"]
    accuracy = mean(row.predicted_degree == row.stored_label for row in held_out)
    assert (
        accuracy > majority_class_share(row.stored_label for row in held_out) + margin
    )


@pytest.mark.parametrize(
    "name",
    [
        "title_relevance_model",
        "relevant_postings_learned",
        "degree_text_model",
        "unknown_degree_estimate",
    ],
)
def test_adversarial_rows_get_non_null_predictions(spark, hostile_dir, name):
    rows = getattr(learning, name)(spark, hostile_dir).collect()
    assert rows and all(None not in row[-2:] for row in rows)


def test_families_group_title_variants_and_similar_occupations(spark):
    cases = {
        "Data Scientist": (["ds"], 30),
        "Sr. DATA  scientist II (Remote), Payments": (["ds"], 1),
        "Data Scientist\nApply now": (["cook"], 1),
        "Predictive Modeller - Night Shift": (["DS"], 8),
        "Lead, Pastry Chef": (["cook", None], 40),
        "Pilot": ([], 40),
        " ": (["ds"], 1),
        None: (["ds"], 1),
    }
    rows = [
        posting(f"{text}{i}", titles=titles, jobtitle=text)
        for text, (titles, n) in cases.items()
        for i in range(n)
    ]
    assert {
        row[0]: row[1:]
        for row in job_titles.job_title_families(
            table(spark, "postings", rows)
        ).collect()
    } == {
        "Data Scientist": ("data scientist", "data scientist", 30),
        "Sr. DATA  scientist II (Remote), Payments": (
            "data scientist",
            "data scientist",
            1,
        ),
        "Data Scientist\nApply now": ("data scientist", "data scientist", 1),
        "Predictive Modeller - Night Shift": (
            "predictive modeller",
            "data scientist",
            8,
        ),
        "Lead, Pastry Chef": ("pastry chef", "pastry chef", 40),
        "Pilot": ("pilot", "pilot", 40),
        " ": (None, None, 1),
    }


def test_families_merge_long_titles_and_compare_full_search_profiles(spark):
    cases = {
        "head of global supply chain planning": (["a", "b", "c", "d"], 20),
        "deputy head of global supply chain planning now": ([], 1),
        "buyer": (["a", "b", "c", "d"], 5),
        "broker": (["a", "b", "c", "e"], 5),
        "pilot": (["z"], 60),
    }
    rows = [
        posting(f"{text}{i}", titles=titles, jobtitle=text)
        for text, (titles, n) in cases.items()
        for i in range(n)
    ]
    family = dict(
        job_titles.job_title_families(table(spark, "postings", rows))
        .select("jobtitle", "family")
        .collect()
    )
    assert list(map(family.get, cases)) == [
        *["head of global supply chain planning"] * 3,
        "broker",
        "pilot",
    ]


def load_held_out_occupations(data_dir, jobtitles):
    rows = [
        row
        for row in load(data_dir, "occupation_labels")
        if row["held_out"] and row["occupation"]
    ]
    return [
        (row["jobtitle"], row["occupation"])
        for row in rows
        if row["jobtitle"] in jobtitles
    ]


def test_estimated_occupations_match_held_out_labels(spark, large_dir):
    estimated = {
        row.jobtitle: row.occupation
        for row in learning.occupation_estimate(spark, large_dir).collect()
    }
    assert estimated.keys() == {
        row["jobtitle"] for row in load(large_dir, "postings")
    } - {None}
    assert (
        mean(
            estimated[text] == label
            for text, label in load_held_out_occupations(large_dir, estimated)
        )
        > 0.9
    )


def test_family_count_and_purity_on_sample_tables(spark, large_dir):
    family = {
        row.jobtitle: row.family
        for row in learning.job_title_families(spark, large_dir).collect()
    }
    assert family.keys() == {row["jobtitle"] for row in load(large_dir, "postings")} - {
        None
    }
    assert 8 <= len(set(family.values())) <= 20
    assert (
        family["Software Engineer"]
        == family["Sr. C++ Programmer"]
        != family["Data Analyst"]
    )
    label_counts = Counter(
        (family[text], label)
        for text, label in load_held_out_occupations(large_dir, family)
    )
    majority_counts = {name: n for (name, _), n in reversed(label_counts.most_common())}
    assert sum(majority_counts.values()) / label_counts.total() > 0.8


def test_demand_by_family_counts_each_labelled_posting_once(spark, hostile_dir):
    is_eligible = (
        F.col("jobtitle").rlike("[a-z]") & F.col("degree_classification").isNotNull()
    )
    expected = (
        read_table(spark, hostile_dir, "postings")
        .filter("finished_processing")
        .filter(is_eligible)
        .count()
    )
    rows = learning.degree_demand_by_family(spark, hostile_dir).collect()
    assert sum(row.n_postings for row in rows) == expected
    assert sum(row.share for row in rows) == pytest.approx(
        len({row.family for row in rows})
    )
