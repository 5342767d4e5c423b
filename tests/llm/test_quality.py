"""Quality signals and cutoff calibration. The low-quality text here is deliberately synthetic."""

import math
import random
from statistics import mean

import pytest
from pyspark.sql import functions as F

from jobatlas.llm import quality, queries
from jobatlas.llm.quality import RiskLimits
from tests.builders import table
from tests.compare import assert_same_rows, load, explain_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    make_documents,
    prose,
    words,
)

BASE_COLUMNS = ["doc_id", *brute_force.quality_signals("")]


def labels(spark, doc_labels):
    return table(
        spark,
        "doc_id bigint, quality int",
        [{"doc_id": doc_id, "quality": label} for doc_id, label in doc_labels],
    )


def expected_signals(rows):
    return [
        {"doc_id": row["doc_id"], **brute_force.quality_signals(row["text"])}
        for row in rows
    ]


def make_text_with_symbols(n_symbols, seed):
    return " ".join(
        word + "#" * (i < n_symbols) for i, word in enumerate(words(100, seed))
    )


def test_sample_documents(spark, dirty_dir):
    verdicts = queries.quality_verdicts(spark, dirty_dir)
    assert "Python" not in explain_plan(verdicts)
    rows = collect_rows(verdicts)
    expected = expected_signals(load(dirty_dir, "documents"))
    assert_same_rows(
        [{name: row[name] for name in BASE_COLUMNS} for row in rows], expected
    )
    label_by_id = {row["doc_id"]: row["quality"] for row in load(dirty_dir, "labels")}
    assert (
        mean(
            row["kept"]
            for row in rows
            if label_by_id.get(row["doc_id"]) == 1 and not row["base_failed"]
        )
        > 0.98
    )
    assert (
        mean(row["kept"] for row in rows if label_by_id.get(row["doc_id"]) == 0) < 0.1
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)


def test_only_base_rules_apply_to_edge_cases_without_labels(spark):
    phrase = prose(15, 1)
    boundary_texts = [
        f"{phrase} {prose(70, 2)} {phrase}",
        f"{phrase} {prose(69, 2)} {phrase}",
        prose(19, 3),
        prose(20, 3),
    ]
    overlapping_texts = [
        "a " * 8,
        "a " * 9,
        "a b " * 50_000,
        "x\n \nx\n \nx \nx\r\nx",
        make_text_with_symbols(100, 4),
    ]
    rows = EDGE_CASE_DOCUMENTS + make_documents(boundary_texts + overlapping_texts)
    df = documents(spark, rows)
    evaluated_df = quality.evaluate_quality(df, labels(spark, [(None, 1), (0, None)]))
    actual = collect_rows(evaluated_df)
    assert_same_rows(
        [{name: row[name] for name in BASE_COLUMNS} for row in actual],
        expected_signals(rows),
    )
    assert all(
        row["kept"] != row["base_failed"] and row["a.b"] == row["row"] == "extra"
        for row in actual
    )
    assert [row["kept"] for row in actual if row["doc_id"] in range(4)] == [
        True,
        False,
        False,
        True,
    ]


def test_ngrams_differing_by_one_word_are_not_repeats(spark):
    # Use enough distinct last words that some collide with the one-byte hash of 'end'.
    prefix = prose(7, 1)
    rows = make_documents(
        f"{prefix} end {prefix} {last_word}"
        for last_word in ["end", *(f"é{i}" for i in range(1000))]
    )
    n_repeat_words = quality.signals(F.col("text"))["n_repeat_words"]
    assert documents(spark, rows).select("doc_id", n_repeat_words.alias("n")).filter(
        "n > 0"
    ).collect() == [(0, 16)]


def test_empty_table(spark):
    empty_df = documents(spark, [])
    filtered_df = quality.filter_by_quality(empty_df, labels(spark, [(1, 1)]))
    assert filtered_df.columns == empty_df.columns and filtered_df.isEmpty()


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (7, 7), (900, 20_000)]
    df = table(spark, "k bigint, n bigint", [{"k": k, "n": n} for k, n in cases])
    actual = [
        row[0]
        for row in df.select(
            quality.binomial_cdf(F.col("k"), F.col("n"), 0.05)
        ).collect()
    ]
    expected = [
        sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)) / 20**n
        for k, n in cases
    ]
    assert actual == pytest.approx(expected)


def test_false_rejection_rate_is_within_limit_per_stratum(spark, hot_keys):
    # Good 'code' has as many symbols as bad 'prose' and overlaps with bad code, so its false rejection limit is binding.
    rng = random.Random(0)
    symbol_ranges = {
        ("prose", 1): (0, 3),
        ("prose", 0): (20, 60),
        ("code", 1): (0, 60),
        ("code", 0): (30, 100),
    }
    groups = [
        group for group in symbol_ranges for _ in range(1200 if group[1] else 2400)
    ]
    rows = [
        document(
            i, make_text_with_symbols(rng.randint(*symbol_ranges[group]), i), group[0]
        )
        for i, group in enumerate(groups)
    ]
    # Duplicates of one good text count as one sample, too few to calibrate on, so the overall cutoffs apply to them.
    rows += [document(-i, prose(50, "copy"), "rare") for i in range(2, 400)]
    rows += [document(-1, make_text_with_symbols(99, 0), "rare")]
    doc_labels = [(i, label) for i, (_, label) in enumerate(groups) if i % 2] + [
        (-i, 1) for i in range(2, 400)
    ]
    df = documents(spark, rows)
    limits = RiskLimits(false_rejection=0.1)

    cutoffs = quality.calibrate_cutoffs(
        df, labels(spark, doc_labels * 2), limits=limits
    )
    by_stratum = {row.stratum: row for row in cutoffs.collect()}
    overall = by_stratum.pop(None)
    assert overall.n_good == 1201 and overall.p_value <= limits.error_level / 4
    assert by_stratum.keys() == {"prose", "code"}
    assert all(
        row.n_good == 600 and row.p_value <= limits.error_level / 4
        for row in by_stratum.values()
    )
    assert (
        by_stratum["prose"].cutoffs["symbols"]
        < 0.2
        < 0.5
        < by_stratum["code"].cutoffs["symbols"]
    )

    kept_by_id = dict(
        quality.apply_cutoffs(df, cutoffs).select("doc_id", "kept").collect()
    )
    holdout_pass_rates = {
        group: mean(
            kept_by_id[i] for i in range(0, len(groups), 2) if groups[i] == group
        )
        for group in symbol_ranges
    }
    assert holdout_pass_rates["prose", 1] == 1 and holdout_pass_rates["prose", 0] == 0
    assert holdout_pass_rates["code", 1] >= 0.9 and holdout_pass_rates["code", 0] < 0.5
    assert kept_by_id[-2] and not kept_by_id[-1]


def test_rules_apply_to_null_and_unlabelled_strata_when_no_stratum_is_pooled(spark):
    rows = [document(i, prose(50, i), "en") for i in range(200)]
    unlabelled = [(lang, n_symbols) for lang in (None, "rare") for n_symbols in (0, 99)]
    rows += [
        document(-1 - i, make_text_with_symbols(n_symbols, i), lang)
        for i, (lang, n_symbols) in enumerate(unlabelled)
    ]
    evaluated_df = quality.evaluate_quality(
        documents(spark, rows), labels(spark, [(i, 1) for i in range(200)])
    )
    failed_rules = dict(
        evaluated_df.filter("not kept").select("doc_id", "failed_rules").collect()
    )
    assert failed_rules == {-2: ["symbols"], -4: ["symbols"]}


def test_overall_cutoffs_skip_strata_whose_labels_contradict_them(spark):
    # Good tables are all digits, but too rare to make a candidate cutoff fail overall calibration. 'ledger' is pooled.
    rows = [document(i, prose(30, i), "en") for i in range(2000)]
    for i, lang in enumerate(["table"] * 20 + ["ledger"] * 5, start=len(rows)):
        rows.append(document(i, " ".join(map(str, range(i, i + 30))), lang))
    labels_df = labels(spark, [(row["doc_id"], 1) for row in rows])
    assert quality.filter_by_quality(
        documents(spark, rows), labels_df, limits=RiskLimits(min_good_labels=20)
    ).count() == len(rows)
