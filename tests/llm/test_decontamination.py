"""Test exact detection of benchmark contamination. All benchmark items and documents are synthetic."""

import pytest

from jobatlas.llm import queries, queries_sql
from jobatlas.llm.decontamination import (
    OverlapConfig,
    measure_contamination,
    decontaminate,
)
from jobatlas.operators import skew
from tests.builders import table
from tests.compare import assert_same_rows, load, collect_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
    document,
    documents,
    make_documents,
    prose,
    words,
)

ITEM_WORDS = words(30, "item")
PASSAGE = " ".join(ITEM_WORDS[5:18])
BENCHMARK_ITEMS = [
    *[(9, " ".join(ITEM_WORDS))] * 2,
    (10, f"{PASSAGE} and more"),
    (11, "Two Words"),
    (12, "é"),
    (13, "exactly five words in here"),
    (14, "one one one one one one one one"),
    (None, "an item that nobody gave any id"),
    (15, None),
    (16, "?!"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        table(spark, "item_id bigint, text string", as_rows(items))
    )


def as_rows(items):
    return [{"item_id": item_id, "text": text} for item_id, text in items]


def test_sample_documents_match_reference(spark, dirty_dir):
    expected = brute_force.contamination(
        load(dirty_dir, "documents"), load(dirty_dir, "benchmark")
    )
    assert any(row["contaminated"] for row in expected)
    for row in expected:
        item_ids = sorted(map(str, row.pop("item_ids")))
        _ = row.pop("hit_words")
        row.update(
            n_items=len(item_ids), items_sha256=brute_force.sha256(",".join(item_ids))
        )
    assert_same_rows(
        collect_rows(queries.benchmark_contamination(spark, dirty_dir)), expected
    )
    assert_same_rows(
        run_sql(queries_sql.BENCHMARK_CONTAMINATION, dirty_dir).to_pylist(), expected
    )


def test_edge_case_documents_and_items_match_reference(spark, hot_keys):
    texts = [
        PASSAGE,
        ", ".join(ITEM_WORDS).upper(),
        " ".join(ITEM_WORDS[:12]),
        " ".join([*ITEM_WORDS[:12], "intruder", *ITEM_WORDS[12:24]]),
        " ".join(ITEM_WORDS[5:13] + ITEM_WORDS[9:18]),
        f"{prose(247, 1)} {PASSAGE}",
        f"{PASSAGE} {prose(248, 1)}",
        "two words two É words exactly five words in",
        "one " * 5000,
        "An item that nobody gave any ID.",
        *(f"{prose(i, i)} {PASSAGE}" for i in range(20)),
    ]
    rows = (
        EDGE_CASE_DOCUMENTS
        + make_documents(texts)
        + [document(0, "same id, two words"), document(None, PASSAGE)]
    )
    actual = collect_rows(
        measure_contamination(documents(spark, rows), benchmark(spark)).drop(
            "text_hash"
        )
    )
    assert_same_rows(actual, brute_force.contamination(rows, as_rows(BENCHMARK_ITEMS)))
    assert {
        row["doc_id"]: row["contaminated"] for row in actual if row["doc_id"] in (5, 6)
    } == {5: True, 6: False}


def test_saturated_bloom_filter_does_not_duplicate_documents(spark, monkeypatch):
    # This many shingles set every bit of a single-word Bloom filter, so every lookup passes.
    monkeypatch.setattr(skew, "FILTER_WORDS", 1)
    items = [(1, prose(1000, "long")), (2, "two words"), (3, "é")]
    rows = make_documents(["clean", "just two words", None])
    actual = collect_rows(
        measure_contamination(documents(spark, rows), benchmark(spark, items)).drop(
            "text_hash"
        )
    )
    assert len(actual) == len(rows)
    assert_same_rows(actual, brute_force.contamination(rows, as_rows(items)))


def test_applies_containment_threshold_to_whole_items(spark):
    # Replacing an interior word changes three of the 28 shingles; at least 23 must still match.
    def replace_words(*positions):
        return "before " + " ".join(
            "other" if i in positions else word for i, word in enumerate(ITEM_WORDS)
        )

    rows = make_documents(
        [
            replace_words(),
            replace_words(10),
            replace_words(1, 20),
            replace_words(10, 20),
            " ".join(ITEM_WORDS[:29]),
        ]
    )
    config = OverlapConfig(window_words=None, shingle_words=3, containment=0.8)
    result_df = measure_contamination(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS[:1]), config
    )
    assert dict(result_df.select("doc_id", "n_hit").collect()) == {
        0: 30,
        1: 30,
        2: 30,
        3: 0,
        4: 0,
    }
    with pytest.raises(ValueError):
        OverlapConfig(containment=0)


def test_removes_only_contaminated_rows(spark):
    rows = [
        document(1, PASSAGE),
        document(1, "clean"),
        document(None, PASSAGE),
        document(None, None),
        document(2, ""),
    ]
    documents_df = documents(spark, rows * 2)
    clean_df = decontaminate(documents_df, benchmark(spark))
    assert clean_df.columns == documents_df.columns
    assert sorted(str(row.text) for row in clean_df.collect()) == [
        "",
        "",
        "None",
        "None",
        "clean",
        "clean",
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = measure_contamination(
        documents(spark, make_documents([PASSAGE])), benchmark(spark, [])
    )
    assert result_df.drop("text_hash").collect() == [(0, 13, [], [], 0, False)]
