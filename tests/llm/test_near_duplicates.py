"""Near-duplicate groups match a brute-force pairwise comparison."""

from fractions import Fraction

import numpy as np
import pytest

from jobatlas.llm import near_duplicates as dedup
from jobatlas.llm import queries, queries_sql
from jobatlas.llm.minhash import SimilarityConfig, TensoredTables, splitmix64_mix
from tests.compare import assert_same_rows, load, collect_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    documents,
    apply_random_edits,
    make_documents,
    prose,
    words,
)


def test_sample_documents(spark, dirty_dir):
    expected = brute_force.near_duplicates(
        load(dirty_dir, "documents"), 3, Fraction(85, 100)
    )
    assert not all(row["kept"] for row in expected)
    assert_same_rows(
        collect_rows(queries.near_duplicate_groups(spark, dirty_dir)), expected
    )
    assert_same_rows(
        run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, dirty_dir).to_pylist(), expected
    )


def test_matches_brute_force_on_sparse_groups_chains_shared_passages_and_edge_cases(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(dedup, "BLOCK_SHINGLES", 1500)
    base = prose(80, "base")
    passage = prose(60, "passage")
    chain = words(400, "chain")
    boundary = words(22, "edge")
    texts = [
        *(apply_random_edits(base, 1 + i % 3, i) for i in range(150)),
        *(f"{passage} {prose(2 + i % 12, i)}" for i in range(100)),
        *(" ".join(chain[start : start + 100]) for start in range(300, -1, -6)),
        *[prose(30, "copy"), prose(30, "copy").upper().replace(" ", "\n\t")] * 20,
        *(" ".join(boundary[:length]) for length in (22, 19, 16)),
        *("a b", "A  b", "a b c", "b a", "É", "é", "x x x", "x x x x", None, ""),
    ]
    rows = (
        EDGE_CASE_DOCUMENTS
        + make_documents(texts)
        + [document(1000, apply_random_edits(EDGE_CASE_DOCUMENTS[5]["text"], 500, 0))]
    )
    expected = brute_force.near_duplicates(rows, 3, Fraction(85, 100))
    actual_df = dedup.near_duplicates(documents(spark, rows), SimilarityConfig(3, 0.85))
    assert_same_rows(collect_rows(actual_df.drop("n_rows")), expected)


def test_keeps_one_row_per_group(spark):
    text = prose(200, 1)
    rows = [
        *[document(1, text)] * 3,
        document(2, apply_random_edits(text, 1, 1)),
        *[document(3, text)] * 2,
    ]
    rows += [document(4, "one text"), document(4, "another")]
    rows += [document(5, None), document(6, None), document(None, text)]
    df = documents(spark, rows)
    deduplicated_df = dedup.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted(str(row.doc_id) for row in deduplicated_df.collect()) == [
        "1",
        "4",
        "5",
        "6",
        "None",
    ]


def test_tensored_lsh_has_expected_collision_rate_with_few_hashes():
    tables = TensoredTables(threshold=0.8, miss_rate=0.05, half_hashes=3)
    assert tables.side == 6

    def has_collision(trial, n_shared, n_unique):
        values = splitmix64_mix(
            np.arange(n_shared + 2 * n_unique, dtype=np.uint64)
            + np.uint64(1000 * trial + 1)
        )
        matches = tables.half_keys(values[n_unique:]) == tables.half_keys(
            values[:-n_unique]
        )
        return matches.reshape(2, tables.side).any(axis=1).all()

    assert np.mean(
        [has_collision(trial, 80, 10) for trial in range(3000)]
    ) == pytest.approx((1 - 0.488**6) ** 2, abs=0.01)
    assert np.mean([has_collision(trial, 20, 40) for trial in range(3000)]) < 0.01


def test_rejects_invalid_config():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0)
    with pytest.raises(ValueError):
        TensoredTables(threshold=0.8, miss_rate=0, half_hashes=3)
