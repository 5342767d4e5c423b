"""Test that a data mix meets its targets, has no duplicates within an epoch, and is independent of input order."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobatlas.llm import mixing, queries
from jobatlas.llm.mixing import DataMix, MixConfig
from tests.compare import assert_same_rows, load, explain_plan, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, document, documents


def test_sample_document_mix_meets_source_targets(spark, dirty_dir):
    docs_by_id = {row["doc_id"]: row for row in load(dirty_dir, "documents")}
    sizes, sampled_counts = Counter(), Counter()
    for row in docs_by_id.values():
        sizes[row["source"]] += len(brute_force.words(row["text"]))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = brute_force.mix_targets(sizes, weights, 1.5, 2)

    usage = queries.mix_usage(spark, dirty_dir).collect()
    assert sorted(row.doc_id for row in usage) == sorted(docs_by_id)
    for row in usage:
        assert (row.source, row.size) == (
            docs_by_id[row.doc_id]["source"],
            len(brute_force.words(docs_by_id[row.doc_id]["text"])),
        )
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_block_contents_match_usage_counts(spark, hot_keys):
    # Each word encodes its document ID and position, so blocks can be traced back to the input.
    sources = ["hot"] * 4 + ["small", None, "unweighted"]
    rows = [
        document(
            i, " \n".join(f"{i}:{n}" for n in range(i * 7 % 45)), source=sources[i % 7]
        )
        for i in range(70)
    ]
    config = MixConfig(scale=1.2, block_words=16, shard_blocks=10)
    weights = {"hot": 2, "small": 5, None: 0.5, "absent": 1}
    mix = DataMix(documents(spark, rows), weights, config)
    blocks = collect_rows(mix.blocks())
    usage = mix.usage().collect()

    for block in blocks:
        doc_ids = [int(word.split(":")[0]) for word in block["text"].split()]
        assert (
            len(doc_ids) == block["n_words"]
            and list(dict.fromkeys(doc_ids)) == block["doc_ids"]
        )
        assert {rows[doc_id]["source"] for doc_id in doc_ids} == {block["source"]}
    assert sorted(10 * block["shard"] + block["slot"] for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(block["n_words"] < 16 for block in blocks) <= 2 * 3

    word_epoch_pairs = [
        (word, block["epoch"]) for block in blocks for word in block["text"].split()
    ]
    assert len(word_epoch_pairs) == len(set(word_epoch_pairs))
    assert Counter(int(word.split(":")[0]) for word, _ in word_epoch_pairs) == {
        row.doc_id: row.taken for row in usage if row.taken
    }
    expected_epochs = {"small": 2, "unweighted": 0}
    assert all(
        row.taken == expected_epochs[row.source] * row.size
        for row in usage
        if row.source in expected_epochs
    )
    assert_same_rows(
        collect_rows(
            DataMix(
                documents(spark, rows[::-1] * 2).repartition(3), weights, config
            ).blocks()
        ),
        blocks,
    )


def test_single_epoch_mix_includes_each_edge_case_document_once(spark):
    mix = DataMix(
        documents(spark, EDGE_CASE_DOCUMENTS),
        lambda sources: [1] * len(sources),
        MixConfig(max_epochs=1),
    )
    usage = mix.usage().collect()
    assert len(usage) == len(EDGE_CASE_DOCUMENTS) - 1 and all(
        row.taken == row.size for row in usage
    )
    word_counts = Counter(
        word
        for block in mix.blocks().collect()
        for word in brute_force.words(block.text)
    )
    assert word_counts == Counter(
        word
        for text in {row["text"] for row in EDGE_CASE_DOCUMENTS}
        for word in brute_force.words(text)
    )


def test_many_slots_in_few_shards_are_not_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        mix = DataMix(
            documents(spark, [EDGE_CASE_DOCUMENTS[5]]),
            {"web": 1},
            MixConfig(block_words=2, shard_blocks=100_000),
        )
        assert "SortMergeJoin LeftOuter" in explain_plan(mix.usage())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_handles_empty_input(spark):
    assert DataMix(documents(spark, []), {}).usage().isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 9)), min_size=1, max_size=8)
)
def test_targets_match_iterative_redistribution(sources):
    sizes, weights = zip(*sources)
    expected = brute_force.mix_targets(
        dict(enumerate(sizes)), dict(enumerate(weights)), Fraction(3, 2), 2
    )
    assert (
        dict(
            enumerate(
                mixing.compute_source_targets(sizes, weights, MixConfig(scale=1.5))
            )
        )
        == expected
    )


def test_independently_computed_shard_counts_sum_to_quotas():
    quotas = np.array([60_000, 0, 30_000, 7, 9_990])
    cumulative_counts = 0
    first_source_counts = []
    for shard in range(100):
        offsets, counts = mixing.compute_shard_counts(
            shard, quotas, MixConfig(shard_blocks=1000)
        )
        assert (offsets == cumulative_counts).all() and counts.sum() == (
            997 if shard == 99 else 1000
        )
        cumulative_counts = offsets + counts
        first_source_counts.append(counts[0])
    assert (cumulative_counts == quotas).all() and 10 < np.std(first_source_counts) < 35


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_different_keys_produce_uncorrelated_permutations(size):
    perm_a, perm_b = (
        mixing.permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert (
        size < 1000
        or abs(np.corrcoef([perm_a, perm_b, np.arange(size)]) - np.eye(3)).max() < 0.1
    )
