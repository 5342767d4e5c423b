"""Check that the data skew helpers return complete, exact results and distribute hot keys across partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from jobatlas.operators import skew
from tests.builders import table
from tests.compare import explain_plan


@pytest.fixture
def rows(spark):
    """Return 3,000 skewed rows: a third have key 0 and about a tenth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 500)
    return spark.range(3000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(0, 500, 2).selectExpr("id as key", "-id as value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, hot_keys, how):
    unsalted_df = rows.join(lookup, "key", how)
    salted_df = skew.salted_join(rows, lookup, ["key"], ["id"], how)
    assert salted_df.orderBy("id").collect() == unsalted_df.orderBy("id").collect()


def test_salting_distributes_hot_key_across_partitions(rows, lookup, hot_keys):
    joined_df = skew.salted_join(rows, lookup, ["key"], ["id"], "left")
    stats_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(F.count("*"), F.max("value"))
    )
    sizes = [size for _, size, _ in stats_df.collect()]
    assert sum(sizes) == 3000 and max(sizes) < 500


def test_only_small_lookup_is_broadcast(spark, rows, lookup):
    large_df = spark.range(10**9).selectExpr("id as key", "-id as value")
    assert "_salt" not in explain_plan(
        skew.salted_join(rows, lookup, ["key"], ["id"], "left")
    )
    assert "_salt" in explain_plan(
        skew.salted_join(rows, large_df, ["key"], ["id"], "left")
    )


@pytest.mark.parametrize("words, most_kept", [(skew.FILTER_WORDS, 1010), (4, 100_000)])
def test_bloom_prefilter_has_no_false_negatives(spark, monkeypatch, words, most_kept):
    monkeypatch.setattr(skew, "FILTER_WORDS", words)
    matched_ids = {
        row.id
        for row in skew.bloom_prefilter(
            spark.range(100_000), spark.range(0, 100_000, 100), "id"
        ).collect()
    }
    assert matched_ids >= set(range(0, 100_000, 100)) and len(matched_ids) <= most_kept


def test_prefilter_applies_only_to_large_inputs(spark, rows, lookup):
    large_df = spark.range(10**9).selectExpr("id as key")
    assert skew.prefilter_if_large(rows, lookup, "key") is rows
    assert "_bits" in explain_plan(skew.prefilter_if_large(large_df, lookup, "key"))


def test_top_k_per_group(rows):
    top_df = skew.top_k_per_group(rows, ["key"], [F.desc("id")], 3)
    assert sorted(top_df.filter("key = 0").select("place", "id").collect()) == [
        (1, 2997),
        (2, 2994),
        (3, 2991),
    ]


def test_running_totals_carry_across_ranges(spark, hot_keys):
    rng = random.Random(0)
    rows = [
        {"key": rng.choice("abbbbbbcdde"), "place": i, "value": rng.randrange(9)}
        for i in range(1000)
    ]
    df = table(spark, "key string, place int, value int", rows)
    totals = (
        skew.with_preceding_aggregate(
            df, "before", F.sum, F.col("value"), ["key"], ["place"]
        )
        .orderBy("place")
        .collect()
    )
    assert len(totals) == len(rows)
    for key in "abcde":
        group = [row for row in totals if row.key == key]
        assert [row.before for row in group] == [
            None,
            *accumulate(row.value for row in group[:-1]),
        ]
