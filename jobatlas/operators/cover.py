"""Greedy set cover in a few parallel iterations.

The sequential algorithm repeatedly selects the item with the greatest *gain*, the weight of uncovered
lists that contain it. Each list is thus assigned to the first of its items to be selected. Instead of
simulating this, each iteration prunes items from lists that provably cannot be assigned to them, which
lowers their gains and allows further pruning. An item that ranks first in all its lists has its
final gain and is removed along with those lists. Sorting by final gain gives the selection order.

In a chain of near-equal gains, such as neighbouring towns, each selection would depend on the previous
one. Gains are therefore compared after adding hash-based jitter of up to ``SLACK``. This splits the
chain into short independent segments, and every selection is still within ``SLACK`` of the best one.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobatlas.operators import skew
from jobatlas.operators.cooccurrence import explode_memberships, build_weighted_lists
from jobatlas.sources.scratch import IterationTable, materialize, scratch_scope

SLACK = 0.03


def greedy_cover(lists: DataFrame, share: Fraction) -> DataFrame:
    """Select items until they cover ``share`` of the weight of ``lists``, the output of ``build_weighted_lists``."""
    if not 0 <= share <= 1:
        raise ValueError(f"The share to cover must lie between 0 and 1, not {share}.")
    spark = lists.sparkSession
    target_weight = math.ceil(share * (lists.agg(F.sum("weight")).first()[0] or 0))
    unresolved = IterationTable(spark)
    selected = IterationTable(spark)
    ranked = unresolved.replace(_rank_items(lists))
    while True:
        with scratch_scope(spark):
            leader_gains = materialize(_claims(ranked))
            selected.append(
                leader_gains.filter("not contested").select(
                    F.col("leader").alias("item"), "gain", "loss"
                )
            )
            if _finalized_weight(selected.read(), leader_gains) >= target_weight:
                break
            ranked = unresolved.replace(
                _rank_items(
                    build_weighted_lists(
                        _prune_contested_lists(ranked, leader_gains),
                        "items",
                        F.col("weight"),
                    )
                )
            )
    cumulative = skew.with_preceding_aggregate(
        selected.read(), "covered", F.sum, F.col("gain"), [], ["loss", "item"]
    )
    return cumulative.filter(F.coalesce("covered", F.lit(0)) < target_weight).select(
        "item", "gain"
    )


def _gain_multiplier(item_col: str) -> Column:
    """Return an item's jitter factor, from 1 up to ``1 + SLACK``, derived from the first 32 bits of its MD5."""
    return 1 + SLACK * (
        F.conv(F.substring(F.md5(item_col), 1, 8), 16, 10).cast("double") / 2**32
    )


def _rank_items(lists: DataFrame) -> DataFrame:
    """Return each list's ``ranking`` of items by ``loss`` (negated jittered gain), with the top item as ``leader``."""
    members = explode_memberships(lists)
    gain = F.sum("weight")
    gains = members.groupBy("item").agg(
        gain.alias("gain"), (-gain * _gain_multiplier("item")).alias("loss")
    )
    return (
        skew.salted_join(members, gains, ["item"], ["list_id"])
        .groupBy("list_id", "weight")
        .agg(
            F.sort_array(F.collect_list(F.struct("loss", "item", "gain"))).alias(
                "ranking"
            )
        )
        .withColumn("leader", F.get("ranking", 0)["item"])
    )


def _claims(ranked: DataFrame) -> DataFrame:
    """Compute each leader's gain, its lower bound (``assured``) and whether it is outranked anywhere (``contested``).

    If the total weight of some of a leader's lists exceeds the gain of every other item in them, the leader
    keeps at least that gain until it is selected. A leader that ranks first in all its lists is selected
    before every competing item. One always exists, so every iteration makes progress.
    """
    first = F.get("ranking", 0)
    second = F.get("ranking", 1)
    # The threshold is an integer, and n memberships allow only about sqrt(2n) distinct values.
    runner_up_threshold = F.floor(-second["loss"] / _gain_multiplier("leader")).alias(
        "rival"
    )
    cumulative_weight = F.sum(F.sum("weight")).over(
        Window.partitionBy("leader").orderBy("rival")
    )
    return (
        ranked.select(
            "leader",
            "weight",
            first["gain"].alias("gain"),
            first["loss"].alias("loss"),
            runner_up_threshold,
        )
        .groupBy("leader", "gain", "loss", "rival")
        .agg(cumulative_weight.alias("held"))
        .groupBy("leader", "gain", "loss")
        .agg(
            F.max(
                F.when(F.col("held") <= F.col("rival"), 0).otherwise(F.col("held"))
            ).alias("assured"),
            (F.max("held") < F.col("gain")).alias("contested"),
        )
    )


def _finalized_weight(selected: DataFrame, leader_gains: DataFrame) -> int:
    """Return the weight covered by the selected items that are known to precede every unresolved item."""
    min_unresolved_loss = leader_gains.filter("contested").agg(
        F.coalesce(F.min("loss"), F.lit(0))
    )
    return (
        selected.filter(F.col("loss") < min_unresolved_loss.scalar())
        .agg(F.sum("gain"))
        .first()[0]
        or 0
    )


def _prune_contested_lists(ranked: DataFrame, leader_gains: DataFrame) -> DataFrame:
    """Return the lists of contested leaders, dropping items that cannot be selected before the leader."""
    contested = leader_gains.filter("contested").select(
        "leader", (-F.col("assured") * _gain_multiplier("leader")).alias("to_beat")
    )
    remaining = F.filter(
        "ranking",
        lambda entry, index: (index == 0) | (entry["loss"] <= F.col("to_beat")),
    )
    return skew.salted_join(ranked, contested, ["leader"], ["list_id"]).withColumn(
        "items", remaining["item"]
    )
