"""How many postings two items of a list column, such as two locations, have in common.

A posting may list thousands of items, so pairing all items of every list is not an option. Counts
are exact all the same:

* Equal lists are handled once, with a weight.
* Items are paired only within short lists, which gives each a handful of partners per list.
* Items that lie on exactly the same long lists form a *cohort* and share all work on them.
* What long lists add is looked up only where bounds show that it can change the answer.
* A cohort first tries the hub of its shortest long list, which often settles it. It then looks for better
  partners only on the lists that they cannot all miss, and only among those large and similar enough.

Throughout, a pair is an ``item`` and a ``partner``, and the partner's columns start with ``partner_``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobatlas.functions.text import distinct_values
from jobatlas.operators.components import with_component
from jobatlas.operators.skew import (
    salted_join,
    top_k_per_group,
    with_preceding_aggregate,
)
from jobatlas.sources.scratch import materialize

SHORT_LIST = 8

PAIR = ("item", "partner")
COHORTS = ("cohort", "partner_cohort")


def build_weighted_lists(
    rows: DataFrame, column: str, weight: Column | None = None
) -> DataFrame:
    """The distinct non-empty sets in an array column: ``list_id``, sorted ``items`` and summed ``weight``."""
    items = F.sort_array(distinct_values(column)).alias("items")
    lists = rows.groupBy(items).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("weight")
    )
    return materialize(
        lists.filter(F.size("items") > 0).withColumn(
            "list_id", F.monotonically_increasing_id()
        )
    )


def explode_memberships(lists: DataFrame) -> DataFrame:
    """One row per list and ``item`` on it."""
    measured = lists.withColumn("length", F.size("items"))
    return measured.select(
        "list_id", "weight", "length", F.explode("items").alias("item")
    )


class Cooccurrence:
    """The lists of one column, prepared for questions about pairs of items.

    ``items`` has a row per item with its postings in all (``n``), on long lists (``cohort.n_long``)
    and with no other item (``n_alone``). Its ``cohort`` is null if it lies on no long list.
    """

    def __init__(self, postings: DataFrame, column: str):
        self.lists = build_weighted_lists(postings, column)
        self.members = explode_memberships(self.lists)
        is_long = F.col("length") > SHORT_LIST
        n_long = F.sum(F.when(is_long, F.col("weight")))
        # Two 64-bit hashes name the set of long lists without collecting it.
        hashes = [
            F.bit_xor(F.when(is_long, F.xxhash64(F.lit(i), "list_id"))).alias(
                f"hash{i}"
            )
            for i in (1, 2)
        ]
        # A bit that one cohort has and another lacks proves a list that they do not share.
        bits = F.bit_or(
            F.when(is_long, F.expr("1L << int(xxhash64(list_id) & 63)"))
        ).alias("bits")
        self.items = materialize(
            self.members.groupBy("item").agg(
                F.sum("weight").alias("n"),
                F.sum(F.when(F.col("length") == 1, F.col("weight")).otherwise(0)).alias(
                    "n_alone"
                ),
                F.when(
                    n_long > 0, F.struct(n_long.alias("n_long"), *hashes, bits)
                ).alias("cohort"),
            )
        )
        self._in_cohorts = self.items.filter(F.col("cohort").isNotNull())
        on_long = salted_join(
            self.members.filter(is_long), self._in_cohorts, ["item"], ["list_id"]
        )
        self._cohort_lists = materialize(
            on_long.select("cohort", "list_id", "weight", "length").distinct()
        )

    def overlaps(self) -> DataFrame:
        """Every pair with a posting in common, and how many are ``shared``. For columns with few items."""
        members = self._in_cohorts.select("cohort", "item")
        theirs = self._cohort_lists.select(
            "list_id", F.col("cohort").alias("partner_cohort")
        )
        met = salted_join(self._cohort_lists, theirs, ["list_id"], ["cohort"])
        met = materialize(met.groupBy(*COHORTS).agg(F.sum("weight").alias("n_long")))
        met = salted_join(
            met, _rename_as_partner(members), ["partner_cohort"], ["cohort"]
        )
        on_long = salted_join(met, members, ["cohort"], ["partner"]).filter(
            "item < partner"
        )
        counts = (
            self._short_pairs()
            .union(on_long.select(*PAIR, "n_long"))
            .toDF(*PAIR, "shared")
        )
        return self._describe(
            counts.groupBy(*PAIR).agg(F.sum("shared").alias("shared")), self.items
        )

    def best_partners(self) -> DataFrame:
        """Each item's ``partner`` with most postings ``shared``, the smallest on ties, if it has any."""
        pairs = materialize(self._short_pairs())
        pairs = pairs.union(pairs.select("partner", "item", "n_short"))
        floors = pairs.groupBy("item").agg(F.max("n_short").alias("floor"))
        items = materialize(
            self.items.join(floors, "item", "left").fillna({"floor": 0})
        )
        near = self._with_shared(
            self._describe(pairs, items).filter(
                _overlap_upper_bound() >= F.col("floor")
            )
        )

        # A partner met on long lists alone can win only if those outweigh the best short-list
        # partner. Within a cohort all tie, so its smallest item, or else its second, speaks for it.
        undecided = items.filter(F.col("cohort.n_long") >= F.col("floor"))
        candidates = near.select(*PAIR, "shared")
        if not undecided.isEmpty():
            speakers = top_k_per_group(
                self._in_cohorts.select("item", "cohort"), ["cohort"], ["item"], 2
            )
            met = salted_join(
                self._best_meetings(undecided),
                _rename_as_partner(speakers),
                ["partner_cohort"],
                ["cohort"],
            )
            offers = top_k_per_group(met, ["cohort"], [F.desc("shared"), "partner"], 2)
            far = salted_join(undecided, offers, ["cohort"], ["item"]).filter(
                "item != partner"
            )
            candidates = candidates.union(far.select(*PAIR, "shared"))
        best = F.min_by("partner", F.struct(-F.col("shared"), "partner"))
        return candidates.groupBy("item").agg(
            best.alias("partner"), F.max("shared").alias("shared")
        )

    def similarity_links(self, jaccard: Fraction) -> DataFrame:
        """Links that connect the same items as all pairs with at least this Jaccard similarity do."""

        def similar(shared: Column) -> Column:
            either = F.col("n") + F.col("partner_n") - shared
            return shared * jaccard.denominator >= either * jaccard.numerator

        contenders = self._describe(self._short_pairs(), self.items).filter(
            similar(_overlap_upper_bound())
        )
        near = self._with_shared(contenders).filter(similar(F.col("shared")))

        # Pairs met on long lists alone need enough of their postings there. Items of one cohort and size are
        # alike in that, so the first stands in for the rest, which follow it if it has any link, even to itself.
        def enough(postings: Column) -> Column:
            return postings * jaccard.denominator >= F.col("n") * jaccard.numerator

        eligible = self.items.filter(enough(F.col("cohort.n_long")))
        if eligible.isEmpty():
            return near.select(*PAIR)
        firsts = materialize(
            eligible.groupBy("cohort", "n").agg(F.min("item").alias("item"))
        )
        entries = materialize(self._on_lists(firsts).filter(enough(F.col("rest"))))

        def confirmed(pairs: DataFrame) -> DataFrame:
            counted = self._shared_on_long(
                pairs.select(*PAIR, *COHORTS, "n", "partner_n")
            )
            return counted.filter(similar(F.col("shared"))).select(*PAIR)

        to_hubs = confirmed(
            _with_hub_partners(entries, [(F.col("cohort.n_long") / F.col("n")).desc()])
        )
        entries = salted_join(
            entries,
            with_component(firsts.select("item"), "item", to_hubs),
            ["item"],
            ["list_id"],
        )
        entries = materialize(entries)
        apart = F.col("component") != F.col("partner_component")
        links = to_hubs.union(
            confirmed(
                _meet(
                    _exclude_largest_component(entries),
                    entries,
                    apart & similar(_remaining_overlap_upper_bound()),
                )
            )
        )

        alike = firsts.withColumn("partner_n", F.col("n")).filter(
            similar(F.col("cohort.n_long"))
        )
        linked = (
            links.select(F.explode(F.array(*PAIR)))
            .union(alike.select("item"))
            .toDF("item")
            .distinct()
        )
        leaders = firsts.join(linked, "item").withColumnRenamed("item", "partner")
        followers = salted_join(eligible, leaders, ["cohort", "n"], ["item"])
        return near.select(*PAIR).union(links).union(followers.select(*PAIR))

    def _on_lists(self, rows: DataFrame) -> DataFrame:
        """Each row once per long list of its ``cohort``; ``rest`` is its postings on that list and longer ones."""
        ordered = self._cohort_lists.withColumn("longest_first", -F.col("length"))
        summed = with_preceding_aggregate(
            ordered,
            "rest",
            F.sum,
            F.col("weight"),
            ["cohort"],
            ["longest_first", "list_id"],
        )
        lists = summed.select(
            "cohort",
            "list_id",
            (F.coalesce("rest", F.lit(0)) + F.col("weight")).alias("rest"),
        )
        return salted_join(
            lists, rows, ["cohort"], ["list_id"], counted_on=self._cohort_lists
        )

    def _best_meetings(self, items: DataFrame) -> DataFrame:
        """For each cohort of ``items``, what is ``shared`` with the cohorts that may hold their best partner."""
        cohorts = self._in_cohorts.groupBy("cohort").agg(
            F.count("*").alias("n_items"), F.min("item").alias("item")
        )
        entries = materialize(self._on_lists(cohorts))
        own = F.col("cohort") == F.col("partner_cohort")

        def standing(shared: Column) -> Column:
            return F.struct((-shared).alias("loss"), "partner")

        # The best partner does no worse than a hub, a short-list partner or another item of the same cohort.
        to_hubs = self._shared_on_long(
            _with_hub_partners(entries, []).filter(~own).select(*COHORTS, "partner")
        )
        hubs = to_hubs.groupBy("cohort").agg(
            F.min(standing(F.col("shared"))).alias("hub")
        )
        known = materialize(
            items.groupBy("cohort")
            .agg(F.min("floor").alias("floor"))
            .join(hubs, "cohort", "left")
        )
        need = F.greatest(
            -F.col("hub.loss"),
            "floor",
            F.when(F.col("n_items") > 1, F.col("cohort.n_long")),
        )
        probes = salted_join(entries, known, ["cohort"], ["list_id"]).filter(
            F.col("rest") >= need
        )
        rivals_hub = (
            own
            | F.col("hub").isNull()
            | (standing(_remaining_overlap_upper_bound()) <= F.col("hub"))
        )
        met = _meet(
            probes, entries, (_remaining_overlap_upper_bound() >= need) & rivals_hub
        )
        return self._shared_on_long(met.select(*COHORTS))

    def _short_pairs(self) -> DataFrame:
        """``n_short``: the postings that an item and a greater partner share on short lists."""
        return (
            self.lists.filter(F.size("items") <= SHORT_LIST)
            .select("weight", "items", F.posexplode("items").alias("pos", "item"))
            .withColumn(
                "partner", F.explode(F.slice("items", F.col("pos") + 2, SHORT_LIST))
            )
            .groupBy(*PAIR)
            .agg(F.sum("weight").alias("n_short"))
        )

    def _describe(self, pairs: DataFrame, items: DataFrame) -> DataFrame:
        """Add the columns of ``items`` for both sides of each pair."""
        described = salted_join(
            pairs, items, ["item"], ["partner"], counted_on=self.members
        )
        return salted_join(
            described,
            _rename_as_partner(items),
            ["partner"],
            ["item"],
            counted_on=_rename_as_partner(self.members),
        )

    def _with_shared(self, described: DataFrame) -> DataFrame:
        """Complete ``n_short`` to ``shared`` with what long lists add."""
        pairs = materialize(described)
        on_long = self._shared_on_long(
            pairs.select(*COHORTS).dropna()
        ).withColumnRenamed("shared", "n_long")
        joined = salted_join(pairs, on_long, COHORTS, PAIR, "left")
        return joined.withColumn(
            "shared", F.col("n_short") + F.coalesce("n_long", F.lit(0))
        )

    def _shared_on_long(self, pairs: DataFrame) -> DataFrame:
        """The distinct pairs whose cohorts have postings ``shared`` on long lists, found by probing the lighter's."""
        sides = materialize(
            pairs.distinct().withColumns(
                {"few": F.least(*COHORTS), "many": F.greatest(*COHORTS)}
            )
        )
        lists_of_few, lists_of_many = (
            self._cohort_lists.withColumnRenamed("cohort", side)
            for side in ("few", "many")
        )
        probes = salted_join(sides, lists_of_few, ["few"], ["many"])
        found = salted_join(
            probes, lists_of_many, ["many", "list_id"], ["few"], "left_semi"
        )
        return materialize(
            found.groupBy(pairs.columns).agg(F.sum("weight").alias("shared"))
        )


def _with_hub_partners(entries: DataFrame, preferred: list[Column]) -> DataFrame:
    """Each entry on its cohort's shortest list, with the two hubs of that list as partners: those on most lists."""
    hubs = materialize(
        top_k_per_group(entries, ["list_id"], [*preferred, F.desc("cohort")], 2)
    )
    return _meet(entries.filter("rest = cohort.n_long"), hubs, F.lit(True))


def _exclude_largest_component(entries: DataFrame) -> DataFrame:
    """The entries outside the largest ``component`` of their list. Any pair of different components holds one."""
    sizes = entries.groupBy("list_id", "component").count()
    largest = sizes.groupBy("list_id").agg(
        F.max(F.struct("count", "component"))["component"].alias("component")
    )
    return salted_join(
        entries, largest, ["list_id", "component"], ["item"], "left_anti"
    )


def _meet(probes: DataFrame, partners: DataFrame, promising: Column) -> DataFrame:
    """The ``promising`` pairs of entries on the same list. The test is part of the join, so no other pair is made."""
    partners = _rename_as_partner(partners).withColumnRenamed(
        "partner_list_id", "list_id"
    )
    return salted_join(materialize(probes), partners, ["list_id"], ["cohort"]).filter(
        promising
    )


def _remaining_overlap_upper_bound() -> Column:
    """An upper bound on what two entries share on long lists, if theirs is the shortest they have in common."""
    ours, theirs = (F.col(side) for side in COHORTS)
    in_both = F.bit_count(ours["bits"].bitwiseAND(theirs["bits"]))
    not_ruled_out = [
        side["n_long"] - (F.bit_count(side["bits"]) - in_both)
        for side in (ours, theirs)
    ]
    return F.least("rest", "partner_rest", *not_ruled_out)


def _rename_as_partner(items: DataFrame) -> DataFrame:
    return items.toDF(
        *("partner" if name == "item" else f"partner_{name}" for name in items.columns)
    )


def _overlap_upper_bound() -> Column:
    """An upper bound on what a described pair shares."""
    on_long = [
        F.coalesce(f"{side}.n_long", F.lit(0)) for side in ("cohort", "partner_cohort")
    ]
    return F.col("n_short") + F.least(*on_long)
