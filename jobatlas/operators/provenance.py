"""Overlap and coverage metrics for search titles and locations, based on the provenance arrays of postings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.operators import skew
from jobatlas.operators.components import with_component
from jobatlas.operators.cooccurrence import (
    Cooccurrence,
    explode_memberships,
    build_weighted_lists,
)
from jobatlas.operators.cover import greedy_cover
from jobatlas.sources.scratch import materialize


def compute_title_overlap(postings: DataFrame) -> DataFrame:
    """Return the pairs of search titles that share postings, with their Jaccard similarity."""
    pairs = Cooccurrence(postings, "search_title").overlaps()
    title_pairs = pairs.select("item", "partner", "n", "partner_n", "shared").toDF(
        "title_a", "title_b", "n_a", "n_b", "n_shared"
    )
    return title_pairs.withColumn(
        "jaccard", F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    )


def redundant_locations(postings: DataFrame) -> DataFrame:
    """Return each location's total and exclusive posting counts, and the location it overlaps most."""
    locations = Cooccurrence(postings, "search_location")
    return locations.items.join(locations.best_partners(), "item", "left").select(
        F.col("item").alias("loc"),
        F.col("n").alias("n_postings"),
        F.col("n_alone").alias("n_exclusive"),
        "partner",
        F.coalesce("shared", F.lit(0)).alias("n_shared"),
    )


def location_markets(
    postings: DataFrame, min_jaccard: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Group locations into markets: connected components of pairs with similarity of at least ``min_jaccard``."""
    locations = Cooccurrence(postings, "search_location")
    markets = materialize(
        with_component(
            locations.items.select("item"),
            "item",
            locations.similarity_links(min_jaccard),
        )
    )
    posting_counts = (
        skew.salted_join(locations.members, markets, ["item"], ["list_id"])
        .select("component", "list_id", "weight")
        .distinct()
        .groupBy("component")
        .agg(F.sum("weight").alias("n_postings"))
    )
    market_sizes = (
        markets.groupBy("component")
        .agg(F.count("*").alias("n_locations"))
        .join(posting_counts, "component")
    )
    return skew.salted_join(markets, market_sizes, ["component"], ["item"]).select(
        F.col("item").alias("loc"),
        F.col("component").alias("market"),
        "n_locations",
        "n_postings",
    )


def compute_location_cover(
    postings: DataFrame, min_coverage: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Greedily select locations that cover ``min_coverage`` of the postings, each with its total posting count."""
    location_lists = build_weighted_lists(postings, "search_location")
    counts = (
        explode_memberships(location_lists)
        .groupBy("item")
        .agg(F.sum("weight").alias("n_postings"))
    )
    return counts.join(
        greedy_cover(location_lists, min_coverage), "item", "left_semi"
    ).withColumnRenamed("item", "loc")
