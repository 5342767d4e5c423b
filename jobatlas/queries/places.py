"""Queries on posting locations and search provenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobatlas.operators import metros, nearest, provenance, selection
from jobatlas.sources.tables import read_table, read_tables


def nearest_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's nearest metro within one degree, if any."""
    located_df = nearest.with_nearest(
        *read_tables(spark, data_dir, "postings", "metros")
    )
    return located_df.select("jobkey", "closest_city", "distance")


def outside_metros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with no metro in range, regardless of title or processing status."""
    located_df = nearest.with_nearest(
        *read_tables(spark, data_dir, "postings", "metros")
    )
    return selection.filter_outside_metros(located_df).select(
        "jobkey", "jobtitle", "company"
    )


def nearest_metro_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metro assignments with the legacy logic, which misassigned postings exactly on a metro centre."""
    return metros.compare_with_legacy(
        *read_tables(spark, data_dir, "postings", "metros")
    )


def nearest_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's nearest district centre within one degree, out of thousands of candidates."""
    postings_df, districts_df = read_tables(
        spark, data_dir, "postings", "district_centres"
    )
    located_df = nearest.with_nearest(
        postings_df,
        districts_df.withColumnsRenamed({"district_id": "ord", "district": "city"}),
    )
    return located_df.selectExpr(
        "jobkey", "ord as district_id", "closest_city as district", "distance"
    )


def metro_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the in-range, shared and assigned postings for each metro."""
    return metros.compute_catchments(
        *read_tables(spark, data_dir, "postings", "metros")
    )


def refit_metro_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each metro centre to the centroid of its assigned postings."""
    return metros.refit_centres(*read_tables(spark, data_dir, "postings", "metros"))


def unlisted_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense clusters of postings outside all metros as candidates for the metro list."""
    return metros.find_unlisted_hubs(
        *read_tables(spark, data_dir, "postings", "metros")
    )


def search_title_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in postings between pairs of search titles."""
    return provenance.compute_title_overlap(read_table(spark, data_dir, "postings"))


def redundant_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search location's exclusive postings and find the location it overlaps with most."""
    return provenance.redundant_locations(read_table(spark, data_dir, "postings"))


def location_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster search locations into job markets by their shared postings."""
    return provenance.location_markets(read_table(spark, data_dir, "postings"))


def search_location_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of search locations that covers 90% of postings."""
    return provenance.compute_location_cover(read_table(spark, data_dir, "postings"))
