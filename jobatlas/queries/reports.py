"""Queries on degree demand: count tables, chart series and maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobatlas.defaults import TITLE
from jobatlas.operators import demand, maps, selection, skew
from jobatlas.operators.demand import CITY, LABEL
from jobatlas.plans import analyse, tasks
from jobatlas.plans.workspace import Workspace
from jobatlas.sources.tables import read_table, read_tables


def processed_for_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed postings for the default title, before relevance filtering."""
    processed_df = selection.filter_finished_for_title(
        read_table(spark, data_dir, "postings"), TITLE
    )
    return processed_df.select("jobkey", "jobtitle", LABEL)


def relevant_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled, relevant postings for each search title, with the columns needed for analysis."""
    relevant_df = selection.select_relevant_postings(
        read_table(spark, data_dir, "postings")
    )
    return relevant_df.select(
        "title", "jobkey", "jobtitle", "latitude", "longitude", LABEL
    )


def degree_demand_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by required degree and metro for the default title."""
    return analyse.build_count_table(
        analyse.locate_postings(*read_tables(spark, data_dir, "postings", "metros"))
    )


def degree_demand_all_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by required degree and metro for each search title."""
    summary_df = demand.degree_city_summary(_load_located_postings(spark, data_dir))
    return summary_df.withColumnRenamed("count", "n_postings").drop("degree_rank")


def degree_bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one stacked bar series per degree for the default title, with pipe-delimited cities and counts."""
    series_df = demand.bar_series(_load_located_postings(spark, data_dir, TITLE)).drop(
        "title"
    )
    return series_df.withColumns(
        {
            col_name: F.array_join(F.col(col_name).cast("array<string>"), "|")
            for col_name in ("cities", "counts")
        }
    )


def city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting with its metro's labelled posting counts, overall and for the same degree."""
    located_df = selection.with_closest_city(
        *read_tables(spark, data_dir, "postings", "metros")
    )
    return demand.with_city_totals(located_df).select(
        "jobkey", CITY, LABEL, "total", "same_degree"
    )


def degree_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute subtotals of distinct postings for every combination of title, metro and degree."""
    return demand.demand_rollup(
        selection.with_closest_city(*read_tables(spark, data_dir, "postings", "metros"))
    )


def degree_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly distribution of required degrees for each search title."""
    return demand.weekly_trend(
        selection.select_relevant_postings(read_table(spark, data_dir, "postings"))
    )


def graduate_share_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each metro's share of graduate-level postings with the share across all locations."""
    return demand.graduate_share(_load_located_postings(spark, data_dir))


def radius_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-metro posting counts across assignment radii."""
    return demand.radius_sensitivity(
        *read_tables(spark, data_dir, "postings", "metros")
    )


def top_employers_by_metro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies in each metro by number of graduate-level postings."""
    return demand.top_employers(
        selection.with_closest_city(*read_tables(spark, data_dir, "postings", "metros"))
    )


def degree_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map points for the default title, coloured by degree."""
    return maps.map_points(
        selection.select_relevant_postings(
            read_table(spark, data_dir, "postings"), TITLE
        )
    )


def outside_metro_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coloured map points for the default title's postings with no metro in range."""
    return maps.outside_points(_load_located_postings(spark, data_dir, TITLE))


def degree_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the degree map into grid cells at three zoom levels, for when there are too many points to plot."""
    return maps.map_grid(read_table(spark, data_dir, "postings"))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 500 weighted map points per degree."""
    return maps.sample_points(read_table(spark, data_dir, "postings"))


def analyse_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three reports for the default title, then read them back and summarise them."""
    workspace = Workspace.temporary(spark)
    analyse.publish_reports(
        workspace,
        TITLE,
        analyse.locate_postings(*read_tables(spark, data_dir, "postings", "metros")),
    )
    return analyse.summarise_reports(analyse.read_reports(workspace, TITLE))


def analyse_with_learned_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reports for all titles using the learned filter and join the results to each labelled posting."""
    workspace = Workspace.temporary(spark)
    tasks.run_task("analyse", workspace, data_dir, title=None, learned=True)
    reports = analyse.read_reports(workspace, None)
    postings_df, metros_df = read_tables(spark, data_dir, "postings", "metros")
    candidates_df = selection.with_closest_city(
        selection.select_candidates(postings_df), metros_df
    )
    for report_name, flag_col in (("map", "kept"), ("outside", "outside")):
        candidates_df = candidates_df.join(
            reports[report_name].select("title", "jobkey", F.lit(True).alias(flag_col)),
            ["title", "jobkey"],
            "left",
        )
    bars_df = reports["bars"].withColumn("kept", F.lit(True))
    return (
        skew.salted_join(
            candidates_df, bars_df, ["title", LABEL, CITY, "kept"], ["jobkey"], "left"
        )
        .select(
            "title",
            "jobkey",
            "jobtitle",
            LABEL,
            CITY,
            "kept",
            "outside",
            "count",
            "total",
            "city_rank",
        )
        .fillna(False)
    )


def scrape_then_analyse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scrape and analyse tasks and return the updated counts alongside the baseline counts."""
    workspace = Workspace.temporary(spark)
    tasks.run_task("scrape", workspace, data_dir)
    tasks.run_task("analyse", workspace, data_dir, title=TITLE)
    baseline_df = demand.degree_city_counts(
        _load_located_postings(spark, data_dir, TITLE)
    ).withColumnRenamed("count", "count_before")
    return (
        analyse.read_reports(workspace, TITLE)["bars"]
        .join(baseline_df, [LABEL, CITY], "left")
        .select(LABEL, CITY, "count", "total", "count_before")
        .fillna({"count_before": 0})
    )


def _load_located_postings(
    spark: SparkSession, data_dir: str, title: str | None = None
) -> DataFrame:
    postings_df, metros_df = read_tables(spark, data_dir, "postings", "metros")
    return selection.with_closest_city(
        selection.select_relevant_postings(postings_df, title), metros_df
    )
