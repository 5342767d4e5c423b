"""Tests for query plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from jobatlas.operators import pages as page_operators
from jobatlas.plans import ingest as ingest_job
from jobatlas.queries import ingest, pages, places, reports, searches
from jobatlas.sources.tables import read_table, read_tables
from tests.compare import explain_plan

# The JVM does not JIT-compile methods above this size, so they run dozens of times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


def get_shuffled_columns(plan) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\nInput .*: (.*)$", plan, re.MULTILINE)


def get_scanned_columns(plan) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: (.*)", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_degree_demand_pushes_down_filter_and_shuffles_only_counts(spark, small_dir):
    plan = explain_plan(reports.degree_demand_by_metro(spark, small_dir))
    assert "EqualTo(finished_processing,true)" in plan
    assert not get_scanned_columns(plan) & {
        "jobkey",
        "url",
        "snippet",
        "search_location",
    }
    assert all("count" in columns for columns in get_shuffled_columns(plan))


@pytest.mark.parametrize(
    "query",
    [
        places.nearest_metro,
        places.nearest_district,
        reports.city_totals,
        reports.outside_metro_points,
    ],
)
def test_nearest_centre_lookup_avoids_shuffle(spark, small_dir, query):
    plan = explain_plan(query(spark, small_dir))
    assert not get_shuffled_columns(plan) and "NestedLoop" not in plan


@pytest.mark.parametrize(
    "query",
    [reports.degree_bar_series, reports.outside_metro_points, reports.city_totals],
)
def test_inlined_metros_stay_under_jit_size_limit(spark, small_dir, query):
    df = query(spark, small_dir)
    df.collect()
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen"))
    assert max(map(int, sizes)) < JIT_METHOD_SIZE_LIMIT


@pytest.mark.parametrize(
    "query", [pages.classify_degree, pages.relabel_with_keywords, pages.degree_evidence]
)
def test_large_page_tables_are_parsed_once_without_shuffling_html(
    spark, small_dir, query
):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 256)
    try:
        plan = explain_plan(query(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert get_shuffled_columns(plan) and not any(
        "html" in columns for columns in get_shuffled_columns(plan)
    )
    assert plan.count("regexp_extract_all(CASE WHEN") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        ingest.fresh_pages,
        ingest.merge_provenance,
        searches.sighting_history,
        searches.approx_search_reach,
    ],
)
def test_unused_hit_fields_are_pruned(spark, small_dir, query):
    assert not get_scanned_columns(explain_plan(query(spark, small_dir))) & {
        "snippet",
        "url",
        "jobtitle",
        "company",
    }


def test_merge_scans_search_pages_three_times(
    spark, small_dir, workspace, hot_keys, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path, **options):
        plans.append("" if "quarantine" in path else explain_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    search_pages, postings = read_tables(spark, small_dir, "search_pages", "postings")
    ingest_job.ingest(workspace.start_from(postings), search_pages)
    assert len(re.findall(r"Location: .*search_pages\.parquet", "".join(plans))) == 3


def test_deduplication_shuffles_only_duplicate_pages(spark, small_dir, calls_of):
    fetches = read_table(spark, small_dir, "posting_pages")
    shuffled_counts = calls_of(
        type(fetches), "dropDuplicates", lambda _, df, *__: df.count()
    )
    page_operators.decode_pages(fetches)
    duplicates = fetches.groupBy("fetch_id").count().filter("count > 1").collect()
    assert shuffled_counts == [sum(row["count"] for row in duplicates)]


def test_parses_one_fetch_per_posting_url(spark, small_dir, calls_of):
    fetches, postings = read_tables(spark, small_dir, "posting_pages", "postings")
    parsed_counts = calls_of(
        page_operators,
        "with_label",
        lambda df, *_: df.select("fetch_id").distinct().count(),
    )
    n_labels = page_operators.url_labels(fetches, postings).count()
    assert (
        parsed_counts == [n_labels]
        and n_labels
        < page_operators.landed(fetches).join(postings, "url", "left_semi").count()
    )
