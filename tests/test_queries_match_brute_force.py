"""Check order-dependent queries against a sequential reference implementation over the same tables."""

import json
import math
from collections import Counter
from contextlib import suppress
from fractions import Fraction

import pytest

from jobatlas.operators import cover
from jobatlas.plans import tasks
from jobatlas.queries import (
    ingest,
    ingest_sql,
    learning,
    pages_sql,
    places,
    reports,
    reports_sql,
    searches_sql,
    streams,
)
from tests import brute_force
from tests.builders import write_input_file
from tests.compare import assert_same_rows, load, collect_rows, run_sql


@pytest.fixture(params=["dirty_dir", "hostile_dir"])
def data_dir(request):
    if request.param == "hostile_dir":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(request.param)


def load_stored_postings(data_dir):
    return brute_force.Postings(load(data_dir, "postings"))


def compute_page_labels(data_dir):
    return run_sql(pages_sql.CLASSIFY_DEGREE, data_dir).to_pylist()


def build_enriched_postings(data_dir):
    def search_key(row):
        return row["run_id"], row["title"], row["loc"]

    planned_keys = set(
        map(search_key, run_sql(searches_sql.SEARCH_PLAN, data_dir).to_pylist())
    )
    pages = [
        page
        for page in load(data_dir, "search_pages")
        if search_key(page) in planned_keys
    ]
    return (
        load_stored_postings(data_dir)
        .merge_run_by_run(pages)
        .enrich(compute_page_labels(data_dir))
    )


def test_fresh_pages_strict_order(spark, data_dir):
    pages = load(data_dir, "search_pages")
    expected = load_stored_postings(data_dir).merge(pages, strict_order=True)
    assert len(expected) < len(load_stored_postings(data_dir).merge(pages))
    assert_same_rows(
        collect_rows(ingest.fresh_pages_strict_order(spark, data_dir)), expected
    )


def test_ingest_strict_order(spark, data_dir):
    expected = load_stored_postings(data_dir)
    expected.merge(load(data_dir, "search_pages"), strict_order=True)
    assert_same_rows(
        collect_rows(ingest.ingest_strict_order(spark, data_dir)), expected.flat()
    )


def test_stream_ingest(spark, data_dir):
    expected = load_stored_postings(data_dir).merge_run_by_run(
        load(data_dir, "search_pages")
    )
    assert_same_rows(
        collect_rows(streams.stream_ingest(spark, data_dir)), expected.flat()
    )


def test_stream_scrape(spark, data_dir):
    expected = (
        load_stored_postings(data_dir)
        .merge_run_by_run(load(data_dir, "search_pages"))
        .enrich(compute_page_labels(data_dir))
    )
    assert_same_rows(
        collect_rows(streams.stream_scrape(spark, data_dir)), expected.flat()
    )


def test_scrape_task(spark, data_dir):
    assert_same_rows(
        collect_rows(ingest.scrape_task(spark, data_dir)),
        build_enriched_postings(data_dir).flat(),
    )


def test_scrape_recovers_from_crash_after_every_write(
    workspace, hostile_dir, crash_after
):
    for n_crashes in range(10):
        with suppress(RuntimeError), crash_after(workspace.postings):
            tasks.run_task("scrape", workspace, hostile_dir)
            break
    assert n_crashes == len(list(workspace.postings.versions())) >= 4
    assert_same_rows(
        collect_rows(ingest.flatten_postings(workspace)),
        build_enriched_postings(hostile_dir).flat(),
    )
    quarantined = workspace.quarantine.read().collect()
    assert len(quarantined) == len(set(quarantined)) > 0


def test_scrape_then_analyse(spark, data_dir, tmp_path):
    write_input_file(
        tmp_path, "postings", build_enriched_postings(data_dir).rows.values()
    )
    write_input_file(tmp_path, "metros", load(data_dir, "metros"))
    key = ["degree_classification", "closest_city"]
    before, after = (
        run_sql(reports_sql.DEGREE_DEMAND_BY_METRO, folder)
        .select([*key, "count", "total"])
        .to_pylist()
        for folder in (data_dir, tmp_path)
    )
    counts = {tuple(map(row.get, key)): row["count"] for row in before}
    expected = [
        row | {"count_before": counts.get(tuple(map(row.get, key)), 0)} for row in after
    ]
    assert_same_rows(
        collect_rows(reports.scrape_then_analyse(spark, data_dir)), expected
    )


def test_search_location_cover(spark, data_dir):
    location_lists = [row["search_location"] for row in load(data_dir, "postings")]
    counts = Counter(loc for locations in location_lists for loc in set(locations))
    coverage = Fraction(9, 10)
    expected = [
        {"loc": loc, "n_postings": counts[loc]}
        for loc in brute_force.greedy_cover(location_lists, coverage, cover.SLACK)
    ]
    assert_same_rows(
        collect_rows(places.search_location_cover(spark, data_dir)), expected
    )
    assert len(expected) <= math.ceil(
        Fraction(11, 10) * len(brute_force.greedy_cover(location_lists, coverage))
    )


def test_ingest_whole_hits(spark, data_dir):
    def normalise_extras(row):
        extra = json.loads(row.get("extra_json") or "null")
        return row | {
            "extra_json": json.dumps(extra, sort_keys=True),
            "promoted": row.get("promoted"),
        }

    expected = load_stored_postings(data_dir)
    expected.merge(
        [brute_force.parsed(row, whole=True) for row in load(data_dir, "raw_responses")]
    )
    actual = collect_rows(ingest.ingest_whole_hits(spark, data_dir))
    assert_same_rows(
        list(map(normalise_extras, actual)),
        list(map(normalise_extras, expected.flat())),
    )


def test_outstanding_requests(spark, data_dir, tmp_path):
    def request_key(row, start):
        return *(row[name] for name in brute_force.SEARCH_KEY), start

    raw = list(map(brute_force.parsed, load(data_dir, "raw_responses")))
    landed = load(data_dir, "search_pages")
    attempts = {
        (*request_key(page, page["result_start"]), page["response_id"])
        for page in raw + landed
    }
    attempt_counts = Counter(attempt[:-1] for attempt in attempts)
    all_pages = [page | {"response_id": 2 * page["response_id"]} for page in raw]
    all_pages += [
        page | {"response_id": 2 * page["response_id"] + 1} for page in landed
    ]
    write_input_file(tmp_path, "search_pages", all_pages)
    write_input_file(tmp_path, "postings", load(data_dir, "postings"))
    outcomes = {
        request_key(row, 0): row
        for row in run_sql(ingest_sql.SEARCH_OUTCOMES, tmp_path).to_pylist()
    }
    expected = []
    for search in run_sql(searches_sql.SEARCH_PLAN, data_dir).to_pylist():
        outcome = outcomes.get(
            request_key(search, 0), {"stop_reason": "missing", "stop_start": 0}
        )
        if outcome["stop_reason"] in ("missing", "error"):
            key = request_key(search, outcome["stop_start"])
            expected.append(("search", *key, None, None, attempt_counts[key]))

    merged = load_stored_postings(data_dir)
    fetches = {row["fetch_id"]: row for row in load(data_dir, "posting_pages")}.values()
    merged.merge(all_pages)
    pending = Counter(
        row["url"]
        for row in merged.rows.values()
        if row["url"] and not row["finished_processing"]
    )
    fetched_urls = {row["url"] for row in fetches if row["html"] is not None}
    n_fetches = Counter(r["url"] for r in fetches)
    expected += [
        ("page", *[None] * 5, url, n, n_fetches[url])
        for url, n in pending.items()
        if url not in fetched_urls
    ]
    assert Counter(ingest.outstanding_requests(spark, data_dir).collect()) == Counter(
        expected
    )


def test_analyse_with_learned_filter(spark, data_dir):
    scored = learning.relevant_postings_learned(spark, data_dir).collect()
    predicted = {(row.title, row.jobkey): row.predicted for row in scored}
    cities = {
        row["jobkey"]: row["closest_city"]
        for row in run_sql(reports_sql.CITY_TOTALS, data_dir).to_pylist()
    }
    postings = load_stored_postings(data_dir).rows
    candidates = [
        (
            title,
            key,
            postings[key]["jobtitle"],
            postings[key]["degree_classification"],
            cities[key],
            is_relevant,
        )
        for (title, key), is_relevant in predicted.items()
        if postings[key]["degree_classification"] is not None
    ]
    counts = Counter(
        (title, label, city)
        for title, _, _, label, city, is_relevant in candidates
        if is_relevant
    )
    totals = Counter((title, city) for title, _, city in counts.elements())

    def compute_chart_fields(title, _key, _jobtitle, label, city, is_relevant):
        if not is_relevant:
            return False, None, None, None
        ranked = sorted(
            (total, group_city)
            for (group_title, group_city), total in totals.items()
            if group_title == title
        )
        total = totals[title, city]
        return (
            city == "others",
            counts[title, label, city],
            total,
            ranked.index((total, city)) + 1,
        )

    expected = Counter(
        (*candidate, *compute_chart_fields(*candidate)) for candidate in candidates
    )
    assert (
        Counter(reports.analyse_with_learned_filter(spark, data_dir).collect())
        == expected
    )
