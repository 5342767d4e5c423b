"""Check that streams match batch results regardless of micro-batch boundaries, restarts and redelivery."""

import pytest
from pyspark.errors import StreamingQueryException

from jobatlas import cli
from jobatlas.queries import pages_sql, streams_sql
from jobatlas.queries.ingest import flatten_postings
from jobatlas.queries.pages import LABEL_COLUMNS
from jobatlas.streaming.catalog import start_by_name
from tests import brute_force
from tests.builders import fetch, hit, write_input_file, search_page
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    load,
    collect_rows,
    run_sql,
)


@pytest.fixture
def run_in_instalments(workspace, hostile_dir, tmp_path, crash_after):
    """Return a function that runs a stream over three input batches, the last backdated by a month.

    The stream crashes once after writing to the given table and is then restarted.
    """
    responses = load(hostile_dir, "search_pages")
    runs = [
        [row for row in responses if row["run_id"] == run_id] for run_id in (1, 2, 3)
    ]
    fetches = sorted(
        load(hostile_dir, "posting_pages"), key=lambda row: row["fetch_id"]
    )
    landing_dir = tmp_path / "landing"

    def run(name, crash_table):
        def process_available():
            start_by_name(
                workspace, str(landing_dir), name, files_per_batch=1
            ).awaitTermination()

        for table in ("postings", "metros"):
            write_input_file(landing_dir, table, load(hostile_dir, table))
        write_input_file(landing_dir, "search_pages", runs[0])
        write_input_file(landing_dir, "posting_pages", fetches[:500])
        process_available()
        write_input_file(landing_dir, "search_pages", runs[1])
        write_input_file(landing_dir, "posting_pages", fetches[500:750])
        with crash_after(crash_table), pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            process_available()
        write_input_file(landing_dir, "search_pages", runs[2] + runs[0], days_old=30)
        write_input_file(landing_dir, "posting_pages", fetches[400:], days_old=30)
        process_available()

    return run


def merged_postings(hostile_dir):
    return brute_force.Postings(load(hostile_dir, "postings")).merge_run_by_run(
        load(hostile_dir, "search_pages")
    )


def test_ingest(workspace, hostile_dir, run_in_instalments):
    run_in_instalments("ingest", workspace.postings)
    expected = merged_postings(hostile_dir).flat()
    assert_same_rows(collect_rows(flatten_postings(workspace)), expected)
    n_new = sum(row.n_new for row in workspace.new_per_location.read().collect())
    assert n_new == len(expected) - len(load(hostile_dir, "postings"))
    quarantined = workspace.quarantine.read().collect()
    assert len(quarantined) == len(set(quarantined)) > 0


def test_scrape(workspace, hostile_dir, run_in_instalments):
    run_in_instalments("scrape", workspace.postings)
    expected = merged_postings(hostile_dir).enrich(
        run_sql(pages_sql.CLASSIFY_DEGREE, hostile_dir).to_pylist()
    )
    assert_same_rows(collect_rows(flatten_postings(workspace)), expected.flat())


def test_enrich(workspace, hostile_dir, run_in_instalments):
    run_in_instalments("enrich", workspace.postings)
    assert_matches_sql(
        workspace.postings.read().select(*LABEL_COLUMNS),
        streams_sql.STREAM_ENRICH,
        hostile_dir,
    )


@pytest.mark.parametrize("crashing", ["postings", "degree_demand"])
def test_degree_demand(workspace, hostile_dir, run_in_instalments, crashing):
    run_in_instalments("degree-demand", getattr(workspace, crashing))
    assert_matches_sql(
        workspace.degree_demand.read(), streams_sql.STREAM_DEGREE_DEMAND, hostile_dir
    )


def test_announcements(workspace, hostile_dir, run_in_instalments):
    run_in_instalments("announcements", workspace.announcements)
    assert_matches_sql(
        workspace.announcements.read(), streams_sql.STREAM_NEW_POSTINGS, hostile_dir
    )


def test_search_health(workspace, hostile_dir, run_in_instalments):
    run_in_instalments("search-health", workspace.search_health)
    assert_matches_sql(
        workspace.search_health.read(), streams_sql.STREAM_SEARCH_HEALTH, hostile_dir
    )


def test_page_waits(workspace, hostile_dir, run_in_instalments):
    run_in_instalments("page-waits", workspace.page_waits)
    assert_matches_sql(
        workspace.page_waits.read(), streams_sql.STREAM_PAGE_WAIT, hostile_dir
    )


def test_run_split_across_files_is_fully_merged(workspace, hostile_dir, tmp_path):
    postings = load(hostile_dir, "postings")
    run_pages = [row for row in load(hostile_dir, "search_pages") if row["run_id"] == 1]
    write_input_file(tmp_path, "postings", postings)
    for offset in range(3):
        write_input_file(tmp_path, "search_pages", run_pages[offset::3])
    start_by_name(
        workspace, str(tmp_path), "ingest", files_per_batch=1
    ).awaitTermination()
    assert_same_rows(
        collect_rows(flatten_postings(workspace)),
        brute_force.Postings(postings).merge_run_by_run(run_pages).flat(),
    )


@pytest.mark.parametrize("as_large_tables", [False, True])
def test_run_split_across_batches_is_fully_merged(
    workspace, tmp_path, request, as_large_tables
):
    if as_large_tables:
        request.getfixturevalue("hot_keys")
    write_input_file(tmp_path, "posting_pages", [fetch(1, "c", "PhD")])
    first_batch = [
        search_page(1, 0, [hit("a", 30)]),
        search_page(2, 50, [hit("c", 10)]),
    ]
    for pages in (first_batch, [search_page(3, 25, [hit("b", 20)])]):
        write_input_file(tmp_path, "search_pages", pages)
        start_by_name(workspace, str(tmp_path), "scrape").awaitTermination()
    labels = workspace.postings.read().select("jobkey", "degree_classification")
    assert dict(labels.collect()) == {"a": None, "b": None, "c": "phd"}


@pytest.mark.parametrize("name", ["ingest", "scrape"])
def test_ingest_and_scrape_accept_custom_date_formats(workspace, tmp_path, name):
    hits = [
        hit("a", "Fri, 02 Jan 1970 00:00:00 EST"),
        hit("b", "02/01/1970"),
        hit("c", "yesterday"),
    ]
    write_input_file(tmp_path, "search_pages", [search_page(1, 0, hits)])
    write_input_file(tmp_path, "posting_pages", [])
    path_args = ["--data", str(tmp_path), "--workspace", workspace.root]
    assert (
        cli.main(
            [
                "stream",
                name,
                *path_args,
                "--wider-dates",
                "--date-patterns",
                "dd/MM/yyyy",
            ]
        )
        == 0
    )
    assert dict(workspace.postings.read().select("jobkey", "post_date").collect()) == {
        "a": 29 * 3600,
        "b": 24 * 3600,
    }
    assert [row.reason for row in workspace.quarantine.read().collect()] == [
        "unreadable_date"
    ]


def test_other_streams_reject_date_format_options(tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "stream",
                "enrich",
                "--data",
                str(tmp_path),
                "--workspace",
                str(tmp_path),
                "--wider-dates",
            ]
        )
    assert "ingest and scrape" in capsys.readouterr().err
