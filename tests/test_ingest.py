"""Pagination, merging and the jobs that write the postings table."""

import pytest

from jobatlas.operators import merge, paging, searches, strict_order
from jobatlas.operators.searches import SearchFailedError
from jobatlas.plans import enrich, ingest
from tests.builders import at, fetch, hit, posting, search_page, table

EXISTING_POSTINGS = [
    posting("a", 100, ["ml"], ["X"], "ms", jobtitle="a-old"),
    posting("b", 50, ["ds"], ["Y"], "phd", jobtitle="b-old"),
]
RUN_SEARCH_PAGES = [
    search_page(1, 0, [hit("c", 130, "c-1"), hit("b", 120, "b-new")]),
    search_page(2, 25, [hit("c", 110, "c-2"), hit("d", 90, "d-1")]),
    search_page(3, 50, [hit("a", 100, "a-new"), hit("e", 80, "e-1")]),
    search_page(4, 75, [hit("f", 200, "f-1"), hit("g", 70, "g-1")]),
    search_page(
        5,
        0,
        [hit("c", 130, "c-3"), hit("a", 100, "a-new")],
        loc="Z",
        loc_ord=1,
        total_results=2,
    ),
    search_page(6, 25, [hit("h", 10, "h-1")], loc="Z", loc_ord=1),
]


def state(workspace, *columns):
    return sorted(
        map(tuple, workspace.postings.read().select("jobkey", *columns).collect())
    )


def test_merge_and_replay(spark, workspace):
    workspace.start_from(table(spark, "postings", EXISTING_POSTINGS))
    pages = table(spark, "search_pages", RUN_SEARCH_PAGES * 2)
    ingest.ingest(workspace, pages)
    assert ingest.ingest(workspace, pages).isEmpty()
    assert state(
        workspace,
        "post_date",
        "jobtitle",
        "search_title",
        "search_location",
        "finished_processing",
    ) == [
        ("a", 100, "a-old", ["ml"], ["X", "Z"], True),
        ("b", 50, "b-old", ["ds", "ml"], ["Y", "X"], True),
        ("c", 110, "c-2", ["ml"], ["X", "Z"], False),
        ("d", 90, "d-1", ["ml"], ["X"], False),
    ]
    assert workspace.new_per_location.read().collect() == [(1, "X", 2)]


def test_initial_load_applies_no_cutoff(spark, workspace):
    ingest.ingest(workspace, table(spark, "search_pages", RUN_SEARCH_PAGES))
    assert state(workspace) == [(key,) for key in "abcdefg"]


def test_errors_and_invalid_hits_are_quarantined_or_fatal(spark, workspace):
    rows = [
        search_page(1, 0, [hit("a", 5), None, hit("", 5), hit("b", "soon")]),
        search_page(2, 25, None, error_message="limit reached"),
    ]
    pages = table(spark, "search_pages", rows * 2)
    with pytest.raises(SearchFailedError, match="limit reached"):
        ingest.ingest(workspace, pages, strict=True)
    assert workspace.postings.latest() is None and workspace.quarantine.latest() is None

    ingest.ingest(workspace, pages)
    assert state(workspace) == [("a",)]
    assert sorted(
        workspace.quarantine.read().select("response_id", "pos", "reason").collect()
    ) == [
        (1, 1, "no_jobkey"),
        (1, 2, "no_jobkey"),
        (1, 3, "unreadable_date"),
        (2, None, "error_response"),
    ]


def test_strict_search_errors_raises_only_on_unrecovered_errors(spark):
    recovered = [search_page(1, error_message="timed out"), search_page(2)]
    assert (
        searches.search_errors(table(spark, "search_pages", recovered), strict=True)
        .first()
        .recovered
    )
    with pytest.raises(SearchFailedError, match="account closed"):
        rows = [*recovered, search_page(3, 25, error_message="account closed")]
        searches.search_errors(table(spark, "search_pages", rows), strict=True)


def test_insert_only_ingest_appends_each_key_once(spark, workspace):
    workspace.start_from(table(spark, "postings", EXISTING_POSTINGS))
    pages = table(spark, "search_pages", RUN_SEARCH_PAGES)
    assert sorted(
        ingest.insert_new_postings(workspace, pages)
        .select("jobkey", "response_id")
        .collect()
    ) == [("c", 2), ("d", 2)]
    version = workspace.postings.latest()
    assert ingest.insert_new_postings(workspace, pages).isEmpty()
    assert workspace.postings.latest() == version
    assert state(workspace, "search_location") == [
        ("a", ["X"]),
        ("b", ["Y"]),
        ("c", ["X"]),
        ("d", ["X"]),
    ]


def test_searches_spanning_multiple_blocks(spark):
    n_pages = 3 * paging.PAGES_PER_BLOCK + 10
    block_size = paging.PAGES_PER_BLOCK
    missing_pages = {
        "whole": (),
        "at a block's end": (block_size - 1,),
        "at a block's start": (2 * block_size,),
        "a whole block": range(block_size, 2 * block_size),
        "the first page": (0,),
    }
    rows = [
        search_page(i * n_pages + n, 25 * n, loc=loc)
        for i, loc in enumerate(missing_pages)
        for n in range(n_pages)
        if n not in missing_pages[loc]
    ]
    pages = table(spark, "search_pages", rows)
    postings = table(spark, "postings", [])
    expected = {
        loc: min(missing, default=n_pages) for loc, missing in missing_pages.items()
    }
    assert {
        row.loc: row.pages_accepted
        for row in paging.summarize_search_outcomes(pages, postings).collect()
    } == expected
    assert paging.fresh_pages(pages, postings).count() == sum(expected.values())


@pytest.mark.parametrize("stale_page", [0, 2, 3, 7])
def test_stale_page_or_total_results_stops_pagination_across_blocks(
    spark, monkeypatch, stale_page
):
    monkeypatch.setattr(paging, "PAGES_PER_BLOCK", 3)
    rows = [
        search_page(n, 25 * n, [hit("new", 100 if n == stale_page else 101)])
        for n in range(12)
    ]
    rows += [
        search_page(20 + n, 25 * n, loc="Z", total_results=900 if n else 176)
        for n in range(12)
    ]
    outcomes = paging.summarize_search_outcomes(
        table(spark, "search_pages", rows), table(spark, "postings", EXISTING_POSTINGS)
    )
    assert sorted(
        outcomes.select("loc", "pages_accepted", "stop_reason").collect()
    ) == [
        ("X", stale_page, "cutoff"),
        ("Z", 8, "complete"),
    ]


def test_strict_order_reprocesses_only_dependent_searches(spark, calls_of):
    # Each search finds a posting listed in the next location, which triggers the cutoff for the next search.
    existing_rows = [posting(f"p{i}", 500, ["other"], [f"L{i + 1}"]) for i in range(5)]
    rows = [
        search_page(i, 0, [hit(f"p{i}", 500)], loc=f"L{i}", loc_ord=i) for i in range(5)
    ]
    rows += [
        search_page(i, 0, [hit(f"q{i}", 500)], loc=f"M{i}", loc_ord=i)
        for i in range(5, 500)
    ]
    pages = table(spark, "search_pages", rows)
    postings = table(spark, "postings", existing_rows)
    hit_counts = calls_of(strict_order, "_listings", lambda _, hits, *__: hits.count())
    accepted = sorted(
        row.loc
        for row in strict_order.fresh_pages_in_strict_order(pages, postings).collect()
    )
    assert accepted[:3] == ["L0", "L2", "L4"] and len(accepted) == 498
    assert hit_counts[0] == 500 and max(hit_counts[1:]) < 5


def test_each_run_merges_against_only_matching_existing_postings(
    spark, workspace, calls_of, monkeypatch
):
    monkeypatch.setattr(ingest, "RUNS_PER_PASS", 3)
    workspace.start_from(
        table(
            spark,
            "postings",
            [posting(f"old{run}", titles=["other"]) for run in range(4)],
        )
    )
    rows = [
        search_page(
            run, 0, [hit(f"old{run}", 500), hit("all", 5)], run_id=run, loc=f"L{run}"
        )
        for run in range(4)
    ]
    jobkeys_per_run = calls_of(
        merge,
        "last_merged",
        lambda _, postings: {row.jobkey for row in postings.collect()},
    )
    ingest.ingest_runs(
        workspace,
        table(spark, "search_pages", rows),
        {run: f"run-{run}-a" for run in range(4)},
    )
    assert jobkeys_per_run == [
        {"old0"},
        {"old1", "all"},
        {"old2", "all"},
        {"old3", "all"},
    ]
    assert state(workspace, "search_location")[0] == ("all", ["L0", "L1", "L2", "L3"])


def test_get_latest_posting_for_location(spark):
    postings = table(
        spark,
        "postings",
        [posting("b", 5), posting("a", 5), posting("c", 9, locations=["Y"])],
    )
    assert paging.get_latest_posting(postings, "ml", "X").first().jobkey == "a"


def test_enrichment_processes_only_pending_postings(spark, workspace, caplog):
    existing_rows = [
        posting("a", label="ms"),
        posting("b", company="Acme"),
        posting("c"),
        posting("d", url=None),
    ]
    workspace.start_from(table(spark, "postings", existing_rows))
    first_batch = [
        fetch(1, "a", "PhD"),
        fetch(2, "b", None),
        fetch(3, "b", ""),
        fetch(4, "b", "PhD"),
        fetch(5, "c", None),
    ]
    with caplog.at_level("INFO", "jobatlas"):
        enrich.enrich(workspace, table(spark, "posting_pages", first_batch))
    assert "3 postings are pending" in caplog.text
    enrich.enrich(
        workspace,
        table(spark, "posting_pages", [fetch(6, "b", "MS"), fetch(7, "c", "BS")]),
    )
    assert state(
        workspace, "finished_processing", "degree_classification", "fetch_id", "company"
    ) == [
        ("a", True, "ms", None, None),
        ("b", True, "unknown", 3, "Acme"),
        ("c", True, "undergrad", 7, None),
        ("d", False, None, None, None),
    ]


def test_apply_reviews_is_idempotent(spark, workspace):
    workspace.start_from(table(spark, "postings", EXISTING_POSTINGS))
    review_data = [
        ("a", 9, "phd"),
        ("a", 1, "undergrad"),
        ("a", 20, None),
        ("unknown key", 1, "ms"),
    ]
    rows = [
        {
            "review_id": i,
            "jobkey": key,
            "reviewed_at": at(second),
            "reviewed_degree": degree,
        }
        for i, (key, second, degree) in enumerate(review_data)
    ]
    reviews = table(spark, "degree_reviews", rows)
    for changed in (True, False):
        assert [
            row.changed for row in enrich.apply_reviews(workspace, reviews).collect()
        ] == [changed]
    assert state(workspace, "jobtitle", "degree_classification") == [
        ("a", "a-old", "phd"),
        ("b", "b-old", "phd"),
    ]
