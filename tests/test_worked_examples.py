"""Test queries on nine synthetic postings against hand-calculated expected rows."""

import math
from datetime import date

import pytest

from jobatlas.queries.catalog import all_queries
from tests.builders import (
    at,
    fetch,
    hit,
    write_input_file,
    metro_rows,
    posting,
    request,
    search_page,
)
from tests.compare import assert_same_rows, collect_rows

ML, DAY = "machine learning", 86400
LEAD_JOB_TITLE = "MACHINE-learning lead"
SHARED_URL = "https://jobs.example/p8"

# p2 lies midway between the first two metros, and p5 is exactly one degree from the first.
METROS = metro_rows(("B", 0, 0), ("a", 0, 1.5), ("Far", 50, 50))
POSTINGS = [
    posting(
        key,
        day * DAY,
        titles,
        locations,
        label,
        jobtitle=job_title,
        latitude=lat,
        longitude=lon,
        **overrides,
    )
    for key, day, titles, locations, label, job_title, lat, lon, overrides in [
        ("p1", 4, [ML, "ds"], "XY", "ms", "Data Analyst", 0, 0, {"company": "Acme"}),
        ("p2", 4, [ML], "X", "phd", LEAD_JOB_TITLE, 0, 0.75, {"company": "Acme"}),
        ("p3", 25, [ML], "X", "ms", "data clerk", 0, 1.5, {"company": "Zeta"}),
        ("p4", 32, [ML], "X", "other", "Computer Scientist", 0, 2, {"company": "Acme"}),
        ("p5", 32, [ML], "X", "undergrad", "Database admin", 1, 0, {}),
        ("p6", 3, [ML, "ds"], "Y", "ms", "Chef", 0, 0, {"company": "Zeta"}),
        ("p7", 1, ["ds"], "YY", None, " ", math.nan, None, {"url": SHARED_URL}),
        ("p8", 1, ["ds"], "Y", None, "Cook", 91, 0, {}),
        ("p9", 1, [], "Y", None, "Cook", 0, 0, {"url": None}),
    ]
]
POSTING_PAGES = [
    *[
        fetch(
            1,
            "p1",
            "<title>MS or PhD</title><script>BS</script><p> <p>Master's  degree<!--ms or phd-->",
        )
    ]
    * 2,
    *(
        fetch(fetch_id, "p8", body)
        for fetch_id, body in [(2, None), (3, "MSc"), (4, "master's degree")]
    ),
    fetch(5, "p2", "doctoral"),
    fetch(6, "p3", "BS"),
]
REVIEWS = [
    {
        "review_id": review_id,
        "fetch_id": fetch_id,
        "reviewed_at": at(second),
        "reviewed_degree": degree,
    }
    for review_id, (fetch_id, second, degree) in enumerate(
        [
            (1, 9, "ms"),
            (1, 1, "phd"),
            (2, 1, "ms"),
            (3, 1, None),
            (4, 1, "ms"),
            (6, 1, "undergrad"),
        ]
    )
]
MIDPOINT_COORDINATES = {"latitude": 0, "longitude": 0.75}
LOCATION_Z_HITS = [
    hit("p2", 1, "Renamed", **MIDPOINT_COORDINATES),
    hit("p2", 1, "Renamed again", **MIDPOINT_COORDINATES),
    hit("p7", "soon", " "),
]
SEARCH_PAGES = [
    *[
        search_page(
            1,
            0,
            [
                hit("p2", 5 * DAY, LEAD_JOB_TITLE, **MIDPOINT_COORDINATES),
                None,
                hit("new", 5 * DAY, "New"),
            ],
            title="ds",
        )
    ]
    * 2,
    search_page(2, 25, [hit("old", 4 * DAY)], title="ds"),
    search_page(3, 0, LOCATION_Z_HITS, title="ds", loc="Z", loc_ord=2),
    search_page(4, 0, None, title="ds", loc="x", loc_ord=5, error_message=""),
]

# Maps each query name to the columns to compare, followed by all expected rows.
EXPECTED = {
    "degree_demand_by_metro": (
        "degree_classification closest_city count total city_rank degree_rank",
        ("undergrad", "others", 1, 1, 1, 1),
        ("ms", "B", 1, 2, 2, 2),
        ("phd", "B", 1, 2, 2, 4),
        ("ms", "a", 1, 2, 3, 2),
        ("other", "a", 1, 2, 3, None),
    ),
    "degree_bar_series": (
        "degree_classification series_rank color cities counts",
        ("ms", 1, "royalblue", "B|a", "1|1"),
        ("phd", 2, "coral", "B", "1"),
    ),
    "city_totals": (
        "jobkey closest_city total same_degree",
        *[
            ("p1", "B", 3, 2),
            ("p2", "B", 3, 1),
            ("p6", "B", 3, 2),
            ("p9", "B", 3, None),
        ],
        *[("p3", "a", 2, 1), ("p4", "a", 2, 1)],
        *[("p5", "others", 1, 1), ("p7", "others", 1, None), ("p8", "others", 1, None)],
    ),
    "outside_metro_points": (
        "jobkey latitude longitude color",
        ("p5", 1.0, 0.0, "sienna"),
    ),
    "graduate_share_by_metro": (
        "title closest_city n_known n_graduate graduate_share quotient",
        (ML, "B", 2, 2, 1.0, 4 / 3),
        (ML, "a", 1, 1, 1.0, 4 / 3),
        (ML, "others", 1, 0, 0.0, 0.0),
        ("ds", "B", 2, 2, 1.0, 1.0),
    ),
    "top_employers_by_metro": (
        "closest_city place company n_postings n_graduate share",
        ("B", 1, "Acme", 2, 2, 2 / 3),
        ("B", 2, "Zeta", 1, 1, 1 / 3),
        ("a", 1, "Zeta", 1, 1, 1.0),
    ),
    "degree_trend_weekly": (
        "title week_start degree_classification n_postings share share_4_weeks",
        (ML, date(1970, 1, 5), "ms", 1, 0.5, 0.5),
        (ML, date(1970, 1, 5), "phd", 1, 0.5, 0.5),
        (ML, date(1970, 1, 26), "ms", 1, 1.0, 2 / 3),
        (ML, date(1970, 2, 2), "other", 1, 0.5, 1 / 3),
        (ML, date(1970, 2, 2), "undergrad", 1, 0.5, 1 / 3),
        ("ds", date(1969, 12, 29), "ms", 1, 1.0, 1.0),
        ("ds", date(1970, 1, 5), "ms", 1, 1.0, 1.0),
    ),
    "metro_catchments": (
        "city n_in_range n_shared n_assigned mean_distance",
        ("B", 4, 1, 4, 0.1875),
        ("a", 3, 1, 2, 0.25),
        ("Far", 0, 0, 0, None),
    ),
    "refit_metro_centres": (
        "city lat lon n_postings",
        *[("B", 0.0, 0.1875, 4), ("a", 0.0, 1.75, 2), ("Far", 50.0, 50.0, 0)],
    ),
    "search_title_overlap": (
        "title_a title_b n_a n_b n_shared jaccard",
        ("ds", ML, 4, 6, 2, 0.25),
    ),
    "high_water_marks": (
        "title loc mark newest_jobkey n_postings",
        (ML, "X", 32.0 * DAY, "p4", 5),
        (ML, "Y", 4.0 * DAY, "p1", 2),
        ("ds", "X", 4.0 * DAY, "p1", 1),
        ("ds", "Y", 4.0 * DAY, "p1", 4),
    ),
    "postings_audit": (
        "jobkey fault",
        ("p4", "bad_label"),
        *[
            ("p7", "no_jobtitle"),
            ("p7", "no_coordinates"),
            ("p7", "bad_provenance"),
            ("p7", "shared_url"),
        ],
        *[("p8", "coordinates_out_of_range"), ("p8", "shared_url")],
        *[("p9", "no_url"), ("p9", "bad_provenance")],
    ),
    "degree_evidence": (
        "fetch_id node_no kind node_text",
        *[
            (1, 0, "ms", "MS or PhD"),
            (1, 0, "phd", "MS or PhD"),
            (1, 1, "undergrad", "Master's  degree"),
        ],
        *[(1, 2, "ms", "ms or phd"), (1, 2, "phd", "ms or phd")],
        *[(4, 0, "undergrad", "master's degree"), (6, 0, "undergrad", "BS")],
    ),
    "top_evidence_texts": (
        "kind place phrase n_urls n_pages",
        *[("ms", 1, "ms or phd", 1, 1), ("phd", 1, "ms or phd", 1, 1)],
        *[("undergrad", 1, "master's degree", 2, 2), ("undergrad", 2, "bs", 1, 1)],
    ),
    "enrichment_backlog": (
        "jobkey n_fetches fetch_id page_state backlog",
        *[
            ("p7", 3, 3, "ready", 3),
            ("p8", 3, 3, "ready", 3),
            ("p9", 0, None, "no_url", 3),
        ],
    ),
    "attach_html": ("jobkey fetch_id page_text", ("p7", 3, "MSc"), ("p8", 3, "MSc")),
    "relabel_with_keywords": (
        "jobkey stored_label new_label changed",
        *[
            ("p1", "ms", "ms/phd", True),
            ("p2", "phd", "phd", False),
            ("p3", "ms", "undergrad", True),
        ],
    ),
    "classifier_confusion": (
        "reviewed_degree rule_label n_pages share_of_reviewed share_of_rule",
        *[
            ("ms", "ms/phd", 1, 0.5, 1.0),
            ("ms", "undergrad", 1, 0.5, 0.5),
            ("undergrad", "undergrad", 1, 1.0, 0.5),
        ],
    ),
    "search_coverage": (
        "loc n_planned n_responses coverage",
        *[
            ("X", 2, 3, "landed"),
            ("Z", 1, 1, "landed"),
            ("Q", 1, 0, "not_landed"),
            ("x", 0, 1, "unplanned"),
        ],
    ),
    "flatten_results": (
        "response_id pos search_rank jobkey",
        *[(1, 0, 1, "p2"), (1, 1, 2, None), (1, 2, 3, "new"), (2, 0, 26, "old")],
        *[(3, 0, 1, "p2"), (3, 1, 2, "p2"), (3, 2, 3, "p7")],
    ),
    "sighting_history": (
        "jobkey first_seen last_seen n_hits n_runs n_locations best_rank is_stored",
        ("p2", at(1), at(3), 3, 1, 2, 1, True),
        ("p7", at(3), at(3), 1, 1, 1, 3, True),
        ("new", at(1), at(1), 1, 1, 1, 3, False),
        ("old", at(2), at(2), 1, 1, 1, 26, False),
    ),
    "stale_posting_fields": (
        "jobkey response_id stored_jobtitle latest_jobtitle title_changed moved",
        ("p2", 3, LEAD_JOB_TITLE, "Renamed again", True, False),
    ),
    "missed_postings": (
        "jobkey n_hits first_response_id post_date",
        ("old", 1, 2, 4.0 * DAY),
    ),
    "last_hit_per_search": (
        "jobkey loc pos jobtitle",
        *[
            ("p2", "X", 0, LEAD_JOB_TITLE),
            ("new", "X", 2, "New"),
            ("p2", "Z", 1, "Renamed again"),
        ],
    ),
    "merge_provenance": (
        "jobkey search_title search_location titles_added locations_added n_searches",
        ("p2", f"{ML}|ds", "X|Z", 1, 1, 2),
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("worked")
    input_tables = {
        "postings": POSTINGS,
        "metros": METROS,
        "posting_pages": POSTING_PAGES,
        "degree_reviews": REVIEWS,
        "search_pages": SEARCH_PAGES,
        "raw_responses": [request(1, title="ds")],
        "scrape_runs": [
            {"run_id": 1, "title": "ds", "given_locations": ["X", "X", "Z", "Q", None]}
        ],
        "gazetteer_lines": [],
    }
    for name, rows in input_tables.items():
        write_input_file(input_dir, name, rows)
    return str(input_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, name):
    columns, *expected_rows = EXPECTED[name]
    actual_df = all_queries()[name](spark, data_dir).select(columns.split())
    assert_same_rows(
        collect_rows(actual_df),
        [dict(zip(columns.split(), row, strict=True)) for row in expected_rows],
    )


def test_posting_with_two_titles_counts_once_in_grand_total(spark, data_dir):
    rollup_df = all_queries()["degree_demand_rollup"](spark, data_dir).filter(
        "rolled_up in (3, 7)"
    )
    totals_df = rollup_df.select("title", "n_postings", "n_companies")
    assert sorted(totals_df.collect()) == [("(all)", 6, 2), ("ds", 2, 2), (ML, 5, 2)]
