"""DDL schemas for all tables. Schemas are never inferred from files."""

POSTINGS = """
    jobkey string, jobtitle string, url string, post_date double,
    latitude double, longitude double, company string, snippet string,
    search_title array<string>, search_location array<string>,
    finished_processing boolean, degree_classification string
"""

HIT = """struct<
    jobkey: string, jobtitle: string, url: string, post_date: string,
    latitude: double, longitude: double, company: string, snippet: string
>"""

_REQUEST_FIELDS = """
    response_id bigint, run_id bigint, title string, loc string, loc_ord bigint,
    result_start int, fetched_at timestamp
"""

SEARCH_PAGES = (
    f"{_REQUEST_FIELDS}, total_results int, error_message string, results array<{HIT}>"
)
RAW_RESPONSES = f"{_REQUEST_FIELDS}, body_json string"
POSTING_PAGES = (
    "fetch_id bigint, url string, fetched_at timestamp, http_status int, html binary"
)
SCRAPE_RUNS = (
    "run_id bigint, title string, started_at timestamp, given_locations array<string>"
)
GAZETTEER_LINES = "line_no bigint, csv_line string"
LOCATIONS = "loc_ord bigint, loc string"
METROS = "ord bigint, city string, lat double, lon double"
DISTRICT_CENTRES = "district_id bigint, district string, lat double, lon double"
TITLE_LABELS = (
    "label_id bigint, title string, jobtitle string, relevant boolean, held_out boolean"
)
DEGREE_REVIEWS = """
    review_id bigint, jobkey string, fetch_id bigint, reviewed_at timestamp,
    reviewed_degree string, held_out boolean
"""
OCCUPATION_LABELS = (
    "label_id bigint, jobtitle string, occupation string, held_out boolean"
)

TABLES = {
    "postings": POSTINGS,
    "scrape_runs": SCRAPE_RUNS,
    "search_pages": SEARCH_PAGES,
    "raw_responses": RAW_RESPONSES,
    "posting_pages": POSTING_PAGES,
    "gazetteer_lines": GAZETTEER_LINES,
    "metros": METROS,
    "district_centres": DISTRICT_CENTRES,
    "title_labels": TITLE_LABELS,
    "degree_reviews": DEGREE_REVIEWS,
    "occupation_labels": OCCUPATION_LABELS,
}

# Workspace table schemas. Stored postings reference each label's source page by fetch_id instead of
# embedding it, and may include their hit's extra fields as a JSON object.
STORED_POSTINGS = f"{POSTINGS}, fetch_id bigint, extra_json string"
IMPORTED_PAGES = "jobkey string, url string, html binary"
URL_LABELS = "url string, fetch_id bigint, degree_classification string"
REJECTS = """
    response_id bigint, run_id bigint, loc_ord bigint, title string, loc string, result_start int,
    pos int, jobkey string, reason string, detail string
"""
REJECTED_LINES = f"{GAZETTEER_LINES}, fault string"
NEW_PER_LOCATION = "run_id bigint, loc string, n_new bigint"
ANNOUNCEMENTS = """
    jobkey string, response_id bigint, title string, loc string, fetched_at timestamp,
    jobtitle string, url string
"""
DEGREE_DEMAND = """
    title string, closest_city string, degree_classification string, n_postings bigint, n_streamed bigint
"""
SEARCH_HEALTH = """
    title string, hour_start timestamp, n_responses bigint, n_errors bigint, n_empty bigint, n_hits bigint
"""
PAGE_WAITS = (
    "url string, first_seen timestamp, first_page timestamp, wait_seconds bigint"
)
REQUESTS = {
    "search": "run_id bigint, loc_ord bigint, title string, loc string, result_start int, attempts bigint",
    "page": "url string, n_postings bigint, attempts bigint",
}

_POINT_FIELDS = (
    "jobkey string, degree_classification string, latitude double, longitude double"
)
REPORTS = {
    "bars": """
        degree_classification string, closest_city string, count bigint, total bigint,
        city_rank int, degree_rank int
    """,
    "map": f"{_POINT_FIELDS}, jobtitle string, color string",
    "outside": f"{_POINT_FIELDS}, color string",
}
