"""DuckDB SQL reference implementations of the ingestion queries."""

from jobatlas.queries.searches_sql import BODIES_CTE, HITS_CTE

_SEARCH_KEY = "run_id, loc_ord, title, loc"
_FIELDS = "jobtitle, url, post_date, latitude, longitude, company, snippet"


def _list_to_string(list_expr: str) -> str:
    return f"coalesce(list_aggregate({list_expr}, 'string_agg', '|'), '')"


_MARKS_CTE = """
marks AS (
    SELECT title, loc, max(post_date) AS mark, first(jobkey ORDER BY post_date DESC, jobkey) AS newest_jobkey,
           count(DISTINCT jobkey) AS n_postings
    FROM (SELECT *, unnest(search_location) AS loc FROM (SELECT *, unnest(search_title) AS title FROM postings))
    WHERE title IS NOT NULL AND loc IS NOT NULL
    GROUP BY title, loc
)"""

_ACCEPTED_CTE = f"""{HITS_CTE}, {_MARKS_CTE},
standing AS (
    SELECT r.*, mark, seconds AS first_date
    FROM responses r LEFT JOIN marks USING (title, loc) LEFT JOIN dates ON dates.post_date = r.results[1].post_date
    QUALIFY response_id = max(response_id) OVER (PARTITION BY {_SEARCH_KEY}, result_start)
),
totalled AS (
    SELECT *, max(if(result_start = 0, total_results, NULL)) OVER (PARTITION BY {_SEARCH_KEY}) AS total FROM standing
),
accepted AS (
    SELECT * FROM totalled
    WHERE result_start >= 0 AND result_start % 25 = 0 AND result_start < total AND error_message IS NULL
      AND (mark IS NULL OR first_date > mark)
    QUALIFY result_start = 25 * (row_number() OVER (PARTITION BY {_SEARCH_KEY} ORDER BY result_start) - 1)
),
taken AS (SELECT * REPLACE (seconds AS post_date) FROM usable_hits SEMI JOIN accepted USING (response_id)),
winners AS (
    SELECT * FROM taken ANTI JOIN postings USING (jobkey)
    QUALIFY row_number() OVER (PARTITION BY jobkey ORDER BY {_SEARCH_KEY}, result_start DESC, pos DESC) = 1
)"""


def _additions(incoming: str, existing: str) -> str:
    return f"list_filter({incoming}, lambda v, i: list_position({incoming}, v) = i AND NOT list_contains({existing}, v))"


_MERGED_CTE = f"""{_ACCEPTED_CTE},
seen AS (
    SELECT jobkey, list(title ORDER BY {_SEARCH_KEY}) AS titles, list(loc ORDER BY {_SEARCH_KEY}) AS locs,
           count(*) AS n_searches
    FROM (SELECT DISTINCT jobkey, {_SEARCH_KEY} FROM taken) GROUP BY jobkey
),
merged AS (
    SELECT *, {_additions("titles", "search_title")} AS new_titles,
           {_additions("locs", "search_location")} AS new_locs
    FROM (
        SELECT * FROM postings
        UNION ALL BY NAME
        SELECT jobkey, {_FIELDS}, [] AS search_title, [] AS search_location, false AS finished_processing
        FROM winners
    ) LEFT JOIN seen USING (jobkey)
)"""

_MERGED_LIST_COLUMNS = f"""
{_list_to_string("list_concat(search_title, new_titles)")} AS search_title,
{_list_to_string("list_concat(search_location, new_locs)")} AS search_location"""

READ_POSTINGS = f"""
SELECT jobkey, {_FIELDS}, {_list_to_string("search_title")} AS search_title,
       {_list_to_string("search_location")} AS search_location, finished_processing, degree_classification
FROM postings
"""

POSTINGS_AUDIT = """
WITH checked AS (
    SELECT *, coalesce(isnan(latitude) OR isnan(longitude), true) AS nowhere,
           count(*) OVER (PARTITION BY url) AS n_with_url
    FROM postings
)
SELECT * FROM (
    SELECT jobkey, unnest([
        if(coalesce(url, '') = '', 'no_url', NULL),
        if(coalesce(trim(jobtitle, ' '), '') = '', 'no_jobtitle', NULL),
        if(nowhere, 'no_coordinates', NULL),
        if(NOT nowhere AND (abs(latitude) > 90 OR abs(longitude) > 180), 'coordinates_out_of_range', NULL),
        if(list_unique(search_title) < greatest(len(search_title), 1)
           OR list_unique(search_location) < greatest(len(search_location), 1), 'bad_provenance', NULL),
        if(if(finished_processing,
              coalesce(degree_classification, '') NOT IN ('undergrad', 'ms', 'ms/phd', 'phd', 'unknown'),
              degree_classification IS NOT NULL), 'bad_label', NULL),
        if(url <> '' AND n_with_url > 1, 'shared_url', NULL)
    ]) AS fault
    FROM checked
) WHERE fault IS NOT NULL
"""

HIGH_WATER_MARKS = f"WITH {_MARKS_CTE} SELECT * FROM marks"

NEWEST_POSTING = """
SELECT jobkey, jobtitle, post_date FROM postings WHERE list_contains(search_title, 'machine learning')
ORDER BY post_date DESC, jobkey LIMIT 1
"""

ATTACH_HIGH_WATER_MARK = f"""
WITH {_MARKS_CTE}
SELECT DISTINCT {_SEARCH_KEY}, mark FROM search_pages LEFT JOIN marks USING (title, loc)
"""

FRESH_PAGES = f"""
WITH {_ACCEPTED_CTE}
SELECT {_SEARCH_KEY}, result_start, response_id, mark, coalesce(len(results), 0)::INT AS n_hits FROM accepted
"""

SEARCH_OUTCOMES = f"""
WITH {_ACCEPTED_CTE},
stops AS (
    SELECT {_SEARCH_KEY}, count(*)::INT AS pages_landed,
           count_if(response_id IN (SELECT response_id FROM accepted))::INT AS pages_accepted,
           25 * pages_accepted AS result_start, max(total) AS total,
           bool_or(totalled.result_start = 0 AND error_message IS NULL) AS sound_start
    FROM totalled GROUP BY {_SEARCH_KEY}
)
SELECT {_SEARCH_KEY}, pages_landed, pages_accepted, result_start AS stop_start,
       CASE WHEN sound_start AND total <= result_start THEN 'complete'
            WHEN response_id IS NULL THEN 'missing'
            WHEN error_message IS NOT NULL THEN 'error'
            WHEN total IS NULL THEN 'no_total'
            WHEN first_date IS NULL THEN 'no_date'
            ELSE 'cutoff' END AS stop_reason
FROM stops LEFT JOIN standing USING ({_SEARCH_KEY}, result_start)
"""

MISSED_POSTINGS = f"""
WITH {_ACCEPTED_CTE}
SELECT jobkey, count(*) AS n_hits, min(response_id) AS first_response_id, max(seconds) AS post_date
FROM usable_hits ANTI JOIN postings USING (jobkey) ANTI JOIN taken USING (jobkey)
GROUP BY jobkey
"""

LAST_HIT_PER_SEARCH = f"""
WITH {_ACCEPTED_CTE}
SELECT jobkey, {_SEARCH_KEY}, result_start, pos, jobtitle FROM taken
QUALIFY row_number() OVER (PARTITION BY jobkey, {_SEARCH_KEY} ORDER BY result_start DESC, pos DESC) = 1
"""

NEW_POSTINGS_PER_LOCATION = f"WITH {_ACCEPTED_CTE} SELECT run_id, loc, count(*) AS n_new FROM winners GROUP BY ALL"

MERGE_PROVENANCE = f"""
WITH {_MERGED_CTE}
SELECT jobkey, {_MERGED_LIST_COLUMNS}, len(new_titles)::INT AS titles_added, len(new_locs)::INT AS locations_added,
       n_searches
FROM merged SEMI JOIN postings USING (jobkey) WHERE n_searches > 0
"""

APPEND_NEW_POSTINGS = f"""
WITH {_ACCEPTED_CTE}
SELECT jobkey, response_id, pos, {_FIELDS}, title AS search_title, loc AS search_location,
       false AS finished_processing
FROM winners
"""

INGEST_SEARCH_PAGES = f"""
WITH {_MERGED_CTE}
SELECT jobkey, {_FIELDS}, {_MERGED_LIST_COLUMNS}, finished_processing, degree_classification FROM merged
"""


def _json_string(field: str) -> str:
    return f"if(json_type(hit, '$.{field}') = 'VARCHAR', hit ->> '$.{field}', NULL)"


def _json_number(field: str) -> str:
    return f"if(json_type(hit, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), hit ->> '$.{field}', NULL)::DOUBLE"


INGEST_RAW_RESPONSES = f"""
WITH {BODIES_CTE},
search_pages AS (
    SELECT response_id, {_SEARCH_KEY}, result_start, fetched_at, total AS total_results,
           if(sound IS NULL, 'malformed', sound ->> '$.error') AS error_message,
           [{{
               jobkey: {_json_string("jobkey")}, jobtitle: {_json_string("jobtitle")}, url: {_json_string("url")},
               post_date: {_json_string("date")}, latitude: {_json_number("latitude")}, longitude: {_json_number("longitude")},
               company: {_json_string("company")}, snippet: {_json_string("snippet")}
           }} FOR hit IN json_extract(sound, '$.results[*]')] AS results
    FROM bodies
)
SELECT * FROM ({INGEST_SEARCH_PAGES})
"""
