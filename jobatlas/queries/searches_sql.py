"""DuckDB reference SQL for the search queries."""

_GAZETTEER_CTE = """
gazetteer AS (
    SELECT line_no, if(fault IS NULL, fields[1], NULL) AS city, if(fault IS NULL, fields[2], NULL) AS country,
           if(fault IS NULL, fields[3], NULL) AS region, fault
    FROM (
        SELECT line_no,
               [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
               CASE WHEN len(regexp_extract_all(csv_line, '"')) % 2 = 1 THEN 'unbalanced_quotes'
                    WHEN len(fields) < 3 THEN 'too_few_fields' END AS fault
        FROM gazetteer_lines
    )
),
locations AS (
    SELECT line_no AS loc_ord, city || ', ' || region AS loc FROM gazetteer WHERE country = 'United States'
)"""

_PLAN_CTE = f"""{_GAZETTEER_CTE},
planned AS (
    SELECT run_id, loc_ord, title, loc FROM scrape_runs JOIN locations ON coalesce(len(given_locations), 0) = 0
    UNION ALL
    SELECT * FROM (
        SELECT run_id, generate_subscripts(given_locations, 1) - 1, title, unnest(given_locations) AS loc
        FROM scrape_runs
    ) WHERE loc IS NOT NULL
)"""

_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
_RFC_2822_DATE_PATTERN = rf"^ *(?:[A-Za-z]{{3}}, *)?(\d\d? [A-Za-z]{{3}} \d{{4}} {_TIME_PATTERN}) (?:GMT|UTC|[+-]\d{{4}}) *$"
_ISO_DATE_PATTERN = rf"^ *(\d{{4}}-\d\d-\d\d[T ]{_TIME_PATTERN})(?:Z|[+-]\d\d:\d\d)? *$"

HITS_CTE = rf"""
responses AS (SELECT DISTINCT ON (response_id) * FROM search_pages),
written_hits AS (
    SELECT * EXCLUDE (hit), unnest(hit)
    FROM (
        SELECT * EXCLUDE (results), (generate_subscripts(results, 1) - 1)::INT AS pos, unnest(results) AS hit
        FROM responses
    )
),
dates AS (
    SELECT post_date, count(*) AS n_hits,
           epoch(coalesce(
               try_strptime(regexp_extract(post_date, '{_RFC_2822_DATE_PATTERN}', 1), '%d %b %Y %H:%M:%S'),
               try_cast(regexp_extract(post_date, '{_ISO_DATE_PATTERN}', 1) AS TIMESTAMP)
           )) AS on_the_clock,
           coalesce(try_cast(replace(regexp_extract(post_date, '[+-]\d\d:?\d\d *$'), ':', '') AS INT), 0) AS hhmm,
           on_the_clock - hhmm // 100 * 3600 - hhmm % 100 * 60 AS seconds
    FROM written_hits WHERE post_date IS NOT NULL GROUP BY post_date
),
hits AS (SELECT written_hits.*, seconds FROM written_hits LEFT JOIN dates USING (post_date)),
usable_hits AS (SELECT * FROM hits WHERE jobkey <> '' AND seconds IS NOT NULL)"""

READ_GAZETTEER = f"WITH {_GAZETTEER_CTE} SELECT * FROM gazetteer"

DEFAULT_LOCATIONS = f"WITH {_GAZETTEER_CTE} SELECT * FROM locations"

SEARCH_PLAN = f"WITH {_PLAN_CTE} SELECT * FROM planned"

SEARCH_COVERAGE = f"""
WITH {_PLAN_CTE},
wanted AS (SELECT run_id, title, loc, count(*) AS n FROM planned GROUP BY ALL),
landed AS (
    SELECT run_id, title, loc, count(*) AS n
    FROM (
        SELECT DISTINCT response_id, run_id, title, loc FROM search_pages
        UNION ALL SELECT DISTINCT response_id, run_id, title, loc FROM raw_responses
    )
    GROUP BY ALL
)
SELECT run_id, title, loc, coalesce(wanted.n, 0) AS n_planned, coalesce(landed.n, 0) AS n_responses,
       CASE WHEN wanted.n IS NULL THEN 'unplanned' WHEN landed.n IS NULL THEN 'not_landed'
            ELSE 'landed' END AS coverage
FROM wanted FULL JOIN landed USING (run_id, title, loc)
"""

BODIES_CTE = """
members AS (
    SELECT *, coalesce(json_type(body, '$.error'), 'NULL') AS error_type,
           coalesce(json_type(body, '$.totalResults'), 'NULL') AS total_type,
           coalesce(json_type(body, '$.results'), 'NULL') AS results_type,
           try_cast(body ->> '$.totalResults' AS INT) AS total
    FROM (SELECT DISTINCT ON (response_id) *, try_cast(body_json AS JSON) AS body FROM raw_responses)
),
bodies AS (
    SELECT *,
           CASE WHEN json_type(body) = 'OBJECT' AND error_type IN ('NULL', 'VARCHAR')
                 AND (total_type = 'NULL' OR total_type LIKE '%BIGINT' AND total IS NOT NULL)
                 AND results_type IN ('NULL', 'ARRAY')
                 AND list_has_all(['OBJECT', 'NULL'], json_type(body, '$.results[*]'))
                THEN body END AS sound
    FROM members
)"""

READ_RAW_RESPONSES = f"""
WITH {BODIES_CTE}
SELECT response_id, run_id, loc, result_start,
       CASE WHEN sound IS NULL THEN 'malformed' WHEN error_type = 'NULL' THEN 'ok' ELSE 'error' END AS outcome,
       sound ->> '$.error' AS error_message,
       (sound ->> '$.totalResults')::INT AS total_results,
       if(results_type = 'ARRAY', json_array_length(sound, '$.results'), NULL)::INT AS n_results,
       if(json_type(sound, '$.results[0].jobkey') = 'VARCHAR', sound ->> '$.results[0].jobkey', NULL)
           AS first_jobkey
FROM bodies
"""

SEARCH_ERRORS = """
SELECT response_id, run_id, title, loc, result_start, error_message, count(*) OVER request AS attempts,
       arg_max(error_message IS NULL, response_id) OVER request AS recovered
FROM (SELECT DISTINCT ON (response_id) * FROM search_pages)
WINDOW request AS (PARTITION BY run_id, loc_ord, title, loc, result_start)
QUALIFY error_message IS NOT NULL
"""

SEARCH_REJECTS = f"""
WITH {HITS_CTE}
SELECT response_id, run_id, loc_ord, title, loc, result_start, pos, jobkey,
       if(jobkey <> '', 'unreadable_date', 'no_jobkey') AS reason, post_date AS detail
FROM hits ANTI JOIN usable_hits USING (response_id, pos)
UNION ALL
SELECT response_id, run_id, loc_ord, title, loc, result_start, NULL, NULL, 'error_response', error_message
FROM responses WHERE error_message IS NOT NULL
"""

FLATTEN_RESULTS = f"""
WITH {HITS_CTE}
SELECT response_id, pos, result_start + pos + 1 AS search_rank, run_id, title, loc,
       jobkey, jobtitle, url, post_date, latitude, longitude, company, snippet
FROM written_hits
"""

POSTING_EPOCH = f"WITH {HITS_CTE} SELECT post_date AS date_text, seconds AS epoch_seconds, n_hits FROM dates"

SIGHTING_HISTORY = f"""
WITH {HITS_CTE}
SELECT jobkey, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS n_hits,
       count(DISTINCT run_id) AS n_runs, count(DISTINCT loc) AS n_locations,
       min(result_start + pos + 1) AS best_rank, jobkey IN (SELECT jobkey FROM postings) AS is_stored
FROM hits WHERE jobkey <> '' GROUP BY jobkey
"""

STALE_POSTING_FIELDS = f"""
WITH {HITS_CTE},
latest AS (
    FROM hits QUALIFY row_number() OVER (PARTITION BY jobkey ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)
SELECT jobkey, response_id, p.jobtitle AS stored_jobtitle, h.jobtitle AS latest_jobtitle,
       p.jobtitle IS DISTINCT FROM h.jobtitle AS title_changed,
       if(isnan(p.latitude), NULL, p.latitude) IS DISTINCT FROM if(isnan(h.latitude), NULL, h.latitude)
           OR if(isnan(p.longitude), NULL, p.longitude) IS DISTINCT FROM if(isnan(h.longitude), NULL, h.longitude)
           AS moved
FROM postings p JOIN latest h USING (jobkey)
WHERE title_changed OR moved
"""

# Exact baselines for the approximate queries.
EXACT_SEARCH_REACH = f"""
WITH {HITS_CTE}
SELECT title, coalesce(loc, '(all)') AS loc, count(DISTINCT jobkey) AS n_postings
FROM hits WHERE jobkey <> '' GROUP BY GROUPING SETS ((title, loc), (title))
"""

EXACT_DISCOVERY_DELAYS = f"""
WITH {HITS_CTE}
SELECT title, jobkey, (floor(epoch(min(fetched_at))) - min(seconds))::BIGINT AS delay
FROM usable_hits ANTI JOIN postings USING (jobkey) GROUP BY title, jobkey
"""
