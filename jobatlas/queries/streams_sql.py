"""DuckDB reference SQL for the streaming output tables."""

from jobatlas.queries.pages_sql import ENRICH_POSTINGS, ENRICHED_CTE
from jobatlas.queries.reports_sql import build_selection_ctes
from jobatlas.queries.searches_sql import HITS_CTE

STREAM_ENRICH = ENRICH_POSTINGS

STREAM_DEGREE_DEMAND = f"""
WITH {ENRICHED_CTE}, {build_selection_ctes("enriched")}
SELECT title, closest_city, degree_classification, count(*) AS n_postings, count(fetch_id) AS n_streamed
FROM relevant GROUP BY ALL
"""

STREAM_NEW_POSTINGS = f"""
WITH {HITS_CTE}
SELECT jobkey, response_id, title, loc, fetched_at, jobtitle, url
FROM hits ANTI JOIN postings USING (jobkey) WHERE jobkey <> ''
QUALIFY row_number() OVER (PARTITION BY jobkey ORDER BY response_id, pos) = 1
"""

STREAM_SEARCH_HEALTH = f"""
WITH {HITS_CTE}
SELECT title, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS n_responses,
       count(error_message) AS n_errors,
       count(*) FILTER (error_message IS NULL AND coalesce(len(results), 0) = 0) AS n_empty,
       sum(coalesce(len(results), 0))::BIGINT AS n_hits
FROM responses GROUP BY ALL
"""

STREAM_PAGE_WAIT = f"""
WITH {HITS_CTE},
seen AS (SELECT url, min(fetched_at) AS first_seen FROM hits WHERE url IS NOT NULL GROUP BY url),
fetched AS (SELECT url, min(fetched_at) AS first_page FROM posting_pages WHERE html IS NOT NULL GROUP BY url)
SELECT *, (floor(epoch(first_page)) - floor(epoch(first_seen)))::BIGINT AS wait_seconds
FROM seen LEFT JOIN fetched USING (url)
"""
