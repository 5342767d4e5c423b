"""DuckDB reference SQL for the report queries."""

from jobatlas.queries.places_sql import build_nearest_centre_subquery

_DEGREE_RANK = "list_position(['undergrad', 'ms', 'ms/phd', 'phd', 'unknown'], degree_classification)"
_DEGREE_COLOR = (
    f"['sienna', 'royalblue', 'gold', 'coral', 'lightgreen'][{_DEGREE_RANK}]"
)
_IS_GRADUATE = "degree_classification IN ('ms', 'ms/phd', 'phd')"
_COORDINATE_COLUMNS = "if(isnan(latitude), NULL, latitude) AS latitude, if(isnan(longitude), NULL, longitude) AS longitude"


def build_selection_ctes(postings_table: str = "postings") -> str:
    """Build CTEs for metro assignment (``located``), per-title filtering (``relevant``) and aggregation (``counts``)."""
    return rf"""
    located AS (
        SELECT *, coalesce(city, 'others') AS closest_city
        FROM {postings_table} LEFT JOIN {build_nearest_centre_subquery(postings_table)} USING (jobkey)
    ),
    labelled AS (FROM located WHERE finished_processing AND degree_classification IS NOT NULL),
    relevant AS (
        FROM (SELECT *, unnest(list_distinct(search_title)) AS title FROM labelled)
        WHERE title <> 'machine learning'
           OR regexp_matches(jobtitle, '(?i)data|computer scientist|machine[^\pL\pN_]learn')
    ),
    counts AS (
        SELECT title, closest_city, degree_classification, count(*) AS n,
               (sum(count(*)) OVER (PARTITION BY title, closest_city))::BIGINT AS total
        FROM relevant GROUP BY title, closest_city, degree_classification
    )"""


PROCESSED_FOR_TITLE = """
SELECT jobkey, jobtitle, degree_classification FROM postings
WHERE finished_processing AND list_contains(search_title, 'machine learning')
"""

RELEVANT_POSTINGS = f"""
WITH {build_selection_ctes()}
SELECT title, jobkey, jobtitle, {_COORDINATE_COLUMNS}, degree_classification FROM relevant
"""

DEGREE_DEMAND_BY_METRO = f"""
WITH {build_selection_ctes()}
SELECT degree_classification, closest_city, n AS count, total,
       (dense_rank() OVER (ORDER BY total, closest_city))::INT AS city_rank, {_DEGREE_RANK} AS degree_rank
FROM counts WHERE title = 'machine learning'
"""

DEGREE_DEMAND_ALL_TITLES = f"""
WITH {build_selection_ctes()}
SELECT title, closest_city, degree_classification, n AS n_postings, total,
       (dense_rank() OVER (PARTITION BY title ORDER BY total, closest_city))::INT AS city_rank
FROM counts
"""

DEGREE_BAR_SERIES = f"""
WITH {build_selection_ctes()}
SELECT degree_classification, (row_number() OVER (ORDER BY {_DEGREE_RANK}))::INT AS series_rank, {_DEGREE_COLOR} AS color,
       string_agg(closest_city, '|' ORDER BY total, closest_city) AS cities,
       string_agg(n, '|' ORDER BY total, closest_city) AS counts
FROM counts WHERE title = 'machine learning' AND closest_city <> 'others' AND {_DEGREE_RANK} IS NOT NULL
GROUP BY degree_classification
"""

CITY_TOTALS = f"""
WITH {build_selection_ctes()}
SELECT jobkey, closest_city, degree_classification,
       count(degree_classification) OVER (PARTITION BY closest_city) AS total,
       if(degree_classification IS NULL, NULL, count(*) OVER (PARTITION BY closest_city, degree_classification))
           AS same_degree
FROM located
"""

DEGREE_DEMAND_ROLLUP = f"""
WITH {build_selection_ctes()}
SELECT grouping(r.title, r.closest_city, r.degree_classification)::INT AS rolled_up,
       coalesce(r.title, '(all)') AS title, coalesce(r.closest_city, '(all)') AS closest_city,
       coalesce(r.degree_classification, '(all)') AS degree_classification,
       count(DISTINCT jobkey) AS n_postings, count(DISTINCT company) AS n_companies
FROM relevant r GROUP BY CUBE (r.title, r.closest_city, r.degree_classification) HAVING count(*) > 0
"""

DEGREE_TREND_WEEKLY = f"""
WITH {build_selection_ctes()},
weeks AS (
    SELECT title, degree_classification, count(*) AS n,
           date_trunc('week', DATE '1970-01-01' + floor(post_date / 86400)::INT)::DATE AS week_start
    FROM relevant GROUP BY ALL
)
SELECT w.title, w.week_start, w.degree_classification, w.n AS n_postings,
       w.n / sum(recent.n) FILTER (recent.week_start = w.week_start) AS share,
       sum(recent.n) FILTER (recent.degree_classification = w.degree_classification) / sum(recent.n)
           AS share_4_weeks
FROM weeks w JOIN weeks recent ON recent.title = w.title AND w.week_start - recent.week_start BETWEEN 0 AND 21
GROUP BY w.title, w.week_start, w.degree_classification, w.n
"""

GRADUATE_SHARE_BY_METRO = f"""
WITH {build_selection_ctes()},
known AS (
    SELECT title, closest_city, count(*) AS n_known, count(*) FILTER ({_IS_GRADUATE}) AS n_graduate
    FROM relevant WHERE {_DEGREE_RANK} <= 4 GROUP BY ALL
)
SELECT *, n_graduate / n_known AS graduate_share,
       graduate_share / nullif(sum(n_graduate) OVER everywhere / sum(n_known) OVER everywhere, 0) AS quotient
FROM known WINDOW everywhere AS (PARTITION BY title)
"""

RADIUS_SENSITIVITY = " UNION ALL ".join(f"""
    SELECT {radius}::DOUBLE AS radius, coalesce(city, 'others') AS closest_city, degree_classification,
           count(*) AS n_postings
    FROM postings LEFT JOIN {build_nearest_centre_subquery(radius=radius)} USING (jobkey)
    WHERE finished_processing AND degree_classification IS NOT NULL GROUP BY ALL
    """ for radius in (0.25, 0.5, 1, 2))

TOP_EMPLOYERS_BY_METRO = f"""
WITH {build_selection_ctes()},
companies AS (
    SELECT closest_city, company, count(*) AS n_postings, count(*) FILTER ({_IS_GRADUATE}) AS n_graduate
    FROM located WHERE finished_processing AND company IS NOT NULL GROUP BY ALL
)
SELECT closest_city,
       (row_number() OVER (PARTITION BY closest_city ORDER BY n_graduate DESC, company))::INT AS place,
       company, n_postings, n_graduate, n_graduate / sum(n_graduate) OVER (PARTITION BY closest_city) AS share
FROM companies WHERE n_graduate > 0 QUALIFY place <= 10
"""

DEGREE_MAP_POINTS = f"""
WITH {build_selection_ctes()}
SELECT jobkey, degree_classification, {_COORDINATE_COLUMNS}, jobtitle, {_DEGREE_COLOR} AS color
FROM relevant WHERE title = 'machine learning'
"""

OUTSIDE_METRO_POINTS = f"""
WITH {build_selection_ctes()}
SELECT jobkey, degree_classification, {_COORDINATE_COLUMNS}, {_DEGREE_COLOR} AS color
FROM relevant WHERE title = 'machine learning' AND city IS NULL
"""

DEGREE_MAP_GRID = """
WITH cells AS (
    SELECT zoom AS cells_per_degree, floor(latitude * zoom)::INT AS lat_cell,
           floor(longitude * zoom)::INT AS lon_cell, degree_classification, count(*) AS n_postings,
           avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
    FROM (SELECT *, unnest([1, 4, 16]) AS zoom FROM postings)
    WHERE finished_processing AND degree_classification IS NOT NULL
      AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
)
SELECT cells_per_degree, lat_cell, lon_cell, degree_classification, n_postings,
       (sum(n_postings) OVER (PARTITION BY cells_per_degree, lat_cell, lon_cell))::BIGINT AS cell_total,
       mean_latitude AS latitude, mean_longitude AS longitude
FROM cells
"""

ANALYSE_TASK = f"""
WITH {build_selection_ctes()},
report_rows AS (
    SELECT title, 'bars' AS report, degree_classification, n FROM counts
    UNION ALL SELECT title, 'map', degree_classification, 1 FROM relevant
    UNION ALL SELECT title, 'outside', degree_classification, 1 FROM relevant WHERE city IS NULL
)
SELECT report, degree_classification, count(*) AS n_rows, sum(n)::BIGINT AS n_postings, {_DEGREE_COLOR} AS color,
       (row_number() OVER (
           PARTITION BY report ORDER BY if(report = 'bars', {_DEGREE_RANK}, NULL) NULLS LAST, degree_classification
       ))::INT AS series_rank
FROM report_rows WHERE title = 'machine learning' GROUP BY report, degree_classification
"""
