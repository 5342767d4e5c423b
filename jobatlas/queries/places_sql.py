"""DuckDB reference SQL for the place queries."""

_DISTANCE = (
    "sqrt((latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon))"
)


def build_nearest_centre_subquery(
    postings: str = "postings", centres: str = "metros", radius: float = 1
) -> str:
    """Build a subquery that selects the nearest centre for each posting with one in range."""
    return f"""(
        SELECT jobkey, ord, city, {_DISTANCE} AS distance
        FROM {postings} JOIN {centres} ON {_DISTANCE} < {radius}
        QUALIFY row_number() OVER (PARTITION BY jobkey ORDER BY distance, ord) = 1
    )"""


_IN_RANGE = f"""
in_range AS (SELECT jobkey, ord, city, {_DISTANCE} AS distance FROM postings JOIN metros ON {_DISTANCE} < 1)"""

NEAREST_METRO = f"SELECT jobkey, city AS closest_city, distance FROM postings LEFT JOIN {build_nearest_centre_subquery()} USING (jobkey)"

OUTSIDE_METROS = f"SELECT jobkey, jobtitle, company FROM postings ANTI JOIN metros ON {_DISTANCE} < 1"

NEAREST_METRO_LEGACY = f"""
WITH {_IN_RANGE},
choices AS (
    SELECT jobkey, first(city ORDER BY distance, ord) AS closest_city,
           list_reduce(
               list({{distance: distance, city: city}} ORDER BY ord),
               lambda held, offered: if(held.distance = 0 OR offered.distance < held.distance, offered, held)
           ).city AS legacy_city
    FROM in_range GROUP BY jobkey
)
SELECT jobkey, legacy_city, closest_city, legacy_city IS DISTINCT FROM closest_city AS differs
FROM postings LEFT JOIN choices USING (jobkey)
"""

NEAREST_DISTRICT = f"""
WITH centres AS (SELECT district_id AS ord, district AS city, lat, lon FROM district_centres)
SELECT jobkey, ord AS district_id, city AS district, distance
FROM postings LEFT JOIN {build_nearest_centre_subquery(centres="centres")} USING (jobkey)
"""

METRO_CATCHMENTS = f"""
WITH {_IN_RANGE},
ranked AS (
    SELECT ord, distance, count(*) OVER (PARTITION BY jobkey) AS n_metros,
           row_number() OVER (PARTITION BY jobkey ORDER BY distance, ord) AS place
    FROM in_range
)
SELECT ord, city, count(place) AS n_in_range, count(*) FILTER (n_metros > 1) AS n_shared,
       count(*) FILTER (place = 1) AS n_assigned, avg(distance) FILTER (place = 1) AS mean_distance
FROM metros LEFT JOIN ranked USING (ord) GROUP BY ord, city
"""


def _build_refit_cte(step: int) -> str:
    return f"""
    centres_{step + 1} AS MATERIALIZED (
        SELECT ord, c.city, coalesce(avg(latitude), c.lat) AS lat, coalesce(avg(longitude), c.lon) AS lon,
               count(jobkey) AS n_postings
        FROM centres_{step} c
        LEFT JOIN ({build_nearest_centre_subquery(centres=f"centres_{step}")} JOIN postings USING (jobkey)) USING (ord)
        GROUP BY ord, c.city, c.lat, c.lon
    )"""


REFIT_METRO_CENTRES = f"WITH centres_0 AS (FROM metros), {', '.join(map(_build_refit_cte, range(10)))} FROM centres_10"

UNLISTED_HUBS = f"""
WITH RECURSIVE dense AS (
    SELECT floor(latitude * 4)::INT AS y, floor(longitude * 4)::INT AS x, count(*) AS n,
           sum(latitude) AS latitudes, sum(longitude) AS longitudes
    FROM postings ANTI JOIN metros ON {_DISTANCE} < 1
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY y, x
    QUALIFY n >= 2 AND n * 2000 >= sum(n) OVER ()
),
reach AS (
    SELECT y, x, [y, x] AS origin FROM dense
    UNION
    SELECT d.y, d.x, origin FROM reach r JOIN dense d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1
)
SELECT hub[1] AS lat_cell, hub[2] AS lon_cell, count(*)::INT AS n_cells, sum(n)::BIGINT AS n_postings,
       sum(latitudes) / sum(n) AS latitude, sum(longitudes) / sum(n) AS longitude
FROM dense JOIN (SELECT y, x, min(origin) AS hub FROM reach GROUP BY y, x) USING (y, x)
GROUP BY hub
"""


def _build_pairs_cte(column: str) -> str:
    return f"""
    listed AS (
        SELECT DISTINCT * FROM (SELECT jobkey, unnest({column}) AS item FROM postings) WHERE item IS NOT NULL
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM listed),
    pairs AS (
        SELECT a.item, b.item AS partner, a.n AS n_a, b.n AS n_b, count(*) AS n_shared
        FROM sized a JOIN sized b ON a.jobkey = b.jobkey AND a.item <> b.item
        GROUP BY ALL
    )"""


SEARCH_TITLE_OVERLAP = f"""
WITH {_build_pairs_cte("search_title")}
SELECT item AS title_a, partner AS title_b, n_a, n_b, n_shared, n_shared / (n_a + n_b - n_shared) AS jaccard
FROM pairs WHERE item < partner
"""

REDUNDANT_LOCATIONS = f"""
WITH {_build_pairs_cte("search_location")},
best AS (FROM pairs QUALIFY row_number() OVER (PARTITION BY item ORDER BY n_shared DESC, partner) = 1)
SELECT item AS loc, count(*) AS n_postings, count(*) FILTER (n_listed = 1) AS n_exclusive, partner,
       coalesce(n_shared, 0) AS n_shared
FROM (SELECT item, count(*) OVER (PARTITION BY jobkey) AS n_listed FROM listed) LEFT JOIN best USING (item)
GROUP BY ALL
"""

LOCATION_MARKETS = f"""
WITH RECURSIVE {_build_pairs_cte("search_location")},
reach AS (
    SELECT DISTINCT item, item AS origin FROM listed
    UNION
    SELECT partner, origin FROM reach JOIN pairs USING (item) WHERE 5 * n_shared >= n_a + n_b - n_shared
),
markets AS (SELECT item, min(origin) AS market FROM reach GROUP BY item),
sizes AS (
    SELECT market, count(DISTINCT item) AS n_locations, count(DISTINCT jobkey) AS n_postings
    FROM listed JOIN markets USING (item) GROUP BY market
)
SELECT item AS loc, market, n_locations, n_postings FROM markets JOIN sizes USING (market)
"""
