"""DuckDB reference SQL for the page queries."""

import html.entities

_TAG_BODY_PATTERN = r"""(?:[^>"'']|"[^"]*"|''[^'']*'')*"""
_HIDDEN_ELEMENT_PATTERN = "|".join(
    rf"<{name}(?:[\s/]{_TAG_BODY_PATTERN})?>.*?(?:</{name}(?:[\s/]{_TAG_BODY_PATTERN})?>|\z)"
    for name in ("script", "style")
)
_MARKUP_PATTERN = rf"(?is){_HIDDEN_ELEMENT_PATTERN}|<!--.*?-->|<\?[^>]*>|<!-?(?:[^->][^>]*)?>|</?(?-i:[a-zA-Z]){_TAG_BODY_PATTERN}>"
_ENTITY_ROWS = ", ".join(
    f"('&{name}', {list(map(ord, text))})" for name, text in html.entities.html5.items()
)
_WINDOWS_1252 = [
    ord(html.unescape(f"&#{code_point};")) for code_point in range(128, 160)
]

_PHD = r"p\.?h\.?d"
_MS = r"m\.?s"
_UNDERGRAD = r"degree|bachelors|b\.?s"
_ASCII_LOWER = (
    "translate(node_text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_DECODED_CTE = """
decoded AS (
    SELECT fetch_id, url, fetched_at, octet_length(html) AS n_bytes,
           if(utf8 IS NULL, 'ISO-8859-1', 'UTF-8') AS charset,
           CASE WHEN starts_with(utf8, chr(65279)) THEN substr(utf8, 2)
                WHEN utf8 IS NOT NULL THEN utf8
                ELSE array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(html), '..')], '')
           END AS page_text
    FROM (SELECT DISTINCT ON (fetch_id) *, try(decode(html)) AS utf8 FROM posting_pages WHERE html IS NOT NULL)
)"""

_NODES_CTE = rf"""{_DECODED_CTE},
entities AS (
    SELECT name, array_to_string([chr(code) FOR code IN codes], '') AS meaning
    FROM (VALUES {_ENTITY_ROWS}) AS listed(name, codes)
),
stretches AS (
    SELECT fetch_id, 2 * generate_subscripts(found, 1) AS place, unnest(found) AS written
    FROM (SELECT fetch_id, regexp_split_to_array(page_text, '{_MARKUP_PATTERN}') AS found FROM decoded)
),
marks AS (
    SELECT fetch_id, 2 * generate_subscripts(found, 1) + 1 AS place, unnest(found) AS written
    FROM (SELECT fetch_id, regexp_extract_all(page_text, '{_MARKUP_PATTERN}') AS found FROM decoded)
),
pieces AS (
    SELECT fetch_id, place, generate_subscripts(found, 1) AS piece_no, unnest(found) AS piece
    FROM (
        SELECT *, regexp_extract_all(written, '[^&]+|&#\d+;?|&#[xX][[:xdigit:]]+;?|&[[:alnum:]]*;?') AS found
        FROM stretches
    )
),
spellings AS (SELECT DISTINCT piece FROM pieces WHERE piece LIKE '&%'),
meanings AS (
    SELECT piece, arg_max(meaning || substr(piece, length(name) + 1), length(name)) AS meaning
    FROM spellings JOIN entities ON starts_with(piece, name)
    GROUP BY piece
    UNION ALL
    SELECT piece,
           CASE WHEN code BETWEEN 128 AND 159 THEN chr({_WINDOWS_1252}[code - 127])
                WHEN code BETWEEN 1 AND 55295 OR code BETWEEN 57344 AND 1114111 THEN chr(code)
                ELSE chr(65533) END
    FROM (SELECT piece, try_cast('0' || trim(piece, '&#;') AS INT) AS code FROM spellings WHERE piece LIKE '&#%')
),
nodes AS (
    SELECT fetch_id, (row_number() OVER (PARTITION BY fetch_id ORDER BY place) - 1)::INT AS node_no, node_text
    FROM (
        SELECT fetch_id, place, string_agg(coalesce(meaning, piece), '' ORDER BY piece_no) AS node_text
        FROM pieces LEFT JOIN meanings USING (piece)
        GROUP BY fetch_id, place
        UNION ALL
        SELECT fetch_id, place,
               if(written LIKE '<!--%', written[5:-4], regexp_replace(written[3:-2], '(?i)^doctype ', ''))
        FROM marks WHERE written[2] IN ('!', '?')
    )
    WHERE regexp_matches(node_text, '[^[:space:]]')
)"""


def _matches_keywords(pattern: str) -> str:
    return rf"regexp_matches({_ASCII_LOWER}, '(^|[^\pL\pN_])({pattern})($|[^\pL\pN_])')"


def _build_labels_cte(
    phd_pattern: str = _PHD, ms_pattern: str = _MS, undergrad_pattern: str = _UNDERGRAD
) -> str:
    return f"""{_NODES_CTE},
    labels AS (
        SELECT fetch_id, url, fetched_at,
               CASE WHEN bool_or({_matches_keywords(ms_pattern)}) AND bool_or({_matches_keywords(phd_pattern)}) THEN 'ms/phd'
                    WHEN bool_or({_matches_keywords(ms_pattern)}) THEN 'ms'
                    WHEN bool_or({_matches_keywords(phd_pattern)}) THEN 'phd'
                    WHEN bool_or({_matches_keywords(undergrad_pattern)}) THEN 'undergrad'
                    ELSE 'unknown' END AS page_label
        FROM decoded LEFT JOIN nodes USING (fetch_id)
        GROUP BY fetch_id, url, fetched_at
    ),
    first_pages AS (SELECT * FROM labels QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY url))"""


_EVIDENCE_CTE = f"""{_NODES_CTE},
evidence AS (
    SELECT fetch_id, node_no, 'phd' AS kind, node_text FROM nodes WHERE {_matches_keywords(_PHD)}
    UNION ALL SELECT fetch_id, node_no, 'ms', node_text FROM nodes WHERE {_matches_keywords(_MS)}
    UNION ALL SELECT fetch_id, node_no, 'undergrad', node_text FROM nodes WHERE {_matches_keywords(_UNDERGRAD)}
)"""

ENRICHED_CTE = f"""{_build_labels_cte()},
enriched AS (
    SELECT p.* REPLACE (
               p.finished_processing OR f.fetch_id IS NOT NULL AS finished_processing,
               coalesce(f.page_label, p.degree_classification) AS degree_classification
           ),
           f.fetch_id
    FROM postings p LEFT JOIN first_pages f ON f.url = if(p.finished_processing, NULL, p.url)
)"""

DECODE_PAGES = f"""
WITH {_DECODED_CTE}
SELECT fetch_id, charset, page_text, n_bytes::INT AS n_bytes, length(page_text)::INT AS n_chars FROM decoded
"""

PAGE_TEXT_NODES = f"WITH {_NODES_CTE} SELECT * FROM nodes"

DEGREE_EVIDENCE = f"WITH {_EVIDENCE_CTE} SELECT * FROM evidence"

TOP_EVIDENCE_TEXTS = f"""
WITH {_EVIDENCE_CTE},
phrases AS (
    SELECT kind, trim(regexp_replace({_ASCII_LOWER}, '[[:space:]]+', ' ', 'g'), ' ') AS phrase,
           count(DISTINCT url) AS n_urls, count(DISTINCT fetch_id) AS n_pages
    FROM evidence JOIN decoded USING (fetch_id)
    GROUP BY ALL
)
SELECT kind, (row_number() OVER (PARTITION BY kind ORDER BY n_urls DESC, phrase))::INT AS place,
       phrase, n_urls, n_pages
FROM phrases QUALIFY place <= 50
"""

CLASSIFY_DEGREE = f"WITH {_build_labels_cte()} SELECT fetch_id, url, page_label AS degree_classification FROM labels"

PAGE_LABEL_CHANGES = f"""
WITH {_build_labels_cte()}
SELECT fetch_id, url, fetched_at, page_label AS new_label,
       lag(fetch_id) OVER in_time AS previous_fetch_id, lag(page_label) OVER in_time AS previous_label
FROM labels
WINDOW in_time AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
QUALIFY new_label <> previous_label
"""

PENDING_POSTINGS = "SELECT jobkey, jobtitle, url, post_date FROM postings WHERE NOT finished_processing"

PENDING_COUNT = "SELECT count(*) AS backlog FROM postings WHERE NOT finished_processing"

ENRICHMENT_BACKLOG = """
WITH fetches AS (
    SELECT url, count(DISTINCT fetch_id) AS n, min(fetch_id) FILTER (html IS NOT NULL) AS fetch_id
    FROM posting_pages GROUP BY url
)
SELECT jobkey, url, coalesce(n, 0) AS n_fetches, fetch_id,
       CASE WHEN url IS NULL THEN 'no_url' WHEN n IS NULL THEN 'not_fetched'
            WHEN fetch_id IS NULL THEN 'failed' ELSE 'ready' END AS page_state,
       count(*) OVER () AS backlog
FROM postings LEFT JOIN fetches USING (url)
WHERE NOT finished_processing
"""

ATTACH_HTML = f"""
WITH {_DECODED_CTE}
SELECT jobkey, url, fetch_id, page_text
FROM postings JOIN (FROM decoded QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY url)) USING (url)
WHERE NOT finished_processing
"""

ENRICH_POSTINGS = f"""
WITH {ENRICHED_CTE}
SELECT jobkey, finished_processing, degree_classification, fetch_id FROM enriched
"""


def _build_latest_reviews_cte(partition_key: str) -> str:
    return f"""
    verdicts AS (
        SELECT * FROM degree_reviews WHERE reviewed_degree IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {partition_key} ORDER BY reviewed_at DESC, review_id DESC) = 1
    )"""


UPDATE_POSTINGS = f"""
WITH {_build_latest_reviews_cte("jobkey")}
SELECT jobkey, coalesce(reviewed_degree, p.degree_classification) AS degree_classification,
       p.finished_processing OR review_id IS NOT NULL AS finished_processing, review_id,
       review_id IS NOT NULL
           AND (NOT p.finished_processing OR reviewed_degree IS DISTINCT FROM p.degree_classification) AS changed
FROM postings p LEFT JOIN verdicts USING (jobkey)
"""

RELABEL_WITH_KEYWORDS = f"""
WITH {_build_labels_cte(_PHD + "|doctorate|doctoral", _MS + "|masters?|msc", _UNDERGRAD + "|bachelor|bsc")}
SELECT jobkey, degree_classification AS stored_label, page_label AS new_label,
       page_label IS DISTINCT FROM degree_classification AS changed
FROM postings JOIN first_pages USING (url)
WHERE finished_processing
"""

CLASSIFIER_CONFUSION = f"""
WITH {_build_labels_cte()}, {_build_latest_reviews_cte("fetch_id")}
SELECT reviewed_degree, page_label AS rule_label, count(*) AS n_pages,
       count(*) / sum(count(*)) OVER (PARTITION BY reviewed_degree) AS share_of_reviewed,
       count(*) / sum(count(*)) OVER (PARTITION BY page_label) AS share_of_rule
FROM verdicts JOIN labels USING (fetch_id)
GROUP BY reviewed_degree, page_label
"""
