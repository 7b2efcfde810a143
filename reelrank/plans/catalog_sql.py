"""DuckDB reference queries for ``catalog``."""

from reelrank.plans.common_sql import (
    IS_DESCRIBED,
    LABELLED,
    OPTION_ORDER,
    OPTIONS,
    TEXTS,
    search_link,
)

_PARSED_LABELS = """
spelled AS (
    SELECT label, regexp_full_match(right(label, 7), ' - [0-9]{4}') AS has_year,
           CASE WHEN has_year THEN left(label, -7) ELSE label END AS title,
           CASE WHEN has_year THEN right(label, 4) END AS year_text
    FROM (SELECT DISTINCT label FROM submissions WHERE label IS NOT NULL))"""

_PAGE_URL = "coalesce('https://films.example/movie/' || ext_id, '')"
_POSTER_URL = "coalesce('https://img.example/original' || nullif(poster_path, ''), '')"

CATALOG_OPTIONS = f"""
WITH {OPTIONS}
SELECT row_number() OVER (ORDER BY {OPTION_ORDER}) AS option_no, item_id, label FROM offered"""

CATALOG_COVERAGE_AUDIT = f"""
WITH {OPTIONS}
SELECT item_id, label, coalesce(n, 0) AS n_ratings,
       CASE WHEN label IS NULL THEN 'uncatalogued' WHEN n IS NULL THEN 'unrated'
            WHEN item_id NOT IN (SELECT min(item_id) FROM offered GROUP BY label) THEN 'shadowed'
            ELSE 'ok' END AS status
FROM labelled
FULL JOIN (SELECT item_id, count(*) AS n FROM rated GROUP BY item_id) USING (item_id)"""

SEARCH_CATALOG = f"""
WITH {OPTIONS},
terms AS MATERIALIZED (
    SELECT DISTINCT term, lower(term) AS needle FROM search_terms WHERE length(term) >= 2),
lowered AS MATERIALIZED (SELECT *, lower(label) AS haystack FROM offered)
SELECT term,
       CAST(row_number() OVER (PARTITION BY term ORDER BY {OPTION_ORDER}) AS INTEGER) AS match_no,
       item_id, label
FROM terms JOIN lowered ON contains(haystack, needle)"""

UNKNOWN_LABEL_REPORT = f"""
WITH {OPTIONS},
rejected AS MATERIALIZED (
    SELECT label AS typed, count(DISTINCT (session_id, seq)) AS n_posts,
           count(DISTINCT session_id) AS n_sessions,
           CASE WHEN length(trim(label, ' ')) >= 2 THEN lower(trim(label, ' ')) END AS needle
    FROM submissions ANTI JOIN offered USING (label) WHERE label IS NOT NULL GROUP BY label),
lowered AS MATERIALIZED (SELECT *, lower(label) AS haystack FROM offered)
SELECT typed AS label, n_posts, n_sessions, count(item_id) AS n_matches,
       first(item_id ORDER BY {OPTION_ORDER}) AS suggested_item
FROM rejected LEFT JOIN lowered ON contains(haystack, needle)
GROUP BY typed, n_posts, n_sessions"""

ITEMS_FOR_TITLES = f"""
WITH {OPTIONS}, {_PARSED_LABELS}
SELECT label, title, CAST(year_text AS INTEGER) AS release_year,
       (SELECT min(item_id) FROM offered WHERE offered.label = spelled.label) AS item_by_label,
       (SELECT min(item_id) FROM offered WHERE offered.title = spelled.title) AS item_by_title
FROM spelled"""

DESCRIBED_MOVIES = f"""
WITH {LABELLED}, {TEXTS}
SELECT item_id, label, tagline, overview, poster_url
FROM labelled JOIN texts USING (label) WHERE {IS_DESCRIBED}"""

MATCH_SEARCH_HITS = f"""
WITH {OPTIONS}
SELECT item_id, label, hit_rank, ext_id, {_PAGE_URL} AS page_url, {_POSTER_URL} AS poster_url,
       {search_link("label")} AS search_url
FROM offered LEFT JOIN search_hits
     ON offered.title = search_hits.title
     AND (release_year IS NULL OR split_part(release_date, '-', 1) = CAST(release_year AS VARCHAR))
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY hit_rank) = 1"""

REFRESH_METADATA_CACHE = f"""
WITH {LABELLED}, {TEXTS}, {_PARSED_LABELS},
wanted AS (SELECT * FROM spelled SEMI JOIN labelled USING (label) ANTI JOIN texts USING (label))
SELECT *, false AS is_new FROM texts
UNION ALL
SELECT label, coalesce(tagline, ''), coalesce(overview, ''), {_POSTER_URL}, {_PAGE_URL}, true
FROM wanted LEFT JOIN search_hits
     ON wanted.title = search_hits.title
     AND (year_text IS NULL OR split_part(release_date, '-', 1) = year_text)
QUALIFY row_number() OVER (PARTITION BY label ORDER BY hit_rank) = 1"""

METADATA_CSV_ROUND_TRIP = """
SELECT coalesce(label, '') AS label, coalesce(tagline, '') AS tagline,
       coalesce(overview, '') AS overview, coalesce(poster_url, '') AS poster_url,
       coalesce(page_url, '') AS page_url
FROM metadata_cache"""

METADATA_LOOKUP_BACKLOG = f"""
WITH {LABELLED}, {TEXTS},
demand AS (
    SELECT label, CASE WHEN tagline IS NULL THEN 'uncached' ELSE 'blank' END AS status,
           count(DISTINCT user_id) AS n_users, max(score) AS best_score
    FROM served_recs JOIN labelled USING (item_id) LEFT JOIN texts USING (label)
    WHERE {IS_DESCRIBED} IS NOT TRUE GROUP BY label, status)
SELECT row_number() OVER (ORDER BY n_users DESC, label) AS backlog_no, * FROM demand"""
