"""DuckDB SQL for the ``sessions`` queries."""

from reelrank.plans.common_sql import (
    LOOKUP_RESULTS,
    IS_DESCRIBED,
    OPTIONS,
    POSTS,
    TEXTS,
    search_link,
)

_NEW_USER_ID = (
    "(SELECT max(user_id) FROM rated) + dense_rank() OVER (ORDER BY session_id)"
)

RATING_FORM_PAGES = f"""
WITH {OPTIONS}, {TEXTS},
shown AS (
    SELECT label, CASE WHEN {IS_DESCRIBED} THEN 'described' ELSE 'plain' END AS page_kind,
           coalesce(tagline, '') AS tagline, coalesce(overview, '') AS overview,
           coalesce(poster_url, '') AS poster_url,
           coalesce(nullif(page_url, ''), {search_link("label")}) AS page_url
    FROM (SELECT DISTINCT label FROM offered) LEFT JOIN texts USING (label))
SELECT session_id, seq, coalesce(page_kind, 'unknown') AS page_kind,
       tagline, overview, poster_url, page_url
FROM (SELECT DISTINCT session_id, seq, label FROM submissions) LEFT JOIN shown USING (label)"""

SERVE_FORM_WITH_LOOKUPS = f"""
WITH {LOOKUP_RESULTS},
known AS (
    SELECT 'cache' AS origin, * FROM texts SEMI JOIN offered USING (label)
    UNION ALL
    SELECT 'lookup', label, coalesce(tagline, ''), coalesce(overview, ''),
           coalesce('https://posters.example/full' || nullif(poster_path, ''), ''),
           coalesce('https://cinema.example/title/' || ext_id, '')
    FROM answers),
shown AS (
    SELECT label, CASE WHEN {IS_DESCRIBED} THEN 'described' ELSE 'plain' END AS page_kind,
           origin, tagline, overview, poster_url,
           coalesce(nullif(page_url, ''), {search_link("label", "https://find.example/?q=")})
               AS page_url
    FROM known)
SELECT session_id, seq, coalesce(page_kind, 'unknown') AS page_kind,
       origin, tagline, overview, poster_url, page_url
FROM (SELECT DISTINCT session_id, seq, label FROM submissions) LEFT JOIN shown USING (label)"""

SESSION_RATING_TABLE = """
WITH latest AS (
    SELECT session_id, label, max(seq) AS seq, arg_max(rating, seq) AS rating,
           count(DISTINCT seq) AS n_posts
    FROM submissions WHERE label IS NOT NULL AND rating IS NOT NULL GROUP BY session_id, label),
written AS (SELECT *, CAST(CAST(rating AS VARCHAR) AS DECIMAL(34, 22)) * 10 AS tenths FROM latest)
SELECT session_id, label, seq, rating,
       CAST(CASE WHEN abs(tenths % 2) = 0.5 THEN trunc(tenths) ELSE round(tenths) END AS DOUBLE)
           / 10 AS shown_rating,
       n_posts
FROM written"""

RESOLVE_SUBMISSIONS = f"""
WITH {POSTS}
SELECT session_id, {_NEW_USER_ID} AS user_id, item_id, rating, rated_on FROM last_posts"""

TRAINING_SET_WITH_NEW_USERS = f"""
WITH {POSTS}
SELECT *, false AS is_new FROM rated WHERE rated_on <= DATE '2005-11-15'
UNION ALL
SELECT {_NEW_USER_ID}, rating, rated_on, item_id, true FROM posts"""
