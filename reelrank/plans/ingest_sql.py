"""DuckDB reference queries for ``ingest``."""

from reelrank.plans.common_sql import (
    BLOCK_LINES,
    FLAT_LINES,
    LABELLED,
    OPTION_ORDER,
    RATED,
    parse_date_sql,
)

_DELIVERED = """
decoded AS (
    SELECT file_name, line_no,
           string_split(array_to_string(
               [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(line_bytes), '..')],
               ''), ',') AS f,
           array_to_string(f[3:], ',') AS rest
    FROM catalog_lines),
delivered AS (
    SELECT file_name, line_no, TRY_CAST(f[1] AS BIGINT) AS item_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]{4}') THEN f[2]::INTEGER END AS release_year,
           CASE WHEN rest LIKE '"%"' THEN replace(rest[2:-2], '""', '"') ELSE rest END AS title
    FROM decoded WHERE regexp_full_match(f[1], '[0-9]{1,18}') AND title <> '')"""

INGEST_RATING_BLOCKS = (
    f"WITH {BLOCK_LINES} SELECT user_id, rating, rated_on, item_id FROM ingested"
)

LOAD_FLAT_RATINGS = f"WITH {FLAT_LINES} SELECT * FROM flat"

LOAD_CATALOG = f"""
WITH {_DELIVERED}
SELECT item_id, release_year, title, concat_ws(' - ', title, release_year) AS label
FROM delivered"""

START_UP_OPTIONS = f"""
WITH {BLOCK_LINES}, {LABELLED}
SELECT row_number() OVER (ORDER BY {OPTION_ORDER}) AS option_no, item_id, label
FROM labelled WHERE item_id IN (SELECT item_id FROM ingested)"""

DEMO_START_UP_COUNTS = f"""
WITH {FLAT_LINES}
SELECT count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
       (SELECT count(*) FROM movies WHERE item_id IN (SELECT item_id FROM flat)) AS n_options
FROM flat"""

AUDIT_RATING_BLOCK_FILES = f"""
WITH {BLOCK_LINES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_header) AS n_headers,
       count(*) FILTER (is_header AND item_id IS NULL) AS n_bad_headers,
       count(*) FILTER (is_header AND block_ends) AS n_empty_blocks,
       count(*) FILTER (is_valid AND rated_on > DATE '2005-06-30') AS n_kept,
       count(*) FILTER (is_valid AND rated_on <= DATE '2005-06-30') AS n_old,
       count(*) FILTER (NOT is_valid AND NOT is_header) AS n_rejected
FROM (SELECT *,
             lead(is_header, 1, true) OVER (PARTITION BY file_name ORDER BY line_no) AS block_ends
      FROM block_lines)
GROUP BY file_name"""

PARSE_RATING_DAYS = f"""
SELECT day_text, {parse_date_sql("replace(day_text, '/', '-')")} AS rated_on,
       CAST(rated_on AS VARCHAR) AS iso_text, CAST(year(rated_on) AS INTEGER) AS rated_year, n_lines
FROM (SELECT string_split(line_text, ',')[3] AS day_text, count(*) AS n_lines
      FROM rating_csv_lines WHERE line_no > 1 GROUP BY day_text)
WHERE day_text IS NOT NULL"""

QUARANTINE_FLAT_RATINGS = f"""
WITH {FLAT_LINES}
SELECT file_name, line_no, line_text, reason FROM flat_lines WHERE reason IS NOT NULL"""

UPSERT_RATING_DELIVERY = f"""
WITH {RATED}, {FLAT_LINES}
SELECT user_id, item_id, rating, rated_on,
       CASE WHEN NOT delivered THEN 'kept'
            WHEN bool_and(delivered) OVER (PARTITION BY user_id, item_id) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM (SELECT *, false AS delivered FROM rated UNION ALL SELECT *, true FROM flat)
QUALIFY row_number() OVER (PARTITION BY user_id, item_id
                           ORDER BY rated_on DESC, delivered DESC, rating DESC) = 1"""

MERGE_CATALOG_DELIVERIES = f"""
WITH {_DELIVERED},
latest AS (
    SELECT item_id, release_year, title FROM delivered
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY file_name DESC, line_no DESC) = 1)
SELECT latest.*,
       CASE WHEN movies.item_id IS NULL THEN 'inserted'
            WHEN latest.title = movies.title
                 AND latest.release_year IS NOT DISTINCT FROM movies.release_year THEN 'kept'
            ELSE 'updated' END AS outcome
FROM latest LEFT JOIN movies ON latest.item_id = movies.item_id
UNION ALL
SELECT item_id, release_year, title, 'kept' FROM movies ANTI JOIN latest USING (item_id)"""
