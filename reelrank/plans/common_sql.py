"""Shared DuckDB SQL fragments, mostly common table expressions (CTEs)."""


def parse_integer_sql(expr: str, data_type: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+')
                    THEN TRY_CAST({expr} AS {data_type}) END"""


def parse_date_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')
                     AND NOT starts_with({expr}, '0000') THEN TRY_CAST({expr} AS DATE) END"""


def search_link(label: str, base_url: str = "https://search.example/?q=") -> str:
    url_encoded = f"url_encode(replace({label}, '- ', ''))"
    form_encoded = (
        f"replace(replace(replace({url_encoded}, '%20', '+'), '%2A', '*'), '~', '%7E')"
    )
    return f"'{base_url}' || {form_encoded}"


OPTION_ORDER = "release_year DESC NULLS FIRST, title, item_id"
IS_DESCRIBED = "(tagline <> '' OR overview <> '' OR poster_url <> '')"

RATED = """
rated AS (
    SELECT user_id, rating, rated_on, item_id FROM ratings
    WHERE user_id IS NOT NULL AND rating IS NOT NULL
      AND rated_on IS NOT NULL AND item_id IS NOT NULL)"""

SPLIT = f"""{RATED},
train AS (SELECT * FROM rated WHERE rated_on <= DATE '2005-11-15'),
holdout AS (SELECT * FROM rated WHERE rated_on > DATE '2005-11-15'),
ranking AS (
    SELECT item_id, count(*) AS n_train,
           row_number() OVER (ORDER BY count(*) DESC, item_id) AS pop_rank
    FROM train GROUP BY item_id),
popular AS (SELECT * FROM ranking WHERE pop_rank <= 100)"""

SCORES = f"""{SPLIT},
hits AS (
    SELECT 'model' AS method, user_id, (rating > 2) = (score >= 2.5) AS good
    FROM holdout JOIN served_recs USING (user_id, item_id)
    UNION ALL
    SELECT 'popularity', user_id, rating > 2 FROM holdout JOIN popular USING (item_id)),
scores AS (
    SELECT method, user_id, count(*) AS n_hits, count(*) FILTER (good) AS n_good,
           100 * n_good / n_hits AS good_pct
    FROM hits GROUP BY method, user_id)"""

LABELLED = """
labelled AS (SELECT *, concat_ws(' - ', title, release_year) AS label FROM movies)"""

OPTIONS = f"""{RATED}, {LABELLED},
offered AS (SELECT * FROM labelled WHERE item_id IN (SELECT item_id FROM rated))"""

POSTS = f"""{OPTIONS},
posts AS (
    SELECT DISTINCT session_id, item_id, seq, CAST(trunc(rating) AS INTEGER) AS rating,
           CAST(submitted_at AS DATE) AS rated_on
    FROM submissions JOIN (SELECT label, min(item_id) AS item_id FROM offered GROUP BY label)
         USING (label)
    WHERE rating IS NOT NULL),
last_posts AS (
    SELECT * FROM posts
    QUALIFY row_number() OVER (PARTITION BY session_id, item_id ORDER BY seq DESC) = 1)"""

TEXTS = """
texts AS (
    SELECT label, coalesce(tagline, '') AS tagline, coalesce(overview, '') AS overview,
           coalesce(poster_url, '') AS poster_url, coalesce(page_url, '') AS page_url
    FROM metadata_cache WHERE label IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY row_no) = 1)"""

LOOKUP_RESULTS = f"""{OPTIONS}, {TEXTS},
asked AS (
    SELECT label, regexp_full_match(right(label, 7), ' - [0-9]{{4}}') AS has_year
    FROM (SELECT DISTINCT label FROM offered) ANTI JOIN texts USING (label)),
answers AS (
    SELECT label, ext_id, tagline, overview, poster_path
    FROM asked LEFT JOIN search_hits
         ON title = CASE WHEN has_year THEN left(label, -7) ELSE label END
         AND (NOT has_year OR split_part(release_date, '-', 1) = right(label, 4))
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY hit_rank) = 1)"""

BLOCK_LINES = f"""
owned AS (
    SELECT *, contains(line_text, ':') AS is_header, string_split(line_text, ',') AS f,
           last_value(CASE WHEN contains(line_text, ':') THEN line_text END IGNORE NULLS)
               OVER (PARTITION BY file_name ORDER BY line_no) AS header
    FROM rating_block_lines),
block_lines AS (
    SELECT file_name, line_no, is_header,
           {parse_integer_sql("f[1]", "BIGINT")} AS user_id,
           {parse_integer_sql("f[2]", "INTEGER")} AS rating,
           {parse_date_sql("f[3]")} AS rated_on,
           {parse_integer_sql("left(header, -1)", "BIGINT")} AS item_id,
           len(f) = 3 AND user_id IS NOT NULL AND rating IS NOT NULL
               AND rated_on IS NOT NULL AND item_id IS NOT NULL AS is_valid
    FROM owned),
ingested AS (SELECT * FROM block_lines WHERE is_valid AND rated_on > DATE '2005-06-30')"""

FLAT_LINES = f"""
flat_lines AS (
    SELECT file_name, line_no, line_text,
           {parse_integer_sql("f[1]", "BIGINT")} AS user_id,
           {parse_integer_sql("f[2]", "INTEGER")} AS rating,
           {parse_date_sql("f[3]")} AS rated_on,
           {parse_integer_sql("f[4]", "BIGINT")} AS item_id,
           CASE WHEN len(f) <> 4 THEN 'field_count' WHEN user_id IS NULL THEN 'bad_user'
                WHEN rating IS NULL THEN 'bad_rating' WHEN rated_on IS NULL THEN 'bad_date'
                WHEN item_id IS NULL THEN 'bad_item' END AS reason
    FROM (SELECT *, string_split(line_text, ',') AS f FROM rating_csv_lines WHERE line_no > 1)),
flat AS (SELECT user_id, rating, rated_on, item_id FROM flat_lines WHERE reason IS NULL)"""
