"""Batch DuckDB SQL for the final tables of the ``streams`` queries that need no training."""

from reelrank.plans.common_sql import (
    BLOCK_LINES,
    FLAT_LINES,
    LABELLED,
    POSTS,
    RATED,
    SPLIT,
)

STREAM_RATING_BLOCK_FILES = f"""
WITH {BLOCK_LINES} SELECT file_name, line_no, user_id, rating, rated_on, item_id FROM ingested"""

STREAM_DAILY_RATING_STATS = f"""
WITH {FLAT_LINES}
SELECT rated_on, count(*) AS n_ratings, count(*) FILTER (rating > 2) AS n_liked,
       avg(rating) AS mean_rating
FROM flat GROUP BY rated_on"""

STREAM_WEEKLY_MOST_POPULAR = f"""
WITH {RATED},
counted AS (
    SELECT CAST(date_trunc('week', rated_on) AS DATE) AS week_start, item_id, count(*) AS n_ratings
    FROM rated GROUP BY ALL)
SELECT week_start,
       CAST(row_number() OVER (PARTITION BY week_start ORDER BY n_ratings DESC, item_id) AS INTEGER)
           AS pop_rank,
       item_id, n_ratings
FROM counted QUALIFY pop_rank <= 100"""

STREAM_GOOD_PCT = f"""
WITH {SPLIT}
SELECT user_id, count(*) AS n_hits, count(*) FILTER ((rating > 2) = (score >= 2.5)) AS n_good,
       100 * n_good / n_hits AS good_pct, max(rated_on) AS last_hit_on
FROM holdout JOIN served_recs USING (user_id, item_id) GROUP BY user_id"""

STREAM_SESSION_RATINGS = f"WITH {POSTS} SELECT * FROM last_posts"

STREAM_METADATA_MISSES = f"""
WITH {LABELLED}
SELECT label, item_id, title, release_year
FROM labelled SEMI JOIN submissions USING (label) ANTI JOIN metadata_cache USING (label)
QUALIFY row_number() OVER (PARTITION BY label ORDER BY item_id) = 1"""
