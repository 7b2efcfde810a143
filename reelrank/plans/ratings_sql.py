"""DuckDB reference queries for the exact results in ``ratings``."""

from reelrank.plans.common_sql import LABELLED, RATED, SPLIT

RECENT_RATINGS = f"WITH {RATED} SELECT * FROM rated WHERE rated_on > DATE '2005-06-30'"

TEMPORAL_SPLIT = f"""
WITH {SPLIT} SELECT *, 'train' AS side FROM train UNION ALL SELECT *, 'holdout' FROM holdout"""

TEMPORAL_SPLIT_OBSERVED_SPAN = f"""
WITH recent AS ({RECENT_RATINGS}),
dated AS (
    SELECT *, (SELECT max(rated_on) - CAST((max(rated_on) - min(rated_on)) // 4 AS INTEGER)
               FROM recent) AS split_day
    FROM recent)
SELECT CASE WHEN rated_on > split_day THEN 'train' ELSE 'holdout' END AS side, split_day,
       min(rated_on) AS first_day, max(rated_on) AS last_day, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM dated GROUP BY side, split_day"""

HOLDOUT_USERS = f"""
WITH {SPLIT}
SELECT user_id, n_holdout, coalesce(n, 0) AS n_train, n IS NULL AS is_cold
FROM (SELECT user_id, count(*) AS n_holdout FROM holdout GROUP BY user_id)
LEFT JOIN (SELECT user_id, count(*) AS n FROM train GROUP BY user_id) USING (user_id)"""

LABEL_RATINGS = f"""
WITH {RATED}, {LABELLED}
SELECT user_id, rating, rated_on, item_id, label FROM rated JOIN labelled USING (item_id)"""

ITEM_POPULARITY = (
    f"WITH {RATED} SELECT item_id, count(*) AS n_ratings FROM rated GROUP BY item_id"
)

MOST_POPULAR_TITLES = f"""
WITH {SPLIT}, {LABELLED}
SELECT CAST(pop_rank AS INTEGER) AS pop_rank, item_id, label, n_train AS n_ratings
FROM popular JOIN labelled USING (item_id)"""

LEAST_POPULAR_ITEMS = f"""
SELECT row_number() OVER (ORDER BY n_ratings, item_id) AS tail_rank, item_id, n_ratings
FROM ({ITEM_POPULARITY}) QUALIFY tail_rank <= count(*) OVER () // 10"""
