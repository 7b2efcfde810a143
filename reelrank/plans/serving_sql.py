"""DuckDB SQL for the ``serving`` queries that need no training, comparing pairs by brute force."""

from reelrank.plans.common_sql import (
    IS_DESCRIBED,
    LABELLED,
    OPTIONS,
    RATED,
    SPLIT,
    TEXTS,
    search_link,
)

RECOMMEND_FROM_PRIOR_MODEL = f"""
WITH {SPLIT},
scored AS (
    SELECT user_id, item_id, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS score
    FROM prior_user_factors AS u, prior_item_factors AS i
    WHERE user_id IN (SELECT user_id FROM holdout)),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place
    FROM scored)
SELECT user_id, CAST(place AS INTEGER) AS rec_rank, item_id, score FROM ranked WHERE place <= 100"""

POPULAR_UNSEEN_FOR_USERS = f"""
WITH {SPLIT}
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY pop_rank) AS INTEGER) AS rec_rank,
       item_id, n_train
FROM (SELECT * FROM (SELECT DISTINCT user_id FROM holdout), popular)
ANTI JOIN train USING (user_id, item_id)
QUALIFY rec_rank <= 10"""

UNSEEN_SERVED_RECS = f"""
WITH {RATED}
SELECT user_id, item_id, score FROM served_recs ANTI JOIN rated USING (user_id, item_id)"""

TOP_TEN_SERVED = f"""
WITH {LABELLED}, {TEXTS}
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INTEGER)
           AS rec_rank,
       item_id, score, label, tagline, overview, poster_url,
       coalesce(nullif(page_url, ''), {search_link("label")}) AS page_url
FROM ({UNSEEN_SERVED_RECS}) JOIN labelled USING (item_id) JOIN texts USING (label)
WHERE {IS_DESCRIBED} QUALIFY rec_rank <= 10"""

SIMILAR_MOVIES = f"""
WITH {OPTIONS},
placed AS (
    SELECT item_id, features::DOUBLE[] AS v, sqrt(list_dot_product(v, v)) AS norm
    FROM prior_item_factors SEMI JOIN offered USING (item_id) WHERE norm > 0),
compared AS (
    SELECT a.item_id, b.item_id AS neighbour_id,
           round(list_dot_product(a.v, b.v) / (a.norm * b.norm), 9) AS similarity
    FROM placed AS a JOIN placed AS b ON a.item_id <> b.item_id)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id
                               ORDER BY similarity DESC, neighbour_id) AS INTEGER)
           AS neighbour_rank,
       neighbour_id, similarity
FROM compared QUALIFY neighbour_rank <= 10"""

CO_LIKED_MOVIES = f"""
WITH {SPLIT},
likes AS (SELECT DISTINCT user_id, item_id FROM train WHERE rating > 2),
counted AS (
    SELECT a.item_id, b.item_id AS neighbour_id, count(*) AS n_both
    FROM likes AS a JOIN likes AS b ON a.user_id = b.user_id AND a.item_id <> b.item_id
    GROUP BY ALL)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY n_both DESC, neighbour_id) AS INTEGER)
           AS neighbour_rank,
       neighbour_id, n_both
FROM counted QUALIFY neighbour_rank <= 10"""
