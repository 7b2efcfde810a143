"""DuckDB SQL for the only ``training`` query that does not fit a model."""

from reelrank.plans.common_sql import RATED

PRIOR_MODEL_WEEKLY_ERROR = f"""
WITH {RATED},
scored AS (
    SELECT rated_on, rating, list_dot_product(u.features::DOUBLE[], i.features::DOUBLE[]) AS score
    FROM rated LEFT JOIN prior_user_factors AS u USING (user_id)
               LEFT JOIN prior_item_factors AS i USING (item_id))
SELECT CAST(date_trunc('week', rated_on) AS DATE) AS week_start, count(*) AS n_ratings,
       count(score) AS n_scored, sqrt(avg(pow(rating - score, 2))) AS rmse,
       avg(abs(rating - score)) AS mae,
       100 * avg(CAST((rating > 2) = (score >= 2.5) AS INTEGER)) AS good_pct
FROM scored GROUP BY week_start"""
