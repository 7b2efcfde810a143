"""DuckDB reference queries for the exact results in ``evaluation``."""

from reelrank.plans.common_sql import RATED, SCORES, SPLIT

HOLDOUT_SERVED_HITS = f"""
WITH {SPLIT}
SELECT user_id, item_id, rating, score, CAST((rating > 2) = (score >= 2.5) AS INTEGER) AS is_good
FROM holdout JOIN served_recs USING (user_id, item_id)"""

HOLDOUT_POPULAR_HITS = f"""
WITH {SPLIT}
SELECT user_id, item_id, rating, n_train, CAST(rating > 2 AS INTEGER) AS is_liked
FROM holdout JOIN popular USING (item_id)"""

USER_GOOD_PCT = f"WITH {SCORES} SELECT * FROM scores"

MEAN_GOOD_PCT = f"""
WITH {SCORES}
SELECT method, count(*) AS n_users, avg(good_pct) AS mean_good_pct FROM scores GROUP BY method"""

SCORE_HISTOGRAM = f"""
WITH {SCORES},
ends AS (
    SELECT arg_min(n_good, good_pct)::HUGEINT AS a, arg_min(n_hits, good_pct)::HUGEINT AS b,
           arg_max(n_good, good_pct)::HUGEINT AS c, arg_max(n_hits, good_pct)::HUGEINT AS d,
           min(good_pct) - CASE WHEN min(good_pct) = max(good_pct) THEN 0.5 ELSE 0 END AS low,
           coalesce(nullif(max(good_pct) - min(good_pct), 0), 1) / 25 AS width
    FROM scores),
binned AS (
    SELECT method, low, width,
           CASE WHEN c * b = a * d THEN 12
                ELSE least(25 * (n_good * b - a * n_hits) * d // (n_hits * (c * b - a * d)), 24)
           END AS own_bin,
           unnest(range(25)) AS bin
    FROM scores, ends)
SELECT method, CAST(bin AS INTEGER) AS bin_no, low + bin * width AS bin_lo,
       low + (bin + 1) * width AS bin_hi, count(*) FILTER (own_bin = bin) AS n_users,
       n_users / (count(*) * width) AS density
FROM binned GROUP BY method, bin, low, width"""

SCORE_DENSITY = f"""
WITH {SCORES},
curves AS (
    SELECT method, stddev_samp(good_pct) * pow(count(*), -0.2) AS bandwidth,
           min(good_pct) AS low, max(good_pct) - min(good_pct) AS span
    FROM scores GROUP BY method HAVING span > 0),
grid AS (
    SELECT method, bandwidth, CAST(step AS INTEGER) AS point_no,
           low - span / 2 + step * 2 * span / 999 AS x
    FROM (SELECT *, unnest(range(1000)) AS step FROM curves)),
heights AS (
    SELECT method, point_no, x, bandwidth,
           avg(exp(-pow((x - good_pct) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi()))
               AS height
    FROM grid JOIN scores USING (method) GROUP BY method, point_no, x, bandwidth)
SELECT method, point_no, x, bandwidth, CASE WHEN height < 1e-300 THEN 0 ELSE height END AS density
FROM heights"""

PREDICTION_CONFUSION = f"""
WITH hits AS ({HOLDOUT_SERVED_HITS})
SELECT predicted_like, liked, count(user_id) AS n_hits, count(DISTINCT user_id) AS n_users,
       n_hits / nullif((SELECT count(*) FROM hits), 0) AS share
FROM (VALUES (true, true), (true, false), (false, true), (false, false))
     AS kinds(predicted_like, liked)
LEFT JOIN hits ON predicted_like = (score >= 2.5) AND liked = (rating > 2)
GROUP BY predicted_like, liked"""

PAIRED_METHOD_COMPARISON = f"""
WITH {SCORES},
gains AS (
    SELECT m.good_pct - p.good_pct AS gain, m.n_good * p.n_hits - p.n_good * m.n_hits AS ahead
    FROM scores AS m JOIN scores AS p USING (user_id)
    WHERE m.method = 'model' AND p.method = 'popularity')
SELECT count(*) AS n_users, count(*) FILTER (ahead > 0) AS n_wins,
       count(*) FILTER (ahead = 0) AS n_ties, count(*) FILTER (ahead < 0) AS n_losses,
       avg(gain) AS mean_gain, stddev_samp(gain) / sqrt(count(*)) AS std_error
FROM gains"""

GOOD_PCT_BY_DEPTH = f"""
WITH {SPLIT},
listed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS place
    FROM served_recs),
hits AS (
    SELECT 'model' AS method, user_id, place, (rating > 2) = (score >= 2.5) AS good
    FROM holdout JOIN listed USING (user_id, item_id)
    UNION ALL
    SELECT 'popularity', user_id, pop_rank, rating > 2 FROM holdout JOIN ranking USING (item_id)),
users AS (
    SELECT method, depth, count(*) AS n, 100 * count(*) FILTER (good) / n AS good_pct
    FROM hits JOIN (VALUES (10), (100), (400)) AS depths(depth) ON place <= depth
    GROUP BY method, depth, user_id)
SELECT method, depth, count(*) AS n_users, CAST(sum(n) AS BIGINT) AS n_hits,
       avg(good_pct) AS mean_good_pct
FROM users GROUP BY method, depth"""

GOOD_PCT_BY_USER_ACTIVITY = f"""
WITH {SCORES},
banded AS (
    SELECT user_id, coalesce(CAST(pow(2, floor(log2(n))) AS BIGINT), 0) AS min_train,
           unnest(['model', 'popularity']) AS method
    FROM (SELECT DISTINCT user_id FROM holdout)
    LEFT JOIN (SELECT user_id, count(*) AS n FROM train GROUP BY user_id) USING (user_id))
SELECT method, min_train, count(*) AS n_users, count(good_pct) AS n_scored,
       avg(good_pct) AS mean_good_pct
FROM banded LEFT JOIN scores USING (method, user_id) GROUP BY method, min_train"""

CUTOFF_SWEEP = f"""
WITH {RATED},
spans AS (
    SELECT cutoff,
           DATE '2005-12-31' - CAST((DATE '2005-12-31' - cutoff) // 4 AS INTEGER) AS split_day
    FROM (VALUES (DATE '2005-06-30'), (DATE '2005-09-30'), (DATE '2005-12-21')) AS tried(cutoff)),
sided AS (SELECT *, rated_on <= split_day AS in_train FROM spans JOIN rated ON rated_on > cutoff),
popular AS (
    SELECT cutoff, item_id FROM sided WHERE in_train GROUP BY cutoff, item_id
    QUALIFY row_number() OVER (PARTITION BY cutoff ORDER BY count(*) DESC, item_id) <= 100),
users AS (
    SELECT cutoff, 100 * count(*) FILTER (rating > 2) / count(*) AS good_pct
    FROM sided JOIN popular USING (cutoff, item_id) WHERE NOT in_train GROUP BY cutoff, user_id)
SELECT cutoff, split_day,
       (SELECT count(*) FROM sided WHERE sided.cutoff = spans.cutoff AND in_train) AS n_train,
       (SELECT count(*) FROM sided WHERE sided.cutoff = spans.cutoff AND NOT in_train) AS n_holdout,
       (SELECT count(*) FROM users WHERE users.cutoff = spans.cutoff) AS n_users,
       (SELECT avg(good_pct) FROM users WHERE users.cutoff = spans.cutoff) AS mean_good_pct
FROM spans"""

RANKING_METRICS = f"""
WITH {SPLIT},
relevant AS (
    SELECT DISTINCT user_id, item_id FROM holdout ANTI JOIN train USING (user_id, item_id)
    WHERE rating > 2 AND user_id IN (SELECT user_id FROM served_recs)),
judged AS (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY user_id),
candidates AS (
    SELECT 'model' AS method, user_id, item_id, score FROM served_recs
    UNION ALL
    SELECT 'popularity', user_id, item_id, n_train FROM judged, ranking),
listed AS (
    SELECT method, user_id, item_id,
           row_number() OVER (PARTITION BY method, user_id ORDER BY score DESC, item_id) AS place
    FROM candidates ANTI JOIN train USING (user_id, item_id) QUALIFY place <= 10),
found AS (
    SELECT method, user_id, count(*) AS n, sum(1 / log2(place + 1)) AS gain
    FROM listed JOIN relevant USING (user_id, item_id) GROUP BY method, user_id)
SELECT method, count(*) AS n_users, avg(coalesce(n, 0) / 10) AS mean_precision,
       avg(coalesce(n, 0) / n_relevant) AS mean_recall,
       avg(coalesce(gain, 0) / list_sum([1 / log2(i + 2) FOR i IN range(least(n_relevant, 10))]))
           AS mean_ndcg
FROM (SELECT *, unnest(['model', 'popularity']) AS method FROM judged)
LEFT JOIN found USING (method, user_id) GROUP BY method"""

LONG_TAIL_EXPOSURE = f"""
WITH {RATED},
counted AS (
    SELECT item_id, count(*) AS n,
           CASE WHEN row_number() OVER (ORDER BY count(*) DESC, item_id) <= 100 THEN 'head'
                WHEN row_number() OVER (ORDER BY count(*), item_id) <= count(*) OVER () // 10
                THEN 'tail' ELSE 'middle' END AS rated_tier
    FROM rated GROUP BY item_id),
served AS (SELECT item_id, count(*) AS m FROM served_recs GROUP BY item_id)
SELECT coalesce(rated_tier, 'unrated') AS tier, count(*) AS n_items,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_ratings, count(m) AS n_served_items,
       CAST(coalesce(sum(m), 0) AS BIGINT) AS n_recs,
       n_recs / nullif((SELECT count(*) FROM served_recs), 0) AS rec_share
FROM counted FULL JOIN served USING (item_id) GROUP BY tier"""
