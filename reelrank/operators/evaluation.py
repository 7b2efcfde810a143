"""Evaluation of recommendations against holdout ratings.

A *hit* is a holdout rating of a recommended item. For the 'model' method, a hit is good if the
score correctly predicts whether the user likes the item; for 'popularity', if the user likes it.
Methods are compared by each user's percentage of good hits, so all users have equal weight
regardless of activity. Users without hits are excluded, so methods may cover different users.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_if, lit, when

from reelrank import defaults
from reelrank.functions.verdicts import is_correct_prediction, is_liked, predicts_like
from reelrank.operators.popularity import most_popular
from reelrank.operators.ratings import PAIR_KEYS, Split
from reelrank.sizing import never_broadcast

MODEL = "model"
POPULARITY = "popularity"


def join_holdout_recs(holdout: DataFrame, recs: DataFrame) -> DataFrame:
    """Join holdout ratings to recommendations on user and item, adding a 0/1 ``is_good`` flag."""
    return flag_predictions(holdout.join(never_broadcast(recs), PAIR_KEYS))


def flag_predictions(predictions: DataFrame) -> DataFrame:
    """Add ``is_good`` to rows with a rating and a score."""
    is_good = is_correct_prediction(col("rating"), col("score"))
    return predictions.withColumn("is_good", is_good.cast("int"))


def join_holdout_popular(split: Split, n: int = defaults.N_EVALUATED) -> DataFrame:
    """Join holdout ratings to the ``n`` most-rated train items, adding a 0/1 ``is_liked`` flag."""
    popular = most_popular(split.train, n).withColumnRenamed("n_ratings", "n_train")
    hits = split.holdout.join(broadcast(popular), "item_id")
    return hits.withColumn("is_liked", is_liked(col("rating")).cast("int"))


def aggregate_pair_likes(ratings: DataFrame) -> DataFrame:
    """Return the rating count, like count and latest rating date for each user-item pair.

    Duplicates are partially aggregated before the shuffle, and a later join on user and item
    reuses the partitioning.
    """
    return ratings.groupBy(*PAIR_KEYS).agg(
        count("*").alias("n_hits"),
        count_if(is_liked(col("rating"))).alias("n_liked"),
        F.max("rated_on").alias("last_hit_on"),
    )


def count_hits(pairs: DataFrame, recs: DataFrame) -> DataFrame:
    """Join :func:`aggregate_pair_likes` output to ``recs`` and count good hits as ``n_good``."""
    n_liked = col("n_liked")
    n_good = when(predicts_like(col("score")), n_liked).otherwise(
        col("n_hits") - n_liked
    )
    return pairs.join(recs, PAIR_KEYS).withColumn("n_good", n_good)


def to_hit_counts(df: DataFrame, flag_col: str) -> DataFrame:
    """Count each row as one hit, which is good if ``flag_col`` is 1."""
    return df.withColumns({"n_hits": lit(1), "n_good": col(flag_col)})


def union_methods(model: DataFrame, popularity: DataFrame) -> DataFrame:
    """Union both DataFrames on their common columns, tagging each row with its ``method``."""
    common_cols = [name for name in model.columns if name in popularity.columns]
    return model.select(lit(MODEL).alias("method"), *common_cols).unionByName(
        popularity.select(lit(POPULARITY).alias("method"), *common_cols)
    )


def user_good_pct(
    hits: DataFrame, by: Sequence[str] = ("method",), *extra_aggs: Column
) -> DataFrame:
    """Return total n_hits and n_good, the percentage of good hits and ``extra_aggs`` per user."""
    n_hits, n_good = F.sum("n_hits"), F.sum("n_good")
    return hits.groupBy(*by, "user_id").agg(
        n_hits.alias("n_hits"),
        n_good.alias("n_good"),
        (100 * n_good / n_hits).alias("good_pct"),
        *extra_aggs,
    )


def mean_good_pct(
    scores: DataFrame, by: Sequence[str] = ("method",), *extra_aggs: Column
) -> DataFrame:
    """Return the user count, ``extra_aggs`` and the unweighted mean ``good_pct`` per group."""
    return scores.groupBy(*by).agg(
        count("*").alias("n_users"), *extra_aggs, avg("good_pct").alias("mean_good_pct")
    )


def compare_with_popularity(
    hits: DataFrame, split: Split, n: int = defaults.N_EVALUATED
) -> DataFrame:
    """Compute :func:`user_good_pct` for a model's hit counts and the ``n`` most popular items."""
    baseline_hits = to_hit_counts(join_holdout_popular(split, n), "is_liked")
    return user_good_pct(union_methods(hits, baseline_hits))


def count_served_hits(holdout: DataFrame, recs: DataFrame) -> DataFrame:
    """Return the hit counts for the given recommendations, one row per user-item pair."""
    return count_hits(aggregate_pair_likes(holdout), never_broadcast(recs))


def evaluate_recs(split: Split, recs: DataFrame) -> DataFrame:
    """Compute :func:`user_good_pct` for the given recommendations and the popularity baseline."""
    return compare_with_popularity(count_served_hits(split.holdout, recs), split)
