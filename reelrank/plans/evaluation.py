"""Queries that evaluate served recommendations against the popularity baseline."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults
from reelrank.operators import comparisons, distributions, evaluation
from reelrank.operators.list_quality import evaluate_ranking
from reelrank.operators.popularity import tier_exposure
from reelrank.operators.ratings import PAIR_KEYS, holdout_activity, with_split_side
from reelrank.operators.sketches import good_pct_quantiles
from reelrank.plans.inputs import complete_ratings, split_ratings
from reelrank.sources.tables import read_table

# These cutoffs retain six months, three months and ten days of ratings.
SWEPT_CUTOFFS = (defaults.CUTOFF_DATE, date(2005, 9, 30), date(2005, 12, 21))
DEPTHS = (defaults.N_RECOMMENDATIONS, defaults.N_EVALUATED, defaults.N_CANDIDATES)


def _read_served_recs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "served_recs")


def holdout_served_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join holdout ratings to each user's served recommendations and flag correct predictions."""
    holdout = split_ratings(spark, sf_dir).holdout
    hits = evaluation.join_holdout_recs(holdout, _read_served_recs(spark, sf_dir))
    return hits.select(*PAIR_KEYS, "rating", "score", "is_good")


def holdout_popular_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join holdout ratings to the most popular training items and flag likes."""
    hits = evaluation.join_holdout_popular(split_ratings(spark, sf_dir))
    return hits.select(*PAIR_KEYS, "rating", "n_train", "is_liked")


def user_good_pct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute good_pct, the percentage of hits predicted correctly, per user and method."""
    return evaluation.evaluate_recs(
        split_ratings(spark, sf_dir), _read_served_recs(spark, sf_dir)
    )


def mean_good_pct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The headline comparison: each method's mean good percentage over its users."""
    return evaluation.mean_good_pct(user_good_pct(spark, sf_dir))


def score_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a normalized good_pct histogram with 25 bins shared by both methods."""
    return distributions.score_histogram(
        distributions.count_users_by_score(user_good_pct(spark, sf_dir))
    )


def score_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a kernel density estimate of good_pct for each method."""
    return distributions.score_density(
        distributions.count_users_by_score(user_good_pct(spark, sf_dir))
    )


def approx_good_pct_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of good_pct for each method."""
    return good_pct_quantiles(user_good_pct(spark, sf_dir))


def prediction_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the confusion matrix of predicted versus actual likes and dislikes."""
    return comparisons.confusion_matrix(
        split_ratings(spark, sf_dir).holdout, _read_served_recs(spark, sf_dir)
    )


def paired_method_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare both methods on the same users so coverage differences do not bias the result."""
    return comparisons.paired_comparison(user_good_pct(spark, sf_dir))


def good_pct_by_depth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare both methods on their top 10, 100 and 400 recommendations."""
    return comparisons.compare_by_depth(
        split_ratings(spark, sf_dir), _read_served_recs(spark, sf_dir), DEPTHS
    )


def good_pct_by_user_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare both methods' coverage and quality, bucketing users by training rating count."""
    activity = holdout_activity(with_split_side(complete_ratings(spark, sf_dir)))
    return comparisons.compare_by_user_activity(user_good_pct(spark, sf_dir), activity)


def cutoff_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the split date, train and holdout sizes, and baseline score for each cutoff."""
    return comparisons.sweep_cutoffs(complete_ratings(spark, sf_dir), SWEPT_CUTOFFS)


def ranking_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG for each method's top 10 unseen items."""
    return evaluate_ranking(
        split_ratings(spark, sf_dir), _read_served_recs(spark, sf_dir)
    )


def long_tail_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize ratings and recommendations by popularity tier: head, middle, tail and unrated."""
    return tier_exposure(
        complete_ratings(spark, sf_dir), _read_served_recs(spark, sf_dir)
    )
