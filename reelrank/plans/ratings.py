"""Queries for rating splits, popularity, sampling and graph structure."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelrank import defaults
from reelrank.operators import popularity, sketches
from reelrank.operators import ratings as rating_ops
from reelrank.operators.catalog import lookup_labels
from reelrank.operators.components import rating_components
from reelrank.plans.inputs import complete_ratings, labelled_movies, split_ratings
from reelrank.sources.rating_files import read_ratings, write_ratings
from reelrank.workspace import scratch_path


def recent_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the complete ratings dated after the cutoff."""
    return rating_ops.ratings_since(complete_ratings(spark, sf_dir))


def temporal_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag each rating as train or holdout, holding out the last 25% of the date range."""
    return rating_ops.with_split_side(complete_ratings(spark, sf_dir))


def temporal_split_observed_span(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize a split that trains on the last 25% of the recent ratings' observed date range."""
    recent = recent_ratings(spark, sf_dir)
    split_day = rating_ops.observed_split_day(recent) or defaults.END_DATE
    summary = rating_ops.summarize_split(
        rating_ops.with_split_side(recent, split_day, train_on="latest")
    )
    return summary.select(
        "side", lit(split_day).alias("split_day"), *summary.columns[1:]
    )


def holdout_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout users, flagging cold-start users (no training rows) no model can serve."""
    activity = rating_ops.holdout_activity(temporal_split(spark, sf_dir))
    return activity.withColumn("is_cold", col("n_train") == 0)


def label_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join ratings to their movie labels, dropping ratings of uncatalogued movies."""
    return lookup_labels(
        complete_ratings(spark, sf_dir), labelled_movies(spark, sf_dir)
    )


def demo_sample_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all ratings from a deterministic 10% user sample to the demo CSV and read them back."""
    path = scratch_path(spark, "sample")
    write_ratings(rating_ops.sample_users(complete_ratings(spark, sf_dir), 0.1), path)
    return read_ratings(spark, path)


def item_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the ratings for each rated item."""
    return popularity.item_popularity(complete_ratings(spark, sf_dir))


def most_popular_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the baseline list: catalogued movies among the 100 most-rated training items."""
    popular = popularity.most_popular(split_ratings(spark, sf_dir).train)
    labelled = lookup_labels(popular, labelled_movies(spark, sf_dir))
    return labelled.select("pop_rank", "item_id", "label", "n_ratings")


def least_popular_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bottom 10% of rated items by rating count."""
    return popularity.least_popular(complete_ratings(spark, sf_dir))


def approx_item_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count ratings and estimate distinct users to detect popularity inflated by repeat ratings."""
    return sketches.estimate_audience_sizes(complete_ratings(spark, sf_dir))


def approx_most_popular(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find items with at least 0.1% of the training ratings using a frequent-items sketch."""
    return sketches.find_heavy_hitters(split_ratings(spark, sf_dir).train)


def rating_graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the training set's user-item graph."""
    return rating_components(split_ratings(spark, sf_dir).train)
