"""Queries that backfill a streaming job from a full input table and return its final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans.inputs import complete_ratings, labelled_movies, rated_movies
from reelrank.sources.tables import read_table
from reelrank.streaming import ratings, sessions
from reelrank.streaming.inbox import backfill


def stream_rating_block_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest recent ratings incrementally as block files arrive."""
    lines = read_table(spark, sf_dir, "rating_block_lines")
    return backfill(lines, ratings.block_file_ingest, together="file_name")


def stream_daily_rating_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily rating statistics from flat CSV lines."""
    return backfill(read_table(spark, sf_dir, "rating_csv_lines"), ratings.daily_stats)


def stream_weekly_most_popular(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most-rated items per week."""
    return backfill(read_table(spark, sf_dir, "ratings"), ratings.weekly_most_popular)


def stream_good_pct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's percentage of good recommendations among those served."""
    job = partial(
        ratings.running_good_pct, recs=read_table(spark, sf_dir, "served_recs")
    )
    return backfill(read_table(spark, sf_dir, "ratings"), job)


def stream_session_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest rating per session and movie."""
    job = partial(sessions.current_ratings, options=rated_movies(spark, sf_dir))
    return backfill(read_table(spark, sf_dir, "submissions"), job)


def stream_metadata_misses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated queue of submitted movies that need a metadata lookup."""
    job = partial(
        sessions.lookup_queue,
        catalog=labelled_movies(spark, sf_dir),
        cache=read_table(spark, sf_dir, "metadata_cache"),
    )
    return backfill(read_table(spark, sf_dir, "submissions"), job)


def stream_session_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each session's latent factor vector from the saved item factors."""
    job = partial(
        sessions.taste_vectors,
        catalog=labelled_movies(spark, sf_dir),
        items=read_table(spark, sf_dir, "prior_item_factors"),
    )
    return backfill(read_table(spark, sf_dir, "submissions"), job)


def stream_retrain_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten movies per session from the model retrained in that session's micro-batch."""
    job = partial(
        sessions.retrained_recommendations,
        ratings=complete_ratings(spark, sf_dir),
        options=rated_movies(spark, sf_dir),
        cache=read_table(spark, sf_dir, "metadata_cache"),
    )
    return backfill(
        read_table(spark, sf_dir, "submissions"), job, together="session_id"
    )
