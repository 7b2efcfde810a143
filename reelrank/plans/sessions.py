"""Queries on web form submissions."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.functions.links import SiteUrls
from reelrank.jobs.form import serve_form
from reelrank.operators import sessions
from reelrank.operators.metadata import build_cached_form_pages
from reelrank.operators.ratings import append_ratings
from reelrank.plans.inputs import (
    complete_ratings,
    rated_movies,
    split_ratings,
    stored_cache,
)
from reelrank.sources.tables import read_table
from reelrank.workspace import scratch_path

FORM_SITES = SiteUrls(
    page="https://cinema.example/title/",
    poster="https://posters.example/full",
    search="https://find.example/?q=",
)


def rating_form_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the form page for each submission: a description, a link, or a rejection."""
    return build_cached_form_pages(
        read_table(spark, sf_dir, "submissions"),
        rated_movies(spark, sf_dir),
        read_table(spark, sf_dir, "metadata_cache"),
    )


def serve_form_with_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each submission's page, looking up and storing metadata on a cache miss."""
    return serve_form(
        read_table(spark, sf_dir, "submissions"),
        rated_movies(spark, sf_dir),
        stored_cache(spark, sf_dir),
        read_table(spark, sf_dir, "search_hits"),
        f"{scratch_path(spark, 'export')}/cache.csv",
        FORM_SITES,
    )


def session_rating_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each session's latest ratings, formatted for display."""
    return sessions.latest_submissions(read_table(spark, sf_dir, "submissions"))


def resolve_submissions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest rating per session and movie, assigning each session a new user ID."""
    return _load_resolved_submissions(spark, sf_dir, keep="last")


def training_set_with_new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training ratings plus all submitted ratings, including re-ratings."""
    submitted_ratings = _load_resolved_submissions(spark, sf_dir, keep="all")
    return append_ratings(split_ratings(spark, sf_dir).train, submitted_ratings)


def _load_resolved_submissions(
    spark: SparkSession, sf_dir: str, keep: sessions.KeepMode
) -> DataFrame:
    return sessions.resolve_submissions(
        read_table(spark, sf_dir, "submissions"),
        rated_movies(spark, sf_dir),
        complete_ratings(spark, sf_dir),
        keep,
    )
