"""Queries that produce lists of recommended or related movies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelrank.jobs import recommend
from reelrank.jobs.batch_run import run_application
from reelrank.jobs.release import DECISION_TYPES, release_model
from reelrank.jobs.settings import Settings
from reelrank.jobs.start_up import RAW, SAMPLE
from reelrank.model.als import fit_als
from reelrank.model.scoring import (
    nearest_items,
    recommend_approximately,
    recommend_for_users,
)
from reelrank.operators.co_likes import co_liked_items
from reelrank.operators.evaluation import MODEL, POPULARITY
from reelrank.operators.metadata import TEXT_COLUMNS, described_items
from reelrank.operators.popularity import most_popular, popular_unseen
from reelrank.operators.ratings import distinct_users
from reelrank.operators.recommendations import exclude_rated, select_top_unseen
from reelrank.plans.ingest import restore_data_folder
from reelrank.plans.inputs import (
    complete_ratings,
    labelled_movies,
    prior_model,
    rated_movies,
    split_ratings,
    stored_cache,
)
from reelrank.sources.tables import read_table
from reelrank.workspace import scratch_path


def recommend_new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain with all web sessions and recommend ten unseen movies with metadata to each."""
    return _recommend_new_users(spark, sf_dir, Settings())


def recommend_new_users_latest_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend movies per session after training on the latest quarter and all submissions."""
    return _recommend_new_users(spark, sf_dir, Settings(train_on="latest", keep="all"))


def recommend_with_lookups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend movies per session, looking up and storing metadata for uncached candidates."""
    recommendations = recommend.recommend_with_lookups(
        complete_ratings(spark, sf_dir),
        read_table(spark, sf_dir, "submissions"),
        rated_movies(spark, sf_dir),
        stored_cache(spark, sf_dir),
        read_table(spark, sf_dir, "search_hits"),
    )
    return recommendations.drop(*TEXT_COLUMNS)


def raw_files_to_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline on block files and return recommendations with validation metrics."""
    return _run_application(spark, sf_dir, demo=False)


def demo_files_to_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline in demo mode on prebuilt flat files."""
    return _run_application(spark, sf_dir, demo=True)


def release_model_and_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unseen movies per user with the better of the saved and retrained models."""
    release = release_model(
        split_ratings(spark, sf_dir),
        read_table(spark, sf_dir, "movies"),
        scratch_path(spark, "releases"),
        prior_model(spark, sf_dir),
    )
    decision = release.decision()._asdict()
    return release.lists().withColumns(
        {
            name: lit(decision[name]).cast(dtype)
            for name, dtype in DECISION_TYPES.items()
        }
    )


def fold_in_session_recs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unseen movies per session from saved item factors, without retraining."""
    return recommend.recommend_by_fold_in(
        read_table(spark, sf_dir, "submissions"),
        labelled_movies(spark, sf_dir),
        read_table(spark, sf_dir, "prior_item_factors"),
    )


def recommend_for_holdout_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a model and return the top 100 items for each holdout user seen in training."""
    train, holdout = split_ratings(spark, sf_dir)
    return recommend_for_users(fit_als(train), distinct_users(holdout))


def recommend_from_prior_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the saved model's top 100 items for each holdout user it has factors for."""
    users = distinct_users(split_ratings(spark, sf_dir).holdout)
    return recommend_for_users(prior_model(spark, sf_dir), users)


def approx_recommend_all_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate top 100 items for each user in the saved model."""
    return recommend_approximately(prior_model(spark, sf_dir))


def popular_unseen_for_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most popular unseen items per holdout user, including cold-start users."""
    train, holdout = split_ratings(spark, sf_dir)
    recs = popular_unseen(holdout, most_popular(train), train)
    return recs.select(
        "user_id", "rec_rank", "item_id", col("n_ratings").alias("n_train")
    )


def unseen_served_recs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the served recommendations, excluding items the user has already rated."""
    return exclude_rated(
        read_table(spark, sf_dir, "served_recs"), complete_ratings(spark, sf_dir)
    )


def top_ten_served(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top ten unseen served movies that have metadata, with text and links."""
    cache = read_table(spark, sf_dir, "metadata_cache")
    return select_top_unseen(
        read_table(spark, sf_dir, "served_recs"),
        complete_ratings(spark, sf_dir),
        described_items(labelled_movies(spark, sf_dir), cache),
    )


def similar_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rated movie's ten nearest neighbours in the saved model's latent space."""
    item_factors = read_table(spark, sf_dir, "prior_item_factors")
    return nearest_items(
        item_factors.join(rated_movies(spark, sf_dir), "item_id", "left_semi")
    )


def co_liked_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's ten most frequently co-liked items in the training period."""
    return co_liked_items(split_ratings(spark, sf_dir).train)


def _recommend_new_users(
    spark: SparkSession, sf_dir: str, settings: Settings
) -> DataFrame:
    return recommend.recommend_new_users(
        complete_ratings(spark, sf_dir),
        read_table(spark, sf_dir, "submissions"),
        rated_movies(spark, sf_dir),
        read_table(spark, sf_dir, "metadata_cache"),
        settings,
    )


def _run_application(spark: SparkSession, sf_dir: str, demo: bool) -> DataFrame:
    result = run_application(
        spark,
        restore_data_folder(spark, sf_dir, SAMPLE if demo else RAW),
        scratch_path(spark, "run"),
        read_table(spark, sf_dir, "submissions"),
        stored_cache(spark, sf_dir),
        read_table(spark, sf_dir, "search_hits"),
        demo=demo,
        catalog=labelled_movies(spark, sf_dir),
    )
    means = dict(
        result.report.read("means").select("method", "mean_good_pct").collect()
    )
    metric_columns = {
        f"{method}_good_pct": lit(means.get(method)).cast("double")
        for method in (MODEL, POPULARITY)
    }
    return result.recommendations.withColumns(metric_columns)
