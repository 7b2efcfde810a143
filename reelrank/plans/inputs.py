"""Base views of the input tables, shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.model.factors import FactorModel
from reelrank.operators.catalog import filter_rated_items, with_labels
from reelrank.operators.ratings import Split, TrainOn, drop_incomplete, temporal_split
from reelrank.sources.metadata_files import open_cache
from reelrank.sources.stored import StoredTable
from reelrank.sources.tables import read_table
from reelrank.workspace import scratch_path


def complete_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ratings that have no null fields."""
    return drop_incomplete(read_table(spark, sf_dir, "ratings"))


def labelled_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full catalog with a label column."""
    return with_labels(read_table(spark, sf_dir, "movies"))


def rated_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rating form options: labelled movies with at least one complete rating."""
    return filter_rated_items(
        labelled_movies(spark, sf_dir), complete_ratings(spark, sf_dir)
    )


def split_ratings(
    spark: SparkSession, sf_dir: str, train_on: TrainOn = "earliest"
) -> Split:
    """Split the complete ratings into train and holdout sets at the default split date."""
    return temporal_split(complete_ratings(spark, sf_dir), train_on=train_on)


def prior_model(spark: SparkSession, sf_dir: str) -> FactorModel:
    """Load the factor model saved in an earlier period."""
    return FactorModel.from_vectors(
        read_table(spark, sf_dir, "prior_user_factors"),
        read_table(spark, sf_dir, "prior_item_factors"),
    )


def stored_cache(spark: SparkSession, sf_dir: str) -> StoredTable:
    """Create a writable copy of the metadata cache that a query can append lookup results to."""
    initial_cache = read_table(spark, sf_dir, "metadata_cache")
    return open_cache(spark, scratch_path(spark, "cache"), initial_cache)
