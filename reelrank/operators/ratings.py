"""Filtering, splitting, sampling and merging the ratings table."""

from datetime import date, timedelta
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    every,
    expr,
    lit,
    when,
    xxhash64,
)

from reelrank import defaults
from reelrank.functions.columns import all_not_null
from reelrank.sizing import preaggregate_batches

RATING_COLUMNS = ("user_id", "rating", "rated_on", "item_id")
PAIR_KEYS = ["user_id", "item_id"]

TrainOn = Literal["earliest", "latest"]


class Split(NamedTuple):
    train: DataFrame
    holdout: DataFrame


def drop_incomplete(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null required field. Duplicates and ratings outside 1 to 5 are kept."""
    return ratings.filter(all_not_null(RATING_COLUMNS))


def ratings_since(ratings: DataFrame, cutoff: date = defaults.CUTOFF_DATE) -> DataFrame:
    """Keep the ratings dated strictly after the cutoff."""
    return ratings.filter(col("rated_on") > cutoff)


def split_day(
    start: date = defaults.CUTOFF_DATE, end: date = defaults.END_DATE
) -> date:
    """Return the date after which the last 25% of the date range begins."""
    return end - timedelta(days=(end - start).days // 4)


def observed_split_day(ratings: DataFrame) -> date | None:
    """Return the split date for the date range of ``ratings``, or None if there are no ratings."""
    start, end = ratings.agg(F.min("rated_on"), F.max("rated_on")).first()
    return split_day(start, end) if start else None


DEFAULT_SPLIT_DAY = split_day()


def with_split_side(
    ratings: DataFrame,
    split_date: date = DEFAULT_SPLIT_DAY,
    train_on: TrainOn = "earliest",
) -> DataFrame:
    """Add a ``side`` column, 'train' or 'holdout', using the same rule as :func:`temporal_split`."""
    side = when(_is_train(split_date, train_on), "train").otherwise("holdout")
    return ratings.withColumn("side", side)


def temporal_split(
    ratings: DataFrame,
    split_date: date = DEFAULT_SPLIT_DAY,
    train_on: TrainOn = "earliest",
) -> Split:
    """Split ratings by date into train and holdout sets.

    The earlier period includes ``split_date``; ``train_on`` selects the training period.
    """
    is_train = _is_train(split_date, train_on)
    return Split(ratings.filter(is_train), ratings.filter(~is_train))


def _is_train(split_date: date, train_on: TrainOn) -> Column:
    if train_on not in ("earliest", "latest"):
        raise ValueError(f"train_on must be 'earliest' or 'latest', not {train_on!r}")
    is_early = col("rated_on") <= split_date
    return is_early if train_on == "earliest" else ~is_early


def summarize_split(split_ratings: DataFrame) -> DataFrame:
    """Return the date range and the rating, user and item counts for each ``side``."""
    return split_ratings.groupBy("side").agg(
        F.min("rated_on").alias("first_day"),
        F.max("rated_on").alias("last_day"),
        count("*").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_items"),
    )


def holdout_activity(split_ratings: DataFrame) -> DataFrame:
    """Count the holdout and train rows for each user with at least one holdout row."""
    in_holdout = col("side") == "holdout"
    return (
        split_ratings.groupBy("user_id")
        .agg(
            count_if(in_holdout).alias("n_holdout"),
            count_if(~in_holdout).alias("n_train"),
        )
        .filter(col("n_holdout") > 0)
    )


def distinct_users(ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id").distinct()


def distinct_items(ratings: DataFrame) -> DataFrame:
    return ratings.select("item_id").distinct()


def append_ratings(train: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Append new users' ratings to a training set regardless of date, flagged with ``is_new``."""
    return train.select(*RATING_COLUMNS, lit(False).alias("is_new")).unionByName(
        new_ratings.select(*RATING_COLUMNS, lit(True).alias("is_new"))
    )


def sample_users(
    df: DataFrame, fraction: float, seed: int = defaults.SEED
) -> DataFrame:
    """Return all rows for a deterministic sample of users.

    Sampling hashes the user id, so it needs no shuffle and does not depend on row order.
    """
    normalized_hash = xxhash64(lit(seed), "user_id") / 2.0**64 + 0.5
    return df.filter(normalized_hash < fraction)


def merge_ratings(
    existing: DataFrame, incoming: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Upsert incoming ratings, returning the latest per user-item pair with the merge ``outcome``.

    Ties on date are broken in favor of the incoming row, then the higher rating.

    Rows are range-partitioned by pair into ``n_partitions`` (default: the session's setting), so
    sorting the result by pair needs no additional shuffle.
    """
    df = existing.select(*RATING_COLUMNS, lit(False).alias("is_delivered")).unionByName(
        incoming.select(*RATING_COLUMNS, lit(True).alias("is_delivered"))
    )
    # Pack date, source and rating into one long; a struct would force a sort-based aggregation.
    # Bit 32 is the source, and the lower 32 bits hold the rating offset by 2**31.
    date_and_source = expr(
        "shiftleft(2L * unix_date(rated_on) + int(is_delivered), 32)"
    )
    df = df.withColumn("precedence", date_and_source + col("rating") + 2**31)
    df = preaggregate_batches(
        df, PAIR_KEYS, precedence="max", rated_on="max", is_delivered="min"
    )
    partitioned = (
        df.repartitionByRange(n_partitions, *PAIR_KEYS)
        if n_partitions
        else df.repartitionByRange(*PAIR_KEYS)
    )
    max_precedence = F.max("precedence")
    outcome = (
        when(every("is_delivered"), "inserted")
        .when(max_precedence.bitwiseAND(2**32) != 0, "updated")
        .otherwise("kept")
    )
    return partitioned.groupBy(*PAIR_KEYS).agg(
        (max_precedence.bitwiseAND(2**32 - 1) - 2**31).cast("int").alias("rating"),
        F.max("rated_on").alias("rated_on"),
        outcome.alias("outcome"),
    )
