"""Like/dislike thresholds and prediction metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, sqrt

# Ratings above MAX_DISLIKE_RATING are likes; scores of at least LIKE_SCORE_THRESHOLD predict a like.
MAX_DISLIKE_RATING = 2
LIKE_SCORE_THRESHOLD = 2.5


def is_liked(rating: Column) -> Column:
    return rating > MAX_DISLIKE_RATING


def predicts_like(score: Column) -> Column:
    return score >= LIKE_SCORE_THRESHOLD


def is_correct_prediction(rating: Column, score: Column) -> Column:
    """Check whether the predicted and actual classes match. True negatives count as correct."""
    return is_liked(rating) == predicts_like(score)


def rmse(rating: Column, score: Column) -> Column:
    """Return an aggregate expression for root mean squared error, ignoring null scores."""
    error = rating - score
    return sqrt(avg(error * error))
