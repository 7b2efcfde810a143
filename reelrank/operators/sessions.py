"""Conversion of web session submissions into ratings for new users.

Submissions have the columns session_id, seq, label, rating and submitted_at. ``seq`` orders the
submissions within a session, and rows with the same (session_id, seq) are duplicates.
"""

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    max_by,
    to_date,
)

from reelrank.operators.catalog import lookup_item_ids
from reelrank.operators.ordering import number_rows
from reelrank.workspace import materialize

KeepMode = Literal["last", "all"]

_MAX_USER_ID = 2**63 - 1


def _latest_post_aggs(col_names: Sequence[str]) -> list[Column]:
    return [
        F.max("seq").alias("seq"),
        *(max_by(name, "seq").alias(name) for name in col_names),
    ]


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """Return the latest rating, its display value and submission count per session and raw label."""
    latest = (
        submissions.filter(col("label").isNotNull() & col("rating").isNotNull())
        .groupBy("session_id", "label")
        .agg(*_latest_post_aggs(["rating"]), count_distinct("seq").alias("n_posts"))
    )
    display_rating = bround("rating", 1).alias("shown_rating")
    return latest.select(
        "session_id", "label", "seq", "rating", display_rating, "n_posts"
    )


def normalize_ratings(
    submissions: DataFrame, rated_on: date | None = None
) -> DataFrame:
    """Truncate ratings to integers and add ``rated_on``, which defaults to the submission date.

    The rating scale is not enforced; values that would overflow are clamped to the int32 range.
    """
    clamped = greatest(least("rating", lit(2**31 - 1)), lit(-(2**31)))
    rating_date = to_date("submitted_at") if rated_on is None else lit(rated_on)
    return submissions.filter(col("rating").isNotNull()).withColumns(
        {"rating": clamped.cast("int"), "rated_on": rating_date}
    )


def session_ratings(
    submissions: DataFrame, options: DataFrame, keep: KeepMode = "last"
) -> DataFrame:
    """Return submissions that match an option, as (session_id, item_id, seq, rating, rated_on).

    If a session rated a movie more than once, ``keep`` selects the 'last' submission or 'all'.
    ``submissions`` may be a streaming DataFrame.
    """
    if keep not in ("last", "all"):
        raise ValueError(f"keep must be 'last' or 'all', not {keep!r}")
    with_item_ids = lookup_item_ids(normalize_ratings(submissions), options)
    matched = with_item_ids.filter(col("item_id").isNotNull())
    if keep == "all":
        return matched.select(
            "session_id", "item_id", "seq", "rating", "rated_on"
        ).distinct()
    return matched.groupBy("session_id", "item_id").agg(
        *_latest_post_aggs(["rating", "rated_on"])
    )


def assign_user_ids(sessions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Assign each distinct session a sequential user id above the current maximum.

    If an outlier id would make these overflow int64, use the ids just below the minimum instead.
    """
    numbered = number_rows(
        sessions.select("session_id").distinct(), ["session_id"], "position"
    )
    min_id, max_id = ratings.agg(F.min("user_id"), F.max("user_id")).first()
    offset = max_id or 0
    if (
        offset > _MAX_USER_ID // 2
        and offset + (n_sessions := numbered.count()) > _MAX_USER_ID
    ):
        offset = min_id - n_sessions - 1
    return numbered.select("session_id", (col("position") + offset).alias("user_id"))


def resolve_submissions(
    submissions: DataFrame,
    options: DataFrame,
    ratings: DataFrame,
    keep: KeepMode = "last",
) -> DataFrame:
    """Convert submissions into ratings for new users, keeping each row's session_id."""
    return as_new_users(session_ratings(submissions, options, keep), ratings)


def as_new_users(new_ratings: DataFrame, ratings: DataFrame) -> DataFrame:
    """Assign user ids not present in ``ratings`` to the output of :func:`session_ratings`."""
    new_ratings = materialize(new_ratings)
    return new_ratings.join(assign_user_ids(new_ratings, ratings), "session_id").select(
        "session_id", "user_id", "item_id", "rating", "rated_on"
    )
