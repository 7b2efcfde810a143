"""Detailed comparisons of the model and the popularity baseline, beyond the overall mean."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelrank import defaults
from reelrank.functions.verdicts import is_liked, predicts_like
from reelrank.operators.evaluation import (
    MODEL,
    POPULARITY,
    union_methods,
    join_holdout_popular,
    mean_good_pct,
    count_served_hits,
    to_hit_counts,
    user_good_pct,
)
from reelrank.operators.ordering import top_per_group
from reelrank.operators.popularity import popularity_order
from reelrank.operators.ratings import Split, ratings_since, split_day
from reelrank.operators.recommendations import top_n_per_user
from reelrank.workspace import materialize, summary_frame


def confusion_matrix(holdout: DataFrame, recs: DataFrame) -> DataFrame:
    """Count hits and users by predicted and actual like or dislike. Always returns four rows."""
    outcomes = list(product((True, False), repeat=2))
    actual = {True: col("n_liked"), False: col("n_hits") - col("n_liked")}
    counts = (
        F.sum(
            when(predicts_like(col("score")) == predicted, actual[liked]).otherwise(0)
        )
        for predicted, liked in outcomes
    )

    def aggregate_cell(index: int) -> Column:
        count = col("counts")[index]
        return struct(
            lit(outcomes[index][0]).alias("predicted_like"),
            lit(outcomes[index][1]).alias("liked"),
            zeroifnull(F.sum(count)).alias("n_hits"),
            count_if(count > 0).alias("n_users"),
            (F.sum(count) / F.sum("n_hits")).alias("share"),
        )

    return (
        count_served_hits(holdout, recs)
        .groupBy("user_id")
        .agg(array(*counts).alias("counts"), F.sum("n_hits").alias("n_hits"))
        .agg(array(*map(aggregate_cell, range(len(outcomes)))).alias("cells"))
        .select(inline("cells"))
    )


def _pivot_by_method(scores: DataFrame) -> DataFrame:
    """Pivot ``good_pct`` to one row per user and one column per method, null where unscored."""
    return scores.groupBy("user_id").agg(
        *(
            F.max(when(col("method") == method, col("good_pct"))).alias(method)
            for method in (MODEL, POPULARITY)
        )
    )


def paired_comparison(scores: DataFrame) -> DataFrame:
    """Summarize in one row the model's gain over popularity for users scored by both methods.

    Exact float comparison is safe for ties: each score is a single correctly rounded division, so
    equal fractions produce equal doubles.
    """
    gain = col(MODEL) - col(POPULARITY)
    return _pivot_by_method(scores).agg(
        F.count(gain).alias("n_users"),
        count_if(gain > 0).alias("n_wins"),
        count_if(gain == 0).alias("n_ties"),
        count_if(gain < 0).alias("n_losses"),
        avg(gain).alias("mean_gain"),
        try_divide(stddev_samp(gain), sqrt(F.count(gain))).alias("std_error"),
    )


def compare_by_user_activity(scores: DataFrame, activity: DataFrame) -> DataFrame:
    """Compute each method's coverage and mean ``good_pct``, bucketed by training rating count.

    ``activity`` must have n_train for every holdout user. Buckets start at 0 and at powers of two.
    """
    min_train = expr("if(n_train = 0, 0, shiftleft(1L, length(bin(n_train)) - 1))")
    metrics = (
        struct(
            lit(method).alias("method"),
            F.count("*").alias("n_users"),
            F.count(method).alias("n_scored"),
            avg(method).alias("mean_good_pct"),
        )
        for method in (MODEL, POPULARITY)
    )
    return (
        activity.join(_pivot_by_method(scores), "user_id", "left")
        .groupBy(min_train.alias("min_train"))
        .agg(array(*metrics).alias("figures"))
        .select("min_train", inline("figures"))
        .select("method", "min_train", "n_users", "n_scored", "mean_good_pct")
    )


def compare_by_depth(split: Split, recs: DataFrame, depths: Sequence[int]) -> DataFrame:
    """Compare both methods' top-k lists for each k in ``depths``, without a join per depth."""

    def expand_by_depth(hits: DataFrame, rank_col: str) -> DataFrame:
        exploded = hits.withColumn("depth", explode(lit(list(depths))))
        return exploded.filter(col(rank_col) <= col("depth"))

    model_hits = count_served_hits(split.holdout, top_n_per_user(recs, max(depths)))
    pop_hits = to_hit_counts(join_holdout_popular(split, max(depths)), "is_liked")
    hits = union_methods(
        expand_by_depth(model_hits, "rec_rank"), expand_by_depth(pop_hits, "pop_rank")
    )
    keys = ("method", "depth")
    return mean_good_pct(
        user_good_pct(hits, keys), keys, F.sum("n_hits").alias("n_hits")
    )


def sweep_cutoffs(
    ratings: DataFrame,
    cutoffs: Sequence[date],
    end: date = defaults.END_DATE,
    n_popular: int = defaults.N_EVALUATED,
) -> DataFrame:
    """Compute the split date, train and holdout sizes, and popularity baseline score per cutoff.

    All cutoffs share the same two passes over the ratings.
    """
    splits = [(cutoff, split_day(cutoff, end)) for cutoff in cutoffs]
    structs = (
        struct(lit(a).alias("cutoff"), lit(b).alias("split_day")) for a, b in splits
    )
    ratings_by_cutoff = (
        ratings_since(ratings, min(cutoffs))
        .select("*", inline(array(*structs)))
        .filter(col("rated_on") > col("cutoff"))
    )
    in_train = col("rated_on") <= col("split_day")
    counts = materialize(
        ratings_by_cutoff.groupBy("cutoff", "item_id").agg(
            count_if(in_train).alias("n_ratings"),
            count_if(~in_train).alias("n_holdout"),
        )
    )
    popular_items = top_per_group(
        counts.filter(col("n_ratings") > 0),
        ["cutoff"],
        popularity_order(),
        n_popular,
        "pop_rank",
    )
    hits = (
        ratings_by_cutoff.filter(~in_train)
        .join(broadcast(popular_items), ["cutoff", "item_id"], "left_semi")
        .withColumn("is_good", is_liked(col("rating")).cast("int"))
    )
    scores = user_good_pct(to_hit_counts(hits, "is_good"), ["cutoff"])
    split_sizes = counts.groupBy("cutoff").agg(
        F.sum("n_ratings").alias("n_train"), F.sum("n_holdout").alias("n_holdout")
    )
    return (
        summary_frame(ratings.sparkSession, splits, "cutoff DATE, split_day DATE")
        .join(split_sizes, "cutoff", "left")
        .join(mean_good_pct(scores, ["cutoff"]), "cutoff", "left")
        .fillna(0, ["n_train", "n_holdout", "n_users"])
    )
