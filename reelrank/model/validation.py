"""Model evaluation on held-out ratings."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import replace
from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, zeroifnull

from reelrank import defaults
from reelrank.functions.columns import week_start
from reelrank.functions.verdicts import rmse
from reelrank.model.als import TrainingSet
from reelrank.model.factors import FactorModel
from reelrank.model.least_squares import Objective
from reelrank.model.scoring import is_in_top_k, get_top_k_thresholds
from reelrank.operators.evaluation import (
    compare_with_popularity,
    flag_predictions,
    to_hit_counts,
)
from reelrank.operators.ratings import Split, distinct_users
from reelrank.workspace import materialize, summary_frame


def filter_recommended_ratings(
    model: FactorModel, ratings: DataFrame, k: int = defaults.N_EVALUATED
) -> DataFrame:
    """Return the ratings of items in each user's top ``k`` recommendations, with their scores."""
    thresholds = get_top_k_thresholds(model, distinct_users(ratings), k)
    users = materialize(model.users.join(thresholds, "user_id", "left"))
    scored = replace(model, users=users).predict(ratings, "last_score", "last_item")
    return scored.filter(is_in_top_k()).select(*ratings.columns, "score")


def evaluate_recommender(
    model: FactorModel, split: Split, k: int = defaults.N_EVALUATED
) -> DataFrame:
    """Compute each holdout user's ``good_pct`` for the model and the popularity baseline."""
    hits = flag_predictions(filter_recommended_ratings(model, split.holdout, k))
    return compare_with_popularity(to_hit_counts(hits, "is_good"), split, k)


def weekly_error(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute weekly prediction coverage and error metrics, used to decide when to retrain."""
    rating, score = col("rating"), col("score")
    scored = flag_predictions(model.predict(ratings))
    return scored.groupBy(week_start(col("rated_on")).alias("week_start")).agg(
        count("*").alias("n_ratings"),
        count(score).alias("n_scored"),
        rmse(rating, score).alias("rmse"),
        avg(F.abs(rating - score)).alias("mae"),
        (100 * avg("is_good")).alias("good_pct"),
    )


class _Trial(NamedTuple):
    n_factors: int
    penalty: float
    n_scored: int
    train_rmse: float | None
    holdout_rmse: float | None


def grid_search(
    split: Split, ranks: Sequence[int], penalties: Sequence[float], parallelism: int = 6
) -> DataFrame:
    """Compute train and holdout RMSE for each combination of rank and penalty.

    ``is_best`` marks the lowest holdout RMSE. Ties go to the simpler model: fewer factors, then the
    higher penalty.
    """
    training_set = TrainingSet(split.train, max(ranks), concurrent_fits=parallelism)

    def run_trial(objective: Objective) -> _Trial:
        model, fit = training_set.start(objective).finish()
        scored = model.predict(split.holdout)
        rmse_expr = rmse(col("rating"), col("score"))
        n_scored, holdout_rmse = scored.agg(count("score"), rmse_expr).first()
        train_rmse = fit.rmse if training_set.n_ratings else None
        return _Trial(
            objective.rank, objective.penalty, n_scored, train_rmse, holdout_rmse
        )

    spark = split.train.sparkSession
    objectives = [
        Objective(rank, penalty) for rank, penalty in product(ranks, penalties)
    ]
    trials = _run_concurrently(spark, run_trial, objectives, parallelism)
    best_trial = min(
        (trial for trial in trials if trial.n_scored),
        key=lambda trial: (trial.holdout_rmse, trial.n_factors, -trial.penalty),
        default=None,
    )
    return summary_frame(
        spark,
        [(*trial, trial is best_trial) for trial in trials],
        "n_factors INT, penalty DOUBLE, n_scored BIGINT, train_rmse DOUBLE, holdout_rmse DOUBLE, "
        "is_best BOOLEAN",
    )


def monthly_backtest(
    ratings: DataFrame, months: Sequence[date], parallelism: int = 3
) -> DataFrame:
    """For each month start date, train on all earlier ratings and test on that month.

    The model's RMSE is reported alongside a baseline predicting each item's mean training rating.
    """

    def evaluate_month(month_start: date) -> tuple:
        next_month = (month_start + timedelta(days=31)).replace(day=1)
        rated_on = col("rated_on")
        rating = col("rating")
        score = col("score")
        train = ratings.filter(rated_on < month_start)
        test = ratings.filter((rated_on >= month_start) & (rated_on < next_month))
        item_means = materialize(
            train.groupBy("item_id").agg(
                avg(rating).alias("mean"), count("*").alias("n")
            )
        )
        n_train = item_means.agg(zeroifnull(F.sum("n"))).first()[0]
        baseline = when(score.isNotNull(), col("mean"))
        model, _ = (
            TrainingSet(train, concurrent_fits=parallelism).start(Objective()).finish()
        )
        # Joining the ratings on item_id a second time would prevent Spark's skew join optimization.
        items = materialize(model.items.join(item_means, "item_id", "left"))
        metrics = (
            replace(model, items=items)
            .predict(test, of_item=["mean"])
            .agg(count("*"), count(score), rmse(rating, score), rmse(rating, baseline))
        )
        return month_start, n_train, *metrics.first()

    return summary_frame(
        ratings.sparkSession,
        _run_concurrently(ratings.sparkSession, evaluate_month, months, parallelism),
        "month_start DATE, n_train BIGINT, n_test BIGINT, n_scored BIGINT, model_rmse DOUBLE, "
        "baseline_rmse DOUBLE",
    )


def _run_concurrently(
    spark: SparkSession, job: Callable, inputs: Iterable, parallelism: int
) -> list:
    """Run independent fits in a thread pool to use cores that a single fit would leave idle."""
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), value
            )
            for value in inputs
        ]
        return [future.result() for future in futures]
