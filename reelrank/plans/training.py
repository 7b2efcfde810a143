"""Queries for model training and evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.functions.vectors import norm
from reelrank.jobs.batch_run import run_validation
from reelrank.jobs.start_up import RAW
from reelrank.jobs.validate import write_report
from reelrank.model import validation
from reelrank.model.als import fit_als, compute_loss_history, refit_with_checkpoints
from reelrank.model.factors import FactorModel
from reelrank.operators.evaluation import mean_good_pct
from reelrank.plans.ingest import restore_data_folder
from reelrank.plans.inputs import complete_ratings, prior_model, split_ratings
from reelrank.sources.tables import read_table
from reelrank.workspace import scratch_path, summary_frame

TRIED_RANKS = (4, 8)
TRIED_PENALTIES = (0.01, 0.1, 1.0)
BACKTEST_MONTHS = (date(2005, 10, 1), date(2005, 11, 1), date(2005, 12, 1))


def fit_rating_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit ALS on the training ratings and return the user and item factors."""
    factors = fit_als(split_ratings(spark, sf_dir).train).vectors()
    return factors.withColumn("features", col("features").cast("array<float>"))


def warm_start_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the factors from a resumable refit, warm-started from the saved item factors."""
    prior_factors = read_table(spark, sf_dir, "prior_item_factors")
    model = refit_with_checkpoints(
        split_ratings(spark, sf_dir).train,
        prior_factors,
        scratch_path(spark, "progress"),
    )
    return model.vectors().withColumn("norm", norm("features", model.rank))


def train_until_converged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refit until convergence and return the loss after each iteration."""
    prior_factors = read_table(spark, sf_dir, "prior_item_factors")
    loss_history = compute_loss_history(
        split_ratings(spark, sf_dir).train, prior_factors
    )
    rows = [
        (iteration, *metrics) for iteration, metrics in enumerate(loss_history, start=1)
    ]
    return summary_frame(spark, rows, "round_no INT, loss DOUBLE, train_rmse DOUBLE")


def predict_holdout_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit, save and reload a model, then return each holdout rating with its prediction."""
    train, holdout = split_ratings(spark, sf_dir)
    path = scratch_path(spark, "model")
    fit_als(train).save(path)
    return (
        FactorModel.load(spark, path)
        .predict(holdout)
        .withColumnRenamed("score", "prediction")
    )


def evaluate_recommender(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ``good_pct`` per holdout user for a new model and the popularity baseline."""
    split = split_ratings(spark, sf_dir)
    return validation.evaluate_recommender(fit_als(split.train), split).drop("n_good")


def validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a full validation report, with histogram and densities, and return its mean metrics."""
    split = split_ratings(spark, sf_dir)
    return write_report(
        fit_als(split.train), split, scratch_path(spark, "report")
    ).read("means")


def validation_report_latest_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on the latest quarter and return mean metrics on the earlier, held-out ratings."""
    split = split_ratings(spark, sf_dir, train_on="latest")
    return mean_good_pct(validation.evaluate_recommender(fit_als(split.train), split))


def raw_files_to_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the restartable validation pipeline on block files and return its mean metrics."""
    raw_folder = f"{restore_data_folder(spark, sf_dir, RAW)}/{RAW}"
    return run_validation(spark, raw_folder, scratch_path(spark, "run")).read("means")


def prior_model_weekly_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the saved model's weekly prediction coverage and error metrics."""
    return validation.weekly_error(
        prior_model(spark, sf_dir), complete_ratings(spark, sf_dir)
    )


def tune_rank_and_penalty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return grid search errors around the default rank and regularization, flagging the best."""
    return validation.grid_search(
        split_ratings(spark, sf_dir), TRIED_RANKS, TRIED_PENALTIES
    )


def rolling_model_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return error metrics for models retrained at the start of each of the last three months."""
    return validation.monthly_backtest(complete_ratings(spark, sf_dir), BACKTEST_MONTHS)
