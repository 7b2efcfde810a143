"""Tests for ALS training against a reference solver, MLlib and holdout ratings."""

from collections import Counter
from datetime import date
from itertools import islice, pairwise
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from reelrank import filesystem
from reelrank.model import als, user_blocks
from reelrank.model.factors import FactorModel
from reelrank.model.least_squares import Objective, fold_in
from reelrank.model.trainers import BroadcastTrainer, JoinTrainer
from reelrank.model.validation import grid_search, monthly_backtest
from reelrank.plans import training
from reelrank.plans.common_sql import RATED
from reelrank.plans.inputs import complete_ratings, split_ratings
from reelrank.sizing import RowsPerTask
from reelrank.sources.tables import read_table
from reelrank.workspace import (
    scratch_path,
    shared_folder,
    summary_frame,
    temporary_scratch,
)
from tests.support import brute_force
from tests.support.brute_force import (
    as_vectors,
    rmse,
    load_prior_vectors,
    load_split_rows,
)
from tests.support.tables import (
    assert_rows_equal,
    on,
    collect_sorted_rows,
    run_sql_to_pandas,
)


def expected_iterations(folder):
    train = load_split_rows(folder, "train")
    return train, brute_force.iterate_als(train, load_prior_vectors(folder, "item"))


def make_vector_rows(train, users, items):
    counts = {
        "user": Counter(row[0] for row in train),
        "item": Counter(row[1] for row in train),
    }
    return [
        (side, entity_id, counts[side][entity_id], vector.tolist())
        for side, vectors in (("user", users), ("item", items))
        for entity_id, vector in vectors.items()
    ]


@on("small", "awkward")
def test_warm_start_matches_ten_reference_iterations(spark, folder):
    train, iterations = expected_iterations(folder)
    expected = make_vector_rows(train, *next(islice(iterations, 9, None)))
    expected_with_norms = [(*row, float(np.linalg.norm(row[-1]))) for row in expected]
    assert_rows_equal(training.warm_start_factors(spark, folder), expected_with_norms)


@pytest.mark.parametrize(
    ("max_bytes", "kind"), [(1 << 20, BroadcastTrainer), (1000, JoinTrainer)]
)
def test_catalog_size_selects_trainer_without_changing_result(
    spark, awkward, monkeypatch, configure, max_bytes, kind
):
    monkeypatch.setattr(user_blocks, "_RATINGS_PER_TASK", RowsPerTask(1000, 1000))
    monkeypatch.setattr(user_blocks, "_RATINGS_PER_BLOCK", 200)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    train, iterations = expected_iterations(awkward)
    training_set = als.TrainingSet(
        split_ratings(spark, awkward).train, 8, max_sums_bytes=max_bytes
    )
    run = training_set.start(
        Objective(), read_table(spark, awkward, "prior_item_factors")
    )
    assert isinstance(run.trainer, kind)
    for vectors in islice(iterations, 2):
        assert run.iterate() == pytest.approx(
            brute_force.compute_loss_and_rmse(train, *vectors), rel=1e-9
        )
    assert_rows_equal(run.trainer.model().vectors(), make_vector_rows(train, *vectors))


@on("small", "awkward")
def test_training_stops_once_loss_improvement_is_within_tolerance(spark, folder):
    train, iterations = expected_iterations(folder)
    expected = []
    for iteration, vectors in enumerate(islice(iterations, 30), start=1):
        expected.append(
            (iteration, *brute_force.compute_loss_and_rmse(train, *vectors))
        )
        if (
            iteration > 1
            and expected[-2][1] - expected[-1][1] <= 0.0003 * expected[-2][1]
        ):
            break
    assert all(curr[1] <= prev[1] for prev, curr in pairwise(expected))
    assert_rows_equal(training.train_until_converged(spark, folder), expected)


def test_interrupted_refit_resumes_from_checkpoint(
    spark, awkward, tmp_path, monkeypatch
):
    train, iterations = expected_iterations(awkward)
    inputs = split_ratings(spark, awkward).train, read_table(
        spark, awkward, "prior_item_factors"
    )
    original_iterate, calls = als.Training.iterate, []

    def fail_on_third_call(self):
        calls.append(self)
        if len(calls) == 3:
            raise InterruptedError
        return original_iterate(self)

    monkeypatch.setattr(als.Training, "iterate", fail_on_third_call)
    with pytest.raises(InterruptedError):
        als.refit_with_checkpoints(*inputs, str(tmp_path), iterations=4)
    resumed_model = als.refit_with_checkpoints(*inputs, str(tmp_path), iterations=4)
    assert len(calls) == 5

    expected = make_vector_rows(train, *next(islice(iterations, 3, None)))
    assert_rows_equal(resumed_model.vectors(), expected)
    assert_rows_equal(
        als.refit_with_checkpoints(*inputs, str(tmp_path), iterations=4).vectors(),
        expected,
    )


def test_objective_matches_mllib(spark):
    rng = np.random.default_rng(1)
    rows = rng.integers([0, 0, 1], [30, 20, 6], size=(400, 3)).tolist()
    ratings_df = spark.createDataFrame(
        rows, "user_id BIGINT, item_id BIGINT, rating INT"
    )
    mllib_als = ALS(
        rank=4, maxIter=2, regParam=0.3, userCol="user_id", itemCol="item_id", seed=1
    )
    mllib_als = mllib_als.setNumBlocks(1).fit(ratings_df)
    users_df = fold_in(
        ratings_df, mllib_als.itemFactors.toDF("item_id", "features"), Objective(4, 0.3)
    )
    assert_rows_equal(
        users_df.drop("n_ratings"),
        collect_sorted_rows(mllib_als.userFactors),
        tolerance=1e-5,
    )


@on("medium", "awkward")
def test_fitted_item_vectors_are_optimal_and_beat_mean_baseline(spark, folder):
    train = load_split_rows(folder, "train")
    rows = collect_sorted_rows(training.fit_rating_factors(spark, folder))
    users = as_vectors(row[1:] for row in rows if row[0] == "user")
    items = as_vectors(row[1:] for row in rows if row[0] == "item")
    optimal_items = brute_force.solve_ridge_vectors(brute_force.by_item(train), users)

    expected_counts = sorted(
        row[:3] for row in make_vector_rows(train, users, optimal_items)
    )
    assert [row[:3] for row in rows] == expected_counts
    assert max(np.abs(items[item] - optimal_items[item]).max() for item in items) < 1e-4
    _, train_rmse = brute_force.compute_loss_and_rmse(train, users, items)
    assert train_rmse < 0.7 * np.std([row[2] for row in train])


def test_fit_depends_on_seed_but_not_partitioning(spark, awkward):
    train_df = split_ratings(spark, awkward).train
    baseline = collect_sorted_rows(als.fit_als(train_df, iterations=2).vectors())
    assert_rows_equal(
        als.fit_als(train_df.repartition(5), iterations=2).vectors(), baseline
    )
    assert (
        collect_sorted_rows(als.fit_als(train_df, iterations=2, seed=1).vectors())[0]
        != baseline[0]
    )


def test_saved_model_beats_mean_baseline_on_holdout(spark, medium):
    train = load_split_rows(medium, "train")
    holdout = load_split_rows(medium, "holdout")
    train_users = {row[0] for row in train}
    train_items = {row[1] for row in train}
    rows = collect_sorted_rows(training.predict_holdout_ratings(spark, medium))

    assert Counter(
        (user, item, rating) for user, rating, _, item, _ in rows
    ) == Counter(holdout)
    for user, _, _, item, score in rows:
        assert (score is not None) == (user in train_users and item in train_items)
    scored = [(rating, score) for _, rating, _, _, score in rows if score is not None]
    mean = np.mean([row[2] for row in train])
    assert rmse(r - score for r, score in scored) < 0.85 * rmse(
        r - mean for r, _ in scored
    )


def test_save_and_load_preserve_64_bit_ids_and_full_precision(spark, awkward, tmp_path):
    model = als.fit_als(split_ratings(spark, awkward).train, rank=3, iterations=1)
    model.save(str(tmp_path))
    loaded = FactorModel.load(spark, str(tmp_path))
    assert loaded.rank == 3
    assert collect_sorted_rows(loaded.vectors()) == collect_sorted_rows(model.vectors())


def test_tuning_reports_rmse_per_trial_and_flags_best(spark, small):
    trials = training.tune_rank_and_penalty(spark, small).toPandas()
    assert len(trials) == 6
    assert (
        trials.is_best.tolist()
        == (trials.holdout_rmse == trials.holdout_rmse.min()).tolist()
    )
    for _, rank_trials in trials.groupby("n_factors"):
        assert rank_trials.sort_values("penalty").train_rmse.is_monotonic_increasing

    mean = np.mean([row[2] for row in load_split_rows(small, "train")])
    baseline_rmse = rmse(row[2] - mean for row in load_split_rows(small, "holdout"))
    assert trials.holdout_rmse.min() < 0.85 * baseline_rmse

    model = als.fit_als(split_ratings(spark, small).train, rank=4, penalty=1.0)
    users = as_vectors(collect_sorted_rows(model.users))
    items = as_vectors(collect_sorted_rows(model.items))
    train_residuals, holdout_residuals = (
        [r - users[u] @ items[i] for u, i, r in rows if u in users and i in items]
        for rows in (load_split_rows(small, "train"), load_split_rows(small, "holdout"))
    )
    trial = trials.query("n_factors == 4 and penalty == 1.0").iloc[0]
    assert (trial.n_scored, trial.train_rmse, trial.holdout_rmse) == pytest.approx(
        (len(holdout_residuals), rmse(train_residuals), rmse(holdout_residuals))
    )


def test_backtest_beats_item_mean_baseline_every_month(spark, small):
    ratings = run_sql_to_pandas(small, f"WITH {RATED} SELECT * FROM rated")
    rows = collect_sorted_rows(training.rolling_model_backtest(spark, small))
    assert [row[0] for row in rows] == list(training.BACKTEST_MONTHS)
    for month, *row_counts, model_rmse, baseline_rmse in rows:
        train = ratings[ratings.rated_on < month]
        test = ratings[ratings.rated_on.map(lambda day: day.replace(day=1)) == month]
        scored = test[
            test.user_id.isin(train.user_id) & test.item_id.isin(train.item_id)
        ]
        item_means = scored.item_id.map(train.groupby("item_id").rating.mean())
        assert row_counts == [len(train), len(test), len(scored)]
        assert baseline_rmse == pytest.approx(rmse(scored.rating - item_means))
        assert model_rmse < baseline_rmse


@pytest.mark.parametrize(
    "query",
    [
        training.warm_start_factors,
        training.train_until_converged,
        training.predict_holdout_ratings,
        training.validation_report,
    ],
)
def test_empty_ratings_return_no_rows(spark, empty, query):
    assert collect_sorted_rows(query(spark, empty)) == []


def test_rmse_is_null_when_no_rows_are_scored(spark, empty):
    month = date(2005, 12, 1)
    trials_df = grid_search(split_ratings(spark, empty), [2], [0.1])
    assert_rows_equal(trials_df, [(2, 0.1, 0, None, None, False)])
    backtest_df = monthly_backtest(complete_ratings(spark, empty), [month])
    assert_rows_equal(backtest_df, [(month, 0, 0, 0, None, None)])


@pytest.mark.parametrize("settings", [{"rank": 0}, {"penalty": 0.0}, {"iterations": 0}])
def test_rejects_invalid_hyperparameters(spark, empty, settings):
    with pytest.raises(ValueError):
        als.fit_als(complete_ratings(spark, empty), **settings)


@pytest.mark.parametrize("most_items", [1000, 5, 0])
def test_adding_new_users_matches_rebuilding_training_set(spark, most_items):
    rows = [
        (user, item, 1 + user * item % 5)
        for user in range(6)
        for item in range(user + 2)
    ]
    train_df = summary_frame(spark, rows, "user_id BIGINT, item_id BIGINT, rating INT")
    base_set = als.TrainingSet(
        train_df.where("user_id < 4"), max_rank=2, max_sums_bytes=48 * most_items
    )
    (model, metrics), (expected_model, expected_metrics) = (
        training_set.start(Objective(rank=2)).finish(2)
        for training_set in (
            base_set.with_new_users(train_df.where("user_id >= 4")),
            als.TrainingSet(train_df),
        )
    )
    assert metrics == pytest.approx(expected_metrics)
    assert_rows_equal(model.vectors(), collect_sorted_rows(expected_model.vectors()))


def test_join_trainer_leaves_only_final_vectors_in_scratch_dir(spark, awkward):
    training_set = als.TrainingSet(
        split_ratings(spark, awkward).train, max_sums_bytes=0
    )
    with temporary_scratch(spark):
        model, _ = training_set.start(Objective(rank=2)).finish(3)
        scratch_dir = Path(urlparse(scratch_path(spark, "probe")).path).parent
        remaining_dirs = {path.parent.name for path in scratch_dir.rglob("*.parquet")}
        assert remaining_dirs == {
            Path(name).parent.name for name in model.vectors().inputFiles()
        }


def test_concurrent_fits_write_to_caller_scratch_dir(spark, awkward):
    existing_names = filesystem.list_names(spark, shared_folder(spark))
    with temporary_scratch(spark):
        grid_search(split_ratings(spark, awkward), [1], [0.1, 1.0])
    new_names = set(filesystem.list_names(spark, shared_folder(spark))) - set(
        existing_names
    )
    assert not [name for name in new_names if name.startswith("table-")]
