"""Tests that compare top-k scoring with a brute-force sort of all scores."""

from dataclasses import replace
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.model import kernels
from reelrank.model.factors import FactorModel
from reelrank.model.scoring import (
    candidate_items,
    recommend_approximately,
    recommend_for_users,
    shortlist_for_users,
)
from reelrank.model.validation import filter_recommended_ratings
from reelrank.plans import serving
from reelrank.plans.inputs import prior_model, split_ratings
from reelrank.sizing import RowsPerTask
from tests.support import brute_force
from tests.support.brute_force import (
    recommend_top_k,
    load_prior_vectors,
    load_split_rows,
)
from tests.support.plans import assert_distributed, get_physical_plan
from tests.support.tables import assert_rows_equal, on, collect_sorted_rows


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 2**32), st.integers(1, 30), st.sampled_from([2.0**-8, 1.0, 2.0**100])
)
def test_top_k_kernel_is_exact_with_ties_and_extreme_magnitudes(seed, k, scale):
    rng = np.random.default_rng(seed)
    users = rng.integers(-2, 3, size=(6, 3)).astype(float)
    items = rng.integers(-2, 3, size=(rng.integers(1, 25), 3)).astype(float)
    items[0] *= scale
    excluded = np.nonzero(rng.random((len(users), len(items))) < rng.random())

    batches = kernels.best_matches(users, items, k, excluded, None)
    actual = [row for batch in batches for row in zip(*batch)]
    expected = recommend_top_k(
        dict(enumerate(users)), dict(enumerate(items)), k, set(zip(*excluded))
    )
    assert actual == expected


def test_top_k_kernel_resolves_score_differences_below_float32_precision():
    items = np.array([[1.0 + n * 1e-12, 1.0] for n in range(500)])
    no_exclusions = np.empty(0, dtype=int)
    ((_, _, top_items, _),) = kernels.best_matches(
        np.ones((1, 2)), items, 3, (no_exclusions, no_exclusions), None
    )
    assert top_items.tolist() == [499, 498, 497]


@pytest.mark.parametrize(("max_bytes", "is_sharded"), [(1 << 20, False), (3000, True)])
@pytest.mark.parametrize(("k", "skip"), [(7, 2), (1000, 0)])
def test_recs_are_exact_with_broadcast_or_sharded_items(
    spark, awkward, monkeypatch, max_bytes, is_sharded, k, skip
):
    monkeypatch.setattr("reelrank.model.scoring._USERS_PER_BLOCK", RowsPerTask(20, 20))
    model = prior_model(spark, awkward)
    train_df = split_ratings(spark, awkward).train
    recs_df = recommend_for_users(
        model, k=k, exclude=train_df, skip=skip, max_vector_bytes=max_bytes
    )
    assert ("CoGroup" in get_physical_plan(recs_df)) == is_sharded
    assert_distributed(recs_df)

    seen = {(user, item) for user, item, _ in load_split_rows(awkward, "train")}
    users = load_prior_vectors(awkward, "user")
    items = load_prior_vectors(awkward, "item")
    assert_rows_equal(
        recs_df,
        [row for row in recommend_top_k(users, items, k, seen) if row[1] > skip],
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 3000])
@pytest.mark.parametrize(("n", "k"), [(3, 5), (10, 1000)])
def test_shortlists_and_candidates_are_computed_in_single_pass(
    spark, awkward, max_bytes, n, k
):
    model = prior_model(spark, awkward)
    train_df = split_ratings(spark, awkward).train
    eligible_df = model.items.filter("item_id % 3 != 0")
    shortlist_df = shortlist_for_users(
        model, train_df, eligible_df.union(eligible_df), n, k, max_bytes
    )
    plan = get_physical_plan(shortlist_df)
    assert plan.count("MapInArrow") + plan.count("CoGroup") == 1
    assert_distributed(shortlist_df)

    seen = {(user, item) for user, item, _ in load_split_rows(awkward, "train")}
    recs = recommend_top_k(
        load_prior_vectors(awkward, "user"), load_prior_vectors(awkward, "item"), k
    )
    eligible_recs = [row for row in recs if row[2] % 3 and (row[0], row[2]) not in seen]
    expected = [
        (user, rank, item, score)
        for user, rows in groupby(eligible_recs, lambda row: row[0])
        for rank, (_, _, item, score) in enumerate(list(rows)[:n], start=1)
    ]
    assert 0 < len(expected) < len(eligible_recs) < len(recs)
    assert_rows_equal(shortlist_df, expected)
    assert_rows_equal(candidate_items(model, k, max_bytes), {(row[2],) for row in recs})


@pytest.mark.parametrize("k", [1, 20, 1000])
def test_filter_recommended_ratings_matches_join_with_top_k(spark, awkward, k):
    recs = recommend_top_k(
        load_prior_vectors(awkward, "user"), load_prior_vectors(awkward, "item"), k
    )
    scores = {(user, item): score for user, _, item, score in recs}
    holdout = load_split_rows(awkward, "holdout")
    expected = [(*row, scores[row[:2]]) for row in holdout if row[:2] in scores]
    model = prior_model(spark, awkward)
    hits_df = filter_recommended_ratings(
        model, split_ratings(spark, awkward).holdout, k
    )
    assert expected
    assert_rows_equal(hits_df.select("user_id", "item_id", "rating", "score"), expected)


@on("small", "awkward", "empty")
def test_fold_in_recs_match_per_session_ridge_solution(spark, folder):
    ratings, labels = brute_force.load_fold_in_inputs(folder)
    prior_vectors = load_prior_vectors(folder, "item")
    items = {item: prior_vectors[item] for item in labels}
    session_vectors = brute_force.solve_ridge_vectors(ratings, items)
    recs = recommend_top_k(
        session_vectors, items, 10, {row[:2] for row in ratings}, decimals=9
    )
    expected = [
        (session, rank, item, labels[item], score)
        for session, rank, item, score in recs
    ]
    assert_rows_equal(serving.fold_in_session_recs(spark, folder), expected)


def assert_approximate_top_k(rows, users, items, k):
    item_matrix, k = np.array(list(items.values())), min(k, len(items))
    assert [row[:2] for row in rows] == list(product(sorted(users), range(1, k + 1)))
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(user, item) for user, _, item, _ in rows}) == len(rows)

    scores = np.array([row[3] for row in rows]).reshape(-1, k)
    assert scores.ravel() == pytest.approx(
        [users[user] @ items[item] for user, _, item, _ in rows]
    )
    kth_scores = np.array(
        [np.sort(item_matrix @ users[user])[-k] for user in sorted(users)]
    )
    recall = (scores >= kth_scores[:, None] - 1e-12).mean(axis=1)
    assert recall.mean() >= 0.97
    assert (recall >= 0.5).mean() >= 0.99


@on("small", "medium", "awkward")
def test_approximate_recs_have_high_recall_with_saved_model(spark, folder):
    rows = collect_sorted_rows(serving.approx_recommend_all_users(spark, folder))
    assert_approximate_top_k(
        rows,
        load_prior_vectors(folder, "user"),
        load_prior_vectors(folder, "item"),
        100,
    )


def test_approximate_recs_are_independent_of_other_users(spark, medium):
    model = prior_model(spark, medium)
    user_filter = "user_id % 7 = 0"
    subset_df = recommend_approximately(
        replace(model, users=model.users.filter(user_filter))
    )
    assert collect_sorted_rows(subset_df) == collect_sorted_rows(
        recommend_approximately(model).filter(user_filter)
    )
    assert collect_sorted_rows(subset_df) != collect_sorted_rows(
        recommend_for_users(model).filter(user_filter)
    )


def test_approximate_recs_have_high_recall_with_sharded_items(spark, small):
    rows = collect_sorted_rows(
        recommend_approximately(prior_model(spark, small), max_vector_bytes=400_000)
    )
    assert_approximate_top_k(
        rows, load_prior_vectors(small, "user"), load_prior_vectors(small, "item"), 100
    )


def test_approximate_recs_cover_all_users_with_single_item(spark):
    users_df = spark.range(3000).selectExpr("id AS user_id", "array(1D) AS features")
    model = FactorModel(
        users_df, spark.range(1).selectExpr("id AS item_id", "array(2D) features"), 1
    )
    assert collect_sorted_rows(recommend_approximately(model)) == [
        (user, 1, 0, 2.0) for user in range(3000)
    ]


def test_approximate_recs_have_high_recall_with_random_factors(spark):
    rng = np.random.default_rng(3)
    users, items = (dict(enumerate(rng.normal(size=(n, 4)))) for n in (8000, 300))
    users[0] = np.zeros(4)
    users_df, items_df = (
        spark.createDataFrame(
            [(entity_id, vector.tolist()) for entity_id, vector in vectors.items()],
            f"{entity}_id BIGINT, features ARRAY<DOUBLE>",
        )
        for entity, vectors in (("user", users), ("item", items))
    )
    rows = collect_sorted_rows(
        recommend_approximately(FactorModel(users_df, items_df, 4), k=5)
    )
    assert_approximate_top_k(rows, users, items, 5)
    assert len({row[2] for row in rows}) < len(items) / 2
