"""Tests for queries that train and apply a model, recomputing results from the fitted factors."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from reelrank.jobs.validate import get_latest_report, write_report
from reelrank.model.trainers import BroadcastTrainer
from reelrank.plans import evaluation_sql, serving, sessions_sql, training
from reelrank.plans.common_sql import (
    LOOKUP_RESULTS,
    IS_DESCRIBED,
    OPTIONS,
    SPLIT,
    TEXTS,
    search_link,
)
from reelrank.plans.inputs import prior_model, split_ratings
from tests.support.brute_force import (
    as_vectors,
    recommend_top_k,
    rmse,
    load_prior_vectors,
    load_split_rows,
)
from tests.support.plans import assert_distributed
from tests.support.tables import assert_rows_equal, on, collect_sorted_rows, run_sql

TRAINED_USERS_SQL = f"""
SELECT user_id FROM (WITH {SPLIT} FROM train)
UNION ALL SELECT user_id FROM ({sessions_sql.RESOLVE_SUBMISSIONS})"""

TRAINED_USERS_LATEST_SQL = f"""
SELECT user_id FROM (WITH {SPLIT} FROM holdout)
UNION ALL SELECT user_id FROM ({sessions_sql.TRAINING_SET_WITH_NEW_USERS}) WHERE is_new"""

OPTION_MEANS_SQL = f"""
WITH {OPTIONS}
SELECT item_id, avg(rating) FROM rated SEMI JOIN offered USING (item_id) GROUP BY item_id"""

CACHED_DESCRIPTIONS_SQL = f"""
WITH {OPTIONS}, {TEXTS}
SELECT item_id, label, tagline, overview, poster_url,
       coalesce(nullif(page_url, ''), {search_link("label")})
FROM offered JOIN texts USING (label) WHERE {IS_DESCRIBED}"""

DESCRIPTION_ORIGINS_SQL = f"""
WITH {LOOKUP_RESULTS}
SELECT item_id, label, 'cache' FROM offered JOIN texts USING (label) WHERE {IS_DESCRIBED}
UNION ALL
SELECT item_id, label, 'lookup'
FROM offered JOIN (SELECT *, poster_path AS poster_url FROM answers) USING (label)
WHERE {IS_DESCRIBED}"""


@pytest.fixture
def fitted(monkeypatch):
    """Capture the user and item factor rows of every model fitted during the test."""
    models = []
    original_model_fn = BroadcastTrainer.model

    def capture_model(self):
        model = original_model_fn(self)
        models.append(
            (collect_sorted_rows(model.users), collect_sorted_rows(model.items))
        )
        return model

    monkeypatch.setattr(BroadcastTrainer, "model", capture_model)
    return models


def expected_session_recommendations(
    folder, fitted, eligible_items_sql, trained_users_sql=TRAINED_USERS_SQL
):
    ((user_rows, item_rows),) = fitted
    rating_counts = Counter(user for (user,) in run_sql(folder, trained_users_sql)[1])
    assert {user: n for user, n, _ in user_rows} == rating_counts

    submissions = run_sql(folder, sessions_sql.RESOLVE_SUBMISSIONS)[1]
    users = as_vectors(user_rows)
    session_vectors = {session: users[user] for session, user, *_ in submissions}
    seen = {(session, item) for session, _, item, *_ in submissions}
    eligible_items = {
        item: details for item, *details in run_sql(folder, eligible_items_sql)[1]
    }
    recs = defaultdict(list)
    for session, _, item, score in recommend_top_k(
        session_vectors, as_vectors(item_rows), 400
    ):
        if (
            item in eligible_items
            and (session, item) not in seen
            and len(recs[session]) < 10
        ):
            recs[session].append(
                (session, len(recs[session]) + 1, item, score, *eligible_items[item])
            )
    return [row for rows in recs.values() for row in rows]


def assert_personalized(rows):
    """Assert that each recommendation list is served to fewer than half of the sessions."""
    items_by_session = defaultdict(tuple)
    for session, _, item, *_ in rows:
        items_by_session[session] += (item,)
    assert max(Counter(items_by_session.values()).values()) < len(items_by_session) / 2


@on("medium", "awkward")
def test_sessions_get_top_unseen_items_with_metadata(
    spark, folder, fitted, executed_plans
):
    result_df = serving.recommend_new_users(spark, folder)
    assert_distributed(result_df)
    expected = expected_session_recommendations(folder, fitted, CACHED_DESCRIPTIONS_SQL)
    assert_rows_equal(result_df, expected)
    assert_personalized(expected)
    mean_ratings = dict(run_sql(folder, OPTION_MEANS_SQL)[1])
    assert np.mean([mean_ratings[row[2]] for row in expected]) > np.mean(
        list(mean_ratings.values())
    )


def test_latest_split_trains_on_latest_quarter_and_all_submissions(
    spark, awkward, fitted
):
    result_df = serving.recommend_new_users_latest_split(spark, awkward)
    expected = expected_session_recommendations(
        awkward, fitted, CACHED_DESCRIPTIONS_SQL, TRAINED_USERS_LATEST_SQL
    )
    assert_rows_equal(result_df, expected)


@on("medium", "awkward")
def test_metadata_falls_back_to_lookup_on_cache_miss(spark, folder, fitted):
    result_df = serving.recommend_with_lookups(spark, folder)
    expected = expected_session_recommendations(folder, fitted, DESCRIPTION_ORIGINS_SQL)
    assert_rows_equal(result_df, expected)
    assert {row[-1] for row in expected} == {"cache", "lookup"}
    assert_personalized(expected)


@on("small", "awkward")
def test_releases_model_with_lower_holdout_rmse(spark, folder, fitted, executed_plans):
    result_df = serving.release_model_and_lists(spark, folder)
    train = load_split_rows(folder, "train")
    holdout = load_split_rows(folder, "holdout")
    models = {
        "saved": [load_prior_vectors(folder, entity) for entity in ("user", "item")],
        "retrained": [as_vectors(factor_rows) for factor_rows in fitted[0]],
    }
    assert set(models["retrained"][0]) == {row[0] for row in train}
    eval_rows = [
        row
        for row in holdout
        if all(row[0] in u and row[1] in i for u, i in models.values())
    ]
    errors = {
        name: rmse(r - u[user] @ i[item] for user, item, r in eval_rows)
        for name, (u, i) in models.items()
    }
    best_model = min(errors, key=errors.get)

    users, items = models[best_model]
    candidate_ids = {
        row[0] for row in run_sql(folder, "SELECT item_id FROM movies")[1]
    } & set(items)
    seen = {row[:2] for row in train + holdout}
    recs = recommend_top_k(
        users, {item: items[item] for item in candidate_ids}, 10, seen
    )
    assert_rows_equal(
        result_df,
        [(*row, best_model, len(eval_rows), *errors.values()) for row in recs],
    )


def expected_holdout_recommendations(users, items, holdout):
    return recommend_top_k(
        {user: users[user] for user, _, _ in holdout if user in users}, items, 100
    )


def test_holdout_recs_match_brute_force_and_beat_mean_baseline(spark, small, fitted):
    result_df = serving.recommend_for_holdout_users(spark, small)
    users, items = map(as_vectors, *fitted)
    train = load_split_rows(small, "train")
    holdout = load_split_rows(small, "holdout")
    assert (set(users), set(items)) == (
        {row[0] for row in train},
        {row[1] for row in train},
    )
    expected = expected_holdout_recommendations(users, items, holdout)
    assert_rows_equal(result_df, expected)

    scores = {(user, item): score for user, _, item, score in expected}
    ratings, predictions = np.array(
        [(r[2], scores[r[:2]]) for r in holdout if r[:2] in scores]
    ).T
    assert ratings.mean() > np.mean([row[2] for row in holdout])
    assert rmse(ratings - predictions) < rmse(
        ratings - np.mean([row[2] for row in train])
    )


def expected_scores(train, holdout, fitted):
    """Return (method, user_id, n_hits, good_pct) rows for the model and the popularity baseline."""
    users, items = map(as_vectors, *fitted)
    assert set(users) == {row[0] for row in train}
    recs = expected_holdout_recommendations(users, items, holdout)
    scores = {(user, item): score for user, _, item, score in recs}
    counts = Counter(item for _, item, _ in train)
    popular_items = set(sorted(counts, key=lambda item: (-counts[item], item))[:100])
    good_hit_flags = defaultdict(list)
    for user, item, rating in holdout:
        if (user, item) in scores:
            good_hit_flags["model", user].append(
                (rating > 2) == (scores[user, item] >= 2.5)
            )
        if item in popular_items:
            good_hit_flags["popularity", user].append(rating > 2)
    return [
        (*key, len(flags), 100 * sum(flags) / len(flags))
        for key, flags in good_hit_flags.items()
    ]


def average_scores_by_method(scores):
    pcts_by_method = defaultdict(list)
    for method, _, _, good_pct in scores:
        pcts_by_method[method].append(good_pct)
    return sorted(
        (method, len(pcts), float(np.mean(pcts)))
        for method, pcts in pcts_by_method.items()
    )


@on("small", "awkward")
def test_evaluation_scores_each_holdout_user_under_both_methods(spark, folder, fitted):
    result_df = training.evaluate_recommender(spark, folder)
    assert_distributed(result_df)
    train = load_split_rows(folder, "train")
    holdout = load_split_rows(folder, "holdout")
    assert_rows_equal(result_df, expected_scores(train, holdout, fitted))


@pytest.mark.parametrize(
    ("query", "sides"),
    [
        (training.validation_report, ("train", "holdout")),
        (training.validation_report_latest_split, ("holdout", "train")),
    ],
)
def test_model_beats_popularity_baseline_on_both_temporal_splits(
    spark, medium, fitted, query, sides
):
    result_df = query(spark, medium)
    train, holdout = (load_split_rows(medium, split_name) for split_name in sides)
    model_summary, popularity_summary = average_scores_by_method(
        expected_scores(train, holdout, fitted)
    )
    assert_rows_equal(result_df, [model_summary, popularity_summary])
    assert model_summary[2] > popularity_summary[2]


def test_new_report_supersedes_previous_and_has_consistent_parts(
    spark, awkward, small, tmp_path
):
    assert get_latest_report(spark, str(tmp_path)) is None
    for folder in (small, awkward):
        write_report(
            prior_model(spark, folder), split_ratings(spark, folder), str(tmp_path)
        )
    report = get_latest_report(spark, str(tmp_path))
    parts = ("means", "histogram", "density")
    means, histogram, density = (report.read(part).toPandas() for part in parts)

    baseline_sql = f"FROM ({evaluation_sql.MEAN_GOOD_PCT}) WHERE method = 'popularity'"
    assert_rows_equal(
        report.read("means").where("method = 'popularity'"),
        run_sql(awkward, baseline_sql)[1],
    )
    assert len(means) == 2
    for method, n_users, _ in means.itertuples(index=False):
        bins = histogram[histogram.method == method]
        curve = density[density.method == method].sort_values("x")
        assert (len(bins), len(curve), bins.n_users.sum()) == (25, 1000, n_users)
        assert (bins.density * (bins.bin_hi - bins.bin_lo)).sum() == pytest.approx(1)
        assert np.trapezoid(curve.density, curve.x) == pytest.approx(1, abs=0.01)


def test_recs_are_empty_without_sessions(spark, empty):
    assert collect_sorted_rows(serving.recommend_with_lookups(spark, empty)) == []


def test_release_is_empty_without_users(spark, empty):
    assert collect_sorted_rows(serving.release_model_and_lists(spark, empty)) == []
