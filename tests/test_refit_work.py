"""Tests that the optimizations used when refitting for new sessions do not change the results."""

import numpy as np
import pyarrow as pa
import pytest

from reelrank.model import als, kernels, scoring, user_blocks
from reelrank.model.least_squares import Objective
from reelrank.workspace import summary_frame
from tests.support.tables import assert_rows_equal, collect_sorted_rows


@pytest.mark.parametrize("rank", [1, 4, 8])
def test_solver_is_exact_for_varied_history_lengths_and_duplicate_ratings(
    monkeypatch, rank
):
    monkeypatch.setattr(kernels, "_RATINGS_PER_STEP", 16)
    monkeypatch.setattr(kernels, "_SYSTEMS_PER_STEP", 7)
    rng = np.random.default_rng(rank)
    rated_mask = rng.random((200, 20)) < rng.random((200, 1))
    counts = rated_mask * rng.choice([1, 1, 2, 100], rated_mask.shape)
    totals = rated_mask * rng.integers(-5, 500, rated_mask.shape)
    columns = [*np.nonzero(rated_mask), counts[rated_mask], totals[rated_mask]]
    packed = user_blocks._pack(
        pa.table(columns, names=["user_id", "item_id", "count", "total"])
    )
    (block,) = user_blocks.read_blocks(packed.to_batches())
    for grouped_ratings in (block.by_user, block.by_item):
        assert grouped_ratings.lengths.tolist() == sorted(grouped_ratings.lengths)

    items = rng.normal(size=(20, rank))
    ridge = 0.1 * block.by_user.n_ratings
    items[0], items[1] = 0, items[2]
    gram_matrices = np.einsum("ui,ij,ik->ujk", counts[block.user_ids], items, items)
    equations = np.dstack([gram_matrices, totals[block.user_ids] @ items])
    vectors = items[block.item_ids]
    assert kernels.build_normal_equations(block.by_user, vectors) == pytest.approx(
        equations
    )
    expected = kernels.solve_normal_equations(equations, ridge)
    assert kernels.solve_grouped_ratings(
        block.by_user, vectors, ridge
    ) == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("most_items", [1000, 0])
def test_refit_can_store_only_new_user_vectors(spark, most_items):
    rows = [
        (user, item, 1 + user * item % 5)
        for user in range(6)
        for item in range(user + 2)
    ]
    train_df = summary_frame(spark, rows, "user_id BIGINT, item_id BIGINT, rating INT")
    base_set = als.TrainingSet(
        train_df.filter("user_id < 4"), max_rank=2, max_sums_bytes=48 * most_items
    )
    run = base_set.with_new_users(train_df.filter("user_id >= 4")).start(
        Objective(rank=2)
    )
    model, _ = run.finish(1, all_users=False)
    all_user_rows = collect_sorted_rows(run.trainer.model().users)
    assert len(all_user_rows) == 6
    assert_rows_equal(model.users, all_user_rows[4:])


def test_ranks_all_candidates_only_for_users_with_too_few_recs(monkeypatch):
    calls = []

    def best_matches_spy(users, items, k, excluded):
        calls.append((len(users), k))
        return kernels.best_matches(users, items, k, excluded)

    monkeypatch.setattr(scoring, "best_matches", best_matches_spy)
    item_ids = np.arange(100)
    features = kernels.to_list_array(100.0 - item_ids[:, None])
    items = pa.table(
        {"item_id": item_ids, "features": features, "showable": item_ids % 2 == 0}
    )
    excluded = [[], [0, 2, 4, 6], list(range(58))]
    requests = pa.record_batch(
        {"user_id": [1, 2, 3], "features": [[1.0]] * 3, "barred": excluded}
    )
    rec_batches = scoring._ShortlistRanker(1, 60, None, n=2).lists([requests], items)
    actual = sorted(
        tuple(row.values())[:3] for batch in rec_batches for row in batch.to_pylist()
    )
    assert actual == [(1, 1, 0), (1, 2, 2), (2, 1, 8), (2, 2, 10), (3, 1, 58)]
    assert calls == [(3, 10), (2, 60)]
