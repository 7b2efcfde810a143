"""Brute-force reference implementations that process one vector or user at a time."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

from reelrank.plans.common_sql import LABELLED, SPLIT
from tests.support.tables import run_sql

Vectors = dict[int, np.ndarray]
Rating = tuple[int, int, int]


def load_split_rows(folder: str, split_name: str) -> list[Rating]:
    """Return the (user, item, rating) rows of the 'train' or 'holdout' split."""
    return run_sql(
        folder, f"WITH {SPLIT} SELECT user_id, item_id, rating FROM {split_name}"
    )[1]


def load_prior_vectors(folder: str, entity_type: str) -> Vectors:
    return as_vectors(run_sql(folder, f"SELECT * FROM prior_{entity_type}_factors")[1])


def as_vectors(rows: Iterable[tuple]) -> Vectors:
    """Map each row's id (first column) to its feature vector (last column)."""
    return {row[0]: np.array(row[-1], dtype=float) for row in rows}


def solve_ridge_vectors(
    rows: Iterable[Rating], fixed_factors: Vectors, reg_param: float = 0.1
) -> Vectors:
    """Fit a ridge regression for each id in the first column, using augmented least squares."""
    observations_by_id = defaultdict(list)
    for entity_id, fixed_id, rating in rows:
        observations_by_id[entity_id].append((fixed_factors[fixed_id], rating))
    factors = {}
    for entity_id, observations in observations_by_id.items():
        design, targets = map(np.array, zip(*observations))
        ridge = math.sqrt(reg_param * len(observations)) * np.eye(design.shape[1])
        padded_targets = np.concatenate([targets, np.zeros(len(ridge))])
        factors[entity_id] = np.linalg.lstsq(
            np.vstack([design, ridge]), padded_targets
        )[0]
    return factors


def by_item(rows: Iterable[Rating]) -> list[Rating]:
    return [(item, user, rating) for user, item, rating in rows]


def iterate_als(
    train: list[Rating], prior: Vectors
) -> Iterator[tuple[Vectors, Vectors]]:
    """Yield the user and item factors after each ALS iteration."""
    items = {item: prior.get(item, np.zeros(8)) for _, item, _ in train}
    while True:
        users = solve_ridge_vectors(train, items)
        items = solve_ridge_vectors(by_item(train), users)
        yield users, items


def rmse(errors: Iterable[float]) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def compute_loss_and_rmse(
    train: list[Rating], users: Vectors, items: Vectors
) -> tuple[float, float]:
    train_rmse = rmse(
        rating - users[user] @ items[item] for user, item, rating in train
    )
    l2_penalty = np.mean(
        [users[u] @ users[u] + items[i] @ items[i] for u, i, _ in train]
    )
    return train_rmse**2 + 0.1 * l2_penalty, train_rmse


def recommend_top_k(
    users: Vectors,
    items: Vectors,
    k: int,
    excluded_pairs=frozenset(),
    decimals: int = 12,
) -> list[tuple[int, int, int, float]]:
    """Return each user's top-k (user, rank, item, score) rows by sorting all scores."""
    ids = list(items)
    matrix = np.array(list(items.values()))
    rows = []
    for user, vector in users.items():
        scores = (matrix * vector).sum(axis=1).round(decimals).tolist() if ids else []
        ranked = sorted(
            (-score, i)
            for i, score in zip(ids, scores)
            if (user, i) not in excluded_pairs
        )
        rows += [
            (user, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(ranked[:k], 1)
        ]
    return rows


def load_fold_in_inputs(folder: str) -> tuple[list[Rating], dict[int, str]]:
    """Return each session's latest ratings of movies with prior factors, and their labels."""
    items_cte = f"""WITH {LABELLED},
        placed AS (FROM labelled SEMI JOIN prior_item_factors USING (item_id))"""
    ratings_sql = f"""{items_cte}
        SELECT session_id, min(item_id), CAST(trunc(arg_max(rating, seq)) AS INTEGER)
        FROM submissions JOIN placed USING (label)
        WHERE rating IS NOT NULL GROUP BY session_id, label"""
    labels_sql = f"{items_cte} SELECT item_id, label FROM placed"
    return run_sql(folder, ratings_sql)[1], dict(run_sql(folder, labels_sql)[1])


def find_connected_components(rows: list[Rating]) -> list[tuple[int, int, int, int]]:
    """Return (min item id, n_users, n_items, n_ratings) per connected component, using BFS."""
    neighbours = defaultdict(list)
    for user, item, _ in rows:
        neighbours["user", user].append(("item", item))
        neighbours["item", item].append(("user", user))
    unvisited, components = set(neighbours), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(neighbours[node])
            unvisited -= discovered
            component.extend(discovered)
        items = [node_id for node_type, node_id in component if node_type == "item"]
        n_ratings = sum(len(neighbours["item", item]) for item in items)
        components.append(
            (min(items), len(component) - len(items), len(items), n_ratings)
        )
    return components
