"""Two equivalent implementations of alternating least squares (ALS) iterations.

Each iteration updates all user factors, then all item factors. MLlib's ALS minimizes the same loss
but is unsuitable here: it only supports 32-bit ids, holds all ratings of an item in one task, and
cannot warm-start from existing factors.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelrank.model.factors import FactorModel
from reelrank.model.kernels import (
    Batches,
    packed_indices,
    build_normal_equations,
    solve_grouped_ratings,
    to_list_array,
    to_matrix,
)
from reelrank.model.least_squares import (
    PAIRS_PER_TASK,
    SOLUTION_SCHEMA,
    Objective,
    solutions_to_factors,
    solve_factors,
)
from reelrank.model.user_blocks import UserBlock, read_blocks
from reelrank.workspace import ScratchFolder, materialize


class JoinTrainer:
    """ALS trainer that alternately joins the item and user factors to the ratings.

    Scales to any number of users and items. A user has at most one pair per item, so each user is
    aggregated in a single task. An item can have one pair per user, so its pairs are pre-aggregated
    within their existing partitions.
    """

    def __init__(self, pairs: DataFrame, start: DataFrame, objective: Objective):
        self._pairs = pairs
        self._n_tasks = PAIRS_PER_TASK.tasks_for(pairs.sparkSession, pairs.count())
        self._objective = objective
        self._scratch = ScratchFolder(pairs.sparkSession)
        with self._scratch.in_use():
            self._items = materialize(start)
        self._users = None

    def iterate(self) -> tuple[float, float]:
        """Run one iteration and return the sums of ``explained`` and ``size`` over all items.

        The previous iteration's factors are released as soon as the new ones are written.
        """
        prev_scratch, self._scratch = self._scratch, ScratchFolder(
            self._pairs.sparkSession
        )
        with self._scratch.in_use():
            users = solve_factors(
                self._pairs, "user_id", self._items, self._objective, self._n_tasks
            )
            self._users = materialize(solutions_to_factors(users, "user_id"))
            items = materialize(
                solve_factors(self._pairs, "item_id", self._users, self._objective)
            )
        self._items = solutions_to_factors(items, "item_id")
        prev_scratch.release()
        return tuple(items.agg(F.sum("explained"), F.sum("size")).first())

    def items(self) -> DataFrame:
        return self._items

    def model(self, subset: DataFrame | None = None) -> FactorModel:
        """Return the latest model, optionally limited to users in a ``subset`` of the pairs."""
        users = (
            self._users
            if subset is None
            else self._users.join(subset, "user_id", "left_semi")
        )
        return FactorModel(users, self._items, self._objective.rank)


class BroadcastTrainer:
    """ALS trainer for any number of users and a catalog known to be small enough to broadcast.

    Each task solves the user factors for its blocks and immediately reduces them to per-item
    partial sums. An iteration shuffles only those sums, never the ratings or user factors.
    """

    def __init__(self, blocks: DataFrame, start: DataFrame, objective: Objective):
        self._spark = blocks.sparkSession
        self._blocks = blocks
        self._objective = objective
        self._items = (
            start.select(col("item_id").alias("id"), "features").toArrow().sort_by("id")
        )
        self._items_before = None

    def iterate(self) -> tuple[float, float]:
        """Run one iteration and return the sums of ``explained`` and ``size`` over all items."""
        objective = self._objective
        items_bc = self._spark.sparkContext.broadcast(self._items)
        partial_sums = self._blocks.mapInArrow(
            lambda batches: _compute_item_partial_sums(
                batches, items_bc.value, objective
            ),
            "position BIGINT, n_ratings BIGINT, cells ARRAY<DOUBLE>",
        )
        solutions = partial_sums.repartition("position").mapInArrow(
            lambda batches: _solve_items(batches, items_bc.value, objective),
            SOLUTION_SCHEMA,
        )
        self._items_before, self._items = self._items, solutions.toArrow().sort_by("id")
        items_bc.destroy()
        return tuple(
            float(self._items[name].to_numpy().sum()) for name in ("explained", "size")
        )

    def items(self) -> DataFrame:
        return solutions_to_factors(
            self._spark.createDataFrame(self._items), "item_id"
        ).coalesce(1)

    def model(self, subset: DataFrame | None = None) -> FactorModel:
        """Return the latest model, recomputing and materializing its user factors.

        If a ``subset`` of the blocks is given, only the users in those blocks are included.
        """
        objective = self._objective
        items_bc = self._spark.sparkContext.broadcast(self._items_before)
        users = (self._blocks if subset is None else subset).mapInArrow(
            lambda batches: _compute_user_factors(batches, items_bc.value, objective),
            "user_id BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>",
        )
        model = FactorModel(materialize(users), self.items(), objective.rank)
        items_bc.destroy()
        return model


def _solve_users(
    blocks: Batches, items: pa.Table, objective: Objective
) -> Iterator[tuple[UserBlock, np.ndarray, np.ndarray]]:
    """Yield each block, the row positions of its items in ``items``, and its user factors."""
    item_ids = items["id"].to_numpy()
    item_factors = to_matrix(items["features"], objective.rank)
    for block in read_blocks(blocks):
        positions = item_ids.searchsorted(block.item_ids)
        ridge = objective.ridge(block.by_user.n_ratings)
        yield block, positions, solve_grouped_ratings(
            block.by_user, item_factors[positions], ridge
        )


def _compute_user_factors(
    blocks: Batches, items: pa.Table, objective: Objective
) -> Batches:
    for block, _, factors in _solve_users(blocks, items, objective):
        columns = [
            block.user_ids,
            block.by_user.n_ratings.astype(np.int64),
            to_list_array(factors),
        ]
        yield pa.record_batch(columns, names=["user_id", "n_ratings", "features"])


def _compute_item_partial_sums(
    blocks: Batches, items: pa.Table, objective: Objective
) -> Batches:
    counts = np.zeros(items.num_rows, dtype=np.int64)
    sums = np.zeros((items.num_rows, objective.rank, objective.rank + 1))
    for block, positions, user_factors in _solve_users(blocks, items, objective):
        counts[positions] += block.by_item.n_ratings
        sums[positions] += build_normal_equations(block.by_item, user_factors)
    rated = np.flatnonzero(counts)
    cells = to_list_array(sums[rated][:, *packed_indices(objective.rank)])
    yield pa.record_batch(
        [rated, counts[rated], cells], names=["position", "n_ratings", "cells"]
    )


def _solve_items(
    partial_sums: Batches, items: pa.Table, objective: Objective
) -> Batches:
    width = len(packed_indices(objective.rank)[0])
    counts = np.zeros(items.num_rows, dtype=np.int64)
    sums = np.zeros((items.num_rows, width))
    for batch in partial_sums:
        positions = batch["position"].to_numpy()
        np.add.at(counts, positions, batch["n_ratings"].to_numpy())
        flat_indices = positions[:, None] * width + np.arange(width)
        np.add.at(
            sums.ravel(), flat_indices.ravel(), batch["cells"].flatten().to_numpy()
        )
    rated = np.flatnonzero(counts)
    yield objective.minimize(items["id"].to_numpy()[rated], counts[rated], sums[rated])
