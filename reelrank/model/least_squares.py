"""One ALS half-step: solve for one side's factors while holding the other side fixed.

A vector ``x`` with ``n`` ratings ``r``, paired with fixed vectors ``v``, minimizes

    sum((r - x^T v)^2) + penalty * n * |x|^2

which is the weighted-lambda regularization of Zhou et al. (2008). The solution depends on the
ratings only through ``A = sum(v v^T)`` and ``b = sum(r * v)``. Each task computes partial sums that
are merged in a shuffle, so the ratings of a hot user or item never need to be in one partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelrank import defaults
from reelrank.model.bundles import map_by_key
from reelrank.model.kernels import (
    Batches,
    packed_indices,
    unpack_equations,
    solve_normal_equations,
    to_list_array,
    to_matrix,
)
from reelrank.sizing import RowsPerTask, combine_batches, preaggregate_batches

# ``explained`` is the reduction in squared error over a vector's ratings, and ``size`` sums the
# squared norms of the user and item vectors over those ratings. The loss is derived from both.
SOLUTION_SCHEMA = (
    "id BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>, explained DOUBLE, size DOUBLE"
)

PAIRS_PER_TASK = RowsPerTask(fewest=100_000, most=1_000_000)


@dataclass(frozen=True)
class Objective:
    """The ALS objective, defined by the factor rank and the L2 regularization weight."""

    rank: int = defaults.RANK
    penalty: float = defaults.REG_PARAM

    def __post_init__(self):
        if self.rank < 1 or self.penalty <= 0:
            raise ValueError("rank and penalty must be positive")

    def ridge(self, n_ratings: np.ndarray) -> np.ndarray:
        return self.penalty * n_ratings.astype(np.float64)

    def minimize(
        self, ids: np.ndarray, counts: np.ndarray, packed: np.ndarray
    ) -> pa.RecordBatch:
        """Solve a batch of packed normal equations and return ``SOLUTION_SCHEMA`` rows."""
        equations = unpack_equations(packed, self.rank)
        fixed_sq_norms = np.trace(equations, axis1=1, axis2=2)
        vectors = solve_normal_equations(equations, self.ridge(counts))
        solved_sq_norms = counts * np.square(vectors).sum(axis=1)
        explained = (vectors * equations[:, :, -1]).sum(
            axis=1
        ) + self.penalty * solved_sq_norms
        total_sq_norms = solved_sq_norms + fixed_sq_norms
        return pa.record_batch(
            [ids, counts, to_list_array(vectors), explained, total_sq_norms],
            names=["id", "n_ratings", "features", "explained", "size"],
        )


def aggregate_pairs(ratings: DataFrame) -> DataFrame:
    """Aggregate ratings to one row per user-item pair, with their ``count`` and ``total``."""

    def aggregate_partition(batches: Batches) -> Batches:
        for table in merge_partial_pairs(batches, PAIRS_PER_TASK.most):
            yield from table.to_batches()

    pairs = preaggregate_pairs(ratings)
    n_partitions = PAIRS_PER_TASK.tasks_for(ratings.sparkSession, ratings.count())
    return map_by_key(
        pairs, ["user_id", "item_id"], n_partitions, aggregate_partition, pairs.schema
    )


def preaggregate_pairs(ratings: DataFrame) -> DataFrame:
    """Compute partial sums for :func:`aggregate_pairs` without a shuffle. Pairs may repeat."""
    pairs = ratings.selectExpr(
        "user_id", "item_id", "1L AS count", "rating + 0L AS total"
    )
    return preaggregate_batches(pairs, ["user_id", "item_id"], count="sum", total="sum")


def merge_partial_pairs(batches: Batches, n_expected: int) -> Iterator[pa.Table]:
    """Merge a partition's :func:`preaggregate_pairs` output into one table with one row per pair.

    To limit memory use, duplicates are aggregated incrementally once the buffer exceeds twice
    ``n_expected`` rows. An empty partition yields nothing.
    """
    aggregate = partial(
        combine_batches, keys=["user_id", "item_id"], count="sum", total="sum"
    )
    buffer, n_buffered, n_distinct = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered > 2 * max(n_distinct, n_expected):
            pairs = aggregate(buffer).cast(batch.schema)
            buffer = pairs.to_batches()
            n_buffered = pairs.num_rows
            n_distinct = pairs.num_rows
    if n_buffered:
        yield aggregate(buffer)


def solve_factors(
    pairs: DataFrame,
    id_col: str,
    fixed: DataFrame,
    objective: Objective,
    n_partitions: int | None = None,
) -> DataFrame:
    """Solve for one ``SOLUTION_SCHEMA`` row per ``id_col`` value in :func:`aggregate_pairs` output.

    ``fixed`` holds the other side's id column and features. Pairs without a vector are ignored.

    If ``n_partitions`` is set, rows are repartitioned by ``id_col`` before aggregation. This suits
    high-cardinality ids with few pairs each, where map-side aggregation would hold partial sums for
    most input rows.
    """
    join_key = "item_id" if id_col == "user_id" else "user_id"
    fixed_vectors = fixed.select(
        join_key, col("features").cast("array<double>").alias("v")
    )
    multipliers = [*(f"count * v[{index}]" for index in range(objective.rank)), "total"]
    terms = [
        f"sum({multipliers[j]} * v[{i}])"
        for i, j in zip(*packed_indices(objective.rank))
    ]

    def solve_partition(batches: Batches) -> Batches:
        for batch in batches:
            ids, counts, sums = batch.columns
            yield objective.minimize(
                ids.to_numpy(), counts.to_numpy(), to_matrix(sums, len(terms))
            )

    joined = pairs.join(fixed_vectors, join_key).withColumn(
        id_col, col(id_col).cast("bigint")
    )
    return (
        (joined.repartition(n_partitions, id_col) if n_partitions else joined)
        .groupBy(id_col)
        .agg(
            F.sum("count").alias("count"),
            expr(f"array({', '.join(terms)})").alias("sums"),
        )
        .mapInArrow(solve_partition, SOLUTION_SCHEMA)
    )


def solutions_to_factors(solutions: DataFrame, id_col: str) -> DataFrame:
    """Convert ``SOLUTION_SCHEMA`` rows to user or item factors keyed by ``id_col``."""
    return solutions.select(col("id").alias(id_col), "n_ratings", "features")


def fold_in(ratings: DataFrame, items: DataFrame, objective: Objective) -> DataFrame:
    """Compute factors (user_id, n_ratings, features) for new users, keeping item factors fixed."""
    pairs = ratings.selectExpr("user_id", "item_id", "1 AS count", "rating AS total")
    return solutions_to_factors(
        solve_factors(pairs, "user_id", items, objective), "user_id"
    )
