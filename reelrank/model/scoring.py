"""Top-k items per user. Tasks score and prune locally, never emitting the full cross join."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank import defaults
from reelrank.functions.vectors import norm
from reelrank.model.clusters import ItemClusters
from reelrank.model.factors import FactorModel, infer_rank
from reelrank.model.kernels import Batches, best_matches, to_matrix
from reelrank.operators.ratings import PAIR_KEYS, distinct_items
from reelrank.operators.recommendations import select_top_unseen, top_n_per_user
from reelrank.sizing import RowsPerTask, collect_if_small, repartition_across_cores
from reelrank.workspace import materialize

# A task holds at most this many bytes of item vectors: about a million items at rank 8.
MAX_VECTOR_BYTES = 64 << 20

_USERS_PER_BLOCK = RowsPerTask(fewest=1000, most=100_000)
_PORTIONS_PER_BATCH = 16
_FIRST_CANDIDATES_PER_PLACE = 5
_NO_PAIRS = (np.empty(0, np.int64),) * 2
_RECS = pa.schema(
    {
        "user_id": pa.int64(),
        "rec_rank": pa.int32(),
        "item_id": pa.int64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class _Ranker:
    """Ranks an item table for batches of requests, keeping ranks ``skip + 1`` through ``k``."""

    rank: int
    k: int
    decimals: int | None
    skip: int = 0

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("a list needs at least one place")

    def lists(self, requests: Batches, items: pa.Table) -> Batches:
        if not items.num_rows:
            return
        items = items.sort_by("item_id")
        item_ids = items["item_id"].to_numpy()
        match = self._matcher(items, to_matrix(items["features"], self.rank))
        for batch in requests:
            user_ids = batch["user_id"].to_numpy()
            matches = match(to_matrix(batch["features"], self.rank), batch["barred"])
            while chunks := list(islice(matches, _PORTIONS_PER_BATCH)):
                user_rows, ranks, item_rows, scores = map(np.concatenate, zip(*chunks))
                yield pa.record_batch(
                    [user_ids[user_rows], ranks, item_ids[item_rows], scores],
                    schema=_RECS,
                )

    def for_shards(self) -> "_Ranker":
        """Return the per-shard ranker. Ranks can only be skipped after the shards are merged."""
        return replace(self, skip=0)

    def _matcher(self, items: pa.Table, vectors: np.ndarray) -> Callable[..., Iterator]:
        def match(users: np.ndarray, barred: pa.ListArray) -> Iterator:
            excluded_pairs = _excluded_pair_indices(barred, items)
            return best_matches(
                users, vectors, self.k, excluded_pairs, self.decimals, self.skip
            )

        return match


class _ClusterRanker(_Ranker):
    """Ranks only the items in each user's probed clusters. Ignores exclusions and ``skip``."""

    def _matcher(self, items: pa.Table, vectors: np.ndarray) -> Callable[..., Iterator]:
        clusters = ItemClusters.of(vectors)
        return lambda users, _: clusters.good_matches(users, self.k)


class _DistinctItemRanker(_Ranker):
    """Deduplicates recommended items within a task, keeping the first occurrence of each."""

    def for_shards(self) -> _Ranker:
        return _Ranker(self.rank, self.k, self.decimals)

    def _matcher(self, items: pa.Table, vectors: np.ndarray) -> Callable[..., Iterator]:
        emitted = np.zeros(len(items), bool)

        def match(users: np.ndarray, _: pa.ListArray) -> Iterator:
            for user_rows, ranks, item_rows, scores in best_matches(
                users, vectors, self.k, _NO_PAIRS
            ):
                selected = np.flatnonzero(~emitted[item_rows])
                selected = selected[
                    np.unique(item_rows[selected], return_index=True)[1]
                ]
                emitted[item_rows[selected]] = True
                yield user_rows[selected], ranks[selected], item_rows[selected], scores[
                    selected
                ]

        return match


@dataclass(frozen=True, kw_only=True)
class _ShortlistRanker(_Ranker):
    """Ranks all items and keeps the first ``n`` showable, unseen ones in each user's top ``k``.

    A small candidate set is usually enough. The full top ``k`` is sorted only for users who still
    have fewer than ``n`` results.
    """

    n: int

    def _matcher(self, items: pa.Table, vectors: np.ndarray) -> Callable[..., Iterator]:
        showable = items["showable"].to_numpy()
        depths = sorted(
            {min(self.k, max(1, _FIRST_CANDIDATES_PER_PLACE * self.n)), self.k}
        )

        def match(users: np.ndarray, barred: pa.ListArray) -> Iterator:
            seen_users, seen_items = _excluded_pair_indices(barred, items)
            seen = pd.Index(seen_users * len(items) + seen_items)
            is_full = np.zeros(len(users), bool)
            for depth in depths:
                pending = np.flatnonzero(~is_full)
                for rows, _, item_rows, scores in best_matches(
                    users[pending], vectors, depth, _NO_PAIRS
                ):
                    user_rows = pending[rows]
                    unseen = seen.get_indexer(user_rows * len(items) + item_rows) < 0
                    selected = np.flatnonzero(showable[item_rows] & unseen)
                    ranks = np.arange(1, len(selected) + 1) - np.searchsorted(
                        user_rows[selected], user_rows[selected]
                    )
                    is_full[user_rows[selected[ranks == self.n]]] = True
                    is_final = (ranks <= self.n) & (
                        is_full[user_rows[selected]] | (depth == self.k)
                    )
                    selected = selected[is_final]
                    ranks = ranks[is_final]
                    yield user_rows[selected], ranks.astype(np.int32), item_rows[
                        selected
                    ], scores[selected]

        return match


def _excluded_pair_indices(
    barred: pa.ListArray, items: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-user excluded item ids to (user rows, item rows). ``items`` must be id-sorted."""
    item_rows = items["item_id"].to_numpy().searchsorted(barred.flatten().to_numpy())
    return pc.list_parent_indices(barred).to_numpy(), item_rows


def recommend_for_users(
    model: FactorModel,
    users: DataFrame | None = None,
    k: int = defaults.N_EVALUATED,
    *,
    exclude: DataFrame | None = None,
    skip: int = 0,
    decimals: int | None = None,
    max_vector_bytes: int = MAX_VECTOR_BYTES,
) -> DataFrame:
    """Return each user's exact top ``k`` items as (user_id, rec_rank, item_id, score).

    ``users`` filters the model's users, ``exclude`` holds user-item pairs to leave out, ``skip``
    omits each user's first ranks, and ``decimals`` rounds scores before ranking. Ties go to the
    lower item id.

    Item vectors are broadcast if they fit in ``max_vector_bytes``. Otherwise they are split into
    shards of that size, each user block is scored against each shard, and the results are merged.
    """
    if users is not None:
        model = replace(model, users=model.users.join(users, "user_id", "left_semi"))
    return _rank_items(
        model, _Ranker(model.rank, k, decimals, skip), exclude, max_vector_bytes
    )


def candidate_items(
    model: FactorModel,
    k: int = defaults.N_CANDIDATES,
    max_vector_bytes: int = MAX_VECTOR_BYTES,
) -> DataFrame:
    """Return the distinct items that appear in at least one user's top ``k``."""
    ranker = _DistinctItemRanker(model.rank, k, None)
    return distinct_items(_rank_items(model, ranker, None, max_vector_bytes))


def shortlist_for_users(
    model: FactorModel,
    seen: DataFrame,
    showable: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
    k: int = defaults.N_CANDIDATES,
    max_vector_bytes: int = MAX_VECTOR_BYTES,
) -> DataFrame:
    """Select the first ``n`` items in each user's top ``k`` that are ``showable`` and not ``seen``.

    Returns (user_id, rec_rank, item_id, score). Each user is scored once. The other candidates are
    emitted as rows only if the item vectors exceed ``max_vector_bytes`` and shards must be merged.
    """
    ranker = _ShortlistRanker(model.rank, k, None, n=n)
    showable = distinct_items(showable)
    flags = showable.withColumn("showable", lit(True))
    items = model.items.select("item_id", "features")
    flagged_items = items.join(flags, "item_id", "left").fillna(False)
    local_items = collect_if_small(flagged_items, max_vector_bytes // (8 * model.rank))
    if local_items is None:
        candidates = recommend_for_users(model, k=k, max_vector_bytes=max_vector_bytes)
        return select_top_unseen(candidates, seen, showable, n)
    vectors = model.users.select("user_id", "features")
    requests = _build_ranking_requests(
        vectors, items.withColumn("shard", lit(0)), 1, seen
    )
    return _score_broadcast(requests, local_items, ranker)


def _rank_items(
    model: FactorModel,
    ranker: _Ranker,
    exclude: DataFrame | None,
    max_vector_bytes: int,
) -> DataFrame:
    vectors = model.users.select("user_id", "features")
    items = model.items.select("item_id", "features")

    max_items = max_vector_bytes // (8 * model.rank)
    local_items = collect_if_small(items, max_items)
    n_shards = 1 if local_items is not None else math.ceil(items.count() / max_items)
    items = items.withColumn("shard", pmod(F.hash("item_id"), lit(n_shards)))
    requests = _build_ranking_requests(vectors, items, n_shards, exclude)
    if local_items is not None:
        return _score_broadcast(requests, local_items, ranker)

    n_blocks = _USERS_PER_BLOCK.tasks_for(items.sparkSession, vectors.count())
    shard_recs = _score_shards(requests, items, n_blocks, n_shards, ranker.for_shards())
    return top_n_per_user(shard_recs, ranker.k).where(col("rec_rank") > ranker.skip)


def _build_ranking_requests(
    vectors: DataFrame, items: DataFrame, n_shards: int, exclude: DataFrame | None
) -> DataFrame:
    """Build one row per user and shard, with that shard's excluded item ids in ``barred``.

    The set is bounded by the shard size, however many rows the user has in ``exclude``.
    """
    requests = vectors.withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
    if exclude is None:
        return requests.withColumn("barred", lit(None).cast("array<bigint>"))
    exclusions = (
        exclude.select(*PAIR_KEYS)
        .join(items.drop("features"), "item_id")
        .groupBy("user_id", "shard")
        .agg(collect_set("item_id").alias("barred"))
    )
    return requests.join(exclusions, ["user_id", "shard"], "left")


def _score_broadcast(
    requests: DataFrame, items: pa.Table, ranker: _Ranker
) -> DataFrame:
    broadcast_items = requests.sparkSession.sparkContext.broadcast(items)
    return repartition_across_cores(requests, "user_id").mapInArrow(
        lambda batches: ranker.lists(batches, broadcast_items.value),
        from_arrow_schema(_RECS),
    )


def _score_shards(
    requests: DataFrame, items: DataFrame, n_blocks: int, n_shards: int, ranker: _Ranker
) -> DataFrame:
    def score_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(ranker.lists(block.to_batches(), shard), _RECS)

    def group_by_task(df: DataFrame, block: Column) -> GroupedData:
        task_id = col("block") * n_shards + col("shard")
        keyed = df.withColumn("block", block).withColumn("task", task_id)
        return keyed.repartitionById(n_blocks * n_shards, "task").groupBy("task")

    blocks = group_by_task(requests, pmod(F.hash("user_id"), lit(n_blocks)))
    shards = group_by_task(items, explode(sequence(lit(0), lit(n_blocks - 1))))
    return blocks.cogroup(shards).applyInArrow(score_block, from_arrow_schema(_RECS))


def get_top_k_thresholds(
    model: FactorModel, users: DataFrame | None, k: int
) -> DataFrame:
    """Return each user's last_score and last_item at rank ``k``, omitting users with fewer items.

    Joining this to scored rows lets :func:`is_in_top_k` test top-k membership without shuffling
    ``k`` rows per user.
    """
    kth_recs = recommend_for_users(model, users, k, skip=k - 1)
    return kth_recs.selectExpr("user_id", "score AS last_score", "item_id AS last_item")


def is_in_top_k() -> Column:
    """Return whether a row's score and item_id rank at or above its user's top-k threshold."""
    meets_threshold = (
        "score > last_score OR (score = last_score AND item_id <= last_item)"
    )
    return expr(f"score IS NOT NULL AND (last_item IS NULL OR {meets_threshold})")


def recommend_approximately(
    model: FactorModel,
    k: int = defaults.N_EVALUATED,
    max_vector_bytes: int = MAX_VECTOR_BYTES,
) -> DataFrame:
    """Return each user's approximate top ``k`` items with exact scores, at a fraction of the cost.

    All items are clustered, and each user's vector determines which clusters are probed. A user's
    results therefore do not depend on the other users, or on how many there are.
    """
    return _rank_items(
        model, _ClusterRanker(model.rank, k, None), None, max_vector_bytes
    )


def nearest_items(
    items: DataFrame, n: int = defaults.N_RECOMMENDATIONS, decimals: int = 9
) -> DataFrame:
    """Return each item's ``n`` nearest neighbours by cosine similarity, excluding itself.

    Zero vectors are dropped because their cosine similarity is undefined.
    """
    rank = infer_rank(items)
    unit_vector = transform("features", lambda component: component / col("length"))
    normalized = materialize(
        items.withColumn("length", norm("features", rank))
        .where(col("length") > 0)
        .select("item_id", unit_vector.alias("features"))
    )
    model = FactorModel(
        normalized.withColumnRenamed("item_id", "user_id"), normalized, rank
    )
    self_pairs = normalized.select(col("item_id").alias("user_id"), "item_id")
    neighbours = recommend_for_users(model, k=n, exclude=self_pairs, decimals=decimals)
    return neighbours.toDF("item_id", "neighbour_rank", "neighbour_id", "similarity")
