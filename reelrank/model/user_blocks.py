"""Ratings partitioned by user and packed into blocks, the input format of each ALS iteration."""

import math
import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelrank.model.bundles import map_by_key
from reelrank.model.kernels import Batches, GroupedRatings
from reelrank.model.least_squares import merge_partial_pairs
from reelrank.sizing import RowsPerTask
from reelrank.workspace import checkpoint

_RATINGS_PER_BLOCK = 800_000
_RATINGS_PER_TASK = RowsPerTask(fewest=100_000, most=30_000_000)


class UserBlock(NamedTuple):
    """Rated pairs for a group of users, stored in both ``user_ids`` and ``item_ids`` order."""

    user_ids: np.ndarray
    item_ids: np.ndarray
    by_user: GroupedRatings
    by_item: GroupedRatings


def pack_blocks(
    pairs: DataFrame, n_ratings: int, concurrent_fits: int = 1
) -> DataFrame:
    """Merge the output of ``preaggregate_pairs`` and checkpoint one row per block.

    The block count scales with the number of ratings. Each user contributes at most one pair per
    item regardless of repeat ratings, so the caller's limit on items also bounds the block size.

    Packing holds all of a task's pairs in memory, so each block is packed in its own task.
    Iterations stream blocks one at a time, so the result is coalesced into far fewer partitions,
    sized for ``concurrent_fits`` simultaneous fits.
    """
    n_tasks = _RATINGS_PER_TASK.tasks_for(
        pairs.sparkSession, n_ratings, n_jobs=concurrent_fits
    )
    n_blocks = n_tasks * max(1, math.ceil(n_ratings / n_tasks / _RATINGS_PER_BLOCK))
    blocks = map_by_key(
        pairs, ["user_id"], n_blocks, _aggregate_and_pack, "arrays BINARY"
    )
    return checkpoint(blocks).coalesce(n_tasks)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[UserBlock]:
    for batch in batches:
        for serialized in batch["arrays"]:
            user_ids, item_ids, by_user, by_item = pickle.loads(serialized.as_buffer())
            yield UserBlock(
                user_ids, item_ids, GroupedRatings(*by_user), GroupedRatings(*by_item)
            )


def _aggregate_and_pack(batches: Batches) -> Batches:
    """Aggregate a partition's pairs and pack them into a single block."""
    for pairs in merge_partial_pairs(batches, _RATINGS_PER_BLOCK):
        yield from _pack(pairs).to_batches()


def _pack(pairs: pa.Table) -> pa.Table:
    user_ids, user_idx = _encode_ids_by_frequency(pairs["user_id"].to_numpy())
    item_ids, item_idx = _encode_ids_by_frequency(pairs["item_id"].to_numpy())
    counts = pairs["count"].to_numpy()
    totals = pairs["total"].to_numpy()

    def group_pairs(key_idx: np.ndarray, other_idx: np.ndarray) -> list[np.ndarray]:
        order = np.argsort(key_idx * len(other_idx) + other_idx)
        key_counts = np.bincount(key_idx), np.bincount(key_idx, counts).astype(np.int64)
        return [
            *map(
                _downcast_integers,
                (*key_counts, other_idx[order], counts[order], totals[order]),
            )
        ]

    arrays = (
        user_ids,
        item_ids,
        group_pairs(user_idx, item_idx),
        group_pairs(item_idx, user_idx),
    )
    return pa.table({"arrays": [pickle.dumps(arrays)]})


def _encode_ids_by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique ids sorted by frequency, and each input id's index into that array."""
    unique_ids, inverse, frequencies = np.unique(
        ids, return_inverse=True, return_counts=True
    )
    order = np.argsort(frequencies, kind="stable")
    return unique_ids[order], np.argsort(order)[inverse]


def _downcast_integers(integers: np.ndarray) -> np.ndarray:
    """Downcast to the smallest signed integer dtype that fits the values, often int8."""
    return integers.astype(np.min_scalar_type(-int(np.abs(integers).max()) - 1))
