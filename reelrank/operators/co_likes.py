"""Item-to-item collaborative filtering based on how many users like both items.

The co-occurrence counts are the product L^T L of the user-item like matrix, computed tile by tile.
Items are indexed and split into bands. Each user's likes are shuffled as one short array per band,
a *basket*, and each task accumulates baskets into the counts for a pair of bands. Item pairs are
never exploded into rows, heavy users are spread across tiles, and salting handles hot item skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, desc, floor, pmod, xxhash64

from reelrank import defaults
from reelrank.functions.verdicts import is_liked
from reelrank.operators.ordering import number_rows, top_per_group
from reelrank.operators.ratings import PAIR_KEYS, distinct_items
from reelrank.sizing import RowsPerTask, never_broadcast
from reelrank.workspace import materialize

_PAIRS_PER_STEP = 1 << 20
_BASKETS_PER_SALT = RowsPerTask(fewest=15_000, most=4_000_000)

_TILE = ("band", "other_band")
_PARTIAL_TILE = (
    "band BIGINT, other_band BIGINT, cells ARRAY<BIGINT>, counts ARRAY<BIGINT>"
)


def co_liked_items(
    ratings: DataFrame, n: int = defaults.N_RECOMMENDATIONS, band_width: int = 2048
) -> DataFrame:
    """Return each item's top ``n`` neighbours by co-like count. Ties go to the lower id."""
    likes = ratings.filter(is_liked(col("rating"))).select(*PAIR_KEYS)
    numbered = number_rows(distinct_items(likes), ["item_id"], "number")
    item_index = numbered.select("item_id", (col("number") - 1).alias("number"))
    baskets = materialize(
        likes.join(item_index, "item_id")
        .groupBy("user_id", floor(col("number") / band_width).alias("band"))
        .agg(collect_set((col("number") % band_width).cast("int")).alias("slots"))
    )
    n_bands = max(1, math.ceil(item_index.count() / band_width))
    n_salts = _BASKETS_PER_SALT.tasks_for(
        ratings.sparkSession, baskets.count(), n_jobs=n_bands
    )

    other_baskets = baskets.toDF("user_id", "other_band", "other_slots")
    salt = pmod(xxhash64("user_id"), n_salts)
    candidates = (
        baskets.join(never_broadcast(other_baskets), "user_id")
        .filter(col("band") <= col("other_band"))
        .select(*_TILE, salt.alias("salt"), "slots", "other_slots")
        .repartition(n_salts * n_bands, *_TILE, "salt")
        .groupBy(*_TILE, "salt")
        .applyInArrow(_make_tile_counter(band_width), _PARTIAL_TILE)
        .groupBy(*_TILE)
        .applyInArrow(
            _make_tile_ranker(band_width, n),
            "number BIGINT, neighbour BIGINT, n_both BIGINT",
        )
    )
    return (
        top_per_group(
            candidates, ["number"], [desc("n_both"), "neighbour"], n, "neighbour_rank"
        )
        .join(item_index, "number")
        .join(item_index.toDF("neighbour_id", "neighbour"), "neighbour")
        .select("item_id", "neighbour_rank", "neighbour_id", "n_both")
    )


def _make_tile_counter(width: int) -> Callable:
    """Build a function that streams a group's baskets into one row of nonzero cells and counts."""

    def count_tile(
        key: tuple, baskets: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        cell_batches = (
            cells
            for batch in baskets
            for cells in _iter_cooccurrence_cells(batch, width)
        )
        sums = _sum_cell_counts(
            ((cells, np.ones_like(cells)) for cells in cell_batches), width
        )
        arrays = (pa.ListArray.from_arrays([0, len(column)], column) for column in sums)
        yield pa.record_batch(
            [[key[0]], [key[1]], *arrays], names=[*_TILE, "cells", "counts"]
        )

    return count_tile


def _make_tile_ranker(width: int, n: int) -> Callable:
    """Build a function that merges partial tiles and keeps the top ``n`` per item in both bands."""

    def rank_tile(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            [batch[x].flatten().to_numpy() for x in ("cells", "counts")]
            for batch in batches
        )
        cells, counts = _sum_cell_counts(partials, width)
        band, other_band = (scalar.as_py() for scalar in key)
        items = band * width + cells // width
        neighbours = other_band * width + cells % width
        off_diag = items != neighbours
        yield _top_n_neighbours(
            items[off_diag], neighbours[off_diag], counts[off_diag], n
        )
        if band != other_band:
            yield _top_n_neighbours(neighbours, items, counts, n)

    return rank_tile


def _iter_cooccurrence_cells(
    baskets: pa.RecordBatch, width: int
) -> Iterator[np.ndarray]:
    """Yield batches of flat cell indices for each user's cross product of slots and other_slots."""
    left = baskets["slots"]
    right = baskets["other_slots"]
    left_sizes = left.value_lengths().to_numpy()
    right_sizes = right.value_lengths().to_numpy()
    rows = left.flatten().to_numpy().astype(np.int64) * width
    columns = right.flatten().to_numpy()
    pair_counts = np.repeat(right_sizes, left_sizes)
    offsets = np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)

    split_points = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_PER_STEP)) + 1
    )
    for row_idx in np.split(np.arange(len(rows)), split_points):
        sizes = pair_counts[row_idx]
        col_idx = np.arange(sizes.sum()) + np.repeat(
            offsets[row_idx] + sizes - sizes.cumsum(), sizes
        )
        yield np.repeat(rows[row_idx], sizes) + columns[col_idx]


def _sum_cell_counts(
    batches: Iterator[Sequence[np.ndarray]], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum (cells, counts) batches per cell, by sorting for small inputs or else in a dense tile."""
    buffered, n_entries = [], 0
    for batch in batches:
        buffered.append(batch)
        n_entries += len(batch[0])
        if n_entries > width * width // 16:
            tile = np.zeros(width * width, dtype=np.int64)
            for cells, counts in chain(buffered, batches):
                np.add.at(tile, cells, counts)
            cells = np.flatnonzero(tile)
            return cells, tile[cells]
    all_cells, counts = map(np.concatenate, zip(*buffered))
    cells, inverse = np.unique(all_cells, return_inverse=True)
    return cells, np.bincount(inverse, counts).astype(np.int64)


def _top_n_neighbours(
    items: np.ndarray, neighbours: np.ndarray, counts: np.ndarray, n: int
) -> pa.RecordBatch:
    """Return each item's top ``n`` neighbours by count, breaking ties by input order."""
    order = np.lexsort((-counts, items))
    sorted_items = items[order]
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(sorted_items, sorted_items) < n
    ]
    columns = [items[top_idx], neighbours[top_idx], counts[top_idx]]
    return pa.record_batch(columns, names=["number", "neighbour", "n_both"])
