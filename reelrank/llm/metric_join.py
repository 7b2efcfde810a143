"""Exact Jaccard similarity self-join using recursive Voronoi partitioning (based on Quickjoin).

Regions too large for one task are split around pivots by Spark, one level at a time; regions that
fit are split further within their task. When pivots cannot split a region effectively, as in a
large cluster of near-duplicates, it is divided into tiles of bounded size. Sets within half the
join distance of a pivot are linked without pairwise comparison, so a tight cluster has linear cost.

Pairs are never materialized as rows. Each task emits per-set link counts and a spanning forest.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from reelrank.llm import voronoi
from reelrank.llm.arrays import lists, counts_to_offsets
from reelrank.operators.ordering import top_per_group
from reelrank.sizing import broadcast_if_small
from reelrank.workspace import materialize

_MEMBER = (
    "region LONG, set_id LONG, copies LONG, guest ARRAY<LONG>, shingles ARRAY<LONG>"
)
_MEMBER_COLUMNS = ["region", "set_id", "copies", "guest", "shingles"]


@dataclass(frozen=True)
class BlockCapacity:
    """Approximate per-block limits on sets and shingles; whichever is reached first applies."""

    sets: int = 512
    shingles: int = 1_000_000

    def load(self) -> Column:
        """Return the fraction of a block's capacity used by one set."""
        return greatest(lit(1 / self.sets), size("shingles") / self.shingles)


def similarity_join_by_region(
    sets: DataFrame, percent: int, capacity: BlockCapacity = BlockCapacity()
) -> DataFrame:
    """Link similar non-empty ``sets`` (region, set_id, copies, guest, shingles) within each region.

    Returns rows of (set_id, root, n_links). Summing ``n_links`` for a set gives the total copies of
    all sets linked to it. The (set_id, root) edges have the same connected components as the links.
    """
    members = sets.select(*_MEMBER_COLUMNS)
    leaf_regions, clique_links = [], []
    while True:
        members = materialize(members)
        oversized = broadcast_if_small(
            members.groupBy("region")
            .agg(ceil(F.sum(capacity.load())).alias("n_blocks"))
            .filter(col("n_blocks") > 1)
        )
        leaf_regions.append(members.join(oversized, "region", "left_anti"))
        if oversized.isEmpty():
            break

        placed = materialize(_assign_cells(members.join(oversized, "region"), percent))
        split_decisions = broadcast_if_small(_evaluate_splits(placed, capacity))
        with_decisions = placed.join(split_decisions, "region")
        leaf_regions.append(_tiles(with_decisions.filter(~col("split"))))
        clique_links.append(_build_core_links(with_decisions.filter(~col("split"))))
        if split_decisions.filter("split").isEmpty():
            break
        members = _cells(with_decisions.filter("split"))

    def join_region(region: pa.Table) -> pa.Table:
        return _summarize_links(region, percent)

    joined = (
        reduce(DataFrame.unionByName, leaf_regions)
        .groupBy("region")
        .applyInArrow(join_region, "set_id BIGINT, root BIGINT, n_links BIGINT")
    )
    return reduce(DataFrame.unionByName, clique_links, joined)


def _assign_cells(members: DataFrame, percent: int) -> DataFrame:
    """Add ``home``, ``cells`` and ``core``, replicating each region's pivots to all its blocks."""
    order = [xxhash64("region", "set_id"), "set_id"]
    block_ids = explode(sequence(lit(0), col("n_blocks") - 1))
    pivots = top_per_group(members, ["region"], order, voronoi.N_PIVOTS, "pivot")
    blocks = members.withColumn("block", pmod(xxhash64("set_id"), "n_blocks"))

    def assign_block_cells(block: pa.Table) -> pa.Table:
        block = block.sort_by("pivot")
        n_pivots = len(block) - block["pivot"].null_count
        sets = voronoi.Sets.of(block["shingles"])
        placement = voronoi.place(sets, np.arange(len(block)), n_pivots, percent)
        cells = lists(
            counts_to_offsets(placement.cells.sum(axis=1)),
            np.nonzero(placement.cells)[1],
        )
        is_core = _core_mask(block["guest"].to_pylist(), placement.close)
        columns = {name: block[name] for name in _MEMBER_COLUMNS}
        return pa.table(
            {**columns, "home": placement.home, "cells": cells, "core": is_core}
        )[n_pivots:]

    return (
        pivots.withColumn("block", block_ids)
        .unionByName(blocks, allowMissingColumns=True)
        .groupBy("region", "block")
        .applyInArrow(
            assign_block_cells,
            f"{_MEMBER}, home BIGINT, cells ARRAY<BIGINT>, core BOOLEAN",
        )
    )


def _core_mask(guest_tags: list[list[int]], close: np.ndarray) -> np.ndarray:
    """Return a mask of the core sets, which need not be compared with each other.

    If the first pivot is a guest (a replica from another cell), the core is the sets that share its
    first guest tag. Otherwise it is the non-guest sets close to that pivot.
    """
    if guest_tags[0]:
        return np.array([guest_tags[0][0] in tags for tags in guest_tags])
    return close & np.array([not tags for tags in guest_tags])


def _evaluate_splits(placed: DataFrame, capacity: BlockCapacity) -> DataFrame:
    """Decide whether to ``split`` each region; compute core and non-core (rim) sizes for tiling."""
    comparisons = (
        placed.select("region", explode("cells").alias("cell"))
        .groupBy("region", "cell")
        .count()
        .groupBy("region")
        .agg(F.sum(F.pow("count", 2)).alias("after"))
    )
    is_core = col("core")
    sizes = placed.groupBy("region").agg(
        F.pow(count("*"), 2).alias("before"),
        ceil(F.sum(when(is_core, capacity.load()).otherwise(0))).alias("core_blocks"),
        ceil(F.sum(when(~is_core, capacity.load()).otherwise(0))).alias("rim_blocks"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("set_id"))).alias("core_root"),
    )
    should_split = col("after") <= voronoi.MAX_SPLIT_COST_RATIO * col("before")
    return sizes.join(comparisons, "region").withColumn("split", should_split)


def _cells(placed: DataFrame) -> DataFrame:
    guest_tag = when(col("cell") != col("home"), xxhash64("region"))
    return _assign_subregion(
        placed.withColumn("cell", explode("cells")), ["cell"], guest_tag
    )


def _tiles(placed: DataFrame) -> DataFrame:
    """Create a subregion for each pair of blocks, skipping pairs of two core blocks."""
    is_core = col("core")
    rim_blocks = col("rim_blocks")
    set_hash = xxhash64("set_id")
    block_id = when(is_core, rim_blocks + pmod(set_hash, "core_blocks")).otherwise(
        pmod(set_hash, rim_blocks)
    )
    n_partners = rim_blocks + when(is_core, 0).otherwise(col("core_blocks"))
    paired = placed.filter(n_partners > 0).select(
        "*",
        block_id.alias("own"),
        explode(sequence(lit(0), n_partners - 1)).alias("partner"),
    )
    block_tag = when(col("own") != col("partner"), xxhash64("region", "own"))
    return _assign_subregion(
        paired, [least("own", "partner"), greatest("own", "partner")], block_tag
    )


def _assign_subregion(
    members: DataFrame, keys: list[Column | str], guest_tag: Column
) -> DataFrame:
    """Assign members to subregions by ``keys``, appending ``guest_tag`` unless it is null."""
    guest_tags = array_compact(array_append("guest", guest_tag))
    reassigned = members.withColumns(
        {"region": xxhash64("region", *keys), "guest": guest_tags}
    )
    return reassigned.select(*_MEMBER_COLUMNS)


def _build_core_links(placed: DataFrame) -> DataFrame:
    n_links = col("core_copies") - col("copies")
    return placed.filter(col("core") & (size("guest") == 0)).select(
        "set_id", col("core_root").alias("root"), n_links.alias("n_links")
    )


def _summarize_links(region: pa.Table, percent: int) -> pa.Table:
    ids = region["set_id"].to_numpy()
    copies = region["copies"].to_numpy()
    sets = voronoi.Sets.of(region["shingles"])
    guest_tags = voronoi.Sets.of(region["guest"])
    left, right = np.concatenate(list(voronoi.links(sets, guest_tags, percent)), axis=1)
    n_links = np.zeros_like(copies)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])
    roots = ids[voronoi.find_component_roots(len(ids), left, right)]
    has_links = n_links > 0
    return pa.table(
        {
            "set_id": ids[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }
    )
