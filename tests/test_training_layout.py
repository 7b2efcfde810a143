"""Tests that each task packing ratings for training holds one block, regardless of input size."""

from collections import Counter
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from reelrank.model import user_blocks, validation
from reelrank.model.least_squares import preaggregate_pairs
from reelrank.operators.ratings import temporal_split
from reelrank.workspace import checkpoint, materialize
from tests.support.plans import (
    assert_no_grouping_before_single_shuffle,
    get_physical_plan,
)

BLOCK_SIZE = 1000


@pytest.fixture(scope="module")
def ratings(spark):
    """Return one rating per month from July to December for each of 1,000 users."""
    return materialize(
        spark.range(6000).selectExpr(
            "id div 6 AS user_id",
            "int(1 + id % 5) AS rating",
            f"add_months(date'{date(2005, 7, 1)}', int(id % 6)) AS rated_on",
            "id % 49 AS item_id",
        )
    )


@pytest.fixture
def packed_per_task(monkeypatch) -> list[int]:
    """Record how many user-item pairs each task packs into blocks during the test."""
    pair_counts = []

    def checkpoint_spy(blocks_df):
        checkpointed_df = checkpoint(blocks_df)
        pairs_per_task = Counter()
        arrow_table = checkpointed_df.withColumn("task", spark_partition_id()).toArrow()
        for task, block in zip(
            arrow_table["task"], user_blocks.read_blocks(arrow_table.to_batches())
        ):
            pairs_per_task[task.as_py()] += len(block.by_user.partners)
        pair_counts.extend(pairs_per_task.values())
        assert_no_grouping_before_single_shuffle(get_physical_plan(blocks_df))
        return checkpointed_df

    monkeypatch.setattr(user_blocks, "_RATINGS_PER_BLOCK", BLOCK_SIZE)
    monkeypatch.setattr(user_blocks, "checkpoint", checkpoint_spy)
    return pair_counts


def test_hot_pair_is_preaggregated_before_shuffle_and_merged_after(spark):
    ratings_df = spark.range(50_000, numPartitions=2).selectExpr(
        "1L user_id", "2L item_id", "3 rating"
    )
    pairs_df = preaggregate_pairs(ratings_df)
    assert 1 < pairs_df.count() < 10
    packed_table = user_blocks.pack_blocks(pairs_df, 50_000).toArrow()
    (block,) = user_blocks.read_blocks(packed_table.to_batches())
    assert (block.by_user.counts.tolist(), block.by_user.totals.tolist()) == (
        [50_000],
        [150_000],
    )


def test_duplicate_pairs_exceeding_block_size_are_aggregated_incrementally(monkeypatch):
    monkeypatch.setattr(user_blocks, "_RATINGS_PER_BLOCK", 2)
    columns = {"user_id": [1, 1], "item_id": [2, 3], "count": [1, 2], "total": [4, 5]}
    (block,) = user_blocks.read_blocks(
        user_blocks._aggregate_and_pack([pa.record_batch(columns)] * 8)
    )
    assert (block.by_user.counts.tolist(), block.by_user.totals.tolist()) == (
        [8, 16],
        [32, 40],
    )


def test_grid_search_packs_one_block_per_task(ratings, packed_per_task):
    validation.grid_search(temporal_split(ratings), [2], [0.1])
    assert sum(packed_per_task) == 5000
    assert max(packed_per_task) < 1.3 * BLOCK_SIZE


def test_backtest_packs_one_block_per_task_every_month(ratings, packed_per_task):
    validation.monthly_backtest(ratings, [date(2005, 11, 1), date(2005, 12, 1)])
    assert sum(packed_per_task) == 4000 + 5000
    assert max(packed_per_task) < 1.3 * BLOCK_SIZE
