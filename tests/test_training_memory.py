"""Tests that no fit or backtest task buffers a whole input split, hot key or all users' sums."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelrank.model import bundles, user_blocks, validation
from reelrank.model.als import TrainingSet
from reelrank.model.least_squares import Objective, preaggregate_pairs, aggregate_pairs
from reelrank.workspace import materialize
from tests.support.plans import (
    assert_no_grouping_before_single_shuffle,
    get_physical_plan,
    get_shuffle_bytes,
)
from tests.support.tables import collect_sorted_rows

N_ROWS = 120_000


@pytest.fixture(scope="module")
def ratings(spark):
    """Return November and December ratings, skewed so that one item has a third of the rows."""
    return materialize(
        spark.range(N_ROWS, numPartitions=8).selectExpr(
            "bigint(pmod(hash(id), 10000)) AS user_id",
            "int(1 + id % 5) AS rating",
            "add_months(date'2005-11-01', int(id % 2)) AS rated_on",
            "if(id % 3 = 0, 0L, pmod(hash(-id), 2000)) AS item_id",
        )
    )


def test_packing_shuffles_under_ten_bytes_per_rating(ratings, monkeypatch):
    monkeypatch.setattr(user_blocks, "checkpoint", lambda df: df)
    packed_df = user_blocks.pack_blocks(preaggregate_pairs(ratings), N_ROWS)
    blocks = user_blocks.read_blocks(packed_df.toArrow().to_batches())
    assert sum(block.by_user.counts.sum() for block in blocks) == N_ROWS
    assert 0 < get_shuffle_bytes(packed_df) < 10 * N_ROWS


def test_bundles_route_every_row_to_its_task_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(bundles, "_ROWS_PER_PORTION", 20)
    arrow_table = (
        spark.range(50)
        .selectExpr("nullif(id, 7) AS value", "int(id % 3) AS _task")
        .toArrow()
    )
    chunks = list(bundles._pack_bundles(arrow_table.combine_chunks().to_batches(10)))
    assert len(chunks) == 3
    for task in range(3):
        task_bundles = [
            chunk.filter(chunk["task"].to_numpy() == task) for chunk in chunks
        ]
        values = [
            value
            for batch in bundles._unpack_bundles(task_bundles)
            for value in batch["value"].to_pylist()
        ]
        assert values == arrow_table["value"].to_pylist()[task::3]


def test_backtest_uses_skew_join_for_hot_item_when_broadcast_is_disabled(
    ratings, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "200k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    plans = []

    def first_with_plan_capture(df):
        (row,) = df.collect()
        plans.append(get_physical_plan(df))
        return row

    monkeypatch.setattr(type(ratings), "first", first_with_plan_capture)
    (result,) = validation.monthly_backtest(ratings, [date(2005, 12, 1)]).collect()
    assert (result.n_train, result.n_test) == (N_ROWS // 2, N_ROWS // 2)
    assert re.search(r"SortMergeJoin\(skew=true\) \[item_id", plans[-1])


def test_pairs_are_aggregated_only_after_shuffle(ratings):
    pairs_df = aggregate_pairs(ratings)
    assert_no_grouping_before_single_shuffle(get_physical_plan(pairs_df))
    expected_df = ratings.groupBy("user_id", "item_id").agg(count("*"), F.sum("rating"))
    assert collect_sorted_rows(pairs_df) == collect_sorted_rows(expected_df)


def test_large_catalog_avoids_map_side_aggregation_of_user_sums(
    ratings, executed_plans
):
    TrainingSet(ratings, max_sums_bytes=0).start(Objective(rank=2)).iterate()
    user_plan, _ = (plan for plan in executed_plans if "Join" in plan)
    _, before_shuffle = user_plan.split("Exchange ", 1)
    assert "Join" in before_shuffle and "Aggregate" not in before_shuffle
