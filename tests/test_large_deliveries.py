"""Tests that merging into a large stored table keeps the row count per task bounded."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from reelrank.jobs import deliveries
from reelrank.operators.ratings import merge_ratings
from reelrank.plans import ingest, ingest_sql
from reelrank.plans.inputs import complete_ratings
from reelrank.sizing import RowsPerTask
from reelrank.sources import stored
from reelrank.sources.tables import SCHEMAS
from reelrank.workspace import summary_frame
from tests.support.plans import (
    assert_no_grouping_before_single_shuffle,
    get_physical_plan,
)
from tests.support.tables import assert_rows_equal, on, collect_sorted_rows, run_sql


@pytest.fixture
def low_limits(monkeypatch):
    """Lower the size thresholds so a few thousand stored rows and any delivery count as large."""
    for module in (stored, deliveries):
        monkeypatch.setattr(module, "MERGED_PER_TASK", RowsPerTask(500, 500))
    monkeypatch.setattr(stored, "_MOST_BROADCAST_KEYS", 0)


def test_initial_snapshot_is_merged_and_sorted_in_bounded_partitions(
    spark, small, tmp_path, low_limits, executed_plans
):
    table = deliveries.open_ratings(str(tmp_path), complete_ratings(spark, small))
    assert_no_grouping_before_single_shuffle(executed_plans[-1])
    rows_per_file_df = table.read().groupBy(input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 1000


@on("small", "awkward")
def test_large_delivery_upsert_sizes_partitions_by_row_count(
    spark, folder, low_limits, executed_plans, configure
):
    configure({"spark.sql.shuffle.partitions": 1})
    merged_df = ingest.upsert_rating_delivery(spark, folder)
    plans = "".join([*executed_plans, get_physical_plan(merged_df)])
    partition_counts = re.findall(r"Exchange \w+partitioning\(.*?, (\d+)\)", plans)
    assert (
        len(partition_counts) == plans.count("Exchange ")
        and min(map(int, partition_counts)) > 1
    ), plans
    assert_rows_equal(merged_df, run_sql(folder, ingest_sql.UPSERT_RATING_DELIVERY)[1])


def test_merge_resolves_conflicts_with_extreme_ratings_and_dates(spark):
    low = -(2**31)
    high = 2**31 - 1
    old = date(1901, 1, 1)
    new = date(9999, 12, 31)
    existing = [(1, high, old, 0), (2, low, new, 0), (3, -1, old, 0), (3, low, old, 0)]
    incoming = [(1, low, old, 0), (2, high, old, 0), (4, high, new, 0), (4, 0, new, 0)]
    input_dfs = (
        summary_frame(spark, rows, SCHEMAS["ratings"]) for rows in (existing, incoming)
    )
    assert collect_sorted_rows(merge_ratings(*input_dfs)) == [
        (1, 0, low, old, "updated"),
        (2, 0, low, new, "kept"),
        (3, 0, -1, old, "kept"),
        (4, 0, high, new, "inserted"),
    ]
