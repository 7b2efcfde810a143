"""Tests that compare sketch estimates and samples with exact results."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from reelrank.operators import sketches
from reelrank.operators.ratings import sample_users
from reelrank.plans import evaluation, evaluation_sql, ratings
from reelrank.plans.common_sql import RATED
from reelrank.plans.inputs import complete_ratings
from tests.support.brute_force import load_split_rows
from tests.support.tables import on, collect_sorted_rows, run_sql


@on("medium", "awkward", "empty")
def test_audience_estimates_are_within_five_percent(spark, folder):
    exact_sql = f"""WITH {RATED} SELECT item_id, count(*), count(DISTINCT user_id) FROM rated
                GROUP BY ROLLUP (item_id) HAVING count(*) > 0"""
    expected = {item: counts for item, *counts in run_sql(folder, exact_sql)[1]}
    rows = collect_sorted_rows(ratings.approx_item_audience(spark, folder))
    assert len(rows) == len(expected)
    for scope, item, n_ratings, estimate in rows:
        n_rows, n_users = expected.pop(item)
        assert (scope, n_ratings) == ("all" if item is None else "item", n_rows)
        assert estimate >= 1 and abs(estimate - n_users) <= max(2, 0.05 * n_users)


def test_audience_estimates_ignore_duplicates_and_row_order(spark, medium):
    ratings_df = complete_ratings(spark, medium)
    first, second = (
        collect_sorted_rows(sketches.estimate_audience_sizes(df).drop("n_ratings"))
        for df in (ratings_df, ratings_df.union(ratings_df).repartition(7))
    )
    assert first == second


def assert_heavy_hitters(rows, counts):
    total = sum(counts.values())
    assert {item for item, n in counts.items() if n >= 0.001 * total} <= {
        row[0] for row in rows
    }
    for item, estimate, n_total in rows:
        assert counts[item] >= 0.0008 * total
        assert abs(estimate - counts[item]) <= 0.0002 * total
        assert n_total == total


@on("medium", "awkward", "empty")
def test_finds_heavy_hitters_in_training_ratings(spark, folder):
    counts = Counter(item for _, item, _ in load_split_rows(folder, "train"))
    assert_heavy_hitters(
        collect_sorted_rows(ratings.approx_most_popular(spark, folder)), counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    near_threshold_item = floor(sqrt(col("id") / 4))
    item = when(col("id") % 4 == 0, near_threshold_item).otherwise(-col("id"))
    df = spark.range(1_000_000, numPartitions=3).select(item.alias("item_id"))
    heavy_hitters = collect_sorted_rows(sketches.find_heavy_hitters(df))
    assert heavy_hitters
    assert_heavy_hitters(heavy_hitters, Counter(df.toArrow()["item_id"].to_pylist()))


@on("medium", "awkward", "empty")
def test_approx_quantiles_are_within_rank_error(spark, folder):
    scores = run_sql(folder, evaluation_sql.USER_GOOD_PCT)[1]
    rows = collect_sorted_rows(evaluation.approx_good_pct_quantiles(spark, folder))
    methods = sorted({row[0] for row in scores})
    assert [row[:2] for row in rows] == [
        (m, p) for m in methods for p in (5, 10, 25, 50, 75, 95)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[3]))
    for method, percentile, n_users, value in rows:
        sorted_scores = np.sort([row[4] for row in scores if row[0] == method])
        ranks = np.flatnonzero(sorted_scores == value) + 1
        assert n_users == len(sorted_scores)
        assert np.abs(ranks - n_users * percentile / 100).min() <= 0.001 * n_users + 1


@on("medium", "awkward", "empty")
def test_demo_sample_is_deterministic_tenth_of_users_with_full_histories(spark, folder):
    all_ratings = run_sql(folder, f"WITH {RATED} SELECT * FROM rated")[1]
    sample = collect_sorted_rows(ratings.demo_sample_ratings(spark, folder))
    sampled_users = {row[0] for row in sample}
    n_users = len({row[0] for row in all_ratings})
    assert sample == sorted(row for row in all_ratings if row[0] in sampled_users)
    assert abs(len(sampled_users) - 0.1 * n_users) <= 1.5 * math.sqrt(n_users) + 1
    assert (
        collect_sorted_rows(
            sample_users(complete_ratings(spark, folder).repartition(5), 0.1)
        )
        == sample
    )


@pytest.mark.parametrize("step", [1, 10, 2**32])
def test_sampling_is_not_biased_by_id_pattern(spark, step):
    users = spark.range(0, 40_000 * step, step).toDF("user_id")
    assert abs(sample_users(users, 0.1).count() - 4000) < 300
