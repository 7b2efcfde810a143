"""Physical plan tests for predicate pushdown, shuffles and skew handling."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from reelrank.model.factors import FactorModel
from reelrank.model.least_squares import Objective, fold_in, aggregate_pairs
from reelrank.model.user_blocks import pack_blocks, read_blocks
from reelrank.operators.catalog import lookup_item_ids, lookup_labels
from reelrank.operators.components import rating_components
from reelrank.operators.evaluation import join_holdout_recs
from reelrank.operators.search import MAX_INDEX_BYTES, match_terms
from reelrank.plans import evaluation, ratings, serving
from reelrank.sizing import broadcast_if_small, make_id_filter
from reelrank.workspace import materialize, summary_frame
from tests.support.plans import get_physical_plan
from tests.support.tables import collect_sorted_rows

N_ROWS = 240_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return ratings in which a single (user, item) pair accounts for a third of the rows."""
    return materialize(
        spark.range(N_ROWS, numPartitions=8).selectExpr(
            "if(id % 3 = 0, 0, pmod(hash(id), 20000)) AS user_id",
            "if(id % 3 = 0, 0, pmod(hash(-id), 2000)) AS item_id",
            "hash(id, 1) AS rating",
            "string(item_id) AS label",
        )
    )


@pytest.fixture(scope="module")
def lookup(spark):
    columns = [
        "id AS user_id",
        "id AS item_id",
        "string(id) AS label",
        "id / 7 AS score",
    ]
    return materialize(
        spark.range(20_000).selectExpr(*columns, "array(score) AS features")
    )


JOINS = {
    "labels": lambda df, lookup_df: lookup_labels(df.drop("label"), lookup_df),
    "items": lambda df, lookup_df: lookup_item_ids(df.drop("item_id"), lookup_df),
    "recs": lambda df, lookup_df: join_holdout_recs(df, lookup_df.drop("label")),
    "vectors": lambda df, lookup_df: FactorModel(lookup_df, lookup_df, 1).predict(df),
    "half_iteration": lambda df, lookup_df: fold_in(df, lookup_df, Objective(rank=1)),
}


@pytest.mark.parametrize("name", JOINS)
def test_skew_join_splits_hot_key_when_broadcast_is_disabled(
    skewed, lookup, configure, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        }
    )
    joined_df = JOINS[name](skewed, lookup)
    digest_df = joined_df.agg(F.max(F.hash(*joined_df.columns)))
    digest_df.collect()
    assert "skew=true" in get_physical_plan(digest_df)


def test_training_blocks_stay_balanced_with_hot_key(skewed):
    batches = pack_blocks(aggregate_pairs(skewed), N_ROWS).toArrow().to_batches()
    blocks = [block.by_user for block in read_blocks(batches)]
    sizes = [len(user_ratings.partners) for user_ratings in blocks]
    assert len(sizes) > 1 and max(sizes) < 1.1 * min(sizes)
    assert sum(user_ratings.counts.sum() for user_ratings in blocks) == N_ROWS


def test_rating_components_aggregates_pairs_before_joining(
    skewed, executed_plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    assert sum(row.n_ratings for row in rating_components(skewed).collect()) == N_ROWS
    pairs_plan, *later_plans = executed_plans
    assert re.search(
        r"keys=\[user_id#\d+, item_id#\d+\], functions=\[partial_count", pairs_plan
    )
    assert "Join" not in pairs_plan
    raw_table = re.search(r"table-\w+", pairs_plan)[0]
    assert not any(raw_table in plan for plan in later_plans)


@pytest.mark.parametrize("max_index_bytes", [MAX_INDEX_BYTES, 0])
def test_hot_ngram_matches_are_spread_across_partitions(
    spark, configure, max_index_bytes
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    title = "the very long and very common title"
    terms = [title[:length] for length in range(8, len(title))] + [f"{title} 1999"]
    options_df = spark.range(3000).selectExpr(
        "id AS item_id", f"concat('{title} ', id) AS label"
    )
    terms_df = summary_frame(spark, [(term,) for term in terms], "term STRING")
    matches_df = match_terms(terms_df, options_df, max_index_bytes)
    actual = collect_sorted_rows(
        matches_df.select("term", "item_id", spark_partition_id())
    )

    expected = [
        (term, n) for term in terms for n in range(3000) if term in f"{title} {n}"
    ]
    assert [row[:2] for row in actual] == expected
    assert max(Counter(row[2] for row in actual).values()) < 0.4 * len(actual)


@pytest.mark.parametrize(
    ("n_ids", "shown"),
    [(0, "Scan"), (3, " IN "), (5, "BroadcastHashJoin"), (9, "SortMergeJoin")],
)
def test_id_filter_selects_strategy_by_id_count(spark, monkeypatch, n_ids, shown):
    monkeypatch.setattr("reelrank.sizing._MOST_LISTED_IDS", 3)
    monkeypatch.setattr("reelrank.sizing._MOST_BROADCAST_IDS", 5)
    filtered_df = make_id_filter(spark.range(n_ids), "id")(spark.range(-5, 100))
    assert shown in get_physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df) == [(row_id,) for row_id in range(n_ids)]


@pytest.mark.parametrize(
    ("most_rows", "join"), [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_row_limit(spark, most_rows, join):
    right_df = broadcast_if_small(spark.range(100), most_rows)
    assert join in get_physical_plan(spark.range(1000).join(right_df, "id"))


def get_shuffle_keys(df) -> list[str]:
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", get_physical_plan(df))
    return sorted(re.sub(r"#\d+L?", "", key) for key in keys)


def test_date_cutoff_is_pushed_down_to_scan(spark, small, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    assert "GreaterThan(rated_on,2005-06-30)" in get_physical_plan(
        ratings.recent_ratings(spark, small)
    )


def test_popularity_baseline_shuffles_only_counts(spark, small):
    assert get_shuffle_keys(evaluation.holdout_popular_hits(spark, small)) == [
        "item_id"
    ]


def test_counting_duplicates_adds_no_shuffle_to_recs_join(spark, small):
    expected = ["item_id", "method, user_id", "user_id, item_id", "user_id, item_id"]
    assert get_shuffle_keys(evaluation.user_good_pct(spark, small)) == expected


def test_excluding_seen_items_shuffles_each_side_once(spark, small):
    expected = ["user_id", "user_id, item_id", "user_id, item_id"]
    assert get_shuffle_keys(serving.top_ten_served(spark, small)) == expected


def test_window_group_limit_is_applied_before_shuffle(spark, small):
    plan = get_physical_plan(serving.top_ten_served(spark, small))
    assert re.search(r"WindowGroupLimit .*, 10, Partial", plan)
