"""Single-pass approximate aggregations with bounded error that avoid large shuffles."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
)

from reelrank.workspace import materialize

# Merge per-partition sketches in this many groups so that no single task receives them all.
_MERGE_GROUPS = 256

# Error factor of the frequent-items sketch: an item's count is off by at most
# factor * rows / counters. The same bound applies to the count of any item the sketch omits.
_FREQUENT_ITEMS_ERROR = 7


def estimate_audience_sizes(ratings: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Count ratings and estimate distinct users per item (scope 'item') and overall (scope 'all').

    The default HyperLogLog size gives a standard error of 0.8%. Each sketch is unioned with itself
    before estimation to force the estimator that is independent of row order.
    """
    item_sketches = ratings.groupBy("item_id").agg(
        count("*").alias("n_ratings"),
        hll_sketch_agg("user_id", log2_registers).alias("users"),
    )
    return (
        item_sketches.rollup("item_id")
        .agg(
            when(grouping("item_id") == 1, "all").otherwise("item").alias("scope"),
            F.sum("n_ratings").alias("n_ratings"),
            hll_union_agg("users").alias("users"),
        )
        .withColumn("approx_users", hll_sketch_estimate(hll_union("users", "users")))
        .select("scope", "item_id", "n_ratings", "approx_users")
    )


def find_heavy_hitters(
    ratings: DataFrame, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Return all items with at least ``share`` of the rows and none below ``share - error``.

    ``approx_ratings`` is within ``error * n_total`` of the true count. The sketch size depends
    only on ``error``, not on item cardinality.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    n_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (error / 2))
    partial_counts = materialize(
        ratings.groupBy(
            pmod(spark_partition_id(), lit(_MERGE_GROUPS)).alias("group")
        ).agg(
            expr(f"approx_top_k(item_id, {n_counters}, {n_counters})").alias(
                "frequent"
            ),
            count("*").alias("n_rows"),
        )
    )
    return (
        partial_counts.select(inline("frequent"))
        .groupBy(col("item").alias("item_id"))
        .agg(F.sum("count").alias("approx_ratings"))
        .withColumn("n_total", partial_counts.agg(F.sum("n_rows")).scalar())
        .filter(col("approx_ratings") >= (share - error / 2) * col("n_total"))
    )


def good_pct_quantiles(
    scores: DataFrame,
    percentiles: Sequence[int] = (5, 10, 25, 50, 75, 95),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate good_pct percentiles per method, with relative rank error up to ``1 / accuracy``."""
    quantiles = percentile_approx("good_pct", [p / 100 for p in percentiles], accuracy)
    return (
        scores.groupBy("method")
        .agg(count("*").alias("n_users"), quantiles.alias("approx_good_pct"))
        .withColumn("percentile", lit(list(percentiles)))
        .select(
            "method", "n_users", inline(arrays_zip("percentile", "approx_good_pct"))
        )
        .select("method", "percentile", "n_users", "approx_good_pct")
    )
