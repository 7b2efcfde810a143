"""Connected components of the bipartite user-item rating graph.

Factors in different components are fitted independently, so cross-component scores are meaningless.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, zeroifnull

from reelrank.workspace import materialize


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return each connected component's lowest item id and its user, item and rating counts.

    Each user is replaced by edges from their rated items to the one with the lowest id. The result
    is an item-only graph with at most one edge per rated pair, and usually far fewer.
    """
    pairs = materialize(ratings.groupBy("user_id", "item_id").count())
    users = materialize(
        pairs.groupBy("user_id").agg(
            F.min("item_id").alias("low"), F.sum("count").alias("n")
        )
    )
    edges = pairs.join(users, "user_id").select(col("item_id").alias("high"), "low")
    roots = find_component_roots(edges)

    min_item_counts = users.groupBy("low").agg(
        count("*").alias("n_users"), F.sum("n").alias("n")
    )
    component_sizes = (
        _relabel(min_item_counts, "low", roots)
        .groupBy(col("low").alias("root"))
        .agg(F.sum("n_users").alias("n_users"), F.sum("n").alias("n_ratings"))
    )
    return component_sizes.join(roots.groupBy("root").count(), "root", "left").select(
        col("root").alias("first_item"),
        "n_users",
        (zeroifnull("count") + 1).alias("n_items"),
        "n_ratings",
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node in ``edges`` (high, low).

    A component's root is its lowest node. Each pass links nodes to their lowest neighbour and
    contracts the resulting trees. This at least halves the remaining nodes every two passes,
    regardless of the graph's diameter.
    """
    edges = _drop_self_loops(edges)
    roots = _compress_paths(_link_to_min_neighbour(edges))
    while True:
        edges = _drop_self_loops(_relabel(_relabel(edges, "high", roots), "low", roots))
        if edges.isEmpty():
            return roots
        roots = _compress_paths(roots.unionByName(_link_to_min_neighbour(edges)))


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = greatest("high", "low").alias("high"), least("high", "low").alias("low")
    return materialize(
        edges.filter(col("high") != col("low")).select(*endpoints).distinct()
    )


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("high").alias("node")).agg(F.min("low").alias("root"))


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Map every node to its root by pointer jumping. Each iteration cuts tree depth to a third."""
    forest = materialize(forest)
    while True:
        first_hop = _relabel(forest, "root", forest).withColumn("before", col("root"))
        second_hop = materialize(_relabel(first_hop, "root", forest))
        forest = second_hop.select("node", "root")
        if second_hop.filter(col("root") != col("before")).isEmpty():
            return forest


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
