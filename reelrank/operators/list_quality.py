"""Ranking metrics for top-N recommendations: precision, recall and NDCG on liked holdout items."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    get,
    inline,
    least,
    lit,
    log2,
    struct,
    when,
    zeroifnull,
)

from reelrank import defaults
from reelrank.functions.verdicts import is_liked
from reelrank.operators.evaluation import MODEL, POPULARITY, union_methods
from reelrank.operators.ordering import number_rows
from reelrank.operators.popularity import (
    item_popularity,
    popularity_order,
    popular_unseen,
)
from reelrank.operators.ratings import PAIR_KEYS, Split, distinct_users
from reelrank.operators.recommendations import top_n_per_user
from reelrank.workspace import materialize


def compute_ranking_metrics(
    recs: DataFrame, relevant: DataFrame, n: int = defaults.N_RECOMMENDATIONS
) -> DataFrame:
    """Compute mean precision, recall and NDCG at ``n`` for both methods.

    ``recs`` has (method, user_id, item_id, rec_rank) and ``relevant`` has distinct user-item pairs.
    Every user in ``relevant`` is included, scoring zero if a method recommended nothing relevant.
    """
    idcg_values = list(accumulate(1 / math.log2(position + 2) for position in range(n)))
    idcg = get(lit(idcg_values), least("n_relevant", lit(n)).cast("int") - 1)
    relevant_recs = recs.join(relevant, PAIR_KEYS, "left_semi")

    user_aggs = [count_if(col("method").isNull()).alias("n_relevant")]
    method_metrics = []
    for method in (MODEL, POPULARITY):
        gain = when(col("method") == method, 1 / log2(col("rec_rank") + 1))
        user_aggs.append(
            struct(count(gain).alias("n"), F.sum(gain).alias("gain")).alias(method)
        )
        method_metrics.append(
            struct(
                lit(method).alias("method"),
                count("*").alias("n_users"),
                avg(col(method).n / n).alias("mean_precision"),
                avg(col(method).n / col("n_relevant")).alias("mean_recall"),
                avg(zeroifnull(col(method).gain) / idcg).alias("mean_ndcg"),
            )
        )
    return (
        relevant.unionByName(relevant_recs, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*user_aggs)
        .agg(array(*method_metrics).alias("means"))
        .select(inline("means"))
        .filter(col("n_users") > 0)
    )


def evaluate_ranking(
    split: Split, recs: DataFrame, n: int = defaults.N_RECOMMENDATIONS
) -> DataFrame:
    """Run :func:`compute_ranking_metrics` on each method's top ``n`` unseen items.

    Only users in ``recs`` are evaluated. An item is relevant if the user first rated it in the
    holdout and liked it.
    """
    users = materialize(distinct_users(recs))
    liked = split.holdout.filter(is_liked(col("rating"))).select(
        *PAIR_KEYS, lit(False).alias("seen")
    )
    rated = split.train.select(*PAIR_KEYS, lit(True).alias("seen")).unionByName(liked)
    # One row per pair: ``seen`` is true if rated in train, false if only liked in holdout, else null.
    pairs = materialize(
        rated.unionByName(recs.select(*PAIR_KEYS, "score"), allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(bool_or("seen").alias("seen"), F.max("score").alias("score"))
        .join(users, "user_id", "left_semi")
    )
    ranking = number_rows(item_popularity(split.train), popularity_order(), "pop_rank")
    model_recs = top_n_per_user(
        pairs.filter("score IS NOT NULL AND seen IS NOT TRUE"), n
    )
    baseline_recs = popular_unseen(users, ranking, pairs.filter("seen"), n)
    return compute_ranking_metrics(
        union_methods(model_recs, baseline_recs),
        pairs.filter("NOT seen").select(*PAIR_KEYS),
        n,
    )
