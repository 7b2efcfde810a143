"""Item popularity by rating count, used as the baseline for model evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    asc,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reelrank import defaults
from reelrank.operators.ordering import number_rows, top_per_group
from reelrank.workspace import materialize

# Each user's rated items are grouped into pages of this many consecutive popularity ranks.
_PAGE_SIZE = 128


def popularity_order() -> list[Column]:
    return [desc("n_ratings"), asc("item_id")]


def item_popularity(ratings: DataFrame) -> DataFrame:
    """Count the ratings per item, including duplicates and regardless of rating value."""
    return ratings.groupBy("item_id").agg(count("*").alias("n_ratings"))


def most_popular(ratings: DataFrame, n: int = defaults.N_EVALUATED) -> DataFrame:
    """Return the ``n`` most-rated items (pop_rank, item_id, n_ratings). Ties go to the lower id."""
    return _head(item_popularity(ratings), n)


def least_popular(ratings: DataFrame, one_in: int = 10) -> DataFrame:
    """Return the least-rated ``1 / one_in`` of rated items (rounded down), ranked by tail_rank."""
    return _select_tail_items(item_popularity(ratings), one_in)


def _head(counts: DataFrame, n: int) -> DataFrame:
    entry = struct((-col("n_ratings")).alias("fewer"), "item_id", "n_ratings")
    return (
        counts.orderBy(*popularity_order())
        .limit(n)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(posexplode("entries"))
        .select((col("pos") + 1).alias("pop_rank"), "col.item_id", "col.n_ratings")
    )


def _select_tail_items(counts: DataFrame, one_in: int) -> DataFrame:
    ranked = number_rows(counts, ["n_ratings", "item_id"], "tail_rank")
    tail = ranked.filter(col("tail_rank") <= ranked.count() // one_in)
    return tail.select("tail_rank", "item_id", "n_ratings")


def popular_unseen(
    users: DataFrame,
    ranking: DataFrame,
    seen: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top ``n`` items of ``ranking`` for each user, excluding their ``seen`` items.

    ``ranking`` has item_id and a consecutive 1-based ``pop_rank``, and may be of any size. To avoid
    a cross join with users, ranks are paginated: a user's next page is read only if the current one
    has fewer than ``n`` unseen ranks, so the cost scales with the number of ratings.
    """
    if n > _PAGE_SIZE:
        raise ValueError(f"at most {_PAGE_SIZE} items can be listed per user")
    ranking = materialize(ranking)
    # Rank 0 is a sentinel that no item has. Marking it as seen gives each of ``users`` a first page.
    pages = (
        seen.join(ranking, "item_id")
        .select("user_id", "pop_rank")
        .unionByName(users.select("user_id", lit(0).cast("bigint").alias("pop_rank")))
        .groupBy("user_id", floor(col("pop_rank") / _PAGE_SIZE).alias("page"))
        .agg(collect_set("pop_rank").alias("taken"))
    )
    start_rank = col("page") * _PAGE_SIZE
    end_rank = start_rank + least(size("taken") + n, lit(_PAGE_SIZE)) - 1
    unseen_ranks = F.slice(array_except(sequence(start_rank, end_rank), "taken"), 1, n)
    is_first_page = array_contains("taken", 0)

    if ranking.count() < _PAGE_SIZE:
        candidates = pages.filter(is_first_page).select(
            "user_id", posexplode(unseen_ranks)
        )
        top_n = candidates.selectExpr(
            "user_id", "col AS pop_rank", "pos + 1 AS rec_rank"
        )
    else:
        pages = materialize(pages)
        needs_next_page = size("taken") > _PAGE_SIZE - n
        first_pages = pages.filter(is_first_page)
        users_to_backfill = first_pages.filter(needs_next_page).select("user_id")
        later_pages = pages.filter(col("page") > 0).join(
            users_to_backfill, "user_id", "left_semi"
        )
        pages = first_pages.unionByName(later_pages)
        unseen_pages = (
            pages.filter(needs_next_page)
            .select("user_id", (col("page") + 1).alias("page"), array().alias("taken"))
            .join(later_pages, ["user_id", "page"], "left_anti")
        )
        candidates = pages.unionByName(unseen_pages).select(
            "user_id", explode(unseen_ranks).alias("pop_rank")
        )
        top_n = top_per_group(candidates, ["user_id"], ["pop_rank"], n, "rec_rank")
    return top_n.join(ranking, "pop_rank").drop("pop_rank")


def tier_exposure(
    ratings: DataFrame, recs: DataFrame, n_head: int = defaults.N_EVALUATED
) -> DataFrame:
    """Summarize ratings and recommendations by tier: 'head', 'middle', 'tail' and 'unrated'."""
    counts = materialize(item_popularity(ratings))
    rec_counts = recs.groupBy("item_id").agg(count("*").alias("n_recs"))
    tier = (
        when(col("n_ratings").isNull(), "unrated")
        .when(col("pop_rank").isNotNull(), "head")
        .when(col("tail_rank").isNotNull(), "tail")
        .otherwise("middle")
    )
    tier_stats = (
        counts.join(rec_counts, "item_id", "full")
        .join(_head(counts, n_head).drop("n_ratings"), "item_id", "left")
        .join(
            _select_tail_items(counts, one_in=10).drop("n_ratings"), "item_id", "left"
        )
        .groupBy(tier.alias("tier"))
        .agg(
            count("*").alias("n_items"),
            zeroifnull(F.sum("n_ratings")).alias("n_ratings"),
            count("n_recs").alias("n_served_items"),
            zeroifnull(F.sum("n_recs")).alias("n_recs"),
        )
    )
    return tier_stats.withColumn(
        "rec_share", try_divide("n_recs", recs.agg(count("*")).scalar())
    )
