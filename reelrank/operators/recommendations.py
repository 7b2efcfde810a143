"""From scored candidates (user_id, item_id, score) to the short list that a user is shown."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, posexplode

from reelrank import defaults
from reelrank.operators.ordering import top_per_group
from reelrank.operators.ratings import PAIR_KEYS
from reelrank.sizing import never_broadcast
from reelrank.workspace import materialize


def flatten_recs(nested_recs: DataFrame) -> DataFrame:
    """Explode each user's ``recommendations`` array of (item_id, score) into ranked rows."""
    return nested_recs.select("user_id", posexplode("recommendations")).select(
        "user_id", (col("pos") + 1).alias("rec_rank"), "col.item_id", "col.score"
    )


def exclude_rated(recs: DataFrame, seen: DataFrame) -> DataFrame:
    """Drop items that the user has already rated. Ratings are deduplicated before the shuffle."""
    rated = never_broadcast(seen.select(*PAIR_KEYS).distinct())
    return recs.join(rated, PAIR_KEYS, "left_anti").select(*recs.columns)


def top_n_per_user(recs: DataFrame, n: int = defaults.N_RECOMMENDATIONS) -> DataFrame:
    """Return each user's top ``n`` rows by score, with ``rec_rank``. Ties go to the lower id."""
    return top_per_group(recs, ["user_id"], [desc("score"), "item_id"], n, "rec_rank")


def select_top_unseen(
    recs: DataFrame,
    seen: DataFrame,
    eligible_items: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Return each user's top ``n`` unseen candidates in ``eligible_items``, with its columns.

    Ranking uses only ids and scores; the wide text columns are joined to the top rows afterwards.
    """
    eligible_items = materialize(eligible_items)
    candidates = recs.select(*PAIR_KEYS, "score").join(
        eligible_items, "item_id", "left_semi"
    )
    seen_pairs = (
        seen.select(*PAIR_KEYS).distinct().join(eligible_items, "item_id", "left_semi")
    )
    unseen = exclude_rated(candidates, seen_pairs)
    metadata_cols = [name for name in eligible_items.columns if name != "item_id"]
    return (
        top_n_per_user(unseen, n)
        .join(eligible_items, "item_id")
        .select("user_id", "rec_rank", "item_id", "score", *metadata_cols)
    )
