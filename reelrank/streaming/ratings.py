"""Streaming jobs over raw rating lines and parsed ratings.

No job sets a watermark, since a late rating must still update its day, week or user. State is one
small row per key, and Spark partially aggregates each batch per task before the shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from reelrank import defaults
from reelrank.functions.columns import week_start
from reelrank.functions.verdicts import is_liked
from reelrank.operators.blocks import parse_block_ratings, with_chunks
from reelrank.operators.evaluation import (
    count_hits,
    aggregate_pair_likes,
    user_good_pct,
)
from reelrank.operators.flat_lines import parse_flat_ratings
from reelrank.operators.ordering import top_per_group
from reelrank.operators.popularity import popularity_order
from reelrank.operators.ratings import (
    DEFAULT_SPLIT_DAY,
    PAIR_KEYS,
    drop_incomplete,
    ratings_since,
)
from reelrank.sizing import broadcast_if_small, make_id_filter
from reelrank.sources.stored import VersionedFolder
from reelrank.streaming.job import StreamJob


def block_file_ingest(
    lines: DataFrame, folder: str, cutoff: date = defaults.CUTOFF_DATE
) -> StreamJob:
    """Append recent ratings from block files. Each file must arrive within a single batch."""
    return StreamJob(
        lines,
        folder,
        schema="file_name STRING, line_no BIGINT, user_id BIGINT, rating INT, rated_on DATE, "
        "item_id BIGINT",
        to_rows=lambda batch, _: parse_block_ratings(with_chunks(batch), cutoff),
    )


def daily_stats(flat_lines: DataFrame, folder: str) -> StreamJob:
    """Maintain the daily rating count, like count and mean rating. Malformed lines are skipped."""
    totals = (
        parse_flat_ratings(flat_lines)
        .groupBy("rated_on")
        .agg(
            count("*").alias("n_ratings"),
            count_if(is_liked(col("rating"))).alias("n_liked"),
            avg("rating").alias("mean_rating"),
        )
    )
    return StreamJob(totals, folder, keys=["rated_on"])


def weekly_most_popular(
    ratings: DataFrame, folder: str, n: int = defaults.N_EVALUATED
) -> StreamJob:
    """Maintain the ``n`` most-rated items per week.

    Counts only increase, so only the previous top ``n`` and the updated items need to be reranked.
    """
    counts = (
        drop_incomplete(ratings)
        .groupBy(week_start(col("rated_on")).alias("week_start"), "item_id")
        .agg(count("*").alias("n_ratings"))
    )

    def rerank(updated_counts: DataFrame, _: int) -> DataFrame:
        candidates = (
            job.table.read()
            .drop("pop_rank")
            .unionByName(updated_counts)
            .groupBy("week_start", "item_id")
            .agg(F.max("n_ratings").alias("n_ratings"))
        )
        return top_per_group(
            candidates, ["week_start"], popularity_order(), n, "pop_rank"
        )

    schema = "week_start DATE, pop_rank INT, item_id BIGINT, n_ratings BIGINT"
    job = StreamJob(counts, folder, ["week_start", "pop_rank"], schema, rerank)
    return job


def running_good_pct(
    ratings: DataFrame,
    folder: str,
    recs: DataFrame,
    served_on: date = DEFAULT_SPLIT_DAY,
) -> StreamJob:
    """Maintain each user's percentage of good hits among the ratings given after ``served_on``.

    Running totals are kept in the output table, and the first start writes ``recs`` sorted by user.
    Each batch reads only the rows for its own users from both tables.
    """
    spark = ratings.sparkSession
    recs_path = VersionedFolder(spark, f"{folder}/recs").ensure(
        recs.orderBy(*PAIR_KEYS).write.parquet
    )
    stored_recs = spark.read.schema(recs.schema).parquet(recs_path)

    def update_totals(batch: DataFrame, _: int) -> DataFrame:
        pairs = broadcast_if_small(aggregate_pair_likes(batch))
        user_filter = make_id_filter(pairs, "user_id")
        hits = count_hits(pairs, user_filter(stored_recs))
        counts = job.table.read(user_filter).unionByName(hits, allowMissingColumns=True)
        last_hit = F.max("last_hit_on").alias("last_hit_on")
        n_new = count("score").alias("n_new")
        return user_good_pct(counts, (), last_hit, n_new).filter(col("n_new") > 0)

    recent_ratings = ratings_since(drop_incomplete(ratings), served_on)
    schema = "user_id BIGINT, n_hits BIGINT, n_good BIGINT, good_pct DOUBLE, last_hit_on DATE"
    job = StreamJob(recent_ratings, folder, ["user_id"], schema, update_totals)
    return job
