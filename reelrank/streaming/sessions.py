"""Streaming jobs over web session submissions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from reelrank.functions.vectors import norm
from reelrank.jobs.recommend import SessionModel, fit_session_vectors
from reelrank.model.als import TrainingSet
from reelrank.model.factors import infer_rank
from reelrank.model.least_squares import Objective
from reelrank.operators.metadata import described_items, uncached
from reelrank.operators.ordering import top_per_group
from reelrank.operators.ratings import temporal_split
from reelrank.operators.sessions import as_new_users, session_ratings
from reelrank.sizing import make_id_filter
from reelrank.sources.stored import StoredTable
from reelrank.streaming.job import StreamJob
from reelrank.workspace import materialize

_RATING_KEYS = ["session_id", "item_id"]


def current_ratings(
    submissions: DataFrame, folder: str, options: DataFrame
) -> StreamJob:
    """Maintain the highest-``seq`` rating per session and movie, regardless of arrival order."""
    return StreamJob(session_ratings(submissions, options), folder, _RATING_KEYS)


def lookup_queue(
    submissions: DataFrame, folder: str, catalog: DataFrame, cache: DataFrame
) -> StreamJob:
    """Enqueue each submitted, uncached movie once. The queue is the job's only state."""
    movies = catalog.select("label", "item_id", "title", "release_year")
    deduplicated_movies = top_per_group(movies, ["label"], ["item_id"], 1, "_nth").drop(
        "_nth"
    )
    missing = materialize(uncached(deduplicated_movies, cache))

    def get_unqueued(batch: DataFrame, _: int) -> DataFrame:
        submitted = missing.join(batch.distinct(), "label", "left_semi")
        return submitted.join(job.table.read(), "label", "left_anti")

    job = StreamJob(
        submissions.select("label"), folder, schema=missing.schema, to_rows=get_unqueued
    )
    return job


class _SessionHistory:
    """Stores every session's current ratings, for jobs that need all of a session's ratings."""

    def __init__(self, updates: DataFrame, folder: str):
        self._table = StoredTable(
            updates.sparkSession, f"{folder}/ratings", updates.schema, _RATING_KEYS
        )

    def apply(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch's changes and return all ratings of the affected sessions."""
        changes = materialize(changes)
        self._table.add(changes, batch_id)
        return self._table.read(make_id_filter(changes, "session_id"))


def taste_vectors(
    submissions: DataFrame, folder: str, catalog: DataFrame, items: DataFrame
) -> StreamJob:
    """Maintain each session's factor vector, fitted against saved item factors.

    An updated session is refit from its current ratings, so overwritten ratings have no effect.
    """
    objective = Objective(infer_rank(items))
    updates = session_ratings(submissions, catalog.join(items, "item_id", "left_semi"))
    history = _SessionHistory(updates, folder)

    def refit_updated_sessions(changes: DataFrame, batch_id: int) -> DataFrame:
        vectors = fit_session_vectors(
            history.apply(changes, batch_id), items, objective
        )
        return vectors.withColumn("norm", norm("features", objective.rank))

    schema = "session_id BIGINT, n_ratings BIGINT, features ARRAY<DOUBLE>, norm DOUBLE"
    return StreamJob(updates, folder, ["session_id"], schema, refit_updated_sessions)


def retrained_recommendations(
    submissions: DataFrame,
    folder: str,
    ratings: DataFrame,
    options: DataFrame,
    cache: DataFrame,
) -> StreamJob:
    """Retrain with each batch's updated sessions and append their recommendations by ``batch_no``.

    Every batch runs a full fit from a random initialization. The stored ratings are read and
    prepared only once, and each batch adds its own sessions to them.
    """
    options = materialize(options)
    eligible_items = materialize(described_items(options, cache))
    updates = session_ratings(submissions, options)
    history = _SessionHistory(updates, folder)
    train_set = TrainingSet(temporal_split(ratings).train)
    min_max_ids = explode(array(F.min("user_id"), F.max("user_id")))
    user_id_bounds = materialize(ratings.select(min_max_ids.alias("user_id")))

    def recommend(changes: DataFrame, batch_id: int) -> DataFrame:
        new_ratings = as_new_users(history.apply(changes, batch_id), user_id_bounds)
        model, _ = (
            train_set.with_new_users(new_ratings)
            .start(Objective())
            .finish(all_users=False)
        )
        recs = SessionModel(model, new_ratings).show(eligible_items)
        return recs.withColumn("batch_no", lit(batch_id).cast("bigint"))

    schema = (
        "batch_no BIGINT, session_id BIGINT, rec_rank INT, item_id BIGINT, score DOUBLE, "
        "label STRING, tagline STRING, overview STRING, poster_url STRING, page_url STRING"
    )
    return StreamJob(updates, folder, schema=schema, to_rows=recommend)
