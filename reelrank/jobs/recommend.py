"""Recommendations for anonymous web sessions, which have no user id yet.

All sessions are added to the training set as new users, so the model is fitted only once.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelrank import defaults
from reelrank.jobs.settings import Settings
from reelrank.model.als import fit_als
from reelrank.model.factors import FactorModel, infer_rank
from reelrank.model.least_squares import Objective, fold_in
from reelrank.model.scoring import (
    candidate_items,
    recommend_for_users,
    shortlist_for_users,
)
from reelrank.operators.catalog import lookup_labels
from reelrank.operators.metadata import (
    resolve_metadata,
    described_items,
    filter_described,
    with_fallback_link,
)
from reelrank.operators.ratings import Split, append_ratings
from reelrank.operators.sessions import resolve_submissions, session_ratings
from reelrank.sources.metadata_files import store_lookups
from reelrank.sources.stored import StoredTable
from reelrank.workspace import materialize


def _session_id_as_user_id(df: DataFrame) -> DataFrame:
    """Replace ``user_id`` with ``session_id`` so per-user operators can be applied to sessions."""
    return df.drop("user_id").withColumnRenamed("session_id", "user_id")


class SessionModel:
    """Per-session view of a model fitted with ``submitted_ratings``, which has session and user ids."""

    def __init__(self, model: FactorModel, submitted_ratings: DataFrame):
        session_users = submitted_ratings.select("session_id", "user_id").distinct()
        session_factors = materialize(
            _session_id_as_user_id(model.users.join(session_users, "user_id"))
        )
        self._model = replace(model, users=session_factors)
        self._rated = _session_id_as_user_id(submitted_ratings)

    def candidate_items(self, k: int = defaults.N_CANDIDATES) -> DataFrame:
        """Return the items that rank in the top ``k`` for at least one session."""
        return candidate_items(self._model, k)

    def show(
        self,
        eligible_items: DataFrame,
        n: int = defaults.N_RECOMMENDATIONS,
        k: int = defaults.N_CANDIDATES,
    ) -> DataFrame:
        """Return the top ``n`` eligible, unrated items among each session's top ``k`` candidates.

        The result includes the columns of ``eligible_items``, joined only after top-N selection.
        """
        eligible_items = materialize(eligible_items)
        metadata_cols = [name for name in eligible_items.columns if name != "item_id"]
        return (
            shortlist_for_users(self._model, self._rated, eligible_items, n, k)
            .join(eligible_items, "item_id")
            .select(
                col("user_id").alias("session_id"),
                "rec_rank",
                "item_id",
                "score",
                *metadata_cols
            )
        )


def add_session_ratings(split: Split, submitted_ratings: DataFrame) -> Split:
    """Append session ratings to the training set, regardless of their date."""
    return Split(append_ratings(split.train, submitted_ratings), split.holdout)


def retrain(
    ratings: DataFrame,
    submissions: DataFrame,
    options: DataFrame,
    settings: Settings = Settings(),
) -> SessionModel:
    """Fit one model on the training split plus every session that rated an item in ``options``."""
    submitted_ratings = resolve_submissions(
        submissions, options, ratings, settings.keep
    )
    return SessionModel(
        fit_als(add_session_ratings(settings.split(ratings), submitted_ratings).train),
        submitted_ratings,
    )


def recommend_new_users(
    ratings: DataFrame,
    submissions: DataFrame,
    options: DataFrame,
    cache: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Retrain and recommend up to ``n`` unrated movies with cached descriptions per session."""
    options = materialize(options)
    session_model = retrain(ratings, submissions, options, settings)
    return session_model.show(
        described_items(options, cache, settings.sites), settings.n, settings.k
    )


def get_candidate_metadata(
    session_model: SessionModel,
    options: DataFrame,
    cache: StoredTable,
    hits: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return metadata for all candidate labels, looking up only cache misses."""
    candidates = options.join(
        session_model.candidate_items(settings.k), "item_id", "left_semi"
    )
    return resolve_metadata(materialize(candidates), cache.read(), hits, settings.sites)


def cache_lookups_and_recommend(
    session_model: SessionModel,
    options: DataFrame,
    metadata: DataFrame,
    cache: StoredTable,
    settings: Settings,
) -> DataFrame:
    """Cache the lookup results in ``metadata`` and recommend candidates that have a description.

    Movies with the same label share the same metadata.
    """
    store_lookups(metadata, cache)
    descriptions = with_fallback_link(filter_described(metadata), settings.sites)
    eligible_items = options.select("item_id", "label").join(descriptions, "label")
    return session_model.show(eligible_items, settings.n, settings.k)


def recommend_with_lookups(
    ratings: DataFrame,
    submissions: DataFrame,
    options: DataFrame,
    cache: StoredTable,
    hits: DataFrame,
    settings: Settings = Settings(),
) -> DataFrame:
    """Like :func:`recommend_new_users`, but look up metadata for uncached candidates."""
    options = materialize(options)
    session_model = retrain(ratings, submissions, options, settings)
    metadata = materialize(
        get_candidate_metadata(session_model, options, cache, hits, settings)
    )
    return cache_lookups_and_recommend(
        session_model, options, metadata, cache, settings
    )


def fit_session_vectors(
    submitted_ratings: DataFrame, items: DataFrame, objective: Objective
) -> DataFrame:
    """Fit session factors with item factors held fixed. Return (session_id, n_ratings, features)."""
    session_factors = fold_in(
        _session_id_as_user_id(submitted_ratings), items, objective
    )
    return session_factors.withColumnRenamed("user_id", "session_id")


def recommend_by_fold_in(
    submissions: DataFrame,
    catalog: DataFrame,
    items: DataFrame,
    n: int = defaults.N_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend ``n`` unrated movies per session from saved item factors, without retraining.

    Scores are rounded to nine decimals so that numerical noise from the solver cannot break ties.
    """
    objective = Objective(infer_rank(items))
    item_factors = materialize(
        catalog.select("item_id", "label").join(items, "item_id")
    )
    submitted_ratings = materialize(
        _session_id_as_user_id(session_ratings(submissions, item_factors))
    )
    model = FactorModel(
        fold_in(submitted_ratings, item_factors, objective),
        item_factors,
        objective.rank,
    )
    recs = recommend_for_users(model, k=n, exclude=submitted_ratings, decimals=9)
    return lookup_labels(recs, item_factors).select(
        col("user_id").alias("session_id"), "rec_rank", "item_id", "label", "score"
    )
