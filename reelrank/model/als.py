"""Train user and item factors from ratings with alternating least squares (ALS)."""

import math
from copy import copy
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, count, expr, lit

from reelrank import defaults
from reelrank.model.factors import FactorModel, infer_rank
from reelrank.model.least_squares import Objective, preaggregate_pairs, aggregate_pairs
from reelrank.model.trainers import BroadcastTrainer, JoinTrainer
from reelrank.model.user_blocks import pack_blocks
from reelrank.sizing import collect_if_small
from reelrank.sources.stored import VersionedFolder
from reelrank.workspace import materialize

# Item factors are broadcast only if a task's partial sums for all items fit in this many bytes:
# about 230,000 items at rank 8.
MAX_SUMS_BYTES = 128 << 20


class FitMetrics(NamedTuple):
    """Mean regularized loss (squared error plus penalty) and RMSE over the training rows."""

    loss: float
    rmse: float


class TrainingSet:
    """(user_id, item_id, rating) rows, laid out once for any number of fits up to ``max_rank``.

    The number of items decides which trainer they are laid out for. ``concurrent_fits`` tells how
    many fits will share the cluster.
    """

    def __init__(
        self,
        train: DataFrame,
        max_rank: int = defaults.RANK,
        concurrent_fits: int = 1,
        max_sums_bytes: int = MAX_SUMS_BYTES,
    ):
        self._train = train.select("user_id", "item_id", "rating")
        self._settings = max_rank, concurrent_fits, max_sums_bytes
        self._most_items = max_sums_bytes // (8 * max_rank * (max_rank + 1))
        rating = col("rating").cast("double")
        item_stats = train.groupBy("item_id").agg(
            count("*").alias("n_ratings"), F.sum(rating * rating).alias("squares")
        )
        local_stats = collect_if_small(item_stats, self._most_items)
        if local_stats is not None:
            self._items = _item_ids_to_df(train.sparkSession, local_stats)
            self.n_ratings = int(local_stats["n_ratings"].to_numpy().sum())
            self.squares = float(local_stats["squares"].to_numpy().sum())
            self._trainer = BroadcastTrainer
            self._laid_out = pack_blocks(
                preaggregate_pairs(train), self.n_ratings, concurrent_fits
            )
        else:
            item_stats = materialize(item_stats)
            self._items = item_stats.select("item_id")
            self.n_ratings, self.squares = item_stats.agg(
                F.sum("n_ratings"), F.sum("squares")
            ).first()
            self._trainer = JoinTrainer
            self._laid_out = materialize(aggregate_pairs(train))
        self.newest_part = self._laid_out

    def with_new_users(self, ratings: DataFrame) -> "TrainingSet":
        """Return a training set extended with ``ratings`` from users not already in this one.

        Only the new rows are prepared, unless their items make the catalog too large to broadcast,
        in which case the whole set is rebuilt.
        """
        max_rank, concurrent_fits, max_sums_bytes = self._settings
        uses_join = self._trainer is JoinTrainer
        added = TrainingSet(
            ratings, max_rank, concurrent_fits, 0 if uses_join else max_sums_bytes
        )
        if not added.n_ratings:
            return self
        merged = copy(self)
        merged._train = self._train.union(added._train)
        merged._items = self._items.union(added._items).distinct()
        if not uses_join:
            local_items = collect_if_small(merged._items, self._most_items)
            if local_items is None:
                return TrainingSet(merged._train, *self._settings)
            merged._items = _item_ids_to_df(ratings.sparkSession, local_items)
        merged._laid_out = self._laid_out.union(added._laid_out)
        merged.newest_part = added._laid_out
        merged.n_ratings += added.n_ratings
        merged.squares += added.squares
        return merged

    def start(
        self,
        objective: Objective,
        prior: DataFrame | None = None,
        seed: int = defaults.SEED,
    ) -> "Training":
        """Start a fit, initializing item factors from ``prior`` if given, otherwise randomly.

        Items missing from ``prior`` start at zero. Random vectors have a constant first component
        that absorbs the mean rating. Their other components are hashed from the item id, so
        initialization does not depend on partitioning.
        """
        if prior is None:
            dims = range(1, objective.rank)
            random_terms = "".join(
                f", xxhash64({seed}, {dim}, item_id) / pow(2, 64)" for dim in dims
            )
            items = self._items
            features = expr(f"array(1D{random_terms})")
        else:
            items = self._items.join(
                prior.select("item_id", "features"), "item_id", "left"
            )
            zeros = array_repeat(lit(0.0), objective.rank)
            features = coalesce(col("features").cast("array<double>"), zeros)
        trainer = self._trainer(
            self._laid_out, items.withColumn("features", features), objective
        )
        return Training(self, objective, trainer)


def _item_ids_to_df(spark: SparkSession, local_items: pa.Table) -> DataFrame:
    return spark.createDataFrame(local_items.select(["item_id"])).coalesce(1)


@dataclass(frozen=True)
class Training:
    """The state of an ALS fit in progress."""

    data: TrainingSet
    objective: Objective
    trainer: BroadcastTrainer | JoinTrainer

    def iterate(self) -> FitMetrics:
        """Update user factors, then item factors. Computing the loss needs no extra data pass."""
        explained, squared_norms = self.trainer.iterate()
        n_ratings = max(1, self.data.n_ratings)
        mse = max(0.0, self.data.squares - explained) / n_ratings
        return FitMetrics(
            mse + self.objective.penalty * squared_norms / n_ratings, math.sqrt(mse)
        )

    def finish(
        self, iterations: int = defaults.ITERATIONS, all_users: bool = True
    ) -> tuple[FactorModel, FitMetrics]:
        """Run ``iterations`` more iterations and return the model with its final metrics.

        Training always uses every user. If ``all_users`` is false, the model is only guaranteed to
        contain factors for the users added by the latest ``with_new_users`` call.
        """
        history = [self.iterate() for _ in range(iterations)]
        model = (
            self.trainer.model()
            if all_users
            else self.trainer.model(self.data.newest_part)
        )
        return model, history[-1]


def fit_als(
    train: DataFrame,
    rank: int = defaults.RANK,
    iterations: int = defaults.ITERATIONS,
    penalty: float = defaults.REG_PARAM,
    seed: int = defaults.SEED,
    prior: DataFrame | None = None,
) -> FactorModel:
    """Factorize (user_id, item_id, rating) rows. Repeated rows all count."""
    if iterations < 1:
        raise ValueError("a fit needs at least one iteration")
    objective = Objective(rank, penalty)
    model, _ = TrainingSet(train, rank).start(objective, prior, seed).finish(iterations)
    return model


def refit_with_checkpoints(
    train: DataFrame,
    prior_items: DataFrame,
    checkpoint_dir: str,
    iterations: int = defaults.ITERATIONS,
    penalty: float = defaults.REG_PARAM,
) -> FactorModel:
    """Refit from saved item factors, resuming from the latest checkpoint in ``checkpoint_dir``.

    Only item factors are checkpointed, since the next iteration needs nothing else. The directory
    must only be reused with the same ratings, prior and penalty.
    """
    if iterations < 1:
        raise ValueError("a fit needs at least one iteration")
    spark = train.sparkSession
    checkpoints = VersionedFolder(spark, checkpoint_dir)
    latest = checkpoints.latest(before=iterations)
    n_done, initial_items = (
        (latest.number, spark.read.parquet(latest.path)) if latest else (0, prior_items)
    )

    objective = Objective(infer_rank(prior_items), penalty)
    training = TrainingSet(train, objective.rank).start(objective, initial_items)
    for iteration in range(n_done + 1, iterations + 1):
        training.iterate()
        checkpoints.publish(training.trainer.items().write.parquet, iteration)
    return training.trainer.model()


def compute_loss_history(
    train: DataFrame,
    prior_items: DataFrame,
    tolerance: float = 0.0003,
    max_iterations: int = 30,
    penalty: float = defaults.REG_PARAM,
) -> list[FitMetrics]:
    """Return per-iteration metrics until the relative loss decrease is at most ``tolerance``."""
    objective = Objective(infer_rank(prior_items), penalty)
    training = TrainingSet(train, objective.rank).start(objective, prior_items)
    history: list[FitMetrics] = []
    while training.data.n_ratings and len(history) < max_iterations:
        history.append(training.iterate())
        if (
            len(history) > 1
            and history[-2].loss - history[-1].loss <= tolerance * history[-2].loss
        ):
            break
    return history
