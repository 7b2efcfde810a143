"""Model release: retrain, promote the better of the old and new models, publish recommendations."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from reelrank import defaults
from reelrank.functions.verdicts import rmse
from reelrank.model.als import fit_als
from reelrank.model.factors import FactorModel
from reelrank.model.scoring import recommend_for_users
from reelrank.operators.ratings import Split
from reelrank.sources.stored import VersionedFolder
from reelrank.workspace import summary_frame, temporary_scratch

DECISION_TYPES = {
    "live_model": "STRING",
    "n_compared": "BIGINT",
    "saved_rmse": "DOUBLE",
    "retrained_rmse": "DOUBLE",
}


class ModelComparison(NamedTuple):
    """The selected model, 'saved' or 'retrained', based on RMSE over ratings both can predict."""

    live_model: str
    n_compared: int
    saved_rmse: float | None
    retrained_rmse: float | None


@dataclass(frozen=True)
class Release:
    """The live model, promotion decision and recommendations, published atomically."""

    spark: SparkSession
    path: str

    def model(self) -> FactorModel:
        return FactorModel.load(self.spark, f"{self.path}/model")

    def decision(self) -> ModelComparison:
        return ModelComparison(
            *self.spark.read.parquet(f"{self.path}/decision").first()
        )

    def lists(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/lists")


def get_latest_release(spark: SparkSession, folder: str) -> Release | None:
    latest = VersionedFolder(spark, folder).latest()
    return Release(spark, latest.path) if latest else None


def compare_models(
    saved: FactorModel, retrained: FactorModel, holdout: DataFrame
) -> ModelComparison:
    """Compare holdout RMSE, selecting the retrained model only if its error is strictly lower."""
    rating = col("rating")
    n_compared, saved_rmse, retrained_rmse = (
        retrained.predict(
            saved.predict(holdout).withColumnRenamed("score", "saved_score")
        )
        .dropna(subset=["saved_score", "score"])
        .agg(count("*"), rmse(rating, col("saved_score")), rmse(rating, col("score")))
        .first()
    )
    selected_model = (
        "retrained" if n_compared and retrained_rmse < saved_rmse else "saved"
    )
    return ModelComparison(selected_model, n_compared, saved_rmse, retrained_rmse)


def release_model(
    split: Split,
    catalog: DataFrame,
    folder: str,
    initial: FactorModel,
    n: int = defaults.N_RECOMMENDATIONS,
) -> Release:
    """Retrain, compare with the live model (``initial`` if there is none), and release the better.

    Each user in the selected model gets the top ``n`` catalog items, excluding those they rated in
    the training or holdout set. Readers see the previous release until the new one is complete.
    """
    spark = catalog.sparkSession
    previous_release = get_latest_release(spark, folder)
    saved = previous_release.model() if previous_release else initial

    def write_release(path: str) -> None:
        retrained = fit_als(split.train)
        decision = compare_models(saved, retrained, split.holdout)
        schema = ", ".join(map(" ".join, DECISION_TYPES.items()))
        summary_frame(spark, [decision], schema).write.parquet(f"{path}/decision")

        live_model = retrained if decision.live_model == "retrained" else saved
        live_model.save(f"{path}/model")
        catalog_model = replace(
            live_model, items=live_model.items.join(catalog, "item_id", "left_semi")
        )
        all_ratings = split.train.unionByName(split.holdout)
        recommend_for_users(catalog_model, k=n, exclude=all_ratings).write.parquet(
            f"{path}/lists"
        )

    with temporary_scratch(spark):
        return Release(spark, VersionedFolder(spark, folder).publish(write_release))
