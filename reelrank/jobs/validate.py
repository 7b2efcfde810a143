"""Validation report comparing the model to a popularity baseline: means, histogram and densities."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelrank.model.factors import FactorModel
from reelrank.model.validation import evaluate_recommender
from reelrank.operators.distributions import (
    score_density,
    score_histogram,
    score_means,
    count_users_by_score,
)
from reelrank.operators.ratings import Split
from reelrank.sources.stored import VersionedFolder
from reelrank.workspace import temporary_scratch

_REPORT_SECTIONS = {
    "means": score_means,
    "histogram": score_histogram,
    "density": score_density,
}


@dataclass(frozen=True)
class Report:
    """A published report with the tables 'scores' (per user), 'means', 'histogram' and 'density'."""

    spark: SparkSession
    path: str

    def read(self, section: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{section}")


def get_latest_report(spark: SparkSession, report_dir: str) -> Report | None:
    latest = VersionedFolder(spark, report_dir).latest()
    return Report(spark, latest.path) if latest else None


def write_report(model: FactorModel, split: Split, report_dir: str) -> Report:
    """Score the holdout once and publish all sections atomically, replacing the previous report."""
    spark = split.holdout.sparkSession

    def write_sections(path: str) -> None:
        evaluate_recommender(model, split).write.parquet(f"{path}/scores")
        score_counts = count_users_by_score(Report(spark, path).read("scores"))
        for section, summarize in _REPORT_SECTIONS.items():
            summarize(score_counts).write.parquet(f"{path}/{section}")

    with temporary_scratch(spark):
        return Report(spark, VersionedFolder(spark, report_dir).publish(write_sections))
