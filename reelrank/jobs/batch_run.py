"""End-to-end batch pipelines over raw rating files. Reruns resume after the last completed stage."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults
from reelrank.jobs.recommend import (
    SessionModel,
    get_candidate_metadata,
    cache_lookups_and_recommend,
    add_session_ratings,
)
from reelrank.jobs.settings import Settings
from reelrank.jobs.start_up import FLAT, start_up
from reelrank.jobs.validate import Report, get_latest_report, write_report
from reelrank.model.als import fit_als
from reelrank.model.factors import FactorModel
from reelrank.operators.ratings import TrainOn, split_day, temporal_split
from reelrank.operators.sessions import resolve_submissions
from reelrank.sources.rating_files import materialize_ratings, require_block_files
from reelrank.sources.stored import StoredTable, VersionedFolder
from reelrank.workspace import materialize, temporary_scratch


def run_validation(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    cutoff: date = defaults.CUTOFF_DATE,
    train_on: TrainOn = "earliest",
) -> Report:
    """Ingest ratings if needed, split, train, and write the report to ``<output_dir>/report``."""
    require_block_files(spark, raw_dir)
    ingested = materialize_ratings(spark, raw_dir, f"{output_dir}/{FLAT}", cutoff)
    with temporary_scratch(spark):
        split = temporal_split(
            materialize(ingested.ratings), split_day(cutoff), train_on
        )
        return write_report(fit_als(split.train), split, f"{output_dir}/report")


@dataclass(frozen=True)
class ApplicationResult:
    """Per-session recommendations and the validation report for the model that produced them."""

    recommendations: DataFrame
    report: Report


def run_application(
    spark: SparkSession,
    data_dir: str,
    run_dir: str,
    submissions: DataFrame,
    cache: StoredTable,
    hits: DataFrame,
    settings: Settings = Settings(),
    *,
    demo: bool = False,
    catalog: DataFrame | None = None,
) -> ApplicationResult:
    """Load data, resolve submissions, retrain, recommend, and validate the retrained model.

    ``run_dir`` holds the stage checkpoints for one batch of submissions; use a new directory for
    each batch. Checkpoints are not reused across different settings.
    """
    settings_hash = hashlib.sha256(repr(settings).encode()).hexdigest()[:12]
    stages_dir = f"{run_dir}/{'demo' if demo else 'full'}-{settings_hash}"

    def run_stage(name: str, write: Callable[[str], None]) -> str:
        with temporary_scratch(spark):
            return VersionedFolder(spark, f"{stages_dir}/{name}").ensure(write)

    def run_table_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return spark.read.parquet(
            run_stage(name, lambda path: compute().write.parquet(path))
        )

    startup_data = start_up(spark, data_dir, settings.cutoff, demo, catalog)
    ratings = run_table_stage("ratings", lambda: startup_data.ratings)
    options = run_table_stage("options", lambda: startup_data.options)
    submitted_ratings = run_table_stage(
        "sessions",
        lambda: resolve_submissions(submissions, options, ratings, settings.keep),
    )

    split = add_session_ratings(settings.split(ratings), submitted_ratings)
    model = FactorModel.load(
        spark, run_stage("model", lambda path: fit_als(split.train).save(path))
    )
    session_model = SessionModel(model, submitted_ratings)
    metadata = run_table_stage(
        "texts",
        lambda: get_candidate_metadata(session_model, options, cache, hits, settings),
    )
    recommendations = run_table_stage(
        "recommendations",
        lambda: cache_lookups_and_recommend(
            session_model, options, metadata, cache, settings
        ),
    )

    report_dir = f"{stages_dir}/report"
    report = get_latest_report(spark, report_dir) or write_report(
        model, split, report_dir
    )
    return ApplicationResult(recommendations, report)
