"""Build a training mix from raw documents in five sequential stages.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

``TABLES`` is a directory with the Parquet tables ``documents``, ``labels`` and ``benchmark``. Rows
with null or empty text pass through the four cleaning stages, as do any extra columns. Null and
duplicate ids are allowed, and empty input produces an empty mix.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from reelrank.llm import mixing
from reelrank.llm.decontamination import remove_contaminated
from reelrank.llm.documents import unique_column_name
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.secret_examples import generate_synthetic_findings
from reelrank.llm.secret_scan import fit_secret_model, redact_secrets
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.toxicity import drop_toxic, fit_toxicity_model
from reelrank.session import build_session
from reelrank.workspace import materialize_with_cleanup


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the weakly supervised model. Duplicates get the same prediction."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return remove_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for modified documents. No rows are dropped."""
    original_col = unique_column_name(docs, "original")
    model = fit_secret_model(generate_synthetic_findings(docs))
    redacted = redact_secrets(docs.withColumn(original_col, col("text")), model)
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default mix, returning one row per document copy, numbered by ``epoch``."""
    return mixing.sample_mix(
        docs, mixing.plan_default_mix(mixing.compute_doc_sizes(docs))
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a text corpus and mix its sources."
    )
    parser.add_argument("tables", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the mix, written as Parquet")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
