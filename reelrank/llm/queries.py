"""Predefined queries over a directory of corpus tables. Each returns one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    transform,
)

from reelrank.llm import mixing, toxicity
from reelrank.llm.decontamination import find_contamination
from reelrank.llm.language import fit_language_model, identify_language
from reelrank.llm.license_rules import BASE_PHRASES, RULES
from reelrank.llm.licenses import scan_licenses
from reelrank.llm.near_duplicates import find_near_duplicate_groups
from reelrank.llm.quality import fit_quality_rules, score_quality
from reelrank.llm.secret_candidates import BASE_DETECTORS
from reelrank.llm.secret_examples import generate_synthetic_findings
from reelrank.llm.secret_scan import fit_secret_model, scan_secrets
from reelrank.llm.span_dedup import remove_repeated_spans
from reelrank.llm.tables import read_corpus_table


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(_read_documents(spark, sf_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report how much was removed."""
    return remove_repeated_spans(
        _read_documents(spark, sf_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "text",
        size("removed").cast("long").alias("n_passages_removed"),
        "n_chars_removed",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score quality with a rule ensemble, holding out a third of the labels from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    model = fit_quality_rules(
        docs, read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_quality(docs, model), held_out, "quality_score", 0.5
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count the default mix samples from each document, and its source's target."""
    doc_sizes = mixing.compute_doc_sizes(_read_documents(spark, sf_dir))
    return mixing.with_copy_counts(
        doc_sizes, mixing.plan_default_mix(doc_sizes), col("draw")
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score toxicity with a weakly supervised model, holding out a quarter of the labels."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(2, of=4)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    return _select_predictions(
        scored, held_out, "toxicity", toxicity.TOXICITY_THRESHOLD
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and its number of linked documents."""
    groups = find_near_duplicate_groups(_read_documents(spark, sf_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the positions of base license phrases and all licenses detected in each document."""
    priorities = [RULES.index(phrase) for phrase in BASE_PHRASES]
    base_matches = F.filter("matches", lambda match: match["priority"].isin(priorities))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    scanned = scan_licenses(_read_documents(spark, sf_dir)).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "licenses")).alias("labels"),
        col("license_score").alias("score"),
    )


def secret_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts and a digest of base detector matches."""
    docs = _read_documents(spark, sf_dir)
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(
        docs, fit_secret_model(generate_synthetic_findings(docs))
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = _in_fold(1, of=3)
    model = fit_language_model(docs.filter(~held_out))
    return identify_language(
        docs.select("doc_id", "text"), model, keep_text=False
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_corpus_table(spark, corpus_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, score_col: str, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    )
