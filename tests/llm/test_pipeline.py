"""End-to-end tests for the pipeline and the queries' held-out folds. Injected cases are synthetic."""

import sys
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

import corpus_pipeline
from reelrank.llm import queries
from reelrank.llm.tables import read_corpus_table
from reelrank.workspace import summary_frame
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from tests.support.tables import collect_sorted_rows


def test_each_stage_handles_its_injected_case_and_preserves_clean_docs(
    spark, small, tmp_path
):
    injected = {
        1000: generate_text("clean"),
        1001: f"{generate_text('rude')} What a stupid, pathetic idiot and moron.",
        1002: generate_text("original", 200),
        1003: generate_text("original", 200) + " Updated.",
        1004: f"{generate_text('leak')} {corpora.read(small, 'benchmark').text[0]}",
        1005: f"{generate_text('careless')} password = hunter22",
    }
    docs = read_corpus_table(spark, small, "documents").union(
        documents(spark, injected.items())
    )
    columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, small).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs[name] = docs.toPandas()

    dropped_ids = [
        sorted(set(injected) - set(output.doc_id)) for output in stage_outputs.values()
    ]
    assert dropped_ids[:4] == [
        [1001],
        [1001, 1003],
        [1001, 1003, 1004],
        [1001, 1003, 1004],
    ]
    cleaned = stage_outputs["secrets"].set_index("doc_id")
    mix = stage_outputs["mixing"]
    assert len(cleaned) == len(stage_outputs["decontamination"]) > 120
    assert cleaned.text[1000] == injected[1000]
    assert cleaned.text[1005] == injected[1005].replace("hunter22", "[REDACTED]")
    assert (cleaned.n_chars == cleaned.text.str.len()).all()

    assert mix.text.tolist() == cleaned.text[mix.doc_id].tolist()
    assert set(mix.epoch) == {0, 1} and not mix.duplicated(["doc_id", "epoch"]).any()
    sampled_words, available_words = (
        df.text.str.split().str.len().sum() for df in (mix, cleaned)
    )
    assert sampled_words == pytest.approx(1.5 * available_words, rel=0.03)


def test_cli_processes_edge_case_rows(spark, odd, odd_labels, tmp_path, monkeypatch):
    benchmark = summary_frame(
        spark, [(None, None), (1, corpora.LONG_TEXT[:99])], corpora.BENCHMARK_SCHEMA
    )
    corpus_dir = corpora.write_corpus(
        tmp_path, documents=odd, labels=odd_labels, benchmark=benchmark
    )
    monkeypatch.setattr(
        sys, "argv", ["corpus_pipeline.py", corpus_dir, f"{corpus_dir}/mix"]
    )
    corpus_pipeline.main()
    mix = spark.read.parquet(f"{corpus_dir}/mix")
    assert set(collect_sorted_rows(mix.select("doc_id", "text"))) < set(
        corpora.EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(mix.where("doc_id = 6")) == []
    corpora.assert_passed_through(mix, "epoch")


def test_empty_tables_give_an_empty_mix(spark, nothing, tmp_path):
    labels, benchmark = (
        summary_frame(spark, [], schema)
        for schema in (corpora.LABELS_SCHEMA, corpora.BENCHMARK_SCHEMA)
    )
    corpus_dir = corpora.write_corpus(
        tmp_path, documents=nothing, labels=labels, benchmark=benchmark
    )
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir)) == []


@pytest.mark.parametrize(
    ("query", "fold", "n_folds"),
    [
        (queries.quality_scores, 1, 3),
        (queries.toxicity_scores, 2, 4),
        (queries.document_languages, 1, 3),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small, tmp_path, query, fold, n_folds
):
    ids = corpora.read(small, "documents").doc_id.tolist()
    held_out = col("doc_id").isin(
        [n for n in ids if zlib.crc32(b"%d" % n) % n_folds == fold]
    )
    docs, labels = (
        read_corpus_table(spark, small, name) for name in ("documents", "labels")
    )
    flipped_labels = {
        c: when(held_out, 1 - col(c)).otherwise(col(c)) for c in ("quality", "toxic")
    }
    overrides = {
        "lang": when(held_out, "xx").otherwise(col("lang")),
        "source": lit("other"),
    }
    altered_dir = corpora.write_corpus(
        tmp_path,
        documents=docs.withColumns(overrides),
        labels=labels.withColumns(flipped_labels),
    )
    assert collect_sorted_rows(query(spark, altered_dir)) == collect_sorted_rows(
        query(spark, small)
    )


@pytest.fixture(scope="module")
def damaged(spark, odd, odd_labels, tmp_path_factory) -> str:
    """Return a corpus directory with the edge-case rows and two synthetic rows of invalid UTF-8."""
    text = lit(
        b"\xff\xc3 token=abcdef " + generate_text("damaged").encode() + b"\xe2"
    ).cast("string")
    malformed_docs = documents(spark, [(20, ""), (21, "")]).withColumn("text", text)
    return corpora.write_corpus(
        tmp_path_factory.mktemp("damaged"),
        documents=odd.unionByName(malformed_docs, allowMissingColumns=True),
        labels=odd_labels,
        benchmark=malformed_docs.selectExpr("doc_id AS item_id", "text"),
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.deduplicated_passages,
        queries.quality_scores,
        queries.source_mix,
        queries.toxicity_scores,
        queries.near_duplicate_components,
        queries.license_report,
        queries.secret_report,
        queries.document_languages,
    ],
)
def test_queries_report_all_edge_case_and_malformed_rows(spark, damaged, query):
    ids = [row[0] for row in collect_sorted_rows(query(spark, damaged))]
    assert Counter(ids) == Counter(
        [20, 21, *(row[0] for row in corpora.EDGE_CASE_ROWS)]
    )
