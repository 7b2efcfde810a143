"""Tests for text statistics against known values, and for the rule ensemble on held-out labels."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, lit

from reelrank.llm import queries
from reelrank.llm.logistic import sigmoid
from reelrank.llm.quality import fit_quality_rules, score_quality
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.text_statistics import text_statistics
from reelrank.workspace import summary_frame
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark, medium):
    tables = (
        read_corpus_table(spark, medium, name) for name in ("documents", "labels")
    )
    return fit_quality_rules(*tables)


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(
        spark, [(0, "Go go go go.\n$$ 42!\n\n$$ 42!"), (1, None), (2, "42!")]
    )
    (noisy_stats,), (null_stats,), (one_word_stats,) = (
        docs.coalesce(1).select(text_statistics("text")).collect()
    )
    assert noisy_stats.asDict() == pytest.approx(
        {
            "upper_share": 1 / 27,
            "digit_share": 4 / 27,
            "space_share": 8 / 27,
            "punctuation_share": 1 / 27,
            "exclamation_share": 2 / 27,
            "symbol_share": 4 / 27,
            "n_words": 8,
            "mean_word_length": 19 / 8,
            "short_word_share": 1,
            "long_word_share": 0,
            "letter_word_share": 4 / 8,
            "sentence_end_share": 1 / 8,
            "distinct_word_share": 4 / 8,
            "top_word_share": 3 / 8,
            "stutter_share": 2 / 8,
            "repeated_trigram_share": 0,
            "words_per_line": 8 / 3,
            "repeated_line_share": 1 / 3,
        }
    )
    assert set(null_stats) == {0}
    assert (one_word_stats.n_words, one_word_stats.stutter_share) == (1, 0)


def test_held_out_documents_are_classified_accurately(spark, medium):
    scored = queries.quality_scores(spark, medium).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.5)).all()
    held_out = scored[scored.held_out].merge(corpora.read(medium, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_model_is_sparse_and_spark_scores_match_python_reference(spark, small, model):
    assert 0 < len(model.weights) < 40
    assert " and " in str(model)
    scored = score_quality(read_corpus_table(spark, small, "documents"), model)
    for score, statistics in scored.select(
        "quality_score", text_statistics("text")
    ).collect():
        weights = [
            w
            for rule, w in model.weights.items()
            if all(c.holds(statistics) for c in rule)
        ]
        assert score == pytest.approx(sigmoid(np.array(model.intercept + sum(weights))))


def test_fit_is_independent_of_partitioning(spark, small):
    docs, labels = (
        read_corpus_table(spark, small, name) for name in ("documents", "labels")
    )
    models = [
        fit_quality_rules(docs.repartition(n), labels, max_labelled=60) for n in (1, 5)
    ]
    assert models[0] == models[1]


def test_fits_and_scores_edge_case_rows(odd, odd_labels, model):
    for fitted_model in (model, fit_quality_rules(odd, odd_labels)):
        scored = score_quality(odd, fitted_model)
        rows = collect_sorted_rows(
            scored.select(coalesce("text", lit("")), "quality_score")
        )
        assert len(rows) == len(corpora.EDGE_CASE_ROWS)
        assert all(0 < score < 1 and score == dict(rows)[text] for text, score in rows)
    corpora.assert_passed_through(scored, "quality_score")


def test_empty_or_single_class_training_data_yields_no_rules(
    spark, odd, nothing, odd_labels
):
    empty_model = fit_quality_rules(nothing, odd_labels)
    assert (empty_model.intercept, empty_model.weights) == (0, {})
    assert collect_sorted_rows(score_quality(nothing, empty_model)) == []
    positive_only_model = fit_quality_rules(
        odd, summary_frame(spark, [(1, 1, 0), (9, 1, 0)], corpora.LABELS_SCHEMA)
    )
    assert positive_only_model.intercept > 0 and not positive_only_model.weights
