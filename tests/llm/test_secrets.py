"""Tests for the character CNN, its thresholds and the secret scan. All credentials are fake."""

import hashlib
import random
import re

import numpy as np
import pytest

from reelrank.llm import queries
from reelrank.llm.char_cnn import CharCnn
from reelrank.llm.secret_examples import generate_synthetic_findings
from reelrank.llm.secret_scan import (
    fit_secret_model,
    list_candidates,
    redact_secrets,
    scan_secrets,
)
from reelrank.llm.tables import read_corpus_table
from reelrank.workspace import summary_frame
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from tests.support.tables import assert_rows_equal, collect_sorted_rows

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HIGH_ENTROPY_TOKEN = "q7Zr2LmX9vTb4KcN8wYd3HsF6gJp1AeU5oRi"


@pytest.fixture(scope="module")
def model(spark, small):
    return fit_secret_model(
        generate_synthetic_findings(read_corpus_table(spark, small, "documents"))
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = CharCnn(
        {k: v.astype(float) for k, v in CharCnn.untrained(rng).weights.items()}
    )
    examples = [("key = ", "aB3$x", "é"), ("", "aaaaaaaaaa", "")]
    targets = np.array([1.0, 0.0])

    def compute_loss(name, step):
        perturbed = CharCnn(network.weights | {name: network.weights[name] + step})
        log_odds = perturbed.log_odds(examples)
        return np.mean(np.logaddexp(0, log_odds) - targets * log_odds)

    for name, gradient in network.gradients(examples, targets).items():
        step = rng.normal(0, 1e-7, gradient.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert central_difference == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_long_value_is_not_truncated_and_does_not_affect_rest_of_batch(model):
    filler = "a" * 50_000
    short_example = ("pwd=", HIGH_ENTROPY_TOKEN, "")
    long_examples = [
        ("", filler + middle + filler, "") for middle in ("", HIGH_ENTROPY_TOKEN)
    ]
    filler_logit, token_logit, short_logit = model.network.log_odds(
        [*long_examples, short_example]
    )
    assert filler_logit != pytest.approx(token_logit)
    assert short_logit == pytest.approx(
        model.network.log_odds([short_example])[0], abs=1e-4
    )


def test_recall_and_calibration_on_unseen_findings(spark, medium, model):
    test_findings = generate_synthetic_findings(
        read_corpus_table(spark, medium, "documents"), 3000, seed=1
    ).collect()
    probabilities = model.probabilities([row[:3] for row in test_findings])
    is_secret = np.array([row.is_secret for row in test_findings])
    assert (probabilities[is_secret] >= model.threshold).mean() >= 0.97
    assert (probabilities[~is_secret] >= model.threshold).mean() <= 0.05
    assert probabilities.mean() == pytest.approx(is_secret.mean(), abs=0.02)


@pytest.mark.parametrize("seed", [11, 12, 13])
def test_false_positive_rate_on_unseen_text_is_low_across_seeds(spark, small, seed):
    train_findings = generate_synthetic_findings(
        read_corpus_table(spark, small, "documents"), seed=seed
    )
    model = fit_secret_model(train_findings, seed=seed)
    unseen_docs = documents(spark, [(i, generate_text(i, 16)) for i in range(500)])
    test_findings = generate_synthetic_findings(unseen_docs, 2000, seed=1).collect()
    flagged = model.probabilities([row[:3] for row in test_findings]) >= model.threshold
    is_secret = np.array([row.is_secret for row in test_findings])
    assert flagged[is_secret].mean() >= 0.98
    assert flagged[~is_secret].mean() <= 0.025


def test_higher_target_recall_lowers_threshold_on_noisy_labels(nothing):
    noisy_findings = generate_synthetic_findings(nothing, 1200).selectExpr(
        "before",
        "value",
        "after",
        "is_secret != (pmod(hash(before, value), 8) = 0) AS is_secret",
    )
    threshold_60, threshold_97, threshold_100 = (
        fit_secret_model(noisy_findings, recall).threshold
        for recall in (0.6, 0.97, 1.0)
    )
    assert 0.5 >= threshold_60 > threshold_97 > threshold_100 == 0


def test_model_redacts_secrets_and_preserves_benign_candidates(spark, model):
    lines = {
        f"use ghp_{HIGH_ENTROPY_TOKEN} here": "use [REDACTED] here",
        f"Authorization: Bearer {HIGH_ENTROPY_TOKEN}": "Authorization: Bearer [REDACTED]",
        "db_pass = 'x9#Tq2!vLm8&'": "db_pass = '[REDACTED]'",
        f'é token = "{"3fa9" * 8}"': 'é token = "[REDACTED]"',
        f"request_id: {HIGH_ENTROPY_TOKEN}": None,
        "signing_key = ${SIGNING_KEY}": None,
        "see report_output_2024_backup_v2": None,
    }
    docs = documents(
        spark,
        [(i, f"{generate_text(i)}\n{line}\nEnd.") for i, line in enumerate(lines)],
    )
    expected = [
        (i, f"{generate_text(i)}\n{redacted or line}\nEnd.")
        for i, (line, redacted) in enumerate(lines.items())
    ]
    assert_rows_equal(redact_secrets(docs, model).select("doc_id", "text"), expected)
    assert {row.doc_id for row in list_candidates(docs).collect()} == set(
        range(len(lines))
    )


def test_secret_report_includes_every_base_rule_span(spark, small, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "PassWd",
        "ſecret",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
    ]
    fragments += ["AKIA", "0123456789", "abcdef01", "ABCDEFGH", "é😀", "\n", "x"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    texts += corpora.read(small, "documents").text.tolist()
    corpus_dir = corpora.write_corpus(
        tmp_path, documents=documents(spark, enumerate(texts))
    )

    rows = collect_sorted_rows(queries.secret_report(spark, corpus_dir))
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        findings = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        base_spans = [span for *_, span in findings]
        assert counts == [
            sum(finding[1] == rule_index for finding in findings)
            for rule_index in range(3)
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in base_spans] == base_spans
    assert all(any(row[column] for row in rows) for column in (1, 2, 3))


def test_preserves_edge_case_rows_and_scans_long_text_to_the_end(
    spark, odd, nothing, model
):
    assert_rows_equal(
        redact_secrets(odd, model).select("doc_id", "text"), corpora.EDGE_CASE_ROWS
    )
    scanned = scan_secrets(odd, model)
    assert collect_sorted_rows(scanned.select("secrets")) == [([],)] * len(
        corpora.EDGE_CASE_ROWS
    )
    corpora.assert_passed_through(scanned, "secrets")

    long_docs = documents(spark, [(1, f"{corpora.LONG_TEXT} password: hunter22")])
    assert (
        redact_secrets(long_docs, model).first().text
        == f"{corpora.LONG_TEXT} password: [REDACTED]"
    )
    assert collect_sorted_rows(scan_secrets(nothing, model)) == []


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, True), ("a", "b", "c", None)] * 2]
)
def test_threshold_is_zero_with_too_few_findings(spark, rows):
    schema = "before STRING, value STRING, after STRING, is_secret BOOLEAN"
    assert fit_secret_model(summary_frame(spark, rows, schema)).threshold == 0
