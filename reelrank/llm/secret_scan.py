"""Detect and redact secrets by scoring regex candidates with a character-level CNN.

The classifier takes each candidate with its surrounding context. Its output is calibrated to a
probability on held-out findings, and the decision threshold is the highest that meets the target
recall on them. Candidates from the base detectors always count as secrets.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, inline
from pyspark.sql.pandas.types import from_arrow_type

from reelrank.llm.bounded import take_smallest, hash_to_uniform
from reelrank.llm.char_cnn import CharCnn, Example
from reelrank.llm.documents import make_text_udf
from reelrank.llm.logistic import fit_logistic, sigmoid
from reelrank.llm.secret_candidates import DETECTORS, Candidate, find_candidates

REDACTION_MARKER = "[REDACTED]"
_CALIBRATION_STRIDE = 4
_LOCATION_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_SECRETS_TYPE = pa.list_(pa.struct([*_LOCATION_FIELDS, ("probability", pa.float64())]))
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        [
            *_LOCATION_FIELDS,
            ("before", pa.string()),
            ("value", pa.string()),
            ("after", pa.string()),
        ]
    )
)


@dataclass(frozen=True)
class SecretModel:
    network: CharCnn
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, examples: list[Example]) -> np.ndarray:
        return sigmoid(self.slope * self.network.log_odds(examples) + self.intercept)

    def secrets(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, str, list[tuple[Candidate, float]]]]:
        """Yield (row index, text, secrets with probabilities) for each row that has candidates."""
        candidates_by_row = find_candidates(texts)
        examples = [
            c.in_context(text)
            for text, candidates in candidates_by_row.values()
            for c in candidates
        ]
        probabilities = iter(self.probabilities(examples).tolist())
        for row, (text, candidates) in candidates_by_row.items():
            scored = zip(candidates, probabilities)
            yield row, text, [
                (c, p) for c, p in scored if c.is_base or p >= self.threshold
            ]


def list_candidates(docs: DataFrame) -> DataFrame:
    """Return (doc_id, kind, start, end, before, value, after) per candidate for hand labelling."""

    def extract_candidates(texts: pa.Array) -> pa.Array:
        rows = [[] for _ in texts]
        for row, (text, candidates) in find_candidates(texts).items():
            rows[row] = [(*_get_location(c), *c.in_context(text)) for c in candidates]
        return pa.array(rows, _CANDIDATES_TYPE)

    candidates_udf = make_text_udf(
        extract_candidates, from_arrow_type(_CANDIDATES_TYPE).simpleString()
    )
    return docs.select("doc_id", inline(candidates_udf("text")))


def fit_secret_model(
    findings: DataFrame,
    min_recall: float = 0.98,
    max_findings: int = 20_000,
    epochs: int = 4,
    seed: int = 0,
) -> SecretModel:
    """Train on at most ``max_findings`` distinct ``findings`` (before, value, after, is_secret).

    A quarter is held out for Platt scaling and threshold selection. The threshold gives an expected
    recall of at least ``min_recall`` on new secrets from the same distribution and is capped at
    0.5. If there are too few secrets to guarantee that recall, every candidate is accepted.
    Unlabelled findings are ignored, and null text fields are treated as empty strings.
    """
    text_cols = ["before", "value", "after"]
    deduplicated = (
        findings.select(*text_cols, "is_secret")
        .dropna(subset="is_secret")
        .fillna("")
        .distinct()
    )
    sample = take_smallest(
        deduplicated, hash_to_uniform(*deduplicated.columns), max_findings
    ).collect()
    train_rows = [row for i, row in enumerate(sample) if i % _CALIBRATION_STRIDE]
    network = CharCnn.train(*_examples_and_targets(train_rows), epochs, seed)

    examples, targets = _examples_and_targets(sample[::_CALIBRATION_STRIDE])
    log_odds = network.log_odds(examples)
    (slope,), intercept = fit_logistic(log_odds[:, None], targets, ridge=1.0)
    positive_probs = np.sort(sigmoid(slope * log_odds[targets == 1] + intercept))
    threshold_rank = math.floor((1 - min_recall) * (len(positive_probs) + 1))
    threshold = min(float(positive_probs[:threshold_rank].max(initial=0)), 0.5)
    return SecretModel(network, float(slope), intercept, threshold)


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add a ``secrets`` array of (kind, start, end, probability), sorted by start, then detector.

    Positions are zero-based code point offsets with exclusive ends. Null and empty texts get an
    empty array.
    """

    def scan(texts: pa.Array) -> pa.Array:
        rows = [[] for _ in range(len(texts))]
        for row, _, secrets in model.secrets(texts):
            rows[row] = [
                (*_get_location(secret), probability) for secret, probability in secrets
            ]
        return pa.array(rows, _SECRETS_TYPE)

    scan_udf = make_text_udf(scan, from_arrow_type(_SECRETS_TYPE).simpleString())
    return docs.withColumn("secrets", scan_udf("text"))


def redact_secrets(
    docs: DataFrame, model: SecretModel, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each secret value in ``text`` with ``marker``, merging overlapping spans.

    No rows are dropped. Texts without secrets are unchanged, and nulls are preserved.
    """

    def redact(texts: pa.Array) -> pa.Array:
        rows = [None] * len(texts)
        for row, text, secrets in model.secrets(texts):
            segments, cursor = [], 0
            for start, end in sorted(
                (secret.value_start, secret.value_end) for secret, _ in secrets
            ):
                if start >= cursor:
                    segments.append(text[cursor:start])
                cursor = max(cursor, end)
            rows[row] = marker.join([*segments, text[cursor:]])
        return pa.array(rows, pa.string())

    return docs.withColumn(
        "text", coalesce(make_text_udf(redact, "STRING")("text"), "text")
    )


def _get_location(candidate: Candidate) -> tuple[str, int, int]:
    return DETECTORS[candidate.detector].kind, candidate.start, candidate.end


def _examples_and_targets(rows: list) -> tuple[list[Example], np.ndarray]:
    return [row[:3] for row in rows], np.array([float(row[3]) for row in rows])
