"""Score toxicity by weak supervision (data programming; Ratner et al., 2016).

1. Lexicons and patterns act as labelling functions (voters) on every document. If labels are
   available, additional lexicons are mined to cover languages and slang the curated lists miss.
2. A generative label model estimates the voters' accuracies and correlations from the votes on the
   whole corpus, and gives each document a posterior probability of being toxic.
3. A linear classifier over words and stems is trained on those posteriors. It produces the final
   score, which lets the model generalize to words that no voter covers.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from reelrank.llm.bounded import sample_labels, hash_to_uniform
from reelrank.llm.documents import make_text_udf
from reelrank.llm.label_model import LabelModel, fit_label_model
from reelrank.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from reelrank.llm.terms import (
    collect_term_counts,
    count_terms,
    select_discriminative_terms,
)
from reelrank.llm.toxicity_voters import Voters
from reelrank.llm.words import split_letters
from reelrank.workspace import materialize

TOXICITY_THRESHOLD = 0.3
_N_MINED_LEXICONS = 4
# Minimums for a mined term: fraction of occurrences in toxic texts, and count in uncovered ones.
_LEAST_PRECISION, _LEAST_OCCURRENCES = 0.7, 6
# Cap on a term's count per text, and the text length in words above which counts are scaled down.
_MOST_OCCURRENCES, _FULL_WEIGHT_WORDS = 5, 100


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    label_model: LabelModel
    vocabulary: pd.Index
    weights: np.ndarray
    intercept: float

    def probability(self, text: Column | str) -> Column:
        """Return the linear classifier's toxicity probability, or 0 for text with no words."""

        def score(texts: pa.Array) -> pa.Array:
            words = split_letters(texts)
            features = _build_features(
                count_terms(words, self.vocabulary), words.counts
            )
            return pa.array(
                sigmoid(features @ self.weights + self.intercept) * (words.counts > 0)
            )

        return make_text_udf(score, "DOUBLE")(text)

    def voter_report(self) -> pd.DataFrame:
        """Return each voter's estimated accuracy and the voter it is most correlated with."""
        names = np.array(self.voters.names)
        correlations = np.where(
            np.eye(len(names)), -np.inf, self.label_model.correlations
        )
        return pd.DataFrame(
            {
                "voter": names,
                "accuracy": self.label_model.accuracies,
                "closest_voter": names[correlations.argmax(axis=1)],
                "correlation": correlations.max(axis=1),
            }
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Voters | None = None,
    max_labelled: int = 20_000,
    max_training: int = 30_000,
    max_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, using ``labels`` (doc_id, toxic) if provided.

    The label model is fitted on vote counts from all documents. At most ``max_labelled`` labels are
    used, and null labels are ignored. The classifier trains on at most ``max_training`` distinct
    texts, sampled by hash, using the ``max_terms`` terms most associated with high posteriors. If
    no voter ever fires, or there are no documents, every text gets a low score.
    """
    if labels is None:
        labels = docs.select("doc_id", lit(0).alias("toxic")).limit(0)
    labels = sample_labels(labels, "toxic", max_labelled)
    docs = docs.select("doc_id", "text").join(labels, "doc_id", "left")
    base_voters = voters or Voters.of()
    mined_lexicons = _mine_lexicons(docs, base_voters, max_labelled, max_terms)
    voters = Voters({**base_voters.lexicons, **mined_lexicons}, base_voters.patterns)

    vote_counts = (
        docs.select(voters.ballot("text").alias("ballot"), "label")
        .groupBy("ballot", "label")
        .count()
        .toArrow()
        .sort_by([("ballot", "ascending"), ("label", "ascending")])
    )
    bitmasks, known_labels, counts = (
        column.to_numpy() for column in vote_counts.columns
    )
    label_model = fit_label_model(voters.votes(bitmasks), counts, known_labels)

    sample = _sample_weak_labels(
        docs, voters, label_model, max_training / max(int(counts.sum()), 1)
    )
    vocabulary = select_discriminative_terms(sample, max_terms)
    term_counts, n_words, targets = collect_term_counts(
        sample, vocabulary, max_training
    )
    features = _build_features(term_counts, n_words)
    weights, intercept = fit_logistic(
        features, targets, lasso=0.3, ridge=0.03, prior=0.1
    )
    return ToxicityModel(voters, label_model, vocabulary, weights, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column in [0, 1]. Null text and text with no words score 0."""
    return docs.withColumn("toxicity", model.probability("text"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(model.probability("text") < threshold)


def _build_features(counts: SparseMatrix, n_words: np.ndarray) -> SparseMatrix:
    length_norm = np.sqrt(np.maximum(n_words / _FULL_WEIGHT_WORDS, 1))
    values = np.minimum(counts.values / length_norm[counts.rows], _MOST_OCCURRENCES)
    return SparseMatrix(counts.rows, counts.columns, values, counts.shape)


def _sample_weak_labels(
    docs: DataFrame, voters: Voters, label_model: LabelModel, fraction: float
) -> DataFrame:
    """Sample a fraction of the distinct texts, filling missing labels with the posterior."""

    def compute_posterior(texts: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(voters.votes(voters.ballots(texts).to_numpy()))
        )

    return materialize(
        docs.where(hash_to_uniform("text") <= fraction)
        .groupBy("text")
        .agg(avg("label").alias("label"))
        .withColumn(
            "label",
            coalesce("label", make_text_udf(compute_posterior, "DOUBLE")("text")),
        )
    )


def _mine_lexicons(
    docs: DataFrame, base_voters: Voters, max_labelled: int, max_terms: int
) -> dict[str, np.ndarray]:
    """Mine high-precision terms that cover the toxic texts missed by ``base_voters``.

    Terms are assigned to lexicons round-robin. Greedy set cover avoids selecting the benign rare
    words of a toxic text that has many near-duplicates.
    """
    sample = materialize(
        docs.where(col("label").isNotNull())
        .groupBy("text")
        .agg(avg("label").alias("label"))
        .where((col("label") == 0) | (base_voters.ballot("text") == 0))
    )
    vocabulary = select_discriminative_terms(sample, max_terms)
    counts, _, labels = collect_term_counts(sample, vocabulary, max_labelled)
    occurrences = np.minimum(counts.values, _MOST_OCCURRENCES)

    def sum_by_term(values: np.ndarray) -> np.ndarray:
        return np.bincount(counts.columns, values, len(vocabulary))

    is_precise = (
        sum_by_term(occurrences * (labels[counts.rows] - _LEAST_PRECISION)) >= 0
    )
    uncovered, selected = labels.copy(), []
    while True:
        has_min_support = sum_by_term(uncovered[counts.rows]) >= 2
        gains = (is_precise & has_min_support) * sum_by_term(
            uncovered[counts.rows] * occurrences
        )
        if gains.max(initial=0) < _LEAST_OCCURRENCES:
            break
        selected.append(gains.argmax())
        uncovered[counts.rows[counts.columns == selected[-1]]] = 0
    terms = vocabulary.to_numpy()[selected]
    return {
        f"mined_{i + 1}": terms[i::_N_MINED_LEXICONS] for i in range(_N_MINED_LEXICONS)
    }
