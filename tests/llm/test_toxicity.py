"""Tests for the label model (simulated votes) and toxicity (held-out labels). Abusive text is synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelrank.llm import queries
from reelrank.llm.label_model import fit_label_model
from reelrank.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from reelrank.llm.toxicity_voters import Voters
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from tests.support.tables import assert_rows_equal, collect_sorted_rows


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.7, 0.6, 0.5, 0.4, 0.4], [0.01, 0.03, 0.02, 0.05, 0.2]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    correlated_votes = [
        votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02) for _ in range(2)
    ]
    votes = np.column_stack([votes, *correlated_votes]).astype(int)

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        true_labels @ votes / votes.sum(axis=0), abs=0.03
    )
    assert model.correlations[4, 5] > 0.8 and abs(model.correlations[0, 1]) < 0.1
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.93
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]]))[0] < 0.1


@pytest.mark.parametrize(
    ("text", "voting"),
    [
        ("A classic assessment of the Scunthorpe idiom.", set()),
        ("You are such a complete fool, so shut up.", {"name_calling", "dismissal"}),
        ("IMBÉCILE… Trottel!", {"french", "german", "repeated", "dense"}),
        (
            "I will find you. Drop dead, you 1d1ot",
            {"threat", "death_wish", "masked_word"},
        ),
        ("WE HATE YOU ALL!", {"hatred", "shouting"}),
    ],
)
def test_expected_labeling_functions_fire(text, voting):
    voters = Voters.of()
    (votes,) = voters.votes(voters.ballots(pa.array([text])).to_numpy())
    assert {name for name, vote in zip(voters.names, votes) if vote} == voting


def test_held_out_documents_are_classified_accurately(spark, medium, executed_plans):
    scored = queries.toxicity_scores(spark, medium).toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    held_out = scored[scored.held_out].merge(corpora.read(medium, "labels"))
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.03


def test_classifier_learns_out_of_lexicon_slang_without_labels(spark):
    rng = random.Random(0)
    insults = ["idiot", "loser", "scum", "bastard", "wuxwux", "wuxwux"]
    suffixes = (
        " ".join(rng.sample(insults, 4)) if i % 8 == 0 else "" for i in range(800)
    )
    docs = documents(
        spark,
        [(i, f"{generate_text(i)} {suffix}") for i, suffix in enumerate(suffixes)],
    )
    model = fit_toxicity_model(docs, max_training=600)
    assert collect_sorted_rows(drop_toxic(docs, model).select("doc_id")) == [
        (n,) for n in range(800) if n % 8
    ]

    unseen_docs = documents(
        spark,
        [(0, f"{generate_text('a')} Wuxwux wuxwux, wuxwux!"), (1, generate_text("b"))],
    )
    assert collect_sorted_rows(drop_toxic(unseen_docs, model).select("doc_id")) == [
        (1,)
    ]
    assert model.voter_report().set_index("voter").accuracy["stupidity"] > 0.9


def test_fits_and_scores_edge_case_rows(odd, odd_labels):
    model = fit_toxicity_model(odd, odd_labels)
    scored = score_toxicity(odd, model)
    assert (
        collect_sorted_rows(scored.where("doc_id IN (2, 3, 4, 5)").select("toxicity"))
        == [(0.0,)] * 4
    )
    assert_rows_equal(
        drop_toxic(odd, model).select("doc_id", "text"), corpora.EDGE_CASE_ROWS
    )
    corpora.assert_passed_through(scored, "toxicity")


def test_model_fitted_on_empty_input_drops_no_rows(odd, nothing, odd_labels):
    model = fit_toxicity_model(nothing, odd_labels)
    assert collect_sorted_rows(score_toxicity(nothing, model)) == []
    assert drop_toxic(odd, model).count() == odd.count()
