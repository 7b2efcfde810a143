"""Tests for the vectorized tokenizer and its hashes against regex and tuple references."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import words as tokenizer
from reelrank.llm.arrays import slice_by_size, distinct_per_list, counts_to_offsets
from reelrank.llm.logistic import SparseMatrix, fit_logistic, sigmoid

hypothesis_settings = settings(max_examples=100, deadline=None, database=None)
TEXTS = st.lists(
    st.none() | st.text("aaaaaaabB1é \n\x0b\x00_İ😀", max_size=60), max_size=6
)


@pytest.mark.parametrize(
    ("alphabet", "word"),
    [
        (tokenizer.NON_SPACE, rb"[^\x20\x09-\x0D]+"),
        (tokenizer.ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["non_space", "alphanumeric"],
)
@hypothesis_settings
@given(TEXTS)
def test_tokens_match_regex_and_share_hashes_only_if_equal(alphabet, word, texts):
    result = tokenizer.split_words(
        pa.array(["sliced off", *texts], pa.string())[1:], alphabet
    )
    expected = [re.findall(word, (text or "").encode().lower()) for text in texts]
    tokens = [result.folded[a:b].tobytes() for a, b in zip(result.starts, result.ends)]
    assert result.counts.tolist() == [len(doc_tokens) for doc_tokens in expected]
    assert tokens == [token for doc_tokens in expected for token in doc_tokens]
    assert (
        len(set(zip(tokens, result.hashes)))
        == len(set(tokens))
        == len(set(result.hashes))
    )
    assert (
        tokenizer.hash_strings(pa.array(tokens, pa.string())).tolist()
        == result.hashes.tolist()
    )


@hypothesis_settings
@given(st.lists(st.sampled_from("ab"), min_size=1, max_size=12))
def test_ngram_hashes_depend_on_content_not_position(letters):
    word_hashes = tokenizer.hash_strings(pa.array(letters))
    starts, ends = np.triu_indices(len(letters) + 1, 1)
    ngrams = [tuple(letters[a:b]) for a, b in zip(starts, ends)]
    ngram_hashes = tokenizer.hash_word_ranges(word_hashes, starts, ends)
    assert (
        len(set(zip(ngrams, ngram_hashes)))
        == len(set(ngrams))
        == len(set(ngram_hashes))
    )


@hypothesis_settings
@given(st.lists(st.lists(st.integers(0, 3), max_size=5), max_size=5))
def test_lists_are_deduplicated_independently(lists):
    flat = np.array([value for sublist in lists for value in sublist], np.int64)
    values, counts, offsets = distinct_per_list(
        flat, counts_to_offsets([len(x) for x in lists])
    )
    for sublist, start, end in zip(lists, offsets, offsets[1:]):
        assert values[start:end].tolist() == sorted(set(sublist))
        assert counts[start:end].tolist() == [
            sublist.count(x) for x in sorted(set(sublist))
        ]


def test_slices_respect_size_limit_and_cover_all_items():
    slices = slice_by_size(np.array([3, 3, 9, 0, 5, 1, 1]), most=6)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_lasso_meets_optimality_conditions_for_dense_and_sparse_features():
    rng = np.random.default_rng(0)
    dense = (rng.random((600, 8)) < 0.4).astype(float)
    targets = (rng.random(600) < sigmoid(3 * dense[:, 0] - 2 * dense[:, 1])).astype(
        float
    )
    sparse = SparseMatrix(*np.nonzero(dense), dense[dense > 0], dense.shape)
    for features in (dense, sparse):
        weights, intercept = fit_logistic(features, targets, lasso=12.0)
        gradient = dense.T @ (sigmoid(dense @ weights + intercept) - targets)
        assert np.flatnonzero(weights).tolist() == [0, 1]
        assert gradient[:2] == pytest.approx([-12, 12], abs=0.5)
        assert np.abs(gradient[2:]).max() < 12
