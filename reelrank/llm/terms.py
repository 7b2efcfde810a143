"""Bag-of-words features over hashed words and stems, with supervised feature selection."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    log,
    try_divide,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.arrays import (
    distinct_per_list,
    lists,
    counts_to_parent_indices,
    make_struct_array,
)
from reelrank.llm.documents import Batches, map_texts, iter_chunks, make_text_udf
from reelrank.llm.logistic import SparseMatrix
from reelrank.llm.words import TokenizedTexts, hash_slices, split_letters

# Stem lengths in bytes. A stem is a prefix of a longer word, used to group its inflected forms.
_STEM_BYTES = (4, 5, 6, 7)


def term_occurrences(words: TokenizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (term hashes, word indices) for whole words, then for each stem length."""
    yield words.hashes, np.arange(len(words.hashes))
    for n_bytes in _STEM_BYTES:
        word_idx = np.flatnonzero(words.ends - words.starts > n_bytes)
        starts = words.starts[word_idx]
        yield ~hash_slices(words.folded, starts, starts + n_bytes), word_idx


def count_terms(words: TokenizedTexts, vocabulary: pd.Index) -> SparseMatrix:
    """Build the document-term count matrix for ``vocabulary``."""
    word_to_text, flat_idx = words.owners, []
    for hashes, word_idx in term_occurrences(words):
        term_idx = vocabulary.get_indexer(hashes)
        flat_idx.append(
            word_to_text[word_idx[term_idx >= 0]] * len(vocabulary)
            + term_idx[term_idx >= 0]
        )
    flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
    rows, columns = np.divmod(flat_idx, max(len(vocabulary), 1))
    return SparseMatrix(rows, columns, counts, (len(words.counts), len(vocabulary)))


def select_discriminative_terms(sample: DataFrame, max_terms: int) -> pd.Index:
    """Select the top positive-class terms in ``sample`` (text, label) by likelihood ratio."""
    base_rate = sample.agg(avg("label")).first()[0] or 0.0
    n, positive = col("n"), col("positive")

    def log_likelihood_term(observed: Column, expected_rate: float) -> Column:
        return zeroifnull(observed * log(try_divide(observed, n * expected_rate)))

    log_likelihood_ratio = F.round(
        log_likelihood_term(positive, base_rate)
        + log_likelihood_term(n - positive, 1 - base_rate),
        6,
    )
    top_terms = (
        map_texts(
            sample,
            _count_document_frequencies,
            "term BIGINT, n BIGINT, positive DOUBLE",
        )
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
        .where((n > 1) & (positive > n * min(3 * base_rate, (1 + base_rate) / 2)))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .limit(max_terms)
    )
    return pd.Index(top_terms.toArrow()["term"].to_numpy().view(np.uint64))


def collect_term_counts(
    sample: DataFrame, vocabulary: pd.Index, max_rows: int
) -> tuple[SparseMatrix, np.ndarray, np.ndarray]:
    """Collect term counts, word counts and labels for at most ``max_rows`` (text, label) rows."""
    return_type = "n_words BIGINT, terms ARRAY<STRUCT<term: INT, n: INT>>"
    bag_of_words = inline(
        array(make_text_udf(partial(_to_bag_of_words, vocabulary), return_type)("text"))
    )
    features = sample.select(xxhash64("text").alias("draw"), "label", bag_of_words)
    table = features.orderBy("draw").limit(max_rows).toArrow()
    term_lists = table["terms"].combine_chunks()
    columns, counts = (field.to_numpy() for field in term_lists.flatten().flatten())
    rows = counts_to_parent_indices(term_lists.value_lengths().to_numpy())
    matrix = SparseMatrix(rows, columns, counts, (len(table), len(vocabulary)))
    return matrix, table["n_words"].to_numpy(), table["label"].to_numpy()


def _to_bag_of_words(vocabulary: pd.Index, texts: pa.Array) -> pa.Array:
    words = split_letters(texts)
    counts = count_terms(words, vocabulary)
    entries = make_struct_array(
        term=counts.columns.astype(np.int32), n=counts.values.astype(np.int32)
    )
    offsets = np.searchsorted(counts.rows, np.arange(len(texts) + 1))
    return make_struct_array(n_words=words.counts, terms=lists(offsets, entries))


def _count_document_frequencies(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            words = split_letters(batch["text"][chunk])
            labels = batch["label"][chunk].to_numpy()
            for hashes, word_idx in term_occurrences(words):
                distinct_hashes, _, offsets = distinct_per_list(
                    hashes, np.searchsorted(word_idx, words.offsets)
                )
                term_idx, terms = pd.factorize(distinct_hashes.view(np.int64))
                positive = np.bincount(term_idx, np.repeat(labels, np.diff(offsets)))
                yield pa.record_batch(
                    {
                        "term": terms,
                        "n": np.bincount(term_idx),
                        "positive": positive.astype(float),
                    }
                )
