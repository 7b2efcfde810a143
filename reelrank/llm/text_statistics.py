"""Language-agnostic text statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from reelrank.llm.arrays import (
    distinct_per_list,
    list_sums,
    counts_to_parent_indices,
    ranges,
    make_struct_array,
)
from reelrank.llm.documents import make_text_udf
from reelrank.llm.words import NON_SPACE, TokenizedTexts, hash_word_ranges, split_words

_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "space_share": string.whitespace,
    "punctuation_share": _PUNCTUATION,
    "exclamation_share": "!?",
    "symbol_share": "".join(sorted(set(string.punctuation) - set(_PUNCTUATION + "!?"))),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "n_words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "letter_word_share",
    "sentence_end_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of :data:`STATISTICS`. All fields are 0 for null or empty text."""
    return_type = ", ".join(f"{name} DOUBLE" for name in STATISTICS)
    return make_text_udf(_compute_statistics, return_type)(text)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts, NON_SPACE)
    stats = (
        _byte_statistics(words)
        | _word_statistics(words)
        | _repetition_statistics(words)
        | _line_statistics(words)
    )
    return make_struct_array(
        **{name: stats[name].astype(np.float64) for name in STATISTICS}
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _byte_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    raw = words.raw.tobytes()

    def compute_byte_share(chars: str) -> np.ndarray:
        mask = raw.translate(bytes(chr(value) in chars for value in range(256)))
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        start_idx, end_idx = np.searchsorted(
            positions, [words.text_starts, words.text_ends]
        )
        return _safe_ratio(end_idx - start_idx, words.text_ends - words.text_starts)

    return {name: compute_byte_share(chars) for name, chars in _BYTE_CLASSES.items()}


def _word_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    lengths = words.ends - words.starts
    first_byte = words.folded[words.starts]
    per_word = {
        "mean_word_length": lengths,
        "short_word_share": (lengths >= 2) & (lengths <= 3),
        "long_word_share": lengths > 20,
        "letter_word_share": (first_byte - ord("a") < 26) | (first_byte >= 0x80),
        "sentence_end_share": words.raw[words.ends - 1] == ord("."),
    }
    means = {
        name: _safe_ratio(list_sums(values, words.offsets), words.counts)
        for name, values in per_word.items()
    }
    return {"n_words": words.counts, **means}


def _repetition_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    _, occurrences, offsets = distinct_per_list(words.hashes, words.offsets)
    top_word_counts = np.zeros_like(words.counts)
    np.maximum.at(
        top_word_counts, counts_to_parent_indices(np.diff(offsets)), occurrences
    )

    word_to_text = words.owners
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        word_to_text[1:] == word_to_text[:-1]
    )
    trigram_starts = ranges(words.offsets[:-1], np.maximum(words.counts - 2, 0))
    return {
        "distinct_word_share": _safe_ratio(np.diff(offsets), words.counts),
        "top_word_share": _safe_ratio(top_word_counts, words.counts),
        "stutter_share": _safe_ratio(
            np.bincount(word_to_text[1:][repeats_previous], None, len(top_word_counts)),
            words.counts,
        ),
        "repeated_trigram_share": _repeated_share(
            words, trigram_starts, trigram_starts + 3
        ),
    }


def _line_statistics(words: TokenizedTexts) -> dict[str, np.ndarray]:
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.raw == ord("\n")))
    bounds = np.union1d(line_starts, words.offsets)
    return {
        "words_per_line": _safe_ratio(
            words.counts, np.diff(np.searchsorted(bounds, words.offsets))
        ),
        "repeated_line_share": _repeated_share(words, bounds[:-1], bounds[1:]),
    }


def _repeated_share(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's word ranges that duplicate an earlier one in that text."""
    offsets = np.searchsorted(starts, words.offsets)
    _, _, distinct_offsets = distinct_per_list(
        hash_word_ranges(words.hashes, starts, ends), offsets
    )
    return _safe_ratio(np.diff(offsets) - np.diff(distinct_offsets), np.diff(offsets))
