"""Tokenize batches of texts into NumPy arrays without creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.llm.arrays import counts_to_offsets, counts_to_parent_indices, ranges

_LANE_BYTES = 8
_LANE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(_LANE_BYTES + 1)], np.uint64)
_RADIX = 0x9E3779B97F4A7C15
_SPACE = ord(" ")


def _build_translation_table(word_byte_pattern: bytes) -> bytes:
    """Build a translation table that lowercases A-Z and maps non-word bytes to spaces."""
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(
        byte.lower() if re.match(word_byte_pattern, byte) else b" "
        for byte in all_bytes
    )


# All three tables treat non-ASCII characters as word characters.
NON_SPACE = _build_translation_table(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = _build_translation_table(rb"[0-9A-Za-z\x80-\xff]")
_ALPHABETIC = _build_translation_table(rb"[A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class TokenizedTexts:
    """Concatenated texts, each prefixed with a space, with their words' byte offsets and hashes."""

    raw: np.ndarray  # the original UTF-8 bytes
    folded: np.ndarray  # the same bytes, normalized by the translation table
    text_starts: np.ndarray
    text_ends: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray  # text i has the words from offsets[i] up to offsets[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_parent_indices(self.counts)


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Tokenize texts into maximal runs of the table's word bytes. Null text has no words."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    empty = pa.scalar(b"", binary.type)
    space = pa.scalar(b" ", binary.type)
    prefixed = pc.binary_join_element_wise(empty, binary, space)
    bounds = counts_to_offsets(pc.binary_length(prefixed).to_numpy())
    raw = b"".join(
        [memoryview(prefixed.buffers()[2] or b"")[: bounds[-1]], b" " * 2 * _LANE_BYTES]
    )
    folded = np.frombuffer(raw.translate(translation_table), np.uint8)

    in_word = folded != _SPACE
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    return TokenizedTexts(
        raw=np.frombuffer(raw, np.uint8),
        folded=folded,
        text_starts=bounds[:-1] + 1,
        text_ends=bounds[1:],
        starts=starts,
        ends=ends,
        hashes=hash_slices(folded, starts, ends),
        offsets=np.searchsorted(starts, bounds),
    )


def split_letters(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercased runs of letters and combining marks, in any script."""
    non_letter_pattern = r"[^\x00-\x7F\p{L}\p{M}]+"
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), non_letter_pattern, " "
    )
    return split_words(normalized, _ALPHABETIC)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte slices to 64 bits, 8 bytes at a time. ``data`` must end with 8 padding bytes."""
    lanes = np.ndarray(len(data) - _LANE_BYTES + 1, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64_finalize(
        lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE_BYTES)]
    )
    hashes += lengths.astype(np.uint64)

    long_slices = np.flatnonzero(lengths > _LANE_BYTES)
    n_extra_lanes = (lengths[long_slices] - 1) // _LANE_BYTES
    slice_idx = np.repeat(long_slices, n_extra_lanes)
    lane_idx = ranges(np.ones_like(long_slices), n_extra_lanes)
    lane_starts = starts[slice_idx] + _LANE_BYTES * lane_idx
    lane_hashes = splitmix64_finalize(
        lanes[lane_starts]
        & _LANE_MASKS[np.minimum(ends[slice_idx] - lane_starts, _LANE_BYTES)]
    )
    lane_hashes = splitmix64_finalize(lane_hashes + lane_idx.astype(np.uint64))
    hashes[long_slices] += np.add.reduceat(
        lane_hashes, counts_to_offsets(n_extra_lanes)[:-1]
    )
    return splitmix64_finalize(hashes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash whole strings, consistently with :func:`hash_slices` on the same bytes within a text."""
    tokenized = split_words(strings, NON_SPACE)
    return hash_slices(tokenized.raw, tokenized.text_starts, tokenized.text_ends)


def hash_word_ranges(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute 64-bit polynomial rolling hashes of word ranges, in O(1) each using prefix sums."""
    powers = np.cumprod(np.full(len(hashes), _RADIX, np.uint64))
    inverse_powers = np.cumprod(np.full(len(hashes), pow(_RADIX, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return splitmix64_finalize(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
