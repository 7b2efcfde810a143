"""Fingerprint texts with closed syncmers (Edgar, 2021), and align the fingerprints by position.

A substring of ``k`` characters (a k-mer) is an anchor if its minimum-hash substring of ``s``
characters (an s-mer) is at its start or end. This depends only on the k-mer, so a passage has the
same anchors wherever it appears. Consecutive anchors are at most ``k - s`` characters apart, and
the anchor density is about ``2 / (k - s + 1)``.

A fingerprint is the Base64 encoding of all anchors in order, each stored as a 32-bit hash and a
one-byte gap from the previous anchor. A text too short to contain an anchor is hashed as a single
anchor, so only null or empty texts have empty fingerprints. Positions are 0-based code point
offsets.
"""

import base64
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline

from reelrank.llm.arrays import lists, counts_to_offsets, make_struct_array
from reelrank.llm.documents import make_text_udf

_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
_ALIGNMENT_SCHEMA = "likeness DOUBLE, passages ARRAY<STRUCT<start: BIGINT, other_start: BIGINT, length: BIGINT>>"
_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class SyncmerConfig:
    """The k-mer and s-mer lengths. Fingerprints are only comparable under the same config."""

    k: int = 32
    s: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k <= self.s + 255:
            raise ValueError("k must exceed s by 1 to 255, and s must be positive")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of each value in a text column."""
        return make_text_udf(self._fingerprints, "STRING", _CHUNK_BYTES)(text)

    def align(self, fingerprint: Column | str, other: Column | str) -> Column:
        """Align two fingerprints and return a struct of ``likeness`` and shared ``passages``.

        The n-th occurrence of an anchor on one side is matched with its n-th on the other.
        ``likeness`` is the Dice similarity: the fraction of both sides' anchors that are matched,
        or 1 if neither has any. A passage is a run of two or more consecutive matches with the
        same offset between the texts.
        """
        return make_text_udf(self._alignments, _ALIGNMENT_SCHEMA, _CHUNK_BYTES)(
            fingerprint, other
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_pylist()
        padded = "".join([*strings, " " * self.k])
        positions, hashes = self._anchors(
            np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        )
        text_offsets = counts_to_offsets(np.array([len(string) for string in strings]))
        starts = np.searchsorted(positions, text_offsets[:-1])
        ends = np.searchsorted(positions, text_offsets[1:] - self.k, "right")

        records = np.empty(len(positions), _ANCHOR_DTYPE)
        records["hash"], records["gap"] = hashes, np.diff(positions, prepend=0)
        has_anchor = starts < ends
        records["gap"][starts[has_anchor]] = (
            positions[starts[has_anchor]] - text_offsets[:-1][has_anchor]
        )
        packed = (
            (
                records[start:end].tobytes()
                if start < end
                else _encode_single_anchor(string)
            )
            for string, start, end in zip(strings, starts.tolist(), ends.tolist())
        )
        return pa.array([base64.b64encode(anchors) for anchors in packed], pa.string())

    def _anchors(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and hashes of the closed syncmers."""
        smer_hashes = hash_substrings(code_points, self.s)
        max_offset = self.k - self.s
        window_min = _sliding_minimum(smer_hashes, max_offset + 1)
        positions = np.flatnonzero(
            (smer_hashes[:-max_offset] == window_min)
            | (smer_hashes[max_offset:] == window_min)
        )
        hashes = np.zeros(len(positions), np.uint32)
        for offset in (*range(0, max_offset, self.s), max_offset):
            hashes = _murmur3_finalize(hashes + smer_hashes[positions + offset])
        return positions, hashes

    def _alignments(
        self, fingerprints: pa.Array, other_fingerprints: pa.Array
    ) -> pa.Array:
        left = _Anchors.of(fingerprints)
        right = _Anchors.of(other_fingerprints)
        left_idx, right_idx = _match_occurrences(left.keys, right.keys)
        n_matched = np.diff(np.searchsorted(left_idx, left.offsets))
        n_anchors = np.diff(left.offsets) + np.diff(right.offsets)
        similarity = np.where(
            n_anchors > 0, 2 * n_matched / np.maximum(n_anchors, 1), 1.0
        )

        left_pos = left.places[left_idx]
        right_pos = right.places[right_idx]
        continues_run = np.zeros(len(left_idx) + 1, bool)
        continues_run[1:-1] = (np.diff(left_idx) == 1) & (
            np.diff(left_pos) == np.diff(right_pos)
        )
        continues_run[np.searchsorted(left_idx, left.offsets)] = False
        run_starts = np.flatnonzero(~continues_run[:-1] & continues_run[1:])
        run_ends = np.flatnonzero(continues_run[:-1] & ~continues_run[1:])
        passages = make_struct_array(
            start=left_pos[run_starts],
            other_start=right_pos[run_starts],
            length=left_pos[run_ends] - left_pos[run_starts] + self.k,
        )
        offsets = np.searchsorted(left_idx[run_starts], left.offsets)
        return make_struct_array(likeness=similarity, passages=lists(offsets, passages))


def fingerprint_documents(
    docs: DataFrame, config: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Add a ``fingerprint`` column. Identical texts have identical fingerprints."""
    return docs.withColumn("fingerprint", config.fingerprint("text"))


def explode_anchors(fingerprinted_docs: DataFrame) -> DataFrame:
    """Return one (doc_id, position, anchor) row per anchor, for looking up passages with a join."""
    decode_udf = make_text_udf(
        _decode_anchors, "ARRAY<STRUCT<position: BIGINT, anchor: BIGINT>>"
    )
    return fingerprinted_docs.select("doc_id", inline(decode_udf("fingerprint")))


def hash_substrings(code_points: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of every substring of ``length`` code points."""
    n_substrings = len(code_points) - length + 1
    hashes = code_points[:n_substrings].copy()
    for offset in range(1, length):
        hashes *= np.uint32(0x9E3779B1)
        hashes += code_points[offset : offset + n_substrings]
    return _murmur3_finalize(hashes)


@dataclass(frozen=True)
class _Anchors:
    """The decoded anchors of a batch of fingerprints, as flat arrays with per-row offsets."""

    offsets: np.ndarray
    places: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, fingerprints: pa.Array) -> "_Anchors":
        packed = [
            base64.b64decode(fingerprint) for fingerprint in fingerprints.to_pylist()
        ]
        counts = np.array(
            [len(buffer) // _ANCHOR_DTYPE.itemsize for buffer in packed], np.int64
        )
        records = np.frombuffer(b"".join(packed), _ANCHOR_DTYPE)
        offsets = counts_to_offsets(counts)
        cumulative_gaps = counts_to_offsets(records["gap"])
        positions = cumulative_gaps[1:] - np.repeat(
            cumulative_gaps[offsets[:-1]], counts
        )
        return cls(offsets, positions, records["hash"].astype(np.int64))

    @property
    def keys(self) -> np.ndarray:
        """Composite (row index, hash) keys, so anchors only match within the same row."""
        counts = np.diff(self.offsets)
        return np.repeat(np.arange(len(counts)) << 32, counts) | self.hashes


def _decode_anchors(fingerprints: pa.Array) -> pa.Array:
    anchors = _Anchors.of(fingerprints)
    return lists(
        anchors.offsets,
        make_struct_array(position=anchors.places, anchor=anchors.hashes),
    )


def _match_occurrences(
    keys: np.ndarray, other_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return paired indices of each key's n-th occurrence in both arrays, in ``keys`` order."""
    order = np.argsort(keys, stable=True)
    other_order = np.argsort(other_keys, stable=True)
    keys = keys[order]
    other_keys = np.append(other_keys[other_order], -1)
    occurrence = np.arange(len(keys)) - np.searchsorted(keys, keys)
    candidate_idx = np.minimum(
        np.searchsorted(other_keys[:-1], keys) + occurrence, len(other_keys) - 1
    )
    is_match = other_keys[candidate_idx] == keys
    other_idx = np.full(len(keys), -1)
    other_idx[order[is_match]] = other_order[candidate_idx[is_match]]
    matched_idx = np.flatnonzero(other_idx >= 0)
    return matched_idx, other_idx[matched_idx]


def _encode_single_anchor(text: str) -> bytes:
    return (
        np.array((zlib.crc32(text.encode()), 0), _ANCHOR_DTYPE).tobytes()
        if text
        else b""
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _murmur3_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finalizer to unsigned 32-bit integers."""
    values = values ^ (values >> 16)
    values *= np.uint32(0x85EBCA6B)
    values ^= values >> 13
    values *= np.uint32(0xC2B2AE35)
    values ^= values >> 16
    return values
