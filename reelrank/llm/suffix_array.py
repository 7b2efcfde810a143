"""Suffix array construction and exact-match search over one shard of word ids.

Word ids are positive integers. ``SEPARATOR_ID`` ends a text or replaces a word that cannot match,
so no match crosses it. Every sequence must end with it.
"""

from dataclasses import dataclass

import numpy as np

from reelrank.llm.arrays import slice_by_size, run_start_mask, ranges

SEPARATOR_ID = 0
_MAX_OCCURRENCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SuffixArray:
    """``order`` holds the offsets of the suffixes of ``words``, sorted up to their first separator."""

    words: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray) -> "SuffixArray":
        """Build by prefix doubling (Larsson and Sadakane), sorting only tied suffixes each pass."""
        order = np.flatnonzero(words != SEPARATOR_ID)
        ranks = words.astype(np.int64)
        radix = max(len(order), int(words.max())) + 1
        separators = np.flatnonzero(words == SEPARATOR_ID)
        suffix_lengths = np.repeat(
            separators, np.diff(separators, prepend=-1)
        ) - np.arange(len(words))

        tied, depth = np.arange(len(order)), 1
        while len(tied):
            suffixes = order[tied]
            keys = ranks[suffixes] * radix + ranks[suffixes + depth]
            sort_idx = np.argsort(keys)
            suffixes = suffixes[sort_idx]
            is_group_start = run_start_mask(keys[sort_idx])
            order[tied] = suffixes
            ranks[suffixes] = (
                np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
            )
            depth *= 2
            is_singleton = is_group_start & np.append(is_group_start[1:], True)
            tied = tied[~is_singleton & (suffix_lengths[suffixes] >= depth)]
        return cls(words, order)

    def search(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each slice of ``query``, return the range of ``order`` whose suffixes start with it."""
        first_words = self.words[self.order]
        low = np.searchsorted(first_words, query[starts], "left")
        high = np.searchsorted(first_words, query[starts], "right")
        active = np.arange(len(starts))
        for depth in range(1, int(lengths.max(initial=0))):
            active = active[(low[active] < high[active]) & (lengths[active] > depth)]
            targets = query[starts[active] + depth]
            low[active] = self._first_not_below(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_not_below(
                targets + 1, depth, low[active], high[active]
            )
        return low, high

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run a vectorized lower-bound binary search on the word at ``depth`` within each range."""
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.words[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the maximal exact matches as (shard position, query position, length).

        The hits within one long match lie on the same diagonal. Only the first and last are kept,
        so memory usage scales with the number of matches rather than their lengths.
        """
        low, high = self.search(query, starts, lengths)
        counts = high - low
        match_starts = [np.empty((2, 0), np.int64)]
        match_ends = [np.empty((2, 0), np.int64)]
        for batch in slice_by_size(counts, _MAX_OCCURRENCES_PER_BATCH):
            shard_pos = self.order[ranges(low[batch], counts[batch])]
            hit_starts = np.stack([shard_pos, np.repeat(starts[batch], counts[batch])])
            hit_ends = hit_starts + np.repeat(lengths[batch], counts[batch])
            match_starts.append(hit_starts[:, self._differ(query, *(hit_starts - 1))])
            match_ends.append(hit_ends[:, self._differ(query, *hit_ends)])
        (shard_pos, query_pos), (shard_end, _) = _sort_by_diagonal(
            match_starts
        ), _sort_by_diagonal(match_ends)
        sort_idx = np.lexsort([query_pos, shard_pos])
        return (
            shard_pos[sort_idx],
            query_pos[sort_idx],
            (shard_end - shard_pos)[sort_idx],
        )

    def _differ(
        self, query: np.ndarray, shard_pos: np.ndarray, query_pos: np.ndarray
    ) -> np.ndarray:
        return (self.words[shard_pos] != query[query_pos]) | (
            query[query_pos] == SEPARATOR_ID
        )


def _sort_by_diagonal(batches: list[np.ndarray]) -> np.ndarray:
    points = np.concatenate(batches, axis=1)
    return points[:, np.lexsort([points[0], points[0] - points[1]])]
