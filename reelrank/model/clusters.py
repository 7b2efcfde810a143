"""Cluster item vectors for approximate top-k search that probes only some clusters per user."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reelrank.model.kernels import ordered_dot

_MAX_ITEMS_PER_CLUSTER = 24
# A cluster's top score is estimated as its mean score plus this many standard deviations.
_UPPER_BOUND_FACTOR = 1.5
_VALUES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class ItemClusters:
    """Equal-sized item clusters. ``slots`` holds their item rows; out-of-range ones are padding."""

    items: np.ndarray
    slots: np.ndarray
    members: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, items: np.ndarray) -> "ItemClusters":
        """Build clusters by repeatedly bisecting each one along its highest-variance dimension."""
        depth = max(0, math.ceil(math.log2(len(items) / _MAX_ITEMS_PER_CLUSTER)))
        slots = np.arange(math.ceil(len(items) / 2**depth) << depth)[None]
        for _ in range(depth):
            members = items.take(slots, axis=0, mode="wrap")
            split_values = members[
                np.arange(len(slots)), :, members.var(axis=1).argmax(axis=1)
            ]
            slots = np.take_along_axis(slots, split_values.argsort(stable=True), axis=1)
            slots = slots.reshape(2 * len(slots), -1)
        members = _to_scaled_float32(items).take(slots, axis=0, mode="wrap")
        return cls(items, slots, members, members.mean(axis=1), members.var(axis=1))

    def good_matches(
        self, users: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (user row, rank, item row, score) for each user's top ``k`` in the probed clusters.

        The number of probes grows with ``k`` and with the square root of the catalog size.
        """
        n_clusters = len(self.slots)
        k = min(k, len(self.items))
        n_probes = min(n_clusters, 2 * k // 3 + 3 * math.isqrt(n_clusters))
        batch_size = max(
            1, _VALUES_PER_BATCH // max(n_clusters, n_probes * self.members[0].size)
        )
        for start in range(0, len(users), batch_size):
            batch = _to_scaled_float32(users[start : start + batch_size], axis=1)
            upper_bounds = batch @ self.means.T + _UPPER_BOUND_FACTOR * np.sqrt(
                batch**2 @ self.variances.T
            )
            probed = upper_bounds.argpartition(-n_probes)[:, -n_probes:]
            slots = self.slots.take(probed, axis=0).reshape(len(batch), -1)
            vectors = self.members.take(probed, axis=0).reshape(*slots.shape, -1)
            approx_scores = np.where(
                slots < len(self.items), (vectors @ batch[:, :, None])[..., 0], -np.inf
            )

            top_k = np.sort(
                np.take_along_axis(
                    slots, approx_scores.argpartition(-k)[:, -k:], axis=1
                )
            )
            user_rows = np.repeat(np.arange(start, start + len(batch)), k)
            scores = ordered_dot(users[user_rows], self.items[top_k.ravel()]).reshape(
                top_k.shape
            )
            order = (-scores).argsort(stable=True)
            top_k, scores = (
                np.take_along_axis(array, order, axis=1) for array in (top_k, scores)
            )
            ranks = np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))
            yield user_rows, ranks, top_k.ravel(), scores.ravel()


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Cast to float32, first dividing by the maximum absolute value to avoid overflow."""
    scale = np.abs(vectors).max(axis=axis, keepdims=True)
    return (vectors / np.where(scale > 0, scale, 1)).astype(np.float32)
