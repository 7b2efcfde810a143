"""Voronoi partitioning by Jaccard distance, for a set similarity join within one task.

A set's home cell is that of its nearest pivot. If it lies within the join distance ``e`` of a set
from another cell, then by the triangle inequality that cell's pivot is at most ``2e`` farther from
it than its own. Sets within this margin are replicated to the other cell, but only if that cell has
a lower index, and two replicas are never compared. Each similar pair is thus compared exactly once.

A set's ``guest`` list has a marker for each split in which it was a replica. Two sets that share a
marker are compared in another cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from reelrank.llm.arrays import (
    run_start_mask,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
)

N_PIVOTS = 16
# A split justifies its replication cost if at most this fraction of a region's comparisons remain.
MAX_SPLIT_COST_RATIO = 0.8
_LEAF_SIZE = 8
_MAX_MATRIX_CELLS = 1 << 22
_EPSILON = 1e-9


@dataclass(frozen=True)
class Sets:
    """Sets stored as their full ``sizes`` and only the members shared by two or more sets."""

    sizes: np.ndarray
    offsets: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray) -> "Sets":
        sets = column.combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        members = sets.flatten().to_numpy()
        _, member_ids, frequencies = np.unique(
            members, return_inverse=True, return_counts=True
        )
        shared_idx = np.flatnonzero(frequencies[member_ids] > 1)
        return cls(
            sizes,
            np.searchsorted(shared_idx, counts_to_offsets(sizes)),
            member_ids[shared_idx],
        )

    def overlaps(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise intersection and union sizes for the sets ``rows`` and ``rows[columns]``."""
        counts = self.offsets[rows + 1] - self.offsets[rows]
        members = self.members[ranges(self.offsets[rows], counts)]
        order = np.argsort(members)
        set_idx = counts_to_parent_indices(counts)[order]
        member_ids = np.cumsum(run_start_mask(members[order])) - 1

        intersection = np.zeros((len(rows), len(columns)), np.int64)
        n_members = member_ids.max(initial=-1) + 1
        chunk_size = max(_MAX_MATRIX_CELLS // len(rows), 1)
        for start in range(0, n_members, chunk_size):
            chunk = slice(*np.searchsorted(member_ids, [start, start + chunk_size]))
            incidence = np.zeros(
                (len(rows), min(chunk_size, n_members - start)), np.float32
            )
            incidence[set_idx[chunk], member_ids[chunk] - start] = 1
            intersection += (incidence @ incidence[columns].T).astype(np.int32)
        sizes = self.sizes[rows]
        intersection[columns, np.arange(len(columns))] = sizes[columns]
        return intersection, sizes[:, None] + sizes[columns] - intersection


@dataclass(frozen=True)
class CellAssignment:
    home: np.ndarray
    cells: np.ndarray  # set-by-cell membership mask, covering home cells and replicas
    close: (
        np.ndarray
    )  # within e / 2 of the first pivot, so all of these match each other


def place(
    sets: Sets, rows: np.ndarray, n_pivots: int, threshold_pct: int
) -> CellAssignment:
    """Assign ``rows`` to Voronoi cells, using the first ``n_pivots`` rows as candidate pivots.

    A pivot within ``2e`` of an earlier one is skipped, as their margin would include every set.
    """
    intersection, union = sets.overlaps(rows, np.arange(n_pivots))
    distances = 1 - intersection / union
    margin = 2 * (100 - threshold_pct) / 100 + _EPSILON
    selected_pivots: list[int] = []
    for pivot in range(n_pivots):
        if (distances[pivot, selected_pivots] > margin).all():
            selected_pivots.append(pivot)

    distances = distances[:, selected_pivots]
    home = distances.argmin(axis=1)
    within_margin = distances - distances.min(axis=1, keepdims=True) <= margin
    return CellAssignment(
        home=home,
        cells=within_margin & (np.arange(len(selected_pivots)) <= home[:, None]),
        close=200 * intersection[:, 0] >= (100 + threshold_pct) * union[:, 0],
    )


def links(
    sets: Sets, replica_markers: Sets, threshold_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs with Jaccard similarity >= ``threshold_pct`` and no shared replica marker."""
    rng = np.random.default_rng(0)
    all_rows = np.arange(len(sets.sizes))
    regions = [(all_rows, replica_markers.overlaps(all_rows, all_rows)[0] == 0)]
    while regions:
        rows, candidate_mask = regions.pop()
        if len(rows) > _LEAF_SIZE:
            order = rng.permutation(len(rows))
            assignment = place(
                sets, rows[order], min(N_PIVOTS, len(rows) // 3), threshold_pct
            )
            if (assignment.cells.sum(axis=0) ** 2).sum() <= MAX_SPLIT_COST_RATIO * len(
                rows
            ) ** 2:
                for cell, in_cell in enumerate(assignment.cells.T):
                    selected = order[in_cell]
                    is_home = assignment.home[in_cell] == cell
                    either_is_home = is_home[:, None] | is_home
                    regions.append(
                        (
                            rows[selected],
                            candidate_mask[np.ix_(selected, selected)] & either_is_home,
                        )
                    )
                continue
        intersection, union = sets.overlaps(rows, np.arange(len(rows)))
        left, right = np.nonzero(
            np.triu(candidate_mask & (100 * intersection >= threshold_pct * union), 1)
        )
        yield rows[left], rows[right]


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest node id in each node's connected component. Intended for small graphs."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
