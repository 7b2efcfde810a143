"""Dense linear algebra kernels that tasks apply to one batch of rows at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]

# Chunk sizes, small enough for each step's arrays to stay in the CPU cache.
_RATINGS_PER_STEP = 1 << 12
_SYSTEMS_PER_STEP = 1000
_SCORES_PER_STEP = 1 << 18


def to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), width)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


class GroupedRatings(NamedTuple):
    """Rated user-item pairs, stored in contiguous groups by user or by item.

    ``lengths`` and ``n_ratings`` hold each group's number of pairs and ratings. For each pair,
    ``partners`` holds the row of the other side's vector, and ``counts`` and ``totals`` hold the
    count and sum of its ratings. Adjacent groups of equal length are processed together, so groups
    should be sorted by length.
    """

    lengths: np.ndarray
    n_ratings: np.ndarray
    partners: np.ndarray
    counts: np.ndarray
    totals: np.ndarray


def build_normal_equations(groups: GroupedRatings, vectors: np.ndarray) -> np.ndarray:
    """Build ``[A | b]`` per group, with ``A = sum(count * v v^T)`` and ``b = sum(total * v)``."""
    rank = vectors.shape[1]
    equations = np.empty((len(groups.lengths), rank, rank + 1))
    for group_slice, design in _iter_design_matrices(groups, vectors):
        np.matmul(design[:, :, :rank].mT, design, out=equations[group_slice])
    return equations


def solve_grouped_ratings(
    groups: GroupedRatings, vectors: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Solve ``(A + ridge * I) x = b`` for each group (see :func:`build_normal_equations`).

    Groups with fewer pairs than the rank use the smaller, equivalent dual system, which has one
    unknown per pair: ``x = V^T z`` where ``(V V^T + ridge * I) z = r``.
    """
    rank = vectors.shape[1]
    solutions = np.empty((len(groups.lengths), rank))
    primal_rows = np.flatnonzero(groups.lengths >= rank)
    equations = np.empty((len(primal_rows), rank, rank + 1))
    offset = 0
    for group_slice, design in _iter_design_matrices(groups, vectors):
        if design.shape[1] >= rank:
            np.matmul(
                design[:, :, :rank].mT,
                design,
                out=equations[offset : offset + len(design)],
            )
            offset += len(design)
        else:
            transposed = design.transpose(1, 2, 0).copy()
            factors = transposed[:, :rank]
            ratings = transposed[:, rank:]
            systems = np.hstack([np.einsum("pko,qko->pqo", factors, factors), ratings])
            weights = _solve_by_elimination(systems, ridge[group_slice])
            solutions[group_slice] = np.einsum("pko,po->ko", factors, weights).T
    for start in range(0, len(primal_rows), _SYSTEMS_PER_STEP):
        chunk = slice(start, start + _SYSTEMS_PER_STEP)
        systems = equations[chunk].transpose(1, 2, 0).copy()
        solutions[primal_rows[chunk]] = _solve_by_elimination(
            systems, ridge[primal_rows[chunk]]
        ).T
    return solutions


def _iter_design_matrices(
    groups: GroupedRatings, vectors: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices of equal-length groups with their augmented design matrices ``[V | r]``.

    Each matrix has one row per pair: the other side's vector and the mean rating, both weighted by
    the square root of the count. This gives ``A = V^T V`` and ``b = V^T r``.
    """
    vector_rows = groups.partners.astype(np.int32)
    ratings = groups.totals.astype(np.float64)
    repeated = np.flatnonzero(groups.counts > 1)
    weights = np.sqrt(groups.counts[repeated], dtype=np.float64)
    # A pair with multiple ratings points to its own weighted copy of the vector.
    augmented = np.empty((len(vectors) + len(repeated), vectors.shape[1] + 1))
    augmented[: len(vectors), :-1] = vectors
    augmented[len(vectors) :, :-1] = (
        vectors.take(vector_rows[repeated], axis=0) * weights[:, None]
    )
    vector_rows[repeated] = np.arange(len(vectors), len(augmented))
    ratings[repeated] /= weights

    boundaries = np.flatnonzero(np.diff(groups.lengths, prepend=0, append=0))
    end = 0
    for run_start, run_end in pairwise(boundaries.tolist()):
        length = int(groups.lengths[run_start])
        step = max(1, _RATINGS_PER_STEP // length)
        for first_group in range(run_start, run_end, step):
            n_groups = min(step, run_end - first_group)
            start, end = end, end + n_groups * length
            rows = augmented.take(vector_rows[start:end], axis=0)
            rows[:, -1] = ratings[start:end]
            yield slice(first_group, first_group + n_groups), rows.reshape(
                n_groups, length, -1
            )


def _solve_by_elimination(systems: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Solve many small systems, stacked along the last axis, by in-place Gaussian elimination.

    This solves the same problem as :func:`solve_normal_equations`. The systems are symmetric
    positive definite, so no pivoting is needed and each step is vectorized across all of them.
    """
    size = len(systems)
    for pivot in range(size):
        scaled = systems[pivot, pivot + 1 :] / (systems[pivot, pivot] + ridge)
        for row in range(pivot + 1, size):
            systems[row, row:] -= systems[pivot, row] * scaled[row - pivot - 1 :]
        systems[pivot, pivot + 1 :] = scaled
    solutions = systems[:, size]
    for pivot in range(size - 1, 0, -1):
        solutions[:pivot] -= systems[:pivot, pivot] * solutions[pivot]
    return solutions


def solve_normal_equations(equations: np.ndarray, ridge: np.ndarray) -> np.ndarray:
    """Solve ``(A + ridge * I) x = b`` for each ``[A | b]``, adding the ridge term in place."""
    rank = equations.shape[1]
    np.einsum("okk->ok", equations[:, :, :rank])[:] += ridge[:, None]
    lhs = equations[:, :, :rank]
    rhs = equations[:, :, rank:]
    try:
        return np.linalg.solve(lhs, rhs)[:, :, 0]
    except np.linalg.LinAlgError:
        # With a huge rating, the ridge term can be lost to rounding, leaving a singular system.
        # Fall back to the minimum-norm solution for those systems.
        solutions = np.linalg.pinv(lhs) @ rhs
        invertible = np.linalg.slogdet(lhs).sign != 0
        solutions[invertible] = np.linalg.solve(lhs[invertible], rhs[invertible])
        return solutions[:, :, 0]


def packed_indices(rank: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of the upper triangle of ``[A | b]``.

    ``A`` is symmetric, so only these entries need to be shuffled.
    """
    return np.triu_indices(rank, m=rank + 1)


def unpack_equations(cells: np.ndarray, rank: int) -> np.ndarray:
    """Rebuild full ``[A | b]`` matrices from rows stored in :func:`packed_indices` order."""
    rows, columns = packed_indices(rank)
    index_map = np.zeros((rank + 1, rank + 1), dtype=np.intp)
    index_map[rows, columns] = index_map[columns, rows] = np.arange(len(rows))
    return cells.take(index_map[:rank], axis=1)


def ordered_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing components left to right to match ``vectors.dot``."""
    products = left * right
    total = products[:, 0].copy()
    for column in products.T[1:]:
        total += column
    return total


def best_matches(
    users: np.ndarray,
    items: np.ndarray,
    k: int,
    barred: tuple[np.ndarray, np.ndarray],
    decimals: int | None = None,
    skip: int = 0,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (user row, rank, item row, score) for each user's top ``k`` items, in chunks.

    Ties go to the lower item row, and the first ``skip`` ranks are omitted. ``barred`` holds the
    user rows (sorted ascending) and item rows of the pairs to exclude. A fast float32 matrix
    product selects candidates, using a margin larger than its rounding error. The final ranking
    uses only their exact scores.
    """
    if len(items) == 0:
        return
    user_scale = _safe_scale(np.linalg.norm(users, axis=1, keepdims=True))
    item_scale = _safe_scale(np.linalg.norm(items, axis=1).max())
    users_f32 = (users / user_scale).astype(np.float32)
    items_f32 = np.ascontiguousarray((items / item_scale).T, dtype=np.float32)
    resolution = 0.0 if decimals is None else 10.0**-decimals
    margin = (items.shape[1] + 4) * 2.0**-22 + (
        resolution / user_scale / item_scale
    ).clip(max=4)

    step = max(16, _SCORES_PER_STEP // len(items))
    for start in range(0, len(users), step):
        approx_scores = users_f32[start : start + step] @ items_f32
        excluded = slice(*np.searchsorted(barred[0], [start, start + step]))
        approx_scores[barred[0][excluded] - start, barred[1][excluded]] = -np.inf
        threshold = (
            _top_k_lower_bound(approx_scores, k) - margin[start : start + step]
        ).astype(np.float32)
        rows, columns = np.divmod(np.flatnonzero(approx_scores > threshold), len(items))
        rows += start

        scores = ordered_dot(users.take(rows, axis=0), items.take(columns, axis=0))
        if decimals is not None:
            scores = scores.round(decimals)
        ranks = np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
        rank_mask = (ranks > skip) & (ranks <= k)
        selected = np.lexsort((-scores, rows))[rank_mask]
        yield rows[selected], ranks[rank_mask].astype(np.int32), columns[
            selected
        ], scores[selected]


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a close lower bound on each row's k-th highest score.

    The bound is the k-th highest of the maxima of small groups, which is much cheaper to select.
    """
    n_rows, width = scores.shape
    group_size = min(16, max(1, width // (6 * k)))
    maxima = (
        scores[:, : width - width % group_size]
        .reshape(n_rows, group_size, -1)
        .max(axis=1)
    )
    kth_index = max(0, maxima.shape[1] - k)
    maxima.partition(kth_index, axis=1)
    return maxima[:, [kth_index]]


def _safe_scale(scale: np.ndarray) -> np.ndarray:
    return np.where(scale > 0, scale, 1.0)
