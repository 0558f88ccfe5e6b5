"""k-means for one small point set: seeded k-means++ starts, Lloyd iterations.

Results depend only on the points in the order given and the seed, so callers
sort the points (by day) before clustering to make labels independent of row
order and partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


#: Far above the rounding error of a distance between features scaled to [0, 1].
ROUNDING = 1e-9
#: Up to so many centres, comparing every point with all of them costs less than keeping bounds.
FEW_CENTRES = 5
DRAWS_KEPT = 5_000
_DRAWN: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}


@dataclass
class KMeansResult:
    labels: np.ndarray
    centres: np.ndarray
    inertia: float
    iterations: int


def _sqdist(columns: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of every point to one centre per start: one row per start."""
    total = (columns[0] - centres[:, :1]) ** 2
    for f in range(1, len(columns)):
        total += (columns[f] - centres[:, f:f + 1]) ** 2
    return total


def kmeans_plus_plus(x: np.ndarray, k: int, n_init: int, seed: int) -> np.ndarray:
    """k-means++ starting centres (Arthur and Vassilvitskii, 2007) of all starts together.

    Each start draws from its own generator, so its first centres are the same for every ``k``.
    """
    n, columns = len(x), np.ascontiguousarray(x.T)
    first, drawn = _draws(n, k, n_init, seed)
    centres = np.empty((n_init, k, x.shape[1]))
    centres[:, 0] = x[first]
    d2 = _sqdist(columns, centres[:, 0])
    for j in range(1, k):
        total = d2.sum(axis=1)
        share = np.cumsum(d2 / np.where(total > 0, total, 1.0)[:, None], axis=1)
        picks = [int(u * n) if all_ <= 0 else (row / row[-1]).searchsorted(u, side="right")
                 for u, all_, row in zip(drawn[:, j - 1], total, share)]
        centres[:, j] = x[picks]
        d2 = np.minimum(d2, _sqdist(columns, centres[:, j]))
    return centres


def _draws(n: int, k: int, n_init: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Each start's first point out of ``n`` and its uniform numbers for the others; kept, as many series are equally long."""
    key = (n, k, n_init, seed)
    if key not in _DRAWN:
        rngs = [np.random.default_rng([seed, start]) for start in range(n_init)]
        _DRAWN[key] = np.array([rng.integers(n) for rng in rngs]), np.array([rng.random(k - 1) for rng in rngs])
        if len(_DRAWN) > DRAWS_KEPT:
            del _DRAWN[next(iter(_DRAWN))]
    return _DRAWN[key]


def _nearest(columns: np.ndarray, centres: np.ndarray, cell: np.ndarray, labels: np.ndarray,
             other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance to the nearest centre, and its number, for every start and point.

    ``other`` is a lower bound of the distance to all centres but the point's last one (Hamerly,
    2010). Only points whose last centre is not clearly nearer than that are compared with every
    centre; their bounds are renewed in place.
    """
    k, n = centres.shape[1], len(columns[0])
    if k <= FEW_CENTRES:
        own, labels = _sqdist(columns, centres[:, 0]), np.zeros_like(labels)
        for j in range(1, k):
            d = _sqdist(columns, centres[:, j])
            np.copyto(labels, j, where=d < own)
            np.minimum(own, d, out=own)
        return own, labels
    flat = centres.reshape(-1, len(columns))
    own = (columns[0] - flat[:, 0][cell]) ** 2
    for f in range(1, len(columns)):
        own += (columns[f] - flat[:, f][cell]) ** 2
    open_ = np.flatnonzero(~(np.sqrt(own) + ROUNDING < other))
    start, point = np.divmod(open_, n)
    d = (columns[0][point][:, None] - centres[:, :, 0][start]) ** 2
    for f in range(1, len(columns)):
        d += (columns[f][point][:, None] - centres[:, :, f][start]) ** 2
    best, rows = d.argmin(axis=1), np.arange(len(d))
    labels = labels.copy()
    labels.ravel()[open_], own.ravel()[open_] = best, d[rows, best]
    d[rows, best] = np.inf
    other.ravel()[open_] = np.sqrt(d.min(axis=1))
    return own, labels


def lloyd(x: np.ndarray, centres: np.ndarray, max_iter: int) -> KMeansResult:
    """Lloyd iterations from one start, see ``lloyd_starts``."""
    return lloyd_starts(x, centres[None], max_iter)[0]


def lloyd_starts(x: np.ndarray, centres: np.ndarray, max_iter: int) -> list[KMeansResult]:
    """Lloyd iterations of several starts at once, each until none of its labels changes.

    ``centres`` holds k centres per start. Ties go to the lower cluster number. A cluster left
    empty takes the point farthest from its own centre.
    """
    n_init, k, width = centres.shape
    n, columns = len(x), np.ascontiguousarray(x.T)
    centres, labels = centres.copy(), np.full((n_init, n), -1)
    iterations = np.zeros(n_init, int)
    active, new = np.arange(n_init), np.zeros((n_init, n), int)
    own, other = _sqdist(columns, centres[:, 0]), np.full((n_init, n), np.inf)
    for j in range(1, k):
        d = _sqdist(columns, centres[:, j])
        np.copyto(new, j, where=d < own)
        np.minimum(other, np.maximum(own, d), out=other)
        np.minimum(own, d, out=own)
    other = np.sqrt(other)
    for it in range(1, max_iter + 1):
        cell = new + k * np.arange(len(active))[:, None]
        counts = np.bincount(cell.ravel(), minlength=k * len(active)).reshape(-1, k)
        for i in np.flatnonzero((counts == 0).any(axis=1)):
            far = np.argsort(-own[i], kind="stable")
            for j, p in zip(np.flatnonzero(counts[i] == 0), far):
                new[i, p], other[i, p] = j, 0.0
            cell[i] = new[i] + k * i
            counts[i] = np.bincount(new[i], minlength=k)
        iterations[active] = it
        moved = (new != labels[active]).any(axis=1)
        if not moved.all():
            active, new, other, counts = active[moved], new[moved], other[moved], counts[moved]
            cell = new + k * np.arange(len(active))[:, None]
        if not len(active):
            break
        labels[active] = new
        flat = cell.ravel()
        before = centres[active]
        for f in range(width):
            sums = np.bincount(flat, weights=np.tile(columns[f], len(active)), minlength=k * len(active))
            centres[active, :, f] = sums.reshape(-1, k) / counts
        if it < max_iter:
            now = centres[active]
            other -= np.sqrt(((now - before) ** 2).sum(axis=2)).max(axis=1)[:, None]
            own, new = _nearest(columns, now, cell, new, other)
    return [KMeansResult(own_labels, own_centres, float(((x - own_centres[own_labels]) ** 2).sum()), int(its))
            for own_labels, own_centres, its in zip(labels, centres, iterations)]


def best_start(x: np.ndarray, starts: np.ndarray, max_iter: int) -> np.ndarray | None:
    """Centres of the start that Lloyd iterations take to the smallest sum of squares; None if a cluster is left empty.

    All starts' distances are one matrix product, and so are their sums per cluster. The products round otherwise than
    ``lloyd_starts``, which has the last word on ties.
    """
    k, width = starts.shape[1:]
    points = np.column_stack([x, np.ones(len(x))])
    columns, total = np.ascontiguousarray(points.T), points.sum(axis=0)
    centres, best, least = starts.transpose(1, 0, 2), None, np.inf
    for _ in range(max_iter):
        size = centres.shape[1]
        plane = np.concatenate([centres, -0.5 * (centres ** 2).sum(axis=2, keepdims=True)], axis=2)
        near = (plane.reshape(k * size, -1) @ columns).reshape(k, size, -1)
        own = np.empty((k - 1, size, len(x)), bool)
        for j in range(1, k):
            np.greater(near[j], near[0], out=own[j - 1])
            for earlier in own[:j - 1]:
                np.greater(earlier, own[j - 1], out=earlier)
            if j + 1 < k:
                np.maximum(near[0], near[j], out=near[0])
        sums = np.empty((k, size, width + 1))
        sums[1:] = (own.reshape((k - 1) * size, -1).astype(float) @ points).reshape(k - 1, size, -1)
        sums[0] = total - sums[1:].sum(axis=0)
        if not sums[:, :, -1].all():
            return None
        new = sums[:, :, :-1] / sums[:, :, -1:]
        moved = (np.abs(new - centres) > ROUNDING).any(axis=(0, 2))
        if not moved.all():
            # The squares of all points are the same for every start, so the centres' part decides.
            cost = -(new * sums[:, :, :-1]).sum(axis=(0, 2))
            cost[moved] = np.inf
            if cost.min() < least:
                best, least = new[:, cost.argmin()], cost.min()
            new = new[:, moved]
        centres = new
        if not centres.shape[1]:
            break
    return best


def renumber(x: np.ndarray, result: KMeansResult, max_iter: int) -> KMeansResult:
    """Number clusters by centre, lexicographically by feature; keep the partition stable.

    After renumbering, Lloyd steps run again so that ties resolve to the lower
    new number; this repeats until the order no longer changes. Centres that come back in an
    earlier order would repeat for ever, so that raises an error.
    """
    seen = set()
    while True:
        order = np.lexsort(result.centres.T[::-1])
        if np.array_equal(order, np.arange(len(order))):
            return result
        if (state := result.centres.tobytes()) in seen:
            raise RuntimeError("cluster numbers do not settle")
        seen.add(state)
        result = lloyd(x, result.centres[order], max_iter)


def starting_centres(x: np.ndarray, k: int, n_init: int, seed: int) -> np.ndarray:
    """Seeded starts for ``kmeans`` with up to ``k`` clusters, fewer if there are fewer distinct points."""
    if len(np.unique(x[:, 0])) < k:
        k = min(k, len(np.unique(x, axis=0)))
    return kmeans_plus_plus(x, k, n_init, seed)


def kmeans(x: np.ndarray, k: int, n_init: int = 10, max_iter: int = 600,
           seed: int = 0, starts: np.ndarray | None = None) -> KMeansResult:
    """Best of ``n_init`` seeded starts by within-cluster sum of squares.

    ``k`` is lowered to the number of distinct points when there are fewer.
    Labels are numbered by centre, lexicographically over the feature columns. ``starts`` may
    hold ``starting_centres`` for this or a larger ``k``, to be used again.
    """
    x = np.asarray(x, dtype=float)
    if len(x) == 0:
        return KMeansResult(np.zeros(0, dtype=int), np.zeros((0, x.shape[1])), 0.0, 0)
    if starts is None:
        starts = starting_centres(x, k, n_init, seed)
    starts = starts[:, :k]
    found = best_start(x, starts, max_iter) if 1 < starts.shape[1] <= FEW_CENTRES else None
    if found is not None:
        starts = found[np.lexsort(found.T[::-1])][None]
    results = lloyd_starts(x, starts, max_iter)
    return renumber(x, min(results, key=lambda result: result.inertia), max_iter)
