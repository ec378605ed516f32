"""Nearest points by cutting space into boxes, so that most of them are never compared."""

from __future__ import annotations

from functools import reduce

import numpy as np

# Distances that are held at once when all targets are compared.
COMPARED_AT_ONCE = 1 << 15


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Squared distances of all points (rows) to all targets (columns), summed left to right."""
    return reduce(np.add, [np.square(p[:, None] - t[None, :]) for p, t in zip(points.T, targets.T)])


def nearest_of(points: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance and position of each point's nearest target, the first of those equally near.

    Points are taken a few at a time, so that their distances stay in the processor's cache.
    """
    dist, best = np.empty(len(points)), np.empty(len(points), np.int64)
    size = max(1, COMPARED_AT_ONCE // max(1, len(targets)))
    for first in range(0, len(points), size):
        away = squared_distances(points[first:first + size], targets)
        at = best[first:first + size] = np.argmin(away, axis=1)
        dist[first:first + size] = away[np.arange(len(at)), at]
    return dist, best


class Boxes:
    """Space halved again and again, at the middle of the given points, until about ``size`` are left in a box.

    Boxes are numbered from 0.  Each holds at least one of the points, or can
    hold no point at all.
    """

    def __init__(self, points: np.ndarray, size: int) -> None:
        self.levels = max(0, int(np.ceil(np.log2(max(len(points), 1) / size))))
        nodes = (2 << self.levels) - 1
        self.axis, self.cut = np.zeros(nodes, np.int64), np.full(nodes, np.inf)
        self.low, self.high = np.full((nodes, points.shape[1]), -np.inf), np.full((nodes, points.shape[1]), np.inf)
        held = {0: points}
        for node in range((1 << self.levels) - 1):
            own = held.pop(node)
            left, right = 2 * node + 1, 2 * node + 2
            for child in (left, right):
                self.low[child], self.high[child] = self.low[node], self.high[node]
            spread = np.ptp(own, axis=0) if len(own) else np.zeros(points.shape[1])
            axis = int(np.argmax(spread))
            if not spread[axis]:
                # Nothing to divide: all goes to the left, and nothing is to the right.
                held[left], held[right], self.low[right] = own, own[:0], np.inf
                continue
            values = np.sort(own[:, axis])
            cut = values[(len(values) - 1) // 2]
            cut = cut if cut < values[-1] else values[np.searchsorted(values, cut) - 1]
            self.axis[node], self.cut[node] = axis, cut
            self.high[left, axis] = self.low[right, axis] = cut
            held[left], held[right] = own[own[:, axis] <= cut], own[own[:, axis] > cut]

    def of(self, points: np.ndarray) -> np.ndarray:
        """The box of each point."""
        node, row = np.zeros(len(points), np.int64), np.arange(len(points))
        for _ in range(self.levels):
            node = 2 * node + 1 + (points[row, self.axis[node]] > self.cut[node])
        return node - (1 << self.levels) + 1

    def within(self, points: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row of a point, box) where the box begins within the point's squared distance."""
        row, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for _ in range(self.levels):
            row, node = np.repeat(row, 2), (2 * node[:, None] + [1, 2]).ravel()
            gaps = np.maximum(np.maximum(self.low[node] - points[row], points[row] - self.high[node]), 0)
            near = reduce(np.add, np.square(gaps).T) <= limits[row]
            row, node = row[near], node[near]
        return row, node - (1 << self.levels) + 1


class NearestTarget:
    """The nearest of many fixed targets, by their position; the first one of those equally near."""

    def __init__(self, targets: np.ndarray, size: int = 16) -> None:
        self.targets, self.boxes = targets, Boxes(targets, size)
        box = self.boxes.of(targets)
        self.order = np.argsort(box, kind="stable")
        self.starts = np.searchsorted(box[self.order], np.arange((1 << self.boxes.levels) + 1))

    def _improve(self, points: np.ndarray, row: np.ndarray, box: np.ndarray, dist: np.ndarray, best: np.ndarray) -> None:
        """Compare points with the targets of the boxes they are paired with."""
        order = np.argsort(box, kind="stable")
        row, box = row[order], box[order]
        for first, last in zip(starts := np.flatnonzero(np.append(True, box[1:] != box[:-1])[:len(box)]), [*starts[1:], len(box)]):
            targets, rows = self.order[self.starts[box[first]]:self.starts[box[first] + 1]], row[first:last]
            if not len(targets):
                continue
            away = squared_distances(points[rows], self.targets[targets])
            at = np.argmin(away, axis=1)
            away, found = away[np.arange(len(rows)), at], targets[at]
            better = (away < dist[rows]) | (away == dist[rows]) & (found < best[rows])
            dist[rows[better]], best[rows[better]] = away[better], found[better]

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance and position of each point's nearest target; a point that is not finite gets the first one."""
        dist, best = squared_distances(points, self.targets[:1])[:, 0], np.zeros(len(points), np.int64)
        finite = np.flatnonzero(np.isfinite(points).all(axis=1))
        held, away, found = points[finite], np.full(len(finite), np.inf), np.zeros(len(finite), np.int64)
        own = self.boxes.of(held)
        self._improve(held, np.arange(len(held)), own, away, found)
        row, box = self.boxes.within(held, away)
        other = box != own[row]
        self._improve(held, row[other], box[other], away, found)
        dist[finite], best[finite] = away, found
        return dist, best
