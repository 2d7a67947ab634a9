"""The best inner products within windows, found with a cover tree.

Every vector gets one more component, so that all have the same length.  The nearer such a vector
is to a query, the larger their inner product.  A node covers its vectors with a ball around one
of them, and each level halves the radius.  The distance from a query to the centre then bounds
the products of all vectors below, so nodes that lie outside a window, or that cannot reach the
best products found so far, are never opened.  Nodes with the highest bounds are opened first.

All products are exact: components are whole numbers, small enough for double precision.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np

#: A node with at most so many vectors is not divided.
LEAF = 32


@dataclass
class Node:
    """A ball around the vector ``centre``, which is looked at before the node is opened.

    ``points`` are looked at on opening; ``below`` are nodes around the centre or some of the points.
    """

    centre: int
    radius: float
    points: np.ndarray
    below: list["Node"] = field(default_factory=list)


def best_rows(rows, products, ids, k: int):
    """Positions of the first ``k`` entries of each row: highest product first, then smallest id."""
    order = np.lexsort((ids, -products, rows))
    sorted_rows = rows[order]
    at = np.arange(len(order))
    first = np.concatenate([[True], sorted_rows[1:] != sorted_rows[:-1]]) if len(order) else np.empty(0, bool)
    return order[at - np.maximum.accumulate(np.where(first, at, 0)) < k]


@dataclass
class Windows:
    """Searches over many trees: each wants the ``k`` best products between ``low`` and ``high``.

    ``query`` names the row of ``vectors`` that a search belongs to.  ``same`` asks for vectors of
    the query's own label, else for those of other labels.  A query never finds its own id.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    query: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    k: int

    def __post_init__(self) -> None:
        self.found = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))
        self.least = self.low.astype(float)
        self.opened = 0

    def offer(self, wanted, products, ids, labels) -> None:
        """Take in the ``products`` (searches x vectors) of the searches in ``wanted``."""
        self.opened += products.size
        query = self.query[wanted]
        fits = (products >= self.least[wanted, None]) & (products <= self.high[wanted, None])
        fits &= ((labels == self.labels[query, None]) == self.same) & (ids != self.ids[query, None])
        if products.shape[1] > self.k:
            least = np.partition(np.where(fits, products, -np.inf), -self.k, axis=1)[:, -self.k]
            fits &= products >= least[:, None]
        rows, columns = np.nonzero(fits)
        if not len(rows):
            return
        merged = [np.concatenate(pair) for pair in zip(self.found, (wanted[rows], products[rows, columns], ids[columns]))]
        best = best_rows(*merged, self.k)
        self.found = tuple(values[best] for values in merged)
        rows, products, _ = self.found
        full = np.flatnonzero(np.bincount(rows, minlength=len(self.least)) == self.k)
        last = np.searchsorted(rows, full, side="right") - 1
        self.least[full] = products[last]


class CoverTree:
    """A tree over some thousand vectors, given as whole numbers."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors.astype(np.float64)
        squares = (self.vectors**2).sum(axis=1)
        self.longest = squares.max()
        self.level = np.column_stack([self.vectors, np.sqrt(self.longest - squares)])  # all of the same length
        near = self.level.astype(np.float32)
        self.apart = 2 * np.float32(self.longest) - 2 * (near @ near.T)  # squared distances, to choose centres only
        everything = np.arange(len(ids))
        self.root = self._node(0, everything)
        self.root.points = np.append(self.root.points, 0)
        del self.apart

    def _radius(self, centre: int, points: np.ndarray) -> float:
        """Of the ball around ``centre``, a trifle wider than measured."""
        return float(np.sqrt(((self.level[points] - self.level[centre]) ** 2).sum(axis=1).max())) * (1 + 1e-9)

    def _node(self, centre: int, points: np.ndarray) -> Node:
        """The node over ``points``, the first of which is its centre."""
        radius = self._radius(centre, points)
        if len(points) <= LEAF or radius == 0:
            return Node(centre, radius, points[1:])
        rest, centres, below = points, [], []
        while len(rest):  # each centre takes what lies within half the radius
            inside = self.apart[rest[0], rest] <= radius**2 / 4
            inside[0] = True
            covered, at = rest[inside], rest[0]
            centres.append(at)
            if len(covered) > 1:
                below.append((at, covered))
            rest = rest[~inside]
        if len(centres) == 1:  # rounding kept everything in one ball
            return Node(centre, radius, points[1:])
        return Node(centre, radius, np.array(centres[1:]), [self._node(at, covered) for at, covered in below])

    def search(self, windows: Windows) -> None:
        """Bring the best vectors of this tree into ``windows``."""
        lengths = (windows.vectors**2).sum(axis=1) + self.longest
        order = count()
        heap = [(0.0, next(order), self.root, np.arange(len(windows.query)))]
        while heap:
            _, _, node, wanted = heapq.heappop(heap)
            if node is not self.root:
                wanted = wanted[self._reach(node, windows, wanted, lengths)[0]]
            if not len(wanted):
                continue
            if len(node.points):
                queries, row = np.unique(windows.query[wanted], return_inverse=True)
                products = windows.vectors[queries] @ self.vectors[node.points].T
                windows.offer(wanted, products[row], self.ids[node.points], self.labels[node.points])
            for lower in node.below:
                reached, bounds = self._reach(lower, windows, wanted, lengths)
                if reached.any():
                    heapq.heappush(heap, (-bounds[reached].max(), next(order), lower, wanted[reached]))

    def _reach(self, node: Node, windows: Windows, wanted: np.ndarray, lengths: np.ndarray):
        """Which searches may find something below ``node``, and the highest product each may find."""
        query = windows.query[wanted]
        total = lengths[query]
        distance = np.sqrt(np.maximum(0, total - 2 * (windows.vectors[query] @ self.vectors[node.centre])))
        margin = 1 + 1e-9 * total
        highest = (total - np.maximum(0, distance - node.radius) ** 2) / 2 + margin
        lowest = (total - (distance + node.radius) ** 2) / 2 - margin
        return (highest >= windows.least[wanted]) & (lowest <= windows.high[wanted]), np.minimum(highest, windows.high[wanted])
