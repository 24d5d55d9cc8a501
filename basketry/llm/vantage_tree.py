"""Exact nearest points by a vantage-point tree, searched best first for many vectors at once."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF_POINTS = 8
#: Largest absolute component for which squared distances of 64 components fit 64-bit integers.
LARGEST_COMPONENT = 1 << 27


@dataclass
class Node:
    """Points to compare with, and the subtrees behind them.

    An inner node has one point, the vantage point. Each subtree has the least and the
    greatest distance of its points from it.
    """

    points: np.ndarray
    subtrees: list[tuple[float, float, int]] = field(default_factory=list)


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors, one row for each vector.

    Doubles hold all sums of small components exactly, and multiply faster.
    """
    top = max(int(np.abs(vectors).max(initial=0)), int(np.abs(points).max(initial=0)))
    kind = np.float64 if 4 * vectors.shape[1] * top**2 < 1 << 53 else np.int64
    left, right = vectors.astype(kind), points.astype(kind)
    squares = (left * left).sum(axis=1)[:, None] + (right * right).sum(axis=1)
    return (squares - 2 * (left @ right.T)).astype(np.int64)


class VantageTree:
    """A tree over integer points, numbered as in ``points``."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.nodes: list[Node] = []
        self._add(np.arange(len(points)))

    def _add(self, numbers: np.ndarray) -> int:
        at = len(self.nodes)
        if len(numbers) <= LEAF_POINTS:
            self.nodes.append(Node(np.sort(numbers)))
            return at
        vantage, others = numbers[:1], numbers[1:]
        node = Node(vantage)
        self.nodes.append(node)
        distance = np.sqrt(squared_distances(self.points[others], self.points[vantage])[:, 0])
        order = np.argsort(distance, kind="stable")
        for half in np.array_split(order, 2):
            node.subtrees.append((distance[half].min(), distance[half].max(), self._add(others[half])))
        return at

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the nearest point's number, the smaller one at a tie, and the squared distance.

        Each vector opens the node that may hold the nearest point, then the next, while
        one may hold a point that is as near as the best so far.
        """
        number = np.full(len(vectors), len(self.points))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        least = np.full((len(vectors), len(self.nodes)), np.inf)
        least[:, 0] = 0
        searching = np.arange(len(vectors))
        while len(searching):
            opened = least[searching].argmin(axis=1)
            # Rounding must not close a node whose point is just as near.
            reach = np.sqrt(best[searching]) * (1 + 1e-9) + 1e-9
            may_hold = least[searching, opened] <= reach
            searching, opened = searching[may_hold], opened[may_hold]
            for at in np.unique(opened):
                node, rows = self.nodes[at], searching[opened == at]
                found = squared_distances(vectors[rows], self.points[node.points])
                first = found.argmin(axis=1)
                distance, candidate = found[np.arange(len(rows)), first], node.points[first]
                better = (distance < best[rows]) | ((distance == best[rows]) & (candidate < number[rows]))
                best[rows[better]], number[rows[better]] = distance[better], candidate[better]
                away = np.sqrt(distance)
                for low, high, subtree in node.subtrees:
                    least[rows, subtree] = np.maximum(least[rows, at], np.maximum(low - away, away - high))
                least[rows, at] = np.inf
        return number, best
