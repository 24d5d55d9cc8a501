"""A tree of set signatures that finds all links inside a bounded group of sets.

A set's signature is a bitmap with one bit for each of its hashes (several hashes may
share a bit). Inner nodes hold the OR of their members' bitmaps, their smallest and
largest set size and the most hashes any member lost to shared bits. Two nodes can
only hold linked sets if their size ranges allow it and if

    bits in common + hashes lost to shared bits  >=  overlap that the threshold asks for,

so a traversal of node pairs drops whole subtrees. It also drops pairs of nodes whose
sets are all in one component already: they can't change the components.
"""

from __future__ import annotations

import numpy as np

BITS = 2048
FAN = 8
LEAF = 16


class SignatureTree:
    """Levels of nodes over ``sets`` (sorted arrays of distinct hashes), leaves first."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets], dtype=np.int64)
        bits = np.zeros((len(sets), BITS), dtype=bool)
        owner = np.repeat(np.arange(len(sets)), sizes)
        bits[owner, (np.concatenate(sets) % np.uint64(BITS)).astype(np.int64)] = True
        packed = np.packbits(bits, axis=1).view(np.uint64)
        lost = sizes - np.bitwise_count(packed).sum(axis=1, dtype=np.int64)
        self.levels = [(packed, sizes, sizes, lost)]
        self.spans = [1]
        while len(self.levels[-1][0]) > 1:
            packed, low, high, lost = self.levels[-1]
            step = LEAF if len(self.levels) == 1 else FAN
            at = np.arange(0, len(packed), step)
            self.levels.append(
                (
                    np.bitwise_or.reduceat(packed, at, axis=0),
                    np.minimum.reduceat(low, at),
                    np.maximum.reduceat(high, at),
                    np.maximum.reduceat(lost, at),
                )
            )
            self.spans.append(self.spans[-1] * step)

    def possible(self, level: int, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
        """For each pair of nodes: whether some pair of their sets may reach the threshold."""
        packed, low, high, lost = self.levels[level]
        common = np.bitwise_count(packed[left] & packed[right]).sum(axis=1, dtype=np.int64)
        common += np.minimum(lost[left], lost[right])
        common = np.minimum(common, np.minimum(high[left], high[right]))
        least, most = low[left] + low[right], np.maximum(low[left], low[right])
        return ((100 + percent) * common >= percent * least) & (100 * common >= percent * most)


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Number of hashes in both of two sorted arrays of distinct hashes."""
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def linked(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join the components of ``sets``: positions of pairs with Jaccard >= ``percent`` / 100.

    ``known`` may give the component that each set is in already; pairs within one are
    not looked at. The result has fewer pairs than there are sets, all of them real links.
    """
    if len(sets) < 2:
        return []
    parent = np.arange(len(sets))
    if known is not None:
        _, first, inverse = np.unique(known, return_index=True, return_inverse=True)
        parent = first[inverse]
    # Sets with many equal small hashes stand together, so near copies share subtrees.
    order = np.array(sorted(range(len(sets)), key=lambda k: (sets[k][0], len(sets[k]))))
    sets, root = [sets[k] for k in order], parent[order]
    tree, found = SignatureTree(sets), []
    top = len(tree.levels) - 1
    stack = [(top, 0, 0)]
    while stack:
        level, i, j = stack.pop()
        span = tree.spans[level]
        here, there = root[i * span : (i + 1) * span], root[j * span : (j + 1) * span]
        if here[0] == there[0] and (here == here[0]).all() and (there == here[0]).all():
            continue
        step = tree.spans[level] // tree.spans[level - 1]
        n = len(tree.levels[level - 1][0])
        left, right = np.arange(i * step, min(n, (i + 1) * step)), np.arange(j * step, min(n, (j + 1) * step))
        left, right = np.repeat(left, len(right)), np.tile(right, len(left))
        keep = left < right if level == 1 else left <= right
        left, right = left[keep], right[keep]
        if level == 1:
            differ = root[left] != root[right]
            left, right = left[differ], right[differ]
        may = tree.possible(level - 1, left, right, percent)
        pairs = list(zip(left[may].tolist(), right[may].tolist(), strict=True))
        if level > 1:
            # Nodes against themselves come off the stack first: what they join is then skipped.
            stack += [(level - 1, a, b) for a, b in sorted(pairs, key=lambda p: p[0] == p[1])]
            continue
        for a, b in pairs:
            if root[a] == root[b]:
                continue
            common = overlap(sets[a], sets[b])
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                found.append((int(order[a]), int(order[b])))
                root[root == root[b]] = root[a]
    return found
