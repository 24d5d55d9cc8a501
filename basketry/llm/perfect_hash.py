"""A minimal perfect hash: each key has a slot of its own among as many slots as keys."""

from __future__ import annotations

import numpy as np

from basketry.llm.shingles import mix

_TURN = np.uint64(0x9E3779B97F4A7C15)


class PerfectHash:
    """Slots for a fixed set of keys, given by their 64-bit hashes.

    Keys are dealt to buckets. Each bucket keeps the first number that, mixed into the hashes
    of its keys, sends them all to free slots. A bucket of one key keeps its slot itself, as a
    negative number. A hash outside the set gets some slot, too, so the caller compares keys.
    """

    def __init__(self, hashes: np.ndarray):
        self.n_slots = len(hashes)
        if len(np.unique(hashes)) < self.n_slots:
            raise ValueError("two keys have equal hashes")
        self.numbers = np.zeros(self.n_slots // 2 + 1, dtype=np.int64)
        bucket = self._bucket(hashes)
        members = np.split(hashes[np.argsort(bucket, kind="stable")], np.cumsum(np.bincount(bucket, minlength=len(self.numbers)))[:-1])
        free = np.ones(self.n_slots, dtype=bool)
        by_size = sorted(range(len(members)), key=lambda at: -len(members[at]))
        for at in by_size:
            if len(members[at]) > 1:
                self.numbers[at], taken = self._settle(members[at], free)
                free[taken] = False
        single = [at for at in by_size if len(members[at]) == 1]
        self.numbers[single] = -1 - np.flatnonzero(free)

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self.numbers))).astype(np.int64)

    def _mixed(self, hashes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return (mix(hashes ^ (numbers.astype(np.uint64) * _TURN)) % np.uint64(self.n_slots)).astype(np.int64)

    def _settle(self, hashes: np.ndarray, free: np.ndarray, tries: int = 64) -> tuple[int, np.ndarray]:
        first = 1
        while True:
            slots = self._mixed(hashes, np.arange(first, first + tries)[:, None])
            ordered = np.sort(slots, axis=1)
            fits = free[slots].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
            if fits.any():
                return first + int(fits.argmax()), slots[fits.argmax()]
            first += tries

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash."""
        if not self.n_slots:
            return np.zeros(len(hashes), dtype=np.int64)
        numbers = self.numbers[self._bucket(hashes)]
        return np.where(numbers < 0, -1 - numbers, self._mixed(hashes, numbers))
