"""A minimal perfect hash over 32-byte digests, in numpy.

Each level has a bit for each place that a digest may fall on. Digests that fall
on a place alone take it; those that collide go on to the next, smaller level. A
digest's slot is the number of places taken before its own. So ``n`` digests get
the slots 0 to ``n - 1``, at a few bits each. A digest outside the set may get a
slot too: compare it with what the slot holds.
"""

from __future__ import annotations

import numpy as np

#: Places per digest on each level.
ROOM = 2


def _place(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """A place below ``size`` for each digest (four 64-bit words), independent between levels."""
    mixed = (digests[:, level % 4] ^ (digests[:, (level + 1) % 4] >> np.uint64(7))) + np.uint64(
        (0x9E3779B97F4A7C15 * (level + 1)) % (1 << 64)
    )
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def words(digests: bytes | np.ndarray) -> np.ndarray:
    """Digests laid end to end as rows of four 64-bit words."""
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def build(digests: np.ndarray) -> list[np.ndarray]:
    """The levels (arrays of booleans) for distinct digests."""
    levels = []
    while len(digests):
        size = max(64, ROOM * len(digests))
        place = _place(digests, len(levels), size)
        alone = np.bincount(place, minlength=size) == 1
        levels.append(alone)
        digests = digests[~alone[place]]
    return levels


class SlotFinder:
    """Finds the slots of digests from the levels of :func:`build`."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels, self.slots, before = levels, [], 0
        for taken in levels:
            ranks = np.cumsum(taken, dtype=np.int64) + before
            self.slots.append(ranks - 1)
            before = int(ranks[-1])

    def __call__(self, digests: np.ndarray) -> np.ndarray:
        """Each digest's slot, or -1 for those that surely are not in the set."""
        found, pending = np.full(len(digests), -1, np.int64), np.arange(len(digests))
        for level, taken in enumerate(self.levels):
            place = _place(digests[pending], level, len(taken))
            hit = taken[place]
            found[pending[hit]] = self.slots[level][place[hit]]
            pending = pending[~hit]
        return found
