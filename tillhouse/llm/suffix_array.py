"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Suffixes that
start on a difference cover are ranked first. Any two suffixes can be shifted onto the cover by the same
offset below ``PERIOD``, so if their first ``PERIOD`` bytes match, two of those ranks order them regardless
of common prefix length. The suffix array is then built one bucket at a time and is never fully in memory.
"""

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.sequences import difference_cover

PERIOD = 64

_COVER = difference_cover(PERIOD)
# Lookup tables: each residue's index in the cover, and the smallest shift that moves two residues onto it.
_COVER_INDEX = np.cumsum(_COVER) - 1
_SHIFTED_COVER = _COVER[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD]
_SHIFTS = np.argmax(_SHIFTED_COVER[:, None] & _SHIFTED_COVER[None, :], axis=2)


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes. Suffixes must be at least that long."""

    def __init__(self, data: bytes, depth: int):
        self.depth = depth
        self._periods = len(data) // PERIOD + 2
        self._data = data.ljust((self._periods + 1) * PERIOD, b"\0")
        self._ranks = self._rank_cover()

    def buckets(self, starts: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in buckets of about ``bucket_size``. Equal suffixes share a bucket."""
        prefix_keys = (
            self._prefixes(min(self.depth, 8))[starts]
            .astype("S8")
            .view(">u8")
            .astype(np.uint64)
        )
        stride = max(bucket_size // 64, 1)
        splitters = np.unique(
            np.sort(prefix_keys[::stride])[
                bucket_size // stride :: bucket_size // stride
            ]
        )
        bucket_ids = np.searchsorted(splitters, prefix_keys)
        for bucket in range(len(splitters) + 1):
            if len(suffixes := starts[bucket_ids == bucket]):
                yield self._sorted(suffixes)

    def equal_neighbours(self, order: np.ndarray) -> np.ndarray:
        """Return the suffix array indices whose suffix shares its first ``depth`` bytes with the next."""
        width = min(self.depth, PERIOD)
        prefixes = self._prefixes(width)
        indices = np.arange(len(order) - 1)
        for offset in (self.depth - width, *range(0, self.depth - width, width)):
            indices = indices[
                prefixes[order[indices] + offset]
                == prefixes[order[indices + 1] + offset]
            ]
        return indices

    def _prefixes(self, width: int) -> np.ndarray:
        """Return a sliding window view of the ``width`` bytes at each position."""
        return np.ndarray(
            len(self._data) - width + 1, f"S{width}", self._data, strides=1
        )

    def _rank_cover(self) -> np.ndarray:
        """Rank the cover's suffixes to ``depth`` by prefix doubling, with one row per period and column per residue."""
        sample = np.add.outer(np.arange(self._periods) * PERIOD, np.flatnonzero(_COVER))
        ranks = np.unique(self._prefixes(PERIOD)[sample], return_inverse=True)[1]
        periods = 1
        while periods * PERIOD < self.depth:
            next_ranks = np.zeros_like(ranks)
            next_ranks[:-periods] = ranks[periods:]
            ranks = np.unique(ranks * ranks.size + next_ranks, return_inverse=True)[1]
            periods *= 2
        return ranks

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes whose first ``PERIOD`` bytes match, returning -1, 0 or 1 for each."""
        shifts = _SHIFTS[left % PERIOD, right % PERIOD]
        left, right = (
            self._ranks[i // PERIOD, _COVER_INDEX[i % PERIOD]]
            for i in (left + shifts, right + shifts)
        )
        return np.sign(left - right)

    def _sorted(self, starts: np.ndarray) -> np.ndarray:
        """Sort suffixes by their first ``PERIOD`` bytes, then break ties with a quicksort vectorised across runs."""
        prefixes = self._prefixes(PERIOD)[starts]
        prefix_order = np.argsort(prefixes)
        order = starts[prefix_order]
        prefixes = prefixes[prefix_order]
        indices = np.arange(len(order))
        is_run_start = np.append(True, prefixes[1:] != prefixes[:-1])
        while True:
            is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
            indices = indices[is_tied]
            is_run_start = is_run_start[is_tied]
            if not len(indices):
                return order
            suffixes = order[indices]
            run_ids = np.cumsum(is_run_start) - 1
            run_starts = np.flatnonzero(is_run_start)
            pivots = suffixes[
                (run_starts + np.append(run_starts[1:], len(indices))) // 2
            ]
            partition_ids = 3 * run_ids + self._compare(suffixes, pivots[run_ids])
            partition_order = np.argsort(partition_ids, kind="stable")
            order[indices], partition_ids = (
                suffixes[partition_order],
                partition_ids[partition_order],
            )
            is_run_start = np.append(True, partition_ids[1:] != partition_ids[:-1]) | (
                partition_ids % 3 == 0
            )
