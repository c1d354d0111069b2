"""Wu-Manber multi-pattern search ("A Fast Algorithm for Multi-Pattern Searching", 1994).

A cursor reads the block of bytes at the end of its window. The shift table gives how far it can
advance without missing a match. On a zero shift, the suffix block's hash selects a bucket of
patterns, the prefix block's hash filters it, and the remaining candidates are compared directly.
Multiple cursors scan separate segments of the text in lockstep, so numpy can vectorize the search.
"""

from collections.abc import Iterator

import numpy as np

from cabtally.llm.batches import HASH_MULTIPLIER, leading_bytes, packed_bytes

_MAX_WINDOW_BYTES = 64
_BYTES_PER_CURSOR = 512
_MAX_TABLE_BITS = 26


class WuManber:
    """Matcher for the patterns ``source[starts[i]:ends[i]]``, which must be non-empty."""

    def __init__(self, source: bytes, starts: np.ndarray, ends: np.ndarray):
        self._source = source
        self._starts = starts
        self._ends = ends
        # The shortest pattern limits the maximum shift, so build separate tables per length class.
        lengths = np.minimum(ends - starts, _MAX_WINDOW_BYTES - 1)
        length_classes = np.log2(lengths).astype(int)
        groups = (
            np.flatnonzero(length_classes == value)
            for value in np.unique(length_classes)
        )
        packed = packed_bytes(source)
        self._tables = [
            ShiftTables(packed, starts, group, int(lengths[group].min()))
            for group in groups
        ]

    def occurrences(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Yield (offset, pattern index) for every match, including overlaps, in arbitrary order."""
        packed = packed_bytes(text)
        for tables in self._tables:
            for offset, pattern_id in tables.candidates(packed):
                pattern = self._source[
                    self._starts[pattern_id] : self._ends[pattern_id]
                ]
                if text.startswith(pattern, offset):
                    yield offset, pattern_id


class ShiftTables:
    """Shift table and hash buckets built from the first ``window`` bytes of the given patterns."""

    def __init__(
        self, packed: np.ndarray, starts: np.ndarray, patterns: np.ndarray, window: int
    ):
        self.window = window
        self.block = min(8, (window + 1) // 2)
        self.last = window - self.block
        num_entries = len(patterns) * (self.last + 1)
        self.bits = min((8 * num_entries).bit_length(), _MAX_TABLE_BITS)

        starts = starts[patterns]
        self.shift = np.full(1 << self.bits, self.last + 1, np.uint8)
        for offset in range(self.last + 1):
            self.shift[self._hash(packed[starts + offset], self.bits)] = (
                self.last - offset
            )

        keys = self._bucket(packed, starts)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.patterns = patterns[order].astype(np.int32)

    def _hash(self, packed: np.ndarray, bits: int) -> np.ndarray:
        return (
            leading_bytes(packed, self.block) * HASH_MULTIPLIER >> np.uint64(64 - bits)
        ).view(np.int64)

    def _bucket(self, packed: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return bucket keys with the suffix hash in the high bits and the prefix hash in the low."""
        suffix_hash = self._hash(packed[starts + self.last], self.bits)
        return suffix_hash << 32 | self._hash(packed[starts], 32)

    def stops(self, packed: np.ndarray) -> np.ndarray:
        """Return the offsets of candidate windows, where the scan hits a zero shift."""
        num_windows = len(packed) - self.window + 1
        cursors = np.arange(0, num_windows, _BYTES_PER_CURSOR)
        limits = np.minimum(cursors + _BYTES_PER_CURSOR, num_windows)
        offsets = [cursors[:0]]
        while len(cursors):
            shifts = self.shift[self._hash(packed[cursors + self.last], self.bits)]
            offsets.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(offsets)

    def candidates(self, packed: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield (offset, pattern index) for every pattern in each candidate window's bucket."""
        offsets = self.stops(packed)
        keys = self._bucket(packed, offsets)
        starts = np.searchsorted(self.keys, keys)
        ends = np.searchsorted(self.keys, keys, "right")
        for i in np.flatnonzero(starts < ends):
            for pattern_id in self.patterns[starts[i] : ends[i]].tolist():
                yield int(offsets[i]), pattern_id
