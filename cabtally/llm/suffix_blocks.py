"""Prefix extraction and bucket assignment for text blocks in the distributed suffix sort.

A block is a concatenation of text pieces. Every recursion level indexes its symbols by their
starting byte offset, so the text is partitioned into blocks once and never reassigned.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cabtally.llm.batches import leading_bytes, packed_bytes, concat_ranges


@dataclass(frozen=True)
class Prefixes:
    """The first ``depth`` symbols of every suffix sampled at recursion ``level``."""

    level: int
    depth: int

    @property
    def unit(self) -> int:
        """Number of text bytes represented by one symbol."""
        return 3**self.level

    @property
    def span(self) -> int:
        return self.depth * self.unit

    def sample(self) -> np.ndarray:
        """Return a mask of the offsets, modulo ``unit``, that every lower level sampled."""
        offsets = np.arange(self.unit)[:, None]
        return (offsets // 3 ** np.arange(self.level) % 3 != 0).all(axis=1)


@dataclass(frozen=True)
class PrefixRanks:
    """Order-preserving ranks for ``prefixes``. Only equal prefixes share a rank.

    Ranks are stored in ``column`` of the blocks table. Prefixes of up to four bytes need no
    column, because their packed bytes serve as the rank.
    """

    prefixes: Prefixes
    dtype: np.dtype
    column: str | None = None


class BucketAssignments(NamedTuple):
    """Offsets (``starts``) of the prefixes to shuffle, in bucket order, and per-bucket ``counts``.

    Prefixes at ``copies`` are not shuffled because they duplicate earlier ones at ``originals``.
    """

    starts: np.ndarray
    counts: np.ndarray
    copies: np.ndarray
    originals: np.ndarray


class Splitters:
    """Sorted range bounds of ``span`` bytes. Bucket b covers ``(strings[b - 1], strings[b]]``."""

    def __init__(self, windows: np.ndarray, span: int):
        self.strings = np.unique(windows.astype(f"S{span}"))
        self.buckets = len(self.strings) + 1
        self.heads = packed_bytes(self.strings.tobytes())[::span].astype(np.uint64)


class Block:
    """One row of the blocks table."""

    def __init__(self, row: pa.RecordBatch | pa.Table):
        self._row = row
        self.text = row["text"][0].as_py()
        self.ends = np.frombuffer(row["ends"][0].as_py(), np.int32)

    @cached_property
    def _packed(self) -> np.ndarray:
        return packed_bytes(self.text).astype(np.uint64)

    def has(self, prefixes: Prefixes) -> np.ndarray:
        """Return a mask of prefix start offsets, excluding prefixes that cross a piece boundary."""
        sampled = np.tile(prefixes.sample(), len(self.text) // prefixes.unit + 1)
        sizes = np.diff(self.ends, prepend=0)
        tail_sizes = np.minimum(sizes, prefixes.span - 1)
        run_lengths = np.column_stack([sizes - tail_sizes, tail_sizes]).ravel()
        return sampled[: len(self.text)] & np.tile([True, False], len(sizes)).repeat(
            run_lengths
        )

    def strings(self, starts: np.ndarray, span: int) -> np.ndarray:
        """Return the substring of ``span`` bytes at each offset in ``starts``."""
        windows = sliding_window_view(np.frombuffer(self.text, np.uint8), span)
        return windows[starts].view(f"S{span}").ravel()

    def numbers(self, ranking: PrefixRanks) -> np.ndarray:
        """Return the values of ``ranking``, indexed by byte offset."""
        if ranking.column is None:
            return leading_bytes(self._packed, ranking.prefixes.span).astype(
                ranking.dtype
            )
        ranks = np.zeros(len(self.text), ranking.dtype)
        buffer = self._row[ranking.column][0].as_buffer()
        ranks[np.flatnonzero(self.has(ranking.prefixes))] = np.frombuffer(
            buffer, ranking.dtype
        )
        return ranks

    def routes(
        self, prefixes: Prefixes, splitters: Splitters, buckets: range
    ) -> BucketAssignments:
        """Range-partition the prefixes that fall in ``buckets``, keeping ties in text order.

        Any prefix frequent enough to skew a bucket has been sampled as a splitter. Each block
        sends a splitter at most once, so no bucket receives every copy of a repeated passage.
        """
        # Each sort key packs a prefix's leading bits followed by its offset. Sorting the keys and
        # searching them for the splitters is much cheaper than one binary search per prefix.
        low_bits = max(len(self.text).bit_length(), 64 - 8 * prefixes.span)
        low_mask = np.uint64((1 << low_bits) - 1)
        is_candidate = self.has(prefixes)
        if buckets.start > 0:
            is_candidate &= (
                self._packed >= splitters.heads[buckets.start - 1] & ~low_mask
            )
        if buckets.stop < splitters.buckets:
            is_candidate &= self._packed <= splitters.heads[buckets.stop - 1] | low_mask
        starts = np.flatnonzero(is_candidate)
        keys = self._packed.take(starts)
        keys &= ~low_mask
        keys |= starts.view(np.uint64)
        keys.sort()
        tie_starts = np.searchsorted(keys, splitters.heads & ~low_mask)
        tie_ends = np.searchsorted(keys, splitters.heads | low_mask, "right")
        keys &= low_mask
        starts = keys.view(np.int64)

        # Only prefixes whose leading bits match a splitter need a full comparison. Slot 2b holds
        # those strictly inside bucket b, and slot 2b + 1 those equal to its splitter.
        untied_starts = np.append(0, tie_ends)
        tie_starts = np.maximum(tie_starts, untied_starts[:-1])
        tied = concat_ranges(tie_starts, tie_ends)
        strings = self.strings(starts[tied], prefixes.span)
        slots = np.searchsorted(splitters.strings, strings)
        slots = 2 * slots + (splitters.strings.take(slots, mode="clip") == strings)
        order = np.argsort(
            slots.astype(np.min_scalar_type(2 * splitters.buckets)), kind="stable"
        )
        starts[tied], slots = starts[tied[order]], slots[order]

        should_send = (slots & 1 == 0) | (np.diff(slots, prepend=-1) != 0)
        counts = np.append(tie_starts, len(starts)) - untied_starts
        counts += np.bincount(slots[should_send] >> 1, minlength=splitters.buckets)
        bucket_slice = slice(
            counts[: buckets.start].sum(), counts[: buckets.stop].sum()
        )
        is_duplicate = (
            ~should_send & (slots >> 1 >= buckets.start) & (slots >> 1 < buckets.stop)
        )
        return BucketAssignments(
            np.delete(starts, tied[~should_send])[bucket_slice],
            counts[buckets.start : buckets.stop],
            starts[tied[is_duplicate]],
            starts[tied[np.searchsorted(slots, slots[is_duplicate])]],
        )
