"""Sorting of prefixes within one bucket of the distributed suffix sort.

A layout defines the shuffle record for a prefix of ``depth`` symbols, how those records are sorted,
and how adjacent records are compared. Both layouts use a stable sort.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cabtally.llm.batches import concat_ranges


@dataclass(frozen=True)
class ShortPrefixLayout:
    """Record layout that stores and sorts by every symbol of a short prefix, such as a triple."""

    depth: int

    def record_type(self, symbol_type: np.dtype) -> np.dtype:
        return np.dtype([("symbols", symbol_type, (self.depth,))])

    def records(
        self, starts: np.ndarray, stride: int, symbols: np.ndarray
    ) -> np.ndarray:
        """Build records for the prefixes at ``starts``, with symbols ``stride`` bytes apart."""
        prefixes = sliding_window_view(symbols, (self.depth - 1) * stride + 1)[
            :, ::stride
        ]
        return prefixes[starts].ravel().view(self.record_type(symbols.dtype))

    def order(self, records: np.ndarray) -> np.ndarray:
        return stable_argsort(list(records["symbols"].T))

    def equals_previous(self, records: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Return whether each record in ``order``, except the first, equals its predecessor."""
        return _equals_previous_row(records.take(order)["symbols"])


@dataclass(frozen=True)
class DifferenceCoverLayout:
    """Record layout for long prefixes: leading and trailing symbols plus two sampled suffix ranks.

    Two of any three consecutive suffixes are sampled; ``gap`` is the unsampled shift (0 to 2).
    Any two prefixes therefore share a sampled shift. They are compared by the symbols before that
    shift, then the ranks at that shift, then the trailing symbols those ranks do not cover.
    """

    depth: int

    @property
    def sampled_depth(self) -> int:
        """Number of triples covered by the rank of a sampled suffix."""
        return (self.depth - 2) // 3

    def _edge_places(self) -> list[int]:
        return [0, 1, *range(3 * self.sampled_depth, self.depth)]

    def record_type(self, symbol_type: np.dtype, rank_type: np.dtype) -> np.dtype:
        width = len(self._edge_places())
        return np.dtype(
            [
                ("edges", symbol_type, (width,)),
                ("ranks", rank_type, (2,)),
                ("gap", np.uint8),
            ]
        )

    def records(
        self, starts: np.ndarray, stride: int, symbols: np.ndarray, ranks: np.ndarray
    ) -> np.ndarray:
        """Build records for the prefixes at ``starts``, with symbols ``stride`` bytes apart."""
        records = np.empty(len(starts), self.record_type(symbols.dtype, ranks.dtype))
        for column, offset in enumerate(self._edge_places()):
            records["edges"][:, column] = symbols[offset * stride :].take(starts)
        positions = starts.astype(np.uint32) // stride
        records["gap"] = gap = ((positions + 2) // 3 * 3 - positions).astype(np.uint8)
        records["ranks"][:, 0] = ranks.take(starts + np.int32(stride) * (gap == 0))
        records["ranks"][:, 1] = ranks[stride:].take(
            starts + np.int32(stride) * (gap != 2)
        )
        return records

    def order(self, records: np.ndarray) -> np.ndarray:
        """Merge the three residue classes by sorting each pair of classes at its shared shift.

        A record's merged position is the sum of its positions in its two pairs, minus its
        position in its own class, which would otherwise be counted twice.
        """
        gap = records["gap"].copy()
        edges, ranks = (
            [column.copy() for column in records[x].T] for x in ("edges", "ranks")
        )
        indices = np.arange(len(records), dtype=np.uint32)
        positions = np.zeros_like(indices)
        for shift, rank in enumerate([ranks[0], np.where(gap == 0, *ranks), ranks[1]]):
            rows = np.flatnonzero(gap != shift)
            sort_key = [*edges[:shift], rank, *edges[2 + shift :]]
            rows = rows.take(stable_argsort([column.take(rows) for column in sort_key]))
            pair_positions = indices[: len(rows)].copy()
            class_indices = np.flatnonzero(gap.take(rows) == (shift + 1) % 3)
            pair_positions[class_indices] = (
                class_indices - indices[: len(class_indices)]
            )
            np.add.at(positions, rows, pair_positions)
        order = np.empty_like(positions)
        order[positions.astype(np.int64)] = indices
        return order.astype(np.int64)

    def equals_previous(self, records: np.ndarray, order: np.ndarray) -> np.ndarray:
        """Return whether each record in ``order``, except the first, equals its predecessor."""
        sorted_records = records.take(order)
        first, second = (column.copy() for column in sorted_records["ranks"].T)
        gap = sorted_records["gap"].copy()
        sampled_at_0, sampled_at_2 = gap != 0, gap != 2
        same_rank = sampled_at_0[1:] & sampled_at_0[:-1] & (first[1:] == first[:-1])
        same_rank |= sampled_at_2[1:] & sampled_at_2[:-1] & (second[1:] == second[:-1])
        # Gaps 0 and 2 share only shift 1: the first rank for gap 0 and the second for gap 2.
        same_rank |= ~sampled_at_0[1:] & ~sampled_at_2[:-1] & (first[1:] == second[:-1])
        same_rank |= ~sampled_at_2[1:] & ~sampled_at_0[:-1] & (second[1:] == first[:-1])
        return same_rank & _equals_previous_row(sorted_records["edges"])


def _equals_previous_row(matrix: np.ndarray) -> np.ndarray:
    """Return whether each row after the first equals its predecessor, comparing word by word."""
    words = matrix.view(f"u{math.gcd(matrix.shape[1] * matrix.itemsize, 8)}")
    return np.logical_and.reduce([column[1:] == column[:-1] for column in words.T])


def stable_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the indices that stably sort rows by unsigned ``columns``, most significant first.

    Each row's leading bits and index are packed into a 64-bit key, because numpy sorts plain
    integers many times faster than ``lexsort`` sorts rows. Only runs that tie on the leading bits
    but differ in later ones are re-sorted on all bits.
    """
    row_bits = len(columns[0]).bit_length()
    keys, remaining_cols = _extract_leading_bits(columns, 64 - row_bits)
    keys <<= np.uint64(row_bits)
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    order = (keys & np.uint64((1 << row_bits) - 1)).view(np.int64)
    if not remaining_cols:
        return order

    keys >>= np.uint64(row_bits)
    is_tied = keys[1:] == keys[:-1]
    differs = np.zeros_like(is_tied)
    for column in remaining_cols:
        values = column.take(order)
        differs |= values[1:] != values[:-1]
    tie_keys = keys[1:][is_tied & differs]
    if len(tie_keys):
        tie_keys = tie_keys[np.append(True, tie_keys[1:] != tie_keys[:-1])]
        ties = concat_ranges(
            *(np.searchsorted(keys, tie_keys, side) for side in ("left", "right"))
        )
        rows = order[ties]
        order[ties] = rows[
            _radix_argsort([keys[ties], *(x[rows] for x in remaining_cols)])
        ]
    return order


def _extract_leading_bits(
    columns: Sequence[np.ndarray], room: int
) -> tuple[np.ndarray, Sequence[np.ndarray]]:
    """Return each row's first ``room`` significant bits and the columns that did not fully fit."""
    packed = np.zeros(len(columns[0]), np.uint64)
    for i, column in enumerate(columns):
        values = column - column.min(initial=np.iinfo(column.dtype).max)
        bit_width = int(values.max(initial=0)).bit_length()
        if num_bits := min(bit_width, room):
            packed <<= np.uint64(num_bits)
            packed |= values >> (bit_width - num_bits)
            room -= num_bits
        if num_bits < bit_width:
            return packed, columns[i:]
    return packed, []


def _radix_argsort(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return the same order as :func:`stable_argsort`, using an LSD radix sort."""
    rows = np.arange(len(columns[0]), dtype=np.uint64)
    row_bits = len(rows).bit_length()
    order = None
    for digit in _digits(columns, 64 - row_bits):
        keys = digit if order is None else digit[order]
        keys <<= np.uint64(row_bits)
        keys |= rows
        keys.sort()
        keys &= np.uint64((1 << row_bits) - 1)
        order = keys.view(np.int64) if order is None else order[keys.view(np.int64)]
    return rows.view(np.int64) if order is None else order


def _digits(columns: Sequence[np.ndarray], room: int) -> Iterator[np.ndarray]:
    """Yield the columns as radix digits of ``room`` bits, least significant first."""
    digit, used_bits = np.uint64(0), 0
    for column in reversed(columns):
        values = np.array(column)
        values -= values.min(initial=np.iinfo(values.dtype).max)
        remaining_bits = int(values.max(initial=0)).bit_length()
        while remaining_bits:
            num_bits = min(remaining_bits, room - used_bits)
            digit |= np.left_shift(
                values & (1 << num_bits) - 1, used_bits, dtype=np.uint64
            )
            values >>= num_bits
            remaining_bits = remaining_bits - num_bits
            used_bits = used_bits + num_bits
            if used_bits == room:
                yield digit
                digit, used_bits = np.uint64(0), 0
    if used_bits:
        yield digit
