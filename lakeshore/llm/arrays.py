"""Numpy views of text columns inside Arrow tasks: bytes, words and their hashes.

Tasks work on slices of an Arrow batch that hold a bounded number of text bytes (a longer text
makes a slice of its own), so memory follows the slice and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hashes and sums of every byte take up to 70 times the memory of a slice.
SLICE_BYTES = 1 << 18
HASHED_BYTES = 1 << 18
WORD_BYTES = 8


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows with at most ``limit`` bytes (or one longer row): first row, bytes, offsets."""
    data, offsets = text_buffer(column)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def is_space(data: np.ndarray) -> np.ndarray:
    """True at the bytes that separate words: space, tab, line feed to carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A to Z in lower case; other bytes, so all other letters, stay."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def is_token(data: np.ndarray) -> np.ndarray:
    """True at ASCII letters and digits and at all bytes of other characters."""
    return (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 48) & (data <= 57)


def word_bounds(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of the first word of each row (one more
    entry closes the last row).

    Words are the runs of bytes where ``inside`` holds, by default those between white space; they
    never cross rows.
    """
    inside = ~is_space(data) if inside is None else inside
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~edge[:-1]
    after = np.concatenate((inside[1:], [False])) & ~edge[1:]
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class RollingHash:
    """64-bit polynomial hashes of any slice of a byte buffer from one pass of prefix sums.

    The bytes pass through a table of random codes, and the result is mixed.  Equal slices have
    equal hashes wherever they stand; different ones collide with a chance near 2**-60 a pair.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, seed: int = 1):
        self.codes = np.random.default_rng(seed).integers(0, 2**64, 256, dtype=np.uint64)
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        self.power = self._powers(self.BASE, n)
        self.inverse = self._powers(pow(self.BASE, -1, 2**64), n)

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.full(n, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.power):
            self._grow(2 * len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.codes[data] * self.power[:len(data)], out=out[1:])
        return out

    def of(self, prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * self.inverse[starts])

    def of_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The same hashes for sorted slices that don't overlap, in memory that doesn't grow with ``data``."""
        out = np.zeros(len(starts), np.uint64)
        for since in range(0, len(data), HASHED_BYTES):
            piece = data[since:since + HASHED_BYTES]
            first, last = np.searchsorted(ends, since, side="right"), np.searchsorted(starts, since + len(piece))
            if first == last:
                continue
            prefix = self.prefix(piece)
            begin, end = np.maximum(starts[first:last] - since, 0), np.minimum(ends[first:last] - since, len(piece))
            part = (prefix[end] - prefix[begin]) * self.inverse[begin]
            if starts[first] < since:  # goes on from the piece before
                part[:1] *= np.uint64(pow(self.BASE, since - int(starts[first]), 2**64))
            out[first:last] += part
        return mix(out)


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every text as a string of its words' hashes, WORD_BYTES each, in the form of ``text_buffer``."""
    hasher, codes, offsets = RollingHash(), [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, data, bounds in text_slices(column):
        starts, ends, words = word_bounds(data, bounds)
        codes.append(hasher.of_words(data, starts, ends))
        offsets.append(offsets[-1][-1] + WORD_BYTES * words[1:])
    return np.concatenate(codes).view(np.uint8), np.concatenate(offsets)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring ``bounds``, as integers."""
    total = np.append(0, np.cumsum(values, dtype=np.int64))
    return np.diff(total[bounds])


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each item between ``bounds`` the index of its row."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
