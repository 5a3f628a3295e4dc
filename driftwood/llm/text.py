"""Words of Arrow text columns as 64-bit hashes, computed for whole batches at once.

A word is a run of bytes other than space and the ASCII controls 9 to 13. Two
different words get the same hash with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARKS = _SPACE.copy()
_MARKS[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def powers(count: int, base: np.uint64 = _BASE) -> np.ndarray:
    """The powers 0 to ``count`` - 1 of an odd base, modulo 2**64."""
    factors = np.full(max(count, 1), base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its rows; null counts as empty."""
    array = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(array.buffers()[1], dtype=np.int64)[array.offset : array.offset + len(array) + 1]
    data = array.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer row makes a range of its own."""
    start, rows = 0, len(offsets) - 1
    while start < rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        stop = min(max(stop, start + 1), rows)
        yield start, stop
        start = stop


class Words:
    """The words of some rows: hashes in order, where each row begins, and byte positions."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold_case: bool = False, drop_marks: bool = False):
        self.data, self.offsets = data, offsets
        inside = ~(_MARKS if drop_marks else _SPACE)[data]
        before = np.zeros(len(data), dtype=bool)
        before[1:] = inside[:-1]
        begins = offsets[:-1][np.diff(offsets) > 0]
        before[begins] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), dtype=bool)
        after[:-1] = inside[1:] & before[1:]
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.rows = np.searchsorted(self.starts, offsets)
        if len(self.starts):
            lengths = self.ends - self.starts
            place = np.arange(len(data)) - np.repeat(
                np.append(0, self.starts), np.diff(np.concatenate(([0], self.starts, [len(data)])))
            )
            coded = (_FOLDED if fold_case else _CODES)[data]
            coded *= powers(int(np.max(place)) + 1)[place]
            coded[~inside] = 0
            self.hashes = mix(np.add.reduceat(coded, self.starts) + lengths.astype(np.uint64))
        else:
            self.hashes = np.zeros(0, dtype=np.uint64)

    def __len__(self) -> int:
        return len(self.offsets) - 1


def words_of(column: pa.Array, fold_case: bool = False, drop_marks: bool = False) -> Iterator[tuple[int, int, Words]]:
    """The column's words in slices of bounded size: first row, end row, words.

    ``fold_case`` lowers ASCII letters; ``drop_marks`` takes ASCII punctuation for space.
    """
    data, offsets = text_bytes(column)
    for first, stop in row_slices(offsets):
        yield first, stop, Words(data[offsets[first] : offsets[stop]], offsets[first : stop + 1] - offsets[first], fold_case, drop_marks)


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words (across rows too; callers mask those)."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    out, done, level = None, 0, hashes
    width = 1
    # Runs of 1, 2, 4, ... words combine into a run of any length.
    while True:
        if length & width:
            count = len(hashes) - length + 1
            piece = level[done : done + count]
            out = piece.copy() if out is None else mix(out * _BASE + piece)
            done += width
        if done == length:
            return mix(out + np.uint64(length))
        level = mix(level[:-width] * _BASE + level[width:])
        width *= 2


def runs_within(rows: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` words lie within one row, given where each row's words begin."""
    total = int(rows[-1])
    inside = np.ones(max(total - length + 1, 0), dtype=bool)
    for back in range(1, length):
        at = rows[1:-1] - back
        inside[at[(at >= 0) & (at < len(inside))]] = False
    return inside
