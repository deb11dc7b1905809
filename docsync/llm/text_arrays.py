"""Texts as NumPy arrays: word boundaries and rolling hashes over whole Arrow batches.

A text's hash is a polynomial in an odd base modulo 2**64, so the hash of any stretch comes
from two running sums, and one pass of array operations covers every text of a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
BLOCK_BYTES = 2 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit hashes (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# One random value for each byte, so that hashes do not follow the bytes' order.
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


# Powers computed so far in this worker, by base.
_powers: dict[int, np.ndarray] = {}


def powers(count: int, base: int = BASE) -> np.ndarray:
    """``base`` to the power 0, 1, ... below ``count``, modulo 2**64."""
    if count > len(_powers.get(base, ())):
        out = np.full(1 << max(16, int(count).bit_length()), base, np.uint64)
        out[0] = 1
        _powers[base] = np.multiply.accumulate(out)
    return _powers[base][:count]


def inverse_powers(count: int) -> np.ndarray:
    return powers(count, pow(BASE, -1, 1 << 64))


def running_sums(values: np.ndarray) -> np.ndarray:
    """Running sums of ``values[i] * BASE**i``, starting with 0."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=out[1:])
    return out


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the stretches ``[start, end)``; equal stretches get equal hashes."""
    return mixed((sums[ends] - sums[starts]) * inverse_powers(len(sums))[starts])


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of about ``limit`` bytes: first row, bytes, offsets.

    Offsets are those of the block's rows in its bytes, with the end of the last. A text is
    never cut, so one longer than the limit is a block of its own. Null is the empty text.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def runs(kept: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes where ``kept`` holds, and each text's first run."""
    kept = np.append(kept, False)
    edge = np.zeros(len(kept), bool)
    edge[offsets] = True
    starts = np.flatnonzero(kept & (~np.concatenate([[False], kept[:-1]]) | edge))
    ends = np.flatnonzero(kept[:-1] & (~kept[1:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in a block, and each text's first word number.

    A word is a run of bytes other than space and the control characters 9 to 13.
    """
    return runs((data != 32) & ((data < 9) | (data > 13)), offsets)


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z."""
    return np.where((data >= 65) & (data <= 90), data + 32, data)


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches ``[start, end)``, which rise and do not overlap, as an Arrow array of bytes."""
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    kept = np.cumsum(inside[:-1], dtype=np.int8) > 0
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[kept].tobytes())])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash for each word; with ``lower``, A-Z count as a-z."""
    if lower:
        data = lowered(data)
    return stretch_hashes(running_sums(BYTE_VALUES[data]), starts, ends)


def doc_numbers(first_words: np.ndarray) -> np.ndarray:
    """The row of each word, from each text's first word number."""
    return np.repeat(np.arange(len(first_words) - 1), np.diff(first_words))


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Like ``words``, but runs of ASCII punctuation stand apart; also tells which tokens are words."""
    letter = (data >= 128) | ((data >= 48) & (data <= 57)) | (((data | 32) >= 97) & ((data | 32) <= 122))
    kind = np.where(letter, 2, np.where(data > 32, 1, 0)).astype(np.int8)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    edge[1:-1] |= kind[1:] != kind[:-1]
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[:-1], bounds[1:]
    full = kind[starts] > 0
    starts, ends = starts[full], ends[full]
    return starts, ends, np.searchsorted(starts, offsets), kind[starts] == 2
