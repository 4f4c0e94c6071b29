"""Word and shingle hashes of whole Arrow text columns, with numpy.

The bytes of many texts are handled as one array: word borders come from a
table of word bytes, and a word's hash from prefix sums of per-byte random
values times powers of an odd base (arithmetic modulo 2**64), so that no Python
object is made per word. Equal words have equal hashes everywhere.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_SPACE = ~SPACE
# Digits, letters and every byte of a character beyond ASCII.
ALPHANUMERIC = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
# ASCII capitals to small letters, all other bytes as they are.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table made so far is kept up to a few MB."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 12), base, dtype=np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if len(have) <= 1 << 22:
            _POWERS[base] = have
    return have[:n]


def release_memory() -> None:
    """Give what this process has freed back to the machine; workers live on, and the next task may be another job's."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, and where each row starts (one more entry: the end). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    _, borders, data = column.buffers()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(borders, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    if data is None:
        return np.empty(0, np.uint8), offsets * 0
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def row_runs(offsets: np.ndarray, limit: int = 1 << 21, rows_limit: int = 1 << 12) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of at most ``rows_limit`` rows and ``limit`` bytes; a longer row is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + rows_limit, rows)
        yield first, last
        first = last


@dataclass
class Words:
    """Words of several texts: byte ranges, hashes, the row of each, and where each row's words start."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row: np.ndarray
    row_start: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Every maximal run of ``word_bytes`` within a row; ``lower`` first makes ASCII capitals small."""
    rows, n = len(offsets) - 1, len(data)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    after = np.zeros(n + 1, bool)
    after[1:] = inside
    after[offsets] = False
    start = np.flatnonzero(inside & ~after[:-1])
    before = np.zeros(n + 1, bool)
    before[:-1] = inside
    before[offsets] = False
    end = np.flatnonzero(inside & ~before[1:]) + 1
    # All in one array: it is eight times as long as the text.
    sums = np.zeros(n + 1, np.uint64)
    np.take(BYTE_VALUES, data, out=sums[1:], mode="clip")
    sums[1:] *= powers(BASE, n)
    np.cumsum(sums[1:], out=sums[1:])
    value = (sums[end] - sums[start]) * powers(INVERSE, n)[start] if n else sums[:0]
    row_start = np.searchsorted(start, offsets)
    return Words(start, end, mixed(value), np.repeat(np.arange(rows), np.diff(row_start)), row_start)


def shingles_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``size`` words; a shorter text with words is one run.

    Repeats within a row are kept.
    """
    count = np.diff(words.row_start)
    factor = powers(BASE, size)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    total = np.zeros(len(words.hash), np.uint64)
    # Words of the next row never enter a run: a short row's run stops at its own end.
    left = words.row_start[1:][words.row] - np.arange(len(words.hash)) if len(words.hash) else np.empty(0, np.int64)
    for k in range(size):
        total += np.where(left > k, padded[k: k + len(total)] * factor[k], np.uint64(0))
    keep = (left >= size) | ((left == count[words.row]) & (left < size)) if len(total) else np.empty(0, bool)
    return mixed(total[keep]), words.row[keep]
