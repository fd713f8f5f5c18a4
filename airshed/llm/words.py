"""Vectorised word hashing of Arrow text columns.

Texts are handled as UTF-8 bytes: a word is a maximal run of bytes of a given
class, so whole batches are split and hashed with a few numpy passes and no
Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at a time, to bound a task's memory. Longer texts go alone.
BLOCK = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CODES = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.uint64)

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but blanks: ``[^\x20\x09-\x0D]``.
NOT_BLANK = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Letters, digits and all non-ASCII characters.
WORD = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the n + 1 offsets of its rows."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``size`` bytes, or one longer row."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, min(high, rows)
        low = min(high, rows)


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, _UNBASE)):
            steps = np.full(max(n, BLOCK) + 1, base, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0][:n + 1], _powers[1][:n + 1]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte runs, from prefix sums of a rolling polynomial."""
    up, down = _tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[:-1], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def byte_runs(data: np.ndarray, offsets: np.ndarray,
              kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes of one kind within a row.

    ``kinds`` gives each byte's kind; bytes of kind 0 (false) separate runs.
    """
    kind = kinds[data]
    change = np.ones(len(data) + 1, dtype=bool)
    if len(data):
        np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
        change[offsets] = True
    places = np.flatnonzero(change)
    inside = kind[places[:-1]] != 0
    return places[:-1][inside], places[1:][inside]


def word_hashes(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray,
                lower: np.ndarray = ASCII_LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the rows, and the n + 1 word offsets of the rows."""
    data = lower[data]
    starts, ends = byte_runs(data, offsets, kinds)
    return run_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def text_blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and offsets of a text column, a bounded number of rows at a time."""
    data, offsets = text_bytes(texts)
    for low, high in blocks(offsets):
        yield data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of consecutive ``values`` per row; rows without values give 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype=np.float64)
    full = offsets[:-1] < offsets[1:]
    if full.any():
        sums[full] = np.add.reduceat(values, offsets[:-1][full], axis=0, dtype=np.float64)
    return sums
