"""Words and shingles of whole texts as 64-bit codes, computed on Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Codes depend on the bytes alone,
so they agree between tasks, runs and machines.  Work proceeds in short
pieces, so a very long text needs memory for its words only.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE = 1 << 16
_rng = np.random.default_rng(20240229)
# One random number for each byte value, with A-Z equal to a-z.
LETTERS = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
LETTERS[65:91] = LETTERS[97:123]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, base, dtype=np.uint64)))


POWERS, INVERSES = _powers(BASE, 4 * PIECE), _powers(INVERSE, 4 * PIECE)
PLACES = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def mix(codes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit codes so that every output bit depends on every input bit."""
    x = codes + np.uint64((seed * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of several texts; text i has the words ``bounds[i]:bounds[i + 1]``."""

    codes: np.ndarray  # uint64, one for each word
    starts: np.ndarray  # byte positions within ``data``
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray  # bytes of all texts, one after the other
    offsets: np.ndarray  # text i has the bytes ``offsets[i]:offsets[i + 1]``


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and where each begins; a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def split_words(column: pa.Array, separators: np.ndarray = SPACES, head: int = 0) -> Words:
    """Words of every text of the column.

    ``separators`` flags the byte values that end a word.  With ``head``, the
    codes cover only the first so many bytes of each word.
    """
    data, offsets = text_bytes(column)
    found, begin = [], 0
    while begin < len(data):
        end = min(begin + PIECE, len(data))
        while end < len(data) and not separators[data[end - 1]]:  # never cut a word
            gaps = np.flatnonzero(separators[data[end : end + PIECE]])
            end = end + gaps[0] + 1 if len(gaps) else min(end + PIECE, len(data))
        piece = data[begin:end]
        inside = ~separators[piece]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        borders = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)] - begin
        first[borders] = inside[borders]
        last[borders[borders > 0] - 1] = inside[borders[borders > 0] - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = (POWERS, INVERSES) if len(piece) < len(POWERS) else (_powers(BASE, len(piece) + 1), _powers(INVERSE, len(piece) + 1))
        total = np.zeros(len(piece) + 1, np.uint64)  # a word's code is a difference of sums, scaled back to its start
        np.cumsum(LETTERS[piece] * up[: len(piece)], out=total[1:])
        until = np.minimum(ends, starts + head) if head else ends
        found.append((mix((total[until] - total[starts]) * down[starts]), starts + begin, ends + begin))
        begin = end
    codes, starts, ends = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2)
    return Words(codes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def shingles(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of every run of ``size`` words; of the whole sequence when it is shorter."""
    size = min(size, len(codes))
    if not size:
        return codes
    total = np.zeros(len(codes) - size + 1, np.uint64)
    for i in range(size):
        total += codes[i : len(codes) - size + 1 + i] * PLACES[i]
    return mix(total, size)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``most`` bytes of text, or one longer row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end
