"""Words and rolling hashes of whole Arrow text columns, without a loop over documents.

A batch of texts is one byte buffer with document offsets. Words are runs of
bytes other than space and ``\\t\\n\\v\\f\\r``; all of these are single bytes in
UTF-8, so byte positions split words exactly where characters would.

Substring hashes are polynomials modulo 2**64 over random codes. One prefix
sum per buffer gives the hash of any substring in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
CODES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Text bytes handled at once; one longer document is a chunk of its own.
CHUNK_BYTES = 1_000_000


@dataclass
class Texts:
    """Documents ``first`` to ``first + len(offsets) - 1`` of a batch: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def chunks(column: pa.Array | pa.ChunkedArray, most: int = CHUNK_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in bounded chunks; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield Texts(at, offsets[at : end + 1] - offsets[at], data[offsets[at] : offsets[end]])
        at = end


#: Powers that a task keeps; those of longer texts are made when needed.
KEPT = 1 << 20
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: np.uint64, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, from a table that grows up to ``KEPT`` of them."""
    table = _POWERS.get(int(base))
    if table is None or len(table) < min(size, KEPT):
        steps = np.full(min(KEPT, 1 << max(16, size.bit_length())), base, dtype=np.uint64)
        steps[0] = 1
        table = _POWERS[int(base)] = np.cumprod(steps, dtype=np.uint64)
    if size <= len(table):
        return table[:size]
    leaps = np.array([pow(int(base), i, 2**64) for i in range(0, size, len(table))], dtype=np.uint64)
    return np.multiply.outer(leaps, table).ravel()[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Rolling:
    """Hashes of any substrings of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.inverse = _powers(INVERSE, len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * _powers(BASE, len(codes)), dtype=np.uint64, out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the window of ``length`` codes from every position that has one."""
        n = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


@dataclass
class Words:
    """Word ``j`` is ``data[starts[j]:ends[j]]``; document ``i`` has words ``bounds[i]`` to ``bounds[i + 1] - 1``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def documents(self) -> np.ndarray:
        """The document of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def words(texts: Texts, breaks: np.ndarray = SPACE) -> Words:
    """The word spans of a chunk of texts, split at the bytes marked in ``breaks``; no word crosses a document's end."""
    gap = breaks[texts.data]
    filled = texts.offsets[:-1] < texts.offsets[1:]
    begins, stops = ~gap, ~gap
    begins[1:] &= gap[:-1]
    stops[:-1] &= gap[1:]
    edges = texts.offsets[:-1][filled]
    begins[edges] = ~gap[edges]
    edges = texts.offsets[1:][filled] - 1
    stops[edges] = ~gap[edges]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, found: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word, of its A-Z lower-cased form with ``lower``."""
    codes = CODES[LOWER][texts.data] if lower else CODES[texts.data]
    return Rolling(codes).spans(found.starts, found.ends)
