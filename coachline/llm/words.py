"""Words of whole texts as 64-bit hashes, computed over Arrow buffers.

Words are runs of bytes outside a set of separator bytes.  All separators
are ASCII, so cutting UTF-8 bytes equals cutting code points.  A-Z count as
a-z.  A word's hash is a polynomial over its bytes; prefix sums of the whole
buffer give every word's value at once, with no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from coachline.functions.workers import ship_with_job

ship_with_job(__name__)

WINDOW = 1 << 16
BASE = np.uint64(0x9E3779B97F4A7C15)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """256 flags, true for the bytes in any of the inclusive ``ranges``."""
    out = np.zeros(256, dtype=bool)
    for low, high in ranges:
        out[low : high + 1] = True
    return out


#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Everything in ASCII but digits and (lower-cased) letters.
PUNCTUATION = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's start in them, with the end appended; null is empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    at = at[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def portions(column: pa.Array, size: int = 4 << 20) -> Iterator[pa.Array]:
    """The column in slices of about ``size`` bytes of text, so that arrays over its words stay small."""
    _, at = text_buffer(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(at, at[low] + size, "right")) - 1)
        yield column.slice(low, high - low)
        low = high


class WordHasher:
    """Word hashes of text columns, in windows of 64 KB, so memory stays flat."""

    def __init__(self, separators: np.ndarray):
        self.apart = separators[LOWER]
        self.values = mix(LOWER.astype(np.uint64) + np.uint64(1)) | np.uint64(1)
        self.size = 0

    def _grow(self, n: int) -> None:
        if n > self.size:
            self.size = max(n, WINDOW)
            self.up = powers(int(BASE), self.size)
            self.down = powers(pow(int(BASE), -1, 1 << 64), self.size)

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All words' hashes in order, and where each row's words start among them, the end appended."""
        raw, at = text_buffer(column)
        apart = self.apart[raw]
        first = np.zeros(len(raw) + 1, dtype=bool)
        first[at] = True
        hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        low = 0
        while low < len(raw):
            high = min(low + WINDOW, len(raw))
            while high < len(raw) and not (apart[high] or first[high]):
                high += 1
            h, s = self._window(raw[low:high], apart[low:high], first[low:high])
            hashes.append(h)
            starts.append(s + low)
            low = high
        return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), at)

    def _window(self, raw: np.ndarray, apart: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self._grow(len(raw))
        inside = ~apart
        opens = inside.copy()
        opens[1:] &= apart[:-1] | first[1:]
        starts = np.flatnonzero(opens)
        closes = inside.copy()
        closes[:-1] &= apart[1:] | first[1:]
        ends = np.flatnonzero(closes)
        sums = np.cumsum(self.values[raw] * self.up[: len(raw)], dtype=np.uint64)
        before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
        return mix((sums[ends] - before) * self.down[starts]), starts


def runs_of(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every ``length`` consecutive word hashes, by first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    weights = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out += hashes[k : k + n] * weights[k]
    return mix(out + np.uint64(length))
