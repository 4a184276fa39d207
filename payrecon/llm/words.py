"""Words, lines and word windows of many texts at once, with numpy.

A batch of texts is one array of UTF-8 bytes with offsets.  A running
polynomial hash over the bytes gives the 64-bit hash of any byte range in
constant time, so the cost per text is a few passes over its bytes and does
not depend on how many words or windows are hashed.  The running hash is worked
out block by block and kept only where ranges start and end, so a very long text
takes memory for its words, not for each of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser); a one-to-one map."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_LOWER_VALUES = _BYTE_VALUES[_LOWER]

#: Bytes of words that end at a space or one of the ASCII controls 9 to 13.
SPACED = np.ones(256, dtype=bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False
#: Bytes of words made of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: Bytes whose running hash is held at a time.
_BLOCK = 1 << 20


@cache
def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` for the positions of a block."""
    steps = np.full(_BLOCK, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _scales(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` at the starts of ``n`` blocks."""
    step = pow(base, _BLOCK, 1 << 64)
    return np.cumprod(np.array([1] + [step] * (n - 1), dtype=np.uint64), dtype=np.uint64)


@dataclass
class Texts:
    """A run of texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many of the bytes flagged each text holds."""
        out = np.zeros(len(self), np.int64)
        filled = np.flatnonzero(np.diff(self.offsets))
        if len(filled):
            out[filled] = np.add.reduceat(flags, self.offsets[filled], dtype=np.int64)
        return out

    def range_hashes(self, start: np.ndarray, end: np.ndarray, ignore_case: bool = False) -> np.ndarray:
        """Hashes of byte ranges that follow one another; equal bytes have equal hashes wherever they stand."""
        values = _LOWER_VALUES if ignore_case else _BYTE_VALUES
        places = np.stack((start, end), axis=1).reshape(-1)
        scales = _scales(_BASE, len(self.data) // _BLOCK + 1)
        running = np.zeros(len(places), np.uint64)
        before = np.zeros(1, np.uint64)
        for block, scale in enumerate(scales):
            first = block * _BLOCK
            part = values[self.data[first : first + _BLOCK]]
            part *= _powers(_BASE)[: len(part)]
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64))) * scale + before
            a, b = np.searchsorted(places, (first, first + _BLOCK))
            running[a:b] = sums[places[a:b] - first]
            before = sums[-1:]
        inverse = _scales(_INVERSE, len(scales))[start // _BLOCK] * _powers(_INVERSE)[start % _BLOCK]
        return mix((running[1::2] - running[::2]) * inverse)


def text_runs(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a column of texts into runs of about ``chunk_bytes``, whole texts only.

    A null text counts as empty.  A text longer than ``chunk_bytes`` is a run
    of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + chunk_bytes, "right")) - 1
        to = min(max(to, at + 1), len(column))
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


@dataclass
class Words:
    """Words in text order: owning text, byte range and hash of each."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def find_words(texts: Texts, kind: np.ndarray, ignore_case: bool = False) -> Words:
    """Longest runs of the bytes that ``kind`` marks, never across two texts."""
    inside = kind[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(texts.offsets))
    first, last = texts.offsets[filled], texts.offsets[filled + 1] - 1
    begins[first], ends[last] = inside[first], inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    counts = np.diff(np.searchsorted(start, texts.offsets))
    return Words(np.repeat(np.arange(len(texts)), counts), start, end, texts.range_hashes(start, end, ignore_case))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; entry ``i`` starts at word ``i``."""
    n = max(0, len(hashes) - size + 1)
    out = hashes[:n].copy()
    for j in range(1, size):
        out = out * _STEP + hashes[j : n + j]
    return mix(out + np.uint64(size))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of ``size`` words within one text."""
    hashes = window_hashes(words.hash, size)
    whole = np.flatnonzero(words.text[: len(hashes)] == words.text[size - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return whole, hashes[whole]


def covered(n_words: int, first: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window that starts at one of ``first`` (each given once)."""
    change = np.zeros(n_words + 1, np.int32)
    change[first] += 1
    change[first + size] -= 1
    return np.cumsum(change[:-1]) > 0
