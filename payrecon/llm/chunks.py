"""Encoding texts by their space-separated chunks, each distinct chunk once.

Tokenizers of words never join characters across a single space that stands
before a visible character: the space either belongs to the next token or to
none.  So a text can be cut there, and the encodings of the chunks follow one
another.  Words repeat so often that most chunks are found in a bounded cache.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pyarrow as pa

from payrecon.llm.words import Texts

#: Chunks a worker remembers; beyond it the cache starts afresh.
CACHED_CHUNKS = 400_000
#: Chunks given to a tokenizer at a time, as its results take far more memory than their ids.
_ENCODED = 1 << 12
#: Characters of text handled at a time.
SLICE_CHARS = 1 << 20


@contextmanager
def paused_cycle_search() -> Iterator[None]:
    """Keep Python from searching large caches for reference cycles, which they never hold, as they grow."""
    enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if enabled:
            gc.enable()


class ChunkEncoder:
    """``encode`` maps a list of chunks to their values; calls give values by text."""

    def __init__(self, encode: Callable[[list[str]], list], limit: int = CACHED_CHUNKS):
        self.encode, self.limit = encode, limit
        self._first: dict[str, object] = {}
        self._spaced: dict[str, object] = {}

    def _learn(self, known: dict[str, object], chunks: set[str], before: str) -> None:
        new = chunks.difference(known)
        if len(known) + len(new) > self.limit:
            known.clear()
            new = chunks
        if new:
            known.update(zip(new, self.encode([before + chunk for chunk in new]), strict=True))

    @paused_cycle_search()
    def __call__(self, texts: list[str]) -> list[list]:
        """For each text the values of its chunks in order.

        All chunks but the first of a text keep the space before them.
        """
        parts = [text.split(" ") for text in texts]
        firsts = [p.pop(0) for p in parts]
        rest = set().union(*parts)
        # Runs of white space belong together: such chunks stay with the one before.
        odd = {c for c in rest if not c or c[0].isspace()}
        if odd:
            for i, p in enumerate(parts):
                if not odd.isdisjoint(p):
                    firsts[i], *parts[i] = _rejoined([firsts[i], *p])
            rest = set().union(*parts)
        self._learn(self._first, set(firsts), "")
        self._learn(self._spaced, rest, " ")
        value = self._spaced.__getitem__
        return [[self._first[f], *map(value, p)] for f, p in zip(firsts, parts, strict=True)]


_VISIBLE = np.ones(256, dtype=bool)
_VISIBLE[:33] = _VISIBLE[127] = False
#: First bytes of the characters beyond ASCII that may be white space.
_VISIBLE[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_ASCII = np.zeros(256, dtype=bool)
_ASCII[33:127] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".,;:!?)"]] = True


def chunk_starts(texts: Texts, split_stops: bool = False) -> np.ndarray:
    """Where texts can be cut: at their starts, and at single spaces before a visible character.

    ``split_stops`` also cuts between a letter and a stop, and around a single line break.
    Byte-level tokenizers split there before they merge, so words recur more often.
    """
    data = texts.data
    cut = data == 32
    cut[1:] &= ~(data[:-1] == 32)
    cut[:-1] &= _VISIBLE[data[1:]]
    cut[-1:] = False
    if split_stops:
        cut[1:] |= _LETTER[data[:-1]] & _STOP[data[1:]]
        line = (data[1:-1] == 10) & _ASCII[data[:-2]] & _VISIBLE[data[2:]]
        cut[1:-1] |= line
        cut[2:] |= line
    cut[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(cut)


def runs(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs of ``values`` that begin at ``start``, one after another."""
    return values[np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)]


class _Known:
    """Values by the hash of their chunk: ``values[start[i]:start[i] + length[i]]`` for ``hashes[i]``, in order."""

    def __init__(self) -> None:
        self.hashes, self.values = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.start = self.length = np.zeros(0, np.int64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place of each hash, and whether it is known at all."""
        place = np.searchsorted(self.hashes, hashes)
        known = place < len(self.hashes)
        known[known] = self.hashes[place[known]] == hashes[known]
        return place, known

    def add(self, hashes: np.ndarray, length: np.ndarray, values: np.ndarray) -> None:
        """Add new hashes, given in ascending order."""
        place = np.searchsorted(self.hashes, hashes)
        start = len(self.values) + np.cumsum(length) - length
        self.hashes, self.start, self.length = (
            np.insert(old, place, new) for old, new in ((self.hashes, hashes), (self.start, start), (self.length, length)))
        self.values = np.concatenate((self.values, values))


class ChunkTable:
    """The numbers that ``encode`` gives for the chunks of many texts, each distinct chunk encoded once.

    ``encode`` maps chunks, with the space before them, to lists of numbers.  All are kept in
    a few arrays, found by a 64-bit hash; chunks met lately are remembered, up to ``limit``.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], split_stops: bool = False, limit: int = 2 * CACHED_CHUNKS):
        self.encode, self.split_stops, self.half = encode, split_stops, limit // 2
        self._recent, self._older = _Known(), _Known()

    @paused_cycle_search()
    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """An array of values, and for each chunk in turn its first place and length there, and its text."""
        start = chunk_starts(texts, self.split_stops)
        end = np.append(start[1:], len(texts.data))[: len(start)]
        hashes, first, which = np.unique(texts.range_hashes(start, end), return_index=True, return_inverse=True)
        if len(self._recent.hashes) + len(hashes) > self.half:
            self._older, self._recent = self._recent, _Known()
        recent, older = self._recent, self._older

        new = np.flatnonzero(~recent.find(hashes)[1])
        place, known = older.find(hashes[new])
        again = place[known]
        recent.add(hashes[new[known]], older.length[again], runs(older.values, older.start[again], older.length[again]))
        new, raw = new[~known], texts.data.tobytes()
        lengths, values = [], []
        for at in range(0, len(new), _ENCODED):
            spans = (side[first[new[at : at + _ENCODED]]].tolist() for side in (start, end))
            found = self.encode([raw[a:b].decode() for a, b in zip(*spans, strict=True)])
            lengths += map(len, found)
            values.append(np.fromiter(chain.from_iterable(found), np.uint32))
        if values:
            recent.add(hashes[new], np.array(lengths, np.int64), np.concatenate(values))
        place = recent.find(hashes)[0][which]
        return recent.values, recent.start[place], recent.length[place], np.searchsorted(texts.offsets, start, "right") - 1


def _rejoined(parts: list[str]) -> list[str]:
    out = parts[:1]
    for part in parts[1:]:
        if not part or part[0].isspace():
            out[-1] += " " + part
        else:
            out.append(part)
    return out


def text_slices(column: pa.Array, size: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """The texts of a column in slices of about ``size`` characters; null counts as empty."""
    start, held, chars = 0, [], 0
    for i, value in enumerate(column):
        text = value.as_py() or ""
        held.append(text)
        chars += len(text)
        if chars >= size:
            yield start, held
            start, held, chars = i + 1, [], 0
    if held:
        yield start, held
