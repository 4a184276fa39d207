"""Patched frame-of-reference coding of token ids.

Ids are cut into blocks of 256.  A block stores its least id and every id's
distance from it in as many bits as nearly all distances need; the few larger
ones, the exceptions, are stored whole in a list beside it.  An index holds where
each block and its exceptions start, so one block can be read alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Share of a block's distances that must fit the packed width.
PERCENTILE = 0.98

#: Parts of the format and their little-endian types, in the order of the index.
PARTS = {
    "least": "<u4", "width": "u1", "block_start": "<u4", "exception_start": "<u4",
    "packed": "u1", "exception_place": "u1", "exception_value": "<u4",
}


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The parts of :data:`PARTS` for an array of unsigned 32-bit ids."""
    n = -(-len(ids) // BLOCK)
    padded = np.zeros(n * BLOCK, np.uint32)
    padded[: len(ids)] = ids
    padded[len(ids) :] = ids[-1] if len(ids) else 0
    blocks = padded.reshape(n, BLOCK)
    least = blocks.min(axis=1) if n else np.zeros(0, np.uint32)
    distance = blocks - least[:, None]
    at = int(PERCENTILE * (BLOCK - 1))
    usual = np.partition(distance, at, axis=1)[:, at] if n else least
    width = np.frexp(usual.astype(np.float64))[1].astype(np.uint8)  # bits of each block's usual distance
    block, place = np.nonzero(distance.astype(np.uint64) >> width[:, None].astype(np.uint64))
    exceptions = distance[block, place]
    start = np.concatenate(([0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))))
    packed = np.zeros(start[-1], np.uint8)
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        bits = np.unpackbits(distance[mine].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :w]
        rows = np.packbits(bits.reshape(len(mine), -1), axis=1, bitorder="little")
        packed[start[mine][:, None] + np.arange(rows.shape[1])] = rows
    parts = (least, width, start[:-1], np.searchsorted(block, np.arange(n)), packed, place, exceptions)
    return {name: part.astype(kind) for (name, kind), part in zip(PARTS.items(), parts, strict=True)}


def unpack(parts: dict[str, np.ndarray], n_ids: int) -> np.ndarray:
    """The ids that :func:`pack` was given."""
    width, n = parts["width"], len(parts["width"])
    distance = np.zeros((n, BLOCK), np.uint32)
    start = parts["block_start"].astype(np.int64)
    for w in np.unique(width[width > 0]):
        mine = np.flatnonzero(width == w)
        rows = parts["packed"][start[mine][:, None] + np.arange(int(w) * BLOCK // 8)]
        bits = np.zeros((len(mine) * BLOCK, 32), np.uint8)
        bits[:, :w] = np.unpackbits(rows, axis=1, bitorder="little").reshape(-1, w)
        distance[mine] = np.packbits(bits, axis=1, bitorder="little").view("<u4").reshape(-1, BLOCK)
    ends = np.append(parts["exception_start"], len(parts["exception_place"])).astype(np.int64)
    distance[np.repeat(np.arange(n), np.diff(ends)), parts["exception_place"]] = parts["exception_value"]
    return (distance + parts["least"][:, None]).reshape(-1)[:n_ids]
