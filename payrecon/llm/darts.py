"""Weighted MinHash signatures by throwing darts.

Classic MinHash hashes every element once for each of the ``k`` signature
coordinates.  Here each element owns a region of weight x rank, cut into unit
cells, and each cell holds a Poisson number of darts whose places follow from
the element's hash alone.  Every dart names one coordinate; a signature keeps
the dart of least rank per coordinate among those within the elements' weights.
Two sets share a coordinate's dart with a chance equal to their weighted Jaccard
similarity, and a text of ``n`` elements costs about ``n + k log k`` steps
instead of ``n * k``, because only low ranks have to be looked at.
"""

from __future__ import annotations

import numpy as np

from payrecon.llm.words import mix

_WEIGHT_CELL = np.uint64(0xA0761D6478BD642F)
_RANK_CELL = np.uint64(0xE7037ED1A0B428DB)
_THROW = np.uint64(0x9E3779B97F4A7C15)
_RANK_BITS = 30
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _throw(elements: np.ndarray, weights: np.ndarray | None, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Darts of each element below its ``depth`` of rank: owner, rank and hash.

    ``weights=None`` gives every element weight 1.
    """
    columns = np.ceil(depth).astype(np.int64)
    layers = np.ones(len(elements), np.int64) if weights is None else np.ceil(weights).astype(np.int64)
    cells = columns * layers
    if cells.max(initial=1) == 1:
        owner, layer, column, key = np.arange(len(elements)), None, None, elements
    else:
        owner = np.repeat(np.arange(len(elements)), cells)
        cell = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
        layer, column = np.divmod(cell, columns[owner])
        key = elements[owner] + layer.astype(np.uint64) * _WEIGHT_CELL + column.astype(np.uint64) * _RANK_CELL
    # Within a cell the ranks are a Poisson process: each gap is exponential.
    within = np.minimum(depth, 1.0)[owner]
    rank = np.zeros(len(key))
    out = []
    while len(key):
        key = mix(key + _THROW)
        limit = -np.expm1(rank - within)  # a uniform draw above it leaves the cell
        if not out:
            near = np.flatnonzero(key <= (limit * 2.0**64 * (1 - 2.0**-52)).astype(np.uint64))
        else:
            near = np.flatnonzero(key * 2.0**-64 <= limit)
        key, owner, within = key[near], owner[near], within[near]
        rank = rank[near] - np.log1p(-(key * 2.0**-64 * (1 - 2.0**-53)))
        dart = mix(key ^ _RANK_CELL)
        place = rank
        hit = slice(None)
        if column is not None:
            layer, column = layer[near], column[near]
            place = rank + column
            if weights is not None:
                hit = np.flatnonzero(layer + mix(dart) * 2.0**-64 <= weights[owner])
        out.append((owner[hit], place[hit], dart[hit]))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.uint64)
    return tuple(np.concatenate(part) for part in zip(*out, strict=True))


def dart_signatures(elements: np.ndarray, text: np.ndarray, n_texts: int, k: int,
                    weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures of ``n_texts`` sets: one row of ``k`` 64-bit values each.

    ``elements`` are hashes, ``text`` tells which set each belongs to (in
    ascending order) and ``weights`` how much it weighs.  An element given
    twice counts once.  A set without elements has all bits set everywhere.
    """
    out = np.full((n_texts, k), _NONE)
    total = np.bincount(text, weights, minlength=n_texts)
    depth = np.where(total > 0, k * (np.log(k) + 4) / np.maximum(total, 1e-300), 0.0)
    left = total > 0
    while left.any():
        mine = left[text]
        at, own = text[mine], elements[mine]
        owner, rank, dart = _throw(own, None if weights is None else weights[mine], depth[at])
        place = at[owner] * k + (dart % np.uint64(k)).astype(np.int64)
        # The rank leads, so the least value is the earliest dart; its hash follows.
        value = ((rank * 2.0**_RANK_BITS).astype(np.uint64) << np.uint64(20)) | (dart >> np.uint64(44))
        np.minimum.at(out.reshape(-1), place, value)
        left = (total > 0) & (out == _NONE).any(axis=1)
        out[left] = _NONE
        depth = depth * 2
    return out
