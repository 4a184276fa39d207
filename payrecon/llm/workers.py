"""What Python worker processes keep from one task to the next.

Spark gives a worker tasks of many stages in turn.  An encoder with all that it
has learnt is worth keeping for the next task of its stage, but would take
memory from the stages that follow.
"""

from __future__ import annotations

import gc
from collections.abc import Callable
from functools import cache, wraps

import pyarrow as pa

_kept: list[Callable] = []


def kept_in_worker[**P, R](build: Callable[P, R]) -> Callable[P, R]:
    """``build``, whose results stay in the worker until :func:`release_kept`.

    Memory that Arrow holds ready since earlier stages is given back first.
    """

    @cache
    @wraps(build)
    def held(*args: P.args, **kwargs: P.kwargs) -> R:
        pa.default_memory_pool().release_unused()
        return build(*args, **kwargs)

    _kept.append(held)
    return held


def release_kept() -> None:
    """Free what earlier stages left in this worker; for stages that need none of it."""
    filled = [held for held in _kept if held.cache_info().currsize]
    for held in filled:
        held.cache_clear()
    if filled:
        gc.collect()
