"""One large object kept by a Python worker between tasks.

Spark reuses its Python workers. What takes long to make, such as a tokenizer
with its cache, is worth keeping for the next task, but only one at a time, so
that a worker that has served several operators holds the memory of one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa

Made = TypeVar("Made")
_kept: dict = {}


def let_go() -> None:
    """Free what an earlier operator left; for tasks that keep nothing themselves.

    Freed memory goes back to the machine, since the allocators would hold on to it.
    """
    _kept.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def kept(key: Hashable, make: Callable[[], Made]) -> Made:
    """The object for ``key``; making a new one lets the last one go."""
    if key not in _kept:
        let_go()
        _kept[key] = make()
    return _kept[key]
