"""Cache objects across tasks in a Python worker. Workers live as long as their executor and share its memory."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_held: dict[Hashable, Any] = {}
_used: set[Hashable] = set()


def get_or_build_cached(key: Hashable, build: Callable[[], Any]) -> Any:
    """Return the cached value, calling ``build`` on a miss. The entry is evicted when a task ends without using it."""
    _used.add(key)
    if key not in _held:
        _held[key] = build()
    return _held[key]


def end_task() -> None:
    """Evict entries the task did not use and release freed memory to the OS, as allocators would otherwise keep it."""
    for key in _held.keys() - _used:
        del _held[key]
    _used.clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
