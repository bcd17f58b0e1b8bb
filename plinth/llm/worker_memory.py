"""What a Python worker remembers from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")
_kept: dict[Hashable, object] = {}


def kept_by_worker(key: Hashable, make: Callable[[], T]) -> T:
    """The object under ``key``, made if this worker has none.

    A worker keeps one object only, so the memory of one operator is free
    again when another keeps its own or calls :func:`forget_kept`.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def forget_kept() -> None:
    """Free what an operator before has left in this worker."""
    _kept.clear()
