"""Memory that a Python worker keeps from one task to the next.

A worker serves steps of many kinds, one after the other. A step that needs
much memory of its own first lets go of what others kept, so that they do not
add up.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import TypeVar

T = TypeVar("T")

_kept: dict[Hashable, object] = {}


def kept(name: Hashable, make: Callable[[], T]) -> T:
    """The object of that name, made on first use and kept for later tasks."""
    if name not in _kept:
        _kept[name] = make()
    return _kept[name]


def let_go() -> None:
    """Drop everything that earlier tasks kept; who needs it again makes it anew."""
    _kept.clear()
