"""What a Python worker remembers from task to task.

Spark gives a worker tasks of many kinds, one after the other, and memory that
an earlier kind filled is missing in a later one.  So a worker remembers one
thing only, and a task that needs much memory itself lets go of it first.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_remembered: dict[Any, Any] = {}


def remembered(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when the worker last met ``key``, or returns now."""
    if key not in _remembered:
        forget()
        _remembered[key] = make()
    return _remembered[key]


def forget() -> None:
    _remembered.clear()
