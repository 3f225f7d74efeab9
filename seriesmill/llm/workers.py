"""Memory of the Python workers, which live on from task to task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

T = TypeVar("T")


def _trim() -> None:
    """Give the system back what freed objects leave behind in the C library, where that can be asked for."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def released(results: Iterator[T]) -> Iterator[T]:
    """Pass on a function's results; after each, what Arrow keeps for reuse goes back to the system.

    What the worker's last task left behind goes first.
    """
    _trim()
    for result in results:
        yield result
        del result
        pa.default_memory_pool().release_unused()
