"""Keeping Python workers small when they go from one operator to the next."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def release_unused() -> None:
    """Give memory that earlier tasks of this worker freed back to the system.

    Workers are reused between tasks, and the C library keeps what they freed for
    them, so without this each operator would add to what the ones before left.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def frugal(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a function over batches give memory back around each batch and when it is done.

    A worker that then waits for its next task holds no more than it needs.
    """

    @wraps(work)
    def run(batches: Iterator) -> Iterator:
        release_unused()
        for out in work(batches):
            yield out
            del out
            release_unused()
        release_unused()

    return run
