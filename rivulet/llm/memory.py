"""Memory that tasks leave behind in long-lived Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa

from .encoding import word_tokenizer

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Give freed memory back to the system. The C library and Arrow keep it for later otherwise,
    and an executor's idle workers add up."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
        trim(0)


def tidy(run: Callable[[Batches], Batches], tokenizes: bool = False) -> Callable[[Batches], Batches]:
    """``run``, a function for ``mapInArrow``, with freed memory given back when it ends. The
    tokenizers that earlier tasks left in the worker go before it starts, unless it ``tokenizes``."""
    def wrapped(batches: Batches) -> Batches:
        if not tokenizes and word_tokenizer.cache_info().currsize:
            word_tokenizer.cache_clear()
            release_memory()
        yield from run(batches)
        release_memory()

    return wrapped


def tidy_group[T: (pd.DataFrame, pa.Table)](run: Callable[[T], T]) -> Callable[[T], T]:
    """``run``, a function for ``applyInPandas`` or ``applyInArrow``, with freed memory given back
    after each group."""
    def wrapped(rows):
        out = run(rows)
        release_memory()
        return out

    return wrapped
