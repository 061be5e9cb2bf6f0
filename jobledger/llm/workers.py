"""Cross-task caching and memory cleanup for Python workers."""

import gc
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import pyarrow as pa


@lru_cache(maxsize=1)
def loaded(kind: Callable, content: bytes | tuple[bytes, ...]):
    """Return `kind(content)`, cached per worker so later tasks reuse it and its word cache."""
    # Spark allocates only one core to this task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return kind(content)


@contextmanager
def tidy_task() -> Iterator[None]:
    """Release unused memory after a task, and evict the cached tokenizer if it was not used.

    Workers outlive their stage and would otherwise retain the combined peak memory of all stages.
    """
    initial_cache_info = loaded.cache_info()
    yield
    if initial_cache_info.currsize and loaded.cache_info() == initial_cache_info:
        loaded.cache_clear()
        gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
