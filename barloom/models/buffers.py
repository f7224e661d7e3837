"""NumPy memory allocation and buffering optimizations for the models' inner loops."""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np

_SMALL_BUFFER_SIZE = 256
# glibc's dynamic mmap threshold adapts to freed blocks of up to 32 MB.
_LARGE_BLOCK_BYTES = 30 << 20
_CACHE_LINE_BYTES = 64


def allocate_aligned_rows(n_rows: int, width: int) -> np.ndarray:
    """Allocate zero-filled rows aligned to cache lines, which makes arithmetic writing to them about twice as fast."""
    stride = width + -width % (_CACHE_LINE_BYTES // 8)
    buffer = np.zeros(n_rows * stride + _CACHE_LINE_BYTES // 8)
    return buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES // 8 :][
        : n_rows * stride
    ].reshape(n_rows, stride)[:, :width]


@contextmanager
def short_buffers() -> Iterator[None]:
    """Temporarily shrink the ufunc buffer so NumPy broadcasts over rows without copying them.

    By default, it first copies rows of up to thousands of values into the buffer.
    """
    previous_size = np.setbufsize(_SMALL_BUFFER_SIZE)
    try:
        yield
    finally:
        np.setbufsize(previous_size)


def reuse_freed_memory() -> None:
    """Prevent the memory of temporary arrays from being released to the OS and page-faulted back in at every step.

    glibc's trim threshold is twice the largest block ever freed, so this frees a large block without touching it.
    """
    np.empty(_LARGE_BLOCK_BYTES, np.uint8)
