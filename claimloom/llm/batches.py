"""Helpers for processing a task's Arrow batches in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays derived from a block use about twenty times as much memory as its text.
BLOCK_BYTES = 4 << 20
# Per-row overhead added to the text size, which caps the row count of a block of very short texts.
_ROW_BYTES = 1 << 10


def split_ranges_by_size(
    sizes: np.ndarray, target_size: int
) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each totalling less than ``target_size`` excluding its last item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    return pairwise(
        [
            *np.flatnonzero(np.diff(offsets // target_size, prepend=-1)).tolist(),
            len(sizes),
        ]
    )


def text_ranges(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield the index range of each block of texts. A text is never split across blocks."""
    for block_range in split_ranges_by_size(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, BLOCK_BYTES
    ):
        yield block_range
        # Arrow's memory pool would otherwise retain freed memory, and workers are reused across tasks.
        pa.default_memory_pool().release_unused()


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield slices of each batch, bounded by the size of the ``text`` column."""
    for batch in batches:
        for start, end in text_ranges(batch["text"]):
            yield batch[start:end]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the byte strings between consecutive offsets without copying the data. Inverse of ``text_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def as_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a Python list, ten times as fast as ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each item's zero-based index within its group, given the sizes of consecutive groups."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
