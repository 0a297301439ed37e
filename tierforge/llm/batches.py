"""Helpers for reading Arrow batches incrementally on executors, without copying a whole batch into Python."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

ROWS_PER_BATCH = 64
CHUNK_BYTES = 2**18


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    raw = texts.cast(pa.large_binary())
    for start in range(0, len(raw), ROWS_PER_BATCH):
        for text in raw.slice(start, ROWS_PER_BATCH).to_pylist():
            yield text or b""


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8 bytes."""
    return (text.decode(errors="replace") for text in iter_bytes(texts))


def iter_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield whole texts in order, in chunks sized so that vectorized operations fit in the CPU cache."""
    chunk, size = [], 0
    for text in iter_strings(texts):
        chunk.append(text)
        size += len(text) + 1
        if size >= CHUNK_BYTES:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def as_vectors(list_array: pa.Array) -> list[np.ndarray]:
    """Return one NumPy view per row of a numeric list array."""
    offsets = list_array.offsets.to_numpy().tolist()
    values = list_array.values.to_numpy(zero_copy_only=False)
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]
