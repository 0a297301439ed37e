"""Sliding-window SimHash fingerprints and an index for finding all fingerprints within a Hamming radius."""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np

BLOCKS, BLOCK_VALUES = 4, 2**16


def window_fingerprints(
    hashes: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window length with the SimHash of every sliding window of that length over ``hashes``.

    A window's 64 per-bit counts are the difference of two prefix sums. Several counters are packed into each
    machine word; a sum may overflow into the adjacent counter, but the overflow cancels out in the difference.
    """
    counter_dtype = np.min_scalar_type(max(lengths, default=0))
    bits = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .astype(counter_dtype, copy=False)
        .view(np.uint64)
    )
    prefix_sums = np.zeros((len(bits) + 1, bits.shape[1]), np.uint64)
    np.cumsum(bits, axis=0, out=prefix_sums[1:])
    for length in lengths:
        counts = (prefix_sums[length:] - prefix_sums[:-length]).view(counter_dtype)
        yield length, np.packbits(counts > length // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within the radius differ by at most ``radius // 4`` bits in at least one of their four 16-bit blocks.
    Each fingerprint is indexed under all block values within that distance, so four lookups find every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // BLOCKS]
        self._tables = []
        for block in _split_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=BLOCK_VALUES).astype(np.int32)
            postings = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, counts, np.cumsum(counts, dtype=np.int32), postings)
            )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. Pairs may be duplicated."""
        pairs = []
        for block, (occupied, counts, ends, postings) in zip(
            _split_blocks(queries), self._tables
        ):
            query_idx = np.flatnonzero(occupied.take(block))
            keys = block.take(query_idx)
            sizes = counts.take(keys)
            query_idx = query_idx.repeat(sizes)
            entry_idx = postings.take(
                (ends.take(keys) - sizes.cumsum()).repeat(sizes)
                + np.arange(len(query_idx))
            )
            matches = np.flatnonzero(
                np.bitwise_count(
                    queries.take(query_idx) ^ self._fingerprints.take(entry_idx)
                )
                <= self._radius
            )
            pairs.append((query_idx[matches], entry_idx[matches]))
        return tuple(np.concatenate(indices) for indices in zip(*pairs))


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, BLOCKS).T
