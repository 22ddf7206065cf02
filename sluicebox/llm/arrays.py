"""NumPy helpers for ragged arrays stored in a flat buffer. `offsets[i]:offsets[i + 1]` is the i-th sequence."""

from collections.abc import Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def enumerate_ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given sequence lengths, return each element's sequence index and its position within that sequence."""
    offsets = lengths_to_offsets(lengths)
    parent_indices = offsets_to_parent_indices(offsets)
    return parent_indices, np.arange(offsets[-1]) - offsets[parent_indices]


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences with up to `chunk_size` total elements. Longer sequences get their own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
