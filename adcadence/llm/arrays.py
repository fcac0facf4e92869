"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    unique_values, inverse = np.unique(values, return_inverse=True)
    indices = np.searchsorted(sorted_array, unique_values).clip(
        max=len(sorted_array) - 1
    )
    return np.where(sorted_array[indices] == unique_values, indices, -1)[inverse]


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the lowest ID in its connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, parent_labels := labels[labels]):
            labels = parent_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and the length of each list."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)
