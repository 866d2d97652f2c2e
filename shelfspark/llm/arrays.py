"""NumPy and Arrow array helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], changes, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    offsets = offsets_from_sizes(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices weighing at most ``limit``; a heavier element gets its own slice."""
    offsets, start = offsets_from_sizes(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate; several times faster than ``np.unique`` for many distinct integers."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.compress(is_first, values)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the edges (src, dst) in place; ``roots`` maps nodes to their component's lowest ID."""
    src, dst = roots[src], roots[dst]
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
        src, dst = roots[src], roots[dst]


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that rows with the same key are in the same table."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_run_start = int(run_offsets(keys)[-2])
        if last_run_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*buffered, batch[:last_run_start]])
            buffered = []
        buffered.append(batch[last_run_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)
