"""Cutting and regrouping the Arrow batches that a task receives."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of the given lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """``values`` cut into lists at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, end to end, and the offsets that cut them apart."""
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """The inverse of ``bytes_of``. No byte is copied."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, followed by the number of keys."""
    changes = np.ones(len(keys) + 1, bool)
    changes[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(changes)


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to ``limit`` at most, not counting their last item."""
    bounds = run_bounds(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])


def chunk_by_bytes(texts: Iterable[pa.Array], limit: int) -> Iterator[pa.Array]:
    """The same texts in arrays of about ``limit`` bytes, so that working memory does not follow the batch size."""
    for batch in texts:
        for portion in slices_by_size(pc.binary_length(batch).to_numpy(), limit):
            yield batch[portion]


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by the integer column ``key`` into tables that never split a key.

    A table holds many small groups at once, which a grouped UDF would have to handle one call at a time.
    """
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(run_bounds(keys)[-2])
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch[:last_group]]).combine_chunks()
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
