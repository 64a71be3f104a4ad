"""Array helpers for the code that runs inside tasks.

Many values of uneven length are held as one flat array with *offsets*: value ``i`` is
``flat[offsets[i]:offsets[i + 1]]``. Arrow stores them the same way, so they convert without copying.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_ROW_BYTES = 64


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that a column holds about ``size`` bytes in each."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        for start, stop in pairwise(
            [*np.flatnonzero(changed(ends // size)), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a text or binary column. Nulls are empty."""
    values = _combine_chunks(values.cast(pa.large_binary())).fill_null(b"")
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if offsets[-1] == 0:
        return np.empty(0, np.uint8), offsets
    _, places, data = values.buffers()
    return (
        np.frombuffer(
            data, np.uint8, offsets[-1], np.frombuffer(places, np.int64)[values.offset]
        ),
        offsets,
    )


def flatten_lists(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements and offsets of a column of lists without nulls."""
    return _combine_chunks(pc.list_flatten(values)).to_numpy(), lengths_to_offsets(
        pc.list_value_length(values).to_numpy()
    )


def binary_column(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of each value."""
    buffers = [
        None,
        pa.py_buffer((offsets * flat.itemsize).astype(np.int32)),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), flat)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The number of the value that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def parent_indices_at(offsets: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Like ``owners``, for some elements only."""
    return np.searchsorted(offsets, places, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Many ranges of whole numbers, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changed(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def mask_to_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the stretches in which the flags are set."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def runs_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The reverse of ``true_runs``, for ordered stretches that don't overlap."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) & 1 == 1, lengths)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def uint64_windows(data: np.ndarray, beyond: int = 0, order: str = "<") -> np.ndarray:
    """The eight bytes from each place as one number, for ``beyond`` more places too. Zeros follow the end."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, f"{order}u8", padded, strides=1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, shifts: Iterable[int]) -> np.ndarray:
    """For each place, one hash of the hashes that lie at the given ascending distances from it."""
    first, *others = shifts
    count = max(len(hashes) - max(others, default=first), 0)
    combined = hashes[first : first + count].copy()
    for shift in others:
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return combined


def _combine_chunks(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
