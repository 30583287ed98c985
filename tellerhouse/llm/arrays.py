"""NumPy and Arrow helpers used inside executor tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices, each totalling at most ``limit`` plus the size of its first item."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    bounds = [0, *split_points.tolist(), len(sizes)] if len(sizes) else []
    return map(slice, bounds, bounds[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow array and the offsets that delimit its values."""
    _, offsets_buffer, data_buffer = values.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``items`` at ``offsets``, given in items rather than bytes."""
    byte_offsets = (offsets * items.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert non-null numeric lists to the rows of a matrix, zero-padded to ``width``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), components.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = components
    return matrix


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
