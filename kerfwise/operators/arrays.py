"""Moving numeric arrays between Arrow columns and NumPy inside tasks."""

import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays as a matrix with one row for each."""
    return to_numpy(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    """Several arrays as one binary value, in NumPy's own format. Unpacking it cannot run code."""
    content = io.BytesIO()
    for array in arrays:
        np.save(content, array, allow_pickle=False)
    return content.getvalue()


def unpack(packed: bytes) -> list[np.ndarray]:
    content, arrays = io.BytesIO(packed), []
    while content.tell() < len(packed):
        arrays.append(np.load(content, allow_pickle=False))
    return arrays
