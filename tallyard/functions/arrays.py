"""Conversions between Arrow list columns and NumPy arrays, for code that runs on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_CELLS_PER_BLOCK = 2**20


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Nulls become NaN."""
    flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), len(flat) // max(len(lists), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def group_into_lists(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """Group `values` by row index into one list per row, preserving their order."""
    offsets = np.append(0, np.bincount(row_indices, minlength=n_rows).cumsum()).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(row_indices, kind="stable"))
    )


def vectors_to_coo(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert MLlib vectors (after `unwrap_udt`) to COO rows, columns and values, in row-major order."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    sizes = values.value_lengths().to_numpy()
    rows = np.arange(len(vectors)).repeat(sizes)
    columns = np.arange(len(rows)) - (sizes.cumsum() - sizes)[rows]
    columns[np.asarray(indices.is_valid())[rows]] = indices.flatten().to_numpy()
    return rows, columns, values.flatten().to_numpy()


def iter_dense_blocks(vectors: pa.StructArray, n_columns: int) -> Iterator[np.ndarray]:
    """Yield sparse or dense MLlib vectors (after `unwrap_udt`) as rows of bounded-size dense matrices."""
    rows_per_block = max(_MAX_CELLS_PER_BLOCK // n_columns, 1)
    for chunk in (
        vectors.slice(start, rows_per_block)
        for start in range(0, len(vectors), rows_per_block)
    ):
        rows, columns, values = vectors_to_coo(chunk)
        block = np.zeros((len(chunk), n_columns))
        block[rows, columns] = values
        yield block
