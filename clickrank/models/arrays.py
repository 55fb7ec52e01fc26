"""Convert between Spark array columns and NumPy matrices inside tasks."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

import clickrank

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(clickrank)

_VALUES_PER_CHUNK = 1 << 18
_MIN_ROWS_PER_CHUNK = 128


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays or MLlib vectors to a dense matrix with one row each."""
    arrays = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not pa.types.is_struct(arrays.type):
        return arrays.flatten().to_numpy().reshape(len(arrays), -1)
    vector_type, size, indices, values = arrays.flatten()
    lengths = values.value_lengths().to_numpy()
    is_sparse = vector_type.to_numpy() == 0
    col_indices = np.arange(lengths.sum()) - (lengths.cumsum() - lengths).repeat(
        lengths
    )
    col_indices[is_sparse.repeat(lengths)] = indices.flatten().to_numpy()
    matrix = np.zeros((len(arrays), size[0].as_py() if is_sparse[0] else lengths[0]))
    matrix[np.arange(len(arrays)).repeat(lengths), col_indices] = (
        values.flatten().to_numpy()
    )
    return matrix


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def maps_to_coo(
    maps: pa.Array, names: list[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO arrays (row, index in ``names``, value) for the non-zero map entries whose key is in ``names``."""
    entry_lists = maps.cast(
        pa.list_(pa.struct([maps.type.key_field, maps.type.item_field]))
    )
    keys, values = entry_lists.flatten().flatten()
    row_indices = np.arange(len(maps)).repeat(entry_lists.value_lengths().fill_null(0))
    values = values.fill_null(0).to_numpy()
    col_indices = pc.index_in(keys, pa.array(names, keys.type)).fill_null(-1).to_numpy()
    mask = (col_indices >= 0) & (values != 0)
    return row_indices[mask], col_indices[mask], values[mask]


def pack_arrays(arrays: Sequence[np.ndarray], compress: bool = False) -> bytes:
    """Serialise arrays of any shape into one binary value, which Spark transfers without per-element conversion."""
    list_arrays = [
        pa.ListArray.from_arrays([0, len(part)], part)
        for array in arrays
        for part in (array.ravel(), array.shape)
    ]
    batch = pa.record_batch(list_arrays, names=["values", "shape"] * len(arrays))
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(
        compression="zstd" if compress else None, use_threads=False
    )
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_arrays(packed: bytes | pa.Buffer) -> list[np.ndarray]:
    batch = pa.ipc.open_stream(
        packed, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    parts = [column.values.to_numpy() for column in batch.columns]
    return [values.reshape(shape) for values, shape in zip(parts[::2], parts[1::2])]


def mask_to_list_array(mask: np.ndarray, column_ids: np.ndarray) -> pa.Array:
    """Return, for each row of a boolean matrix, an array of the ``column_ids`` where it is true."""
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, column_ids[np.nonzero(mask)[1]].astype(np.int32)
    )


def row_chunks(num_rows: int, num_columns: int) -> list[slice]:
    """Return row slices that split a matrix of the given shape into small chunks."""
    step = max(_MIN_ROWS_PER_CHUNK, _VALUES_PER_CHUNK // num_columns)
    return [slice(start, start + step) for start in range(0, num_rows, step)]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to produce deterministic, pseudorandom unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def distance_factors(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices whose product holds the squared distances between the rows of ``left`` and ``right``."""
    return (
        np.column_stack([-2 * left, squared_norms(left), np.ones(len(left))]),
        np.column_stack([right, np.ones(len(right)), squared_norms(right)]).T,
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows. Rounding error grows with the row norms."""
    return np.matmul(*distance_factors(left, right))


def sum_over_batches(
    df: DataFrame, batch_func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size matrices returned by ``batch_func`` over all batches of a non-empty DataFrame.

    Each task sums its own batches, and Spark aggregates the partial sums by matrix row, so only the final result is
    collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_func(batch) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.record_batch(
                {"line": np.arange(len(total)), "values": matrix_to_list_array(total)}
            )

    totals_df = (
        df.mapInArrow(sum_partition, "line bigint, values array<double>")
        .groupBy("line")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("values")))).alias(
                "values"
            )
        )
    )
    return to_matrix(totals_df.toArrow().sort_by("line")["values"])
