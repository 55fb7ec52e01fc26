"""Pack rows into binary blocks for iterative jobs that read the same feature vectors repeatedly.

Spark passes a block to a task as one binary value, avoiding the per-element conversion of plain rows on every pass.
A block stores one default value per feature plus the entries that differ from it, so sparse vectors stay compact even
after standardisation. The encoding is lossless.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickrank.models.arrays import sum_over_batches, to_matrix
from clickrank.sources.workspace import materialise

BLOCK_ROWS = 4096

_MIN_BLOCKS_PER_TASK = 2
_MAX_BLOCKS_PER_TASK = 256

_Reader = Callable[[pa.Array], np.ndarray]


class Block(NamedTuple):
    """A batch of rows, split into a ``features`` matrix and the remaining ``columns``."""

    features: np.ndarray
    columns: pa.RecordBatch

    @classmethod
    def unpack(cls, packed: pa.BinaryScalar) -> "Block":
        columns, *parts = (
            part.values
            for part in pa.ipc.open_stream(packed.as_buffer()).read_next_batch().columns
        )
        defaults, indices, values = (part.to_numpy() for part in parts)
        features = np.tile(defaults, (len(columns), 1))
        features.put(indices, values)
        return cls(features, pa.RecordBatch.from_struct_array(columns))

    def pack(self) -> bytes:
        sorted_sample = np.sort(self.features[:255], axis=0)
        defaults = sorted_sample[len(sorted_sample) // 2]
        indices = np.flatnonzero(self.features != defaults).astype(
            np.min_scalar_type(self.features.size)
        )
        parts = [
            self.columns.to_struct_array(),
            defaults,
            indices,
            self.features.take(indices),
        ]
        list_arrays = [pa.ListArray.from_arrays([0, len(part)], part) for part in parts]
        batch = pa.record_batch(
            list_arrays, names=["columns", "usual", "places", "values"]
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()


def materialise_blocks(
    df: DataFrame, block_rows: int = BLOCK_ROWS, read: _Reader = to_matrix
) -> DataFrame:
    """Materialise ``df`` with at most ``block_rows`` rows per ``block``, without a shuffle.

    ``read`` converts the ``features`` column to a matrix.
    """
    return materialise(
        df.mapInArrow(partial(_pack_partition, block_rows, read), "block binary")
    )


def materialise_blocks_for_aggregation(df: DataFrame) -> DataFrame:
    """Run :func:`materialise_blocks` and coalesce the result, since each task shuffles a full matrix on every pass."""
    blocks = materialise_blocks(df)
    num_blocks = blocks.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    task_waves = math.ceil(num_blocks / (parallelism * _MAX_BLOCKS_PER_TASK))
    return blocks.coalesce(
        max(1, min(num_blocks // _MIN_BLOCKS_PER_TASK, task_waves * parallelism))
    )


def sum_over_blocks(
    blocks: DataFrame, block_func: Callable[[Block], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-size matrices returned by ``block_func`` over one or more materialised blocks."""
    return sum_over_batches(
        blocks,
        lambda batch: sum(
            block_func(Block.unpack(packed)) for packed in batch["block"]
        ),
    )


def _pack_partition(
    block_rows: int, read: _Reader, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def pack_block(rows: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "block": [
                    Block(read(rows["features"]), rows.drop_columns("features")).pack()
                ]
            }
        )

    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if sum(map(len, buffered_batches)) >= block_rows:
            rows = pa.concat_batches(buffered_batches)
            full_blocks_end = len(rows) - len(rows) % block_rows
            yield from (
                pack_block(rows.slice(start, block_rows))
                for start in range(0, full_blocks_end, block_rows)
            )
            buffered_batches = [rows.slice(full_blocks_end)]
    if any(map(len, buffered_batches)):
        yield pack_block(pa.concat_batches(buffered_batches))
