"""Helpers for passing full document texts to Python workers in Arrow batches."""

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_ROW_OVERHEAD_BYTES = 256


def select_id_and_text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the text passed through ``sanitise_text`` and encoded as UTF-8 bytes."""
    return docs.select(
        col("doc_id").cast("long"),
        sanitise_text(col("text")).cast("binary").alias("text"),
    )


def sanitise_text(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_text(func: Callable[[str], Any], result_type: str, text: Column) -> Column:
    """Apply ``func`` to each full, sanitised text in an Arrow UDF. ``result_type`` is a DDL type string."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in texts], arrow_type)

    return apply(sanitise_text(text))


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of roughly ``chunk_bytes`` of text to limit downstream memory use per chunk."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    """Build an Arrow list array with one row per input array. Requires one or more arrays of the same dtype."""
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], filename))
