"""Pack documents into training sequences with sum-of-squares bin packing.

Each task tokenizes and packs its own documents as a stream, so there is no shuffle and a task keeps only its open
windows in memory.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, spark_partition_id, substring, transform
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from clickrank.llm.sum_of_squares import Packer, Piece, Window
from clickrank.llm.texts import select_id_and_text_bytes, chunk_text_batches
from clickrank.llm.token_ids import TokenEncoder, RareWordCache

_ID_TYPE = np.dtype("<u4")
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("ids", pa.binary()),
        ("pieces", pa.list_(_PIECE_TYPE)),
    ]
)
_SEQUENCES_PER_BATCH = 128
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    When a task finishes or reaches ``max_open_windows``, it flushes its partially filled windows. The least full ones
    are split to fill every gap larger than ``tolerated_gap``, which can leave one window underfilled. Small inputs are
    therefore coalesced into fewer tasks, each with about ``min_docs_per_task`` documents or more.
    """

    capacity: int = 4096
    end_id: int = 2
    pad_id: int = 0
    tolerated_gap: int = 8
    max_open_windows: int = 4096
    min_docs_per_task: int = 2000


def pack_documents(
    docs: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per packed sequence: ``sequence_id``, ``ids`` (little-endian uint32) and ``pieces``.

    Each document is encoded as its token ids followed by ``end_id``, and every token belongs to exactly one piece.
    Documents longer than the capacity fill whole sequences first. Sequences are padded to the capacity unless their
    length is a power of two. Sequence ids are unique but not consecutive. Each partition is sorted first, so task
    retries produce the same sequences.

    Null or empty text is encoded as just ``end_id``. Duplicate rows and null document ids are packed normally, empty
    input produces empty output, and other columns are ignored.
    """
    # Workers reuse broadcast values across tasks, so the cache of encoded words persists too.
    # The RareWordCache is created on the worker because executors may not have this package to unpickle it.
    encoder_state = docs.sparkSession.sparkContext.broadcast(
        (Tokenizer.from_file(tokenizer_path), {}, [])
    )
    texts = select_id_and_text_bytes(docs)
    sorted_df = texts.coalesce(
        max(1, docs.count() // config.min_docs_per_task)
    ).sortWithinPartitions("doc_id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache, rare_word_caches = encoder_state.value
        if not rare_word_caches:
            rare_word_caches.append(RareWordCache())
        encoder = TokenEncoder(tokenizer, cache, archive=rare_word_caches[0])
        chunks = chunk_text_batches(batches, _CHUNK_BYTES)
        for partition_id, partition_chunks in itertools.groupby(
            chunks, lambda chunk: chunk["task"][0].as_py()
        ):
            windows = fill_windows(
                _tokenize_documents(partition_chunks, encoder, config.end_id), config
            )
            rows = (
                _build_sequence_row(seq_id, window, config)
                for seq_id, window in enumerate(windows, partition_id << 32)
            )
            while batch_rows := list(itertools.islice(rows, _SEQUENCES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)
        pa.default_memory_pool().release_unused()

    return sorted_df.withColumn("task", spark_partition_id()).mapInArrow(
        pack, from_arrow_schema(_SEQUENCE_SCHEMA)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output into one row per piece, with its fields, ``ids`` slice and ``sequence_id``."""
    id_size = _ID_TYPE.itemsize
    pieces_with_ids = transform(
        "pieces",
        lambda piece: piece.withField(
            "ids",
            substring(
                "ids",
                (piece["offset"] * id_size + 1).cast("int"),
                (piece["length"] * id_size).cast("int"),
            ),
        ),
    )
    return sequences.select(inline(pieces_with_ids), "sequence_id")


def fill_windows(documents: Iterable[Piece], config: PackingConfig) -> Iterator[Window]:
    """Pack a stream of whole documents, yielding each window as soon as it is complete."""
    packer = Packer(config.capacity)
    for document in documents:
        for start in range(0, document.doc_tokens, config.capacity):
            piece = document._replace(
                start=start, ids=document.ids[start : start + config.capacity].copy()
            )
            if window := packer.place(piece):
                yield window
        if packer.open_windows >= config.max_open_windows:
            yield from packer.flush(config.tolerated_gap)
    yield from packer.flush(config.tolerated_gap)


def _tokenize_documents(
    chunks: Iterable[pa.RecordBatch], encoder: TokenEncoder, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], _ID_TYPE)
    for chunk in chunks:
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token]))


def _build_sequence_row(seq_id: int, window: Window, config: PackingConfig) -> dict:
    *offsets, length = itertools.accumulate(
        (len(piece.ids) for piece in window), initial=0
    )
    padding = np.full(
        0 if length.bit_count() == 1 else config.capacity - length,
        config.pad_id,
        _ID_TYPE,
    )
    return {
        "sequence_id": seq_id,
        "ids": np.concatenate(
            [*(piece.ids for piece in window), padding], dtype=_ID_TYPE
        ).tobytes(),
        "pieces": [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(window, offsets)
        ],
    }
