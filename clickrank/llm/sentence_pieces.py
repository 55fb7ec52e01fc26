"""SentencePiece encoding and decoding, with offsets that map encoded pieces back to the original text.

This module normalises the text and tracks its alignment (see ``character_map``). The model then segments the
normalised text, and the piece boundaries are mapped back through the alignment.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from clickrank.llm.character_map import CharacterMap, Normaliser
from clickrank.llm.texts import (
    select_id_and_text_bytes,
    to_list_array,
    chunk_text_batches,
)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode each row's full text, returning ``doc_id``, token ``ids`` (without BOS or EOS) and their ``bounds``.

    Piece i covers the UTF-8 byte range ``[bounds[i], bounds[i + 1])`` of the original text. When a character maps to
    several pieces, the last one covers it and the others have empty ranges. Null or empty text has no ids. Duplicate
    rows and null document ids are encoded normally, empty input produces empty output, and other columns are ignored.
    No shuffle is required.
    """
    model_bytes = Path(model_path).read_bytes()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = AligningEncoder(model_bytes)
        for chunk in chunk_text_batches(batches):
            ids, bounds = zip(*map(encoder.encode, chunk["text"].to_pylist()))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "ids": to_list_array(ids),
                    "bounds": to_list_array(bounds),
                }
            )

    return select_id_and_text_bytes(docs).mapInArrow(
        encode_batches, "doc_id long, ids array<int>, bounds array<int>"
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace the ``decoded`` column with the text decoded from ``ids``. Nulls decode to empty text."""
    model_bytes = Path(model_path).read_bytes()

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=model_bytes)
        for batch in batches:
            texts = [
                (
                    processor.decode(ids.values.drop_null().to_numpy())
                    if ids.is_valid
                    else ""
                )
                for ids in batch
            ]
            yield pa.array([text or "" for text in texts], pa.string())

    return df.withColumn("decoded", decode(col("ids").cast("array<int>")))


class AligningEncoder:
    """An encoder that runs a serialised model's normalisation and segmentation separately to track offsets."""

    def __init__(self, model_bytes: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        spec = model.normalizer_spec
        whitespace_as_suffix = model.trainer_spec.treat_whitespace_as_suffix
        user_defined_symbols = [
            piece.piece.encode()
            for piece in model.pieces
            if piece.type == piece.USER_DEFINED
        ]
        self._normaliser = Normaliser(
            CharacterMap(spec.precompiled_charsmap, user_defined_symbols),
            squeeze_spaces=spec.remove_extra_whitespaces,
            mark_spaces=spec.escape_whitespaces,
            space_before=spec.add_dummy_prefix and not whitespace_as_suffix,
            space_after=spec.add_dummy_prefix and whitespace_as_suffix,
        )
        self._widths = np.array(
            [
                1 if piece.type == piece.BYTE else len(piece.piece.encode())
                for piece in model.pieces
            ]
        )
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of UTF-8 ``text`` and the byte offsets of their boundaries in the original text."""
        normalised, source_offsets = self._normaliser.apply(text)
        ids = np.array(self._segmenter.encode(normalised), np.int32)
        byte_lengths = self._widths[ids]
        unk_indices = np.flatnonzero(ids == self._segmenter.unk_id())
        if len(unk_indices):
            surface_forms = self._segmenter.encode(normalised.decode(), out_type=str)
            byte_lengths[unk_indices] = [
                len(surface_forms[index].encode()) for index in unk_indices
            ]
        return ids, source_offsets[
            np.concatenate([[0], np.cumsum(byte_lengths)])
        ].astype(np.int32)
