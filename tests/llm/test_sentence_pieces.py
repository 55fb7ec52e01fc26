"""Compare token IDs, byte spans and decoded text with the sentencepiece library."""

import hashlib
import itertools
import random
from pathlib import Path

import pytest
from sentencepiece import (
    SentencePieceNormalizer,
    SentencePieceProcessor,
    sentencepiece_model_pb2,
)

from clickrank.llm import jobs
from clickrank.llm.sentence_pieces import AligningEncoder, decode_pieces, encode_pieces
from clickrank.llm.texts import resolve_tokenizer_path
from clickrank.operators.bounded import create_local_df
from tests.llm.made_up import EDGE_CASE_ROWS

FRAGMENTS = [
    *"  \n\te\u0301ﬁＡ①㍿▁\u00a0\u3000¨\x00ｶﾞ4\ufffd",
    "word",
    "the",
    "<s>",
    "\U0001d518",
    "\U0001f9ed",
    "\u1100\u1161\u11a8",
]


@pytest.fixture(scope="module")
def model_path() -> str:
    return resolve_tokenizer_path(jobs.PIECE_MODEL)


def with_compatibility_map(model) -> None:
    nfkc_model = type(model).FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        nfkc_model.normalizer_spec.precompiled_charsmap
    )


def with_squeezed_spaces(model) -> None:
    with_compatibility_map(model)
    model.normalizer_spec.remove_extra_whitespaces = True


def with_a_protected_symbol(model) -> None:
    with_compatibility_map(model)
    model.pieces.add(piece="ＡＡ", type="USER_DEFINED")
    model.normalizer_spec.add_dummy_prefix = False


def with_the_space_behind(model) -> None:
    with_squeezed_spaces(model)
    model.trainer_spec.treat_whitespace_as_suffix = True


def without_byte_pieces(model) -> None:
    del model.pieces[3:259]
    model.trainer_spec.byte_fallback = False


def build_modified_model(model_path: str, modify_fn) -> bytes:
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    if modify_fn:
        modify_fn(model)
    return model.SerializeToString()


@pytest.mark.parametrize(
    "change",
    [
        None,
        with_compatibility_map,
        with_squeezed_spaces,
        with_a_protected_symbol,
        with_the_space_behind,
        without_byte_pieces,
    ],
)
def test_ids_and_spans_match_sentencepiece(model_path, change):
    model = build_modified_model(model_path, change)
    rng = random.Random(0)
    encoder = AligningEncoder(model)
    reference = SentencePieceProcessor(model_proto=model)
    for _ in range(1500):
        text = "".join(rng.choices([*FRAGMENTS, "ＡＡ"], k=rng.randint(0, 8)))
        ids, offsets = encoder.encode(text.encode())
        expected = reference.encode_as_proto(text).pieces
        assert ids.tolist() == [piece.id for piece in expected], text
        assert list(itertools.pairwise(offsets)) == [
            (piece.begin, piece.end) for piece in expected
        ], text


def test_spans_index_into_unnormalised_text(model_path):
    source = "  ﬁne   ｗｏｒｄ ".encode()
    _, offsets = AligningEncoder(
        build_modified_model(model_path, with_squeezed_spaces)
    ).encode(source)
    assert [
        source[start:end].decode() for start, end in itertools.pairwise(offsets)
    ] == ["ﬁne", "   ｗｏｒｄ"]


def test_round_trip_report_matches_sentencepiece_on_sample_documents(
    spark, small_data, model_path
):
    reference = SentencePieceProcessor(model_file=model_path)
    expected = []
    for row in jobs.read_table(spark, small_data, "documents").collect():
        ids = reference.encode(row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), reference.decode(ids))
        )
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(jobs.piece_round_trip(spark, small_data).collect()) == sorted(
        expected
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, model_path):
    reference = SentencePieceProcessor(model_file=model_path)
    actual = decode_pieces(encode_pieces(odd_docs, model_path), model_path).collect()
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, reference.encode(text or "")) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert [row.decoded for row in actual] == [
        (text or "").replace("▁", " ") for _, text in EDGE_CASE_ROWS
    ]
    assert [row.bounds[-1] for row in actual] == [
        len((text or "").encode()) for _, text in EDGE_CASE_ROWS
    ]
    assert decode_pieces(encode_pieces(no_docs, model_path), model_path).collect() == []


def test_null_or_empty_ids_decode_to_empty_string(spark, model_path):
    df = create_local_df(
        spark,
        [(None, "old"), ([None], "old"), ([], "old")],
        "ids array<long>, decoded string",
    )
    assert [row.decoded for row in decode_pieces(df, model_path).collect()] == [
        "",
        "",
        "",
    ]
