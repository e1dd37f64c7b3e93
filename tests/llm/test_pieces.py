"""Tests for tokenizer encoding and decoding, compared with the SentencePiece library."""

import random
import struct

import pytest
import sentencepiece

from farehouse.errors import InvalidInputError
from farehouse.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from farehouse.llm.pieces import decode, encode
from farehouse.llm.queries import PIECE_MODEL, tokenizer_file
from farehouse.session import create_local_df
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_file(PIECE_MODEL))


def field(field_number, payload):
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_test_model(model_type, pieces, byte_fallback=False):
    """Serialize a whitespace-preserving SentencePiece model from ``(piece, score, piece_type)`` tuples."""
    byte_pieces = [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    entries = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        ("</s>", 0, CONTROL),
        *byte_pieces,
        *pieces,
    ]
    score_and_type = struct.Struct("<BfBB")
    piece_fields = [
        field(
            1, field(1, text.encode()) + score_and_type.pack(21, score, 24, piece_type)
        )
        for text, score, piece_type in entries
    ]
    return b"".join(
        [
            *piece_fields,
            field(2, bytes([24, model_type, 0x98, 2, byte_fallback])),
            field(3, bytes([32, 0])),
        ]
    )


def assert_matches_library(spark, model, rows):
    processor = sentencepiece.SentencePieceProcessor(model_proto=model.serialized)
    encoded_df = encode(
        make_documents_df(spark, rows).selectExpr("*", "text AS original"), model
    )
    results = (
        encoded_df.withColumn("decoded", decode("token_ids", model))
        .toArrow()
        .to_pylist()
    )
    assert len(results) == len(rows)
    for row in results:
        expected_ids = (
            None if row["original"] is None else processor.encode(row["original"])
        )
        assert row["token_ids"] == expected_ids, row["original"]
        assert row["decoded"] == (
            None
            if expected_ids is None
            else processor.decode(expected_ids) if expected_ids else ""
        )
    return results


def test_public_bpe_model_matches_sentencepiece_and_round_trips(spark, model):
    rng = random.Random(1)
    pieces = sorted(model.ordinary())
    texts = ["".join(rng.choices(pieces, k=30)) for _ in range(200)]
    texts += [f"a{char * count}b" for char in " =-\n." for count in range(50)]
    texts += ["ab" * 5000, f"two {'a' * 1_000_000} runs{' ' * 20_001}é"]
    texts += ["龘𝔘 naïve ﬁ ǅ", "if (x) {\r\n\treturn;\r\n}\r\n", "3.14159 <0x41> <unk>"]
    results = assert_matches_library(
        spark, model, list(enumerate(texts)) + EDGE_CASE_DOCS
    )
    assert all(row["decoded"] == row["original"] for row in results)


@pytest.mark.parametrize(
    "kind, byte_fallback",
    [(UNIGRAM, True), (UNIGRAM, False), (BPE, True), (BPE, False)],
)
def test_handles_vocabularies_with_tied_and_unordered_scores(
    spark, kind, byte_fallback
):
    rng = random.Random(byte_fallback)
    vocabulary = sorted(
        {"a", "b", "c", "▁"}
        | {"".join(rng.choices("aabbc▁", k=rng.randint(2, 5))) for _ in range(250)}
    )
    pieces = [(piece, -rng.randint(1, 25), NORMAL) for piece in vocabulary]
    texts = [
        "".join(rng.choices("aaaaaabbbbbbccc  é✓▁", k=rng.randrange(60)))
        for _ in range(400)
    ]
    texts.append("✓" + "ab" * 10_000)
    assert_matches_library(
        spark,
        PieceModel.parse(build_test_model(kind, pieces, byte_fallback)),
        list(enumerate(texts)),
    )


@pytest.mark.parametrize(
    "kind, spellings", [(UNIGRAM, "a ▁"), (UNIGRAM, "a ▁ aaaa"), (BPE, "a ▁ aa aaaa")]
)
def test_matches_longest_piece_at_later_offsets_in_a_word(spark, kind, spellings):
    model = PieceModel.parse(
        build_test_model(kind, [(piece, -1, NORMAL) for piece in spellings.split()])
    )
    assert_matches_library(spark, model, [(count, "a" * count) for count in range(20)])


def test_supports_token_ids_larger_than_16_bits(spark):
    digits = [(digit, -9, NORMAL) for digit in "0123456789▁"]
    pieces = digits + [
        (str(number), -10 - number % 7, NORMAL) for number in range(10, 70_000)
    ]
    model = PieceModel.parse(build_test_model(UNIGRAM, pieces, byte_fallback=True))
    assert model.code_type.itemsize == 4
    assert_matches_library(spark, model, [(1, "69999 6553565536 é 31415926535")])


def test_decodes_edge_case_token_ids(spark, model):
    word_id = model.ordinary()[" the"]
    lead_byte_id = int(model.byte_ids()[0xC3])
    rows = [
        ([1, word_id, word_id, 2],),
        ([],),
        (None,),
        ([1],),
        ([word_id, 0, None, -1, 99_999],),
        ([lead_byte_id, word_id],),
    ]
    decoded_df = create_local_df(spark, rows, "ids array<int>").select(
        decode("ids", model)
    )
    assert [row[0] for row in decoded_df.collect()] == [
        "the the",
        "",
        None,
        "",
        "the" + " ⁇ " * 4,
        "� the",
    ]


def test_rejects_user_defined_pieces():
    with pytest.raises(InvalidInputError):
        PieceModel.parse(build_test_model(UNIGRAM, [("<mask>", 0, 4)]))


def test_handles_conflicting_columns_and_empty_input(spark, model):
    assert_conflicting_columns_preserved(
        encode(
            with_conflicting_columns(
                make_documents_df(spark, EDGE_CASE_DOCS[:2]), "TOKEN_IDS", "word"
            ),
            model,
        )
    )
    assert encode(make_documents_df(spark, []), model).collect() == []
