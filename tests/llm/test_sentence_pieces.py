"""Test the relational encoder and the decoder against the SentencePiece library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import TrainerSpec

from orderlake.llm.piece_model import load_model
from orderlake.llm.sentence_pieces import decode, encode
from tests.comparison import collect_rows
from tests.frames import create_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_random_texts

FRAGMENTS = [
    *" \n\r\t.=-*a1é漢▁\U0001d518\x00",
    "  ",
    "th",
    "the",
    "in",
    "ing",
    "er",
    "tion",
    "<s>",
    "<0x41>",
]


def create_processor(model) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def assert_encodes_like_sentencepiece(spark, model, rows) -> None:
    encoded_df = encode(documents(spark, rows), model)
    actual = collect_rows(encoded_df.withColumn("text", decode("ids", model)))
    processor = create_processor(model)
    expected = [
        (doc_id, processor.encode(text or ""), (text or "").replace("▁", " "))
        for doc_id, text in rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_bpe_encoding_matches_sentencepiece_and_round_trips(spark):
    repetitive_texts = [
        fragment * count
        for fragment in (" ", "a", "th", "=", "-")
        for count in (*range(1, 70), 127, 128, 254, 255, 256)
    ]
    assert_encodes_like_sentencepiece(
        spark,
        load_model(),
        [
            *EDGE_CASE_ROWS,
            *enumerate([*generate_random_texts(FRAGMENTS, 600), *repetitive_texts]),
        ],
    )


def test_unigram_encoding_matches_sentencepiece_and_round_trips(spark):
    # Reuse the BPE vocabulary with synthetic log probabilities.
    model, rng = load_model(), random.Random(1)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = -rng.randrange(1 << 12, 1 << 14) / 1024
    assert_encodes_like_sentencepiece(
        spark, model, list(enumerate(generate_random_texts(FRAGMENTS, 300)))
    )


def test_decode_handles_special_and_invalid_ids(spark):
    model = load_model()
    token_ids = create_processor(model).encode("two words")
    valid_sequences = [
        [],
        [1, *token_ids, 2],
        [0, *token_ids],
        [3 + 0x20, *token_ids],
        [3 + 0xFF],
    ]
    valid_sequences += [
        [1, 2],
        [1, 1, *token_ids],
        [1, 0, *token_ids],
        [1, 3 + 0x20, *token_ids],
        create_processor(model).encode("  é"),
    ]
    valid_sequences += [[*token_ids, *(3 + byte for byte in "▁".encode())]]
    ids_df = create_dataframe(
        spark,
        [(ids,) for ids in [*valid_sequences, None, [None], [-1], [32_000]]],
        "ids array<int>",
    )
    expected = [
        *map(create_processor(model).decode, valid_sequences),
        "",
        *[create_processor(model).decode([0])] * 3,
    ]
    assert [
        text for (text,) in collect_rows(ids_df.select(decode("ids", model)))
    ] == expected


def test_rejects_model_without_byte_fallback(spark):
    model = load_model()
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        encode(documents(spark, []), model)
