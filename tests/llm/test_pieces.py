import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as formats

from rimecast.llm import pieces
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted,
    sort_rows,
    random_text,
    make_dataframe,
)

FRAGMENTS = [
    "a",
    "b",
    "e",
    " ",
    "   ",
    "▁",
    "the",
    "tion",
    "\n",
    "é",
    "--",
    "=",
    "<s>",
    "\U0002a6a5",
    "語",
    "0",
]
# Synthetic special tokens: one is a prefix of another, one overlaps itself, and some are substrings of learned pieces.
RESERVED = ["<turn>", "<turn>>", "[[x", "eae", "▁@a", "\U0002a6a5"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=8,
)


def bpe_model():
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()


def unigram_model():
    """Build a synthetic unigram model without byte fallback. Its scores sum without rounding error."""
    model = formats.ModelProto()
    model.pieces.add(piece="<unk>", type=formats.ModelProto.SentencePiece.UNKNOWN)
    scores = {
        "▁": -3,
        "a": -2,
        "b": -2.5,
        "e": -4,
        "▁a": -4.25,
        "ab": -4.125,
        "ba": -4.0625,
        "abe": -9,
        "bbb": -6,
    }
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    return model.SerializeToString()


def with_reserved_pieces(serialized):
    model = formats.ModelProto.FromString(serialized)
    for piece in RESERVED:
        model.pieces.add(
            piece=piece, type=formats.ModelProto.SentencePiece.USER_DEFINED
        )
    return model.SerializeToString()


@pytest.fixture(scope="module", params=[bpe_model, unigram_model])
def codecs(request):
    return pieces.Codec(request.param()), SentencePieceProcessor(
        model_proto=request.param()
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_encode_and_decode_match_sentencepiece(codecs, texts):
    codec, reference = codecs
    ids = codec.encode(texts)
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids) == [
        reference.decode(token_ids) if token_ids else ""
        for token_ids in ids.to_pylist()
    ]


@pytest.mark.parametrize(
    "unit",
    ["b", "ab", "=", "語\U0002a6a5", random_text(1, 300, "abe").replace(" ", "")],
    ids=len,
)
def test_long_word_encoding_matches_sentencepiece(codecs, unit):
    codec, reference = codecs
    texts = [(unit * size)[:size] for size in (255, 256, 257, 20_001)]
    assert codec.encode(texts).to_pylist() == reference.encode(texts)


@pytest.mark.parametrize("model", [bpe_model, unigram_model])
def test_reserved_pieces_are_not_split_and_match_sentencepiece(model):
    serialized = with_reserved_pieces(model())
    rng = random.Random(1)
    codec = pieces.Codec(serialized)
    reference = SentencePieceProcessor(model_proto=serialized)
    texts = [
        "".join(rng.choices([*FRAGMENTS, *RESERVED, "<", ">", "[", "@"], k=30))
        for _ in range(500)
    ]
    ids = codec.encode(texts)
    assert set(reference.piece_to_id(RESERVED)) <= set(ids.flatten().to_pylist())
    assert ids.to_pylist() == reference.encode(texts)
    assert codec.decode(ids) == reference.decode(ids.to_pylist())
    assert codec.encode([None, ""]).to_pylist() == [None, []]


def test_documents_round_trip_and_token_ids_match_sentencepiece(spark):
    reference = SentencePieceProcessor(model_proto=bpe_model())
    rows = [
        (1, f"{random_text(1, 1000)} " * 900),
        (2, "a" * 300_001 + " " * 77 + "語" * 200_000),
        *EDGE_CASE_DOCUMENTS,
    ]
    encoded = pieces.encode_documents(make_dataframe(spark, rows)).cache()
    expected = [
        (doc_id, None if text is None else reference.encode(text), True)
        for doc_id, text in rows
    ]
    assert collect_sorted(encoded) == sort_rows(expected)
    assert collect_sorted(pieces.decode_documents(encoded)) == sort_rows(rows)


def test_literal_word_boundary_marker_is_flagged_as_lossy(spark):
    assert collect_sorted(
        pieces.encode_documents(make_dataframe(spark, [(1, "a▁b")])), "round_trip"
    ) == [(False,)]


def test_decode_handles_edge_case_token_ids():
    # Control tokens around a word, a truncated UTF-8 sequence, and out-of-vocabulary IDs.
    ids = pa.array(
        [[1, 272, 2], [3 + 0xE2, 3 + 0x96], [None], [-5], [10**6], None],
        pa.list_(pa.int32()),
    )
    assert pieces.Codec(bpe_model()).decode(ids) == [
        "the",
        "��",
        " ⁇ ",
        " ⁇ ",
        " ⁇ ",
        None,
    ]


def test_empty_input(spark):
    assert (
        collect_sorted(
            pieces.decode_documents(pieces.encode_documents(make_dataframe(spark, [])))
        )
        == []
    )
