"""Tests for n-best segmentation, checked against exhaustive search and SentencePiece."""

import random
import struct
from functools import cache

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crashsift.llm import jobs, presets
from crashsift.llm.piece_lattice import UNITS_PER_NAT, PieceModel
from crashsift.llm.pieces import decode_pieces, encode_pieces, explode_segmentations
from crashsift.session import create_small_dataframe
from crashsift.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, sort_rows


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return presets.load_piece_model()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(str(presets.get_tokenizer_path(presets.PIECE_MODEL)))


def brute_force_segmentation_costs(
    text: str, model: PieceModel, n_best: int
) -> list[int]:
    """Return the ``n_best`` lowest segmentation costs by trying every piece at every position."""
    prefixed_text = f" {text}" if text else ""

    @cache
    def compute_suffix_costs(start: int) -> list[int]:
        costs = [0] * (start == len(prefixed_text))
        for end in range(start + 1, len(prefixed_text) + 1):
            piece = prefixed_text[start:end].encode()
            if piece in model.ids or end == start + 1:
                ids = (
                    [model.ids[piece]]
                    if piece in model.ids
                    else model.byte_ids[list(piece)]
                )
                costs += [
                    model.costs[ids].sum() + suffix_cost
                    for suffix_cost in compute_suffix_costs(end)
                ]
        return sorted(costs)[:n_best]

    return compute_suffix_costs(0)


@pytest.mark.parametrize("n_best", [1, 2, 12])
def test_n_best_segmentations_match_exhaustive_search(spark, model, library, n_best):
    rng = random.Random(0)
    parts = [
        "the",
        "tion",
        "a",
        " ",
        " ",
        "   ",
        "\n",
        "é",
        "да",
        "日本",
        "🚗",
        "𓀀",
        "aaaa",
        "==",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(150)]
    texts += ["7", "ab ab ab ab", "=" * 40]
    paths = explode_segmentations(
        encode_pieces(corpus(spark, enumerate(texts)), model, n_best)
    ).collect()
    for doc_id, text in enumerate(texts):
        doc_paths = sorted(path for path in paths if path.doc_id == doc_id)
        expected_costs = brute_force_segmentation_costs(text, model, n_best)
        assert [-path.score * UNITS_PER_NAT for path in doc_paths] == expected_costs
        assert [model.costs[path.ids].sum() for path in doc_paths] == expected_costs
        assert len({tuple(path.ids) for path in doc_paths}) == len(doc_paths)
        assert {library.decode(path.ids) or "" for path in doc_paths} == {text}


def test_unigram_n_best_matches_sentencepiece(spark, tmp_path):
    def serialize_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        return serialize_field(
            1,
            serialize_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    # Synthetic model file: the unknown piece, 256 byte pieces, a few subwords and byte fallback on.
    rng = random.Random(0)
    model_path = tmp_path / "unigram.model"
    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [
        serialize_piece(text, rng.uniform(-9, -2), 1)
        for text in "▁ a b ▁a ab ba ▁ba aba bb".split()
    ]
    model_path.write_bytes(b"".join(pieces) + serialize_field(2, b"\x98\x02\x01"))
    text = "abab ba aabba"
    paths = explode_segmentations(
        encode_pieces(corpus(spark, [(1, text)]), PieceModel(model_path), 3)
    ).collect()
    expected = SentencePieceProcessor(str(model_path)).nbest_encode_as_ids(text, 3)
    assert [path.ids for path in paths] == expected


def test_edge_case_rows_and_long_texts_round_trip(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " a ▁ <s> b  "),
        *[(1, "some words\n" * 250_000)] * 2,
    ]
    encoded_df = encode_pieces(corpus(spark, rows), model)
    decoded_rows = encoded_df.select(
        "doc_id", decode_pieces(F.col("ids"), model), "round_trip"
    ).collect()
    assert sort_rows(decoded_rows) == sort_rows((*row, True) for row in rows)
    null_and_empty_rows = encode_pieces(
        corpus(spark, [(1, None), (2, "")]), model
    ).collect()
    assert sorted(null_and_empty_rows) == [(1, None, 0, [], True), (2, [], 0, [], True)]
    assert encode_pieces(corpus(spark, []), model).collect() == []


def test_decodes_sentencepiece_ids_and_rejects_out_of_vocabulary_ids(
    spark, model, library
):
    def decode_ids(ids: list) -> str:
        ids_df = create_small_dataframe(spark, [(ids,)], "ids array<int>")
        return ids_df.select(decode_pieces(F.col("ids"), model)).first()[0]

    text = "  Zwölf 𓀀 boxers\n"
    assert (
        decode_ids([library.bos_id(), *library.encode(text), None, library.eos_id()])
        == text
    )
    with pytest.raises(Exception, match="outside the model's vocabulary"):
        decode_ids([len(library)])


def test_token_count_is_close_to_sentencepiece_on_sample_data(
    spark, sample_data, library
):
    docs_df = read_table(spark, sample_data / "sf0.001", "documents")
    rows = (
        jobs.piece_segmentations(spark, sample_data / "sf0.001")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert all(library.decode(row.ids) == row.text for row in rows)
    reference_token_count = sum(len(library.encode(row.text)) for row in rows)
    assert sum(len(row.ids) for row in rows) == pytest.approx(
        reference_token_count, rel=0.08
    )
