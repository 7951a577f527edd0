"""Tests for token IDs, offsets and decoding against the SentencePiece library."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer

from barhouse.llm.pieces import PieceEncoder, PieceModel, decode_pieces, encode_pieces
from barhouse.llm.queries import sentencepiece_round_trip
from barhouse.llm.texts import Texts
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_by_id, documents

# Ligatures, full-width and combining forms, and whitespace a character map rewrites or deletes.
EDGE_CASE_FRAGMENTS = [
    *"ab e  ▁\t\n　​\x01\x00ﬁＡ①㍿ｶﾞ̣́¨한😀𝔘\U0010ffff",
    "the",
    "ﬁx",
]


def field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    size = len(payload)
    header = [field_number << 3 | 2]
    while size >= 0x80:
        header = [*header, size & 0x7F | 0x80]
        size = size >> 7
    return bytes([*header, size]) + payload


def with_normalisation(model, rule_name, prefix=True, collapse=True, more=b""):
    """Return a copy of the model that uses a built-in SentencePiece normalisation rule."""
    normalizer = SentencePieceNormalizer(
        rule_name=rule_name,
        add_dummy_prefix=prefix,
        remove_extra_whitespaces=collapse,
        escape_whitespaces=True,
    )
    return PieceModel.parse(
        model.serialized + field(3, normalizer.serialized_normalizer_spec()) + more
    )


def assert_matches_sentencepiece(model, texts):
    ids, bounds = PieceEncoder(model).ids_and_bounds(
        Texts.of([text.encode() for text in texts])
    )
    processor = model.processor()
    for text, token_ids, token_bounds in zip(texts, ids, bounds):
        expected = processor.encode_as_offset_mapping(text.encode())
        assert token_ids.tolist() == processor.encode(text, add_eos=True), repr(text)
        assert (
            list(zip(token_bounds, token_bounds[1:]))[:-1] == expected["offsets"]
        ), repr(text)


def generate_edge_case_texts():
    rng = random.Random(1)
    return EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(9)))
        for _ in range(3_000)
    ]


def test_ids_and_offsets_match_sentencepiece(model):
    assert_matches_sentencepiece(model, generate_edge_case_texts())


@pytest.mark.parametrize("rule_name", ["nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize(
    ("prefix", "collapse"), [(True, True), (True, False), (False, True)]
)
def test_offsets_map_to_original_text_with_precompiled_charsmap(
    model, rule_name, prefix, collapse
):
    assert_matches_sentencepiece(
        with_normalisation(model, rule_name, prefix, collapse),
        generate_edge_case_texts(),
    )


def test_user_defined_symbols_skip_normalisation_and_can_span_words(model):
    symbols = b"".join(
        field(1, field(1, text.encode()) + b"\x18\x04") for text in ["ﬁx", "a▁b"]
    )
    custom_model = with_normalisation(model, "nmt_nfkc", more=symbols)
    assert model.stays_within_words and not custom_model.stays_within_words
    assert_matches_sentencepiece(custom_model, generate_edge_case_texts())


def test_alignment_matches_hand_computed_example(model):
    normalised, source_offsets = with_normalisation(model, "nmt_nfkc").normalizer.align(
        "  ﬁn  Ａ ".encode()
    )
    assert (normalised, source_offsets.tolist()) == (b" fin A", [2, 2, 2, 5, 6, 8, 11])


def test_token_spans_cover_text_and_ids_decode_correctly(spark, model):
    encoded_df = encode_pieces(
        documents(spark, EDGE_CASE_TEXTS), model, round_trip=True
    )
    processor = model.processor()
    for row in collect_sorted_by_id(
        encoded_df.withColumn("again", decode_pieces(col("ids"), model))
    ):
        text = row.text or ""
        assert row.ids == processor.encode(text, add_eos=True)
        assert row.decoded == row.again == processor.decode(row.ids)
        assert row.byte_offsets == sorted(row.byte_offsets)
        assert len(row.byte_offsets) == len(row.ids) + 1
        assert (row.byte_offsets[0], row.byte_offsets[-1]) == (0, len(text.encode()))


def test_null_or_empty_ids_decode_to_empty_string(spark, model):
    ids_df = spark.createDataFrame([(None,), ([],), ([None, 2],)], "ids array<int>")
    assert [
        row[0] for row in ids_df.select(decode_pieces(col("ids"), model)).collect()
    ] == [""] * 3


def test_query_hashes_match_sentencepiece_output(
    spark, model, sample_dir, sample_texts
):
    processor = model.processor()
    rows = collect_sorted_by_id(sentencepiece_round_trip(spark, sample_dir))
    for row, ids in zip(
        rows, processor.encode(sample_texts, add_eos=True), strict=True
    ):
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(processor.decode(ids).encode()).hexdigest()
        )
