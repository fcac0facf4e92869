"""Tests that the rebuilt tokenizer encodes and decodes identically to SentencePiece."""

import os
import random
import struct
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from adcadence.llm import piece_model, sentence_pieces
from adcadence.llm.jobs import token_ids
from adcadence.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
)
from adcadence.llm.sentence_pieces import DEFAULT_MODEL, decode_ids, encode_documents
from tests.llm.corpus import make_corpus_df, generate_words, read_sample_rows, text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def original():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def write_model_file(
    folder: Path,
    pieces: list[tuple],
    algorithm: int,
    byte_fallback: bool,
    collapse_spaces: bool,
):
    """Write a minimal SentencePiece protobuf; every embedded message must be under 128 bytes."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    reserved = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    reserved += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    entries = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + b"\x15"
            + struct.pack("<fBB", score, 0x18, piece_type),
        )
        for piece, score, piece_type in reserved + pieces
    )
    trainer_spec = encode_field(2, bytes([0x18, algorithm, 0x98, 0x02, byte_fallback]))
    path = folder / "handmade.model"
    path.write_bytes(
        b"".join(entries)
        + trainer_spec
        + encode_field(3, bytes([0x20, collapse_spaces]))
    )
    return str(path)


def test_sample_matches_sentencepiece_and_round_trips(spark, sample_dir, original):
    expected = [
        (doc_id, ids, len(ids), True, True)
        for doc_id, document in read_sample_rows(
            sample_dir, "documents", "doc_id", "text"
        )
        for ids in [original.encode(document)]
    ]
    assert collect_sorted_rows(token_ids(spark, sample_dir)) == expected


def test_edge_case_texts_match_sentencepiece(spark, original):
    rng = random.Random(1)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "a",
        "aa",
        "the",
        "=",
        "-",
        "1",
        "é",
        "梦",
        "🦄",
        "\0",
        "<s>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(400)]
    texts += [" " * count + suffix for count in range(40) for suffix in ("", "x")]
    texts += [
        None,
        "<unk> <0x41> </s>",
        text(generate_words(1, 100_000)),
        "ab" * 50_000,
        "a▁b",
    ]
    docs_df = make_corpus_df(
        spark, "documents", [*enumerate(texts), (0, texts[0]), (None, "")]
    )
    rows = encode_documents(docs_df).withColumn("decoded", decode_ids("ids")).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        input_text = "" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.ids == original.encode(input_text) and row.parity, repr(input_text)
        assert row.decoded == original.decode(row.ids)
        assert row.round_trip == ("▁" not in input_text)


def test_decode_skips_control_and_invalid_ids(spark, original):
    id_rows = [([1, 272, None, -5, 99_999, 2],), ([272, 0, 272],), ([],), (None,)]
    decoded = (
        spark.createDataFrame(id_rows, "ids array<int>")
        .select(decode_ids("ids"))
        .collect()
    )
    assert [row[0] for row in decoded] == [
        "the",
        original.decode([272, 0, 272]),
        "",
        None,
    ]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize("fallback", [False, True])
def test_unigram_and_bpe_models_match_sentencepiece(
    spark, tmp_path, algorithm, fallback
):
    rng = random.Random(2)
    vocab = ["▁", "a", "b", "c", "▁a", "ab", "bc", "abc", "▁ab", "ca", "▁c", "<", ">"]
    pieces = [
        (piece, -rng.uniform(1, 9), NORMAL) for piece in vocab + ["c▁"] * fallback
    ]
    path = write_model_file(
        tmp_path, [*pieces, ("<b>", 0, USER_DEFINED)], algorithm, fallback, True
    )
    fragments = ["a", "b", "c", " ", "  ", "é", "<b>", "<s>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(300)]
    reference = SentencePieceProcessor(model_file=path)
    encoded_df = encode_documents(
        make_corpus_df(spark, "documents", list(enumerate(texts))), path
    )
    for row in encoded_df.withColumn("decoded", decode_ids("ids", path)).collect():
        assert row.ids == reference.encode(texts[row.doc_id]) and row.parity, texts[
            row.doc_id
        ]
        assert row.decoded == reference.decode(row.ids)


def test_applies_model_normalisation_rules(spark, tmp_path, original):
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    path = tmp_path / "normalising.model"
    path.write_bytes(
        original.serialized_model_proto() + normaliser.serialized_model_proto()
    )
    texts = ["  The ﬁrst\tＬＩＮＥ\n\nof ½ a Cafe\u0301 ", "\u00a0", "plain"]
    reference = SentencePieceProcessor(model_file=str(path))
    encoded_df = encode_documents(
        make_corpus_df(spark, "documents", list(enumerate(texts))), str(path)
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "ids", "parity", "round_trip") == [
        (doc_id, reference.encode(doc), True, doc == "plain")
        for doc_id, doc in enumerate(texts)
    ]


def test_word_cache_eviction_does_not_change_ids(spark, monkeypatch, original):
    monkeypatch.setattr("adcadence.llm.sentence_pieces.CACHE_BYTES", 1)
    texts = [text(generate_words(seed % 3, 2_000) * 40) for seed in range(6)]
    encoded_df = encode_documents(
        make_corpus_df(spark, "documents", list(enumerate(texts))).coalesce(1)
    )
    assert collect_sorted_rows(encoded_df, "doc_id", "ids") == list(
        enumerate(original.encode(texts))
    )


def test_tokenizer_decodes_each_piece_at_most_once(monkeypatch, original):
    build_tokenizer = piece_model.PieceModel.tokenizer
    spies = []

    def build_spy(*args):
        spies.append(Mock(wraps=build_tokenizer(*args)))
        return spies[-1]

    monkeypatch.setattr(piece_model.PieceModel, "tokenizer", build_spy)
    batch = pa.record_batch(
        {"doc_id": [1, 2], "text": [" a naïve 🦄" * 20_000, "the end " * 20_000]}
    )
    (encoded,) = sentence_pieces._encode_batches(
        original.serialized_model_proto(), 2, [batch]
    )
    assert encoded["round_trip"].to_pylist() == [True, True]
    calls = [call for spy in spies for call in spy.decode_batch.call_args_list]
    assert (
        0
        < sum(len(ids) for call in calls for ids in call.args[0])
        <= original.vocab_size()
    )


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "names, fallback", [("▁ab", False), ("▁ab", True), ("ab", True)]
)
def test_round_trip_flag_matches_decoded_text(
    spark, tmp_path, algorithm, names, fallback
):
    rng = random.Random(3)
    path = write_model_file(
        tmp_path, [(piece, -1, NORMAL) for piece in names], algorithm, fallback, False
    )
    fragments = ["a", "b", " ", "é", "▁", " ⁇ ", "<s>", "<0xE2>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(300)]
    encoded_df = encode_documents(
        make_corpus_df(spark, "documents", list(enumerate(texts))), path
    )
    rows = encoded_df.withColumn("decoded", decode_ids("ids", path)).collect()
    assert {row.round_trip for row in rows} == {False, True}
    for row in rows:
        assert row.round_trip == (row.decoded == texts[row.doc_id]), repr(
            texts[row.doc_id]
        )


def test_parity_flag_detects_incorrectly_rebuilt_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(piece_model, "_SCORE", 99)
    docs_df = make_corpus_df(spark, "documents", [(1, "unmerged words"), (2, "")])
    assert collect_sorted_rows(encode_documents(docs_df), "doc_id", "parity") == [
        (1, False),
        (2, True),
    ]


@pytest.mark.parametrize("content", [b"", b'{"model": 1}', b"\x0a\x7fshort"])
def test_parse_model_rejects_invalid_content(content):
    with pytest.raises(ValueError):
        piece_model.parse_model(content)
