"""SentencePiece encoding and decoding using the tokenizers library, with parity checks.

In typical models no piece crosses a word boundary. Each task therefore encodes every distinct word
once, in multithreaded batches, which makes it cheap to validate them all against the reference
SentencePiece implementation. The round-trip check likewise decodes each piece once, then
concatenates the pieces of each text.
"""

import operator
import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from adcadence.llm.arrays import lengths_to_offsets
from adcadence.llm.batches import iter_slices, configure_arrow_batch_size, sanitize_utf8
from adcadence.llm.piece_model import (
    BYTE,
    SPACE_MARKER,
    PieceModel,
    disable_normalization,
    parse_model,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
CACHE_BYTES = 24 << 20
_TOKENIZER_BATCH_SIZE = 1 << 17


def encode_documents(
    docs: DataFrame, model_path: str | None = None, threads: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens``, ``parity`` and ``round_trip`` for each row.

    ``ids`` encodes the full ``text``; literal special tokens are treated as ordinary text.
    ``parity`` is true if the reference SentencePiece implementation normalizes the text and encodes
    its words identically. ``round_trip`` is true if the ids decode to exactly the input text.
    ``model_path`` is read on the driver and defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``.
    Each task uses ``threads`` threads.

    Null text is treated as empty and produces no ids. Duplicate rows and rows with a null id each
    get a result. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select("doc_id", F.coalesce(sanitize_utf8(), F.lit("")).alias("text"))
    id_type = dict(texts.dtypes)["doc_id"]
    schema = f"doc_id {id_type}, ids array<int>, n_tokens long, parity boolean, round_trip boolean"
    configure_arrow_batch_size(docs.sparkSession)
    return texts.mapInArrow(
        partial(_encode_batches, _read_model(model_path), threads), schema
    )


def decode_ids(
    ids: Column | str, model_path: str | None = None, threads: int = 2
) -> Column:
    """Decode token id arrays to text, skipping null or unknown ids. A null array returns null."""
    serialized = _read_model(model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(parse_model(serialized), threads)
        return (_decode_id_lists(tokenizer, id_lists) for id_lists in batches)

    return decode(F.filter(ids, lambda token_id: token_id >= 0))


def _read_model(model_path: str | None) -> bytes:
    serialized = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    parse_model(serialized)
    return serialized


def _tokenizer(model: PieceModel, threads: int, keep_prefix: bool = False) -> Tokenizer:
    os.environ.update(TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(threads))
    return model.tokenizer(keep_prefix)


class _Encoder:
    """Encodes texts word by word, using a size-bounded cache of word encodings."""

    def __init__(self, serialized: bytes, threads: int):
        model = parse_model(serialized)
        self._tokenizer = _tokenizer(model, threads, keep_prefix=True)
        self._normalize = model.normalizer()
        self._has_prefix = model.add_prefix
        self._spellings = _decode_pieces(model, self._tokenizer)
        self._original = SentencePieceProcessor(model_proto=serialized)
        self._original_on_words = SentencePieceProcessor(
            model_proto=disable_normalization(serialized)
        )
        self._by_word = not any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in model.pieces
        )
        self._known = self._encoded(pa.array([], pa.string()))

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's token ids and whether it passes the SentencePiece parity check."""
        normalized = list(map(self._normalize, texts))
        normalization_matches = [
            actual == self._original.normalize(text)
            for actual, text in zip(normalized, texts)
        ]
        words, word_offsets = _pretokenize(pa.array(normalized), self._by_word)
        cache_indices = self._rows_of(words)
        word_tokens, is_mismatch = (
            self._known[name].take(cache_indices) for name in ("ids", "disputed")
        )
        mismatch_counts = np.diff(
            lengths_to_offsets(is_mismatch.to_numpy(zero_copy_only=False))[word_offsets]
        )
        text_tokens = pa.ListArray.from_arrays(
            word_tokens.offsets.take(word_offsets), word_tokens.values
        )
        return text_tokens, (mismatch_counts == 0) & normalization_matches

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode the token id lists returned by ``encode`` to UTF-8 bytes."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values))
        # Models with no piece for the space marker encode it using byte fallback.
        texts = pc.replace_substring(pc.binary_join(pieces, b""), SPACE_MARKER, " ")
        if not self._has_prefix:
            return texts
        stripped = pc.binary_replace_slice(texts, 0, 1, "")
        return pc.if_else(pc.starts_with(texts, " "), stripped, texts)

    def _rows_of(self, words: pa.Array) -> pa.Array:
        """Return each word's cache index, encoding and inserting any cache misses."""
        if self._known.nbytes > CACHE_BYTES:
            self._known = self._known[: len(self._known) // 4]
        dict_encoded = words.dictionary_encode()
        dict_indices = pc.index_in(self._known["word"], dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices.drop_null()] = np.flatnonzero(
            dict_indices.is_valid()
        )
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        new_entries = (
            self._encoded(new_words[chunk])
            for chunk in iter_slices(new_words, _TOKENIZER_BATCH_SIZE)
        )
        self._known = pa.concat_batches([self._known, *new_entries])
        return pa.array(cache_indices).take(dict_encoded.indices)

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(
            word_list, add_special_tokens=False
        )
        token_ids = [encoding.ids for encoding in encodings]
        is_mismatch = map(
            operator.ne,
            token_ids,
            self._original_on_words.encode(word_list, num_threads=1),
        )
        columns = [
            words,
            pa.array(token_ids, pa.list_(pa.int32())),
            pa.array(is_mismatch, pa.bool_()),
        ]
        return pa.record_batch(columns, ["word", "ids", "disputed"])


def _decode_pieces(model: PieceModel, tokenizer: Tokenizer) -> pa.Array:
    """Decode each vocabulary id to bytes, since a byte piece may be a partial UTF-8 character."""
    texts = tokenizer.decode_batch(
        [[token_id] for token_id in range(len(model.pieces))], False
    )
    piece_bytes = [
        bytes([int(piece.strip("<>"), 16)]) if kind == BYTE else text.encode()
        for piece, kind, text in zip(model.pieces, model.kinds, texts)
    ]
    return pa.array(piece_bytes, pa.binary())


def _pretokenize(normalized: pa.Array, by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Split before each run of space markers if ``by_word``; return words and per-text offsets."""
    _, offsets, data = normalized.buffers()
    text_offsets = np.frombuffer(offsets, np.int32, len(normalized) + 1)
    is_boundary = np.zeros(text_offsets[-1] + 1, bool)
    is_boundary[text_offsets] = True
    if by_word:
        encoded, (lead, second, third) = (
            np.frombuffer(data, np.uint8),
            SPACE_MARKER.encode(),
        )
        lead_offsets = np.flatnonzero(encoded == lead)
        marker_offsets = lead_offsets[
            (encoded[lead_offsets + 1] == second) & (encoded[lead_offsets + 2] == third)
        ]
        is_boundary[marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return words, boundaries.searchsorted(text_offsets)


def _encode_batches(
    serialized: bytes, threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or _Encoder(serialized, threads)
        for chunk in iter_slices(batch["text"]):
            doc_ids, texts = batch[chunk].columns
            ids, parity = encoder.encode(texts.to_pylist())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "ids": ids,
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "parity": parity,
                    "round_trip": pc.equal(
                        encoder.decode(ids), texts.cast(pa.binary())
                    ),
                }
            )


def _decode_id_lists(tokenizer: Tokenizer, id_lists: pa.ListArray) -> pa.Array:
    texts = []
    for chunk in iter_slices(id_lists, _TOKENIZER_BATCH_SIZE):
        end_offsets = id_lists[chunk].value_lengths().fill_null(0).to_numpy().cumsum()
        sequences = np.split(id_lists[chunk].flatten().to_numpy(), end_offsets[:-1])
        texts += tokenizer.decode_batch([ids.tolist() for ids in sequences], False)
    return pa.array(texts, pa.string(), mask=id_lists.is_null())
