"""Deduplicate passages across a corpus using content-defined chunking.

A rolling gear hash is computed over each text's bytes, and a chunk boundary is placed after the
word whose final byte has the minimum hash in each sliding window of ``BOUNDARY_WINDOW`` words.
Boundaries depend only on nearby words, so an insertion does not shift later boundaries and
duplicate passages produce the same chunks. Chunks are only a few words long, to locate passage
edges precisely. Such short sequences often repeat by chance, so each chunk's digest extends over
the following chunks until it covers enough words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcadence.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64
from adcadence.llm.batches import map_texts, sanitize_utf8
from adcadence.llm.tables import (
    merge_spans,
    deduplicate_by_key,
    replace_spans,
    shuffles_freed,
)
from adcadence.llm.words import Words, between_spaces_or_alone, split_words
from adcadence.sources.scratch import materialize, materialized

BOUNDARY_WINDOW = 8
GEAR_BITS = 16
# Maximum total words at the two ends of a duplicate passage that can fall outside shared chunks.
EDGE_WORDS = 2 * (BOUNDARY_WINDOW - 1) + GEAR_BITS // 2

_GEAR_TABLE = mix64(np.arange(256)).astype(np.uint16)


def remove_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Return each ``doc_id`` with its deduplicated ``text`` and the ``removed`` byte spans.

    The first occurrence of a passage, ordered by id and then position, is kept. Later occurrences
    of at least ``min_words`` words are removed, except for a few words at either end. Passages
    shorter than ``min_words - EDGE_WORDS`` are never removed. Words are whitespace-delimited, or
    single characters in scripts without spaces. Chunks are compared by length and a 64-bit digest.

    Null text stays null. Rows with a null id pass through and do not affect other rows. Rows
    sharing an id are deduplicated, keeping the maximum text. Other columns are ignored, and empty
    input gives empty output.
    """
    if min_words <= EDGE_WORDS:
        raise ValueError(f"min_words must be more than {EDGE_WORDS}")
    with shuffles_freed(docs.sparkSession):
        texts = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
        chunks = chunk_digests(
            texts.filter("doc_id IS NOT NULL"), min_words - EDGE_WORDS
        )
        chunk_key = ["digest", "length"]
        chunk_counts = chunks.groupBy(*chunk_key).agg(
            F.count("*").alias("copies"), F.min("doc_id").alias("first_doc")
        )
        with materialized(
            chunk_counts.filter("copies > 1").drop("copies")
        ) as duplicate_keys:
            # In a chunk's first document, only remove occurrences that don't overlap the first one.
            is_after_first = F.min("end").over(
                Window.partitionBy("doc_id", *chunk_key)
            ) <= F.col("start")
            duplicates = (
                chunks.join(duplicate_keys, chunk_key)
                .withColumn("end", F.col("start") + F.col("length"))
                .repartition("doc_id")
                .withColumn(
                    "is_later", (F.col("doc_id") > F.col("first_doc")) | is_after_first
                )
                .filter("is_later")
            )
            sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
                "removed"
            )
            spans_by_doc = materialize(
                merge_spans(duplicates, ["doc_id"]).groupBy("doc_id").agg(sorted_spans)
            )
    removed = F.coalesce(
        "removed", F.array().cast("array<struct<start: int, end: int>>")
    )
    return texts.join(spans_by_doc, "doc_id", "left").select(
        "doc_id",
        replace_spans(sanitize_utf8(), F.col("removed"), "").alias("text"),
        removed.alias("removed"),
    )


def chunk_digests(texts: DataFrame, digest_words: int) -> DataFrame:
    """Return each chunk's ``doc_id``, ``start`` and ``length`` (both in bytes), and ``digest``.

    The length and digest cover the shortest run of chunks that starts at this one and contains at
    least ``digest_words`` words.
    """
    schema = "doc_id long, start int, length int, digest long"
    return map_texts(texts, partial(_compute_digests, digest_words), schema)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the 16-bit rolling hash ``hash = (hash << 1) + gear[byte]`` after each byte."""
    hashes, width = _GEAR_TABLE[data], 1
    while width < GEAR_BITS:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def _find_chunk_boundaries(words: Words) -> np.ndarray:
    """Return the index of each chunk's first word, followed by the total word count."""
    num_words = len(words.ends)
    doc_indices = words.owners()
    sort_keys = gear_hashes(words.data)[words.ends - 1].astype(
        np.int64
    ) << 32 | np.arange(num_words)
    num_windows = max(0, num_words - BOUNDARY_WINDOW + 1)
    window_mins = np.minimum.reduce(
        [sort_keys[offset : offset + num_windows] for offset in range(BOUNDARY_WINDOW)]
    )
    is_boundary = np.zeros(num_words + 1, bool)
    is_boundary[
        (
            window_mins[doc_indices[:num_windows] == doc_indices[BOUNDARY_WINDOW - 1 :]]
            & 0xFFFFFFFF
        )
        + 1
    ] = True
    is_boundary[lengths_to_offsets(words.counts)] = True
    return np.flatnonzero(is_boundary)


def _compute_digests(digest_words: int, docs: pa.RecordBatch) -> tuple:
    words = split_words(docs["text"], between_spaces_or_alone)
    boundaries = _find_chunk_boundaries(words)
    doc_indices = words.owners()
    starts = boundaries[:-1]
    doc_ends = words.counts.cumsum()
    starts = starts[starts + digest_words <= doc_ends[doc_indices[starts]]]
    # Emit each text's last digest again, extended to the end of the text to cover trailing words.
    last_starts = starts[np.diff(doc_indices[starts], append=-1) != 0]
    ends = np.concatenate(
        [
            boundaries[boundaries.searchsorted(starts + digest_words)],
            doc_ends[doc_indices[last_starts]],
        ]
    )
    starts = np.concatenate([starts, last_starts])

    # Polynomial hash of the word hashes, scaled by the modular inverse to be position-independent.
    num_words = len(doc_indices)
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
    prefix_sums = np.pad(
        np.cumsum(words.hashes() * np.cumprod(np.full(num_words, GOLDEN_GAMMA))), (1, 0)
    )
    digests = mix64(
        (prefix_sums[ends] - prefix_sums[starts])
        * np.cumprod(np.full(num_words, inverse))[starts]
    )
    byte_starts = words.starts[starts]
    chunk_doc_indices = doc_indices[starts]
    return (
        docs["doc_id"].take(chunk_doc_indices),
        byte_starts - words.text_starts[chunk_doc_indices],
        words.ends[ends - 1] - byte_starts,
        digests.view(np.int64),
    )
