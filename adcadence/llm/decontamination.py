"""Detect benchmark contamination in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions, so it
tolerates substitutions there. Documents and benchmark items are split into overlapping windows of
bounded size. Windows are joined on their seeds, and each hit is verified by comparing the aligned
words. A size-capped Bloom filter of the benchmark's seeds prefilters document seeds for the join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
)
from adcadence.llm.batches import map_texts
from adcadence.llm.tables import TEXT_KEY, merge_spans, text_hash
from adcadence.llm.words import letters_and_digits, sequence_hashes, split_words
from adcadence.operators.frames import skew_aware_join
from adcadence.sources.scratch import materialize, materialized

WINDOW_WORDS = 64
MAX_SIEVE_BITS = 1 << 28

_BLOOM_SHIFTS = (0, 12, 24, 36)
_WINDOW_SCHEMA = (
    "id long, text_hash long, n_words long, words array<long>, starts array<long>,"
    " ends array<long>, seeds array<struct<seed: long, at: long>>"
)


@dataclass(frozen=True)
class MatchConfig:
    """Overlap criteria: at least ``min_matches`` of ``stretch`` consecutive words must match.

    For shorter items, matching 80% of the words is sufficient. Items with fewer than
    ``min_item_words`` words are ignored because they could match any text by chance. The default
    ``masks`` detect all 14-word spans with two substitutions, and 98% of 16-word spans with four.
    """

    masks: tuple[str, ...] = ("111111", "11101011", "1110010011", "100010100111")
    stretch: int = 16
    min_matches: int = 12
    min_item_words: int = 8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id`` and the list of ``overlaps`` with ``benchmark`` for each row of ``docs``.

    Words are alphanumeric runs, compared case-insensitively. Each overlap contains the ``item_id``
    and its ``start`` and ``end`` offsets in the document, in code points with ``end`` exclusive.

    Null and empty texts have no overlaps. Duplicate items count once, and an item without an ID is
    reported with a null ``item_id``. Duplicate documents and documents with a null ID each get a
    result row. Other columns are ignored, and either input may be empty.
    """
    overlaps_df = (
        merge_spans(_find_overlaps(docs, benchmark, matching), [*TEXT_KEY, "item_id"])
        .groupBy(*TEXT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("item_id", "start", "end"))).alias(
                "overlaps"
            )
        )
    )
    empty_array = F.array().cast("array<struct<item_id: long, start: long, end: long>>")
    joined_df = skew_aware_join(
        docs.select("doc_id", text_hash()), overlaps_df, TEXT_KEY, match_nulls=True
    )
    return joined_df.select(
        "doc_id", F.coalesce("overlaps", empty_array).alias("overlaps")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds an overlap, preserving all columns.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and rows with a
    null ID are still checked.
    """
    keyed_df = docs.select("doc_id", text_hash(), F.struct("*").alias("row"))
    contaminated_df = (
        _find_overlaps(docs, benchmark, matching).select(*TEXT_KEY).distinct()
    )
    return skew_aware_join(
        keyed_df, contaminated_df, TEXT_KEY, "left_anti", match_nulls=True
    ).select("row.*")


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the verified overlap, if any, for each window pair and alignment."""
    has_min_words = F.col("n_words") >= matching.min_item_words
    with (
        materialized(
            _build_windows(benchmark, "item_id", matching, None).filter(has_min_words)
        ) as item_windows_df,
        materialized(
            _build_windows(
                docs, "doc_id", matching, _build_bloom_filter(item_windows_df)
            )
        ) as doc_windows_df,
    ):
        # Windows are keyed by a hash of their words, so duplicate passages are verified only once.
        hits_df = (
            _explode_seeds(doc_windows_df)
            .join(
                _explode_seeds(item_windows_df).toDF("item_window", "seed", "item_at"),
                "seed",
            )
            .select(
                "window", "item_window", (F.col("item_at") - F.col("at")).alias("shift")
            )
            .distinct()
        )
        min_matches = F.least(
            F.lit(matching.min_matches), F.ceil(F.col("n_words") * 4 / 5)
        )
        items_df = item_windows_df.select(
            "window", "id", "words", min_matches
        ).distinct()
        items_df = items_df.toDF("item_window", "item_id", "item_words", "needed")
        hits_df = skew_aware_join(
            hits_df,
            doc_windows_df.select("window", "words").distinct(),
            ["window"],
            "inner",
        )
        verified_df = _verify_hits(
            skew_aware_join(hits_df, items_df, ["item_window"], "inner"),
            matching.stretch,
        )
        spans_df = skew_aware_join(
            doc_windows_df, verified_df, ["window"], "inner"
        ).select(
            F.col("id").alias("doc_id"),
            "text_hash",
            "item_id",
            F.get("starts", F.col("first")).alias("start"),
            F.get("ends", F.col("last")).alias("end"),
        )
        return materialize(spans_df.distinct())


def _explode_seeds(windows_df: DataFrame) -> DataFrame:
    return windows_df.select("window", F.inline("seeds")).distinct()


def _verify_hits(hits_df: DataFrame, max_span: int) -> DataFrame:
    """Return the first and last word index of hits with enough matches in ``max_span`` words."""
    shift = F.col("shift").cast("int")
    min_matches = F.col("needed").cast("int")
    match_positions = F.transform(
        "words", lambda word, pos: F.when(word == F.get("item_words", pos + shift), pos)
    )
    # Pair each match position with the end of the span containing ``min_matches`` matches from it.
    spans = F.arrays_zip(
        F.col("equal").alias("first"),
        F.slice("equal", min_matches, F.size("equal")).alias("last"),
    )
    valid_spans = F.filter(spans, lambda span: span["last"] - span["first"] < max_span)
    return (
        hits_df.withColumn("equal", F.array_compact(match_positions))
        .select("window", "item_id", "shift", F.inline(valid_spans))
        .groupBy("window", "item_id", "shift")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )


def _build_bloom_filter(item_windows_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds. Hitting the size cap only increases false positives."""
    seeds_df = item_windows_df.select(F.explode("seeds.seed").alias("seed"))
    num_bits = min(MAX_SIEVE_BITS, 128 << seeds_df.count().bit_length())
    bit_indices = [
        F.shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in _BLOOM_SHIFTS
    ]
    bitmasks_df = (
        seeds_df.select(F.explode(F.array(*bit_indices)).alias("bit"))
        .groupBy(F.shiftright("bit", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")))
    )
    indices, bitmasks = (column.to_numpy() for column in bitmasks_df.toArrow().columns)
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[indices] = bitmasks
    return bloom_filter


def _build_windows(
    texts: DataFrame, key: str, matching: MatchConfig, sieve: np.ndarray | None
) -> DataFrame:
    keyed_df = texts.select(F.col(key).cast("long").alias("id"), text_hash(), "text")
    windows_df = map_texts(
        keyed_df, partial(_extract_windows, matching, sieve), _WINDOW_SCHEMA
    )
    return windows_df.withColumn("window", F.xxhash64("words"))


def _probe_bloom_filter(seeds: np.ndarray, sieve: np.ndarray | None) -> np.ndarray:
    """Return the positions of the seeds that may be in the Bloom filter ``sieve``."""
    positions = np.arange(len(seeds))
    for shift in () if sieve is None else _BLOOM_SHIFTS:
        bit_indices = (seeds >> shift).view(np.int64) & (64 * len(sieve) - 1)
        candidates = np.flatnonzero(sieve[bit_indices >> 6] >> (bit_indices & 63) & 1)
        positions = positions[candidates]
        seeds = seeds[candidates]
    return positions


def _extract_windows(
    matching: MatchConfig, sieve: np.ndarray | None, texts: pa.RecordBatch
) -> tuple:
    """Return the windows in which a seed starts, padded by ``matching.stretch`` words per side."""
    words = split_words(pc.utf8_lower(texts["text"]), letters_and_digits)
    hashes = words.hashes()
    word_to_text = words.owners()
    offsets = lengths_to_offsets(words.counts)
    candidates = []
    for mask in matching.masks:
        seeds = sequence_hashes(hashes, [i for i, bit in enumerate(mask) if bit == "1"])
        positions = _probe_bloom_filter(seeds, sieve)
        positions = positions[
            positions + len(mask) <= offsets[word_to_text[positions] + 1]
        ]
        candidates.append(np.stack([positions, seeds[positions].view(np.int64)]))
    candidates = np.hstack(candidates)
    positions, seeds = candidates[:, candidates[0].argsort(kind="stable")]

    window_starts = (
        positions - (positions - offsets[word_to_text[positions]]) % WINDOW_WORDS
    )
    seed_offsets = run_starts(window_starts)
    seed_counts = np.diff(seed_offsets, append=len(positions))
    window_starts = window_starts[seed_offsets]
    text_indices = word_to_text[window_starts]
    padded_starts = np.maximum(window_starts - matching.stretch, offsets[text_indices])
    lengths = (
        np.minimum(
            window_starts + WINDOW_WORDS + matching.stretch, offsets[text_indices + 1]
        )
        - padded_starts
    )
    word_indices = concat_ranges(padded_starts, lengths)
    seed_batch = pa.record_batch(
        {"seed": seeds, "at": positions - np.repeat(padded_starts, seed_counts)}
    )
    return (
        texts["id"].take(text_indices),
        texts["text_hash"].take(text_indices),
        words.counts[text_indices],
        to_list_array(hashes[word_indices].view(np.int64), lengths),
        to_list_array(
            words.code_points(words.starts[word_indices], word_to_text[word_indices]),
            lengths,
        ),
        to_list_array(
            words.code_points(words.ends[word_indices], word_to_text[word_indices]),
            lengths,
        ),
        to_list_array(seed_batch.to_struct_array(), seed_counts),
    )
