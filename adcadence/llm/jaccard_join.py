"""An exact self-join of documents by the Jaccard similarity of their word shingles.

Each shingle's hash is XORed into one 64-bit block of its document's parity sketch. Shared shingles
cancel out, so the block-level Hamming distance between two sketches is at most the size of the
symmetric difference of their shingle sets. The threshold bounds that difference by some ``d``. By
the pigeonhole principle, similar documents match on at least one of any ``d + 1`` blocks. Each
document uses its ``d + 1`` rarest blocks as join keys (prefix filtering), which keeps boilerplate
out of the join. Only sketches of equal length are comparable, so set sizes are bucketed into bands
and each pair is compared in the band of its larger document.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adcadence.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_starts,
)
from adcadence.llm.batches import map_texts, sanitize_utf8
from adcadence.llm.linking import link_items, mark_exact_duplicates
from adcadence.llm.tables import deduplicate_by_key, shuffles_freed
from adcadence.llm.words import between_spaces, shingle_sets, split_words
from adcadence.sources.scratch import materialized

PART_DOCUMENTS = 512
SHINGLES_PER_PARTITION = 200_000
_MATRIX_CELLS = 1 << 22


def jaccard_join(docs: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    sequences of ``width`` words; a shorter document forms a single shingle. Two documents are
    linked if their Jaccard similarity, computed on 64-bit shingle hashes, is at least
    ``percent / 100``. ``component_id`` is the minimum id in the connected component, and
    ``n_links`` counts direct links.

    Null texts, texts with no words and rows with a null id are never linked; a null id also gives a
    null component. Duplicate ids are deduplicated to the maximum text. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input produces empty output.
    """
    docs = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    return _link_documents(docs, percent, width, core_percent=(100 + percent) / 2)


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, preserving all columns.

    For duplicate ids, one row with the maximum text is kept. Rows with a null id or a null or empty
    text are never linked, so they are retained.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    # Link counts aren't needed here, so skip comparing documents linked to the same document.
    components = _link_documents(docs, percent, width, core_percent=percent)
    duplicates = components.filter("doc_id != component_id")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _link_documents(
    docs: DataFrame, percent: int, width: int, core_percent: float
) -> DataFrame:
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100 and width at least 1")
    with shuffles_freed(docs.sparkSession):
        texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
        schema = "id long, n_shingles long, fingerprint binary, spare array<long>"
        set_stats = map_texts(
            texts, partial(_compute_set_stats, percent, width), schema
        )
        weight = F.greatest(
            F.col("n_shingles") / SHINGLES_PER_PARTITION, F.lit(1 / PART_DOCUMENTS)
        )
        items = mark_exact_duplicates(set_stats).withColumn("weight", weight)

        texts_with_id = texts.filter("id IS NOT NULL")
        blocks = map_texts(
            texts_with_id,
            partial(_compute_block_keys, percent, width),
            "id long, key long",
        )
        key_counts = blocks.groupBy("key").agg(
            F.count("*").alias("holders"), F.min("id").alias("lowest")
        )
        with materialized(key_counts.filter("holders > 1")) as shared_keys:
            linked = link_items(
                items,
                _apply_prefix_filter(blocks.join(shared_keys, "key"), items),
                texts.select("id", sanitize_utf8().alias("payload")),
                # Use the mode because a single shared line could determine the minimum.
                group=F.mode("lowest", deterministic=True),
                verify=partial(_meets_jaccard_threshold, percent, width),
                in_core=partial(_meets_jaccard_threshold, core_percent, width),
            )
    return linked.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def _apply_prefix_filter(shared_blocks: DataFrame, items: DataFrame) -> DataFrame:
    """Null out each canonical document's most frequent block keys, up to its ``spare`` count."""
    band_parity = F.col("key").bitwiseAND(1).cast("int")
    frequency_window = Window.partitionBy("id", band_parity).orderBy(
        F.desc("holders"), "key"
    )
    in_prefix = F.rank().over(frequency_window) > F.get("spare", band_parity)
    blocks = shared_blocks.join(items.filter("id = original"), "id")
    return blocks.select("id", F.when(in_prefix, F.col("key")).alias("key"), "lowest")


def _shingle_texts(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_sets(split_words(pc.ascii_lower(texts), between_spaces), width)


def _compute_set_stats(percent: int, width: int, docs: pa.RecordBatch) -> tuple:
    shingles, sizes = _shingle_texts(docs["text"], width)
    doc_shingles = np.split(shingles, sizes.cumsum()[:-1])
    fingerprints = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None
        for hashes in doc_shingles
    ]
    *_, prunable_counts = sketch_blocks(shingles, sizes, percent)
    return docs["id"], sizes, fingerprints, prunable_counts.tolist()


def _compute_block_keys(percent: int, width: int, docs: pa.RecordBatch) -> tuple:
    doc_idx, keys, _ = sketch_blocks(*_shingle_texts(docs["text"], width), percent)
    return docs["id"].take(doc_idx), keys


def _compute_sketch_params(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """Return each sketch's document index, band, block count and maximum distance to a match.

    A band spans at least the largest size ratio of a matching pair, so a document falls in one or
    two bands.
    """
    growth_factor = max(2, -(-100 // percent))
    band_limits = np.array(
        [growth_factor**band for band in range(41) if growth_factor**band <= 2**40]
    )
    max_match_size = sizes * 100 // percent
    first_band = band_limits.searchsorted(sizes)
    last_band = band_limits.searchsorted(max_match_size)
    num_bands = np.where(sizes > 0, last_band - first_band + 1, 0)
    doc_idx = parent_indices(num_bands)
    band = concat_ranges(first_band, num_bands)
    combined_size = sizes[doc_idx] + np.minimum(
        max_match_size[doc_idx], band_limits[band]
    )
    max_distance = combined_size * (100 - percent) // (100 + percent)
    # Allocate four blocks for every three that can differ, so each sketch has some to prune.
    num_blocks = band_limits[band] * 8 * (100 - percent) // (3 * (100 + percent)) + 16
    return doc_idx, band, num_blocks, max_distance


def sketch_blocks(
    shingles: np.ndarray, sizes: np.ndarray, percent: int
) -> tuple[np.ndarray, ...]:
    """Return the set index and key of each non-empty block, and each set's prunable block counts.

    A key's lowest bit distinguishes a set's two sketches and indexes its two prunable counts. If
    two sketches match only on empty blocks, neither has more non-empty blocks than their distance.
    Such sparse sketches get a sentinel key representing all empty blocks, so that they still join.
    """
    doc_idx, band, num_blocks, max_distance = _compute_sketch_params(sizes, percent)
    sketch_idx = parent_indices(sizes[doc_idx])
    shingles = shingles[
        concat_ranges(lengths_to_offsets(sizes)[doc_idx], sizes[doc_idx])
    ]
    block_starts = run_starts(
        sketch_idx, (shingles >> 32) * num_blocks.view(np.uint64)[sketch_idx] >> 32
    )
    num_nonempty = np.bincount(sketch_idx[block_starts], minlength=len(doc_idx))
    prunable_counts = np.zeros((len(sizes), 2), np.int64)
    prunable_counts[doc_idx, band % 2] = num_nonempty - max_distance - 1

    sparse_idx = np.flatnonzero(num_nonempty <= max_distance)
    parities = np.pad(
        np.bitwise_xor.reduceat(mix64(shingles), block_starts), (0, len(sparse_idx))
    )
    sketch_idx = np.concatenate([sketch_idx[block_starts], sparse_idx])
    return (
        doc_idx[sketch_idx],
        (parities ^ mix64(band)[sketch_idx]).view(np.int64) << 1 | band[sketch_idx] % 2,
        prunable_counts,
    )


def _meets_jaccard_threshold(
    percent: float, width: int, texts: pa.Array, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Test pairs against the threshold, counting intersections by incidence matrix products."""
    shingles, sizes = _shingle_texts(texts, width)
    _, inverse, doc_freq = np.unique(shingles, return_inverse=True, return_counts=True)
    is_shared = doc_freq[inverse] > 1
    text_idx = parent_indices(sizes)[is_shared]
    shingle_idx = (np.cumsum(doc_freq > 1) - 1)[inverse[is_shared]]
    intersection = np.zeros((len(rows), len(columns)), np.int64)
    num_shared = np.count_nonzero(doc_freq > 1)
    chunk_size = _MATRIX_CELLS // len(texts)
    for start in range(0, num_shared, chunk_size):
        in_chunk = (shingle_idx >= start) & (shingle_idx < start + chunk_size)
        incidence = np.zeros(
            (len(texts), min(chunk_size, num_shared - start)), np.float32
        )
        incidence[text_idx[in_chunk], shingle_idx[in_chunk] - start] = 1
        intersection += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return 100 * intersection >= percent * (
        sizes[rows, None] + sizes[columns] - intersection
    )
