"""Near-duplicate detection for embeddings using learned binary codes and exact cosine checks."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.llm.arrays import (
    to_list_array,
    to_matrix,
    label_components,
    mix64,
    parent_indices,
)
from adcadence.llm.batches import iter_slices
from adcadence.llm.binary_codes import CodeBook, fit_code_book, rescale_rows
from adcadence.llm.linking import link_items, mark_exact_duplicates
from adcadence.llm.tables import deduplicate_by_key, shuffles_freed
from adcadence.operators.frames import union_by_name
from adcadence.sources.scratch import materialize, materialized

PART_VECTORS = 1024
HOT_BUCKET_THRESHOLD = 128
# Larger inputs need more hash tables. Processing a few per pass keeps disk use linear in the input.
TABLES_PER_PASS = 16
_ROWS_PER_BATCH = 1024
_ENTRIES_PER_BATCH = 1 << 14


def embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.98,
    sample_rows: int = 8192,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each vector.

    Two vectors are linked if the index retrieves the pair and their double-precision cosine
    similarity is at least ``threshold``. The index is fitted on at most ``sample_rows`` vectors,
    covers all vectors, and is sized to reach ``recall`` for pairs exactly at the threshold.
    ``component_id`` is the minimum id in the connected component, and that vector is ``kept``.

    A vector is never linked if it is null or zero, has a null or non-finite element, differs from
    the most common dimension, or has a null id. Rows with a null id get a null component and are
    kept. Duplicate ids are deduplicated to the maximum vector. Columns other than ``vec_id`` and
    ``embedding`` are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    with shuffles_freed(embeddings.sparkSession):
        df = embeddings.select(F.col("vec_id").cast("long"), "embedding").toDF(
            "id", "payload"
        )
        df = deduplicate_by_key(df, "id", "payload")
        is_valid = F.col("id").isNotNull() & _is_finite_nonzero(F.col("payload"))
        dim_counts = (
            df.filter(is_valid).groupBy(F.size("payload").alias("length")).count()
        )
        dim, num_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (
            1,
            0,
        )
        is_valid &= F.size("payload") == dim
        vectors = df.filter(is_valid)

        sample = (
            vectors.orderBy(F.xxhash64("id")).limit(sample_rows).toArrow()["payload"]
        )
        sample_matrix = (
            to_matrix(sample.combine_chunks()) if num_vectors else np.ones((1, dim))
        )
        book = fit_code_book(sample_matrix, num_vectors, threshold, recall)

        fingerprint = F.struct(F.xxhash64("payload"), F.xxhash64(F.lit(1), "payload"))
        items = mark_exact_duplicates(
            df.select("id", F.when(is_valid, fingerprint).alias("fingerprint"))
        )
        tables = range(book.tables)
        passes = (
            tables[start : start + TABLES_PER_PASS]
            for start in tables[::TABLES_PER_PASS]
        )
        linked = link_items(
            items.withColumn("weight", F.lit(1 / PART_VECTORS)),
            union_by_name(
                _build_postings(vectors, book, pass_tables) for pass_tables in passes
            ),
            vectors,
            group=F.min("lowest"),
            verify=partial(_meets_cosine_threshold, threshold),
            in_core=partial(
                _meets_cosine_threshold, np.cos(np.arccos(threshold) / 2) + 1e-12
            ),
        )
    is_kept = F.col("id").eqNullSafe(F.col("component_id"))
    return linked.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", is_kept.alias("kept")
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def _build_postings(vectors: DataFrame, book: CodeBook, tables: range) -> DataFrame:
    """Assign a shared key to vectors with similar signatures in each bucket of ``tables``.

    Hot buckets are never collected into one row. All their vectors go on to tiled verification.
    """
    entries = vectors.mapInArrow(
        partial(_encode, book, tables),
        "id long, keys array<long>, signature array<long>",
    ).select("id", F.explode("keys").alias("key"), "signature")
    bucket_stats = entries.groupBy("key").agg(
        F.count("*").alias("size"), F.min("id").alias("lowest")
    )
    with materialized(
        bucket_stats.filter(F.col("size") > HOT_BUCKET_THRESHOLD).drop("size")
    ) as hot_keys:
        buckets = (
            entries.join(hot_keys, "key", "left_anti")
            # Group by an expression other than the join key so Spark can still split a skewed join.
            .groupBy(F.xxhash64("key").alias("bucket"))
            .agg(
                F.sort_array(F.collect_list(F.struct("id", "signature"))).alias(
                    "entries"
                )
            )
            .filter(F.size("entries") > 1)
        )
        clustered = buckets.mapInArrow(
            partial(_cluster_batches, book.radius), "id long, key long, lowest long"
        )
        return materialize(
            clustered.unionByName(entries.join(hot_keys, "key").drop("signature"))
        )


def _encode(
    book: CodeBook, tables: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch.slice(start, _ROWS_PER_BATCH)
            keys, signatures = (
                to_list_array(matrix.ravel(), np.full(*matrix.shape))
                for matrix in book.encode(to_matrix(chunk["payload"]), tables)
            )
            yield pa.record_batch(
                {"id": chunk["id"], "keys": keys, "signature": signatures}
            )


def _cluster_batches(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["entries"], _ENTRIES_PER_BATCH):
            yield _cluster_signatures(batch[row_slice], radius)


def _cluster_signatures(buckets: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Split buckets into connected components, linking signatures within the Hamming ``radius``."""
    sizes = buckets["entries"].value_lengths().to_numpy()
    entries = buckets["entries"].flatten()
    ids = entries.field("id").to_numpy()
    signatures = to_matrix(entries.field("signature")).view(np.uint64)
    bucket_idx, pairs = parent_indices(sizes), []
    for offset in range(1, sizes.max()):
        left = np.flatnonzero(bucket_idx[offset:] == bucket_idx[:-offset])
        distance = np.bitwise_count(signatures[left] ^ signatures[left + offset]).sum(
            axis=1
        )
        pairs.append(left[distance <= radius] + [[0], [offset]])
    root = label_components(len(ids), *np.hstack(pairs))
    keys = buckets["bucket"].to_numpy()[bucket_idx] ^ mix64(ids[root]).view(np.int64)
    clusters = pa.record_batch({"id": ids, "key": keys, "lowest": ids[root]})
    return clusters.filter(np.bincount(root)[root] > 1)


def _meets_cosine_threshold(
    threshold: float, payloads: pa.Array, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    vectors = rescale_rows(to_matrix(payloads))
    squared_norms = (vectors * vectors).sum(axis=1)
    dot_products = vectors[rows] @ vectors[columns].T
    return (
        dot_products / np.sqrt(squared_norms[rows, None] * squared_norms[columns])
        >= threshold
    )
