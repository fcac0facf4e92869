"""Verify candidate matches and find connected components without materializing a row per pair.

Exact duplicates are first collapsed to one canonical item. Each candidate is then assigned to the
group of a low id with which it shares blocking keys, so near-duplicates are grouped together
regardless of cluster size. Groups are split into partitions of bounded weight. Two partitions form
a tile if their groups share a key, and one task verifies each tile as a matrix. Each item belongs
to exactly one partition, so no link is counted twice, and a tile returns one row per linked item
instead of one per link.

The number of tiles is quadratic in a group's partition count, so members of a multi-partition group
are first compared with its center. Members close enough to be guaranteed to link to each other form
a core, which needs no internal pairwise verification.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.llm.arrays import label_components
from adcadence.operators.frames import skew_aware_join, union_by_name
from adcadence.operators.graphs import connected_components
from adcadence.sources.scratch import materialize, materialized

Verifier = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]
"""Takes payloads and two arrays of indices into them; returns a boolean matrix of linked pairs."""


def mark_exact_duplicates(items: DataFrame) -> DataFrame:
    """Replace ``fingerprint`` with its minimum ``id`` (``original``) and row count (``copies``).

    Both are null for items with a null id or fingerprint, which are never linked.
    """
    keyed = items.withColumn(
        "fingerprint", F.when(F.col("id").isNotNull(), F.col("fingerprint"))
    )
    with materialized(keyed) as staged:
        originals = staged.groupBy("fingerprint").agg(
            F.min("id").alias("original"), F.count("*").alias("copies")
        )
        return materialize(
            skew_aware_join(staged, originals, ["fingerprint"]).drop("fingerprint")
        )


def link_items(
    items: DataFrame,
    postings: DataFrame,
    payloads: DataFrame,
    *,
    group: Column,
    verify: Verifier,
    in_core: Verifier,
) -> DataFrame:
    """Add ``component_id`` (the connected component's minimum id) and ``n_links`` to ``items``.

    ``items`` comes from ``mark_exact_duplicates`` and has a ``weight``: the fraction of a partition
    that the item occupies. ``postings`` has ``id``, ``key`` and the ``lowest`` id for that key.
    Every pair of originals sharing a non-null key is verified. ``group`` is an aggregate expression
    that selects one of an item's ``lowest`` ids; the choice affects cost but not recall.

    ``payloads`` has ``id`` and the ``payload`` used for verification. Two items that pass
    ``in_core`` against the same third item are assumed to link. This holds, for example, when
    ``in_core`` uses half the distance threshold of a metric.
    """
    originals = items.filter("id = original").select("id", "copies", "weight")
    candidates = (
        postings.join(originals, "id")
        .groupBy("id", "copies", "weight")
        .agg(group.alias("group"), F.collect_list("key").alias("keys"))
        .filter(F.size("keys") > 0)
    )
    with materialized(candidates) as staged:
        cores = _find_core_members(staged, payloads, in_core)
        tiles = _replicate_to_tiles(
            staged.join(cores.select("id", "core"), "id", "left"), payloads
        )
        verified = tiles.groupBy("tile").applyInArrow(
            lambda tile: _verify_tile(verify, tile), "id long, links long, lowest long"
        )
        links = materialize(verified).unionByName(_count_core_links(cores))
    link_counts = links.groupBy(F.col("id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked = link_counts.join(
        connected_components(links, "id", "lowest"), "node", "left"
    )
    return skew_aware_join(
        items, linked.withColumnRenamed("node", "original"), ["original"]
    ).select(
        *items.columns,
        F.coalesce("component", "original", "id").alias("component_id"),
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
    )


def _compute_group_sizes(candidates: DataFrame) -> DataFrame:
    """Count members and partitions per group. Decimal sums stay deterministic across retries."""
    total_weight = F.ceil(F.sum(F.col("weight").cast("decimal(18,9)"))).cast("long")
    num_partitions = F.least(total_weight, F.count("*"))
    return candidates.groupBy("group").agg(
        num_partitions.alias("parts"), F.count("*").alias("size")
    )


def _hash_partition_id() -> Column:
    return F.pmod(F.xxhash64("id"), "parts")


def _explode_partition_ids(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _find_core_members(
    candidates: DataFrame, payloads: DataFrame, in_core: Verifier
) -> DataFrame:
    """Return the members of large groups that pass ``in_core`` against their group's center."""
    large_groups = _compute_group_sizes(candidates).filter("parts > 1 AND size > 2")
    members = skew_aware_join(candidates, large_groups, ["group"], "inner").withColumn(
        "part", _hash_partition_id()
    )
    centers = large_groups.withColumn("id", F.col("group")).withColumn(
        "part", _explode_partition_ids("parts")
    )

    def filter_core_members(partition: pa.Table) -> pa.Table:
        is_center = partition["copies"].is_null().to_numpy()
        center_idx = np.flatnonzero(is_center)
        member_idx = np.flatnonzero(~is_center)
        (is_core,) = in_core(
            partition["payload"].combine_chunks(), center_idx, member_idx
        )
        return partition.select(["group", "id", "copies"]).take(member_idx[is_core])

    with materialized(
        union_by_name([members, centers]).select("id", "group", "part", "copies")
    ) as assignments:
        partitions = assignments.join(payloads, "id").groupBy("group", "part")
        cores = partitions.applyInArrow(
            filter_core_members, "group long, id long, copies long"
        )
        return materialize(cores).withColumn("core", F.lit(True))


def _count_core_links(cores: DataFrame) -> DataFrame:
    totals = cores.groupBy("group").agg(
        F.sum("copies").alias("all"), F.min("id").alias("lowest")
    )
    link_count = (F.col("all") - F.col("copies")).alias("links")
    return skew_aware_join(cores, totals, ["group"], "inner").select(
        "id", link_count, "lowest"
    )


def _find_group_pairs(candidates: DataFrame) -> DataFrame:
    """Return pairs of groups that share a key, in both directions, with their partition counts."""
    sizes = _compute_group_sizes(candidates)
    group_keys = candidates.select("group", F.explode("keys").alias("key")).distinct()
    pairs = (
        group_keys.join(group_keys.toDF("other", "key"), "key")
        .select("group", "other")
        .distinct()
    )
    pairs = skew_aware_join(pairs, sizes, ["group"], "inner").filter(
        "group != other OR size > 1"
    )
    other_sizes = sizes.toDF("other", "other_parts", "other_size")
    return skew_aware_join(pairs, other_sizes, ["other"], "inner").drop(
        "size", "other_size"
    )


def _replicate_to_tiles(candidates: DataFrame, payloads: DataFrame) -> DataFrame:
    """Replicate candidates and payloads to their partition's tiles. Cores form separate groups."""
    candidates = candidates.withColumn("group", F.xxhash64("group", "core"))
    paired = skew_aware_join(
        candidates.drop("keys"), _find_group_pairs(candidates), ["group"], "inner"
    )
    partition_key = F.array("group", _hash_partition_id())
    other_key = F.array("other", "other_part")
    return (
        paired.filter("group != other OR core IS NULL")
        .join(payloads, "id")
        .withColumn("other_part", _explode_partition_ids("other_parts"))
        .select(
            F.concat(
                F.least(partition_key, other_key), F.greatest(partition_key, other_key)
            ).alias("tile"),
            (partition_key <= other_key).alias("in_rows"),
            (partition_key >= other_key).alias("in_columns"),
            "id",
            "copies",
            "payload",
        )
    )


def _verify_tile(verify: Verifier, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    rows, columns = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("in_rows", "in_columns")
    )
    adjacency = verify(tile["payload"].combine_chunks(), rows, columns) & (
        rows[:, None] != columns
    )
    is_diagonal_tile = len(rows) == len(columns) == len(ids)
    row_idx, column_idx = np.nonzero(
        np.triu(adjacency) if is_diagonal_tile else adjacency
    )
    left, right = rows[row_idx], columns[column_idx]
    link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    component_ids = ids[label_components(len(ids), left, right)]
    result = pa.table(
        {"id": ids, "links": link_counts.astype(np.int64), "lowest": component_ids}
    )
    return result.filter(link_counts > 0)
