"""Union, repartitioning, join and ranking helpers shared by the plans."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcadence.functions.columns import all_not_null

# An aggregation uses several hundred bytes of task memory per group.
ROWS_PER_TASK = 400_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding a leading column with each row's source name."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, targeting about ``ROWS_PER_TASK`` rows per partition.

    Spark sizes a shuffle by compressed bytes, capped at the session's partition count, which can
    put millions of small groups in one task. Aggregations and windows on these keys, or a superset,
    reuse this shuffle. There is no map-side aggregation before it, so the keys must not be skewed.

    Triggers a count unless ``row_count`` provides an estimate.
    """
    num_partitions = math.ceil(
        (df.count() if row_count is None else row_count) / ROWS_PER_TASK
    )
    if num_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(
        max(num_partitions, df.sparkSession.sparkContext.defaultParallelism), *keys
    )


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed join only if both sides read directly from a shuffle, which is not true of
    a table just aggregated on the join key. A null-safe comparison forces a shuffle on each side.
    No join hint is used: Spark broadcasts the lookup table only if it is small enough.

    Null keys match each other only with ``match_nulls``. The key columns come from ``df``.
    """
    if not match_nulls:
        lookup_df = lookup_df.filter(all_not_null(*keys))
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def null_safe_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows that match ``keys`` on all of its columns, treating nulls as equal."""
    return skew_aware_join(
        df, keys.distinct(), keys.columns, "left_semi", match_nulls=True
    )


def null_safe_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows with no match in ``keys``, treating nulls as equal. ``keys`` must be distinct."""
    return skew_aware_join(df, keys, keys.columns, "left_anti", match_nulls=True)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Filtering directly on the row number lets Spark apply the limit before the shuffle as well, so
    a task receives at most ``count`` rows per group from each upstream task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)
