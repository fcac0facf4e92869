"""Approximate aggregates using fixed-size mergeable sketches, where exact results need a sort."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# A percentile's rank error is at most 1 / PERCENTILE_ACCURACY of the group size.
PERCENTILE_ACCURACY = 1_000
# 2 ** 15 HyperLogLog buckets give a standard error of about 0.6 %.
HLL_PRECISION = 15
# Table-wide sketches are first merged in this many groups, so no single task receives them all.
MERGE_GROUPS = 512


def aggregate_with_percentiles(
    grouped: GroupedData,
    value_col: str,
    percentiles: Mapping[str, float],
    *agg_exprs: Column,
) -> DataFrame:
    """Compute ``agg_exprs`` and the named percentiles of ``value_col``, which share one sketch."""
    estimates = F.percentile_approx(
        value_col, list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return (
        grouped.agg(*agg_exprs, estimates.alias("_estimates"))
        .withColumns(
            {name: F.get("_estimates", index) for index, name in enumerate(percentiles)}
        )
        .drop("_estimates")
    )


def rolling_approx_distinct(
    df: DataFrame, date_col: str, value_col: str, window_days: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over the named trailing windows ending on each date in ``df``.

    The input is scanned once to build daily sketches; only the sketches are replicated and merged.
    """
    daily_sketches = df.groupBy(date_col).agg(
        F.hll_sketch_agg(value_col, HLL_PRECISION).alias("_sketch")
    )
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(max(window_days.values()) - 1)))

    def estimate_distinct(name: str) -> Column:
        sketch_in_window = F.when(F.col("_age") < window_days[name], F.col("_sketch"))
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_in_window)).alias(name)

    return (
        daily_sketches.withColumn("_age", day_offsets)
        .groupBy(F.date_add(date_col, F.col("_age")).alias(date_col))
        .agg(F.min("_age").alias("_newest"), *map(estimate_distinct, window_days))
        .filter(F.col("_newest") == 0)
        .drop("_newest")
    )


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find non-null values in at least a ``min_support`` fraction of rows, with a count ``estimate``.

    All such values are returned, and none below half the threshold, because the frequent-items
    sketch's error is under a quarter of it. Only one sketch per task is shuffled, not the rows.
    """
    num_candidates = math.ceil(2 / min_support)
    max_tracked = math.ceil(12 / min_support)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), F.lit(max_tracked)
    )
    merged = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_k = F.call_function("approx_top_k_estimate", merged, F.lit(num_candidates))
    return (
        df.withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # A global merge fails on empty partitions; grouping by a constant skips them.
        .groupBy(F.lit(True))
        .agg(top_k.alias("top"), F.sum("rows").alias("total"))
        .select(F.inline("top"), "total")
        .filter(
            F.isnotnull("item")
            & (F.col("count") >= F.col("total") * min_support * 0.75)
        )
        .select(F.col("item").alias(column), F.col("count").alias("estimate"))
    )
