"""Running aggregates over groups too large for one task.

A window partitioned by user sends all of a shared account's events to one task. To avoid this skew,
each group is split into consecutive blocks. The window runs within a block, seeded by one extra row
that holds the aggregate of all preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcadence.operators.frames import union_by_name
from adcadence.sources.scratch import materialize

Aggregator = Callable[[str], Column]


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    aggregators: Mapping[str, Aggregator],
    block: Column | None = None,
) -> DataFrame:
    """Aggregate by key and ``order_col``, adding ``<name>_before`` over the key's preceding rows.

    Each aggregator is ``F.sum``, ``F.min`` or ``F.max``; ``<name>_before`` is null in a key's first
    row. ``block`` must be non-decreasing in ``order_col`` and should limit its distinct values per
    block, as a time bucket does. If omitted, range partitioning assigns evenly sized blocks, which
    works for any ordering but costs a shuffle and a write.
    """
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in aggregators.items()]
    aggregated = df.groupBy(*keys, order_col).agg(*agg_exprs)
    if block is None:
        partitioned = aggregated.repartitionByRange(*keys, order_col)
        df = aggregated = materialize(
            partitioned.withColumn("_block", F.spark_partition_id())
        )
    else:
        df = df.withColumn("_block", block)
        aggregated = aggregated.withColumn("_block", block)

    def aggregate_preceding(
        partition_by: Sequence[str], *order_by: Column | str
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(preceding_window)
            for name, agg_func in aggregators.items()
        }

    block_aggregates = df.groupBy(*keys, "_block").agg(*agg_exprs)
    seed_rows = block_aggregates.withColumns(
        {**aggregate_preceding(keys, "_block"), "_carried": F.lit(True)}
    )
    running_exprs = aggregate_preceding(
        [*keys, "_block"], F.desc_nulls_last("_carried"), order_col
    )
    return (
        union_by_name([aggregated, seed_rows])
        .withColumns({f"{name}_before": value for name, value in running_exprs.items()})
        .filter(F.isnull("_carried"))
        .drop("_block", "_carried")
    )
