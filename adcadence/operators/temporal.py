"""Temporal joins between two event logs that avoid a per-key Cartesian product.

Times are integer columns in any unit (days, milliseconds, microseconds), and durations use the same
unit. Every operator matches a left row to strictly earlier right rows; negate both times to look
ahead. Rows with a null key or time never match. Work is partitioned by join key and time bucket, so
a hot key is spread across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcadence.functions.columns import all_not_null, floor_div
from adcadence.operators.frames import skew_aware_join, union_by_name
from adcadence.operators.running import with_preceding_aggregates


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    *,
    slot: int,
    within: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each left row to the non-key columns of the latest earlier right row with the same key.

    Ties on time go to the greatest right row, comparing columns in order. ``within`` optionally
    limits the lookback, and ``slot`` is the time bucket size. Only distinct times are sorted, so a
    window holds at most ``2 * slot`` rows, however many events share a key or timestamp.
    """
    value_cols = [name for name in right.columns if name not in keys]
    left_times = _with_join_time(left, keys, left_time).select(
        *keys, "_at", F.lit(True).alias("_asked")
    )
    candidates = _with_join_time(right, keys, right_time).select(
        *keys, "_at", F.struct("_at", *value_cols).alias("_offer")
    )
    if within is None:
        aggregators = {"_asked": F.max, "_offer": F.max}
        timeline = with_preceding_aggregates(
            union_by_name([left_times, candidates]),
            keys,
            "_at",
            aggregators,
            floor_div("_at", slot),
        )
    else:
        timeline = _match_within_tolerance(left_times, candidates, keys, slot, within)
    matches = timeline.filter(F.col("_asked") & F.isnotnull("_offer_before")).select(
        *keys, "_at", *(F.col("_offer_before")[name].alias(name) for name in value_cols)
    )
    return skew_aware_join(
        left.withColumn("_at", left_time), matches, [*keys, "_at"], how
    ).drop("_at")


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    *,
    within: int,
) -> DataFrame:
    """Join each left row to every right row with the same key that is at most ``within`` earlier.

    A left row is compared only with the distinct right times in its own and the previous bucket.
    Full right rows are joined afterwards, so a hot timestamp causes no fan-out unless it matches.
    """
    right = _with_join_time(right, keys, right_time).withColumnRenamed("_at", "_since")
    right_times = right.select(*keys, "_since").distinct()
    right_times = right_times.withColumn(
        "_slot", _explode_time_buckets("_since", within, within)
    )
    left = _with_join_time(left, keys, left_time).withColumn(
        "_slot", floor_div("_at", within)
    )
    matches = skew_aware_join(left, right_times, [*keys, "_slot"], "inner").filter(
        (F.col("_at") - F.col("_since")).between(1, within)
    )
    return skew_aware_join(matches, right, [*keys, "_since"], "inner").drop(
        "_at", "_slot", "_since"
    )


def band_semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    *,
    within: int,
) -> DataFrame:
    """Return each left row that ``band_join`` would match, once and without generating the pairs.

    With the bucket size equal to the tolerance, a row matches if and only if the first right row in
    its bucket is earlier or the last one in the previous bucket is within tolerance. Only two
    timestamps per bucket are therefore needed.
    """
    in_own_bucket = F.col("_slot") == floor_div("_at", within)
    bucket_bounds = (
        _with_join_time(right, keys, right_time)
        .withColumn("_slot", _explode_time_buckets("_at", within, within))
        .groupBy(*keys, "_slot")
        .agg(
            F.min(F.when(in_own_bucket, F.col("_at"))).alias("_first"),
            F.max(F.when(~in_own_bucket, F.col("_at"))).alias("_last_before"),
        )
    )
    bucketed_left = _with_join_time(left, keys, left_time).withColumn(
        "_slot", floor_div("_at", within)
    )
    return (
        skew_aware_join(bucketed_left, bucket_bounds, [*keys, "_slot"], "inner")
        .filter(
            (F.col("_first") < F.col("_at"))
            | (F.col("_at") - F.col("_last_before") <= within)
        )
        .select(*left.columns)
    )


def _match_within_tolerance(
    left_times: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    slot: int,
    within: int,
) -> DataFrame:
    """Match each bucket independently by copying candidates near its end into the next bucket."""
    if within > slot:
        raise ValueError("a slot must be at least as long as the tolerance")
    deduped_candidates = candidates.groupBy(*keys, "_at").agg(
        F.max("_offer").alias("_offer")
    )
    bucketed_dfs = [
        left_times.distinct().withColumn("_slot", floor_div("_at", slot)),
        deduped_candidates.withColumn(
            "_slot", _explode_time_buckets("_at", within, slot)
        ),
    ]
    # Left rows sort first on equal timestamps, so matches are strictly earlier.
    window = Window.partitionBy(*keys, "_slot").orderBy(
        "_at", F.desc_nulls_last("_asked")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        union_by_name(bucketed_dfs)
        .withColumn(
            "_offer_before", F.last("_offer", ignorenulls=True).over(running_window)
        )
        .filter(F.col("_at") - F.col("_offer_before._at") <= within)
    )


def _with_join_time(df: DataFrame, keys: Sequence[str], time: Column) -> DataFrame:
    return df.withColumn("_at", time).filter(all_not_null(*keys, "_at"))


def _explode_time_buckets(time_col: str, tolerance: int, slot: int) -> Column:
    """Explode a row into the one or two buckets between its time and ``tolerance`` later."""
    return F.explode(
        F.sequence(
            floor_div(time_col, slot), floor_div(F.col(time_col) + tolerance, slot)
        )
    )
