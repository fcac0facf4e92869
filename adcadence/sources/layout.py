"""Keys, partitioning and sort order of stored tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from adcadence.functions.times import day_of, date_in, week_start


@dataclass(frozen=True)
class TableLayout:
    """A table's storage layout. Writes are upserts if it has a ``key``, and appends otherwise.

    If ``dated_by`` names a date or timestamp column, rows are partitioned by ``period`` and
    sorted by day and then by ``sort_by``.
    """

    key: Sequence[str] = ()
    dated_by: str | None = None
    period: Literal["day", "week"] = "week"
    sort_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.key and self.dated_by and self.dated_by not in self.key:
            raise ValueError(
                "the date must be part of the key, or a row could change folders"
            )

    @property
    def date_columns(self) -> dict[str, str]:
        """The derived columns added to a date-partitioned table."""
        return {"_day": "date", "_period": "date"} if self.dated_by else {}

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that avoids small files but spreads large partitions across tasks."""
        if not self.dated_by:
            return df.write
        df = self._with_period(df.withColumn("_day", day_of(self.dated_by)))
        if self.sort_by:
            # Use the source partition id as the last range key so even identical rows can be split.
            df = df.withColumn("_source", F.spark_partition_id())
            df = df.repartitionByRange("_day", *self.sort_by, "_source").drop("_source")
        else:
            df = df.hint("rebalance", "_period")
        sorted_df = df.sortWithinPartitions("_period", "_day", *self.sort_by)
        return sorted_df.write.partitionBy("_period")

    def between(self, start_date: date, end_date: date) -> Column:
        """Build an inclusive date range filter that prunes both partitions and row groups."""
        start, end = (
            F.lit(day.isoformat()).cast("date") for day in (start_date, end_date)
        )
        partition_filter = F.col("_period").between(self._period_of(start), end)
        return partition_filter & F.col("_day").between(start, end)

    def on_days(self, days: DataFrame) -> Column:
        """Build a partition and row group pruning filter from a single-column DataFrame of dates.

        The distinct dates are collected to the driver; the result is bounded to one row per day.
        """
        dates_df = self._with_period(days.toDF("_day").distinct())
        date_rows = dates_df.select(
            *(F.col(name).cast("string") for name in dates_df.columns)
        ).collect()
        day_filter, partition_filter = (
            date_in(name, {row[name] for row in date_rows}) for name in dates_df.columns
        )
        return partition_filter & day_filter

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_period", self._period_of(F.col("_day")))

    def _period_of(self, day: Column) -> Column:
        return week_start(day) if self.period == "week" else day
