"""Detection of new and late-arriving rows for incremental runs."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import Any, Self

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from adcadence.functions.times import MICROSECOND, day_of, timestamp_literal
from adcadence.operators.frames import union_with_label
from adcadence.sources.schemas import Tables

Bookmark = Mapping[str, Mapping[str, Any]]
"""Per table, the exclusive high watermark (``before``) and the daily row counts (``days``)."""


@dataclass(frozen=True)
class IncrementalBatch:
    """One run's view of append-only tables with an ingestion timestamp.

    ``seen`` holds all rows below this run's high watermarks and ``new`` those added since the
    previous run. Each table has its own watermark, so a lagging table loses no rows. A row may
    still arrive late with a timestamp below the watermark, e.g. when a run starts mid-load. That
    changes the row count for its ingestion day, so the whole day is reprocessed.
    """

    seen: Tables
    new: Tables
    bookmark: Bookmark
    advanced: bool

    @classmethod
    def since(
        cls,
        bookmark: Bookmark | None,
        tables: Tables,
        ts_column: str,
        until: datetime | None,
    ) -> Self:
        """Resume from ``bookmark`` and read up to ``until`` (exclusive), or to the latest row."""
        initial_state = {"before": datetime.min.isoformat(), "days": {}}
        prev_bookmark = {
            name: (bookmark or {}).get(name, initial_state) for name in tables
        }
        watermarks = {
            name: datetime.fromisoformat(prev_bookmark[name]["before"])
            for name in tables
        }
        daily_counts = _count_rows_per_day(tables, ts_column, watermarks, until)
        seen, new, next_bookmark = {}, {}, {}
        for name, start in watermarks.items():
            days, prev_counts = [
                day for day in daily_counts if day.table == name
            ], prev_bookmark[name]["days"]
            end = max(start, until or start, *(day.last + MICROSECOND for day in days))
            changed_days = [
                day.day for day in days if day.earlier != prev_counts.get(day.day, 0)
            ]
            seen[name] = tables[name].filter(F.col(ts_column) < timestamp_literal(end))
            new[name] = _filter_since_or_on_days(
                seen[name], ts_column, start, changed_days
            )
            next_bookmark[name] = {
                "before": end.isoformat(),
                "days": {day.day: day.rows for day in days},
            }
        return cls(seen, new, next_bookmark, next_bookmark != prev_bookmark)


def _count_rows_per_day(
    tables: Tables,
    ts_column: str,
    watermarks: Mapping[str, datetime],
    until: datetime | None,
) -> list[Row]:
    """Collect daily row counts, reading only ``ts_column``; bounded to one row per table and day."""

    def select_timestamps(name: str) -> DataFrame:
        df = tables[name].select(
            ts_column,
            (F.col(ts_column) < timestamp_literal(watermarks[name])).alias("earlier"),
        )
        return df.filter(
            F.col(ts_column)
            < timestamp_literal(max(watermarks[name], until or datetime.max))
        )

    return sorted(
        union_with_label({name: select_timestamps(name) for name in tables}, "table")
        .groupBy("table", day_of(ts_column).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if("earlier").alias("earlier"),
            F.max(ts_column).alias("last"),
        )
        .withColumn("day", F.col("day").cast("string"))
        .collect()
    )


def _filter_since_or_on_days(
    df: DataFrame, ts_column: str, start: datetime, days: list[str]
) -> DataFrame:
    lower_bound = min([start, *map(datetime.fromisoformat, days)])
    predicate = (F.col(ts_column) >= timestamp_literal(start)) | day_of(ts_column).cast(
        "string"
    ).isin(days)
    return df.filter((F.col(ts_column) >= timestamp_literal(lower_bound)) & predicate)
