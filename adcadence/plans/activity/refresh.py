"""Incremental refresh of the stored activity dimension.

Each changed user is recomputed from their full history, because distinct counts are not additive
and a late-arriving challenge can change an earlier attribution. Changes are detected by either
event time or arrival time. ``written_by_run`` records the number of the run that wrote each row.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.functions.times import timestamp_literal
from adcadence.operators.frames import union_with_label
from adcadence.plans.activity.dimension import user_activity
from adcadence.plans.activity.events import (
    restrict_to_users,
    union_events,
    get_distinct_users,
)
from adcadence.sources.arrivals import IncrementalBatch
from adcadence.sources.layout import TableLayout
from adcadence.sources.schemas import CHALLENGES, PLAYS, RECEIVED_AT, Tables
from adcadence.sources.scratch import materialized
from adcadence.sources.store import Progress, StoredTable

DIMENSION_LAYOUT = TableLayout(key=("user_id",))

# Maps each event table to the dimension column whose maximum is its watermark.
_WATERMARK_COLUMNS = {
    PLAYS: "last_played_at",
    CHALLENGES: "first_song_played_after_challenge_at",
}


def filter_received_before(events: Tables, cutoff: datetime) -> Tables:
    """Filter each event table to rows received before ``cutoff``."""
    return {
        name: df.filter(F.col(RECEIVED_AT) < timestamp_literal(cutoff))
        for name, df in events.items()
    }


def filter_after_watermarks(dimension: DataFrame, events: Tables) -> Tables:
    """Return the plays and challenges after the dimension's event-time watermarks."""
    watermarks = dimension.agg(*map(F.max, _WATERMARK_COLUMNS.values())).first()
    return {
        name: events[name].filter(
            F.col("event_happened_at") > timestamp_literal(watermark)
        )
        for name, watermark in zip(_WATERMARK_COLUMNS, watermarks)
    }


def refresh_by_event_time(table: StoredTable, events: Tables) -> None:
    """Recompute users with events after the stored dimension's watermarks.

    This needs no arrival timestamps, but misses late events and new users who have only logged in.
    """
    new_events = filter_after_watermarks(table.read(), events) if table.exists else None
    _write_run(table, events, new_events, {})


def refresh_by_arrival(
    table: StoredTable, events: Tables, until: datetime | None = None
) -> None:
    """Recompute users with rows received since the last run. The result matches a full rebuild."""
    bookmark = table.progress.get("arrivals")
    batch = IncrementalBatch.since(bookmark, events, RECEIVED_AT, until)
    if batch.advanced or not bookmark:
        new_events = batch.new if bookmark else None
        _write_run(table, batch.seen, new_events, {"arrivals": batch.bookmark})


def changed_users(
    dimension: DataFrame, events: Tables, built_at: datetime
) -> DataFrame:
    """Return the users each refresh would select, flagging those the event-time refresh misses."""
    after_watermarks = filter_after_watermarks(dimension, events)
    new_arrivals = union_events(events).filter(
        F.col(RECEIVED_AT) >= timestamp_literal(built_at)
    )
    users_by_reason = {
        "new_play": after_watermarks[PLAYS].select("user_id"),
        "new_challenge": after_watermarks[CHALLENGES].select("user_id"),
        "new_arrival": new_arrivals.select("user_id"),
    }
    return (
        union_with_label(users_by_reason, "reason")
        .filter(F.isnotnull("user_id"))
        .groupBy("user_id")
        .agg(
            *(
                F.bool_or(F.col("reason") == reason).alias(reason)
                for reason in users_by_reason
            )
        )
        .withColumn(
            "missed",
            F.col("new_arrival") & ~F.col("new_play") & ~F.col("new_challenge"),
        )
    )


def _write_run(
    table: StoredTable, events: Tables, new_events: Tables | None, progress: Progress
) -> None:
    """Write the next run: upsert the users in ``new_events``, or rebuild fully if it is None."""
    last_progress = table.progress
    progress = {**last_progress, **progress, "run": last_progress.get("run", 0) + 1}

    def recompute_users(history: Tables) -> DataFrame:
        return user_activity(history).withColumn(
            "written_by_run", F.lit(progress["run"])
        )

    if new_events is None:
        full_dimension = recompute_users(events)
        table.require_schema(full_dimension)
        table.replace(full_dimension, progress)
    else:
        with materialized(get_distinct_users(new_events)) as changed_users:
            histories = restrict_to_users(events, changed_users)
            # Materialize the changed users' plays because they are read several times.
            with materialized(histories[PLAYS].drop(RECEIVED_AT)) as plays:
                table.upsert(recompute_users({**histories, PLAYS: plays}), progress)
