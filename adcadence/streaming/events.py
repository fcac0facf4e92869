"""Process app event streams. Except for ``log_plays``, batches use the ``union_events`` schema."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adcadence.functions.times import MICROSECOND, day_of, hour_start, time_bucket
from adcadence.operators.frames import skew_aware_join, union_by_name
from adcadence.plans.activity.attribution import (
    JOIN_TOLERANCE_MICROS,
    match_closest_openings,
)
from adcadence.plans.activity.events import OPENING_COLUMNS, PLAY_COLUMNS
from adcadence.plans.activity.usage import SESSION_GAP
from adcadence.sources.layout import TableLayout
from adcadence.sources.schemas import CHALLENGES, PLAYS, RECEIVED_AT
from adcadence.sources.store import StoredTable
from adcadence.streaming.batches import MicroBatch, get_affected_days

PLAY_LOG_TABLE = "plays"
MATCHES_TABLE = "attributed_plays"
HOURLY_TABLE = "hourly_activity"
SESSIONS_TABLE = "practice_sessions"
EXCLUDED_EVENTS_TABLE = "left_out"

# An event is live if its arrival time is within this interval of its event time, either way.
ALLOWED_LAG = timedelta(hours=24)

_MATCH_BUCKET_SIZE = timedelta(minutes=1)
_SESSION_KEY = ("user_id", "session_start", "session_end")


def log_plays(batch: MicroBatch) -> None:
    """Append new plays to the log, dropping duplicates however far apart they arrive."""
    play_log = batch.table(PLAY_LOG_TABLE, TableLayout(dated_by="event_happened_at"))
    batch.append_unseen(play_log, batch.rows.drop(RECEIVED_AT))


def attribute_live_plays(batch: MicroBatch) -> None:
    """Match each live play to the closest live challenge opened just before it."""
    update_matches(batch, _route_live_events(batch, need_user=True))


def update_matches(batch: MicroBatch, events: DataFrame) -> StoredTable:
    """Log timestamped plays and challenges, and recompute matches in the affected minute buckets.

    A new challenge can only improve a match, so stored rows never need to be deleted.
    """
    event_log = _get_event_log_table(batch)
    columns = (
        "source_table",
        "user_id",
        "event_id",
        "song_name",
        "challenge_name",
        "event_at",
    )
    new_events = batch.append_unseen(event_log, events.select(*columns))

    event_bucket = time_bucket("event_at", _MATCH_BUCKET_SIZE)
    end_bucket = time_bucket(
        F.col("event_at") + F.lit(JOIN_TOLERANCE_MICROS * MICROSECOND),
        _MATCH_BUCKET_SIZE,
    )
    candidates = event_log.read_days(
        get_affected_days(new_events, "event_at", 2 * _MATCH_BUCKET_SIZE)
    ).withColumn("slot", event_bucket)

    def get_affected_events(
        source_table: str, name_col: str, start_bucket: Column
    ) -> DataFrame:
        buckets = F.explode(F.sequence(start_bucket, end_bucket)).alias("slot")
        source_events = candidates.filter(F.col("source_table") == source_table)
        affected_events = batch.affected(
            source_events, new_events.select("user_id", buckets)
        )
        return affected_events.select("user_id", "event_id", name_col, "event_at")

    plays = get_affected_events(PLAYS, "song_name", event_bucket).toDF(*PLAY_COLUMNS)
    openings = get_affected_events(CHALLENGES, "challenge_name", event_bucket - 1).toDF(
        *OPENING_COLUMNS
    )
    matches = batch.table(
        MATCHES_TABLE, TableLayout(key=PLAY_COLUMNS, dated_by="played_at")
    )
    batch.upsert(matches, match_closest_openings(plays, openings))
    return matches


def update_hourly_counts(batch: MicroBatch) -> None:
    """Recompute event and distinct user counts for each hour that has new events."""
    event_log = _get_event_log_table(batch)
    new_events = batch.append_unseen(
        event_log, _route_live_events(batch, need_user=False).drop(RECEIVED_AT)
    )
    hour = hour_start("event_at").alias("hour_start")
    logged_events = event_log.read_days(
        get_affected_days(new_events, "event_at")
    ).select("source_table", hour, "user_id")
    counts = (
        batch.affected(logged_events, new_events.select("source_table", hour))
        .groupBy("source_table", "hour_start")
        .agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))
    )
    batch.upsert(
        batch.table(HOURLY_TABLE, TableLayout(key=("source_table", "hour_start"))),
        counts,
    )


def update_sessions(batch: MicroBatch) -> None:
    """Add new events to the stored sessions, merging sessions when a late event closes the gap."""
    dedup_cols = ("source_table", "user_id", "event_id", "event_at")
    events = _route_live_events(batch, need_user=True).select(*dedup_cols)
    new_events = batch.append_unseen(_get_event_log_table(batch), events)
    table = batch.table(
        SESSIONS_TABLE, TableLayout(key=_SESSION_KEY, dated_by="session_end")
    )
    partial_sessions = build_partial_sessions(new_events)
    adjacent_sessions = (
        _read_adjacent_sessions(table, new_events)
        if table.exists
        else partial_sessions.limit(0)
    )
    batch.upsert(
        table,
        merge_partial_sessions(union_by_name([partial_sessions, adjacent_sessions])),
        remove=adjacent_sessions,
    )


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events into partial sessions by user and time bucket.

    Buckets are ``SESSION_GAP`` wide, so a bucket never contains events from two sessions.
    """
    return (
        events.groupBy("user_id", time_bucket("event_at", SESSION_GAP).alias("slot"))
        .agg(
            F.min("event_at").alias("session_start"),
            F.max("event_at").alias("session_end"),
            F.count_if(F.col("source_table") == PLAYS).alias("plays"),
            F.count_if(F.col("source_table") == CHALLENGES).alias("challenges"),
        )
        .drop("slot")
    )


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most ``SESSION_GAP`` apart.

    The input is pre-aggregated, so even a high-volume user adds only a few rows per hour to the
    window partition.
    """
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") - previous_end > F.lit(SESSION_GAP)
    return (
        partial_sessions.withColumn("after_pause", is_new_session)
        .withColumn("session", F.count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("plays").alias("plays"),
            F.sum("challenges").alias("challenges"),
        )
        .drop("session")
    )


def _read_adjacent_sessions(table: StoredTable, events: DataFrame) -> DataFrame:
    """Read stored sessions within ``SESSION_GAP`` of the time range of each user's new events."""
    lower_bound = F.min("event_at") - F.lit(SESSION_GAP)
    upper_bound = F.max("event_at") + F.lit(SESSION_GAP)
    (start_date,) = events.agg(day_of(lower_bound)).first()
    user_bounds = events.groupBy("user_id").agg(
        lower_bound.alias("earliest"), upper_bound.alias("latest")
    )
    return (
        skew_aware_join(
            table.read_range(start_date or date.max), user_bounds, ["user_id"], "inner"
        )
        .filter("session_end >= earliest AND session_start <= latest")
        .drop("earliest", "latest")
    )


def _get_event_log_table(batch: MicroBatch) -> StoredTable:
    return batch.table("event_log", TableLayout(dated_by="event_at"))


def _route_live_events(batch: MicroBatch, need_user: bool) -> DataFrame:
    """Return the batch's live events and quarantine the rest with an exclusion reason."""
    lag = F.col(RECEIVED_AT) - F.col("event_at")
    reason = (
        F.when(F.isnull("event_at"), "untimed")
        .when(F.isnull("user_id") & F.lit(need_user), "anonymous")
        .when(lag > F.lit(ALLOWED_LAG), "late")
        .when(lag < F.lit(-ALLOWED_LAG), "early")
    )
    excluded_events = batch.rows.withColumn("reason", reason).filter(reason.isNotNull())
    batch.append(batch.table(EXCLUDED_EVENTS_TABLE), excluded_events)
    return batch.rows.filter(reason.isNull())
