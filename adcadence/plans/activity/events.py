"""Normalized views of the three event tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import all_not_null
from adcadence.operators.frames import skew_aware_join, union_by_name, union_with_label
from adcadence.sources.schemas import EVENT_TIME, Tables

PLAY_COLUMNS = ("user_id", "play_event_id", "song_name", "played_at")
OPENING_COLUMNS = ("user_id", "challenge_event_id", "challenge_name", "opened_at")


def union_events(events: Tables) -> DataFrame:
    """Union event tables, with the table name in ``source_table`` and the time in ``event_at``."""
    normalized = {
        name: events[name].withColumnRenamed(EVENT_TIME[name], "event_at")
        for name in events
    }
    return union_with_label(normalized, "source_table")


def get_valid_events(events: Tables) -> DataFrame:
    """Union event tables, keeping rows with a non-null user ID and timestamp."""
    return union_events(events).filter(all_not_null("user_id", "event_at"))


def get_valid_plays(plays: DataFrame) -> DataFrame:
    """Return plays with a non-null user ID and timestamp.

    Columns are renamed to avoid collisions when joining with challenge openings.
    """
    return (
        _filter_valid_events(plays)
        .select("user_id", "event_id", "song_name", "event_happened_at")
        .toDF(*PLAY_COLUMNS)
    )


def get_valid_openings(challenges: DataFrame) -> DataFrame:
    """Return challenge openings with a non-null user ID and timestamp."""
    columns = ("user_id", "event_id", "challenge_name", "event_happened_at")
    return _filter_valid_events(challenges).select(*columns).toDF(*OPENING_COLUMNS)


def get_distinct_users(events: Tables) -> DataFrame:
    """Return the distinct non-null user IDs across the given tables."""
    users = union_by_name(df.select("user_id") for df in events.values())
    return users.filter(F.isnotnull("user_id")).distinct()


def restrict_to_users(events: Tables, users: DataFrame) -> Tables:
    """Filter each event table to the given users, which must be distinct."""
    return {
        name: skew_aware_join(df, users, ["user_id"], "left_semi")
        for name, df in events.items()
    }


def _filter_valid_events(df: DataFrame) -> DataFrame:
    return df.filter(all_not_null("user_id", "event_happened_at"))
