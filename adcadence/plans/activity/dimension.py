"""The activity dimension: one row of lifetime metrics for every user who has logged in.

Each metric is partially aggregated before the shuffle, so a high-volume shared account does not
cause task skew, and the per-user results join without another shuffle.
"""

from functools import reduce

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from adcadence.functions.ordering import max_row, min_row
from adcadence.plans.activity.attribution import attribute_plays, earliest_per_user
from adcadence.sources.schemas import CHALLENGES, LOGINS, PLAYS, Tables

COUNTED_INSTRUMENT = "guitar"
ATTRIBUTION_COLUMNS = (
    "first_challenge_song",
    "first_challenge",
    "first_song_played_after_challenge_at",
)

LOGIN_ORDER = ("login_at", "country")
PLAY_ORDER = ("event_happened_at", "event_id", "song_name")


def first_login(logins: DataFrame) -> DataFrame:
    """Return the country and timestamp of each user's earliest login (their sign-up)."""
    return (
        _group_by_user(logins)
        .agg(min_row(*LOGIN_ORDER).alias("first"))
        .select(
            "user_id", "first.country", F.col("first.login_at").alias("first_login")
        )
    )


def first_and_last_play(plays: DataFrame) -> DataFrame:
    """Return each user's first and last play, computed in a single pass."""
    return (
        _group_by_user(plays)
        .agg(min_row(*PLAY_ORDER).alias("first"), max_row(*PLAY_ORDER).alias("last"))
        .select(
            "user_id",
            F.col("first.song_name").alias("first_song_name"),
            F.col("first.event_happened_at").alias("first_played_at"),
            F.col("last.event_happened_at").alias("last_played_at"),
            F.col("last.song_name").alias("last_played_song_name"),
        )
    )


def count_challenges(
    challenges: DataFrame, instrument: str = COUNTED_INSTRUMENT
) -> DataFrame:
    """Count each user's distinct challenge openings for one instrument."""
    instrument_challenges = challenges.filter(F.col("instrument") == instrument)
    return _group_by_user(instrument_challenges).agg(
        F.count_distinct("event_id").alias("challenge_times")
    )


def first_attributed_play(attributed_plays: DataFrame) -> DataFrame:
    """Return the song, challenge and time of each user's earliest play from ``attribute_plays``."""
    first_plays = earliest_per_user(attributed_plays)
    return first_plays.select(
        "user_id", "song_name", "challenge_name", "played_at"
    ).toDF("user_id", *ATTRIBUTION_COLUMNS)


def join_user_features(users: DataFrame, *features: DataFrame) -> DataFrame:
    """Left join features (at most one row per user) to ``users``, leaving missing values null."""
    return reduce(
        lambda acc, feature: acc.join(feature, "user_id", "left"), features, users
    )


def user_activity(events: Tables) -> DataFrame:
    """Build the dimension from the three event tables."""
    return join_user_features(
        first_login(events[LOGINS]),
        first_and_last_play(events[PLAYS]),
        count_challenges(events[CHALLENGES]),
        first_attributed_play(attribute_plays(events[PLAYS], events[CHALLENGES])),
    )


def _group_by_user(df: DataFrame) -> GroupedData:
    return df.filter(F.isnotnull("user_id")).groupBy("user_id")
