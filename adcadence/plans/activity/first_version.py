"""The legacy activity dimension, kept so that historical results can be reproduced.

It emits one row for every login tied for a user's earliest timestamp. The attributed song,
challenge and time are independent minima, so together they may not correspond to an actual play.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import any_of, sum_or_zero
from adcadence.functions.ordering import min_row
from adcadence.functions.times import epoch_millis
from adcadence.operators.frames import skew_aware_join
from adcadence.operators.temporal import band_semi_join
from adcadence.plans.activity import dimension
from adcadence.plans.activity.attribution import (
    MATCH_COLUMNS,
    WINDOW_MS,
    find_candidate_pairs,
)
from adcadence.plans.activity.events import get_valid_openings, get_valid_plays
from adcadence.sources.schemas import CHALLENGES, LOGINS, PLAYS, Tables
from adcadence.sources.scratch import materialize

_COMPARED_COLUMNS = dict(
    zip(
        ("country_differs", "song_differs", "challenge_differs", "time_differs"),
        ("country", *dimension.ATTRIBUTION_COLUMNS),
    )
)


def first_login_with_ties(logins: DataFrame) -> DataFrame:
    """Return each user's earliest login, including ties."""
    login_times = logins.select(
        "user_id", "country", F.col("login_at").alias("first_login")
    )
    earliest = login_times.groupBy("user_id").agg(
        F.min("first_login").alias("first_login")
    )
    return skew_aware_join(
        login_times, earliest, ["user_id", "first_login"], "left_semi"
    )


def min_gap_pairs(plays: DataFrame, challenges: DataFrame) -> DataFrame:
    """Return the play-challenge pairs used by legacy attribution.

    A pair qualifies if its gap is 1 to 2000 ms and is the minimum, including negative gaps, among
    rows with the same two event IDs. That minimum is always the gap from the latest row for the
    challenge ID to the earliest row for the play ID.
    """

    def filter_earliest_per_id(df: DataFrame, time_expr: Column) -> DataFrame:
        keys = ["user_id", "event_id"]
        earliest = df.groupBy(*keys).agg(F.min(time_expr).alias("at"))
        return skew_aware_join(
            df.withColumn("at", time_expr), earliest, [*keys, "at"], "left_semi"
        )

    event_ms = epoch_millis("event_happened_at")
    pairs = find_candidate_pairs(
        filter_earliest_per_id(plays, event_ms),
        filter_earliest_per_id(challenges, -event_ms),
    )
    return pairs.filter(F.col("gap_ms") > 0).select(*MATCH_COLUMNS)


def min_attribution(plays: DataFrame, challenges: DataFrame) -> DataFrame:
    """Return each user's minimum song name, challenge name and play time over ``min_gap_pairs``.

    The minima are independent, so a semi join in each direction is sufficient and the pairs are
    never built.
    """
    deduped_plays = (
        get_valid_plays(plays)
        .filter(F.isnotnull("play_event_id"))
        .withColumn("at", epoch_millis("played_at"))
        .groupBy("user_id", "play_event_id")
        .agg(
            min_row("at", "song_name").alias("earliest"),
            F.min("played_at").alias("played_at"),
        )
        .select("user_id", "earliest.*", "played_at")
    )
    deduped_openings = (
        get_valid_openings(challenges)
        .filter(F.isnotnull("challenge_event_id"))
        .withColumn("age", -epoch_millis("opened_at"))
        .groupBy("user_id", "challenge_event_id")
        .agg(min_row("age", "challenge_name").alias("latest"))
        .select("user_id", (-F.col("latest.age")).alias("at"), "latest.challenge_name")
    )
    event_ms = F.col("at")
    song_column, challenge_column, time_column = dimension.ATTRIBUTION_COLUMNS
    # Few plays match an opening, and only those are needed for the reverse semi join.
    matched_plays = materialize(
        band_semi_join(
            deduped_plays,
            deduped_openings,
            ["user_id"],
            event_ms,
            event_ms,
            within=WINDOW_MS,
        )
    )
    play_minima = matched_plays.groupBy("user_id").agg(
        F.min("song_name").alias(song_column), F.min("played_at").alias(time_column)
    )
    challenge_minima = (
        band_semi_join(
            deduped_openings,
            matched_plays,
            ["user_id"],
            -event_ms,
            -event_ms,
            within=WINDOW_MS,
        )
        .groupBy("user_id")
        .agg(F.min("challenge_name").alias(challenge_column))
    )
    return play_minima.join(challenge_minima, "user_id").select(
        "user_id", song_column, challenge_column, time_column
    )


def user_activity(events: Tables) -> DataFrame:
    """Build the legacy dimension from the three event tables."""
    features = dimension.join_user_features(
        events[LOGINS].select("user_id").distinct(),
        dimension.first_and_last_play(events[PLAYS]),
        dimension.count_challenges(events[CHALLENGES]),
        min_attribution(events[PLAYS], events[CHALLENGES]),
    )
    return skew_aware_join(first_login_with_ties(events[LOGINS]), features, ["user_id"])


def compare_versions(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return users whose legacy rows are duplicated, missing or different from the current row."""
    legacy_counts = legacy.groupBy(
        "user_id", F.struct(*_COMPARED_COLUMNS.values()).alias("earlier")
    ).count()

    def build_mismatch_flag(flag: str) -> Column:
        is_equal = F.col(_COMPARED_COLUMNS[flag]).eqNullSafe(
            F.col("earlier")[_COMPARED_COLUMNS[flag]]
        )
        return F.bool_or(F.isnotnull("count") & ~is_equal).alias(flag)

    return (
        current.join(legacy_counts, "user_id", "left")
        .groupBy("user_id")
        .agg(
            sum_or_zero("count").alias("original_rows"),
            *map(build_mismatch_flag, _COMPARED_COLUMNS)
        )
        .filter((F.col("original_rows") != 1) | any_of(map(F.col, _COMPARED_COLUMNS)))
    )
