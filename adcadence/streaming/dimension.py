"""Incrementally update the activity dimension from a stream without rescanning user history.

Spark's state store tracks each user's first and last events and the IDs of counted challenges.
Attribution uses the stored matches, reading only the date partitions a batch can affect.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.functions.ordering import nulls_last_key
from adcadence.functions.times import day_of
from adcadence.operators.frames import (
    skew_aware_join,
    null_safe_semi_join,
    null_safe_anti_join,
    union_by_name,
)
from adcadence.plans.activity.attribution import earliest_per_user, deduplicate_plays
from adcadence.plans.activity.dimension import (
    COUNTED_INSTRUMENT,
    first_attributed_play,
    join_user_features,
)
from adcadence.sources.layout import TableLayout
from adcadence.sources.schemas import LOGINS, PLAYS
from adcadence.sources.scratch import materialized
from adcadence.sources.store import StoredTable
from adcadence.streaming.batches import MicroBatch
from adcadence.streaming.events import update_matches

DIMENSION_TABLE = "user_activity"

_USER_LAYOUT = TableLayout(key=("user_id",))
_AGGREGATIONS = {
    "login": F.min,
    "first_play": F.min,
    "last_play": F.max,
    "challenge_times": F.sum,
}


def stream_with_user_summaries(events: DataFrame) -> DataFrame:
    """Union timestamped plays and challenges with per-user summaries, for update output mode.

    Summary rows have a null ``source_table``. Users are aggregated even if they have no login.
    """
    events = events.filter(F.isnotnull("user_id"))
    source = F.col("source_table")
    play_order = ("event_at", "event_id", "song_name")
    openings = events.filter(F.col("instrument") == COUNTED_INSTRUMENT).select(
        "user_id", "event_id"
    )
    count_increment = F.isnotnull("event_id").cast("bigint")
    agg_inputs = [
        events.select(
            "user_id",
            F.when(source == LOGINS, nulls_last_key("event_at", "country")).alias(
                "login"
            ),
            F.when(source == PLAYS, nulls_last_key(*play_order)).alias("first_play"),
            F.when(source == PLAYS, F.struct(*play_order)).alias("last_play"),
        ),
        openings.dropDuplicates().select(
            "user_id", count_increment.alias("challenge_times")
        ),
    ]
    agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in _AGGREGATIONS.items())
    timestamped_events = events.filter((source != LOGINS) & F.isnotnull("event_at"))
    return union_by_name(
        [
            timestamped_events,
            union_by_name(agg_inputs).groupBy("user_id").agg(*agg_exprs),
        ]
    )


def update_dimension(batch: MicroBatch) -> None:
    """Upsert each user in a ``stream_with_user_summaries`` batch who has a recorded login."""
    summaries = batch.rows.filter(F.isnull("source_table"))
    user_features = summaries.filter(F.isnotnull("login")).select(
        "user_id",
        "login.country",
        F.col("login.event_at").alias("first_login"),
        F.col("first_play.song_name").alias("first_song_name"),
        F.col("first_play.event_at").alias("first_played_at"),
        F.col("last_play.event_at").alias("last_played_at"),
        F.col("last_play.song_name").alias("last_played_song_name"),
        "challenge_times",
    )
    matches = update_matches(batch, batch.rows.filter(F.isnotnull("source_table")))
    first_matches = batch.table("first_matches", _USER_LAYOUT)
    empty_df = earliest_per_user(matches.last_written()).limit(0)
    existing_df = (
        first_matches.read_keys(summaries.select("user_id"))
        if first_matches.exists
        else empty_df
    )
    with materialized(existing_df) as previous_df:
        batch.upsert(
            first_matches,
            earliest_per_user(
                deduplicate_plays(_get_first_match_candidates(matches, previous_df))
            ),
        )
        updated_df = first_matches.last_written()
        attributed_plays = union_by_name(
            [updated_df, null_safe_anti_join(previous_df, updated_df.select("user_id"))]
        )
        users = join_user_features(
            user_features, first_attributed_play(attributed_plays)
        )
        batch.upsert(batch.table(DIMENSION_TABLE, _USER_LAYOUT), users)


def _get_first_match_candidates(
    matches: StoredTable, previous_df: DataFrame
) -> DataFrame:
    """Return candidates for each user's first match, given the previous ones in ``previous_df``.

    A new match can supersede the previous one only if it is no later or has the same play ID. A
    user's stored matches are reread only in that case, and only from that time onward: any earlier
    match was already deduplicated in favor of a later play with the same ID.
    """
    previous_by_user = previous_df.select("user_id", F.struct("*").alias("held"))
    new_matches = skew_aware_join(matches.last_written(), previous_by_user, ["user_id"])
    conflicts = new_matches.filter(
        "played_at <= held.played_at OR play_event_id <=> held.play_event_id"
    )
    conflicts = conflicts.filter(F.isnotnull("held"))
    (start_date,) = conflicts.agg(
        day_of(F.min(F.least("played_at", "held.played_at")))
    ).first()
    stored_matches = null_safe_semi_join(
        matches.read_range(start_date or date.max), conflicts.select("user_id")
    )
    return union_by_name(
        [new_matches.filter(F.isnull("held")).drop("held"), stored_matches]
    )
