"""App usage metrics: active users, heavy hitters and song-to-song transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import sum_or_zero
from adcadence.functions.ordering import nulls_last_key
from adcadence.functions.times import day_of
from adcadence.operators.frames import union_by_name, union_with_label
from adcadence.operators.graphs import page_rank
from adcadence.operators.running import with_preceding_aggregates
from adcadence.operators.sketches import find_frequent_values, rolling_approx_distinct
from adcadence.plans.activity.events import get_valid_events, get_valid_plays
from adcadence.sources.schemas import Tables
from adcadence.sources.scratch import materialize

# Maximum gap between consecutive plays in the same session.
SESSION_GAP = timedelta(minutes=30)


def estimate_active_users(events: Tables) -> DataFrame:
    """Estimate rolling 1-day, 7-day and 28-day active users for each day that has any."""
    user_activity = get_valid_events(events).select(
        day_of("event_at").alias("day"), "user_id"
    )
    window_days = {"users_1d": 1, "users_7d": 7, "users_28d": 28}
    return rolling_approx_distinct(user_activity, "day", "user_id", window_days)


def find_heavy_hitters(plays: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the users and songs that account for at least ``min_share`` of all plays."""
    columns = {"user": "user_id", "song": "song_name"}
    frequent = {
        kind: find_frequent_values(plays, column, min_share)
        for kind, column in columns.items()
    }
    return union_with_label(frequent, "kind").select(
        "kind", *columns.values(), F.col("estimate").alias("estimated_plays")
    )


def count_song_transitions(plays: DataFrame) -> DataFrame:
    """Count transitions from each ``source`` song to the next ``target`` song as ``weight``.

    The source is null for plays that start a session or repeat the previous song.
    """
    sort_key = nulls_last_key("played_at", "play_event_id", "song_name")
    song_plays = get_valid_plays(plays).filter(F.isnotnull("song_name"))
    keyed_plays = song_plays.select(
        "user_id", sort_key.alias("this"), sort_key.alias("play")
    )
    play_pairs = with_preceding_aggregates(
        keyed_plays, ["user_id"], "this", {"play": F.max}
    )
    current = F.col("this")
    previous = F.col("play_before")
    gap = current["played_at"] - previous["played_at"]
    is_transition = (current["song_name"] != previous["song_name"]) & (
        gap <= F.lit(SESSION_GAP)
    )
    return play_pairs.groupBy(
        F.when(is_transition, previous["song_name"]).alias("source"),
        current["song_name"].alias("target"),
    ).agg(F.count("*").alias("weight"))


def song_flow_rank(plays: DataFrame) -> DataFrame:
    """Compute each song's PageRank over the song transition graph."""
    transitions = materialize(count_song_transitions(plays))
    edges = transitions.filter(F.isnotnull("source"))
    incoming_weight = F.when(F.isnotnull("source"), F.col("weight"))
    endpoints = [
        transitions.select(
            F.col("target").alias("node"), incoming_weight.alias("moves_in")
        ),
        edges.select(F.col("source").alias("node"), F.col("weight").alias("moves_out")),
    ]
    nodes = (
        union_by_name(endpoints)
        .groupBy("node")
        .agg(
            sum_or_zero("moves_in").alias("moves_in"),
            sum_or_zero("moves_out").alias("moves_out"),
        )
    )
    return nodes.join(page_rank(nodes, edges), "node").withColumnRenamed(
        "node", "song_name"
    )
