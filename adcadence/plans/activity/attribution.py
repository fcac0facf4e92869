"""Attribution of song plays to challenges.

Play events do not reference a challenge, so each play is attributed to the user's most recent
challenge opening within the preceding two seconds. Gaps use timestamps floored to milliseconds.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import all_not_null, floor_div, sum_or_zero
from adcadence.functions.ordering import min_row
from adcadence.functions.times import epoch_micros, epoch_millis
from adcadence.operators.frames import union_by_name
from adcadence.operators.running import with_preceding_aggregates
from adcadence.operators.sketches import aggregate_with_percentiles
from adcadence.operators.temporal import asof_join, band_join, band_semi_join
from adcadence.plans.activity.events import (
    OPENING_COLUMNS,
    PLAY_COLUMNS,
    get_valid_openings,
    get_valid_plays,
)
from adcadence.sources.scratch import materialize

WINDOW_MS = 2_000
MATCH_COLUMNS = (*PLAY_COLUMNS, *OPENING_COLUMNS[1:], "gap_ms")

# Flooring both timestamps admits pairs that are up to 999 microseconds further apart.
JOIN_TOLERANCE_MICROS = WINDOW_MS * 1_000 + 999
MINUTE_MICROS = 60_000_000
_HOUR_MS = 3_600_000

# Maps each gap bucket to its exclusive lower bound in milliseconds.
_GAP_BUCKETS = {
    "pairs_2s": 0,
    "pairs_10s": 2_000,
    "pairs_60s": 10_000,
    "pairs_older": 60_000,
}


def gap_ms() -> Column:
    """Return the milliseconds from ``opened_at`` to ``played_at``."""
    return epoch_millis("played_at") - epoch_millis("opened_at")


def find_candidate_pairs(plays: DataFrame, challenges: DataFrame) -> DataFrame:
    """Join each play to every challenge opening by the same user in the preceding two seconds."""
    played_us = epoch_micros("played_at")
    opened_us = epoch_micros("opened_at")
    join_inputs = get_valid_plays(plays), get_valid_openings(challenges)
    pairs = band_join(
        *join_inputs, ["user_id"], played_us, opened_us, within=JOIN_TOLERANCE_MICROS
    )
    return _filter_within_window(pairs).withColumn(
        "within_exact_2s", played_us - opened_us <= WINDOW_MS * 1_000
    )


def match_closest_openings(plays: DataFrame, openings: DataFrame) -> DataFrame:
    """As-of join each play to the closest preceding opening within the attribution window.

    Expects the outputs of ``get_valid_plays`` and ``get_valid_openings``.
    """
    played_us = epoch_micros("played_at")
    opened_us = epoch_micros("opened_at")
    matches = asof_join(
        plays,
        openings,
        ["user_id"],
        played_us,
        opened_us,
        slot=MINUTE_MICROS,
        within=JOIN_TOLERANCE_MICROS,
    )
    return _filter_within_window(matches)


def deduplicate_plays(matches: DataFrame) -> DataFrame:
    """Deduplicate matches by user and play event ID, keeping the most recent opening."""
    value_columns = ("played_at", "song_name", *OPENING_COLUMNS[1:], "gap_ms")
    return (
        matches.withColumn("staleness", -epoch_micros("opened_at"))
        .groupBy("user_id", "play_event_id")
        .agg(min_row("staleness", *value_columns).alias("best"))
        .select("user_id", "play_event_id", "best.*")
        .select(*MATCH_COLUMNS)
    )


def attribute_plays(plays: DataFrame, challenges: DataFrame) -> DataFrame:
    """Return one row per attributed play, with its challenge.

    Most plays have no opening in the attribution window, so candidates are prefiltered with a semi
    join and materialized before being sorted and matched.
    """
    played_us = epoch_micros("played_at")
    opened_us = epoch_micros("opened_at")
    plays = get_valid_plays(plays)
    openings = get_valid_openings(challenges)
    candidates = band_semi_join(
        plays, openings, ["user_id"], played_us, opened_us, within=JOIN_TOLERANCE_MICROS
    )
    return deduplicate_plays(match_closest_openings(materialize(candidates), openings))


def earliest_per_user(attributed_plays: DataFrame) -> DataFrame:
    """Return each user's earliest play and its challenge from the output of ``attribute_plays``."""
    earliest = min_row("played_at", "play_event_id", "song_name", "challenge_name")
    return (
        attributed_plays.groupBy("user_id")
        .agg(earliest.alias("first"))
        .select("user_id", "first.*")
    )


def count_pairs_by_gap(plays: DataFrame, challenges: DataFrame) -> DataFrame:
    """Count each player's play-challenge pairs per gap bucket without a pairwise join.

    Each challenge is exploded into one row per bucket, with its timestamp offset by the bucket's
    lower bound. A running count then gives, for each play, the challenges older than that bound.
    """
    play_events = get_valid_plays(plays).select(
        "user_id", epoch_millis("played_at").alias("at"), F.lit(1).alias("plays")
    )
    opened_ms = F.col("opened_ms")
    delay = F.col("delay")
    shifted_openings = (
        get_valid_openings(challenges)
        .withColumn("opened_ms", epoch_millis("opened_at"))
        .withColumn("delay", F.explode(F.lit(list(_GAP_BUCKETS.values()))))
        .select(
            "user_id",
            (opened_ms + delay).alias("at"),
            F.when(delay == 0, opened_ms).alias("opened"),
            *(
                F.when(delay == bound, 1).alias(name)
                for name, bound in _GAP_BUCKETS.items()
            ),
        )
    )
    agg_funcs = {"plays": F.sum, "opened": F.max, **dict.fromkeys(_GAP_BUCKETS, F.sum)}
    hour = floor_div("at", _HOUR_MS)
    timeline = with_preceding_aggregates(
        union_by_name([play_events, shifted_openings]),
        ["user_id"],
        "at",
        agg_funcs,
        hour,
    )

    play_count = F.sum("plays")
    challenge_count = sum_or_zero("pairs_2s")
    counts_above_bound = [
        sum_or_zero(F.col("plays") * F.col(f"{name}_before")) for name in _GAP_BUCKETS
    ]
    boundary_counts = pairwise(
        [play_count * challenge_count, *counts_above_bound, F.lit(0)]
    )
    buckets = zip(("pairs_not_before", *_GAP_BUCKETS), boundary_counts)
    nearest_gap = F.min(
        F.when(F.col("plays") > 0, F.col("at") - F.col("opened_before"))
    )
    return (
        timeline.groupBy("user_id")
        .agg(
            play_count.alias("plays"),
            challenge_count.alias("challenges"),
            *(
                (above_lower - above_upper).alias(name)
                for name, (above_lower, above_upper) in buckets
            ),
            nearest_gap.alias("nearest_gap_ms"),
        )
        .filter(F.col("plays") > 0)
    )


def delay_to_next_play(plays: DataFrame, challenges: DataFrame) -> DataFrame:
    """Estimate per-instrument percentiles of the delay from an opening to the user's next play."""
    openings = (
        challenges.select("user_id", "event_id", "instrument", "event_happened_at")
        .withColumnRenamed("event_happened_at", "opened_at")
        .filter(all_not_null("user_id", "opened_at"))
        .distinct()
    )
    played_us = epoch_micros("played_at")
    opened_us = epoch_micros("opened_at")
    play_times = get_valid_plays(plays).select("user_id", "played_at")
    with_next_play = asof_join(
        openings,
        play_times,
        ["user_id"],
        -opened_us,
        -played_us,
        slot=10 * MINUTE_MICROS,
        how="left",
    )
    return aggregate_with_percentiles(
        with_next_play.withColumn("delay_ms", (played_us - opened_us) / 1_000).groupBy(
            "instrument"
        ),
        "delay_ms",
        {
            "delay_p25_ms": 0.25,
            "delay_p50_ms": 0.5,
            "delay_p75_ms": 0.75,
            "delay_p95_ms": 0.95,
        },
        F.count("*").alias("opens"),
        F.count("delay_ms").alias("followed_opens"),
    )


def compute_conversion(plays: DataFrame, challenges: DataFrame) -> DataFrame:
    """Compute each challenge's conversion rate from opening to attributed play."""
    matches = attribute_plays(plays, challenges).select(*OPENING_COLUMNS, "gap_ms")
    openings = (
        union_by_name([get_valid_openings(challenges), matches])
        .groupBy(*OPENING_COLUMNS)
        .agg(F.count("gap_ms").alias("plays"), F.sum("gap_ms").alias("gaps"))
    )
    converted_count = F.count_if(F.col("plays") > 0)
    return openings.groupBy("challenge_name").agg(
        F.count("*").alias("opens"),
        F.count_distinct("user_id").alias("users"),
        F.sum("plays").alias("attributed_plays"),
        converted_count.alias("converted_opens"),
        (converted_count * 100 / F.count("*")).alias("conversion_pct"),
        F.try_divide(F.sum("gaps"), F.sum("plays")).alias("mean_gap_ms"),
    )


def _filter_within_window(pairs: DataFrame) -> DataFrame:
    return (
        pairs.withColumn("gap_ms", gap_ms())
        .filter(F.col("gap_ms") <= WINDOW_MS)
        .select(*MATCH_COLUMNS)
    )
