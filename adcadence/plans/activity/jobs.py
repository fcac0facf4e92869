"""Jobs that read the event tables in ``data_dir``. Any output tables are written to ``out_dir``."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from adcadence.plans.activity import (
    attribution,
    audits,
    cohorts,
    copies,
    dimension,
    first_version,
    history,
    refresh,
    usage,
)
from adcadence.plans.ads.reconciled import build_reconciled_metrics
from adcadence.plans.ads.staging import read_staged
from adcadence.sources.schemas import CHALLENGES, EVENT_TABLES, LOGINS, PLAYS, Tables
from adcadence.sources.store import Warehouse
from adcadence.sources.tables import read_event_days, read_table, read_tables

FIRST_BUILD_AT = datetime(2024, 6, 1)
ARRIVAL_CUTOFFS = (datetime(2024, 5, 1), datetime(2024, 6, 1))

_BY_ARRIVAL_TABLE = "user_activity_by_arrival"


def user_activity_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store each user's sign-up, first and last song, and challenge activity."""
    user_activity = dimension.user_activity(_read_events(spark, data_dir))
    return Warehouse(spark, out_dir).table("user_activity").replace(user_activity)


def user_activity_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy dimension, including tied logins and alphabetical attribution."""
    return first_version.user_activity(_read_events(spark, data_dir))


def user_activity_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose rows differ between the legacy and current dimensions."""
    events = _read_events(spark, data_dir)
    current = dimension.user_activity(events)
    legacy = first_version.user_activity(events)
    return first_version.compare_versions(current, legacy)


def user_activity_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_build_at: datetime = FIRST_BUILD_AT,
) -> DataFrame:
    """Refresh the stored dimension for users with events after its event-time watermarks.

    If the table does not exist, it is first built from rows received before ``first_build_at``.
    """
    table = Warehouse(spark, out_dir).table(
        "user_activity_by_event_time", refresh.DIMENSION_LAYOUT
    )
    events = _read_events(spark, data_dir)
    if not table.exists:
        refresh.refresh_by_event_time(
            table, refresh.filter_received_before(events, first_build_at)
        )
    refresh.refresh_by_event_time(table, events)
    return table.read()


def user_activity_refresh_by_arrival(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = ARRIVAL_CUTOFFS,
) -> DataFrame:
    """Refresh the stored dimension by arrival time: one batch per cutoff, then the remainder."""
    table = Warehouse(spark, out_dir).table(_BY_ARRIVAL_TABLE, refresh.DIMENSION_LAYOUT)
    events = _read_events(spark, data_dir)
    for cutoff in (*cutoffs, None):
        refresh.refresh_by_arrival(table, events, cutoff)
    return table.read()


def signup_cohort_funnel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[datetime] = ARRIVAL_CUTOFFS,
) -> DataFrame:
    """Incrementally refresh the dimension and its stored funnel by sign-up week and country."""
    warehouse = Warehouse(spark, out_dir)
    dimension_table = warehouse.table(_BY_ARRIVAL_TABLE, refresh.DIMENSION_LAYOUT)
    funnel_table = warehouse.table("signup_cohort_funnel", cohorts.FUNNEL_LAYOUT)
    events = _read_events(spark, data_dir)
    for cutoff in (*cutoffs, None):
        refresh.refresh_by_arrival(dimension_table, events, cutoff)
        cohorts.refresh_funnel(funnel_table, dimension_table)
    return funnel_table.read()


def changed_users(
    spark: SparkSession, data_dir: str, built_at: datetime = FIRST_BUILD_AT
) -> DataFrame:
    """Return users due for a refresh, flagging those an event-time refresh would miss."""
    events = _read_events(spark, data_dir)
    snapshot = dimension.user_activity(refresh.filter_received_before(events, built_at))
    return refresh.changed_users(snapshot, events, built_at)


def user_activity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the dimension for nulls, out-of-order events and missing active users."""
    events = _read_events(spark, data_dir)
    return audits.find_dimension_violations(dimension.user_activity(events), events)


def user_activity_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill month-end snapshots of each user's lifetime metrics."""
    return history.build_monthly_snapshots(_read_events(spark, data_dir))


def first_login(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sign-up time and country."""
    return dimension.first_login(read_table(spark, data_dir, LOGINS))


def first_login_with_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's earliest login, including ties."""
    return first_version.first_login_with_ties(read_table(spark, data_dir, LOGINS))


def first_and_last_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's first and last play, whether or not they have logged in."""
    return dimension.first_and_last_play(read_table(spark, data_dir, PLAYS))


def count_challenges(
    spark: SparkSession, data_dir: str, instrument: str = dimension.COUNTED_INSTRUMENT
) -> DataFrame:
    """Count each user's challenge openings for one instrument."""
    return dimension.count_challenges(
        read_table(spark, data_dir, CHALLENGES), instrument
    )


def first_attributed_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's first play attributed to a challenge."""
    return dimension.first_attributed_play(challenge_attribution(spark, data_dir))


def min_gap_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play-challenge pairs used by legacy attribution."""
    return first_version.min_gap_pairs(*_read_plays_and_challenges(spark, data_dir))


def min_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's attributed song, challenge and time using the legacy logic."""
    return first_version.min_attribution(*_read_plays_and_challenges(spark, data_dir))


def challenge_play_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every challenge that a user opened in the two seconds before a play."""
    return attribution.find_candidate_pairs(
        *_read_plays_and_challenges(spark, data_dir)
    )


def challenge_attribution(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Attribute each play in an optional date range to the challenge opened just before it."""
    lookback_start = first_day and first_day - timedelta(days=1)
    return attribution.attribute_plays(
        read_event_days(spark, data_dir, PLAYS, first_day, last_day),
        read_event_days(spark, data_dir, CHALLENGES, lookback_start, last_day),
    )


def challenge_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each challenge's conversion rate from opening to attributed play."""
    return attribution.compute_conversion(*_read_plays_and_challenges(spark, data_dir))


def play_challenge_gap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's play-challenge pairs by gap to show what the two-second window excludes."""
    return attribution.count_pairs_by_gap(*_read_plays_and_challenges(spark, data_dir))


def approx_challenge_to_play_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay from a challenge opening to the next play, per instrument."""
    return attribution.delay_to_next_play(*_read_plays_and_challenges(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly player retention for each sign-up cohort."""
    logins, plays = read_tables(spark, data_dir, [LOGINS, PLAYS]).values()
    return cohorts.compute_retention(logins, plays)


def top_songs_by_country(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top songs per sign-up country, ranked by number of distinct players."""
    plays = read_table(spark, data_dir, PLAYS)
    users = dimension.join_user_features(
        first_login(spark, data_dir), dimension.first_and_last_play(plays)
    )
    return cohorts.top_songs(users, plays, count)


def cost_per_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ad spend per sign-up and per new player, by week and country."""
    mart = build_reconciled_metrics(read_staged(spark, data_dir))
    return cohorts.cost_per_signup(
        mart, dimension.user_activity(_read_events(spark, data_dir))
    )


def event_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, late and early (clock-skewed) events per day."""
    return audits.audit_delivery(_read_events(spark, data_dir))


def event_tables_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write event tables partitioned by day and sorted by user and time; return a daily summary."""
    clustered_tables = copies.write_clustered(
        _read_events(spark, data_dir), Warehouse(spark, out_dir)
    )
    return copies.daily_summary(clustered_tables)


def user_event_sample(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all events for a deterministic sample of users to the ``sample`` data directory."""
    sample = copies.sample_users(_read_events(spark, data_dir), fraction, seed)
    return copies.count_rows_per_user(
        Warehouse(spark, out_dir).within("sample").replace_all(sample)
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and 28-day active users."""
    return usage.estimate_active_users(_read_events(spark, data_dir))


def approx_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    share: float = 0.002,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Find accounts and songs with an outsized share of plays in an optional date range."""
    return usage.find_heavy_hitters(
        read_event_days(spark, data_dir, PLAYS, first_day, last_day), share
    )


def song_flow_rank(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Rank songs by PageRank over song-to-song transitions in an optional date range."""
    return usage.song_flow_rank(
        read_event_days(spark, data_dir, PLAYS, first_day, last_day)
    )


def _read_events(spark: SparkSession, data_dir: str) -> Tables:
    return read_tables(spark, data_dir, EVENT_TABLES)


def _read_plays_and_challenges(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, PLAYS), read_table(spark, data_dir, CHALLENGES)
