"""Cohort analysis by sign-up week and country."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import all_not_null, sum_or_zero
from adcadence.functions.names import normalize_country_code
from adcadence.functions.rates import ratio
from adcadence.functions.times import day_of, week_start
from adcadence.operators.frames import skew_aware_join, union_by_name, top_n_per_group
from adcadence.plans.activity.events import get_valid_plays
from adcadence.sources.layout import TableLayout
from adcadence.sources.scratch import materialized
from adcadence.sources.store import StoredTable

COHORT_KEY = ("cohort_week", "country")
FUNNEL_LAYOUT = TableLayout(key=COHORT_KEY)


def build_funnel(dimension: DataFrame) -> DataFrame:
    """Count how many users in each cohort go on to play songs and take challenges."""
    time_to_play = F.col("first_played_at") - F.col("first_login")
    on_first_day = (time_to_play >= F.lit(timedelta(0))) & (
        time_to_play < F.lit(timedelta(days=1))
    )
    return dimension.groupBy(
        week_start("first_login").alias("cohort_week"), "country"
    ).agg(
        F.count("*").alias("users"),
        F.count("first_played_at").alias("players"),
        F.count_if(on_first_day).alias("played_first_day"),
        F.count_if(F.col("challenge_times") > 0).alias("guitar_challengers"),
        F.count("first_song_played_after_challenge_at").alias("challenge_players"),
        sum_or_zero("challenge_times").alias("guitar_challenges"),
    )


def refresh_funnel(table: StoredTable, dimension: StoredTable) -> None:
    """Incrementally update the stored funnel from changes to the dimension.

    Users rewritten since the last refresh are subtracted from their old cohorts and added to their
    new ones. Only affected cohorts are upserted, and cohorts left with no users are deleted.
    """
    last_progress = table.progress
    progress = {"version": dimension.version, "run": dimension.progress["run"]}
    if not last_progress:
        table.replace(build_funnel(dimension.read()), progress)
        return
    if progress["run"] == last_progress["run"]:
        return
    new_rows = dimension.read().filter(F.col("written_by_run") > last_progress["run"])
    old_rows = dimension.read(last_progress["version"]).join(
        new_rows, "user_id", "left_semi"
    )
    stored_funnel = table.read()
    count_columns = [name for name in stored_funnel.columns if name not in COHORT_KEY]
    deltas = union_by_name(
        [
            build_funnel(new_rows),
            build_funnel(old_rows).withColumns({c: -F.col(c) for c in count_columns}),
        ]
    )
    updated = (
        union_by_name([stored_funnel, deltas.withColumn("touched", F.lit(True))])
        .groupBy(*COHORT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.bool_or("touched").alias("touched")
        )
        .filter("touched")
        .drop("touched")
    )
    with materialized(updated) as cohorts:
        is_empty = F.col("users") == 0
        table.upsert(
            cohorts.filter(~is_empty), progress, remove=cohorts.filter(is_empty)
        )


def compute_retention(logins: DataFrame, plays: DataFrame) -> DataFrame:
    """Compute weekly retention per sign-up cohort, counting users who play a song as active."""
    user_cohorts = (
        logins.filter(all_not_null("user_id", "login_at"))
        .groupBy("user_id")
        .agg(week_start(F.min("login_at")).alias("cohort_week"))
    )
    active_weeks = get_valid_plays(plays).select(
        "user_id", week_start("played_at").alias("week")
    )
    active_counts = (
        active_weeks.distinct()
        .join(user_cohorts, "user_id")
        .withColumn("week_number", (F.datediff("week", "cohort_week") / 7).cast("int"))
        .filter(F.col("week_number") >= 0)
        .groupBy("cohort_week", "week_number")
        .agg(F.count("*").alias("active_users"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    return active_counts.join(cohort_sizes, "cohort_week").withColumn(
        "retention_pct", ratio("active_users", "cohort_size", 100)
    )


def top_songs(dimension: DataFrame, plays: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top songs per sign-up country, ranked by number of distinct players."""
    user_song_counts = (
        plays.filter(all_not_null("user_id", "song_name"))
        .select("user_id", "event_id", "song_name", "event_happened_at")
        .distinct()
        .groupBy("user_id", "song_name")
        .count()
    )
    users = dimension.select("user_id", "country", "first_song_name")
    song_stats = (
        skew_aware_join(user_song_counts, users, ["user_id"], "inner")
        .groupBy("country", "song_name")
        .agg(
            F.count("*").alias("players"),
            F.sum("count").alias("plays"),
            F.count_if(F.col("song_name") == F.col("first_song_name")).alias(
                "first_song_users"
            ),
        )
    )
    sort_order = [F.desc("players"), F.desc("plays"), F.asc("song_name")]
    return top_n_per_group(
        song_stats, ["country"], sort_order, top_n, "song_rank"
    ).select(
        "country", "song_rank", "song_name", "players", "plays", "first_song_users"
    )


def cost_per_signup(mart: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute ad spend per sign-up and per new player, by week and country."""
    signups = (
        dimension.filter(F.isnotnull("first_login"))
        .select(
            "user_id", "first_played_at", day_of("first_login").alias("date"), "country"
        )
        .withColumnRenamed("country", "country_code")
    )
    return (
        union_by_name([mart, signups])
        .groupBy(
            week_start("date").alias("week_start"),
            normalize_country_code("country_code").alias("country_code"),
        )
        .agg(
            sum_or_zero("spend").alias("total_spend"),
            sum_or_zero("clicks").alias("total_clicks"),
            F.count("user_id").alias("signups"),
            F.count("first_played_at").alias("players"),
        )
        .withColumns(
            {
                "cost_per_signup": ratio("total_spend", "signups"),
                "cost_per_player": ratio("total_spend", "players"),
            }
        )
    )
