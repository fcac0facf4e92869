"""Stored copies of the event tables: clustered for fast reads, or sampled for experiments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.functions.times import day_of
from adcadence.plans.activity.events import union_events
from adcadence.sources.concurrency import for_each_table
from adcadence.sources.layout import TableLayout
from adcadence.sources.schemas import CHALLENGES, EVENT_TIME, LOGINS, PLAYS, Tables
from adcadence.sources.store import Warehouse

_SAMPLE_BUCKETS = 1_000_000


def write_clustered(events: Tables, warehouse: Warehouse) -> Tables:
    """Write each table partitioned by event date and sorted by user and time; return the copies.

    Date filters benefit from partition pruning, and each user's rows span few row groups.
    """

    def write_table(name: str, df: DataFrame) -> DataFrame:
        time_column = EVENT_TIME[name]
        layout = TableLayout(
            dated_by=time_column, period="day", sort_by=("user_id", time_column)
        )
        return warehouse.table(name, layout).replace(df)

    return for_each_table(events, write_table)


def daily_summary(events: Tables) -> DataFrame:
    """Return the row count, distinct users and time range per table and event date."""
    return (
        union_events(events)
        .groupBy("source_table", day_of("event_at").alias("event_day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("user_id").alias("users"),
            F.min("event_at").alias("first_at"),
            F.max("event_at").alias("last_at"),
        )
    )


def sample_users(events: Tables, fraction: float, seed: int) -> Tables:
    """Sample a fraction of users, keeping all of their events.

    Sampling hashes the seed and user ID, so it is consistent across tables without a join.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "user_id"), F.lit(_SAMPLE_BUCKETS))
    is_sampled = F.isnotnull("user_id") & (bucket < fraction * _SAMPLE_BUCKETS)
    return {name: df.filter(is_sampled) for name, df in events.items()}


def count_rows_per_user(events: Tables) -> DataFrame:
    """Count each user's login, play and challenge rows."""
    source_tables = {"logins": LOGINS, "plays": PLAYS, "challenges": CHALLENGES}
    counts = (
        F.count_if(F.col("source_table") == source_tables[name]).alias(name)
        for name in source_tables
    )
    return union_events(events).groupBy("user_id").agg(*counts)
