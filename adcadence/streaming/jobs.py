"""Entry points for streaming jobs that read from a data directory.

Each job writes its tables and checkpoint to ``<out_dir>/<job name>`` and returns its result once it
has caught up. Rerunning with the same ``out_dir`` resumes from the checkpoint.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adcadence.plans.activity.events import union_events
from adcadence.plans.ads.staging import read_staged, stage_feeds
from adcadence.plans.ads.versions import union_reports
from adcadence.sources.deliveries import has_file_table
from adcadence.sources.schemas import (
    AD_REPORTS,
    CAMPAIGN_UPDATES,
    CHALLENGES,
    COUNTRY_REPORT,
    EVENT_TABLES,
    FEED_FILES,
    GEO_DICTIONARY,
    NETWORK2_REPORT,
    PLAYS,
)
from adcadence.sources.store import Warehouse
from adcadence.streaming import dimension, events, feeds, reports
from adcadence.streaming.batches import Pace, run_batches, run_repeatedly, stream_tables


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Load each distinct valid feed file exactly once as it lands, and return ingestion counts."""
    warehouse = Warehouse(spark, out_dir).within("stream_feed_ingest")
    if has_file_table(spark, data_dir):
        files = stream_tables(spark, data_dir, [FEED_FILES], pace)[FEED_FILES]
        run_batches(files, feeds.ingest_rows, warehouse, pace)
    else:
        run_repeatedly(
            spark, partial(feeds.ingest_folder, data_dir, warehouse, pace), pace
        )
    return feeds.summarize_ingestion(warehouse.table(feeds.LEDGER_TABLE).read())


def stream_ad_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update the reconciled mart as state-level detail and restatements arrive.

    The geo dictionary and campaign updates are read once at startup. Later changes to them apply
    only to rows that are recomputed afterwards.
    """
    warehouse = Warehouse(spark, out_dir).within("stream_ad_mart")
    campaign_updates, geo_dictionary = read_staged(
        spark, data_dir, CAMPAIGN_UPDATES, GEO_DICTIONARY
    ).values()
    report_stream = union_reports(
        stage_feeds(stream_tables(spark, data_dir, AD_REPORTS, pace))
    )
    process_batch = partial(
        reports.update_mart, updates=campaign_updates, dictionary=geo_dictionary
    )
    run_batches(report_stream, process_batch, warehouse, pace)
    return warehouse.table(reports.MART_TABLE).read()


def stream_daily_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain daily totals per network, updating them when metrics are restated."""
    warehouse = Warehouse(spark, out_dir).within("stream_daily_spend")
    streams = stream_tables(spark, data_dir, [COUNTRY_REPORT, NETWORK2_REPORT], pace)
    run_batches(
        union_reports(stage_feeds(streams)), reports.update_daily_spend, warehouse, pace
    )
    return warehouse.table(reports.DAILY_SPEND_TABLE).read()


def stream_report_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Route incoming report rows to a clean or quarantine table and return daily failure counts."""
    warehouse = Warehouse(spark, out_dir).within("stream_report_quality")
    report_stream = union_reports(
        stage_feeds(stream_tables(spark, data_dir, AD_REPORTS, pace))
    )
    run_batches(report_stream, reports.route_by_quality, warehouse, pace)
    return warehouse.table(reports.FAILURE_COUNTS_TABLE).read()


def stream_play_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Deduplicate the at-least-once play stream into a log containing each play exactly once."""
    warehouse = Warehouse(spark, out_dir).within("stream_play_dedup")
    plays = stream_tables(spark, data_dir, [PLAYS], pace)[PLAYS]
    run_batches(plays, events.log_plays, warehouse, pace)
    return warehouse.table(events.PLAY_LOG_TABLE).read()


def stream_challenge_attribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Attribute plays to challenges, handling out-of-order events in both streams."""
    warehouse = Warehouse(spark, out_dir).within("stream_challenge_attribution")
    event_stream = union_events(
        stream_tables(spark, data_dir, [PLAYS, CHALLENGES], pace)
    )
    run_batches(event_stream, events.attribute_live_plays, warehouse, pace)
    return warehouse.table(events.MATCHES_TABLE).read()


def stream_user_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update the activity dimension from the three event streams; results match a full rebuild."""
    warehouse = Warehouse(spark, out_dir).within("stream_user_activity")
    event_stream = union_events(stream_tables(spark, data_dir, EVENT_TABLES, pace))
    run_batches(
        dimension.stream_with_user_summaries(event_stream),
        dimension.update_dimension,
        warehouse,
        pace,
    )
    return warehouse.table(dimension.DIMENSION_TABLE).read()


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain hourly event and distinct user counts for logins, plays and challenges."""
    warehouse = Warehouse(spark, out_dir).within("stream_hourly_activity")
    event_stream = union_events(stream_tables(spark, data_dir, EVENT_TABLES, pace))
    run_batches(event_stream, events.update_hourly_counts, warehouse, pace)
    return warehouse.table(events.HOURLY_TABLE).read()


def stream_practice_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Group each user's streamed plays and challenges into practice sessions."""
    warehouse = Warehouse(spark, out_dir).within("stream_practice_sessions")
    event_stream = union_events(
        stream_tables(spark, data_dir, [PLAYS, CHALLENGES], pace)
    )
    run_batches(event_stream, events.update_sessions, warehouse, pace)
    return warehouse.table(events.SESSIONS_TABLE).read()
