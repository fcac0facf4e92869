"""Ingestion jobs for delivered feed files.

``data_dir`` contains either a ``feed_files`` table with one row per file, or the raw CSV files.
Output tables are written to ``out_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adcadence.operators.frames import union_with_label
from adcadence.plans.ads.staging import publish_staging, read_staged, stage_feeds
from adcadence.plans.ads.versions import REPORT_KEY, REPORT_VALUES, get_current_reports
from adcadence.plans.feeds import loading
from adcadence.plans.feeds.records import (
    split_by_feed,
    list_parse_errors,
    filter_loadable_records,
    parse_files,
)
from adcadence.sources.deliveries import read_deliveries
from adcadence.sources.layout import TableLayout
from adcadence.sources.schemas import AD_REPORTS, METRICS
from adcadence.sources.scratch import materialize, materialized
from adcadence.sources.store import Warehouse

_STAGING_COLUMNS = (
    "file_id",
    "record_no",
    "feed",
    "date",
    "campaign_id",
    "campaign_name",
    "country_id",
    "state_id",
    *METRICS,
    "report_granularity",
    "update_date",
    "location_id",
    "country_code",
    "location_name",
    "location_type",
)


def ad_load_build_test(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the delivered files, build the mart, run all data quality checks and return the log."""
    deliveries = read_deliveries(spark, data_dir)
    return loading.run_feed_pipeline(deliveries, Warehouse(spark, out_dir), strict)


def ad_feed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the delivered files into five raw tables, rejecting any malformed file entirely."""
    return loading.load_files(
        read_deliveries(spark, data_dir), Warehouse(spark, out_dir), strict
    )


def ad_feed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish records from valid files as five staging views and return their union."""
    records = materialize(parse_files(read_deliveries(spark, data_dir)))
    views = publish_staging(
        stage_feeds(
            split_by_feed(filter_loadable_records(records), "file_id", "record_no")
        )
    )
    return union_with_label(views, "feed").select(*_STAGING_COLUMNS)


def ad_feed_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write file, record and field parse errors to a quarantine table for the feed provider."""
    records = parse_files(read_deliveries(spark, data_dir))
    with materialized(records) as stored:
        return (
            Warehouse(spark, out_dir)
            .table("feed_quarantine")
            .replace(list_parse_errors(stored))
        )


def ad_report_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert delivered report files into the current metrics table, overwriting restated rows."""
    table = Warehouse(spark, out_dir).table(
        "ad_report_figures", TableLayout(key=REPORT_KEY)
    )
    if not table.exists:
        current = get_current_reports(read_staged(spark, data_dir, *AD_REPORTS))
        null_file_id = F.lit(None).cast("bigint").alias("source_file_id")
        table.replace(current.select(*REPORT_KEY, *REPORT_VALUES, null_file_id))
    loading.upsert_report_files(table, read_deliveries(spark, data_dir))
    return table.read()
