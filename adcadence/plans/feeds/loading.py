"""Load delivered files into raw tables and run the end-to-end load, build and test pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import sum_or_zero
from adcadence.functions.ordering import max_row
from adcadence.functions.rates import MONEY_TOTAL
from adcadence.operators.frames import skew_aware_join, union_by_name
from adcadence.plans.ads.mart import publish_mart
from adcadence.plans.ads.staging import stage_feeds
from adcadence.plans.ads.versions import (
    REPORT_KEY,
    REPORT_VALUES,
    key_is_incomplete,
    union_reports,
)
from adcadence.plans.feeds.records import (
    LOADED,
    split_by_feed,
    get_file_statuses,
    filter_loadable_records,
    parse_files,
)
from adcadence.plans.quality.ad_checks import AD_CHECKS, MART
from adcadence.plans.quality.checks import check_models
from adcadence.sources.deliveries import FILE_COLUMNS, Deliveries
from adcadence.sources.schemas import AD_FEEDS, LOADED_AT, Tables
from adcadence.sources.scratch import materialized
from adcadence.sources.store import StoredTable, Warehouse
from adcadence.sources.tables import get_table_fingerprints

REJECTED_FILES_TABLE = "refused_files"


class FilesRefused(RuntimeError):
    """Raised when any file is rejected during a strict load."""


def build_raw_feeds(records: DataFrame) -> Tables:
    """Split loadable records into the five raw tables, using delivery time as the load time."""
    return split_by_feed(
        records, F.col("delivered_at").alias(LOADED_AT), "file_id", "record_no"
    )


def refused_files(deliveries: Deliveries, statuses: DataFrame) -> DataFrame:
    """Return one row per line of each rejected file, along with the file's status."""
    rejected = statuses.filter(F.col("status") != LOADED).select("file_id", "status")
    files = deliveries.files.select(*FILE_COLUMNS).join(rejected, "file_id")
    lines = skew_aware_join(deliveries.lines, rejected, ["file_id"], "left_semi")
    return skew_aware_join(lines, files, ["file_id"], "inner").select(
        *files.columns, "line_no", "line"
    )


def load_files(
    deliveries: Deliveries, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Overwrite the five raw tables with records from valid files and return each file's status.

    Rejected files are written to a separate table. If ``strict``, any rejection raises
    ``FilesRefused`` before a raw table is modified.
    """
    with materialized(parse_files(deliveries)) as records:
        statuses = warehouse.table("file_verdicts").replace(get_file_statuses(records))
        rejected = warehouse.table(REJECTED_FILES_TABLE).replace(
            refused_files(deliveries, statuses)
        )
        if strict and (count := rejected.filter(F.col("line_no") == 1).count()):
            raise FilesRefused(
                f"{count} refused; see {warehouse.path}/{REJECTED_FILES_TABLE}"
            )
        warehouse.replace_all(
            build_raw_feeds(filter_loadable_records(records, statuses))
        )
    return statuses


def run_feed_pipeline(
    deliveries: Deliveries, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Load the files, build the mart, run quality checks on the output and return the run log.

    Load and build failures raise. Check failures are only recorded in the log, which is persisted.
    """
    statuses = load_files(deliveries, warehouse, strict)
    feeds = stage_feeds({feed: warehouse.table(feed).read() for feed in AD_FEEDS})
    source_fingerprints = get_table_fingerprints(
        warehouse.spark, warehouse.path, AD_FEEDS
    )
    models = {**feeds, MART: publish_mart(feeds, warehouse, source_fingerprints)}

    spend_cols = {name: "spend" for name, df in models.items() if "spend" in df.columns}
    rejection_counts = (
        statuses.filter(F.col("feed").isin(*AD_FEEDS))
        .groupBy(F.col("feed").alias("model"))
        .agg(F.count_if(F.col("status") != LOADED).alias("refusals"))
    )

    def build_log_entry(stage: Column, item: Column, failures: Column) -> Column:
        return F.struct(
            stage.alias("stage"), item.alias("item"), failures.alias("failures")
        )

    model = F.col("model")
    model_entry = build_log_entry(
        F.when(model == MART, "build").otherwise("load"), model, sum_or_zero("refusals")
    )
    test_entries = F.transform(
        F.flatten(F.collect_list("results")),
        lambda result: build_log_entry(
            F.lit("test"), result["check_name"], result["failures"]
        ),
    )
    run_log = (
        union_by_name([check_models(models, AD_CHECKS, spend_cols), rejection_counts])
        .groupBy("model")
        .agg(
            F.array_prepend(test_entries, model_entry).alias("entries"),
            F.max("row_count").alias("row_count"),
            F.max("total").cast(MONEY_TOTAL).alias("total_spend"),
        )
        .select(F.inline("entries"), "row_count", "total_spend")
        .withColumn(
            "total_spend", F.when(F.col("stage") != "test", F.col("total_spend"))
        )
        .select("stage", "item", "row_count", "failures", "total_spend")
    )
    return warehouse.table("run_log").replace(run_log)


def upsert_report_files(table: StoredTable, deliveries: Deliveries) -> None:
    """Upsert report records from valid files, keeping the last delivered record per key."""
    order_cols = ("delivered_at", "file_id", "record_no")
    with materialized(parse_files(deliveries)) as records:
        reports = union_reports(
            stage_feeds(split_by_feed(filter_loadable_records(records), *order_cols))
        )
        table.upsert(
            reports.filter(~key_is_incomplete())
            .groupBy(*REPORT_KEY)
            .agg(max_row(*order_cols, *REPORT_VALUES).alias("last"))
            .select(
                *REPORT_KEY,
                *(f"last.{name}" for name in REPORT_VALUES),
                F.col("last.file_id").alias("source_file_id"),
            )
        )
