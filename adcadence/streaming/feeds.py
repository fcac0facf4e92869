"""Incrementally ingest feed files as they land."""

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import sum_or_zero
from adcadence.functions.rates import MONEY_TOTAL
from adcadence.operators.frames import skew_aware_join, null_safe_anti_join
from adcadence.plans.feeds.loading import (
    REJECTED_FILES_TABLE,
    build_raw_feeds,
    refused_files,
)
from adcadence.plans.feeds.records import (
    LOADED,
    get_file_statuses,
    filter_loadable_records,
    parse_files,
)
from adcadence.sources.concurrency import for_each_table
from adcadence.sources.csv_files import numbered_lines
from adcadence.sources.deliveries import Deliveries, list_deliveries
from adcadence.sources.schemas import AD_FEEDS
from adcadence.sources.scratch import materialized
from adcadence.sources.store import StoredTable, Warehouse
from adcadence.streaming.batches import MicroBatch, Pace

LEDGER_TABLE = "file_ledger"
RECEIVED_TABLE = "received_lines"
MAX_FILES_PER_BATCH = 10_000

_DELIVERY_KEY = ("feed", "digest")


def ingest_rows(batch: MicroBatch) -> None:
    """Ingest a micro-batch of ``feed_files`` rows."""
    _ingest_files(batch, Deliveries.of_table(batch.rows))


def ingest_folder(folder: str, warehouse: Warehouse, pace: Pace) -> None:
    """Ingest the files in ``folder`` that are not yet in the ledger, oldest first.

    Spark's file source skips empty files and tracks files by path, so it would miss a corrected
    file redelivered under the same name. Here files are identified by path, modification time and
    size. Each batch's lines are staged first, so an interrupted batch can be recovered even if its
    source files have since changed.
    """
    staging_table = warehouse.table(RECEIVED_TABLE)
    ledger = warehouse.table(LEDGER_TABLE)
    files = list_deliveries(warehouse.spark, folder)
    while True:
        batch_id = staging_table.progress.get("batch", -1)
        if staging_table.exists:
            batch = MicroBatch(
                staging_table.last_written(), batch_id, RECEIVED_TABLE, warehouse
            )
            if any(batch.is_new_to(batch.table(feed)) for feed in AD_FEEDS):
                _ingest_files(batch, Deliveries.of_lines(batch.rows))
        pending_files = (
            null_safe_anti_join(files, ledger.read().select("file_id"))
            if ledger.exists
            else files
        )
        file_ids = _select_next_batch(pending_files, pace)
        if not file_ids and staging_table.exists:
            return
        with numbered_lines(files, folder, file_ids) as lines:
            staging_table.append(lines, {"batch": batch_id + 1})


def summarize_ingestion(ledger: DataFrame) -> DataFrame:
    """Count rejected, duplicate and loaded files per feed, with total rows and spend loaded."""
    is_valid = F.col("status") == LOADED
    is_loaded = is_valid & F.col("first_copy")
    return ledger.groupBy("feed").agg(
        F.count("*").alias("files"),
        F.count_if(~is_valid).alias("refused_files"),
        F.count_if(is_valid & ~is_loaded).alias("repeated_files"),
        F.count_if(is_loaded).alias("loaded_files"),
        sum_or_zero(F.when(is_loaded, F.col("loaded_rows"))).alias("loaded_rows"),
        F.sum(F.when(is_loaded, F.col("loaded_spend")))
        .cast(MONEY_TOTAL)
        .alias("loaded_spend"),
    )


def _select_next_batch(pending_files: DataFrame, pace: Pace) -> list[int]:
    """Return the IDs of the oldest files that fit in a batch, at least one if any are pending."""
    oldest_files = pending_files.orderBy("modified", "file_id").limit(
        pace.max_files or MAX_FILES_PER_BATCH
    )
    files = oldest_files.select("file_id", "size").collect()
    num_within_limit = bisect_right(
        list(accumulate(file.size for file in files)), pace.max_bytes
    )
    return [
        file.file_id for file in files[: pace.max_files or max(1, num_within_limit)]
    ]


def _ingest_files(batch: MicroBatch, deliveries: Deliveries) -> None:
    """Append records from valid files, deduplicating files by content.

    Each file is first recorded in the ledger with its ``first_copy`` flag, so a replayed batch
    loads the same files.
    """
    ledger = batch.table(LEDGER_TABLE)
    with materialized(parse_files(deliveries)) as records:
        batch.append(
            ledger,
            get_file_statuses(records).join(
                _flag_first_copies(deliveries, ledger), "file_id"
            ),
        )
        entries = ledger.last_written()
        batch.append(
            batch.table(REJECTED_FILES_TABLE), refused_files(deliveries, entries)
        )
        raw_feeds = build_raw_feeds(
            filter_loadable_records(records, entries.filter("first_copy"))
        )
        for_each_table(raw_feeds, lambda feed, df: batch.append(batch.table(feed), df))


def _flag_first_copies(deliveries: Deliveries, ledger: StoredTable) -> DataFrame:
    """Flag the first file per feed and content digest, across all batches, as ``first_copy``."""
    # Sum the hashes of the numbered lines so that the digest can be computed in parallel.
    hashes = (
        F.xxhash64(F.lit(seed), "line_no", "line").cast("decimal(38,0)")
        for seed in (1, 2)
    )
    digest = F.concat_ws(":", *map(F.sum, hashes)).alias("digest")
    digests = (
        deliveries.lines.groupBy("file_id")
        .agg(digest)
        .join(deliveries.files, "file_id")
    )
    first_copies = digests.groupBy(*_DELIVERY_KEY).agg(
        F.min("file_id").alias("first_id")
    )
    if ledger.exists:
        first_copies = null_safe_anti_join(
            first_copies, ledger.read().filter("first_copy").select(*_DELIVERY_KEY)
        )
    is_first = F.col("file_id").eqNullSafe(F.col("first_id")).alias("first_copy")
    return skew_aware_join(digests, first_copies, _DELIVERY_KEY).select(
        "file_id", "file_name", "digest", is_first
    )
