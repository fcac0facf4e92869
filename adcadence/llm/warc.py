"""Write pages to WARC files with deduplicated payloads, and read them back by URL."""

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adcadence.llm.batches import map_rows
from adcadence.llm.capture_index import BLOCK_LINES, search_index, write_index
from adcadence.llm.files import GzipMemberReader, GzipMemberWriter
from adcadence.llm.urls import ascii_lower, host_key, url_key
from adcadence.llm.warc_records import Record, format_record, parse_record
from adcadence.operators.frames import (
    skew_aware_join,
    null_safe_semi_join,
    union_by_name,
)
from adcadence.sources.locations import Location
from adcadence.sources.scratch import materialized

FILE_BYTES = 1 << 30
FILE_RECORDS = 100_000
_LOCATION_SCHEMA = "file string, offset long, length long"
_ENTRY_SCHEMA = (
    f"url string, place struct<{_LOCATION_SCHEMA}>, response struct<{_LOCATION_SCHEMA}>"
)
_CAPTURE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long,"
    " payload binary, payload_digest string"
)
_READ_GROUP_BYTES = 1 << 16


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write a WARC record for each row's ``page_id``, ``url`` and ``html``, plus an index.

    ``folder`` must be accessible to every executor through PyArrow. Records are gzipped
    individually and written to ``records/*.warc.gz``. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the highest ID becomes a response and the rest become revisits.
    Writing the index commits the archive, and an existing archive is never overwritten.

    Null HTML becomes an empty payload. Null IDs rank lowest, and rows tied for the highest ID all
    become responses. Duplicate rows and rows without a URL each get a record, other columns are
    ignored, and empty input produces an empty archive.
    """
    folder = Location(pages.sparkSession, folder).uri
    if Location(pages.sparkSession, f"{folder}/index/shards").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        F.sha1(payload).alias("digest"),
        payload.alias("payload"),
    )
    duplicate_digests = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.max("page_id").alias("keeper"))
        .filter("copies > 1")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("keeper")), F.col("keeper"))
    with materialized(duplicate_digests) as canonical_pages:
        records = captures.join(canonical_pages, "digest", "left").select(
            "page_id",
            "url",
            "digest",
            F.when(refers_to.isNull(), F.col("payload")),
            refers_to,
        )
        write_partition = partial(_write_records, f"{folder}/records", date, file_bytes)
        schema = f"url string, digest string, is_revisit boolean, {_LOCATION_SCHEMA}"
        with materialized(
            map_rows(records, write_partition, schema)
        ) as written_records:
            write_index(
                _build_index_entries(written_records), f"{folder}/index", block_lines
            )


def read_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Return each capture of the given ``url`` values once, ignoring scheme and fragment.

    A capture has ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page),
    the full ``payload`` and its SHA-1 ``payload_digest``. Null and malformed URLs match each other.
    The job fails if a payload does not match its record's digest.
    """
    keys = urls.select(url_key(F.col("url")).alias("key"))
    return _read_captures(keys, folder, as_prefix=False)


def read_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Like ``read_urls``, but return captures for each distinct ``host`` and its subdomains."""
    keys = domains.select(host_key(ascii_lower(F.col("host"))).alias("key")).dropna()
    return _read_captures(keys, folder, as_prefix=True)


def _write_records(
    folder: str, date: str, file_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for first_row in rows:
        writer = GzipMemberWriter(folder)
        written_records = []
        for row in chain([first_row], rows):
            record = Record(*row)
            byte_range = writer.add(format_record(record, date))
            written_records.append(
                (record.url, record.digest, record.payload is None, byte_range)
            )
            if writer.size >= file_bytes or len(written_records) >= FILE_RECORDS:
                break
        file_name = writer.publish(".warc.gz")
        for *metadata, byte_range in written_records:
            yield *metadata, file_name, *byte_range


def _build_index_entries(written_records: DataFrame) -> DataFrame:
    """Build index entries with each record's location and, for revisits, the response location."""
    locations = written_records.withColumn(
        "place", F.struct("file", "offset", "length")
    )
    responses = locations.filter("NOT is_revisit")
    revisits = locations.filter("is_revisit")
    referenced_responses = null_safe_semi_join(responses, revisits.select("digest"))
    response_locations = referenced_responses.groupBy("digest").agg(
        F.min("place").alias("response")
    )
    return union_by_name(
        [responses, skew_aware_join(revisits, response_locations, ["digest"])]
    ).select(
        url_key(F.col("url")).alias("key"),
        F.to_json(F.struct("url", "place", "response")).alias("entry"),
    )


def _read_captures(keys: DataFrame, folder: str, as_prefix: bool) -> DataFrame:
    """Read matching captures, colocating nearby records in a partition sorted by file offset."""
    folder = Location(keys.sparkSession, folder).uri
    entries = search_index(keys, f"{folder}/index", as_prefix)
    parsed = entries.select(F.from_json("entry", _ENTRY_SCHEMA).alias("entry")).select(
        "entry.*"
    )
    offset_bucket = F.floor(F.col("place.offset") / _READ_GROUP_BYTES)
    sorted_entries = parsed.repartition(
        F.col("place.file"), offset_bucket
    ).sortWithinPartitions("place")
    return map_rows(
        sorted_entries, partial(_read_records, f"{folder}/records"), _CAPTURE_SCHEMA
    )


def _read_records(folder: str, entries: Iterator[tuple]) -> Iterator[tuple]:
    with GzipMemberReader(folder) as record_reader, GzipMemberReader(
        folder
    ) as response_reader:
        for url, location, response_location in entries:
            record = parse_record(record_reader.read(*location.values()))
            response = (
                parse_record(response_reader.read(*response_location.values()))
                if response_location
                else record
            )
            digest = hashlib.sha1(response.payload).hexdigest()
            if digest != record.digest:
                raise ValueError(f"the payload of the record at {location} is damaged")
            yield record.page_id, url, record.kind, record.refers_to, response.payload, digest
