"""Parse delivered CSV files into typed records and determine each file's load status.

Loading is all-or-nothing per file. Fields are matched by header name, regardless of column order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adcadence.functions.columns import array_index_of
from adcadence.functions.csv_text import (
    is_well_quoted,
    parse_value,
    split_fields,
    split_records,
)
from adcadence.operators.frames import skew_aware_join, union_by_name
from adcadence.sources.deliveries import FILE_COLUMNS, Deliveries
from adcadence.sources.schemas import AD_FEEDS, Tables, get_csv_columns
from adcadence.sources.scratch import materialize

BAD_HEADER = "bad_header"
BAD_QUOTING = "bad_quoting"
BAD_FIELD_COUNT = "bad_field_count"
BAD_VALUE = "bad_value"
LOADED = "loaded"

# In priority order: a rejected file's status is the first of these found in any of its records.
PARSE_ERRORS = (BAD_HEADER, BAD_QUOTING, BAD_FIELD_COUNT, BAD_VALUE)

RECORDS_PER_CHUNK = 10_000

# Shared columns have the same type across feeds, so all feeds can be parsed in one pass.
_FIELD_TYPES = {
    name: dtype for feed in AD_FEEDS for name, dtype in get_csv_columns(feed).items()
}


def parse_files(deliveries: Deliveries) -> DataFrame:
    """Parse delivered files into one row per record, with the header at ``record_no`` 0.

    Each row has typed columns for all feeds' fields, an error code in ``fault`` if malformed, and
    any unparseable fields in ``bad_values``. Every file produces at least a header row.
    """
    records = _split_into_numbered_records(deliveries).withColumn(
        "fields", split_fields("record")
    )
    is_data = F.col("record_no") > 0
    structural_error = (
        F.when(F.isnull("positions"), BAD_HEADER)
        .when(~is_well_quoted("record"), BAD_QUOTING)
        .when(F.size("fields") != F.array_max("positions") + 1, BAD_FIELD_COUNT)
    )
    raw_values = {
        name: F.when(is_data, F.get("fields", F.get("positions", index)))
        for index, name in enumerate(_FIELD_TYPES)
    }
    parsed = records.withColumns(
        {
            name: parse_value(raw_values[name], dtype)
            for name, dtype in _FIELD_TYPES.items()
        }
    )
    bad_values = [
        F.when(
            (raw_values[name] != "") & F.isnull(name),
            F.struct(
                F.lit(name).alias("column_name"), raw_values[name].alias("raw_value")
            ),
        )
        for name, dtype in _FIELD_TYPES.items()
        if dtype != "string"
    ]
    parse_error = structural_error.when(F.size("bad_values") > 0, BAD_VALUE)
    return parsed.withColumn(
        "bad_values", F.array_compact(F.array(*bad_values))
    ).select(
        *FILE_COLUMNS,
        "record_no",
        *_FIELD_TYPES,
        parse_error.alias("fault"),
        "bad_values",
    )


def get_file_statuses(records: DataFrame) -> DataFrame:
    """Return each file's ``status``, plus ``loaded_rows`` and ``loaded_spend`` for valid files."""
    error_statuses = (
        F.when(F.bool_or(F.col("fault") == error), error) for error in PARSE_ERRORS
    )
    is_valid = F.count("fault") == 0
    return records.groupBy("file_id", "feed").agg(
        F.coalesce(*error_statuses, F.lit(LOADED)).alias("status"),
        F.when(is_valid, F.max("record_no")).otherwise(0).alias("loaded_rows"),
        F.when(is_valid, F.sum("spend")).alias("loaded_spend"),
    )


def filter_loadable_records(
    records: DataFrame, statuses: DataFrame | None = None
) -> DataFrame:
    """Return the data records from valid files, reusing materialized ``statuses`` if provided."""
    if statuses is None:
        statuses = materialize(get_file_statuses(records))
    valid_file_ids = statuses.filter(F.col("status") == LOADED).select("file_id")
    return skew_aware_join(
        records.filter(F.col("record_no") > 0), valid_file_ids, ["file_id"], "left_semi"
    )


def split_by_feed(records: DataFrame, *extra_cols: Column | str) -> Tables:
    """Split records into the five feeds, each with its own columns plus ``extra_cols``."""
    return {
        feed: records.filter(F.col("feed") == feed).select(
            *get_csv_columns(feed), *extra_cols
        )
        for feed in AD_FEEDS
    }


def list_parse_errors(records: DataFrame) -> DataFrame:
    """Return the parse errors for each rejected file.

    A file with an invalid header or quoting can't be reliably split into records, so it produces
    one row. Other files produce a row per record with a wrong field count and per invalid value.
    """
    file_cols = ("file_id", "feed", "file_name")
    malformed = records.filter(F.isnotnull("fault")).withColumnRenamed(
        "fault", "reason"
    )
    unparseable = malformed.filter(F.col("reason").isin(BAD_HEADER, BAD_QUOTING))
    file_errors = unparseable.select(
        *file_cols, "reason", F.lit(0).alias("record_no")
    ).distinct()
    bad_values = F.when(F.col("reason") == BAD_VALUE, F.col("bad_values"))
    record_errors = skew_aware_join(
        malformed, file_errors.select("file_id"), ["file_id"], "left_anti"
    ).select(*file_cols, "reason", "record_no", F.inline_outer(bad_values))
    return union_by_name([file_errors, record_errors]).select(
        "file_id",
        "record_no",
        "column_name",
        "feed",
        "file_name",
        "reason",
        "raw_value",
    )


def _split_into_numbered_records(deliveries: Deliveries) -> DataFrame:
    """Split files into records and repartition by chunk so each file can be parsed in parallel.

    Files with an invalid header keep only their header row. Sorting by feed enables data skipping
    when a single feed is read later.
    """
    files = deliveries.files
    presplit_records = deliveries.records
    records = (
        _split_file_contents(files)
        if presplit_records is None
        else _attach_headers(files, presplit_records)
    )
    chunk_id = F.floor(F.col("record_no") / RECORDS_PER_CHUNK)
    return (
        records.select(
            *FILE_COLUMNS, "positions", F.col("record_no").cast("bigint"), "record"
        )
        .repartition("file_id", chunk_id)
        .sortWithinPartitions("feed")
    )


def _split_file_contents(files: DataFrame) -> DataFrame:
    records_to_parse = F.when(F.isnotnull("positions"), F.col("records")).otherwise(
        F.lit([""])
    )
    return (
        files.select(*FILE_COLUMNS, split_records("content").alias("records"))
        .transform(_add_column_positions, F.get("records", 0))
        .select(
            *FILE_COLUMNS,
            "positions",
            F.posexplode(records_to_parse).alias("record_no", "record"),
        )
    )


def _attach_headers(files: DataFrame, records: DataFrame) -> DataFrame:
    headers = (
        files.withColumn("record_no", F.lit(0))
        .join(records.filter(F.col("record_no") == 0), ["file_id", "record_no"], "left")
        .transform(_add_column_positions, F.col("record"))
    )
    valid_headers = headers.filter(F.isnotnull("positions")).select(
        *FILE_COLUMNS, "positions"
    )
    data_records = skew_aware_join(
        records.filter(F.col("record_no") > 0), valid_headers, ["file_id"], "inner"
    )
    return union_by_name([headers, data_records])


def _add_column_positions(files: DataFrame, header: Column) -> DataFrame:
    """Add ``positions``, the header index of each known column, or null for an invalid header."""
    expected_cols_by_feed = F.create_map(
        *(
            F.lit(item)
            for feed in AD_FEEDS
            for item in (feed, sorted(get_csv_columns(feed)))
        )
    )
    matches_schema = F.sort_array("names") == F.try_element_at(
        expected_cols_by_feed, F.col("feed")
    )
    positions = F.array(*(array_index_of("names", name) for name in _FIELD_TYPES))
    with_names = files.withColumn("names", split_fields(header))
    return with_names.withColumn(
        "positions", F.when(is_well_quoted(header) & matches_schema, positions)
    )
