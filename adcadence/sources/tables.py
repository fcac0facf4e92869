"""Read input tables from a data directory and register results as temp views."""

from collections.abc import Iterable
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcadence.functions.columns import array_index_of
from adcadence.functions.csv_text import is_well_quoted, parse_value, split_fields
from adcadence.functions.times import timestamp_literal
from adcadence.sources.csv_files import list_files, numbered_lines, assemble_records
from adcadence.sources.locations import Location
from adcadence.sources.schemas import (
    COLUMNS,
    EVENT_TIME,
    LOADED_AT,
    Tables,
    get_schema_ddl,
    get_csv_columns,
)
from adcadence.sources.scratch import materialize, materialized
from adcadence.sources.store import StoredTable


class BadExport(ValueError):
    """A CSV export's header doesn't match the table's declared columns."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    Sources in ``data_dir`` are tried in order: ``<name>.parquet``, ``<name>.csv`` (each a file or
    directory), a table ``<name>`` stored by another job, then a directory ``<name>`` of CSV files.
    """
    source = _resolve_source(spark, data_dir, name)
    if source is None:
        raise FileNotFoundError(f"{data_dir} holds no table {name}")
    if isinstance(source, StoredTable):
        return source.read().select(*COLUMNS[name])
    if source.endswith(".parquet"):
        return spark.read.schema(get_schema_ddl(name)).parquet(source)
    return read_csv_table(spark, source, name)


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> Tables:
    """Read several input tables by name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_event_days(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Read events in an inclusive date range, or all events if neither bound is set.

    Uses partition pruning when the source is a stored table partitioned by event date.
    """
    if not start_date and not end_date:
        return read_table(spark, data_dir, name)
    start_date = start_date or date.min
    end_date = end_date or date.max
    source = _resolve_source(spark, data_dir, name)
    if isinstance(source, StoredTable) and source.dated_by == EVENT_TIME[name]:
        return source.read_range(start_date, end_date).select(*COLUMNS[name])
    bounds = timestamp_literal(
        datetime.combine(start_date, time.min)
    ), timestamp_literal(datetime.combine(end_date, time.max))
    return read_table(spark, data_dir, name).filter(
        F.col(EVENT_TIME[name]).between(*bounds)
    )


def get_table_fingerprints(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, str]:
    """Return a change-detection fingerprint for each named table that exists in ``data_dir``."""
    sources = {name: _resolve_source(spark, data_dir, name) for name in names}
    return {
        name: (
            source.state
            if isinstance(source, StoredTable)
            else Location(spark, source).state()
        )
        for name, source in sources.items()
        if source is not None
    }


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read CSV exports of any size, mapping each file's columns by header name.

    An invalid header or malformed record fails the job instead of producing nulls. For ad feeds,
    the load timestamp is the file's modification time.
    """
    columns = get_csv_columns(name)
    files = list_files(spark, path).filter(F.col("size") > 0)
    with numbered_lines(files, path) as lines:
        fields = F.when(is_well_quoted("record"), split_fields("record"))
        records = assemble_records(lines).withColumn("fields", fields)
        header_rows = records.filter(F.col("record_no") == 0).selectExpr(
            "file_id", "fields AS names"
        )
        with materialized(files.join(header_rows, "file_id", "left")) as headers:
            is_valid_header = F.sort_array("names").eqNullSafe(F.lit(sorted(columns)))
            if invalid_file := headers.filter(~is_valid_header).first():
                raise BadExport(
                    f"{invalid_file.path} is no CSV file with the header {','.join(columns)}"
                )
            data_rows = records.filter(F.col("record_no") > 0).join(headers, "file_id")
            typed_cols = {
                column: _parse_or_raise(column, dtype)
                for column, dtype in columns.items()
            }
            typed_cols[LOADED_AT] = F.col("modified").cast("timestamp_ntz")
            return materialize(data_rows.withColumns(typed_cols).select(*COLUMNS[name]))


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a session-scoped temp view and return it."""
    df.createOrReplaceTempView(name)
    return df


def _resolve_source(
    spark: SparkSession, data_dir: str, name: str
) -> str | StoredTable | None:
    path = f"{data_dir}/{name}"
    for candidate in f"{path}.parquet", f"{path}.csv":
        if Location(spark, candidate).exists():
            return candidate
    if (table := StoredTable(spark, path)).exists:
        return table
    return path if Location(spark, path).exists() else None


def _parse_or_raise(col_name: str, data_type: str) -> Column:
    def build_error(message: str, detail: Column) -> Column:
        return F.raise_error(F.concat("path", F.lit(f": {message}: "), detail)).cast(
            data_type
        )

    text = F.get("fields", array_index_of("names", col_name))
    parse_error = build_error(f"{col_name} is not a valid {data_type}", text)
    value = F.coalesce(parse_value(text, data_type), parse_error)
    is_malformed = ~F.size("fields").eqNullSafe(F.size("names"))
    return F.when(is_malformed, build_error("malformed record", F.col("record"))).when(
        text != "", value
    )
