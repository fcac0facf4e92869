"""Delivered CSV files, read from the ``feed_files`` table or from a landing folder."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adcadence.functions.names import blank_to_null
from adcadence.sources.csv_files import (
    is_csv,
    list_files,
    numbered_lines,
    assemble_records,
)
from adcadence.sources.locations import Location
from adcadence.sources.schemas import AD_FEEDS, FEED_FILES
from adcadence.sources.scratch import materialize
from adcadence.sources.tables import read_table

UNKNOWN_FEED = "unknown"
FILE_COLUMNS = ("file_id", "feed", "file_name", "delivered_at")

_FEED_NAME_PATTERN = (
    "net(?:work_)?(" + "|".join(feed.removeprefix("net") for feed in AD_FEEDS) + ")"
)
_LINE_PATTERN = r"[^\n]*+\n|[^\n]++|\A\z"


@dataclass(frozen=True)
class Deliveries:
    """Delivered ``files`` (``FILE_COLUMNS``) and their ``lines`` (``line_no`` and ``line``).

    Files read from a table also include their ``content``. Files read from a folder are never
    loaded into a single row, and are already split into ``records``.
    """

    files: DataFrame
    lines: DataFrame
    records: DataFrame | None = None

    @classmethod
    def of_table(cls, files: DataFrame) -> Self:
        """Build from rows of the ``feed_files`` table."""
        exploded = F.posexplode(
            F.regexp_extract_all("content", F.lit(_LINE_PATTERN), 0)
        ).alias("before", "line")
        lines = files.select("file_id", exploded).selectExpr(
            "file_id", "before + 1L AS line_no", "line"
        )
        return cls(files, lines)

    @classmethod
    def of_lines(cls, lines: DataFrame) -> Self:
        """Build from the numbered lines of the files returned by ``list_deliveries``."""
        files = lines.filter(F.col("line_no") == 1).select(*FILE_COLUMNS)
        return cls(
            files, lines.select("file_id", "line_no", "line"), assemble_records(lines)
        )


def has_file_table(spark: SparkSession, data_dir: str) -> bool:
    """Return whether deliveries are stored in the ``feed_files`` table rather than as CSV files."""
    return Location(spark, f"{data_dir}/{FEED_FILES}.parquet").exists()


def read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    """Read a folder's ``feed_files`` table, falling back to the raw files in the folder."""
    if has_file_table(spark, data_dir):
        return Deliveries.of_table(read_table(spark, data_dir, FEED_FILES))
    files = list_deliveries(spark, data_dir)
    if files.filter(is_csv(F.col("path"))).isEmpty():
        raise FileNotFoundError(f"{data_dir} holds no CSV files")
    with numbered_lines(files, data_dir) as lines:
        return Deliveries.of_lines(materialize(lines))


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files under ``folder``; the result includes the ``FILE_COLUMNS``.

    The feed is inferred from the file name, falling back to the parent folder name, e.g.
    ``net2_report_2024-07-08.csv`` or ``net2_report/week28.csv``. ``network_2`` maps to ``net2``.
    """
    path_parts = F.split(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "/")
    file_name = F.element_at(path_parts, -1)
    folder_name = F.element_at(path_parts, -2)
    return list_files(spark, folder).withColumns(
        {
            "feed": F.coalesce(
                _extract_feed_name(file_name),
                _extract_feed_name(folder_name),
                F.lit(UNKNOWN_FEED),
            ),
            "file_name": file_name,
            "delivered_at": F.col("modified").cast("timestamp_ntz"),
        }
    )


def _extract_feed_name(name: Column) -> Column:
    return F.concat(
        F.lit("net"), blank_to_null(F.regexp_extract(name, _FEED_NAME_PATTERN, 1))
    )
