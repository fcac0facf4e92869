"""Splitting a folder's CSV files into numbered lines and records, with multiple tasks per file.

A task that starts mid-file can't know whether it is inside a quoted field. Each split therefore
counts its record starts for both cases, and the quote parity of the preceding splits selects one.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcadence.functions.csv_text import is_well_quoted
from adcadence.operators.frames import skew_aware_join, union_by_name
from adcadence.sources.locations import Location, input_paths
from adcadence.sources.scratch import materialized

_PLAIN_CSV_PATTERN = r"(?i)\.csv\z"
_COMPRESSED_CSV_PATTERN = r"(?i:\.csv)\.(?:gz|bz2)\z"
_BOM = "\ufeff"
_SPLIT_KEY = ["file_id", "split"]


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_id``, ``path``, ``modified`` and ``size`` of every file under a folder.

    The id changes when a file is rewritten. As usual in Spark, names that start with a dot or an
    underscore are ignored.
    """
    if not Location(spark, folder).exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    # Spark lists zero-byte files but doesn't scan them. They are rare, so stat them individually.
    empty_paths = (
        input_paths(files).subtract(files.select(F.input_file_name())).collect()
    )
    mtimes = [
        (path, Location(spark, unquote(path)).modified_millis())
        for (path,) in empty_paths
    ]
    metadata_dfs = [files.select(*_file_metadata_columns())]
    if mtimes:
        empty_files = spark.createDataFrame(mtimes, "path string, millis long")
        modified = F.timestamp_millis("millis").alias("modified")
        metadata_dfs.append(
            empty_files.select("path", modified, F.lit(0).alias("size"))
        )
    return union_by_name(metadata_dfs).select(
        F.xxhash64("path", "modified", "size").alias("file_id"), "*"
    )


def is_csv(path: Column) -> Column:
    """Return whether the path has a plain or compressed CSV extension."""
    return path.rlike(_PLAIN_CSV_PATTERN) | path.rlike(_COMPRESSED_CSV_PATTERN)


@contextmanager
def numbered_lines(
    files: DataFrame, folder: str, only: Sequence[int] | None = None
) -> Iterator[DataFrame]:
    """Yield the ``list_files`` output expanded to one row per line; ``only`` filters by file id.

    The result is valid only inside the ``with`` block. Concatenating ``line`` in ``line_no`` order
    (1-based) reproduces the file. An empty or non-CSV file has a single empty line. Each line also
    has its ``record_no`` and flags for starting (``continued``) or ending (``continues``) inside a
    quoted field.
    """
    path = _file_metadata_columns()[0]
    file_id = F.xxhash64(*_file_metadata_columns())
    raw_lines = files.sparkSession.read.text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    if only is not None:
        files = files.filter(F.col("file_id").isin(*only))
        raw_lines = raw_lines.filter(file_id.isin(*only))
    with (
        materialized(
            _count_record_starts(raw_lines.filter(is_csv(path)), file_id)
        ) as line_stats,
        materialized(_compute_split_offsets(line_stats, files)) as splits,
    ):
        placeholders = splits.filter(F.isnull("split")).select(
            *files.columns,
            F.lit(1).alias("line_no"),
            F.when(F.col("marked"), _BOM).otherwise("").alias("line"),
        )
        yield union_by_name(
            [
                _apply_split_offsets(
                    line_stats.join(splits, _SPLIT_KEY), files.columns
                ),
                placeholders,
            ]
        )


def assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble numbered lines into ``(file_id, record_no, record)``.

    Records are numbered from 0, and empty lines outside quotes are skipped. In a file with
    malformed quoting, an unmatched quote could merge any number of lines, so its records are
    truncated to their first line, which still shows the error.
    """
    without_bom = F.when(
        F.col("line_no") == 1, F.regexp_replace("line", rf"\A{_BOM}", "")
    )
    without_newline = F.when(
        ~F.col("continues"), F.regexp_replace("line", r"\r?\n\z", "")
    )
    lines = (
        lines.withColumn("line", F.coalesce(without_bom, "line"))
        .withColumn("line", F.coalesce(without_newline, "line"))
        .filter("continued OR line != ''")
    )
    is_malformed = (
        F.bool_or(~_has_valid_quoting()) | F.max_by("continues", "line_no")
    ).alias("broken")
    malformed_files = lines.groupBy("file_id").agg(is_malformed).filter("broken")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    multiline_records = (
        skew_aware_join(
            lines.filter("continued OR continues"), malformed_files, ["file_id"]
        )
        .filter("broken IS NULL OR NOT continued")
        .groupBy("file_id", "record_no")
        .agg(F.array_join(sorted_lines["line"], "").alias("record"))
    )
    single_line_records = lines.filter(
        "NOT continued AND NOT continues"
    ).withColumnRenamed("line", "record")
    return union_by_name(
        [single_line_records.select(*multiline_records.columns), multiline_records]
    )


def _file_metadata_columns() -> list[Column]:
    fields = {
        "path": "file_path",
        "modified": "file_modification_time",
        "size": "file_size",
    }
    return [F.col(f"_metadata.{field}").alias(name) for name, field in fields.items()]


def _count_record_starts(raw_lines: DataFrame, file_id: Column) -> DataFrame:
    """Add running counts of record ``starts`` for a split beginning outside or inside quotes."""
    window = Window.partitionBy(*_SPLIT_KEY).orderBy("position")
    starts = [
        F.count_if(_has_text() & (F.col("parity") == parity)).over(window)
        for parity in (0, 1)
    ]
    return (
        raw_lines.select(
            file_id.alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line"),
            F.regexp_count("value", F.lit('"')).alias("quotes"),
        )
        .withColumn("parity", (F.sum("quotes").over(window) - F.col("quotes")) % 2)
        .withColumns(
            {"starts": F.array(*starts), "position": F.row_number().over(window)}
        )
    )


def _compute_split_offsets(line_stats: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each split's initial quote parity, line and record offsets, and file-level flags.

    The text reader drops the byte-order mark and doesn't report whether the file has a trailing
    newline. Both are inferred from the difference between the file size and the size of its lines.
    """
    file_window = Window.partitionBy("file_id")

    def sum_preceding(count: Column) -> Column:
        return F.sum(count).over(file_window.orderBy("split")) - count

    splits = (
        line_stats.groupBy(*_SPLIT_KEY)
        .agg(
            F.sum("quotes").alias("quotes"),
            F.max("starts").alias("starts"),
            F.count("*").alias("lines"),
            F.sum(F.octet_length("line") + 1).alias("bytes"),
        )
        .withColumn("case", sum_preceding(F.col("quotes")) % 2)
        .select(
            *_SPLIT_KEY,
            "case",
            sum_preceding(_record_start_count()).alias("records_before"),
            sum_preceding(F.col("lines")).alias("lines_before"),
            *(F.sum(name).over(file_window).alias(name) for name in ("lines", "bytes")),
        )
    )
    size_diff = F.when(
        F.col("path").rlike(_PLAIN_CSV_PATTERN), F.col("size") - F.zeroifnull("bytes")
    ).otherwise(0)
    file_changed_error = F.raise_error(
        F.concat("path", F.lit(" changed while it was read"))
    )
    return files.join(splits, "file_id", "left").withColumns(
        {
            "marked": F.when(size_diff.isin(-1, 0, 2, 3), size_diff > 0).otherwise(
                file_changed_error
            ),
            "unended": size_diff.isin(-1, 2),
        }
    )


def _apply_split_offsets(lines: DataFrame, file_columns: Sequence[str]) -> DataFrame:
    line_no = F.col("lines_before") + F.col("position")
    bom = F.when(F.col("marked") & (line_no == 1), _BOM)
    newline = F.when(~F.col("unended") | (line_no < F.col("lines")), "\n")
    is_continuation = F.col("parity") != F.col("case")
    already_counted = (is_continuation | _has_text()).cast("int")
    return lines.select(
        *file_columns,
        line_no.alias("line_no"),
        F.concat_ws("", bom, "line", newline).alias("line"),
        (F.col("records_before") + _record_start_count() - already_counted).alias(
            "record_no"
        ),
        is_continuation.alias("continued"),
        (is_continuation != (F.col("quotes") % 2 == 1)).alias("continues"),
    )


def _record_start_count() -> Column:
    return F.get("starts", F.col("case").cast("int"))


def _has_text() -> Column:
    return ~F.col("line").isin("", "\r")


def _has_valid_quoting() -> Column:
    """Validate a line's quoting after adding the enclosing quotes of any multiline field."""
    opening_quote, closing_quote = (
        F.when(F.col(flag), '"') for flag in ("continued", "continues")
    )
    return is_well_quoted(F.concat_ws("", opening_quote, "line", closing_quote))
