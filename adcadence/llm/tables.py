"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adcadence.operators.frames import skew_aware_join
from adcadence.sources.scratch import materialize

# Join key for per-document results. The hash disambiguates rows with duplicate or null ids.
TEXT_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% of documents held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def text_hash() -> Column:
    """Return the ``text_hash`` column used in ``TEXT_KEY``."""
    return F.xxhash64("text").alias("text_hash")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete each step's shuffle files as soon as it completes.

    Steps that write their results to shared storage never reuse those files, so a job's peak disk
    usage is that of its largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def deduplicate_by_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the maximum ``order_col``.

    All rows with a null key are kept. If there are no duplicates, only the keys are shuffled.
    """
    key_counts = df.filter(F.col(key).isNotNull()).groupBy(key).count()
    duplicate_keys = key_counts.filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = materialize(duplicate_keys)
    keyed_rows = df.select(key, F.struct("*").alias("row"))
    max_row = F.max_by(
        "row", F.struct(f"row.{order_col}", F.col("row").cast("string"))
    ).alias("row")
    deduplicated = materialize(
        skew_aware_join(keyed_rows, duplicate_keys, [key], "left_semi")
        .groupBy(key)
        .agg(max_row)
    )
    return (
        keyed_rows.join(duplicate_keys, key, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` spans within each text."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace sorted, disjoint byte spans with ``replacement``. Null ``spans`` is a no-op."""

    def apply_replacements(encoded: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(spans["end"], 0),
            F.array_append(spans["start"], F.length(encoded)),
            lambda start, end: encoded.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, replacement)

    # Binary slicing avoids scanning from the start; as a lambda argument, the cast runs only once.
    replaced = F.transform(F.array(text.cast("binary")), apply_replacements)[0]
    return F.when(spans.isNull(), text).otherwise(replaced)
