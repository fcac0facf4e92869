"""Apply vectorized functions to text in slices, bounding task memory regardless of input size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from adcadence.llm.arrays import lengths_to_offsets, run_starts

SLICE_SIZE = 1 << 20
ROWS_PER_BATCH = 256
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, where executor memory is most constrained.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def sanitize_utf8(column: Column | str = "text") -> Column:
    """Return a text column with invalid UTF-8 sequences replaced by U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(text.cast("string")).alias("text")


def iter_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return slices of about ``slice_size`` bytes or list elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    starts = run_starts(lengths_to_offsets(lengths)[:-1] // slice_size).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Map each slice of a DataFrame with a ``text`` column to the columns returned by ``func``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                yield pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)

    configure_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", sanitize_utf8()).mapInArrow(process_batches, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    data_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per text in a slice."""
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    @F.arrow_udf(data_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(texts[s])).cast(arrow_type)
            for s in iter_slices(texts, slice_size)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    configure_arrow_batch_size(SparkSession.active())
    return lambda text: process_texts(sanitize_utf8(text))


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples. Intended for file I/O."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for offset in range(0, len(batch), ROWS_PER_BATCH):
                columns = batch.slice(offset, ROWS_PER_BATCH).columns
                yield from zip(*(column.to_pylist() for column in columns))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(iter_rows(batches))
        while batch_rows := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)
