"""Read input tables as streams and apply each micro-batch to stored tables exactly once."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from adcadence.functions.times import day_of
from adcadence.operators.frames import null_safe_semi_join, null_safe_anti_join
from adcadence.sources.layout import TableLayout
from adcadence.sources.schemas import Tables, get_schema_ddl
from adcadence.sources.scratch import create_scratch_folder
from adcadence.sources.store import Progress, StoredTable, Warehouse

_AQE_SETTING = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size limits for a file stream.

    Batches are limited by ``max_files`` if set, otherwise by ``max_bytes``. If ``every`` is set,
    e.g. to ``"5 minutes"``, the job runs until stopped; otherwise it exits once it has caught up.
    """

    max_bytes: int = 256 * 2**30
    max_files: int | None = None
    every: str | None = None

    @property
    def source_options(self) -> dict[str, str]:
        """Options for the file source.

        Overrides ``maxFileAge``, which by default skips files over a week older than the newest.
        """
        age_options = {"maxFileAge": "36500d"}
        if self.max_files:
            return {**age_options, "maxFilesPerTrigger": str(self.max_files)}
        return {**age_options, "maxBytesPerTrigger": str(self.max_bytes)}

    def run(self, writer: DataStreamWriter, checkpoint_dir: str) -> None:
        """Run a query from its checkpoint and await termination, stopping it if interrupted."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
        try:
            while not query.awaitTermination(1):
                continue
        finally:
            query.stop()


class CheckpointMismatch(RuntimeError):
    """A table was written under a different checkpoint, so batch IDs aren't comparable."""


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes that are safe to replay.

    Each table commits the batch ID with its data. If the job fails between two writes, the replay
    skips the tables that already committed the batch and writes to the rest.
    """

    rows: DataFrame
    number: int
    query_id: str
    warehouse: Warehouse

    def table(self, name: str, layout: TableLayout = TableLayout()) -> StoredTable:
        """Return the named table, raising if it belongs to another streaming query."""
        table = self.warehouse.table(name, layout)
        if table.progress.get("query_id", self.query_id) != self.query_id:
            raise CheckpointMismatch(f"{table.path} belongs to another streaming query")
        return table

    def is_new_to(self, table: StoredTable) -> bool:
        """Return True if this batch has not been committed to the table yet."""
        return table.progress.get("batch", -1) < self.number

    def append(self, table: StoredTable, df: DataFrame) -> None:
        """Append rows unless this batch is already committed to the table."""
        if self.is_new_to(table):
            table.append(df, self._progress)

    def upsert(
        self, table: StoredTable, df: DataFrame, remove: DataFrame | None = None
    ) -> None:
        """Upsert rows unless this batch is already committed to the table."""
        if self.is_new_to(table):
            table.upsert(df, self._progress, remove)

    def append_unseen(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Deduplicate ``df``, then append and return the rows not already in the table.

        Duplicates share a date, so a date-partitioned table is scanned only for dates in ``df``.
        """
        new_df = df.distinct()
        if table.exists:
            time_col = table.layout.dated_by
            existing_df = (
                table.read_days(get_affected_days(df, time_col))
                if time_col
                else table.read()
            )
            new_df = null_safe_anti_join(new_df, existing_df)
        self.append(table, new_df)
        return table.last_written()

    def affected(self, existing_df: DataFrame, keys: DataFrame) -> DataFrame:
        """Filter existing rows to the keys this batch affects. The first batch affects all keys."""
        return null_safe_semi_join(existing_df, keys) if self.number else existing_df

    @property
    def _progress(self) -> Progress:
        return {"query_id": self.query_id, "batch": self.number}


def stream_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str], pace: Pace
) -> Tables:
    """Read each ``<name>.parquet``, a single file or a landing directory, as a stream."""

    def read_stream(name: str) -> DataFrame:
        # The file source requires a directory or glob; the braces turn either path into a glob.
        reader = spark.readStream.schema(get_schema_ddl(name)).options(
            **pace.source_options
        )
        return reader.parquet(f"{data_dir}/{{{name}.parquet}}")

    return {name: read_stream(name) for name in names}


def run_batches(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    warehouse: Warehouse,
    pace: Pace,
) -> None:
    """Process a stream with ``foreachBatch``, checkpointing in the warehouse directory."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch = MicroBatch(
            batch_df.persist(), batch_id, query_id, Warehouse(session, warehouse.path)
        )
        original_aqe = session.conf.get(_AQE_SETTING)
        try:
            # Force full evaluation so that state is committed; a replay might otherwise skip it.
            batch_df.count()
            # Spark disables AQE for stateful streams, but joins need it to handle skewed keys.
            session.conf.set(_AQE_SETTING, stream.sparkSession.conf.get(_AQE_SETTING))
            process_batch(batch)
        finally:
            session.conf.set(_AQE_SETTING, original_aqe)
            batch_df.unpersist()

    writer = stream.writeStream.foreachBatch(handle_batch).outputMode("update")
    pace.run(writer, f"{warehouse.path}/checkpoint")


def run_repeatedly(
    spark: SparkSession, run_step: Callable[[], None], pace: Pace
) -> None:
    """Run a step that tracks its own progress, either once or on each trigger of a rate stream."""
    if not pace.every:
        run_step()
        return
    rate_stream = spark.readStream.format("rate-micro-batch").load(rowsPerBatch=1)
    pace.run(
        rate_stream.writeStream.foreachBatch(lambda *_: run_step()),
        create_scratch_folder(spark).path,
    )


def get_affected_days(
    df: DataFrame, time_col: str, margin: timedelta | None = None
) -> DataFrame:
    """Return each row's date, or the dates within ``margin`` (minutes at most) of its timestamp."""
    if not margin:
        return df.select(day_of(time_col))
    bounds = F.col(time_col) - F.lit(margin), F.col(time_col) + F.lit(margin)
    return df.select(F.explode(F.array(*map(day_of, bounds))))
