"""Shared streaming utilities: the file source, the output table and query startup.

No stream sets a watermark, because late data must never be dropped. State therefore grows with the
number of keys. It is stored off-heap in RocksDB, as one small entry per key.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, greatest, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketloom.functions.numeric import null_to_zero
from marketloom.session import temporary_settings
from marketloom.sources.files import StoragePath
from marketloom.sources.keyed_table import KeyedTable
from marketloom.sources.schemas import TABLES
from marketloom.sources.workspace import measured, create_small_dataframe

# Maximum files read from a table per micro-batch, so that a backlog is processed incrementally.
FILES_PER_BATCH = 1000

_BATCH_TIME_COL = "_batch_time"

# State store defaults. Values set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamingTable:
    """A running streaming query and the output table it maintains.

    Attributes:
        read: Returns the table as of the last completed batch.
    """

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        self.query.awaitTermination()
        return self.read()


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a directory of Parquet files as a stream, using the table's declared schema."""
    reader = spark.readStream.schema(TABLES[table_name].schema)
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(StoragePath(spark, folder).pattern)


def aggregate_with_new_flag(
    stream: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit one row per key per batch, with ``is_new`` true in the key's first batch.

    Intended for use with :func:`foreach_batch_exactly_once`.

    ``dropDuplicates`` would send all duplicates of a key to one task, whereas partial aggregation
    combines them before the shuffle. In a stream, ``current_timestamp`` is the batch timestamp,
    even on replay, so a key is new if all its rows so far have the same timestamp.
    """
    first_seen = F.min(_BATCH_TIME_COL)
    last_seen = F.max(_BATCH_TIME_COL)
    return (
        stream.withColumn(_BATCH_TIME_COL, current_timestamp())
        .groupBy(*key_cols)
        .agg(
            (first_seen == last_seen).alias("is_new"),
            last_seen.alias(_BATCH_TIME_COL),
            *aggregates,
        )
        # Spark fails to cache a batch it knows is sorted; this no-op on the key hides the ordering.
        .withColumns({name: greatest(name, name) for name in key_cols})
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row only in its first batch, using :func:`aggregate_with_new_flag`."""
    return aggregate_with_new_flag(stream, stream.columns).filter("is_new")


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointing next to its output so that it resumes on restart.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Without one, it
    stops after processing all available input.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_path = StoragePath(spark, folder) / "_checkpoint"
    settings = {
        name: spark.conf.get(name, default) for name, default in STATE_SETTINGS.items()
    }
    # A query copies the session config on start, so the original values can be restored right away.
    with temporary_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint_path.location)
            .trigger(**trigger)
            .start()
        )


def foreach_batch_exactly_once(
    stream: DataFrame,
    table: KeyedTable,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` exactly once per batch, passing the commit label it must merge with.

    Each batch runs as a regular batch query, where Spark can split a skewed join key, which it
    cannot do in a stateful stream. The label contains the batch ID and the latest batch timestamp.
    """
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_id, _, last_batch_time = (
            table.last_label().removeprefix("batch-").partition("-")
        )
        # Upstream state advances only if the batch is fully consumed, even when it is skipped.
        with measured(batch):
            if batch_id > int(last_batch_id or -1):
                label = f"batch-{batch_id}-{_advance_batch_time(batch, batch_id, int(last_batch_time or 0))}"
                # A union uses the session of its left side. This avoids the stream's own session,
                # which may have adaptive query execution disabled.
                process_batch(
                    create_small_dataframe(spark, [], batch.schema.toDDL()).union(
                        batch
                    ),
                    label,
                )

    writer = stream.writeStream.outputMode("update").foreachBatch(on_batch)
    return start(spark, writer, table.folder, interval)


def upsert_running_totals(
    increments: DataFrame,
    table: KeyedTable,
    derived_cols: Mapping[str, Column],
    label: str,
) -> None:
    """Add ``increments`` (one row per key) to the stored totals and recompute ``derived_cols``."""
    totals = {
        field.name: add_stored_value(field.name).cast(field.dataType)
        for field in increments.drop(*table.key).schema
    }
    table.update(
        increments, lambda df: df.withColumns(totals).withColumns(derived_cols), label
    )


def add_stored_value(col_name: str) -> Column:
    """Return the batch value plus the stored value, for use in :meth:`KeyedTable.update`."""
    return col(col_name) + null_to_zero(col("stored")[col_name])


def _advance_batch_time(batch: DataFrame, batch_id: int, last_batch_time: int) -> int:
    """Return the batch timestamp in microseconds if any key is new, else ``last_batch_time``."""
    if _BATCH_TIME_COL not in batch.columns:
        return last_batch_time
    new_row = batch.filter("is_new").select(unix_micros(_BATCH_TIME_COL)).first()
    if new_row and new_row[0] <= last_batch_time:
        raise RuntimeError(
            f"The clock did not advance for batch {batch_id}, so rows could count twice. Correct "
            f"it, take away the file _checkpoint/offsets/{batch_id} and start the stream again"
        )
    return new_row[0] if new_row else last_batch_time
