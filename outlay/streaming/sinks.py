"""Exactly-once table sinks for micro-batches.

After a failure, Spark retries the unfinished batch with the same batch id and rows. Every batch
write must therefore be idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from outlay.columns import BATCH, YEAR
from outlay.plans.maintenance import compact
from outlay.scale.scratch import scratch_scope
from outlay.sources.lake import Lake
from outlay.sources.tables import Table

BY_YEAR_AND_BATCH = (YEAR, BATCH)
BATCHES_BETWEEN_COMPACTIONS = 100


def add_batch_field(schema: StructType) -> StructType:
    """Return the schema extended with the ``BATCH`` column that ``append_batch`` adds."""
    return StructType([*schema, StructField(BATCH, LongType())])


def compact_periodically(table: Table, batch_id: int) -> None:
    """Compact the table periodically so file and partition counts scale with rows rather than batches."""
    if batch_id and batch_id % BATCHES_BETWEEN_COMPACTIONS == 0:
        compact(table)


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Add a batch to a table partitioned by ``BATCH``. A repeated batch replaces its own partitions."""
    if batch_id == 0 and any(partition[-1] for partition in table.partitions()):
        raise RuntimeError(
            f"{table.full_name} holds batches that the stream's checkpoint does not know; "
            "restore the checkpoint or start with a new table"
        )
    table.replace_partitions(rows.withColumn(BATCH, lit(batch_id)))
    compact_periodically(table, batch_id)


@dataclass(frozen=True)
class StreamingJob:
    """A configured stream writer and its target table."""

    table: Table
    writer: DataStreamWriter

    @classmethod
    def writing(
        cls,
        lake: Lake,
        table: Table,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> "StreamingJob":
        """Create a job that calls ``write_batch`` with each micro-batch and its batch id."""

        def write_and_clean_up(rows: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                write_batch(rows, batch_id)

        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            write_and_clean_up
        )
        return cls(
            table, writer.option("checkpointLocation", lake.checkpoint_for(table))
        )

    def start(self, interval: str) -> StreamingQuery:
        """Start the query with a processing-time trigger such as ``"1 minute"``. It runs until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def drain(self) -> None:
        """Process all input that has arrived since the last run, then stop."""
        query = self.writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
