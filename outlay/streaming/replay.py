"""Replay stored rows into a folder in batches, to backfill or test a stream."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from outlay.files import list_child_names, move
from outlay.scale.scratch import create_scratch_folder
from outlay.sources.landing import land_reports
from outlay.streaming.sinks import StreamingJob

NUM_BATCHES = 3


def _assign_batch(columns: list[str], num_batches: int) -> Column:
    """Assign each row to a batch by hash, so batches are not ordered by time or id."""
    return pmod(xxhash64(*columns), lit(num_batches))


@dataclass(frozen=True)
class Feed:
    """Batches of files that are staged in ``waiting`` and moved to ``inbox`` one at a time."""

    spark: SparkSession
    layout: StructType
    waiting: str
    inbox: str

    @classmethod
    def _empty(cls, df: DataFrame) -> "Feed":
        spark = df.sparkSession
        return cls(
            spark,
            df.schema,
            create_scratch_folder(spark, "waiting"),
            create_scratch_folder(spark, "inbox"),
        )

    @classmethod
    def of_rows(cls, df: DataFrame, num_batches: int = NUM_BATCHES) -> "Feed":
        """Stage all rows as batches of Parquet files."""
        feed = cls._empty(df)
        batched_df = df.withColumn("delivery", _assign_batch(df.columns, num_batches))
        batched_df.write.parquet(feed.waiting, mode="append", partitionBy="delivery")
        return feed

    @classmethod
    def of_reports(cls, lines_df: DataFrame, num_batches: int = NUM_BATCHES) -> "Feed":
        """Stage all report lines as batches of complete CSV reports."""
        feed = cls._empty(lines_df)
        batched_df = lines_df.withColumn(
            "delivery", _assign_batch(["file_path"], num_batches)
        )
        land_reports(batched_df, feed.waiting, ["delivery"], manifest_folder=feed.inbox)
        return feed

    def stream(self) -> DataFrame:
        """Stream the Parquet batches as they arrive in the inbox."""
        return self.spark.readStream.schema(self.layout).parquet(
            self.inbox, recursiveFileLookup=True
        )

    def deliver(self) -> bool:
        """Move the next batch to the inbox. Return False if none remain."""
        batch_dirs = [
            name
            for name in list_child_names(self.spark, self.waiting)
            if name.startswith("delivery=")
        ]
        if batch_dirs:
            move(
                self.spark,
                f"{self.waiting}/{batch_dirs[0]}",
                f"{self.inbox}/{batch_dirs[0]}",
            )
        return bool(batch_dirs)


def replay(job: StreamingJob, *feeds: Feed) -> DataFrame:
    """Run the job on each staged batch in turn and return the final contents of its table.

    The job stops after each batch and resumes from its checkpoint for the next.
    """
    while sum(feed.deliver() for feed in feeds):
        job.drain()
    return job.table.read()
