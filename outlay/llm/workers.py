"""Helpers for running this package's Arrow functions on executors in batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from outlay.scale.shipping import ship_library

BATCH_BYTES = 2**21
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _prepare_workers(spark: SparkSession) -> None:
    ship_library(spark)
    # Spark defaults to Arrow batches of up to 64 MB, and the JVM and Python worker each hold several copies.
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "6m")


def balanced_spans(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Split items into (start, stop) spans of similar total size. Each may exceed ``budget`` by less than one item."""
    if not len(sizes):
        return
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    total = max(int(offsets[-1] + sizes[-1]), 1)
    span_ids = offsets * -(-total // budget) // total
    starts = np.flatnonzero(np.diff(span_ids, prepend=-1)).tolist()
    yield from zip(starts, [*starts[1:], len(sizes)])


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Ship this library to the executors and apply ``func`` with ``mapInArrow``."""
    _prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def rebatch_texts(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``batch_bytes`` of ``text`` each, replacing null texts with empty strings."""
    for batch in batches:
        texts = batch["text"].fill_null("").cast(pa.string())
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", texts)
        for start, stop in balanced_spans(
            pc.binary_length(texts).to_numpy(), batch_bytes
        ):
            yield batch[start:stop]


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.StringArray], dict[str, pa.Array | np.ndarray]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` computes per batch, described by the DDL string ``schema``.

    Results are streamed to the JVM batch by batch, so they may be large. All other columns also pass through Python.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_texts(batches, batch_bytes):
            passthrough_columns = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(passthrough_columns | func(batch["text"]))

    passthrough_fields = [
        f"`{name}` {dtype}" for name, dtype in docs.dtypes if name != "text"
    ]
    return map_partitions(
        docs, process_partition, ", ".join([*passthrough_fields, schema])
    )


def measure_texts(
    docs: DataFrame,
    func: Callable[[pa.StringArray], dict[str, pa.Array | np.ndarray]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Like ``map_texts``, but for small results. Other columns stay in the JVM, so they may be of any size or type."""

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = rebatch_texts([pa.record_batch({"text": texts})], batch_bytes)
        return pa.concat_arrays(
            [
                pa.record_batch(func(batch["text"])).to_struct_array()
                for batch in batches
            ]
        )

    _prepare_workers(docs.sparkSession)
    # Mark the UDF nondeterministic so that predicate pushdown does not evaluate it a second time.
    measure_udf = arrow_udf(process_batch, schema).asNondeterministic()
    return docs.withColumn("text", measure_udf("text")).select(
        *docs.drop("text").columns, "text.*"
    )
