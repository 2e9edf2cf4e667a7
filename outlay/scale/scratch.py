"""Intermediate results materialized to shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from outlay.files import TemporaryFolder

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_TEXT_TYPES = (StringType, BinaryType)
_NESTED_TYPES = (ArrayType, MapType, StructType)

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="outlay-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def _create_scoped_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    folder = TemporaryFolder(spark, get_shared_root(spark), f"outlay-{purpose}")
    if (scope := _current_scope.get()) is not None:
        scope.callback(folder.remove)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder on shared storage, removed when its ``scratch_scope`` or the application exits."""
    return _create_scoped_folder(spark, purpose).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created in this context on exit, so they do not accumulate in long-running jobs.

    Any results that depend on them must be written elsewhere before the context exits.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


@dataclass(frozen=True)
class Stored:
    """A DataFrame on shared storage, with its row count and text size in bytes as measured at write time.

    ``discard`` deletes the scratch files before the scope exits. Call it only after the last read.
    """

    rows: DataFrame
    row_count: int
    text_bytes: int
    metrics: dict[str, Any]
    discard: Callable[[], None]

    @property
    def byte_size(self) -> int:
        """Estimated in-memory size in bytes, which cannot be inferred from the compressed file size."""
        schema = self.rows.schema
        has_text = any(
            isinstance(field.dataType, _TEXT_TYPES + _NESTED_TYPES) for field in schema
        )
        return (
            self.row_count * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(schema))
            + has_text * self.text_bytes
        )

    def narrowed(self, rows: DataFrame) -> "Stored":
        """Return a copy that reuses these statistics as upper bounds for ``rows``, e.g. a filter or projection."""
        return replace(self, rows=rows)


def _estimate_text_bytes(schema: StructType) -> Column:
    size = lit(0).cast("long")
    for field in schema:
        if isinstance(field.dataType, _TEXT_TYPES):
            size += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, _NESTED_TYPES):
            size += (
                zeroifnull(octet_length(col(field.name).cast("string"))) * _FIELD_BYTES
            )
    return size


def materialize(rows: DataFrame, **metrics: Column) -> Stored:
    """Write ``rows`` to scratch storage to truncate lineage, collecting aggregate ``metrics`` during the write."""
    spark = rows.sparkSession
    folder = _create_scoped_folder(spark, "step")
    path = f"{folder.path}/rows"
    observation = Observation()
    rows.observe(
        observation,
        count("*").alias("row_count"),
        F.sum(_estimate_text_bytes(rows.schema)).alias("text_bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).write.parquet(path)
    observed_metrics = observation.get
    return Stored(
        rows=spark.read.schema(rows.schema).parquet(path),
        row_count=observed_metrics["row_count"],
        text_bytes=observed_metrics["text_bytes"] or 0,
        metrics={name: observed_metrics[name] for name in metrics},
        discard=folder.remove,
    )


def measure(rows: DataFrame, **metrics: Column) -> Stored:
    """Collect the same statistics as ``materialize`` for already stored data, such as a table, without copying it."""
    row_count, text_bytes, *metric_values = rows.agg(
        count("*"), F.sum(_estimate_text_bytes(rows.schema)), *metrics.values()
    ).first()
    return Stored(
        rows,
        row_count,
        text_bytes or 0,
        dict(zip(metrics, metric_values)),
        discard=lambda: None,
    )
