"""Read and write a tokenized corpus as ORC files sorted by ascending ``doc_id``.

ORC run-length encodes the integer columns and stores statistics and a ``doc_id`` Bloom filter for every
row group. Readers can scan stripes in parallel, and predicate pushdown on ``doc_id`` skips the files,
stripes and row groups that cannot match.

    <folder>/tokens/   doc_id, shard, offset (token offset within the shard), n_tokens, token_ids
    <folder>/shards/   one row per shard with its global token offset; written last as the completion marker
"""

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, xxhash64, zeroifnull

from outlay.llm.arrays import build_list_array, flatten_lists
from outlay.llm.encoding import get_encoder, broadcast_tokenizer
from outlay.llm.workers import map_partitions, rebatch_texts

STRIPE_BYTES = 2**24
INDEX_STRIDE = 1_000
_BATCH_BYTES = 2**23
_TOKEN_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, token_ids array<int>"
)
_SHARD_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, shard_tokens long, shard_start long"


def _encode_shards(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in rebatch_texts(batches, _BATCH_BYTES):
            ids, offsets = flatten_lists(
                get_encoder(tokenizer_broadcast.value).encode(batch["text"])
            )
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(len(batch), shard, np.int32),
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": build_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    # Sort before encoding, since the texts take fewer bytes to shuffle than their token ids.
    sorted_docs = docs.select(col("doc_id").cast("long"), "text").orderBy(
        "doc_id", xxhash64("text")
    )
    return map_partitions(sorted_docs, encode_partition, _TOKEN_SCHEMA)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
    index_stride: int = INDEX_STRIDE,
) -> None:
    """Encode each document, append ``end_id``, and write the corpus to ``folder``, which must not already contain one.

    Null or empty text produces only ``end_id``. Null ids sort first, and duplicate ids are ordered by
    text hash. Other columns are ignored, and empty input produces an empty corpus.
    """
    orc_options = {
        "compression": "zstd",
        "orc.compression.zstd.level": 1,
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 100,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    _encode_shards(docs, tokenizer_path, end_id).write.options(**orc_options).orc(
        f"{folder}/tokens"
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    (
        _read_stored_tokens(docs.sparkSession, folder)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("documents"),
            F.sum("n_tokens").alias("shard_tokens"),
        )
        .withColumn(
            "shard_start", zeroifnull(F.sum("shard_tokens").over(preceding_shards))
        )
        .write.orc(f"{folder}/shards")
    )


def _read_stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{folder}/tokens")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` for each document.

    Filters on ``doc_id`` are pushed down to the ORC indexes. The broadcast side has one row per file.
    """
    shards = (
        spark.read.schema(_SHARD_SCHEMA)
        .orc(f"{folder}/shards")
        .select("shard", "shard_start")
    )
    return (
        _read_stored_tokens(spark, folder)
        .join(broadcast(shards), "shard")
        .select(
            "doc_id",
            (col("shard_start") + col("offset")).alias("start"),
            "n_tokens",
            "token_ids",
        )
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``token_ids`` with ``ids_crc32``, the CRC-32 of the ids serialized as little-endian 32-bit integers."""

    def checksum_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = flatten_lists(batch["token_ids"])
            checksums = [
                crc32(doc_tokens)
                for doc_tokens in np.split(ids.astype("<i4", copy=False), offsets[1:])[
                    :-1
                ]
            ]
            yield batch.drop_columns("token_ids").append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )

    selected = tokens.select("doc_id", "start", "n_tokens", "token_ids")
    return map_partitions(
        selected,
        checksum_partition,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )
