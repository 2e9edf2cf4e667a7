"""Read and write sharded WARC archives whose bytes depend only on the pages and the layout.

Records are sorted by page id and split into shards by exact cumulative size, so the output is unaffected
by input partitioning or task retries. Payloads are deduplicated: each is stored once, and later duplicates
become revisit records. Files are written to temporary paths and renamed when complete, and the manifest
is committed last, also by rename. Readers only see files listed in the manifest.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha1, sha256
from itertools import groupby, islice
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    get,
    isnull,
    left,
    length,
    lit,
    lpad,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from outlay import files
from outlay.llm import warc_records as records
from outlay.llm.workers import map_partitions
from outlay.scale.joins import lookup_join, get_shuffle_partitions
from outlay.scale.ordering import ordered_scan
from outlay.scale.scratch import Stored, materialize, scratch_scope

MANIFEST = "manifest"
_HEADER_BYTES = 500
_READ_BYTES = 2**14
_BATCH_ROWS = 256
_MANIFEST_SCHEMA = "file string, shard long, records long, bytes long, sha256 string"
_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, file string"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, naming and compression settings for an archive.

    Each shard is written by one task and holds about ``shard_bytes`` uncompressed, or less if needed to
    reach ``least_shards`` shards. A file rolls over before its compressed size would exceed ``file_bytes``,
    but always contains at least one page. ``date`` is the WARC-Date of every record.
    """

    prefix: str = "pages"
    date: str = "1970-01-01T00:00:00Z"
    shard_bytes: int = 2**32
    least_shards: int = 24
    file_bytes: int = 10**9
    compression_level: int = 4


def _with_sort_key(pages: DataFrame) -> DataFrame:
    """Add a ``key`` column that sorts by page id, nulls last, and is equal only for identical pages."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    df = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    sortable_id = lpad(F.hex(col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    content_hash = left(F.sha1(concat_ws(" ", "digest", "url")), lit(24))
    return df.withColumn(
        "key", concat(coalesce(sortable_id, lit("N" * 16)), content_hash)
    )


def _find_revisit_targets(metadata_df: DataFrame) -> DataFrame:
    """Map each key with a duplicated payload to the first page that has that payload."""
    first_page = F.min(struct("key", "page_id", "url")).alias("first")
    duplicates_df = (
        metadata_df.groupBy("digest")
        .agg(first_page, F.sum("copies").alias("copies"))
        .where("copies > 1")
    )
    targets = materialize(duplicates_df.select("digest", "first"))
    return lookup_join(metadata_df.select("key", "digest"), targets, ["digest"]).select(
        "key", "first"
    )


def _compute_shard_boundaries(metadata: Stored, layout: ArchiveLayout) -> list[str]:
    """Return the start key of each shard after the first. Collects one short string per ``shard_bytes`` of pages."""
    total_bytes = metadata.metrics["total"] or 0
    shard_bytes = max(
        1, min(layout.shard_bytes, -(-total_bytes // layout.least_shards))
    )
    cumulative_df = ordered_scan(
        metadata.rows.select("key", "size"), [], ["key"], sums=["size"]
    )
    starts_df = cumulative_df.groupBy(
        expr(f"(running_size - size) DIV {shard_bytes}")
    ).agg(F.min("key").alias("key"))
    return sorted(row.key for row in starts_df.collect())[1:]


def _with_shard(df: DataFrame, boundaries: list[str]) -> DataFrame:
    """Add ``shard``, the number of boundaries <= ``key``, using a binary search with one projection per step."""
    df = df.withColumn("shard", lit(0))
    boundary_array = split(lit(",".join(boundaries)), ",")
    for power in reversed(range(len(boundaries).bit_length())):
        candidate_shard = col("shard") + 2**power
        reaches_boundary = get(boundary_array, candidate_shard - 1) <= col("key")
        df = df.withColumn(
            "shard", when(reaches_boundary, candidate_shard).otherwise(col("shard"))
        )
    return df


def _build_page_record(
    page: dict, copy_index: int, revisit_target: dict | None, layout: ArchiveLayout
) -> bytes:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": records.record_id(f"{page['key']}/{copy_index}"),
        "WARC-Date": layout.date,
        "WARC-Target-URI": records.target_uri(page["url"]),
        "WARC-Payload-Digest": records.format_digest(bytes.fromhex(page["digest"])),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    block = records.build_http_headers(len(page["payload"]))
    if revisit_target is None or (revisit_target["key"], 0) == (
        page["key"],
        copy_index,
    ):
        return records.build_compressed_record(
            headers, block + page["payload"], layout.compression_level
        )
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": records.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": records.record_id(f"{revisit_target['key']}/0"),
        "WARC-Refers-To-Target-URI": records.target_uri(revisit_target["url"]),
        "WARC-Refers-To-Date": layout.date,
        "Refers-To-Page-ID": revisit_target["page_id"],
    }
    return records.build_compressed_record(headers, block, layout.compression_level)


def _iter_page_records(rows: Iterable[dict], layout: ArchiveLayout) -> Iterator[bytes]:
    """Yield WARC records for rows sorted by key. A key's revisit target row must directly precede its pages."""
    for _, key_rows in groupby(rows, itemgetter("key")):
        revisit_target, copy_index = None, 0
        for row in key_rows:
            if row["first"] is not None:
                revisit_target = row["first"]
            else:
                yield _build_page_record(row, copy_index, revisit_target, layout)
                copy_index += 1


def _build_warcinfo_record(filename: str, layout: ArchiveLayout) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": records.record_id(f"{filename}/{layout.date}"),
        "WARC-Date": layout.date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: outlay\r\nformat: WARC File Format 1.1\r\n"
    return records.build_compressed_record(headers, block, layout.compression_level)


def _file_system(folder: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    if folder.startswith("file:"):
        return LocalFileSystem(), folder.removeprefix("file:")
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _commit_file(
    file_system: FileSystem, temp_path: str, final_path: str, expected_size: int
) -> None:
    """Rename a file to its final path. A previous attempt may have committed it already, and HDFS won't overwrite."""
    try:
        file_system.move(temp_path, final_path)
    except OSError:
        if file_system.get_file_info(final_path).size != expected_size:
            raise
        file_system.delete_file(temp_path)


def _write_shard(
    shard: int, page_records: Iterator[bytes], folder: str, layout: ArchiveLayout
) -> Iterator[dict]:
    """Write a shard's files and yield a manifest entry for each."""
    file_system, root = _file_system(folder)
    file_system.create_dir(root)
    record, part = next(page_records, None), 0
    while record is not None:
        filename = f"{layout.prefix}-{shard:06d}-{part:05d}.warc.gz"
        temp_path = f"{root}/.{filename}.{uuid4().hex}.open"
        warcinfo = _build_warcinfo_record(filename, layout)
        checksum = sha256(warcinfo)
        size = len(warcinfo)
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            stream.write(warcinfo)
            while record is not None and (
                not record_count or size + len(record) <= layout.file_bytes
            ):
                stream.write(record)
                checksum.update(record)
                size, record_count, record = (
                    size + len(record),
                    record_count + 1,
                    next(page_records, None),
                )
        _commit_file(file_system, temp_path, f"{root}/{filename}", size)
        yield {
            "file": filename,
            "shard": shard,
            "records": record_count,
            "bytes": size,
            "sha256": checksum.hexdigest(),
        }
        part += 1


def write_archive(
    pages: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) and return the manifest, one row per file.

    Among pages with identical html, the one with the smallest id becomes a response record and the rest become
    revisit records, as do duplicate rows. Null html is written as an empty payload, null ids sort last, other
    columns are ignored, and empty input gives an empty manifest. Payloads are shuffled once. A failed run can be
    retried in the same folder, but a committed archive is never overwritten.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if MANIFEST in files.list_child_names(spark, folder):
        raise FileExistsError(f"{folder} already holds an archive")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _BATCH_ROWS)
            for batch in batches
            for offset in range(0, len(batch), _BATCH_ROWS)
        )
        for shard, rows in groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("shard")
        ):
            yield pa.RecordBatch.from_pylist(
                list(
                    _write_shard(
                        shard, _iter_page_records(rows, layout), folder, layout
                    )
                )
            )

    keyed_df = _with_sort_key(pages)
    temp_manifest_path = f"{folder}/_{MANIFEST}-{uuid4().hex}"
    with scratch_scope():
        metadata = materialize(
            keyed_df.groupBy("key", "page_id", "url", "digest").agg(
                count("*").alias("copies"),
                F.sum(length("payload") + _HEADER_BYTES).alias("size"),
            ),
            total=F.sum("size"),
        )
        boundaries = _compute_shard_boundaries(metadata, layout)
        # Union the revisit targets and sort them next to their pages to avoid passing payloads through a join.
        sorted_df = (
            _with_shard(
                keyed_df.unionByName(
                    _find_revisit_targets(metadata.rows), allowMissingColumns=True
                ),
                boundaries,
            )
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions("key", isnull("first"))
        )
        map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA).write.json(
            temp_manifest_path
        )
    files.move(spark, temp_manifest_path, f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed archive's manifest: one row per file with its shard, page count, size and SHA-256."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{folder}/{MANIFEST}", mode="FAILFAST"
    )


def _read_verified_chunks(folder: str, entry: dict) -> Iterator[bytes]:
    file_system, root = _file_system(folder)
    checksum = sha256()
    with file_system.open_input_stream(
        f"{root}/{entry['file']}", compression=None, buffer_size=2**20
    ) as stream:
        while chunk := stream.read(_READ_BYTES):
            checksum.update(chunk)
            yield chunk
    if checksum.hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} does not match the manifest")


def _read_pages(folder: str, entry: dict) -> Iterator[dict]:
    for headers, block in records.parse_records(_read_verified_chunks(folder, entry)):
        if headers["WARC-Type"] == "warcinfo":
            continue
        http_headers, payload = records.split_headers(block)
        is_response = headers["WARC-Type"] == "response"
        digest = (
            records.format_digest(sha1(payload).digest())
            if is_response
            else headers["WARC-Payload-Digest"]
        )
        page_id, refers_to = (
            headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": headers["WARC-Target-URI"],
            "record_type": headers["WARC-Type"],
            "payload_bytes": (
                len(payload) if is_response else int(http_headers["Content-Length"])
            ),
            "payload_digest": digest.removeprefix("sha1:"),
            "refers_to": refers_to and int(refers_to),
            "file": entry["file"],
            "payload": payload if is_response else None,
        }


def read_archive(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read a committed archive as one row per page record. A file or record checksum mismatch raises an error.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. For revisit records,
    ``payload`` is null and ``refers_to`` is the id of the page that stores it.
    """
    folder = files.qualify_path(spark, folder)
    schema_ddl = _PAGE_SCHEMA + ", payload binary" * with_payload
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for entry in batch.to_pylist()
            for page in _read_pages(folder, entry)
        )
        while page_batch := list(islice(pages, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(page_batch, arrow_schema)

    manifest_df = read_manifest(spark, folder).repartitionById(
        get_shuffle_partitions(spark), col("shard").cast("int")
    )
    return map_partitions(manifest_df, read_partition, schema_ddl)
