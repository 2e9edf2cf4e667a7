"""Tests for WARC archives: round trips, record format, file rollover, determinism and commits. All pages are synthetic."""

import gzip
import hashlib
import re
from base64 import b32encode

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException

from outlay import files
from outlay.llm.warc import ArchiveLayout, read_archive, write_archive
from outlay.llm.warc_records import build_compressed_record, parse_records
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    override_spark_conf,
    collect_tuples,
)
from tests.llm.corpus import generate_text, make_df_with_clashing_columns

SMALL_FILES = ArchiveLayout(least_shards=5, file_bytes=5000)
# A third of these pages have identical HTML.
SAMPLE_PAGES = [
    (n, f"https://a.example/{n}", generate_text(n if n % 3 else 0, 100))
    for n in range(-20, 70)
]


def make_pages_df(spark, rows):
    return make_df_with_clashing_columns(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )


def read_archive_bytes(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "a folder"
    return (
        archive_dir,
        write_archive(
            make_pages_df(spark, SAMPLE_PAGES), str(archive_dir), SMALL_FILES
        ).collect(),
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    tricky_html = "é\r\n\r\nWARC/1.1\r\n\x00"
    long_html = generate_text(1, 50_000)
    rows_and_records = [
        ((7, "http://a/", tricky_html), ("http://a/", "revisit", -3)),
        (
            (-3, "http://b/\r\nWARC-Type: x é", tricky_html),
            ("http://b/%0D%0AWARC-Type:%20x%20%C3%A9", "response", None),
        ),
        ((None, "http://c/", tricky_html), ("http://c/", "revisit", -3)),
        ((0, None, None), ("about:blank", "response", None)),
        ((2, "", ""), ("about:blank", "revisit", 0)),
        ((4, "http://d/", long_html), ("http://d/", "response", None)),
        ((4, "http://d/", long_html), ("http://d/", "revisit", 4)),
        ((4, "http://d/", "other"), ("http://d/", "response", None)),
    ]
    write_archive(
        make_pages_df(spark, [row for row, _ in rows_and_records]), str(tmp_path)
    )
    expected = []
    for (page_id, _, html), (url, record_type, refers_to) in rows_and_records:
        payload = (html or "").encode()
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                url,
                record_type,
                len(payload),
                digest,
                refers_to,
                payload if record_type == "response" else None,
            )
        )
    assert_same_rows(read_archive(spark, str(tmp_path)).drop("file"), expected)


def test_files_are_sorted_rolled_over_and_listed_in_manifest(archive):
    archive_dir, manifest = archive
    file_contents = read_archive_bytes(archive_dir)
    manifest_entries = {row.file: (row.bytes, row.sha256) for row in manifest}
    assert manifest_entries == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in file_contents.items()
    }
    assert (
        len({row.shard for row in manifest}) == 5 < len(file_contents)
        and max(map(len, file_contents.values())) <= 5000
    )
    assert not list(archive_dir.glob(".*.open"))

    text = gzip.decompress(b"".join(file_contents.values())).decode()
    assert list(map(int, re.findall(r"\nPage-ID: (\S+)", text))) == [
        page_id for page_id, *_ in SAMPLE_PAGES
    ]
    record_ids = re.findall(r"WARC-Type: (\w+)\r\nWARC-Record-ID: (\S+)", text)
    assert len({record_id for _, record_id in record_ids}) == len(SAMPLE_PAGES) + len(
        file_contents
    )
    assert {
        ("response", record_id)
        for record_id in re.findall(r"WARC-Refers-To: (\S+)", text)
    } <= set(record_ids)


def test_failed_write_is_not_committed_and_retry_is_deterministic(
    spark, archive, tmp_path, monkeypatch
):
    shuffled_df = make_pages_df(spark, SAMPLE_PAGES[::-1]).repartition(7)

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "move", raise_connection_error)
        write_archive(shuffled_df, str(tmp_path), SMALL_FILES)
    with pytest.raises(AnalysisException):
        read_archive(spark, str(tmp_path))
    with override_spark_conf(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}
    ):
        write_archive(shuffled_df, str(tmp_path), SMALL_FILES)
    assert read_archive_bytes(tmp_path) == read_archive_bytes(archive[0])

    first_file, second_file, *_ = read_archive_bytes(tmp_path)
    (tmp_path / first_file).write_bytes((tmp_path / second_file).read_bytes())
    with pytest.raises(PythonException, match="does not match the manifest"):
        read_archive(spark, str(tmp_path)).collect()


def test_committed_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, []), str(archive[0]))


def test_corrupt_records_are_rejected():
    # The corruption is synthetic.
    record = build_compressed_record({"WARC-Record-ID": "<urn:x>"}, b"block", level=1)
    assert [
        block for _, block in parse_records(bytes([byte]) for byte in record * 2)
    ] == [b"block"] * 2
    with pytest.raises(ValueError, match="ends inside"):
        list(parse_records([record[:-3]]))
    with pytest.raises(ValueError, match="digest"):
        list(
            parse_records(
                [gzip.compress(gzip.decompress(record).replace(b"block", b"black"))]
            )
        )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert collect_tuples(read_archive(spark, str(tmp_path))) == []
