"""Tests for token counting, encoding, decoding and storage, using the tokenizers library on full texts as the reference."""

import json
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from outlay.llm.arrays import build_string_array, flatten_strings
from outlay.llm.chunk_reuse import (
    ChunkCodec,
    find_chunk_boundaries,
    decode_documents,
    encode_documents,
    encode_shared_chunks,
)
from outlay.llm.encoding import Encoder, broadcast_tokenizer
from outlay.llm.inputs import BYTE_BPE, WORD_BPE, tokenizer_path
from outlay.llm.token_counts import count_in_segments, count_tokens
from outlay.llm.token_files import read_token_files, with_checksums, write_token_files
from outlay.llm.workers import balanced_spans
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    override_spark_conf,
    make_df_from_columns,
    collect_tuples,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

FRAGMENTS = [
    *" \n\t\r'.,|<>1sA\xa0\x85\u2003\u3000\u0301\x1cΣ日😀",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
    "ing" * 7,
]
TRICKY_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=60
).map("".join)
TRICKY_TEXTS = st.lists(TRICKY_TEXT, max_size=5)


def read_tokenizer_definition(name):
    return Path(tokenizer_path(name).removeprefix("file://")).read_text()


@cache
def load_reference_tokenizer(name):
    return Tokenizer.from_str(read_tokenizer_definition(name))


@cache
def make_small_cache_encoder(name):
    return Encoder(read_tokenizer_definition(name), remembered_bytes=2_000)


@cache
def codec():
    return ChunkCodec(make_small_cache_encoder(BYTE_BPE))


def get_reference_token_ids(text, name=BYTE_BPE):
    return (
        load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@given(TRICKY_TEXTS)
@examples(deadline=None)
def test_splitting_at_safe_boundaries_preserves_tokens(name, texts):
    encoder = make_small_cache_encoder(name)
    batch = pa.array(["skipped", *texts])[1:]
    expected = [get_reference_token_ids(text, name) for text in texts]
    assert encoder.cuts_safely and encoder.encode(batch).to_pylist() == expected
    assert count_in_segments(encoder, batch, batch_bytes=8).tolist() == list(
        map(len, expected)
    )


def test_tokenizer_without_known_safe_boundaries_encodes_full_texts():
    definition = json.loads(read_tokenizer_definition(BYTE_BPE))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(definition))
    text = "one\ntwo three"
    assert not encoder.cuts_safely
    assert encoder.encode(pa.array([text])).to_pylist() == [
        encoder.tokenizer.encode(text).ids
    ]
    with pytest.raises(ValueError, match="byte-level"):
        ChunkCodec(encoder)


def test_batches_are_balanced_by_bytes():
    assert list(balanced_spans(np.array([10] * 11), budget=100)) == [(0, 6), (6, 11)]
    assert list(balanced_spans(np.array([1, 500, 1, 1]), budget=100)) == [
        (0, 2),
        (2, 4),
    ]
    assert list(balanced_spans(np.array([0, 0]), budget=100)) == [(0, 2)]


def test_count_tokens_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_path(BYTE_BPE), batch_bytes=20_000
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(get_reference_token_ids(text)))
            for doc_id, text in rows
        ],
    )


@given(TRICKY_TEXTS, st.sampled_from([4, 16, 64]))
@examples(deadline=None, max_examples=200)
def test_chunked_encoding_matches_full_text_encoding(texts, chunk_bytes):
    encoded = codec().encode(pa.array(texts, pa.string()), {}, chunk_bytes)
    assert encoded.to_pylist() == list(map(get_reference_token_ids, texts))
    assert codec().decode(encoded).to_pylist() == texts


def test_chunk_boundaries_are_content_defined_and_can_split_tokens():
    def split_into_chunks(text):
        content, offsets = flatten_strings(pa.array([text]))
        return build_string_array(
            content, find_chunk_boundaries(content, offsets, 128)
        ).to_pylist()

    passage = generate_text(1, 1500)
    chunks = split_into_chunks(passage)
    shifted_chunks = split_into_chunks(f"{generate_text(2, 33)} {passage} more")
    assert len(chunks) > 40 and set(chunks[2:-1]) <= set(shifted_chunks)
    assert [
        token for chunk in chunks for token in get_reference_token_ids(chunk)
    ] != get_reference_token_ids(passage)


def test_chunks_shared_across_partitions_are_encoded_once_within_budget(spark):
    passage = generate_text(0, 1000)
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{generate_text(n, 40 + n)} {passage} {generate_text(n + 9, 300)}")
            for n in range(1, 4)
        ],
    )
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path(BYTE_BPE))
    shared_chunks = encode_shared_chunks(
        docs_df, tokenizer_broadcast, chunk_bytes=256, budget=10**6
    )
    assert sum(map(len, shared_chunks)) > 0.7 * len(passage)
    assert all(
        chunk in passage and ids == np.int32(get_reference_token_ids(chunk)).tobytes()
        for chunk, ids in shared_chunks.items()
    )
    assert (
        0
        < sum(
            len(chunk.encode())
            for chunk in encode_shared_chunks(docs_df, tokenizer_broadcast, 256, 3000)
        )
        <= 3000
    )


def test_encode_decode_round_trips_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (200 + n, f"{generate_text(n, 9)} {generate_text(1, 900)}")
            for n in range(3)
        ),
    ]
    encoded_df = encode_documents(
        make_documents_df(spark, rows),
        tokenizer_path(BYTE_BPE),
        True,
        shared_text_bytes=4000,
    )
    assert_same_rows(
        encoded_df,
        [(doc_id, get_reference_token_ids(text), text or "") for doc_id, text in rows],
    )


def test_decode_handles_invalid_token_sequences(spark):
    partial_char_ids = get_reference_token_ids("😀")[:1]
    sequences = [
        partial_char_ids + get_reference_token_ids(" x"),
        [50256, 60000, 13],
        [],
        [13, None, -4],
        None,
    ]
    decoded_df = decode_documents(
        make_df_from_columns(spark, doc_id=range(5), token_ids=sequences),
        tokenizer_path(BYTE_BPE),
    )
    expected = [
        load_reference_tokenizer(BYTE_BPE).decode(ids, skip_special_tokens=False)
        for ids in sequences[:3]
    ]
    assert_same_rows(decoded_df, list(enumerate([*expected, ".", ""])))


def test_token_files_store_edge_case_rows_sorted_by_doc_id(spark, tmp_path):
    rows = make_edge_case_rows()
    with override_spark_conf(spark, LARGE_DATA_SETTINGS):
        write_token_files(
            make_documents_df(spark, rows),
            str(tmp_path),
            tokenizer_path(WORD_BPE),
            end_id=2,
        )
    stored_rows = sorted(
        collect_tuples(read_token_files(spark, str(tmp_path))), key=lambda row: row[1]
    )
    doc_ids, offsets, counts, token_ids = zip(*stored_rows)
    assert_same_rows(
        list(zip(doc_ids, token_ids)),
        [
            (doc_id, [*get_reference_token_ids(text, WORD_BPE), 2])
            for doc_id, text in rows
        ],
    )
    assert (
        doc_ids == (None, None, *sorted(doc_ids[2:]))
        and len(list(tmp_path.glob("tokens/*.orc"))) > 1
    )
    assert counts == tuple(map(len, token_ids)) and offsets == (
        0,
        *accumulate(counts[:-1]),
    )
    expected = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in stored_rows]
    assert_same_rows(with_checksums(read_token_files(spark, str(tmp_path))), expected)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, rows),
            str(tmp_path),
            tokenizer_path(WORD_BPE),
            end_id=2,
        )


def test_orc_stripes_support_parallel_reads_and_predicate_pushdown(spark, tmp_path):
    docs_df = make_df_from_columns(
        spark,
        doc_id=range(0, 8000, 2),
        text=[generate_text(seed, 40) for seed in range(4000)],
    )
    with override_spark_conf(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs_df,
            str(tmp_path),
            tokenizer_path(WORD_BPE),
            end_id=2,
            stripe_bytes=2**17,
        )
    (orc_path,) = tmp_path.glob("tokens/*.orc")
    assert pyarrow.orc.ORCFile(orc_path).nstripes > 2
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert (
            read_token_files(spark, str(tmp_path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 2
        )
    assert "EqualTo(doc_id,7)" in get_physical_plan(
        read_token_files(spark, str(tmp_path)).filter("doc_id = 7")
    )

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(str(orc_path)).filter(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # The odd-numbered ID is absent but within a row group's min/max range, so only the Bloom filter can exclude it.
    assert 0 < count_scanned_rows(4100) <= 1000 and count_scanned_rows(4101) == 0


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_df = make_documents_df(spark, [])
    path = tokenizer_path(BYTE_BPE)
    write_token_files(empty_df, str(tmp_path), path, end_id=2)
    results = (
        count_tokens(empty_df, path),
        encode_documents(empty_df, path),
        read_token_files(spark, str(tmp_path)),
    )
    assert all(result.isEmpty() for result in results)
